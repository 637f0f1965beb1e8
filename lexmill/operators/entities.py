"""Gazetteer matching on tokenized text, and aggregations of the resulting entity mentions."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.annotations import resolve_overlapping_spans
from lexmill.functions.expressions import between, bind
from lexmill.operators.segmentation import (
    tokens_with_leading_whitespace,
    with_token_ends,
)
from lexmill.operators.vocabulary import count_occurrences
from lexmill.plans.lookups import lookup
from lexmill.plans.ranking import top_rows
from lexmill.plans.staging import stage

_NAMES_PER_BLOCK = 64
_BLOCKS_PER_TASK = 500_000


def match_gazetteer(
    lines: DataFrame, id_cols: Sequence[str], tokens_col: str, gazetteer: DataFrame
) -> DataFrame:
    """Return the lines that contain gazetteer names, each with its leftmost-longest ``mentions``.

    The gazetteer has ``name`` (tokens joined by single spaces) and ``label``. A mention is a span with both
    fields. Candidate phrases are built only at tokens that start a name, and only for those names' lengths.
    """
    names = stage(gazetteer)
    name_tokens = F.split("name", " ")
    first_tokens = names.frame.select(
        F.get(name_tokens, 0).alias("opening"),
        F.array_size(name_tokens).alias("length"),
    ).distinct()
    max_length = names.frame.agg(F.max(F.array_size(name_tokens))).scalar()

    positions = lines.select(
        *id_cols, tokens_col, F.posexplode_outer(tokens_col).alias("start", "opening")
    )
    positions = positions.select(
        *id_cols,
        "start",
        "opening",
        F.slice(tokens_col, F.col("start") + 1, max_length).alias("ahead"),
    )
    candidates = lookup(positions, replace(names, frame=first_tokens), "opening")
    phrases = candidates.where(F.col("length") <= F.array_size("ahead")).select(
        *id_cols,
        "start",
        (F.col("start") + F.col("length")).alias("end"),
        F.array_join(F.slice("ahead", 1, F.col("length")), " ").alias("name"),
    )
    matches = F.collect_list(F.struct("start", "end", "label", "name")).alias("found")
    matches_by_line = lookup(phrases, names, "name").groupBy(*id_cols).agg(matches)
    return matches_by_line.select(
        *id_cols, resolve_overlapping_spans("found").alias("mentions")
    )


def join_mentions(
    lines: DataFrame, id_cols: Sequence[str], mentions: DataFrame
) -> DataFrame:
    """Left join ``mentions`` onto ``lines``. Lines without mentions get an empty array."""
    joined = lines.join(mentions, list(id_cols), "left")
    return joined.withColumn("mentions", F.coalesce("mentions", F.array()))


def locate_mentions(lines: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Explode lines with ``text``, ``tokens`` and ``mentions`` into one row per mention, with its offsets and text."""

    def locate(spaced_tokens: Column, mention: Column) -> Column:
        first_token = F.get("tokens", mention["start"])
        start = F.get("token_ends", mention["start"]) - F.length(first_token)
        end = F.get("token_ends", mention["end"] - 1)
        # Concatenate tokens, because a substring would rescan code points from the start of the line for every mention.
        mention_text = F.concat(
            first_token,
            F.array_join(
                between(spaced_tokens, mention["start"] + 1, mention["end"]), ""
            ),
        )
        return F.struct(start, end, mention_text, mention["label"])

    spans = bind(
        tokens_with_leading_whitespace("text"),
        lambda spaced_tokens: F.transform(
            "mentions", lambda mention: locate(spaced_tokens, mention)
        ),
    )
    span_cols = F.inline(spans).alias("start_offset", "end_offset", "text", "label")
    return with_token_ends(lines.where(F.array_size("mentions") > 0), "text").select(
        *id_cols, span_cols
    )


def top_entities(mentions: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent names as ``rank``, ``entity`` and ``n``."""
    counts = count_occurrences(mentions, "mentions.name").withColumnRenamed(
        "term", "entity"
    )
    return top_rows(counts, [-F.col("n"), "entity"], k)


def count_co_mentions(mentions: DataFrame, document_col: str) -> DataFrame:
    """Return the edges of the co-mention graph, with the number of lines and documents that contain both names.

    Every pair within a line is an edge of the result, so no generated pair is discarded. Lines of a document
    with the same set of names are aggregated before being exploded into pairs. To limit skew, a line with many
    names is split into blocks by each pair's first name, and the blocks are distributed across tasks.
    """
    names = F.col("names")
    name_sets = mentions.groupBy(
        document_col, F.sort_array(F.array_distinct("mentions.name")).alias("names")
    ).count()
    block_starts = F.sequence(
        F.lit(1), F.array_size(names) - 1, F.lit(_NAMES_PER_BLOCK)
    )
    blocks = name_sets.where(F.array_size(names) > 1).withColumn(
        "start", F.explode(block_starts)
    )
    blocks = stage(
        blocks.withColumn("names", F.slice(names, F.col("start"), F.array_size(names)))
    )
    repartitioned = blocks.spread(document_col, "names", rows_per_task=_BLOCKS_PER_TASK)
    left_entities = repartitioned.select(
        document_col, "count", names, F.posexplode(F.slice(names, 1, _NAMES_PER_BLOCK))
    )
    remaining_names = F.slice(names, F.col("pos") + 2, F.array_size(names))
    edges = left_entities.select(
        document_col,
        "count",
        F.col("col").alias("entity_a"),
        F.explode(remaining_names).alias("entity_b"),
    )
    return edges.groupBy("entity_a", "entity_b").agg(
        F.sum("count").alias("n_lines"),
        F.count_distinct(document_col).alias("n_documents"),
    )
