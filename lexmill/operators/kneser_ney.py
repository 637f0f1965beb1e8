"""A sentence trigram model with Kneser-Ney smoothing (Kneser and Ney, 1995)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.expressions import ColumnOrName, as_column, safe_divide
from lexmill.functions.tokens import add_boundary_markers
from lexmill.operators.language_models import count_ngrams
from lexmill.plans.lookups import lookup, lookup_each
from lexmill.plans.staging import checkpoint

SENTENCE_START, SENTENCE_END = "BOS", "EOS"
# Absolute discount subtracted from every count and redistributed to unseen trigrams.
DISCOUNT = 0.75
TRIGRAM_COLUMNS = ["w1", "w2", "w3"]


def count_trigrams(sentences: DataFrame, tokens_column: str) -> DataFrame:
    """Count trigrams of the padded non-null tokens as ``w1``, ``w2``, ``w3`` and ``n``, skipping empty sentences."""
    words = F.array_compact(tokens_column)
    padded = F.when(
        F.array_size(words) > 0,
        add_boundary_markers(words, 2, SENTENCE_START, SENTENCE_END),
    )
    return count_ngrams(sentences, padded, TRIGRAM_COLUMNS)


def apply_discount(trigrams: DataFrame) -> DataFrame:
    """Add the unsmoothed ``probability``, the discounted ``kn_probability`` and the history's ``seen_mass``."""
    counts = checkpoint(trigrams)
    n = F.col("n")
    total = F.col("total")
    return lookup(counts, _histories(counts), ["w1", "w2"]).select(
        *TRIGRAM_COLUMNS,
        n,
        (n / total).alias("probability"),
        ((n - DISCOUNT) / total).alias("kn_probability"),
        ((total - DISCOUNT * F.col("successors")) / total).alias("seen_mass"),
    )


def score_tokens(
    texts: DataFrame,
    id_columns: Sequence[str],
    tokens: ColumnOrName,
    trigrams: DataFrame,
) -> DataFrame:
    """Return one row per token with its ``position``, whether its trigram was ``seen``, and its ``probability``.

    An unseen trigram gets a share of its history's discounted mass, proportional to its continuation
    count: the number of distinct words that precede its last two words.
    """
    words = F.col("words")
    token_trigrams = F.arrays_zip(
        *(
            add_boundary_markers(words, 2 - index, SENTENCE_START).alias(name)
            for index, name in enumerate(TRIGRAM_COLUMNS)
        )
    )
    queries = (
        texts.select(*id_columns, as_column(tokens).alias("words"))
        .select(
            *id_columns,
            F.posexplode(F.slice(token_trigrams, 1, F.array_size(words))).alias(
                "position", "trigram"
            ),
        )
        .select(*id_columns, "position", "trigram.*")
    )
    # Every lookup below is keyed on the middle word, so keep only trigrams whose middle word is queried.
    counts = checkpoint(lookup(trigrams, queries.select("w2").distinct(), "w2", "semi"))
    lookup_tables = [
        (counts, TRIGRAM_COLUMNS),
        (_histories(counts), ["w1", "w2"]),
        (
            counts.groupBy("w2", "w3").agg(F.count("*").alias("predecessors")),
            ["w2", "w3"],
        ),
        (counts.groupBy("w2").agg(F.count("*").alias("contexts")), ["w2"]),
    ]
    queries = lookup_each(queries, lookup_tables, "left")
    is_seen = F.isnotnull("n")
    successors = F.col("successors")
    backoff_probability = safe_divide(DISCOUNT * successors, "total") * safe_divide(
        "predecessors", F.col("contexts") - successors
    )
    probability = F.when(is_seen, (F.col("n") - DISCOUNT) / F.col("total")).otherwise(
        backoff_probability
    )
    return queries.select(
        *id_columns,
        "position",
        F.col("w3").alias("token"),
        is_seen.alias("seen"),
        probability.alias("probability"),
    )


def _histories(counts: DataFrame) -> DataFrame:
    return counts.groupBy("w1", "w2").agg(
        F.sum("n").alias("total"), F.count("*").alias("successors")
    )
