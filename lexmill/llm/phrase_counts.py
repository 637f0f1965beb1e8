"""Exact counts of all frequent phrases in a corpus, stored as a table with one count automaton per prefix range.

A *path* is a group, such as a language, followed by words. Each shard of text is converted to an automaton that counts
its paths. The automaton is split at the range boundaries, and each range's pieces from all shards are merged by
summing their weights. The boundaries are quantiles of the sorted paths, which handles skew: a hot group, word or word
pair spans many ranges.

Splitting a shard into millions of ranges at once would produce tiny pieces, so partitioning is hierarchical: each
round splits an automaton at most ``fan_out`` ways and merges about as many pieces. With the defaults, up to 4 GB of
text takes one round, 1 TB two, and 280 TB three.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from lexmill.functions.characters import escape
from lexmill.functions.expressions import typed_literal, integer_divide
from lexmill.functions.tokens import tokenize
from lexmill.llm.automata import CountAutomaton
from lexmill.llm.rows import ascii_lower, rebatch_by_bytes
from lexmill.llm.words import TokenizedTexts
from lexmill.plans.arrays import by_block, rows_to_batch
from lexmill.plans.lookups import lookup
from lexmill.plans.ranking import number_rows
from lexmill.plans.staging import checkpoint, stage

# Phrase delimiters: a phrase never spans one of these characters.
_STOPS = ".,;:!?\n\x0b\x0c\r"
_SEPARATORS = f"{_STOPS} \t"
_SAMPLES_PER_RANGE = 128
_LOOKUPS_PER_TASK = 200_000
_PIECE = pa.schema({"block": pa.int32(), "automaton": pa.binary()})


@dataclass(frozen=True)
class _RangePartitioning:
    """A partitioning of the sorted paths into ``count`` ranges. ``cuts`` maps a range ``number`` to its first ``path``.

    Each round operates on runs of consecutive ranges. ``spans`` holds the run length for each round, decreasing to 1.
    A run is identified by the number of its first range.
    """

    cuts: DataFrame
    count: int
    fan_out: int
    spans: Sequence[int]

    def cuts_into(self, span: int) -> DataFrame:
        """Return each ``run`` of the previous round with the sorted ``cuts`` that split it into runs of ``span``."""
        range_id = F.col("number")
        parent_span = span * self.fan_out
        inner_cuts = self.cuts.where(
            (range_id % span == 0) & (range_id % parent_span != 0)
        )
        run_id = (range_id - range_id % parent_span).cast("int").alias("run")
        return inner_cuts.groupBy(run_id).agg(
            F.sort_array(F.collect_list("path")).alias("cuts")
        )

    @cached_property
    def first_cuts(self) -> list[list[str]]:
        """The range boundaries for the first round. There are fewer than ``fan_out``."""
        return [
            cut for run in self.cuts_into(self.spans[0]).collect() for cut in run.cuts
        ]

    def locate(self, rows: DataFrame, path: str) -> DataFrame:
        """Add ``block``, the range containing each row's path, by binary search over each round's boundaries."""
        rows = rows.withColumns(
            {
                "run": F.lit(0),
                "cuts": typed_literal(self.first_cuts, "array<array<string>>"),
            }
        )
        for span in self.spans:
            if span < self.spans[0]:
                rows = lookup(rows, self.cuts_into(span), "run", "left")
            rows = rows.withColumn("passed", F.lit(0))
            for power in reversed(range((self.fan_out - 1).bit_length())):
                probe = F.col("passed") + 2**power
                should_advance = F.get("cuts", probe - 1) <= F.col(path)
                rows = rows.withColumn(
                    "passed", F.when(should_advance, probe).otherwise(F.col("passed"))
                )
            rows = rows.withColumn("run", F.col("run") + F.col("passed") * span).drop(
                "cuts", "passed"
            )
        return rows.withColumnRenamed("run", "block")

    def by_block(self, rows: DataFrame) -> GroupedData:
        return by_block(
            rows,
            min(
                self.count,
                int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            ),
        )


@dataclass(frozen=True)
class PhraseCounts:
    """Phrase counts stored as one ``automaton`` per range, keyed by the range number in ``block``."""

    automata: DataFrame
    ranges: _RangePartitioning

    def paths(self) -> DataFrame:
        """Return every frequent ``path`` and its count ``n``. A group-only path holds the group's total word count."""
        return self.automata.select("automaton").mapInArrow(
            _enumerate_paths, "path array<string>, n long"
        )

    def look_up(self, rows: DataFrame, path: str, into: str) -> DataFrame:
        """Add the count of each row's path as column ``into``, or 0 if the path is not frequent.

        Paths must not be longer than the counted ones. The paths in each range are built into an automaton, which is
        composed with that range's automaton. Hot ranges are salted and replicated across several tasks.
        """
        located_rows = self.ranges.locate(
            rows.select(F.col(path).alias("path"), F.struct("*").alias("row")), "path"
        )
        salt_counts = stage(
            located_rows.groupBy("block").agg(
                F.ceil(F.count("*") / _LOOKUPS_PER_TASK).alias("salts")
            )
        )
        salted_rows = lookup(located_rows, salt_counts, "block").withColumn(
            "salt", F.pmod(F.xxhash64("row"), "salts")
        )
        replicated_automata = lookup(self.automata, salt_counts, "block").select(
            F.col("block").alias("for_block"),
            F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("for_salt"),
            "automaton",
        )
        cogrouped = (
            salted_rows.drop("salts")
            .groupBy("block", "salt")
            .cogroup(replicated_automata.groupBy("for_block", "for_salt"))
        )
        rows_with_counts = cogrouped.applyInArrow(
            _lookup_counts, StructType([located_rows.schema["row"]]).add("n", "long")
        )
        return rows_with_counts.select("row.*", F.col("n").alias(into))


def count_phrases(
    texts: DataFrame,
    longest: int,
    min_count: int,
    *,
    shard_bytes: int = 16 * 2**20,
    fan_out: int = 256,
) -> PhraseCounts:
    """Count n-grams of up to ``longest`` words in ``text`` per ``group``, keeping those that reach ``min_count``.

    A task processes about ``shard_bytes`` of text at a time, or a single larger text, and needs about 25 times that
    size in memory.
    """
    ranges = _sample_range_boundaries(texts, longest, shard_bytes, fan_out)
    schema = from_arrow_schema(_PIECE)
    pieces = texts.mapInArrow(
        partial(
            _count_partition, longest, shard_bytes, ranges.first_cuts, ranges.spans[0]
        ),
        schema,
    )
    for span, next_span in pairwise(ranges.spans):
        pieces = _merge_and_repartition(pieces, ranges, span, next_span)

    def merge_block(block: pa.Table) -> pa.Table:
        merged = _union_automata(block, min_count).minimized()
        return pa.table(
            rows_to_batch([(block["block"][0].as_py(), merged.to_bytes())], _PIECE)
        )

    return PhraseCounts(
        checkpoint(ranges.by_block(pieces).applyInArrow(merge_block, schema)), ranges
    )


def _sample_range_boundaries(
    texts: DataFrame, longest: int, range_bytes: int, fan_out: int
) -> _RangePartitioning:
    """Choose range boundaries at quantiles of a path sample. Sampling affects only partitioning, not the counts."""
    num_samples = F.floor(
        F.octet_length("text") * (_SAMPLES_PER_RANGE / range_bytes) + F.rand(0)
    )
    words = tokenize(ascii_lower("text"), f"[^{escape(_SEPARATORS)}]+")
    sampled_texts = (
        texts.withColumn("draws", num_samples)
        .where(F.col("draws") > 0)
        .withColumn("words", words)
    )
    replicated_texts = sampled_texts.select(
        "group", "words", F.explode(F.sequence(F.lit(1), "draws"))
    )
    ngram = F.slice(
        "words", (F.rand(1) * F.array_size("words")).cast("int") + 1, longest
    )
    paths = checkpoint(
        replicated_texts.select(F.array_prepend(ngram, F.col("group")).alias("path"))
    )

    sample = number_rows(paths, ["path"], "place")
    step = max(
        1,
        min(
            _SAMPLES_PER_RANGE,
            math.ceil(sample.rows / texts.sparkSession.sparkContext.defaultParallelism),
        ),
    )
    cuts = sample.frame.where(F.col("place") % step == 0).select(
        integer_divide("place", step).alias("number"), "path"
    )
    num_ranges = max(1, math.ceil(sample.rows / step))
    num_rounds = next(n for n in count(1) if max(2, fan_out) ** n >= num_ranges)
    balanced_fan_out = next(n for n in count(1) if n**num_rounds >= num_ranges)
    return _RangePartitioning(
        cuts,
        num_ranges,
        balanced_fan_out,
        [balanced_fan_out**power for power in reversed(range(num_rounds))],
    )


def _count_partition(
    longest: int,
    shard_bytes: int,
    cuts: list[list[str]],
    span: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    initial_offset = int(
        np.random.default_rng(TaskContext.get().partitionId()).integers(span)
    )
    for block_offset, shard in enumerate(
        rebatch_by_bytes(batches, shard_bytes), initial_offset
    ):
        yield _pieces(_count_shard(shard, longest), cuts, block_offset % span, span)


def _count_shard(shard: pa.RecordBatch, longest: int) -> CountAutomaton:
    tokenized = TokenizedTexts(shard["text"], _SEPARATORS)
    run_lengths = tokenized.run_lengths(_STOPS)
    starts = np.arange(len(tokenized.words), dtype=np.int32)
    lengths = np.minimum(
        run_lengths.cumsum(dtype=np.int32).repeat(run_lengths) - starts, longest
    )
    group_indices = len(starts) + np.arange(len(shard), dtype=np.int32).repeat(
        tokenized.counts
    )
    words = pa.concat_arrays([tokenized.words, shard["group"].cast(pa.string())])
    return CountAutomaton.count(words, group_indices, starts, lengths, longest + 1)[0]


def _pieces(
    automaton: CountAutomaton, cuts: list[list[str]], first_block: int, span: int
) -> pa.RecordBatch:
    """Split the automaton at ``cuts`` and return the pieces with nonzero counts.

    The pieces for a run of ``span`` ranges are distributed across ``span`` blocks.
    """
    pieces = zip(count(first_block, span), automaton.split(cuts))
    non_empty_pieces = (
        (block, piece)
        for block, piece in pieces
        if any(layer.weights.any() for layer in piece.layers)
    )
    return rows_to_batch(
        [(block, piece.minimized().to_bytes()) for block, piece in non_empty_pieces],
        _PIECE,
    )


def _merge_and_repartition(
    pieces: DataFrame, ranges: _RangePartitioning, span: int, next_span: int
) -> DataFrame:
    """Run one round: merge the pieces in each block, then split the result into runs of ``next_span`` ranges."""

    def merge_and_split(
        key: tuple[pa.Scalar], block: pa.Table, cuts: pa.Table
    ) -> pa.Table:
        if not len(block):
            return _PIECE.empty_table()
        block_id = key[0].as_py()
        block_cuts = cuts["cuts"].combine_chunks().flatten().to_pylist()
        return pa.table(
            _pieces(
                _union_automata(block),
                block_cuts,
                block_id - block_id % span + block_id % next_span,
                next_span,
            )
        )

    block_ids = F.explode(F.sequence("run", F.col("run") + span - 1)).alias("block")
    cuts = ranges.by_block(ranges.cuts_into(next_span).select(block_ids, "cuts"))
    return (
        ranges.by_block(pieces)
        .cogroup(cuts)
        .applyInArrow(merge_and_split, pieces.schema)
    )


def _union_automata(pieces: pa.Table, min_count: int = 1) -> CountAutomaton:
    return CountAutomaton.union(
        [CountAutomaton.from_bytes(piece.as_py()) for piece in pieces["automaton"]],
        min_count,
    )


def _enumerate_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for automaton in (
        automaton for batch in batches for automaton in batch["automaton"]
    ):
        for paths, counts in CountAutomaton.from_bytes(automaton.as_py()).phrases():
            yield pa.record_batch({"path": paths, "n": counts})


def _lookup_counts(asking: pa.Table, automata: pa.Table) -> pa.Table:
    counts = np.zeros(len(asking), np.int64)
    if len(asking) and len(automata):
        range_automaton = CountAutomaton.from_bytes(automata["automaton"][0].as_py())
        paths = asking["path"].combine_chunks()
        group_indices = paths.offsets.to_numpy()[:-1]
        lengths = paths.value_lengths().to_numpy() - 1
        query_automaton, arcs = CountAutomaton.count(
            paths.values,
            group_indices,
            group_indices + 1,
            lengths,
            len(range_automaton.layers),
        )
        for length, layer in enumerate(query_automaton.compose(range_automaton).layers):
            counts[lengths == length] = layer.weights[arcs[lengths == length]]
    return pa.table({"row": asking["row"], "n": counts})
