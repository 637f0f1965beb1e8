"""Detect and remove benchmark passages in training text, using only built-in Spark functions.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The hashes of all benchmark
windows (word n-grams) are broadcast. Each document window is hashed and probed against them during the scan, and
matches are verified word by word to rule out hash collisions. Only matches are shuffled.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.characters import escape
from lexmill.functions.expressions import ColumnOrName, bind, or_empty
from lexmill.llm.rows import document_key, join_document_results, unique_column_name
from lexmill.plans.packing import split_for_broadcast
from lexmill.plans.staging import Measured, checkpoint, stage

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_WORD_CHARACTER = f"[^{escape(_SEPARATORS)}]"


class Decontaminator:
    """Match documents against a benchmark's sliding windows of ``window`` words. A shorter item is a single window.

    Items without words produce no windows. Items with a null id still match but are omitted from ``item_ids``. If the
    windows exceed ``broadcast_bytes`` (default: the session's broadcast limit), they are split into chunks. Documents
    are then scanned once per chunk, and each chunk's matches are checkpointed before the next is broadcast.

    Duplicate rows get identical results, an empty benchmark leaves all documents clean, and empty input gives empty
    output. Run time is linear in text length, and the words of the longest text must fit in a task's memory.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        text: str = "text",
        id_column: str = "item_id",
        *,
        window: int = 10,
        broadcast_bytes: int | None = None,
    ):
        items = benchmark.select(
            F.col(id_column).cast("string").alias("item"), _words(text).alias("words")
        )
        items = items.withColumn(
            "length", F.least(F.array_size("words"), F.lit(window))
        ).where(F.col("length") > 0)
        exploded = items.withColumn("start", F.explode(_starts()))
        windows = exploded.groupBy(_window_words().alias("window")).agg(
            F.collect_set("item").alias("items")
        )
        staged = stage(windows.withColumn("hash", F.xxhash64("window")))
        self._parts = list(split_for_broadcast(staged, broadcast_bytes))
        self._lengths = [
            length
            for length, in staged.frame.select(F.array_size("window"))
            .distinct()
            .collect()
        ]

    def report(
        self, docs: DataFrame, text: str = "text", id_column: str = "doc_id"
    ) -> DataFrame:
        """Add the columns ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated``.

        ``n_hit`` counts the words covered by any matching window. ``spans`` are the maximal runs of those words, as
        zero-based ranges from ``start`` (inclusive) to ``end`` (exclusive). ``item_ids`` are sorted as strings. A null
        or empty text has no words and is not contaminated.
        """
        word_count_col = unique_column_name(docs, "words")
        with_counts = docs.withColumn(
            word_count_col, F.array_size(_words(text)).cast("long")
        )
        joined = join_document_results(
            with_counts,
            document_key(id_column, text),
            self._findings(docs, text, id_column),
            "left",
        )
        spans = F.coalesce("spans", F.array())
        result_columns = {
            "n_words": F.col(word_count_col),
            "n_hit": F.aggregate(
                spans,
                F.lit(0).cast("long"),
                lambda acc, span: acc + span.end - span.start,
            ),
            "spans": spans,
            "item_ids": F.coalesce("item_ids", F.array()),
            "contaminated": F.col("spans").isNotNull(),
        }
        return joined.withColumns(result_columns).drop(word_count_col)

    def drop_documents(
        self, docs: DataFrame, text: str = "text", id_column: str = "doc_id"
    ) -> DataFrame:
        """Return the rows with no benchmark match, unchanged. Rows with null or empty text are kept."""
        contaminated_keys = self._findings(docs, text, id_column).select("key")
        return join_document_results(
            docs, document_key(id_column, text), contaminated_keys, "anti"
        )

    def remove_spans(
        self, docs: DataFrame, text: str = "text", id_column: str = "doc_id"
    ) -> DataFrame:
        """Return all rows with matched words and their trailing separators removed. Null text stays null."""
        spans_col = unique_column_name(docs, "spans")
        matched_spans = self._findings(docs, text, id_column).select(
            "key", F.col("spans").alias(spans_col)
        )
        joined = join_document_results(
            docs, document_key(id_column, text), matched_spans, "left"
        )
        cleaned_text = F.when(F.col(spans_col).isNull(), F.col(text)).otherwise(
            _remove_spans(text, F.col(spans_col))
        )
        return joined.withColumn(text, cleaned_text).drop(spans_col)

    def _findings(self, docs: DataFrame, text: str, id_column: str) -> Measured:
        """Return the matched spans and benchmark item ids of each contaminated document."""
        probes = (
            docs.select(
                document_key(id_column, text).alias("key"), _words(text).alias("words")
            )
            .withColumn("length", F.explode(F.lit(self._lengths).cast("array<int>")))
            .withColumn("start", F.explode(_starts()))
        )
        # Checkpointing truncates the lineage, which lets Spark free each chunk's broadcast.
        checkpointed_matches = [
            checkpoint(_verify_matches(probes, chunk)) for chunk in self._parts[:-1]
        ]
        matches = reduce(
            DataFrame.union,
            checkpointed_matches,
            _verify_matches(probes, self._parts[-1]),
        )
        doc_matches = matches.groupBy("key").agg(
            F.collect_set("place").alias("places"),
            F.collect_set("items").alias("items"),
        )
        item_ids = F.sort_array(F.array_distinct(F.flatten("items")))
        return stage(
            doc_matches.select(
                "key", _runs(F.col("places")).alias("spans"), item_ids.alias("item_ids")
            )
        )


def _words(text: ColumnOrName) -> Column:
    """Tokenize text with one ``translate`` and a split on spaces, which is faster than a regular expression."""
    normalized = F.translate(
        or_empty(text),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _starts() -> Column:
    last_start = F.array_size("words") - F.col("length")
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start))


def _window_words() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("length"))


def _verify_matches(probes: DataFrame, windows: DataFrame) -> DataFrame:
    # Avoid an equality predicate: Spark would make it a second join key and evaluate it for every probe row.
    words_match = F.array_contains(F.array("window"), _window_words())
    matched = probes.join(
        F.broadcast(windows), F.xxhash64(_window_words()) == F.col("hash")
    ).where(words_match)
    return matched.select("key", F.struct("start", "length").alias("place"), "items")


def _runs(windows: Column) -> Column:
    """Merge overlapping and adjacent windows into maximal spans of word positions."""
    covered = F.flatten(
        F.transform(
            windows,
            lambda window: F.sequence(window.start, window.start + window.length - 1),
        )
    )
    starts = windows["start"]
    ends = F.transform(windows, lambda window: window.start + window.length)
    return F.zip_with(
        F.sort_array(
            F.array_except(starts, F.transform(covered, lambda position: position + 1))
        ),
        F.sort_array(F.array_except(ends, covered)),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(text: str, spans: Column) -> Column:
    # With a space prepended, element 0 holds the text before the first word, and element i + 1 starts with word i.
    segments = F.split(
        F.concat(F.lit(" "), text), f"(?<!{_WORD_CHARACTER})(?={_WORD_CHARACTER})"
    )

    def drop_matched_segments(segments: Column) -> Column:
        gap_starts = F.array_prepend(spans["end"], -1)
        gap_ends = F.array_append(spans["start"], F.array_size(segments))
        return F.flatten(
            F.zip_with(
                gap_starts,
                gap_ends,
                lambda start, end: F.slice(segments, start + 2, end - start),
            )
        )

    return F.substr(F.array_join(bind(segments, drop_matched_segments), ""), F.lit(2))
