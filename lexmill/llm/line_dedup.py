"""Line-level deduplication of boilerplate, such as menus and licence notices, using only built-in Spark functions.

Lines are exploded, normalised and hashed, and distinct documents are counted per hash. The positions of lines that
reach the threshold are joined back to their documents, which are rebuilt from the remaining lines. Lines are
therefore shuffled only as hashes, and a skewed line, even one in a third of all documents, is counted across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.expressions import bind, array_indices, or_empty
from lexmill.llm.rows import (
    ascii_lower,
    document_key,
    join_document_results,
    unique_column_name,
)
from lexmill.plans.lookups import lookup
from lexmill.plans.staging import stage, store

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
# An 8-byte hash would produce thousands of collisions across 10**12 lines.
_HASH_BYTES = 16
_KEEP_AGGREGATES = {"largest": F.max, "smallest": F.min, "none": None}


def drop_repeated_lines(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    *,
    min_length: int = 20,
    min_documents: int = 3,
    keep: str = "largest",
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are split on LF and compared after trimming ASCII whitespace and lower-casing A to Z. A normalised line is a
    duplicate if it has at least ``min_length`` code points and occurs in at least ``min_documents`` documents. ``keep``
    selects the document that retains it: the one with the ``largest`` or ``smallest`` id, or ``none``. Its occurrences
    in all other documents are removed. The remaining lines are unchanged.

    A null or empty text counts as one empty line and is returned unchanged. Rows with the same id, including null,
    form one document, so duplicate rows count once and get the same result. A null id retains only lines that occur
    under no other id. Empty input produces empty output. Run time is linear in the text length, and a task needs
    memory for a few copies of the longest text.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(
            f"Unknown keep {keep!r}; choose one of {', '.join(_KEEP_AGGREGATES)}."
        )
    doc_key = document_key(id_column, text)
    dropped_column = unique_column_name(docs, "dropped")
    duplicate_lines = _find_duplicate_lines(
        store(_hash_lines(docs, doc_key, text, min_length)), min_documents, keep
    )
    positions_by_doc = stage(
        duplicate_lines.groupBy("key").agg(
            F.collect_set("position").alias(dropped_column)
        )
    )
    is_unchanged = F.col(dropped_column).isNull() | F.col(text).isNull()
    output_columns = {
        text: F.when(is_unchanged, F.col(text)).otherwise(
            _remove_lines(_split_lines(text), F.col(dropped_column))
        ),
        "n_lines": F.array_size(_split_lines(text)).cast("long"),
        "n_dropped": F.zeroifnull(F.array_size(dropped_column)).cast("long"),
    }
    return (
        join_document_results(docs, doc_key, positions_by_doc, "left")
        .withColumns(output_columns)
        .drop(dropped_column)
    )


def _split_lines(text: str) -> Column:
    return F.split(or_empty(text), "\n")


def _hash_lines(
    docs: DataFrame, doc_key: Column, text: str, min_length: int
) -> DataFrame:
    """Return the document ``key``, ``position`` and ``hash`` of each line whose trimmed length meets ``min_length``."""
    lines = docs.select(doc_key.alias("key"), _split_lines(text).alias("lines"))
    exploded_lines = lines.select(
        "key", F.posexplode_outer("lines").alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(_ASCII_WHITESPACE))
    digest = F.substring(F.unhex(F.sha2(ascii_lower(trimmed), 256)), 1, _HASH_BYTES)
    return exploded_lines.where(F.length(trimmed) >= min_length).select(
        "key", "position", digest.alias("hash")
    )


def _find_duplicate_lines(lines: DataFrame, min_documents: int, keep: str) -> DataFrame:
    """Return the occurrences of duplicate lines, excluding those in the document selected by ``keep``."""
    doc_id = F.col("key.id")
    keep_agg = _KEEP_AGGREGATES[keep]
    # Wrap the id in a struct so that count_distinct includes null ids.
    doc_count = F.count_distinct(F.struct(doc_id)).alias("documents")
    retained_id_aggs = [keep_agg(doc_id).alias("keeper")] if keep_agg else []
    duplicate_hashes = (
        lines.groupBy("hash")
        .agg(doc_count, *retained_id_aggs)
        .where(F.col("documents") >= min_documents)
    )
    occurrences = lookup(lines, duplicate_hashes.drop("documents"), "hash")
    return (
        occurrences.where(~doc_id.eqNullSafe(F.col("keeper")))
        if keep_agg
        else occurrences
    )


def _remove_lines(lines: Column, positions: Column) -> Column:
    def get_remaining_lines(all_lines: Column) -> Column:
        return F.transform(
            F.array_except(array_indices(all_lines), positions),
            lambda index: F.get(all_lines, index),
        )

    return F.array_join(bind(lines, get_remaining_lines), "\n")
