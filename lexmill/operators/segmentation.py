"""Split documents into lines, sentences and tokens. Offsets are 0-based code point indices, end exclusive."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from lexmill.functions.annotations import letters_only
from lexmill.functions.characters import (
    NON_SPACE,
    SENTENCES,
    SPACE,
    WORDS_AND_PUNCTUATION,
)
from lexmill.functions.expressions import ColumnOrName
from lexmill.functions.tokens import split_overlapping_chunks, tokenize
from lexmill.plans.arrays import to_lists


def split_lines(files: DataFrame, ids: Sequence[str], text: str) -> DataFrame:
    """Return one row per non-blank line, with its ``text`` and a consecutive, 0-based ``line_no``."""
    lines = F.filter(tokenize(text, r"[^\r\n]+"), lambda line: line.rlike(NON_SPACE))
    return files.select(*ids, F.posexplode(lines).alias("line_no", "text"))


def split_pieces(
    documents: DataFrame,
    ids: Sequence[str],
    text: ColumnOrName,
    pattern: str,
    overlap: int,
) -> DataFrame:
    """Split documents into overlapping chunks of bounded length, returned as ``piece_no`` and ``piece``.

    Each window of ``overlap + 1`` tokens falls in exactly one chunk.
    """
    return documents.select(
        *ids,
        F.posexplode(split_overlapping_chunks(text, pattern, overlap)).alias(
            "piece_no", "piece"
        ),
    )


def locate_sentences(documents: DataFrame, ids: Sequence[str], text: str) -> DataFrame:
    """Return one row per sentence, with offsets. A sentence ends at ``.``, ``!`` or ``?`` followed by whitespace."""
    return _explode_with_offsets(
        documents, ids, text, SENTENCES, "sentence_no", "sentence"
    )


def locate_tokens(documents: DataFrame, ids: Sequence[str], text: str) -> DataFrame:
    """Return one row per word or punctuation mark, with offsets and its letters as ``normalized`` (null if none)."""
    tokens = _explode_with_offsets(
        documents, ids, text, WORDS_AND_PUNCTUATION, "position", "token"
    )
    return tokens.withColumn("normalized", F.nullif(letters_only("token"), F.lit("")))


def tokens_with_leading_whitespace(
    text: str, pattern: str = WORDS_AND_PUNCTUATION
) -> Column:
    """Return each match with its leading whitespace. Only whitespace may separate matches."""
    return tokenize(text, _with_whitespace_prefix(pattern))


def with_token_ends(
    documents: DataFrame, text: str, pattern: str = WORDS_AND_PUNCTUATION
) -> DataFrame:
    """Add ``token_ends``, the end offset of each match. Only whitespace may separate matches."""
    span_lengths = F.transform(
        tokens_with_leading_whitespace(text, pattern), lambda span: F.length(span)
    )
    return documents.withColumn("token_ends", _prefix_sums(span_lengths))


def _explode_with_offsets(
    documents: DataFrame,
    ids: Sequence[str],
    text: str,
    pattern: str,
    index_column: str,
    match_column: str,
) -> DataFrame:
    matches = F.regexp_extract_all(
        text, F.lit(_with_whitespace_prefix(pattern)), 1
    ).alias("match")
    with_offsets = with_token_ends(documents.select(*ids, text), text, pattern)
    return with_offsets.select(
        *ids, F.posexplode(F.arrays_zip(matches, "token_ends"))
    ).select(
        *ids,
        F.col("pos").alias(index_column),
        (F.col("col.token_ends") - F.length("col.match")).alias("start_offset"),
        F.col("col.token_ends").alias("end_offset"),
        F.col("col.match").alias(match_column),
    )


def _with_whitespace_prefix(pattern: str) -> str:
    return rf"\G{SPACE}*+({pattern})"


@F.arrow_udf(ArrayType(IntegerType()))
def _prefix_sums(lengths: pa.Array) -> pa.Array:
    """Compute prefix sums within each array. A window function would have to shuffle and sort every token."""
    array_sizes = lengths.value_lengths().fill_null(0).to_numpy()
    batch_sums = np.concatenate(
        [[0], np.cumsum(lengths.flatten().to_numpy(), dtype=np.int64)]
    )
    per_array_sums = batch_sums[1:] - np.repeat(
        batch_sums[np.cumsum(array_sizes) - array_sizes], array_sizes
    )
    return to_lists(per_array_sums.astype(np.int32), array_sizes)
