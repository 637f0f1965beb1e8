"""A word unigram model with add-one smoothing, used as a baseline for document scores from richer models.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The vocabulary grows with the
corpus, so it stays in a DataFrame. Only a fixed number of the most frequent words are broadcast to the tasks. These
cover most tokens and include every hot key; exact counts for the remaining words come from a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.llm.counting import compute_partial_counts
from lexmill.llm.rows import annotate_batches, split_by_size, unique_column_name
from lexmill.operators.vocabulary import get_cutoff_count
from lexmill.plans.arrays import to_lists
from lexmill.plans.lookups import salted_lookup
from lexmill.plans.staging import checkpoint

_LOOKUP_RESULT_SCHEMA = (
    "struct<tokens long, known long, logs double, rest array<string>>"
)
_BYTES_AT_ONCE = 8 * 2**20
# Longer words always go through the join, which bounds the size of the broadcast vocabulary.
_MAX_BROADCAST_WORD_LENGTH = 64


@dataclass(frozen=True)
class WordBaseline:
    """A fitted unigram model: the count ``n`` of each training ``word``, and the total and distinct token counts."""

    counts: DataFrame
    tokens: int
    distinct: int

    def score(
        self, docs: DataFrame, text: str = "text", *, frequent_words: int = 2**18
    ) -> DataFrame:
        """Replace the text column with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

        ``base_score`` sums log10((count + 1) / (tokens + distinct + 1)) over a document's tokens. Null text is treated
        as empty and has only the end token. ``frequent_words`` affects performance only.
        """
        short_words = self.counts.where(
            F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
        )
        # Compute the cutoff first, so that each task doesn't send its top ``frequent_words`` rows to a single task.
        top_words = short_words.where(
            F.col("n") > get_cutoff_count(short_words, frequent_words + 1)
        ).toArrow()
        words = top_words["word"].combine_chunks()
        log_counts = np.append(np.log10(top_words["n"].to_numpy() + 1), 0)

        def lookup_frequent_words(texts: pa.Array) -> list[pa.Array]:
            tokens = _tokenize(texts)
            lengths = tokens.value_lengths().to_numpy()
            starts = tokens.offsets.to_numpy()[:-1]
            token_logs = log_counts[pc.index_in(tokens.flatten(), words).fill_null(-1)]
            n_known = np.add.reduceat(token_logs > 0, starts)
            unmatched = to_lists(
                tokens.flatten().filter(token_logs == 0), lengths - n_known
            )
            fields = {
                "tokens": lengths,
                "known": n_known,
                "logs": np.add.reduceat(token_logs, starts),
                "rest": unmatched,
            }
            return [pa.record_batch(fields).to_struct_array()]

        lookup_col, joined_col, row_id_col = (
            unique_column_name(docs, prefix) for prefix in ("sent", "joined", "row")
        )
        annotated = annotate_batches(
            docs,
            text,
            lambda: lookup_frequent_words,
            f"{lookup_col} {_LOOKUP_RESULT_SCHEMA}",
            _BYTES_AT_ONCE,
        )
        checkpointed = checkpoint(
            annotated.drop(text).withColumn(row_id_col, F.monotonically_increasing_id())
        )
        tail_counts = salted_lookup(
            checkpointed.select(
                row_id_col, F.explode(f"{lookup_col}.rest").alias("word")
            ),
            self.counts,
            ["word"],
        )
        tail_totals = F.struct(
            F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("logs")
        )
        combined = checkpointed.join(
            tail_counts.groupBy(row_id_col).agg(tail_totals.alias(joined_col)),
            row_id_col,
            "left",
        )

        n_tokens = F.col(lookup_col)["tokens"]
        n_known, log_sum = (
            F.col(lookup_col)[name] + F.coalesce(F.col(joined_col)[name], F.lit(0))
            for name in ("known", "logs")
        )
        output_columns = {
            "n_tokens": n_tokens,
            "n_known": n_known,
            "train_tokens": F.lit(self.tokens).cast("long"),
            "base_score": log_sum
            - n_tokens * math.log10(self.tokens + self.distinct + 1),
        }
        return combined.withColumns(output_columns).drop(
            lookup_col, joined_col, row_id_col
        )


def fit_word_baseline(docs: DataFrame, text: str = "text") -> WordBaseline:
    """Count the tokens in ``docs``, which may be empty. Counts are pre-aggregated per partition before the shuffle."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in split_by_size(batch.column(0), _BYTES_AT_ONCE)
        )
        return compute_partial_counts(
            (_tokenize(texts).flatten() for texts in chunks), "word"
        )

    partial_counts = docs.select(text).mapInArrow(count_words, "word string, n long")
    counts = checkpoint(
        partial_counts.repartition("word").groupBy("word").agg(F.sum("n").alias("n"))
    )
    total_tokens, vocab_size = counts.agg(F.sum("n"), F.count("*")).first()
    return WordBaseline(counts, total_tokens or 0, vocab_size)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase and split on whitespace. The end token is the empty string produced by appending a trailing space."""
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts.fill_null("")), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
