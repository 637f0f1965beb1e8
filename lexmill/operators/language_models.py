"""Count-based language models stored as DataFrames.

A model is fitted on ``pieces``, produced by ``segmentation.split_pieces`` with an overlap equal to the
model order. Each document is padded separately, so no history crosses a document boundary. Totals per
history use an aggregation and a skew-safe join instead of a window, because a common history can have
as many successors as there are words in the vocabulary.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.characters import WORDS_AND_PUNCTUATION
from lexmill.functions.expressions import ColumnOrName, or_empty
from lexmill.functions.tokens import add_boundary_markers, tokenize
from lexmill.operators.sequences import UNKNOWN_TOKEN
from lexmill.operators.vocabulary import count_occurrences
from lexmill.plans.lookups import lookup, lookup_elements
from lexmill.plans.ranking import top_per_group
from lexmill.plans.staging import Measured, checkpoint, stage

PADDING = "~"


@dataclass(frozen=True)
class SymbolUnit:
    """A model's tokenization settings: the symbol regex, the separator within a history and the padding symbol."""

    pattern: str
    separator: str
    padding: str = PADDING

    def symbols(self, text: ColumnOrName) -> Column:
        return tokenize(or_empty(text), self.pattern)

    def history(self, symbols: ColumnOrName, length: int) -> Column:
        """Return the last ``length`` symbols as a left-padded history string."""
        padded = add_boundary_markers(symbols, length, self.padding)
        return (
            F.array_join(F.slice(padded, -length, length), self.separator)
            if length
            else F.lit("")
        )


CHARACTER = SymbolUnit("(?s).", "")
WORD = SymbolUnit(WORDS_AND_PUNCTUATION, " ")


def count_ngrams(
    sequences: DataFrame,
    symbols: Column,
    ngram_columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count n-grams, optionally per ``by`` group, returning one symbol per ``ngram_columns`` entry and ``n``."""
    num_ngrams = F.greatest(
        F.array_size("symbols") - (len(ngram_columns) - 1), F.lit(0)
    )
    shifted = (
        F.slice("symbols", position, num_ngrams).alias(name)
        for position, name in enumerate(ngram_columns, start=1)
    )
    ngrams = sequences.select(*by, symbols.alias("symbols")).select(
        *by, F.inline(F.arrays_zip(*shifted))
    )
    return ngrams.groupBy(*by, *ngram_columns).agg(F.count("*").alias("n"))


def count_transitions(pieces: DataFrame, unit: SymbolUnit, order: int) -> DataFrame:
    """Count how often each symbol follows each history of ``order`` symbols, as ``history``, ``next`` and ``n``."""
    if unit == CHARACTER:
        return _count_character_transitions(pieces, order)
    return count_symbol_transitions(
        pieces.withColumn("symbols", unit.symbols("piece")), unit, order
    )


def _count_character_transitions(pieces: DataFrame, order: int) -> DataFrame:
    """Count each character n-gram as a single string, which is twice as fast as one string per character."""
    padded = F.when(
        F.col("piece_no") == 0, F.concat(F.lit(PADDING * order), "piece")
    ).otherwise(F.col("piece"))
    counts = count_occurrences(
        pieces, F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    )
    return counts.select(
        F.left("term", F.lit(order)).alias("history"),
        F.right("term", F.lit(1)).alias("next"),
        "n",
    )


def count_symbol_transitions(
    pieces: DataFrame, unit: SymbolUnit, order: int, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``count_transitions``, for pieces that are already tokenized into ``symbols``."""
    history_columns = [f"symbol_{index}" for index in range(order)]
    padded = F.when(
        F.col("piece_no") == 0, add_boundary_markers("symbols", order, unit.padding)
    ).otherwise(F.col("symbols"))
    counts = count_ngrams(pieces, padded, [*history_columns, "next"], by)
    return counts.select(
        *by, F.concat_ws(unit.separator, *history_columns).alias("history"), "next", "n"
    )


def load_transitions(
    spark: SparkSession, path: str, unit: SymbolUnit
) -> tuple[DataFrame, int]:
    """Load a saved character or word model and return its transitions and order."""
    transitions = spark.read.parquet(path).withColumnsRenamed(
        {"next_char": "next", "next_word": "next"}
    )
    first_row = transitions.select(F.array_size(unit.symbols("history"))).first()
    return transitions.select("history", "next", "n"), first_row[0] if first_row else 0


def with_probabilities(transitions: DataFrame) -> DataFrame:
    """Add the maximum-likelihood ``probability`` of each successor."""
    counts = checkpoint(transitions)
    with_totals = lookup(
        counts, counts.groupBy("history").agg(F.sum("n").alias("total")), "history"
    )
    return with_totals.select(
        "history", "next", "n", (F.col("n") / F.col("total")).alias("probability")
    )


def predict_next_symbols(prompts: DataFrame, transitions: DataFrame) -> DataFrame:
    """Join each prompt's ``history`` with its successors and their probabilities. Unseen histories yield no rows."""
    matched_transitions = lookup(
        transitions, prompts.select("history").distinct(), "history", "semi"
    )
    return lookup(prompts, with_probabilities(matched_transitions), "history")


@dataclass(frozen=True)
class BackoffModel:
    """A word model that maps rare words to ``UNK`` and backs off from histories with too few successors."""

    known_words: Measured
    transitions: DataFrame
    order: int

    @classmethod
    def fit(
        cls,
        pieces: DataFrame,
        id_columns: Sequence[str],
        order: int = 2,
        min_count: int = 2,
    ) -> "BackoffModel":
        tokenized = pieces.select(*id_columns, WORD.symbols("piece").alias("symbols"))
        vocabulary = frequent_words(tokenized, order, min_count)
        return cls(
            vocabulary,
            count_symbol_transitions(
                replace_unknown_symbols(tokenized, id_columns, vocabulary), WORD, order
            ),
            order,
        )

    def predict(
        self,
        prompts: DataFrame,
        id_columns: Sequence[str],
        text_column: str,
        k: int,
        min_successors: int,
    ) -> DataFrame:
        """Return each prompt's top ``k`` next words, using its longest history with enough successors."""
        tokenized = prompts.select(
            *id_columns, WORD.symbols(text_column).alias("symbols")
        )
        queries = checkpoint(
            replace_unknown_symbols(tokenized, id_columns, self.known_words).select(
                *id_columns, self._endings(WORD.history("symbols", self.order))
            )
        )

        backoff_transitions = self.transitions.select(
            "next", "n", self._endings("history")
        )
        matched_transitions = lookup(
            backoff_transitions, queries.select("history").distinct(), "history", "semi"
        )
        counts = checkpoint(
            matched_transitions.groupBy("history", "next").agg(F.sum("n").alias("n"))
        )

        history_stats = counts.groupBy("history").agg(
            F.sum("n").alias("total"), F.count("*").alias("successors")
        )
        eligible_histories = history_stats.where(
            (F.col("successors") >= min_successors) | (F.col("history") == "")
        )
        longest_histories = top_per_group(
            lookup(queries, eligible_histories, "history"),
            id_columns,
            [F.desc("history_length")],
            1,
        ).drop("rank")
        top_successors = top_per_group(counts, ["history"], [F.desc("n"), "next"], k)
        probability = (F.col("n") / F.col("total")).alias("probability")
        return lookup(longest_histories, top_successors, "history").select(
            *id_columns, "rank", "history_length", "next", probability
        )

    def _endings(self, history: ColumnOrName) -> Column:
        """Explode ``history`` into its suffixes, one row per ``history_length`` from 0 to the model order."""
        suffixes = F.array(
            *(
                F.substring_index(history, WORD.separator, -length)
                for length in range(self.order + 1)
            )
        )
        return F.posexplode(suffixes).alias("history_length", "history")


def frequent_words(pieces: DataFrame, overlap: int, min_count: int) -> Measured:
    """Return the ``symbols`` that occur at least ``min_count`` times, counting overlaps between pieces only once."""
    overlap_offset = F.when(F.col("piece_no") > 0, overlap).otherwise(0)
    counts = count_occurrences(
        pieces, F.slice("symbols", overlap_offset + 1, F.array_size("symbols"))
    )
    return stage(counts.where(F.col("n") >= min_count))


def replace_unknown_symbols(
    sequences: DataFrame,
    id_columns: Sequence[str],
    vocabulary: Measured,
    unknown_token: str = UNKNOWN_TOKEN,
) -> DataFrame:
    """Replace each element of ``symbols`` that is not a ``term`` in ``vocabulary`` with ``unknown_token``."""
    # Look up a boolean flag so that workers do not hold a second copy of the vocabulary and the text.
    flagged = lookup_elements(
        sequences,
        id_columns,
        "symbols",
        vocabulary,
        on="term",
        value=F.lit(True),
        into="_known",
    )
    replaced = F.zip_with(
        "symbols",
        "_known",
        lambda symbol, is_known: F.when(is_known, symbol).otherwise(unknown_token),
    )
    return flagged.withColumn("symbols", replaced).drop("_known")
