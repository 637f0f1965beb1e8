"""A word trigram language model that is fitted once, saved, and then used to score and generate text."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.characters import SPACE_DELIMITED_TOKENS
from lexmill.operators.generation import Sampler
from lexmill.operators.language_models import (
    WORD,
    SymbolUnit,
    count_symbol_transitions,
    frequent_words,
    replace_unknown_symbols,
)
from lexmill.plans.lookups import lookup_each
from lexmill.plans.staging import Measured, checkpoint, stage

ORDER = 2
# A token is a word or a single punctuation mark, so these special tokens cannot collide with a real one.
START, UNKNOWN = "<s>", "<unk>"

_SYMBOL_UNIT = SymbolUnit(SPACE_DELIMITED_TOKENS, " ", START)
_PSEUDOCOUNT = 0.01


@dataclass(frozen=True)
class TrigramModel:
    """A trigram model whose ``transitions`` count each ``next`` token after each two-token ``history``.

    Rare tokens are replaced with ``UNKNOWN``.
    """

    transitions: DataFrame

    @classmethod
    def fit(
        cls, chunks: DataFrame, ids: Sequence[str], min_count: int = 2
    ) -> "TrigramModel":
        """Fit on chunks that overlap by two tokens. Tokens seen fewer than ``min_count`` times become ``UNKNOWN``."""
        tokenized = chunks.select(*ids, WORD.symbols("piece").alias("symbols"))
        masked = replace_unknown_symbols(
            tokenized, ids, frequent_words(tokenized, ORDER, min_count), UNKNOWN
        )
        return cls(count_symbol_transitions(masked, _SYMBOL_UNIT, ORDER))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrigramModel":
        return cls(
            spark.read.schema("history string, next string, n bigint").parquet(path)
        )

    def save(self, path: str) -> None:
        self.transitions.write.parquet(path)

    def losses(
        self, chunks: DataFrame, ids: Sequence[str], document_column: str
    ) -> DataFrame:
        """Return ``n_tokens``, ``n_unknown`` and the mean ``log_loss`` per non-empty document and ``smoothing`` method.

        ``add_one`` and ``add_k`` add 1 and 0.01 to every trigram's count. ``interpolated`` is the mean of the trigram,
        bigram and add-one unigram estimates, excluding those with an unseen history.
        """
        unigrams = self._unigrams()
        total_tokens, n_known_terms = unigrams.frame.agg(
            F.zeroifnull(F.sum("n")), F.count_if(F.col("term") != UNKNOWN)
        ).first()
        vocabulary_size = n_known_terms + 1
        tokenized = chunks.select(*ids, WORD.symbols("piece").alias("symbols"))
        document_trigrams = count_symbol_transitions(
            replace_unknown_symbols(tokenized, ids, unigrams, UNKNOWN),
            _SYMBOL_UNIT,
            ORDER,
            [document_column],
        )
        previous_token = F.substring_index("history", " ", -1)
        counts = self.transitions.withColumn("previous", previous_token)
        join_keys = {
            "n_trigram": ["history", "next"],
            "n_history": ["history"],
            "n_bigram": ["previous", "next"],
            "n_previous": ["previous"],
            "n_unigram": ["next"],
        }
        count_tables = [
            (counts.groupBy(by).agg(F.sum("n").alias(name)), by)
            for name, by in join_keys.items()
        ]
        joined = lookup_each(
            checkpoint(document_trigrams).withColumn("previous", previous_token),
            count_tables,
            "left",
        ).fillna(0, list(join_keys))

        def add_k_probability(k: float) -> Column:
            return (F.col("n_trigram") + k) / (F.col("n_history") + k * vocabulary_size)

        unigram_probability = (F.col("n_unigram") + 1) / (
            total_tokens + vocabulary_size
        )
        estimates = F.array_compact(
            F.array(
                F.try_divide("n_trigram", "n_history"),
                F.try_divide("n_bigram", "n_previous"),
                unigram_probability,
            )
        )
        interpolated = F.aggregate(
            estimates, F.lit(0.0), lambda acc, estimate: acc + estimate
        ) / F.array_size(estimates)
        smoothing_names = F.lit(["add_one", "add_k", "interpolated"])
        probabilities = F.map_from_arrays(
            smoothing_names,
            F.array(
                add_k_probability(1), add_k_probability(_PSEUDOCOUNT), interpolated
            ),
        )
        smoothed = joined.select(
            document_column,
            "next",
            "n",
            F.explode(probabilities).alias("smoothing", "probability"),
        )
        return smoothed.groupBy(document_column, "smoothing").agg(
            F.sum("n").alias("n_tokens"),
            F.sum(F.when(F.col("next") == UNKNOWN, F.col("n")).otherwise(0)).alias(
                "n_unknown"
            ),
            (F.sum(-F.col("n") * F.log("probability")) / F.sum("n")).alias("log_loss"),
        )

    def generate(
        self, prompts: DataFrame, id_column: str, text: str, length: int, seed: int
    ) -> DataFrame:
        """Continue each prompt by sampling in proportion to the counts. Out-of-vocabulary words become ``UNKNOWN``."""
        tokenized = prompts.select(id_column, WORD.symbols(text).alias("symbols"))
        masked = replace_unknown_symbols(
            tokenized, [id_column], self._unigrams(), UNKNOWN
        )
        prompt_texts = masked.withColumn("symbols", F.array_join("symbols", " "))
        sampler = Sampler(_SYMBOL_UNIT, ORDER, length, seed)
        return sampler.generate(
            self.transitions, prompt_texts, id_column, "symbols", F.lit(1.0)
        )

    def _unigrams(self) -> Measured:
        return stage(
            self.transitions.groupBy(F.col("next").alias("term")).agg(
                F.sum("n").alias("n")
            )
        )
