"""Word co-occurrence statistics, and word vectors learned from them (Levy and Goldberg, 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.expressions import ColumnOrName, as_column
from lexmill.operators.factorization import factorize_symmetric
from lexmill.operators.language_models import count_ngrams
from lexmill.operators.vocabulary import assign_term_ids, count_occurrences, total
from lexmill.plans.lookups import lookup_each
from lexmill.plans.staging import Measured, checkpoint, stage


def neighbour_probabilities(documents: DataFrame, tokens: ColumnOrName) -> DataFrame:
    """Return each adjacent ``word`` and ``context`` pair, in both directions, with its probabilities and ``pmi``."""
    return _compute_pmi(documents, tokens, stage(count_occurrences(documents, tokens)))


def _compute_pmi(
    documents: DataFrame, tokens: ColumnOrName, word_counts: Measured
) -> DataFrame:
    def make_pair(word_col: str, context_col: str) -> Column:
        return F.struct(
            F.col(word_col).alias("word"), F.col(context_col).alias("context")
        )

    bigrams = count_ngrams(documents, as_column(tokens), ["first", "second"])
    symmetric_pairs = bigrams.select(
        F.inline(F.array(make_pair("first", "second"), make_pair("second", "first"))),
        "n",
    )
    pairs = checkpoint(
        symmetric_pairs.groupBy("word", "context").agg(F.sum("n").alias("n"))
    )
    pairs = pairs.withColumn("p_pair", F.col("n") / total(pairs, F.sum("n")))
    unigram_prob = F.col("n") / total(word_counts.frame, F.sum("n"))
    pairs = _lookup_word_and_context(
        pairs, word_counts, unigram_prob, "p_word", "p_context"
    )
    pmi = F.log(F.col("p_pair") / (F.col("p_word") * F.col("p_context")))
    return pairs.select(
        "word", "context", "n", "p_pair", "p_word", "p_context", pmi.alias("pmi")
    )


def _lookup_word_and_context(
    pairs: DataFrame,
    vocabulary: Measured,
    value: Column,
    word_alias: str,
    context_alias: str,
) -> DataFrame:
    aliases = {"word": word_alias, "context": context_alias}
    lookups = [
        (
            vocabulary.select(F.col("term").alias(join_key), value.alias(alias)),
            [join_key],
        )
        for join_key, alias in aliases.items()
    ]
    return lookup_each(pairs, lookups)


def learn_word_vectors(
    documents: DataFrame, tokens: ColumnOrName, rank: int
) -> DataFrame:
    """Return each ``word`` with its count ``n`` and its ``vector`` from a truncated SVD of the positive PMI matrix."""
    vocabulary = assign_term_ids(
        count_occurrences(documents, tokens), [F.desc("n"), "term"]
    )
    entries = _compute_pmi(documents, tokens, vocabulary).where(F.col("pmi") > 0)
    entries = _lookup_word_and_context(
        entries, vocabulary, F.col("term_id"), "row", "column"
    )
    vectors = factorize_symmetric(
        entries.select("row", "column", F.col("pmi").alias("value")), rank
    )
    joined = vocabulary.frame.join(
        vectors.withColumnRenamed("row", "term_id"), "term_id", "left"
    )
    vector = F.coalesce("vector", F.array_repeat(F.lit(0.0), rank))
    return joined.select(F.col("term").alias("word"), "n", vector.alias("vector"))
