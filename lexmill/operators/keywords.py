"""Single-document keyword extraction, based on each term's co-occurrence bias with the frequent terms.

The score is the chi-squared statistic of Matsuo and Ishizuka (2004), without their term clustering.
Let ``n(w)`` be the total size of the sentences containing ``w``, ``S`` the total size of all sentences,
``f`` the number of sentences containing both terms and ``e = n(w) * n(g) / S``. The score is the sum of
``(f - e)^2 / e`` over the frequent terms ``g``. Two optimizations avoid a cross join of all terms:

* the sum equals ``sum(f^2 / e) - 2 * sum(f) + sum(e)``, where the last part needs no pairs at all and
  the others need only terms that co-occur in a sentence;
* terms that occur in exactly the same sentences are interchangeable and are joined as one group, so a
  text without any punctuation produces a single pair.
"""

from collections.abc import Collection
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmill.functions.characters import LONG_LETTER_RUNS
from lexmill.functions.tokens import tokenize, remove_stop_words
from lexmill.plans.ranking import top_per_group
from lexmill.plans.staging import stage

_GROUPS_PER_TASK = 100_000
_TERMS_PER_SALT = 128


def extract_keywords(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    stop_words: Collection[str],
    k: int = 5,
    frequent_fraction: float = 0.3,
) -> DataFrame:
    """Return each document's top ``k`` terms as ``rank``, ``keyword`` and ``chi2``, if it has 2+ distinct terms."""
    groups = stage(
        _group_terms_by_sentences(
            documents.select(F.col(id_column).alias("id"), text_column),
            text_column,
            stop_words,
            frequent_fraction,
        )
    )
    repartitioned = groups.spread("id", "group", rows_per_task=_GROUPS_PER_TASK)
    with_sums = repartitioned.drop("sentences").join(
        _compute_observed_sums(repartitioned), ["id", "group"], "left"
    )
    terms = with_sums.select("*", F.inline("terms"))

    n = F.col("n").cast("double")
    document_size = F.col("document_size")
    total_chi2 = (
        document_size / n * F.zeroifnull("squares")
        - 2 * F.zeroifnull("shared")
        + n * F.col("frequent_size") / document_size
    )
    self_pair_expected = n * n / document_size
    self_pair_chi2 = F.pow(F.col("df") - self_pair_expected, 2) / self_pair_expected
    chi2 = F.greatest(
        total_chi2 - F.when(F.col("frequent"), self_pair_chi2).otherwise(0.0),
        F.lit(0.0),
    )
    scored = terms.select(
        F.col("id").alias(id_column), F.col("term").alias("keyword"), chi2.alias("chi2")
    )
    top_keywords = top_per_group(
        scored, [id_column], [F.rint(F.col("chi2") * 1e6).desc(), "keyword"], k
    )
    return top_keywords.select(id_column, "rank", "keyword", "chi2")


def _group_terms_by_sentences(
    documents: DataFrame,
    text_column: str,
    stop_words: Collection[str],
    frequent_fraction: float,
) -> DataFrame:
    """Return one row per set of ``sentences``, with the ``terms`` that occur in exactly that set."""
    distinct_terms = remove_stop_words(
        F.array_distinct(tokenize(F.lower("sentence"), LONG_LETTER_RUNS)), stop_words
    )
    sentence_struct = F.struct(
        "sentence_no", F.ceil(F.col("size") / _TERMS_PER_SALT).alias("salts")
    )
    terms = (
        documents.select(
            "id",
            F.posexplode(tokenize(text_column, "[^.!?]+")).alias(
                "sentence_no", "sentence"
            ),
        )
        .select("id", "sentence_no", distinct_terms.alias("terms"))
        .select(
            "id",
            "sentence_no",
            F.array_size("terms").alias("size"),
            F.explode_outer("terms").alias("term"),
        )
        .where(F.isnotnull("term"))
        .groupBy("id", "term")
        .agg(
            F.sort_array(F.collect_list(sentence_struct)).alias("sentences"),
            F.sum("size").alias("n"),
        )
        .withColumn("df", F.array_size("sentences"))
    )
    # Each document fits in one input row, which bounds the size of these windows over its distinct terms.
    document_window = Window.partitionBy("id")
    fraction = Fraction(str(frequent_fraction))
    ranked = terms.withColumns(
        {
            "place": F.row_number()
            .over(document_window.orderBy(F.desc("df"), "term"))
            .cast("long")
            - 1,
            "n_terms": F.count("*").over(document_window),
            "document_size": F.sum("df").over(document_window),
        }
    )
    is_frequent = (
        F.col("place") * fraction.denominator < F.col("n_terms") * fraction.numerator
    )
    flagged = ranked.where(F.col("n_terms") >= 2).withColumns(
        {
            "frequent": is_frequent,
            "frequent_size": F.sum(F.when(is_frequent, F.col("n"))).over(
                document_window
            ),
        }
    )
    return flagged.groupBy(
        "id", "sentences", "n", "df", "document_size", "frequent_size"
    ).agg(
        F.min("place").alias("group"),
        F.count_if("frequent").alias("n_frequent"),
        F.collect_list(F.struct("term", "frequent")).alias("terms"),
    )


def _compute_observed_sums(groups: DataFrame) -> DataFrame:
    """Compute ``shared = sum(f)`` and ``squares = sum(f^2 / n(g))`` per group, over the frequent terms ``g``.

    To avoid skew, the groups of a long sentence are salted and its frequent terms are replicated per salt.
    """
    exploded_sentences = F.inline("sentences")
    join_keys = ["id", "sentence_no", "salt"]
    frequent_groups = groups.where(F.col("n_frequent") > 0)
    frequent_occurrences = frequent_groups.select(
        "id", exploded_sentences, F.col("group").alias("partner"), "n", "n_frequent"
    )
    replicated = frequent_occurrences.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    salted = groups.select("id", "group", exploded_sentences).withColumn(
        "salt", F.col("group") % F.col("salts")
    )
    # An explicit partition count stops AQE from coalescing the partitions because the join input is small.
    num_partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = salted.repartition(num_partitions, *join_keys).join(
        replicated.repartition(num_partitions, *join_keys), join_keys
    )
    cooccurrences = pairs.groupBy("id", "group", "partner", "n", "n_frequent").agg(
        F.count("*").alias("f")
    )
    weighted_count = F.col("n_frequent") * F.col("f")
    return cooccurrences.groupBy("id", "group").agg(
        F.sum(weighted_count).alias("shared"),
        F.sum(weighted_count * (F.col("f") / F.col("n"))).alias("squares"),
    )
