"""Corpus size, vocabulary and length statistics, computed exactly or with fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.characters import NON_WHITESPACE_RUNS
from lexmill.functions.tokens import tokenize

# 2^14 registers give a standard error of 0.8%.
_HYPERLOGLOG_BITS = 14
# The error of a frequent-items sketch is below this factor * total / capacity.
_SKETCH_ERROR_FACTOR = 3.5
_MERGE_GROUPS = 256


def profile_texts(texts: DataFrame, text_column: str, by: Sequence[str]) -> DataFrame:
    """Compute exact row, character and whitespace token counts per group. Null texts count only as rows."""
    tokenized = texts.select(
        *by, text_column, tokenize(text_column, NON_WHITESPACE_RUNS).alias("tokens")
    )
    size_stats = (
        tokenized.withColumn("length", F.array_size("tokens"))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(text_column)).alias("n_null"),
            F.zeroifnull(F.sum(F.length(text_column))).alias("n_chars"),
            F.zeroifnull(F.sum("length")).alias("n_tokens"),
            F.avg("length").alias("mean_tokens"),
            # The aggregation buffer holds one count per distinct length, not one entry per row.
            F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY length)")
            .cast("int")
            .alias("p99_tokens"),
            F.max("length").alias("max_tokens"),
        )
    )
    characters = F.array_remove(F.array_distinct(F.split(text_column, "")), "")
    items_by_kind = tokenized.select(
        *by, F.posexplode(F.array(characters, "tokens")).alias("kind", "items")
    )
    distinct_items = items_by_kind.select(*by, "kind", F.explode("items")).distinct()
    distinct_counts = distinct_items.groupBy(*by).agg(
        F.count_if(F.col("kind") == 0).alias("distinct_chars"),
        F.count_if(F.col("kind") == 1).alias("distinct_tokens"),
    )
    joined = size_stats.join(distinct_counts, list(by), "left").fillna(
        0, ["distinct_chars", "distinct_tokens"]
    )
    count_columns = [
        "n_rows",
        "n_null",
        "n_chars",
        "distinct_chars",
        "n_tokens",
        "distinct_tokens",
    ]
    return joined.select(*by, *count_columns, "mean_tokens", "p99_tokens", "max_tokens")


def approximate_profile(
    texts: DataFrame, text_column: str, by: Sequence[str]
) -> DataFrame:
    """Like ``profile_texts``, but sketch distinct tokens and length quantiles in one pass, without shuffling tokens."""
    tokenized = texts.where(F.isnotnull(text_column)).select(
        *by, tokenize(text_column, NON_WHITESPACE_RUNS).alias("tokens")
    )
    tokens = tokenized.select(
        *by, F.array_size("tokens").alias("length"), F.posexplode_outer("tokens")
    )
    length_on_first_row = F.when(F.zeroifnull("pos") == 0, F.col("length"))
    quantiles = F.percentile_approx(length_on_first_row, [0.5, 0.99])
    return tokens.groupBy(*by).agg(
        F.count(length_on_first_row).alias("n_documents"),
        F.count("col").alias("n_tokens"),
        F.max("length").alias("max_tokens"),
        F.hll_sketch_estimate(F.hll_sketch_agg("col", _HYPERLOGLOG_BITS)).alias(
            "distinct_tokens"
        ),
        quantiles[0].alias("median_tokens"),
        quantiles[1].alias("p99_tokens"),
    )


def frequent_items(
    occurrences: DataFrame, item_column: str, min_support: float, max_error: float
) -> DataFrame:
    """Return every item with relative frequency of at least ``min_support``, its ``estimate`` and the exact ``total``.

    An estimate is off by at most ``max_error`` times the total, and no item below
    ``min_support - max_error`` is reported. Tasks build fixed-size sketches, which are merged in two
    levels, so the shuffle size does not grow with the number of distinct items.
    """
    if not 0 < max_error < min_support:
        raise ValueError("The error must lie between 0 and the share.")
    threshold = min_support - max_error / 2
    capacity = math.ceil(_SKETCH_ERROR_FACTOR / (max_error / 2))
    grouped = occurrences.withColumn(
        "group", F.spark_partition_id() % _MERGE_GROUPS
    ).groupBy("group")
    sketches = grouped.agg(
        F.call_function("approx_top_k_accumulate", item_column, F.lit(capacity)).alias(
            "sketch"
        ),
        F.count(item_column).alias("n"),
    )
    # Group by a constant: Spark 4.1 cannot combine an empty partition's sketches, which a global aggregate would try.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", F.lit(capacity)).alias(
            "sketch"
        ),
        F.sum("n").alias("total"),
    )
    max_items = min(capacity, math.ceil(1 / (min_support - max_error)))
    top_items = merged.select(
        F.inline(F.call_function("approx_top_k_estimate", "sketch", F.lit(max_items))),
        "total",
    )
    heavy_hitters = top_items.where(
        F.isnotnull("item") & (F.col("count") >= threshold * F.col("total"))
    )
    return heavy_hitters.toDF(item_column, "estimate", "total")
