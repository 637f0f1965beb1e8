"""Tests for the shared query plan helpers on skewed input."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexmill.functions.tokens import tokenize
from lexmill.jobs.evaluation import binary_metrics
from lexmill.jobs.social import word_ngram_counts
from lexmill.operators.conflation import conflate
from lexmill.operators.metrics import roc_auc
from lexmill.operators.vocabulary import count_occurrences
from lexmill.operators.weighting import fit_idf, tfidf
from lexmill.plans import lookups
from lexmill.plans.arrays import tree_sum
from lexmill.plans.lookups import lookup, lookup_elements
from lexmill.plans.packing import split_for_broadcast, repartition_by_size
from lexmill.plans.ranking import (
    number_rows,
    number_rows_per_group,
    top_per_group,
    top_rows,
)
from lexmill.plans.staging import measure, get_shared_folder, stage
from tests.support import (
    assert_same_rows,
    assert_scalable_plans,
    auc,
    get_physical_plan,
    recorded_plans,
    rows,
)


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, of which a third have key 0 and some have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 100 != 1, F.col("id") % 500
    )
    return spark.range(3000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(600).select(
        (F.col("id") % 300).alias("key"), F.col("id").alias("value")
    )
    assert_same_rows(
        lookup(skewed, lookup_df, "key", how), rows(skewed.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_is_distributed_across_partitions(spark, skewed, no_broadcast, hot_key):
    joined_df = lookup(
        skewed.replace(0, hot_key, "key"), spark.range(500).toDF("key"), "key", "left"
    )
    hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).where(
        F.col("key").eqNullSafe(hot_key)
    )
    assert max(count for _, count in rows(hot_key_df.groupBy("task").count())) < 400


def test_lookup_broadcasts_only_tables_within_size_limit(spark, skewed, request):
    lookup_df = spark.range(500).toDF("key")
    assert "SortMergeJoin" not in get_physical_plan(lookup(skewed, lookup_df, "key"))
    request.getfixturevalue("no_broadcast")
    assert "SortMergeJoin" in get_physical_plan(lookup(skewed, lookup_df, "key"))


@pytest.mark.parametrize("settings", ["spark", "no_broadcast"])
def test_element_lookup_preserves_order_nulls_and_other_columns(
    spark, request, settings
):
    request.getfixturevalue(settings)
    documents = spark.createDataFrame(
        [(1, "x", ["b", None, "z", "a"]), (2, None, []), (3, "y", None)],
        "id int, note string, words array<string>",
    )
    lookup_df = spark.createDataFrame([("a", 1), ("b", 2)], "word string, code int")
    result = lookup_elements(
        documents, ["id"], "words", lookup_df, on="word", value="code", into="words"
    )
    assert_same_rows(
        result, [(1, "x", [2, None, None, 1]), (2, None, []), (3, "y", None)]
    )


def test_element_lookup_on_a_very_long_array(spark):
    documents = spark.range(1).withColumn("numbers", F.sequence("id", F.lit(300_000)))
    lookup_df = spark.range(5).select(
        F.col("id").alias("number"), (-F.col("id")).alias("code")
    )
    ((_, numbers, codes),) = rows(
        lookup_elements(
            documents,
            ["id"],
            "numbers",
            lookup_df,
            on="number",
            value="code",
            into="codes",
        )
    )
    assert codes == [-number if number < 5 else None for number in numbers]


def test_element_lookup_over_many_batches_smaller_than_lookup_table(spark):
    documents = spark.range(75_000, numPartitions=1).selectExpr(
        "id", "if(id % 9 = 0, null, array(id)) AS numbers"
    )
    lookup_df = spark.range(50_000).selectExpr("id AS number", "-id AS code")
    result = lookup_elements(
        documents,
        ["id"],
        "numbers",
        lookup_df,
        on="number",
        value="code",
        into="numbers",
    )
    assert rows(result) == [
        (n, [-n if n < 50_000 else None] if n % 9 else None) for n in range(75_000)
    ]


def test_element_lookup_by_join_preserves_duplicate_rows_without_ids(
    spark, no_broadcast
):
    documents = spark.createDataFrame(
        [(["b", "a"],), (["b", "a"],), ([],)], "words array<string>"
    )
    lookup_df = spark.createDataFrame([("a", 1), ("b", 2)], "word string, code int")
    result = lookup_elements(
        documents,
        [],
        "words",
        lookup_df,
        on="word",
        value="code",
        into="words",
        finish=F.reverse,
    )
    assert sorted(rows(result)) == [([],), ([1, 2],), ([1, 2],)]


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_row_numbers_have_no_gaps(spark, size):
    numbered = number_rows(
        spark.range(size).withColumn("pad", F.md5(F.col("id").cast("string"))),
        [F.desc("id")],
        "n",
        1,
    )
    assert numbered.rows == size
    assert_same_rows(
        numbered.frame.select("id", "n"),
        [(value, size - value) for value in range(size)],
    )


def test_row_numbers_within_groups(spark, skewed):
    keyed_rows = rows(skewed.dropna())
    groups = {
        key: sorted(value for value, row_key in keyed_rows if row_key == key)
        for _, key in keyed_rows
    }
    expected = [
        (value, groups[key].index(value), len(groups[key])) for value, key in keyed_rows
    ]
    assert_same_rows(
        number_rows_per_group(skewed.dropna(), ["key"], ["id"], "n").select(
            "id", "n", "group_size"
        ),
        expected,
    )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(top_per_group(skewed, ["key"], ["id"], 200))
    assert rows(top_rows(skewed.select("id"), [-F.col("id")], 2)) == [
        (1, 2999),
        (2, 2998),
    ]


def test_plan_check_detects_unpartitioned_window_upstream_of_checkpoint(skewed):
    with recorded_plans() as plans:
        stage(top_per_group(skewed, [], ["key"], 5000))
    with pytest.raises(AssertionError):
        assert_scalable_plans(plans)


def test_small_lookup_tables_are_applied_without_shuffle(spark, request):
    sentences = spark.range(50).withColumn(
        "tokens", F.split(F.format_string("a b a w%d", F.col("id") % 7), " ")
    )
    lemmas = spark.createDataFrame(
        [("a", "A"), ("w1", "W")], "form string, base string"
    )

    def apply_lookups():
        weights = tfidf(
            sentences, ["id"], "tokens", fit_idf(sentences.where("id < 3"), "tokens")
        )
        return conflate(sentences, ["id"], "tokens", lemmas, "lemmas"), weights

    broadcast_results = apply_lookups()
    assert not any(
        "Exchange" in get_physical_plan(result) for result in broadcast_results
    )
    request.getfixturevalue("no_broadcast")
    for joined_df, expected_df in zip(apply_lookups(), broadcast_results):
        assert_same_rows(joined_df, rows(expected_df))


def test_roc_auc_aggregates_sorted_ranges_without_window(spark, no_broadcast):
    scored_df = spark.range(150_000).selectExpr(
        "id % 3 AS run", "int(id < 500) AS label", "id * id % 99991 AS score"
    )
    auc_df = roc_auc(scored_df, "label", "score", ["run"])
    assert "Window" not in get_physical_plan(auc_df)
    for run, _, _, actual_auc in rows(auc_df):
        assert actual_auc == pytest.approx(
            auc(*zip(*rows(scored_df.where(f"run = {run}").drop("run"))))
        )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, edge_dir):
    assert (
        "ReadSchema: struct<post_id:bigint,scraped_at:timestamp,tweet:string>"
        in get_physical_plan(word_ngram_counts(spark, edge_dir))
    )
    assert "In(target, [0,1])" in get_physical_plan(binary_metrics(spark, edge_dir))


def test_counting_a_named_token_column_tokenizes_once(spark):
    tokenized_df = spark.range(3).select(
        tokenize(F.col("id").cast("string"), ".").alias("tokens")
    )
    assert (
        get_physical_plan(count_occurrences(tokenized_df, "tokens")).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_tree_sum_aggregates_many_partial_sums(spark):
    partial_sums = [
        (part_id, [random.Random(part_id).random(), 1.0]) for part_id in range(300)
    ]
    total = tree_sum(
        spark.createDataFrame(partial_sums, "part int, values array<double>"),
        len(partial_sums),
    )
    assert total == pytest.approx(
        np.sum([values for _, values in partial_sums], axis=0)
    )


def test_measured_size_reflects_content(spark):
    staged = stage(
        spark.range(10).select(
            F.repeat(F.lit("x"), 1000).alias("a"),
            F.array_repeat(F.lit("yy"), 100).alias("b"),
        )
    )
    assert staged.rows == 10
    assert 12_000 < staged.bytes < 40_000


def test_size_measurement_handles_special_column_names_and_nested_types(spark):
    text_expr = "repeat('x', 1000)"
    exprs = [
        text_expr,
        f"array({text_expr})",
        f"named_struct('a.b', {text_expr})",
        f"map(1, {text_expr})",
    ]
    df = (
        spark.range(3)
        .selectExpr("id", *exprs)
        .toDF("id", "meta.url", "meta.tags", "back`tick", "a map")
    )
    assert 12_000 < number_rows(df, ["id"], "n").bytes < 13_000


def test_repartition_by_size_balances_partitions(spark):
    df = spark.range(1003).withColumn(
        "size", F.when(F.col("id") < 3, 90_000).otherwise(F.col("id"))
    )
    repartitioned_df = repartition_by_size(df, "size", task_bytes=50_000)
    partition_stats = sorted(
        rows(
            repartitioned_df.groupBy(F.spark_partition_id()).agg(
                F.count("*"), F.sum("size")
            )
        )
    )
    assert [stats[1:] for stats in partition_stats[:3]] == [(1, 90_000)] * 3
    assert sum(count for _, count, _ in partition_stats) == 1003
    assert all(45_000 < size < 47_000 for _, _, size in partition_stats[3:])
    assert repartition_by_size(df.limit(0), "size", task_bytes=50_000).collect() == []


def test_each_broadcast_chunk_is_within_size_limit_or_has_one_row(spark):
    staged = stage(
        spark.range(40).selectExpr(
            "id", "repeat('x', if(id = 7, 9000, int(id * 20))) AS text"
        )
    )
    chunks = [measure(chunk) for chunk in split_for_broadcast(staged, 8000)]
    assert all(chunk.bytes <= 8000 or chunk.rows == 1 for chunk in chunks)
    assert_same_rows(
        [row for chunk in chunks for row in rows(chunk.frame)], rows(staged.frame)
    )
    assert len(list(split_for_broadcast(staged))) == 1


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_batch_of_long_lists_is_split_into_bounded_slices(monkeypatch):
    monkeypatch.setattr(lookups, "_ELEMENTS_PER_SLICE", 100)
    lists = [None, [], *([str(number)] * 30 for number in range(50))]
    batches = list(lookups._rebatch_by_elements(iter([pa.array(lists)]), 10))
    assert [values for batch in batches for values in batch.to_pylist()] == lists
    assert max(len(batch.flatten()) for batch in batches) <= 130
