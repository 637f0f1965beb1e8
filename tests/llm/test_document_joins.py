"""Tests for joining results back to documents when they are too large to broadcast but fit a Bloom filter."""

import pytest
from pyspark.sql import functions as F

from lexmill.llm.bloom import BloomFilter
from lexmill.llm.rows import document_key, join_document_results
from lexmill.plans.lookups import BROADCAST_SETTING
from lexmill.plans.staging import measure, stage
from tests.llm.conftest import assert_preserves_other_columns
from tests.support import assert_same_rows, get_physical_plan, rows, settings


def test_bloom_filter_fits_size_limit_with_no_false_negatives_and_few_false_positives(
    spark,
):
    numbers_df = spark.range(20_000).selectExpr(
        "id AS key", "'mine' AS word", "'mine' AS bits"
    )
    keys = measure(numbers_df.where("key % 10 = 0"))
    with settings(spark, {BROADCAST_SETTING: 4096}):
        bloom = BloomFilter.of(keys, "key")
        assert BloomFilter.of(measure(numbers_df), "key") is None
    candidates, non_matches = (
        {row[0] for row in rows(df)} for df in bloom.sift(numbers_df, "key")
    )
    assert measure(bloom.table).bytes <= 4096
    assert candidates >= set(range(0, 20_000, 10)) and len(candidates) < 3000
    assert non_matches == set(range(20_000)) - candidates


@pytest.mark.parametrize("how", ["left", "semi", "anti"])
def test_bloom_filter_join_matches_broadcast_join(spark, awkward_docs, how):
    join_key = document_key("doc_id", "text")
    subset_df = awkward_docs.where("doc_id IS NULL OR doc_id IN (1, 7)")
    results = stage(
        subset_df.select(join_key.alias("key"), F.lit("found").alias("note")).distinct()
    )
    expected_df = join_document_results(awkward_docs, join_key, results, how)
    with settings(spark, {BROADCAST_SETTING: 32}):
        actual_df = join_document_results(awkward_docs, join_key, results, how)
    assert (
        "bit_or" in get_physical_plan(actual_df)
        and actual_df.columns == expected_df.columns
    )
    assert_preserves_other_columns(actual_df)
    assert_same_rows(actual_df, rows(expected_df))
