"""Test how many times training examples are read before fitting. Data is synthetic."""

import pytest
from pyspark.sql import functions as F

from lexmill.models import estimators
from tests.support import assert_same_rows


@pytest.fixture
def texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(estimators, "_MOST_CHECKPOINTED_TEXT_BYTES", 100)
    path = str(tmp_path / "100% made up")
    spark.range(20, numPartitions=2).selectExpr(
        "id", "concat('aa ', id) AS text"
    ).write.parquet(path)
    return spark.read.parquet(path)


def tokenize(examples):
    return examples.select("id", F.split("text", " ").alias("terms"))


def test_large_input_is_shuffled_once(spark, texts):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    terms_df = estimators.stage_terms(
        texts.withColumn("text", count_reads("text")).repartition(3, "id"), tokenize
    )
    assert_same_rows(terms_df, [(n, ["aa", str(n)]) for n in range(20)])
    assert read_count.value == 20


def test_large_input_without_examples_raises(texts):
    with pytest.raises(ValueError, match="no labelled examples"):
        estimators.stage_terms(texts.where("id < 0"), tokenize)
