"""Tests for wide linear models whose dense gradients would strain disk and driver memory. Data is synthetic."""

import pytest
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.linalg import Vectors

from lexmill.functions.tokens import Analyzer
from lexmill.models import classifiers, estimators
from lexmill.models.estimators import LinearClassifier
from tests.support import assert_same_rows, rows

WIDE_NUM_FEATURES = 300_000


def examples(spark, num_features: int, num_classes: int = 2):
    """Build labelled examples where each class has its own indicator feature at the end of the vector."""
    data = [
        (
            n % num_classes,
            Vectors.sparse(
                num_features, {0: 1.0, num_features - 1 - n % num_classes: 1.0}
            ),
        )
        for n in range(12)
    ]
    return spark.createDataFrame(data, ["label", "features"]).coalesce(1)


def predicts_all_labels(model, labelled_df) -> bool:
    return all(
        row.prediction == row.label for row in model.transform(labelled_df).collect()
    )


@pytest.fixture
def without_mllib(monkeypatch):
    monkeypatch.setattr(LogisticRegression, "_fit", None)
    monkeypatch.setattr(LinearSVC, "_fit", None)


def test_large_corpus_terms_are_staged_as_parquet_with_same_scores(spark, monkeypatch):
    columns = (
        "id",
        "concat('aa', id % 3, ' bb', id % 4) AS text",
        "int(id % 6 < 2) AS label",
    )
    texts_df = spark.range(60, numPartitions=1).selectExpr(*columns)
    pipeline = classifiers.tfidf_logistic(Analyzer())
    expected = rows(classifiers.score(classifiers.fit(pipeline, texts_df), texts_df))
    monkeypatch.setattr(estimators, "_MOST_CHECKPOINTED_TEXT_BYTES", 100)
    assert classifiers._tokenize(pipeline, texts_df)[1].inputFiles()
    assert_same_rows(
        classifiers.score(classifiers.fit(pipeline, texts_df), texts_df), expected
    )


def test_wide_svm_avoids_dense_gradients(spark, without_mllib):
    labelled_df = examples(spark, WIDE_NUM_FEATURES)
    assert predicts_all_labels(
        LinearClassifier("svm", maxIter=2).fit(labelled_df), labelled_df
    )
