"""Tests for the lifecycle of data staged on disk during model fitting. All test data is synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.ml.classification import LogisticRegression

from lexmill.functions.tokens import Analyzer
from lexmill.models import classifiers, estimators
from lexmill.models.estimators import LinearClassifier
from lexmill.plans import staging
from tests.support import rows


@pytest.fixture
def texts(spark, monkeypatch):
    monkeypatch.setattr(estimators, "_MOST_CHECKPOINTED_TEXT_BYTES", 100)
    columns = (
        "id",
        "concat('aa', id % 2, ' bb', id % 3) AS text",
        "int(id % 2) AS label",
    )
    return spark.range(30, numPartitions=1).selectExpr(*columns)


def list_staged_tables(spark) -> set[Path]:
    return set(Path(urlparse(staging.get_shared_folder(spark)).path).glob("table-*"))


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_staged_terms_are_deleted_before_classifier_is_fitted(
    spark, texts, monkeypatch
):
    existing_tables = list_staged_tables(spark)
    new_tables_at_fit = []
    fit_staged = LinearClassifier._fit_staged

    def spy(classifier, training):
        new_tables_at_fit.append(list_staged_tables(spark) - existing_tables)
        return fit_staged(classifier, training)

    monkeypatch.setattr(LinearClassifier, "_fit_staged", spy)
    model = classifiers.fit(classifiers.tfidf_svm(Analyzer()), texts)
    assert new_tables_at_fit == [set()]
    assert all(
        (row.margin > 0) == row.label
        for row in classifiers.score(model, texts).collect()
    )


def test_staged_terms_are_retained_when_classifier_may_read_them_later(spark, texts):
    existing_tables = list_staged_tables(spark)
    classifiers.fit(
        classifiers.on_tfidf(LogisticRegression(maxIter=1), Analyzer()), texts
    )
    assert len(list_staged_tables(spark) - existing_tables) == 1


def test_table_stored_at_explicit_path_is_not_deleted(spark, tmp_path):
    stored_df = staging.store(spark.range(3, numPartitions=1), str(tmp_path / "kept"))
    staging.delete_scratch_table(stored_df)
    assert rows(stored_df) == [(0,), (1,), (2,)]
