"""Tests for the memory budget shared by concurrent fits, and for fitting models that exceed it."""

import threading
import time
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from lexmill.functions.tokens import Analyzer
from lexmill.models import classifiers
from lexmill.models.estimators import (
    LinearClassifier,
    coefficient_table,
    training_tasks,
)
from lexmill.models.memory import (
    MODEL_BYTES_SETTING,
    reserve_memory,
    estimate_optimizer_bytes,
)
from lexmill.models.skipgram import fit_skipgram
from lexmill.plans.concurrency import run_concurrently
from lexmill.plans.staging import Measured
from tests.support import assert_same_rows, rows, settings

# The synthetic `texts` fixture has seven distinct terms.
FIT_BYTES = estimate_optimizer_bytes(7)


class ConcurrencyTracker:
    """Track the peak number of threads in `visit`. Each sleeps so that threads allowed to run concurrently overlap."""

    def __init__(self, delay_seconds: float):
        self._lock = threading.Lock()
        self._seconds = delay_seconds
        self._inside = 0
        self.most = 0

    @contextmanager
    def visit(self):
        with self._lock:
            self._inside += 1
            self.most = max(self.most, self._inside)
        time.sleep(self._seconds)
        yield
        with self._lock:
            self._inside -= 1


@pytest.fixture
def texts(spark):
    columns = (
        "id",
        "concat('aa', id % 3, ' bb', id % 4) AS text",
        "int(id % 6 < 2) AS label",
        "int(id / 20) AS fold",
    )
    return spark.range(60, numPartitions=1).selectExpr(*columns)


@pytest.fixture
def fits(monkeypatch):
    tracker = ConcurrencyTracker(0.5)
    monkeypatch.setattr(
        LogisticRegression, "_fit", tracker.visit()(LogisticRegression._fit)
    )
    return tracker


@pytest.fixture(scope="module")
def problem(spark):
    """Return a sparse feature matrix, its +1/-1 labels and the corresponding training DataFrame."""
    rng = np.random.default_rng(0)
    x = (rng.random((200, 30)) < 1 / np.arange(3, 33)) * rng.random(30)
    signs = np.where(x @ rng.normal(size=30) + rng.normal(size=200) / 4 > 0, 1, -1)
    vectors = [Vectors.sparse(30, row.nonzero()[0], row[row > 0]) for row in x]
    examples = spark.createDataFrame(
        list(zip((signs > 0).astype(int).tolist(), vectors)), ["label", "features"]
    )
    return x, signs, examples.coalesce(1)


def coefficients(spark, model) -> np.ndarray:
    """Return the intercept followed by the coefficients in feature order."""
    return np.array(
        [value for _, value in sorted(rows(coefficient_table(spark, model)))]
    )


def test_nested_thread_pools_share_one_memory_budget(spark):
    tracker = ConcurrencyTracker(0.1)

    def run_task(task_id: int) -> int:
        with reserve_memory(spark, 30, "a number"), tracker.visit():
            return task_id

    with settings(spark, {MODEL_BYTES_SETTING: 100}):
        results = run_concurrently(
            spark, lambda _: run_concurrently(spark, run_task, range(6)), range(4)
        )
    assert results == [list(range(6))] * 4 and tracker.most == 3


def test_failed_fit_releases_reserved_memory(spark):
    with settings(spark, {MODEL_BYTES_SETTING: 100}):
        for _ in range(2):
            with pytest.raises(InterruptedError), reserve_memory(
                spark, 100, "everything"
            ):
                raise InterruptedError


def test_folds_fit_serially_under_tight_budget_and_match_standalone_fit(
    spark, texts, fits
):
    pipeline = classifiers.on_tfidf(
        LogisticRegression(regParam=0.1, maxIter=5), Analyzer()
    )
    with settings(spark, {MODEL_BYTES_SETTING: FIT_BYTES}):
        scores = classifiers.score_out_of_fold(pipeline, texts, 3)
    assert fits.most == 1
    standalone_scores = classifiers.score(
        classifiers.fit(pipeline, texts.where("fold <> 1")), texts.where("fold = 1")
    )
    assert_same_rows(
        scores.where("fold = 1"), rows(standalone_scores.select(scores.columns))
    )


def test_memory_check_accounts_for_optimizer_state(spark, texts):
    assert FIT_BYTES > 20 * 8 * 7
    with settings(spark, {MODEL_BYTES_SETTING: FIT_BYTES - 1}):
        with pytest.raises(ValueError, match="7 features"):
            classifiers.fit(
                classifiers.on_tfidf(LogisticRegression(), Analyzer()), texts
            )


def test_skipgram_vectors_do_not_consume_memory_budget(spark, texts):
    sentences = texts.select(F.split("text", " ").alias("words"))
    with settings(spark, {MODEL_BYTES_SETTING: 0}):
        assert (
            fit_skipgram(
                sentences, "words", 300, window=1, passes=1, seed=0, min_blocks=1
            ).count()
            == 7
        )


def test_table_backed_svm_reaches_mllib_objective(spark, problem):
    x, signs, examples = problem

    def compute_objective(model) -> float:
        intercept, *weights = coefficients(spark, model)
        return (
            np.dot(weights, weights) / 2
            + (1 - signs * (x @ weights + intercept)).clip(0).sum()
        )

    with settings(spark, {MODEL_BYTES_SETTING: 1}):
        model = LinearClassifier("svm", tol=0.005).fit(examples)
    assert compute_objective(model) < 1.01 * compute_objective(
        LinearClassifier("svm").fit(examples)
    )
    assert "probability" not in model.transform(examples).columns


def test_input_size_per_training_task_is_bounded(spark):
    df = spark.range(1)
    cores = spark.sparkContext.defaultParallelism
    assert training_tasks(Measured(df, 1, 2**10)) == 1
    assert training_tasks(Measured(df, 1, cores * 2**26)) == cores
    for size in (cores * 2**30, cores * 2**36):
        assert size / training_tasks(Measured(df, 1, size)) <= 2**28
