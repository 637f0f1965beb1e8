"""Compare the table-based solver (squared hinge and multinomial loss) with exact optima. Data is synthetic."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from lexmill.models.estimators import LinearClassifier, coefficient_table
from tests.support import rows

NUM_FEATURES = 12


def made_up(spark, num_classes: int):
    """Return sparse features with a leading intercept column, noisy labels and a training DataFrame.

    Some rows have no nonzero features.
    """
    rng = np.random.default_rng(1)
    x = (
        rng.random((120, NUM_FEATURES)) < 1 / np.arange(3, 3 + NUM_FEATURES)
    ) * rng.random(NUM_FEATURES)
    labels = (
        x @ rng.normal(size=(NUM_FEATURES, num_classes))
        + rng.normal(size=(120, num_classes)) / 4
    ).argmax(axis=1)
    vectors = [
        Vectors.sparse(NUM_FEATURES, row.nonzero()[0], row[row > 0]) for row in x
    ]
    train_df = spark.createDataFrame(
        list(zip(labels.tolist(), vectors)), ["label", "features"]
    ).coalesce(1)
    return np.column_stack([np.ones(len(x)), x]), labels, train_df


def solve_squared_hinge(
    x: np.ndarray, is_positive: np.ndarray, cost: float
) -> np.ndarray:
    """Return the optimal weights, intercept first.

    Repeats ridge regression on the examples inside the margin, then checks that the gradient is zero.
    """
    signs = 2.0 * is_positive - 1
    weights = np.zeros(NUM_FEATURES + 1)
    penalty = np.diag([0] + [1 / (2 * cost)] * NUM_FEATURES)
    for _ in range(50):
        in_margin = signs * (x @ weights) < 1
        weights = np.linalg.solve(
            x[in_margin].T @ x[in_margin] + penalty, x[in_margin].T @ signs[in_margin]
        )
    assert penalty @ weights == pytest.approx(
        x.T @ (signs * (1 - signs * (x @ weights)).clip(0)), abs=1e-9
    )
    return weights


def column(scored_rows, name: str) -> np.ndarray:
    return np.array([row[name] for row in scored_rows])


def test_squared_hinge_converges_to_exact_optimum_at_high_cost(spark):
    x, labels, train_df = made_up(spark, 2)
    model = LinearClassifier("squared_svm", cost=10.0, tol=1e-8).fit(train_df)
    coefficients = np.array(
        [value for _, value in sorted(rows(coefficient_table(spark, model)))]
    )
    assert coefficients == pytest.approx(
        solve_squared_hinge(x, labels == 1, 10.0), abs=0.005
    )
    assert "probability" not in model.transform(train_df).columns


def test_squared_hinge_uses_one_vs_rest_for_multiclass(spark):
    x, labels, train_df = made_up(spark, 3)
    scored_rows = (
        LinearClassifier("squared_svm", cost=0.1)
        .fit(train_df)
        .transform(train_df)
        .collect()
    )
    expected = np.column_stack(
        [x @ solve_squared_hinge(x, labels == label, 0.1) for label in range(3)]
    )
    assert column(scored_rows, "rawPrediction") == pytest.approx(expected, abs=0.005)
    assert (
        column(scored_rows, "prediction")
        == column(scored_rows, "rawPrediction").argmax(axis=1)
    ).all()
