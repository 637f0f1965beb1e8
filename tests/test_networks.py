"""Tests for the categorizer and for classifiers trained on dense features and word vectors."""

from collections import Counter

import numpy as np
import pytest
from lexmill.operators.splits import oversample
from lexmill.plans.lookups import BROADCAST_SETTING
from tests.support import (
    read_labelled_questions,
    read,
    rows,
)


def test_oversample_balances_classes_without_dropping_rows(spark):
    examples = spark.range(14).selectExpr("id", "int(id < 3) AS label")
    row_counts = Counter(rows(oversample(examples, "id", "label", seed=0)))
    assert sorted((label, n) for (_, label), n in row_counts.items()) == [
        (0, 1)
    ] * 11 + [(1, 3), (1, 4), (1, 4)]
