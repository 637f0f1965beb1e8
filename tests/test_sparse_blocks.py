"""Tests for iterative fitting and lookups on rows packed into blocks. Data is synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from lexmill.plans import iteration, lookups, sparse_blocks
from lexmill.plans.staging import get_shared_folder
from tests.support import assert_same_rows, get_physical_plan, rows


def test_steps_keep_one_checkpoint_recover_unpersisted_state_and_clean_up(
    spark, monkeypatch
):
    monkeypatch.setattr(iteration, "STEPS_PER_CHECKPOINT", 2)
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_paths = set(shared_dir.iterdir())
    with iteration.Steps(spark, spark.sparkContext.parallelize([(0, 0)], 1)) as steps:
        for _ in range(7):
            steps.attempt(
                sparse_blocks.shuffle_messages(
                    steps.state.mapValues(lambda n: n + 1), 1
                )
            ).count()
            steps.accept()
        assert len(set(shared_dir.iterdir()) - existing_paths) == 1
        assert steps.state.unpersist(blocking=True).collect() == [(0, 7)]
    assert not set(shared_dir.iterdir()) - existing_paths


def test_large_table_lookup_avoids_collect_list(spark, no_broadcast):
    words_expr = (
        "if(id = 5, null, array('common', string(id % 9), null, 'common')) AS words"
    )
    documents = spark.range(40, numPartitions=3).selectExpr(
        "id", "map('a', id) AS `meta.data`", words_expr
    )
    table = spark.createDataFrame(
        [("common", 1), ("3", 2), (None, 3)], "word string, code int"
    )
    result_df = lookups.lookup_elements(
        documents, ["id"], "words", table, on="word", value="code", into="words"
    )
    assert "collect_list" not in get_physical_plan(result_df)
    expected = [
        (n, [("a", n)], None if n == 5 else [1, 2 if n % 9 == 3 else None, None, 1])
        for n in range(40)
    ]
    assert_same_rows(result_df, expected)


def test_cogroup_apply_avoids_extra_python_worker(spark):
    messages = sparse_blocks.shuffle_messages(
        spark.sparkContext.parallelize([(0, "a"), (1, "b")], 2), 2
    )
    blocks = messages.mapValues(str.upper).cache()
    cogrouped = sparse_blocks.cogroup_apply(
        lambda block_id, items: [(block_id, items)], blocks, messages
    )
    assert cogrouped.collect() == [(0, ["A", "a"]), (1, ["B", "b"])]
    # One PythonRDD builds the blocks and one runs the cogroup. The rest belong to the message shuffle.
    assert (
        cogrouped.toDebugString().count(b"PythonRDD[")
        - 2 * messages.toDebugString().count(b"PythonRDD[")
        <= 2
    )
    blocks.unpersist()
