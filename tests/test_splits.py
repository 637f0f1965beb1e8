"""Test that random splits have exact sizes, are deterministic for a seed and do not depend on input layout."""

from collections import Counter

import numpy as np
import pytest

from lexmill.jobs import profiling, splitting
from lexmill.operators import splits
from tests.support import (
    assert_same_rows,
    read_labelled_questions,
    read,
    rows,
    override_tables,
)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (splitting.stratified_split, "questions"),
        (splitting.stratified_folds, "questions"),
        (splitting.shuffled_holdout_batches, "questions"),
        (profiling.sample_documents, "documents"),
    ],
)
def test_result_depends_on_seed_not_row_order(spark, edge_dir, tmp_path, job, table):
    result = rows(job(spark, edge_dir))
    assert_same_rows(
        job(
            spark,
            override_tables(edge_dir, tmp_path, **{table: read(edge_dir, table)[::-1]}),
        ),
        result,
    )
    assert set(rows(job(spark, edge_dir, seed=3))) != set(result)


def test_stratified_split_preserves_class_proportions(spark, data_dir):
    class_sizes = Counter(
        question["target"] for question in read_labelled_questions(data_dir)
    )
    counts = Counter(
        row[1:] for row in rows(splitting.stratified_split(spark, data_dir))
    )
    for target, size in class_sizes.items():
        assert (counts[target, "train"], counts[target, "validation"]) == (
            size * 4 // 5,
            size - size * 4 // 5,
        )


def test_singleton_class_has_no_training_example(spark):
    examples = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "b")], "id int, label string"
    )
    assert_same_rows(
        splits.split_in_order(examples, ["id"], 0.8, by=["label"]),
        [(1, "a", "test"), (2, "b", "train"), (3, "b", "test")],
    )
    assert_same_rows(
        splits.split_in_order(examples.limit(1), ["id"], 0.8), [(1, "a", "test")]
    )


def test_folds_are_balanced_disjoint_and_complete(spark, data_dir):
    folds_df = splitting.stratified_folds(spark, data_dir)
    questions = read_labelled_questions(data_dir)
    counts = Counter(row[1:] for row in rows(folds_df))
    for target in (0, 1):
        assert np.ptp([counts[target, fold] for fold in range(5)]) <= 1
    for train_df, validation_df in splits.iter_fold_splits(folds_df, 5):
        assert_same_rows(
            train_df.union(validation_df).select("qid"),
            [(question["qid"],) for question in questions],
        )


def expected_batches(num_rows: int) -> list[int]:
    batch_ids, batch_id = [], 0
    while len(batch_ids) < num_rows:
        batch_ids += [batch_id] * int(min(32, 4 * 1.001**batch_id))
        batch_id += 1
    return batch_ids[:num_rows]


def test_shuffled_holdout(spark, sample_dir):
    input_order = {
        question["qid"]: position
        for position, question in enumerate(read_labelled_questions(sample_dir))
    }
    result = sorted(
        rows(splitting.shuffled_holdout_batches(spark, sample_dir)),
        key=lambda row: row[2],
    )
    num_rows = len(input_order)
    num_train = len(input_order) * 4 // 5
    assert [row[2] for row in result] == list(range(num_rows))
    assert [row[3:] for row in result] == [
        ("train", batch_id) for batch_id in expected_batches(num_train)
    ] + [("holdout", None)] * (num_rows - num_train)
    assert (
        abs(np.corrcoef(range(num_rows), [input_order[row[0]] for row in result])[0, 1])
        < 0.1
    )


def test_batch_size_compounds_up_to_maximum(spark):
    assert_same_rows(
        spark.range(40_000).select("id", splits.compounding_batch_number("id")),
        enumerate(expected_batches(40_000)),
    )


def test_class_weights_balance_classes(spark):
    assert splits.class_weights(
        spark.createDataFrame([(0,), (0,), (0,), (1,)], "label int"), "label"
    ) == (2 / 3, 2)


def test_one_hot_encodes_labels(spark):
    label_map = (
        spark.range(1, 2).select(splits.one_hot_label_map("id", ["0", "1"])).first()[0]
    )
    assert label_map == {"0": False, "1": True}


def test_sample_documents_returns_full_text(spark, data_dir):
    texts = {
        document["doc_id"]: document["text"] for document in read(data_dir, "documents")
    }
    result = sorted(rows(profiling.sample_documents(spark, data_dir)))
    assert [row[:2] for row in result] == [
        (mode, position) for mode in ("first", "random") for position in range(1, 6)
    ]
    assert [row[2] for row in result[:5]] == sorted(texts)[:5]
    assert len({row[2] for row in result[5:]}) == 5
    assert all(text == texts[doc_id] for _, _, doc_id, text in result)
