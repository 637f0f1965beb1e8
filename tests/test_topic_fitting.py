"""Compare topic fitting that keeps documents in their partitions with MLlib's LDA. Data is synthetic."""

import pickle

import numpy as np
import pytest
from pyspark.ml.clustering import LDA

from lexmill.models import topic_fitting, topics
from lexmill.models.topics import TopicModel
from lexmill.plans import sparse_blocks
from tests.support import settings


@pytest.mark.parametrize("use_idf", [False, True])
def test_topics_match_mllib_without_building_document_graph(
    spark, monkeypatch, use_idf
):
    terms_expr = (
        "array('all', string(id % 7), string(id % 11), string(id * id % 31)) AS terms"
    )
    documents = spark.range(300, numPartitions=2).selectExpr("id", terms_expr)
    with monkeypatch.context() as patch, settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 40}
    ):
        patch.setattr(LDA, "_fit", None)
        patch.setattr(topics, "training_tasks", lambda *_: 2)
        patch.setattr(sparse_blocks, "_ENTRIES_PER_BLOCK", 400)
        model = TopicModel.fit(
            documents,
            ["id"],
            "terms",
            3,
            max_terms=100,
            seed=5,
            use_idf=use_idf,
            passes=13,
        )

    lda = LDA(k=3, seed=5, maxIter=13, optimizer="em", docConcentration=[1.01])
    mllib_model = lda.fit(model.documents).toLocal()
    assert model.lda.topicsMatrix().toArray() == pytest.approx(
        mllib_model.topicsMatrix().toArray(), rel=1e-9
    )
    actual_df, expected_df = (
        m.transform(model.documents).select("topicDistribution")
        for m in (model.lda, mllib_model)
    )
    assert np.array(actual_df.collect()) == pytest.approx(
        np.array(expected_df.collect()), rel=1e-9
    )


def test_expected_counts_use_numpy_add_at_fast_path(monkeypatch):
    block = sparse_blocks.SparseBlock(
        {}, np.array([2, 1]), np.array([0, 1, 1]), np.array([1.0, 2.0, 4.0]), 2
    )
    topic_weights = pickle.loads(pickle.dumps(np.ones((2, 3))))
    original_add = np.add
    dtype_checks = []

    class AddSpy:
        reduceat = original_add.reduceat

        @staticmethod
        def at(sums, indices, values):
            dtype_checks.append(values.dtype is np.dtype(float))
            original_add.at(sums, indices, values)

    with monkeypatch.context() as patch:
        patch.setattr(np, "add", AddSpy)
        _, term_counts = topic_fitting._compute_expected_counts(
            [block], [topic_weights]
        )
    assert term_counts.tolist() == [[0.5, 3.0]] * 2 and dtype_checks == [True, True]


def test_mixtures_match_mllib_without_per_document_inference(spark, monkeypatch):
    terms_expr = "concat(array('all'), slice(transform(sequence(1, 9), n -> string(id * n % 37)), 1, int(id % 10))) AS terms"
    documents = spark.range(200, numPartitions=2).selectExpr("id", terms_expr)
    model = TopicModel.fit(
        documents, ["id"], "terms", 3, max_terms=100, seed=5, use_idf=True, passes=4
    )
    mllib_rows = sorted(
        model.lda.transform(model.documents).select("id", "topicDistribution").collect()
    )
    expected = np.array(
        [mixture if mixture.numNonzeros() else [1 / 3] * 3 for _, mixture in mllib_rows]
    )
    monkeypatch.setattr(type(model.lda), "_transform", None)
    actual_rows = sorted(model.mixtures().select("id", "mixture").collect())
    assert np.array([mixture for _, mixture in actual_rows]) == pytest.approx(
        expected, abs=1e-9
    )
