import dataclasses
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from lexmill.llm import jobs
from lexmill.llm.factorization_machine import (
    Examples,
    FactorizationMachine,
    fit_factorization_machine,
)
from lexmill.llm.toxicity import _hash_terms, fit_toxicity_model
from tests.llm.conftest import EDGE_CASE_TEXTS, assert_preserves_other_columns
from tests.support import auc, read, rows, override_tables

SCHEMA = "doc_id long, text string, toxic int"


def make_interaction_posts(spark, doc_ids: range):
    """Build synthetic posts where each fictional slur offends one of two groups, so no single word predicts the label."""
    posts = []
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        slur, group = rng.randrange(2), rng.randrange(2)
        filler = " ".join(f"w{rng.randrange(40)}" for _ in range(8))
        posts.append(
            (
                doc_id,
                f"{('zib', 'vok')[slur]} {filler} {('elf', 'orc')[group]}",
                int(slur == group),
            )
        )
    return spark.createDataFrame(posts, SCHEMA)


def make_insult_posts(spark, count: int):
    """Build synthetic posts where every tenth post contains a fictional insult."""
    posts = [
        (
            n,
            f"note {n} w{n % 7} " + ("Grobnik" if n % 10 == 0 else ""),
            int(n % 10 == 0),
        )
        for n in range(count)
    ]
    return spark.createDataFrame(posts, SCHEMA)


def zero_out_factors(model):
    return dataclasses.replace(
        model,
        machine=dataclasses.replace(model.machine, factors=0 * model.machine.factors),
    )


def test_classifies_held_out_documents(spark, large_dir):
    true_labels = {row["doc_id"]: row["toxic"] for row in read(large_dir, "labels")}
    result = jobs.score_toxicity(spark, large_dir).collect()
    assert len(result) == len(read(large_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in result
    )
    eval_rows = [
        (true_labels[row.doc_id], row.score, row.predicted)
        for row in result
        if row.held_out and row.doc_id in true_labels
    ]
    labels, scores, predicted = map(np.array, zip(*eval_rows))
    assert auc(labels, scores) > 0.98
    assert predicted[labels == 1].mean() > 0.8 and predicted[labels == 0].mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    before = jobs.score_toxicity(spark, sample_dir).collect()
    held_out_ids = {row.doc_id for row in before if row.held_out}
    labels = [
        row | {"toxic": 1} if row["doc_id"] in held_out_ids else row
        for row in read(sample_dir, "labels")
    ]
    after = jobs.score_toxicity(
        spark, override_tables(sample_dir, tmp_path, labels=labels[::-1])
    ).collect()
    assert sorted(after) == sorted(before)


def test_factors_learn_interactions_that_linear_weights_cannot(spark):
    train_df = make_interaction_posts(spark, range(1500))
    test_df = make_interaction_posts(spark, range(1500, 2000))
    model = fit_toxicity_model(train_df, train_df)
    linear_model = zero_out_factors(model)
    assert (
        np.mean([row.predicted == row.toxic for row in model.score(test_df).collect()])
        > 0.98
    )
    assert auc(*zip(*rows(linear_model.score(test_df).select("toxic", "score")))) < 0.6


def test_long_range_interactions_in_full_documents_require_factors(spark, large_dir):
    rng, docs = random.Random(0), []
    for doc in read(large_dir, "documents")[:2000]:
        # Inject a fictional slur and group at opposite ends of a third of the documents.
        slur = rng.randrange(2)
        group = rng.randrange(2)
        is_injected = rng.random() < 1 / 3
        text = (
            f"{('zib', 'vok')[slur]} {doc['text']} {('elf', 'orc')[group]}"
            if is_injected
            else doc["text"]
        )
        docs.append((doc["doc_id"], text, int(is_injected and slur == group)))
    train_df, test_df = (
        spark.createDataFrame(split, SCHEMA) for split in (docs[:1500], docs[1500:])
    )
    model = fit_toxicity_model(train_df, train_df)
    assert model.score(test_df).where("predicted <> toxic").count() <= 2
    assert zero_out_factors(model).score(test_df).where("predicted = 1").isEmpty()


def test_training_visits_every_example_each_epoch_and_learns_every_term(
    monkeypatch, caplog
):
    # Term 0 perfectly predicts the class, and each example has one unique term.
    toxic = np.arange(1, 3001) % 4 == 0
    examples = Examples(
        [
            np.array([0, n] if is_toxic else [n], np.int32)
            for n, is_toxic in enumerate(toxic, 1)
        ],
        toxic,
        3001,
    )
    visit_counts = Counter()
    original_margins = FactorizationMachine.margins

    def spy_margins(machine, terms, lengths):
        visit_counts.update(
            terms[terms > 0].tolist()
            if len(machine.telling) == examples.vocabulary
            else []
        )
        return original_margins(machine, terms, lengths)

    monkeypatch.setattr(FactorizationMachine, "margins", spy_margins)
    with caplog.at_level("INFO"):
        machine = fit_factorization_machine(examples, rank=2, max_epochs=50)
    epochs = int(re.search(r"chose (\d+) of", caplog.text)[1])
    assert epochs < 50 and visit_counts == dict.fromkeys(range(1, 3001), epochs)
    assert np.array_equal(np.sign(machine.weights[1:]), 2 * toxic - 1)


def test_linear_time_margins_match_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(6, 3))
    pairwise_sum = sum(
        factors[i] @ factors[j] for i, j in itertools.combinations(range(1, 6), 2)
    )
    margins, *_ = FactorizationMachine(
        np.ones(6, bool), weights, factors.T, 0.0
    ).margins(np.arange(6), np.array([1, 0, 5]))
    assert margins == pytest.approx([weights[0], 0, weights[1:].sum() + pairwise_sum])


def test_scores_match_brute_force_sum_over_terms_and_pairs(spark):
    posts = make_insult_posts(spark, 300)
    rng = np.random.default_rng(0)
    model = fit_toxicity_model(posts, posts)
    machine = model.machine
    machine.weights, machine.factors = (
        rng.normal(0, 0.4, params.shape)
        for params in (machine.weights, machine.factors)
    )
    texts = ["GROBNIK, note 7: w3 w3!", "grobber w1 w2 unseen 12", "notes", "", None]

    def brute_force_score(text: str | None) -> float:
        hashes = {
            term
            for word in re.findall(r"\w+", text or "")
            for term in _hash_terms(word)
        }
        term_ids = [model.terms.get_loc(term) for term in hashes if term in model.terms]
        features = {
            term: 1 if machine.telling[term] else len(term_ids) ** -0.5
            for term in term_ids
        }
        margin = machine.bias + sum(
            machine.weights[term] * features[term] for term in term_ids
        )
        for i, j in itertools.combinations(term_ids, 2):
            margin += (
                machine.factors[:, i]
                @ machine.factors[:, j]
                * features[i]
                * features[j]
            )
        return 1 / (1 + np.exp(-margin))

    result = model.score(spark.createDataFrame(zip(texts), "text string")).collect()
    assert [row.score for row in result] == pytest.approx(
        list(map(brute_force_score, texts)), rel=1e-5
    )


def test_model_fit_on_sample_detects_insult_at_end_of_long_text(spark):
    posts = make_insult_posts(spark, 3000)
    model = fit_toxicity_model(posts, posts, examples_per_class=200)
    filler = "note w1 w2 " * 100_000
    test_df = spark.createDataFrame(
        [(1, filler + "GROBNIK!", None), (2, filler, None), (3, "grobniks", None)],
        SCHEMA,
    )
    assert rows(model.score(test_df).select("predicted")) == [(1,), (0,), (1,)]


def test_edge_case_rows_and_labels(spark, awkward_docs):
    label_rows = [
        (1, 0),
        (2, 0),
        (5, 0),
        (5, 1),
        (7, None),
        (8, 0),
        (8, 0),
        (10, 7),
        (None, 1),
        (404, 1),
        (-9, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    result = fit_toxicity_model(awkward_docs, labels_df).score(awkward_docs)
    assert_preserves_other_columns(result, "score")
    scores = rows(result.select("doc_id", "score"))
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 < score < 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]


def test_scores_are_constant_when_a_class_is_missing(spark, awkward_docs, no_docs):
    negative_labels_df = spark.createDataFrame(
        [(2, 0), (5, 0)], "doc_id long, toxic int"
    )
    for docs, expected in ((no_docs, 0.5), (awkward_docs, 0.25)):
        model = fit_toxicity_model(docs, negative_labels_df)
        assert {round(row.score, 9) for row in model.score(awkward_docs).collect()} == {
            expected
        }
        assert model.score(no_docs).collect() == []
