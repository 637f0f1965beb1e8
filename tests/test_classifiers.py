"""Tests for linear classifiers: convergence, held-out accuracy and output files."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, NaiveBayes
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from lexmill.functions.characters import NON_WHITESPACE_RUNS
from lexmill.functions.presets import CleaningRules
from lexmill.functions.tokens import Analyzer
from lexmill.jobs import social
from lexmill.models import classifiers
from lexmill.models.authors import AuthorModel
from lexmill.models.estimators import LinearClassifier
from lexmill.models.stages import TextCleaner
from lexmill.models.vectorizers import TermCounter, TermVectorizerModel
from tests.support import (
    assert_same_rows,
    read_labelled_questions,
    read_latest_posts,
    read,
    recorded_plans,
    rows,
    get_output_path,
    read_output_csv,
)


def test_logistic_regression_converges_to_optimum_on_sparse_features(spark):
    rng = np.random.default_rng(0)
    x = (rng.random((400, 300)) < 1 / np.arange(2, 302)) * rng.lognormal(
        -1, 2, 300
    ).clip(max=2)
    y = (x @ rng.normal(size=300) + rng.normal(size=400) / 4 > 0).astype(int)
    train_df = spark.createDataFrame(
        [(int(label), Vectors.dense(row)) for label, row in zip(y, x)],
        ["label", "features"],
    )
    model = LinearClassifier("logistic", cost=2.0).fit(train_df)

    design = np.c_[x, np.ones(len(x))]
    penalty = np.diag([1 / 2.0] * 300 + [0])
    optimum = np.zeros(301)
    for _ in range(20):
        p = 1 / (1 + np.exp(-design @ optimum))
        optimum -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design + penalty,
            design.T @ (p - y) + penalty @ optimum,
        )
    assert [*model.coefficients, model.intercept] == pytest.approx(optimum, abs=0.05)


def test_pipeline_with_custom_stages_saves_and_loads(spark, tmp_path):
    train_df = spark.createDataFrame(
        [(1, "AA colour"), (2, "aa cc")], "id int, raw string"
    )
    stages = [
        TextCleaner(
            "spaced",
            CleaningRules(replacements={"colour": "bb"}),
            inputCol="raw",
            outputCol="text",
        ),
        classifiers.tokenizing(Analyzer(pattern=NON_WHITESPACE_RUNS)),
        classifiers.build_tfidf_stage(),
    ]
    Pipeline(stages=stages).fit(train_df).save(str(tmp_path / "model"))
    test_df = spark.createDataFrame(
        [(1, "colour unseen aa"), (2, None)], train_df.schema
    )
    text_features, null_features = (
        row.features.toArray()
        for row in PipelineModel.load(str(tmp_path / "model"))
        .transform(test_df)
        .sort("id")
        .collect()
    )
    assert sorted(text_features) == pytest.approx([0, 0.579739, 0.814802], abs=1e-6)
    assert not null_features.any()


def test_svm_converges_to_lower_objective_than_linear_svc(spark, caplog):
    rng, cost = np.random.default_rng(0), 10.0
    x = (rng.random((300, 200)) < 1 / np.arange(2, 202)) * rng.random(200)
    signs = np.where(x @ rng.normal(size=200) + rng.normal(size=300) / 4 > 0, 1, -1)
    labelled_rows = [(int(sign > 0), Vectors.dense(row)) for sign, row in zip(signs, x)]
    train_df = spark.createDataFrame(labelled_rows, ["label", "features"]).coalesce(1)

    def objective(model) -> float:
        weights = model.coefficients.toArray()
        return (
            weights @ weights / (2 * cost * len(x))
            + (1 - signs * (x @ weights + model.intercept)).clip(0).mean()
        )

    model = LinearClassifier("svm", cost).fit(train_df)
    assert model.summary().totalIterations > 20 and "not converged" not in caplog.text
    assert model.summary().objectiveHistory[-1] == pytest.approx(
        objective(model), rel=1e-5
    )
    assert objective(model) < objective(
        LinearSVC(regParam=1 / (cost * len(x)), standardization=False).fit(train_df)
    )
    LinearClassifier("svm", cost, maxIter=3).fit(train_df)
    assert "not converged in 3 iterations" in caplog.text


def test_tfidf_weights_are_exact_for_large_vocabulary(spark):
    terms = F.sequence(F.lit(0), 149_999 + 150_000 * F.col("id")).cast("array<string>")
    documents_df = spark.range(2).withColumn("terms", terms)
    weights = (
        classifiers.build_tfidf_stage()
        .fit(documents_df)
        .transform(documents_df)
        .where("id = 1")
        .first()[1]
        .toArray()
    )
    expected = np.repeat([1, np.log(3 / 2) + 1], 150_000)
    assert np.allclose(weights, expected / np.linalg.norm(expected), rtol=1e-9, atol=0)


def test_idf_and_log_ratios_are_saved_as_table_without_collecting(
    spark, request, tmp_path, monkeypatch
):
    counts = np.random.default_rng(0).poisson(0.6, (30, 5)) + [1, 0, 0, 0, 0]
    labels = np.arange(30) % 3 // 2
    documents = [
        (n, np.repeat(list("abcde"), counts[n]).tolist(), int(labels[n]))
        for n in range(30)
    ]
    train_df = spark.createDataFrame(
        documents, "id int, terms array<string>, label int"
    )
    # The first term appears in every document, so it exceeds maxShare and is dropped.
    idf = np.log(31 / (1 + np.count_nonzero(counts[:, 1:], axis=0))) + 1
    tfidf = (
        counts[:, 1:]
        * idf
        / np.linalg.norm(counts[:, 1:] * idf, axis=1, keepdims=True).clip(min=1e-9)
    )
    class_rates = [
        (tfidf[labels == label].sum(axis=0) + 1) / ((labels == label).sum() + 1)
        for label in (0, 1)
    ]
    log_ratios = np.log(class_rates[1] / class_rates[0])

    request.getfixturevalue("no_broadcast")
    with monkeypatch.context() as patch:
        patch.setattr(type(train_df), "toArrow", None)
        classifiers.build_tfidf_stage(maxShare=0.9, logRatios=True).fit(train_df).save(
            str(tmp_path / "model")
        )
        model = TermVectorizerModel.load(str(tmp_path / "model"))
        vectors = np.array(
            [
                row.features.toArray()
                for row in sorted(model.transform(train_df).collect())
            ]
        )
    term_ids, *fitted_weights = zip(
        *rows(model.table.frame.orderBy("term").select("term_id", "idf", "log_ratio"))
    )
    assert np.allclose(fitted_weights, [idf, log_ratios]) and np.allclose(
        vectors[:, term_ids], tfidf * log_ratios
    )


def test_fit_tokenizes_text_once(spark):
    train_df = spark.range(20).selectExpr(
        "id", "concat('word', id % 4) AS text", "int(id % 2) AS label"
    )
    with recorded_plans() as plans:
        classifiers.fit(classifiers.nb_logistic(), train_df)
    assert sum(plan.count("regexp_extract_all") for plan in plans) == 1


def test_balanced_class_weights_match_minority_oversampling(spark):
    rng = np.random.default_rng(0)
    points = [
        (int(n < 20), Vectors.dense(rng.normal(n < 20, 1, 2))) for n in range(100)
    ]
    imbalanced_df, oversampled_df = (
        spark.createDataFrame(data, ["label", "features"])
        for data in (points, points + 3 * points[:20])
    )
    # Class weighting keeps the total weight at 100, while oversampling raises it to 160, hence the cost of 1.6.
    weighted = LinearClassifier(cost=1.6, tol=1e-8, balanced=True).fit(imbalanced_df)
    expected = LinearClassifier(cost=1.0, tol=1e-8).fit(oversampled_df)
    assert [*weighted.coefficients, weighted.intercept] == pytest.approx(
        [*expected.coefficients, expected.intercept], abs=1e-3
    )


def test_multiclass_svm_predicts_highest_one_vs_rest_margin(spark):
    rng = np.random.default_rng(0)
    points = [
        (n % 3, Vectors.dense(rng.normal(np.eye(3)[n % 3], 0.3))) for n in range(90)
    ]
    train_df = spark.createDataFrame(points, ["label", "features"])
    predictions = LinearClassifier("svm").fit(train_df).transform(train_df).collect()
    binary_model = LinearClassifier("svm").fit(
        train_df.withColumn("label", F.expr("int(label = 2)"))
    )
    assert [row.rawPrediction[2] for row in predictions] == pytest.approx(
        [binary_model.predictRaw(x)[1] for _, x in points]
    )
    assert all(row.prediction == np.argmax(row.rawPrediction) for row in predictions)
    assert np.mean([row.prediction == row.label for row in predictions]) > 0.9


def test_tuning_supports_any_estimator(spark):
    train_df = spark.createDataFrame(
        [(n, ("good fine", "bad poor")[n % 2], n % 2) for n in range(20)],
        "id int, text string, label int",
    )
    counter = TermCounter(inputCol="terms", outputCol="features")
    pipeline = Pipeline(
        stages=[classifiers.tokenizing(Analyzer()), counter, NaiveBayes()]
    )
    scores = rows(
        classifiers.score_param_values(
            pipeline, train_df, train_df, "smoothing", [0.5, 2.0]
        )
    )
    correct_counts = Counter(
        value
        for value, _, label, _, probability in scores
        if label == (probability > 0.5)
    )
    assert correct_counts == {0.5: 20, 2.0: 20} and len(scores) == 40


def test_author_classifier(spark, large_dir, tmp_path):
    posts = sorted(
        (post["post_id"], post["username"])
        for post in read_latest_posts(large_dir)
        if post["username"]
    )
    (first_author, _), (second_author, class_size) = Counter(
        author for _, author in posts
    ).most_common(2)
    balanced_posts = [
        post
        for author in (first_author, second_author)
        for post in [post for post in posts if post[1] == author][:class_size]
    ]
    result = rows(
        social.author_classifier(
            spark, large_dir, new_texts=["", "HEJ hej"], output_dir=str(tmp_path)
        )
    )
    assert_same_rows([row[:2] for row in result], balanced_posts)
    is_correct = [
        author == predicted for _, author, split, predicted in result if split == "test"
    ]
    assert len(is_correct) == -(-2 * class_size // 10)
    assert np.mean(is_correct) >= 0.78

    texts_df = spark.createDataFrame(
        [(1, ""), (2, None), (3, "Hej hej")], "n int, body string"
    )
    predictions = rows(
        AuthorModel.load(str(get_output_path(spark, tmp_path, "model"))).predict(
            texts_df, "n", "body"
        )
    )
    assert len(predictions) == 3 and {row[2] for row in predictions} <= {
        first_author,
        second_author,
    }
    reported = [
        record["predicted"] for record in read_output_csv(spark, tmp_path, "new_texts")
    ]
    assert reported == [
        author for _, body, author in sorted(predictions) if body is not None
    ]


def test_author_classifier_with_three_authors(spark, large_dir, tmp_path):
    top_authors = Counter(
        post["username"] for post in read_latest_posts(large_dir) if post["username"]
    ).most_common(3)
    result = social.author_classifier(
        spark, large_dir, authors=3, output_dir=str(tmp_path)
    ).collect()
    assert Counter(row.username for row in result) == {
        author: top_authors[-1][1] for author, _ in top_authors
    }
    confusion = Counter(
        (row.username, row.predicted) for row in result if row.split == "test"
    )
    for author, _ in top_authors:
        assert confusion[author, author] > 0.6 * sum(
            confusion[author, other] for other, _ in top_authors
        )
    reported = read_output_csv(spark, tmp_path, "confusion")
    assert {
        (row["username"], row["predicted"]): int(row["n"]) for row in reported
    } == confusion

    predictions = {row.post_id: row.predicted for row in result[:100]}
    texts = [
        (post["post_id"], post["tweet"])
        for post in read_latest_posts(large_dir)
        if post["post_id"] in predictions
    ]
    model = AuthorModel.load(str(get_output_path(spark, tmp_path, "model")))
    rescored_df = model.predict(
        spark.createDataFrame(texts, "n long, body string"), "n", "body"
    )
    assert dict(rows(rescored_df.drop("body"))) == predictions
