import math
import random
from collections import Counter

import numpy as np
import pytest

from lexmill.llm import jobs
from lexmill.llm.language_id import fit_language_identifier
from tests.llm.conftest import (
    EDGE_CASE_TEXTS,
    PLAIN_TEXT,
    assert_preserves_other_columns,
)
from tests.support import read, rows, override_tables

SCHEMA = "text string, lang string"


def make_synthetic_text(alphabet: str, seed: int) -> str:
    """Generate a text of random words over the given alphabet."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(60)
    )


@pytest.fixture(scope="module")
def examples(spark):
    alphabets = [
        ("aeiklmn", "two-scripts"),
        ("аеиклмн", "two-scripts"),
        ("ouprstw", "other"),
    ]
    texts = [
        (make_synthetic_text(alphabet, seed), lang)
        for alphabet, lang in alphabets
        for seed in range(30)
    ]
    return spark.createDataFrame(
        [*texts, (PLAIN_TEXT, "en"), (None, "null"), ("123", "digits"), ("zzz", None)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_identifier(examples)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    true_langs = {doc["doc_id"]: doc["lang"] for doc in read(sample_dir, "documents")}
    result = jobs.identify_languages(spark, sample_dir).collect()
    held_out = [row for row in result if row.held_out]
    assert len(result) == len(true_langs) and 0.15 < len(held_out) / len(result) < 0.25
    assert np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out]) > 0.98
    assert all(0 <= row.score <= 1 for row in result)
    assert np.mean([row.rejected for row in result]) < 0.002


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    before = jobs.identify_languages(spark, sample_dir).collect()
    held_out_ids = {row.doc_id for row in before if row.held_out}
    docs = [
        doc | {"lang": "xx"} if doc["doc_id"] in held_out_ids else doc
        for doc in read(sample_dir, "documents")
    ]
    after = jobs.identify_languages(
        spark, override_tables(sample_dir, tmp_path, documents=docs[::-1])
    ).collect()
    assert sorted(after) == sorted(before)


def test_scores_match_reference_tfidf_cosine_similarity(spark):
    train_rows = [
        (make_synthetic_text(alphabet, seed)[:40], alphabet)
        for alphabet in ("abc", "bcd")
        for seed in range(8)
    ]
    test_rows = [
        (make_synthetic_text(alphabet, 99)[:60].upper(), None)
        for alphabet in ("ab", "bcd", "abcd")
    ]

    def count_ngrams(text: str) -> Counter:
        padded = f" {' '.join(text.lower().split())} "
        ngrams = (
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
        return Counter(ngram for ngram in ngrams if ngram != " ")

    def l2_normalize(weights: dict) -> Counter:
        return Counter(
            {
                ngram: weight / math.hypot(*weights.values())
                for ngram, weight in weights.items()
            }
        )

    def vectorize(text: str) -> Counter:
        counts = count_ngrams(text).items()
        return l2_normalize(
            {
                ngram: (1 + math.log(tf)) * (math.log(17 / (1 + doc_freq[ngram])) + 1)
                for ngram, tf in counts
            }
        )

    doc_freq = Counter(ngram for text, _ in train_rows for ngram in count_ngrams(text))
    vector_sums = {
        name: sum(
            (vectorize(text) for text, lang in train_rows if lang == name), Counter()
        )
        for name in ("abc", "bcd")
    }
    model = fit_language_identifier(
        spark.createDataFrame(train_rows, SCHEMA), centroids_per_language=1
    )
    for row in model.identify(spark.createDataFrame(test_rows, SCHEMA)).collect():
        similarities = {
            name: sum(
                l2_normalize(vector_sums[name])[n] * x
                for n, x in vectorize(row.text).items()
            )
            for name in vector_sums
        }
        assert row.lang_pred == max(similarities, key=similarities.get)
        assert row.score == pytest.approx(similarities[row.lang_pred], abs=1e-5)


def test_multi_script_language_needs_multiple_centroids(spark, examples, model):
    test_df = spark.createDataFrame(
        [
            (make_synthetic_text(alphabet, 99), None)
            for alphabet in ("aeiklmn", "аеиклмн")
        ],
        SCHEMA,
    )
    multi_centroid_rows = model.identify(test_df).collect()
    single_centroid_rows = (
        fit_language_identifier(examples, centroids_per_language=1)
        .identify(test_df)
        .collect()
    )
    assert [row.lang_pred for row in multi_centroid_rows] == ["two-scripts"] * 2
    assert (
        min(row.score for row in multi_centroid_rows)
        > max(row.score for row in single_centroid_rows) + 0.15
    )


def test_rejects_outliers_but_not_short_texts(spark, model):
    test_df = spark.createDataFrame(
        [(make_synthetic_text("αβγδεζη", 1), None), ("kale mina", None)], SCHEMA
    )
    outlier_row, short_row = model.identify(test_df).collect()
    assert outlier_row.rejected and outlier_row.lang_pred in model.languages
    assert not short_row.rejected and short_row.lang_pred == "two-scripts"


def test_document_frequencies_cover_rows_outside_the_sample(examples, model):
    assert set(model.languages) == {"en", "other", "two-scripts"}
    assert np.array_equal(
        fit_language_identifier(examples, examples_per_language=5).idf, model.idf
    )


def test_sampling_keeps_languages_with_only_duplicate_texts(spark):
    duplicates_df = spark.range(3000).selectExpr(
        "concat('word ', chr(97 + id % 3)) AS text", "concat('l', id % 3) AS lang"
    )
    assert fit_language_identifier(
        duplicates_df, examples_per_language=5
    ).languages == ["l0", "l1", "l2"]


def test_ties_are_broken_by_language_name(spark):
    tied_df = spark.createDataFrame([("same words", "b"), ("same words", "a")], SCHEMA)
    assert rows(
        fit_language_identifier(tied_df).identify(tied_df).select("lang_pred")
    ) == [("a",), ("a",)]


def test_edge_case_rows(awkward_docs, model):
    result = model.identify(awkward_docs)
    assert_preserves_other_columns(result, "score")
    actual = rows(result.select("doc_id", "lang_pred", "score", "rejected"))
    assert len(actual) == len(EDGE_CASE_TEXTS)
    assert [row for row in actual if row[1] == "und"] == [
        (doc_id, "und", 0.0, True) for doc_id in (1, 2, 3, 4)
    ]


def test_empty_tables(awkward_docs, no_docs, model):
    assert model.identify(no_docs).collect() == []
    result = (
        fit_language_identifier(no_docs, language="key")
        .identify(awkward_docs)
        .collect()
    )
    assert {(row.lang_pred, row.score) for row in result} == {("und", 0.0)}
    assert [row.doc_id for row in result if row.rejected] == [1, 2, 3, 4]
