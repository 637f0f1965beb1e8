"""Test that training sample size is bounded regardless of text length. All texts are synthetic."""

import numpy as np
from pyspark.sql import functions as F

from lexmill.llm.language_id import fit_language_identifier
from lexmill.llm.samples import take_within_budget
from lexmill.llm.toxicity import fit_toxicity_model
from tests.support import assert_same_rows, rows


def test_takes_rows_per_group_until_budget_is_reached(spark):
    sizes = {
        "even": [5, 5, 5],
        "long first": [100, 1],
        "long last": [9, 100, 0],
        "short": [1, 0, 2],
    }
    input_rows = [
        (group, pos, size)
        for group, group_sizes in sizes.items()
        for pos, size in enumerate(group_sizes)
    ]
    df = spark.createDataFrame(input_rows[::-1], "group string, place int, size long")
    sample_df = take_within_budget(df, "group", ["place"], "size", 10)
    assert_same_rows(
        sample_df, [row for row in input_rows if sum(sizes[row[0]][: row[1]]) < 10]
    )
    assert_same_rows(
        take_within_budget(df, "group", ["place"], "size", 0),
        [row for row in input_rows if row[1] == 0],
    )


def test_byte_budget_limits_clustering_sample_without_truncating_texts(spark):
    long_rows = [("long", f"{letter}{letter}ab " * 2000) for letter in "cdefghij"]
    short_rows = [("short", word) for word in ("klm", "nop", "qrs", "tuv")]
    docs = spark.createDataFrame(long_rows + short_rows, "lang string, text string")
    bounded_model = fit_language_identifier(
        docs, centroids_per_language=8, bytes_per_language=15_000
    )
    assert bounded_model.languages == ["long"] * 2 + ["short"] * 4
    assert np.array_equal(bounded_model.idf, fit_language_identifier(docs).idf)
    predictions = rows(
        bounded_model.identify(docs).select(
            "lang", "lang_pred", F.col("score") > 0.9999
        )
    )
    assert all(lang == predicted for lang, predicted, _ in predictions)
    assert sum(is_centroid for *_, is_centroid in predictions) == 6


def test_toxicity_term_budget_matches_equivalent_example_limit(spark):
    posts = [
        (doc_id, f"{'bah' if doc_id % 4 == 0 else 'yes'} {doc_id}", doc_id % 4 == 0)
        for doc_id in range(400)
    ]
    docs = spark.createDataFrame(posts, "doc_id long, text string, toxic boolean")
    term_limited_model = fit_toxicity_model(docs, docs, terms_per_class=2 * 50)
    row_limited_model = fit_toxicity_model(docs, docs, examples_per_class=50)
    assert len(term_limited_model.terms) == 2 + 2 * 50
    assert (
        term_limited_model.terms.equals(row_limited_model.terms)
        and term_limited_model.machine.bias == row_limited_model.machine.bias
    )
