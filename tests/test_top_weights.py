"""Test that TF-IDF weights all terms but emits rows only for the top k. Data is synthetic."""

import pytest

from lexmill.operators import weighting
from tests.support import rows


@pytest.mark.parametrize("joined", [False, True])
def test_tfidf_returns_only_top_k_terms_including_ties(spark, request, joined):
    if joined:
        request.getfixturevalue("no_broadcast")
    texts = [
        (0, list("aaabbccde")),
        (1, ["z", None]),
        (2, []),
        (3, None),
        (4, ["unknown"]),
    ]
    documents = spark.createDataFrame(texts, ["id", "terms"])
    idf = spark.createDataFrame([(term, 1.0) for term in "abcdez"], ["term", "idf"])
    full_df, top_df = (
        weighting.tfidf(documents, ["id"], "terms", idf, top=top) for top in (None, 2)
    )
    expected = [
        (0, term, tf, 1.0, tf / 19**0.5) for term, tf in zip("abc", (3, 2, 2))
    ] + [(1, "z", 1, 1.0, 1.0)]
    assert sorted(rows(top_df)) == expected and full_df.count() == 6
    assert sorted(rows(weighting.top_terms(top_df, ["id"], 2))) == sorted(
        rows(weighting.top_terms(full_df, ["id"], 2))
    )
