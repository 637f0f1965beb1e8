import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lexmill.llm import jobs, jobs_sql
from lexmill.llm.interval_search import PostingLists
from lexmill.llm.lexical_search import LexicalIndex
from tests.llm.conftest import EDGE_CASE_TEXTS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    assert_scalable_plans,
    recorded_plans,
    rows,
)

DOCS = "doc_id long, text string"
ITEMS = "item_id string, text string"


def terms(text):
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_bm25(docs, queries, k, k1=8, b=75):
    doc_stats = [
        (doc_id, counts, counts.total())
        for doc_id, text in docs
        if (counts := terms(text))
    ]
    num_docs = len(doc_stats)
    total_length = sum(length for *_, length in doc_stats)
    doc_freq = Counter(term for _, counts, _ in doc_stats for term in counts)
    query_terms = defaultdict(Counter)
    for query_id, text in set(queries):
        query_terms[query_id] += terms(text)
    for query_id, query in query_terms.items():
        hits = []
        for doc_id, counts, length in doc_stats:
            length_norm, score = 100 - b + b * length * num_docs // total_length, 0
            for term in query.keys() & counts.keys():
                idf = math.floor(
                    1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1))
                )
                score += (
                    query[term]
                    * idf
                    * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
                )
            hits.append((-score, math.inf if doc_id is None else doc_id, doc_id))
        top_hits = [hit for hit in sorted(hits, key=lambda hit: hit[:2])[:k] if hit[0]]
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, _, doc_id) in enumerate(top_hits, 1)
        )


def make_posting_lists(impacts: np.ndarray) -> PostingLists:
    """Build posting lists from an impact matrix with one row per list, longest list first."""
    list_ids, doc_ids = impacts.nonzero()
    return PostingLists(
        np.bincount(list_ids), doc_ids, impacts[list_ids, doc_ids], impacts.shape[1]
    )


def track_search_steps(monkeypatch) -> list[int]:
    """Patch ``PostingLists`` and return a list that records the number of intervals split in each search step."""
    steps = []
    original_intervals = PostingLists._intervals
    monkeypatch.setattr(
        PostingLists,
        "_intervals",
        lambda *args: steps.append(args[-1].shape[1]) or original_intervals(*args),
    )
    return steps


def test_job_matches_sql(spark, sample_dir):
    with recorded_plans() as plans:
        assert_matches_sql(
            jobs.search_benchmark_items(spark, sample_dir),
            jobs_sql.BEST_MATCHING_DOCUMENTS,
            sample_dir,
        )
    assert_scalable_plans(plans)


def test_saved_index_matches_hand_computed_scores(spark, tmp_path):
    docs = spark.createDataFrame(
        [(1, "Cat_cat"), (3, "cat dog"), (2, "dog, CAT"), (4, "eel fox"), (5, "?")],
        DOCS,
    )
    LexicalIndex.build(docs, path=str(tmp_path / "index"))
    queries = spark.createDataFrame(
        [("pets", "cat"), ("twice", "fox Fox"), ("none", "owl")], ITEMS
    )
    # Four documents of average length: IDF weights are 1000 ln(10/7) and 1000 ln(10/3); impacts are 2/2.8 and 1/1.8.
    assert sorted(
        rows(LexicalIndex.load(spark, str(tmp_path / "index")).search(queries, k=2))
    ) == [
        ("pets", 1, 1, 356 * 714_285),
        ("pets", 2, 2, 356 * 555_555),
        ("twice", 1, 4, 2 * 1203 * 555_555),
    ]


def test_matches_brute_force_with_many_segments_thresholds_and_query_batches(
    spark, no_broadcast
):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(60)]

    def make_text(max_words):
        return " ".join(
            rng.choices(
                words, [1 / rank for rank in range(1, 61)], k=rng.randrange(max_words)
            )
        )

    docs = [
        (doc_id, "w0 w7 w30" if doc_id % 3 == 0 else make_text(30))
        for doc_id in rng.sample(range(900), 900)
    ]
    queries = [(f"q{i}", make_text(9)) for i in range(30)] + [("copies", "w30 w7")]
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    index = LexicalIndex.build(
        spark.createDataFrame(docs, DOCS).repartition(num_partitions),
        segment_bytes=1024,
    )
    result = index.search(
        spark.createDataFrame(queries, ITEMS),
        k=7,
        k1_tenths=12,
        b_percent=40,
        batch_bytes=4096,
    )
    assert_same_rows(result, brute_force_bm25(docs, queries, 7, k1=12, b=40))


@pytest.mark.parametrize("seed", range(20))
def test_interval_search_matches_exhaustive_scoring(seed):
    rng = np.random.default_rng(seed)
    num_docs = rng.integers(1, 700)
    k = rng.integers(1, 12)
    min_score = rng.integers(1, 30)
    impacts = rng.integers(1, 5, (9, num_docs)) * (
        rng.random((9, num_docs)) < rng.random((9, 1)) ** 2
    )
    impacts[:, 0] = 1
    impacts = impacts[np.argsort(-np.count_nonzero(impacts, axis=1))]
    list_ids = rng.permutation(9)[:5]
    weights = rng.integers(1, 6, 5)
    scores = weights @ impacts[list_ids]
    threshold = max(min_score, np.sort(scores)[-k:][0])
    result = make_posting_lists(impacts).best(list_ids, weights, k, min_score)
    assert sorted(zip(*result)) == [
        (doc_id, score) for doc_id, score in enumerate(scores) if score >= threshold
    ]


def test_score_bounds_prune_most_documents(monkeypatch):
    rng = np.random.default_rng(0)
    steps = track_search_steps(monkeypatch)
    impacts = rng.integers(1, 1000, (3, 100_000)) * (
        rng.random((3, 100_000)) < [[0.9], [0.01], [0.001]]
    )
    make_posting_lists(impacts).best(np.arange(3), np.array([1, 40, 70]), 10, 1)
    assert sum(steps) < 1000


def test_run_of_duplicates_is_split_evenly(monkeypatch):
    steps = track_search_steps(monkeypatch)
    doc_ids, _ = make_posting_lists(np.ones((1, 5000), np.int64)).best(
        np.array([0]), np.array([1]), 10, 1
    )
    assert len(doc_ids) == 5000 and len(steps) < 50


def test_edge_case_rows_as_documents_and_queries(awkward_docs):
    result = LexicalIndex.build(awkward_docs).search(
        awkward_docs, k=5, id_column="doc_id"
    )
    assert_same_rows(result, brute_force_bm25(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS, 5))


def test_empty_tables_and_texts_without_terms(spark, awkward_docs, no_docs):
    text_df, blank_df = (
        awkward_docs.where(condition)
        for condition in ("doc_id = 5", "doc_id BETWEEN 1 AND 3")
    )
    for docs, queries in (
        (no_docs, text_df),
        (text_df, no_docs),
        (blank_df, text_df),
        (text_df, blank_df),
    ):
        assert (
            LexicalIndex.build(docs).search(queries, id_column="doc_id").collect() == []
        )
