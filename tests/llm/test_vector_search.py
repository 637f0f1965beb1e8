import numpy as np
import pyarrow as pa
import pytest

from lexmill.llm import jobs, jobs_sql, vector_search
from lexmill.llm.vector_search import top_k_inner_products
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    assert_scalable_plans,
    recorded_plans,
    rows,
)

INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_knn(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    neighbors = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return neighbors


def make_sample_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    normal = rng.normal(size=(2400, 3 if kind == "few dimensions" else 16))
    unit = normal / np.linalg.norm(normal, axis=1, keepdims=True)
    vectors = {
        "few dimensions": 1000 * unit,
        "skewed lengths": 10 * unit * rng.lognormal(0, 1.5, (len(unit), 1)),
        "a third are copies": np.where(
            np.arange(len(unit))[:, None] % 3, 4 * unit, 4 * unit[0]
        ),
        "negative scores": np.where(np.arange(len(unit))[:, None] % 2000, -9, 9)
        * (abs(normal) + 1),
    }
    return vectors[kind].round().astype(np.int64)


def test_job_matches_sql_without_cross_join(spark, sample_dir):
    with recorded_plans() as plans:
        assert_matches_sql(
            jobs.search_embeddings(spark, sample_dir),
            jobs_sql.LARGEST_INNER_PRODUCTS,
            sample_dir,
        )
    assert_scalable_plans(plans)


@pytest.mark.parametrize(
    "kind",
    ["few dimensions", "skewed lengths", "a third are copies", "negative scores"],
)
def test_block_search_matches_brute_force(spark, kind):
    vectors = make_sample_vectors(kind)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), INTEGER_VECTOR_SCHEMA)
    result_df = top_k_inner_products(df.where("vec_id % 8 = 0"), df, 5, block_rows=1100)
    assert sorted(rows(result_df)) == brute_force_knn(
        vectors, range(0, len(vectors), 8), 5
    )


def test_query_batches_search_buckets_without_shuffle(spark):
    vectors = make_sample_vectors("a third are copies")[:600]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), INTEGER_VECTOR_SCHEMA)
    with recorded_plans() as plans:
        result_df = top_k_inner_products(
            df.where("vec_id % 8 = 0"), df, 5, block_rows=16, wave_bytes=10_000
        )
    assert sorted(rows(result_df)) == brute_force_knn(
        vectors, range(0, len(vectors), 8), 5
    )
    search_subplans = [
        plan.partition("MapInArrow")[2] for plan in plans if "MapInArrow" in plan
    ]
    assert len(search_subplans) == 3 * 3 and not any(
        "Exchange" in subplan for subplan in search_subplans
    )


@pytest.mark.parametrize("kind", ["few dimensions", "skewed lengths"])
def test_bounds_prune_most_inner_products(monkeypatch, kind):
    vectors = make_sample_vectors(kind)
    norms = np.linalg.norm(vectors, axis=1)
    columns = {"id": range(len(norms)), "vector": vectors.tolist(), "norm": norms}
    table = pa.table(
        columns | {"position": -norms, "floor": np.full(len(norms), -np.inf)}
    )
    original_scan = vector_search._scan_prefix
    pair_counts = []

    def scan_spy(queries, query_indices, thresholds, bucket, prefix_length, *args):
        pair_counts.append(len(query_indices) * prefix_length)
        return original_scan(
            queries, query_indices, thresholds, bucket, prefix_length, *args
        )

    monkeypatch.setattr(vector_search, "_scan_prefix", scan_spy)
    vector_search._search_block(table[:100], table, 5, True)
    assert sum(pair_counts[1:]) < 0.1 * 100 * len(table)


def test_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0, 0.0, 7.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [nan, 1.0]),
        (8, [inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    df = df.selectExpr(
        "*", "'mine' AS id", "'mine' AS norm", "'mine' AS score", "'mine' AS block"
    )
    neighbors = {
        1: [(2, 0.5), (3, 0.0), (4, -1.0)],
        2: [(1, 0.5), (1, 0.5), (3, 0.0), (4, -0.5)],
        3: [(1, 0.0), (1, 0.0), (2, 0.0), (4, 0.0)],
        4: [(3, 0.0), (2, -0.5), (1, -1.0), (1, -1.0)],
    }
    expected = [
        (query_id, rank, *match)
        for query_id, matches in neighbors.items()
        for rank, match in enumerate(matches, 1)
    ]
    assert_same_rows(top_k_inner_products(df, df, 20, block_rows=2), expected)
    assert rows(
        top_k_inner_products(df.where("vec_id = 4"), df, 1, exclude_own_id=False)
    ) == [(4, 1, 4, 50.0)]


def test_integer_products_are_exact_beyond_double_precision(spark):
    df = spark.createDataFrame(
        [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2])], INTEGER_VECTOR_SCHEMA
    )
    assert rows(top_k_inner_products(df.where("vec_id = 0"), df, 1)) == [
        (0, 1, 2, 2**60 + 2)
    ]


def test_empty_inputs(spark):
    single_row_df = spark.createDataFrame([(0, [1])], INTEGER_VECTOR_SCHEMA)
    for queries_df, candidates_df in (
        (single_row_df.limit(0), single_row_df),
        (single_row_df, single_row_df.limit(0)),
        (single_row_df, single_row_df),
    ):
        assert top_k_inner_products(queries_df, candidates_df, 3).collect() == []
