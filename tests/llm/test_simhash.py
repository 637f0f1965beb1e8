import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lexmill.llm import jobs
from lexmill.llm.components import connected_components
from lexmill.llm.simhash import (
    PivotTable,
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.conftest import EDGE_CASE_TEXTS, assert_preserves_other_columns
from tests.support import assert_same_rows, read, rows, override_tables

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            larger, smaller = sorted(
                (components[src], components[dst]), key=len, reverse=True
            )
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_job_matches_brute_force(spark, sample_dir, tmp_path):
    docs = read(sample_dir, "documents")
    docs += [
        {"doc_id": 5000 + n, "text": docs[n % 30]["text"] + " more" * (n // 30)}
        for n in range(300)
    ]
    fingerprints = {doc["doc_id"]: reference_simhash(doc["text"]) for doc in docs}
    component_ids = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_rows(
        jobs.group_near_duplicates(
            spark, override_tables(sample_dir, tmp_path, documents=docs)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "distance, tile_rows", [(3, 1024), (3, 20), (1, 20), (6, 50), (0, 20)]
)
def test_spanning_edges_preserve_connectivity_in_dense_cells(
    spark, distance, tile_rows
):
    rng = random.Random(distance)
    fingerprints = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.add(
            rng.choice(sorted(fingerprints)[:150])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = [fingerprint - 2**63 for fingerprint in fingerprints]
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in signed_fingerprints], "fingerprint long"
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "77")
    try:
        edges = rows(find_spanning_edges(df, distance, tile_rows=tile_rows))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    all_edges = find_near_duplicate_pairs(
        dict(zip(signed_fingerprints, signed_fingerprints)), distance
    )
    assert reference_connected_components(
        signed_fingerprints, edges
    ) == reference_connected_components(signed_fingerprints, all_edges)


def test_pivots_prune_distant_pairs():
    rng = np.random.default_rng(0)
    left = rng.integers(2**63, size=10_000)
    right = left ^ rng.integers(2**38, size=len(left))
    table = PivotTable(3)
    lower_bounds = np.abs(table.distances(left) - table.distances(right)).max(axis=1)
    assert (lower_bounds <= np.bitwise_count(left ^ right)).all()
    assert (lower_bounds > 3).mean() > 0.99


def test_connected_components_of_path_and_star_graphs(spark, no_broadcast):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-1, -2), (-2, -1), (-5, -5)]
    )
    actual = dict(
        rows(connected_components(spark.createDataFrame(edges, "a long, b long")))
    )
    assert reference_connected_components(
        actual, actual.items()
    ) == reference_connected_components({n for edge in edges for n in edge}, edges)
    assert len(set(actual.values())) == 4


def test_edge_case_rows(awkward_docs):
    components = [1, 1, 1, 4, 5, 6, 7, 7, 7, 7, 7, None, -9, 10]
    expected = [
        (doc_id, reference_simhash(text), component)
        for (doc_id, text), component in zip(EDGE_CASE_TEXTS, components)
    ]
    actual = rows(near_duplicate_groups(awkward_docs))
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, component)
            for doc_id, fingerprint, component in actual
        ],
        expected,
    )


def test_deduplication_keeps_exactly_one_row_per_group(awkward_docs):
    deduped_df = drop_near_duplicates(awkward_docs)
    assert deduped_df.columns == awkward_docs.columns
    assert_preserves_other_columns(deduped_df)
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [EDGE_CASE_TEXTS[n] for n in (0, 3, 4, 5, 6, 8, 11, 12, 13)],
    )


def test_deduplicates_skewed_group_without_broadcast(spark, no_broadcast):
    docs = spark.range(900).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'the same text', sha(string(id))) AS text"
    )
    deduped_ids = sorted(row.doc_id for row in drop_near_duplicates(docs).collect())
    assert deduped_ids == [
        doc_id for doc_id in range(900) if doc_id % 3 != 1 or doc_id == 1
    ]


def test_empty_table(no_docs):
    assert (
        near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
