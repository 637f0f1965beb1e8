import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lexmill.llm import jobs
from lexmill.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.llm.conftest import EDGE_CASE_TEXTS, assert_preserves_other_columns
from tests.support import read, rows


def validate_and_get_shard_sizes(
    assignments: list[tuple], num_shards: int
) -> list[int]:
    """Validate ``(group, size, shard, slot)`` rows and return the shard sizes in bytes, in ascending order."""
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for group, size, shard, slot in assignments:
        shards_by_group[group].add(shard)
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size or 0
    assert all(len(shards) == 1 for shards in shards_by_group.values()) and set(
        slots_by_shard
    ) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(shard_sizes[shard] for shard in range(num_shards))


def test_largest_differencing_beats_greedy_on_textbook_example():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(
        np.bincount(largest_differencing(sizes, np.zeros(2, int)), sizes)
    ) == [14, 16]
    assert sorted(
        np.bincount(largest_differencing(sizes, np.zeros(3, int)), sizes)
    ) == [8, 11, 11]
    assert largest_differencing(np.array([5, 3]), np.array([2, 5, 0])).tolist() == [
        2,
        0,
    ]


def test_shard_sizes_match_reference_largest_differencing(spark):
    rng = np.random.default_rng(0)
    input_rows = list(
        zip(rng.integers(60, size=200).tolist(), rng.integers(10**9, size=200).tolist())
    )
    group_sizes = Counter()
    for group, size in input_rows:
        group_sizes[group] += size
    partitions = [[0, 0, 0, 0, size] for size in group_sizes.values()]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: sums[-1] - sums[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    sharded_df = assign_shards(
        spark.createDataFrame(input_rows, "group int, size long"), 5, "size", "group"
    )
    assert validate_and_get_shard_sizes(rows(sharded_df), 5) == partitions[0]


def test_job_balances_documents_across_forty_shards(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read(sample_dir, "documents")
    }
    result = jobs.shard_documents(spark, sample_dir).collect()
    digests = [
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
        for row in result
    ]
    assert sorted(digests) == [
        (n, len(texts[n]) + 16, zlib.crc32(texts[n]), "bytes", None)
        for n in sorted(texts)
    ]
    shard_sizes = validate_and_get_shard_sizes(
        [(texts[row.doc_id], row.size, row.shard, row.slot) for row in result], 40
    )
    assert shard_sizes[-1] - shard_sizes[0] < 0.005 * shard_sizes[0]


def test_balances_skewed_groups_across_many_blocks(spark, no_broadcast):
    group_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 16 = 1 THEN -2 ELSE id END AS copies"
    )
    df = spark.range(12_000).selectExpr(
        group_expr, "int(exp(pmod(xxhash64(id), 700) / 100)) AS size"
    )
    assignments = rows(assign_shards(df, 8, "size", "copies", block_groups=500))
    *other_sizes, hot_shard_size = validate_and_get_shard_sizes(assignments, 8)
    assert hot_shard_size == sum(
        size for group, size, _, _ in assignments if group == -1
    )
    assert other_sizes[-1] - other_sizes[0] < 0.001 * other_sizes[0]
    repartitioned_assignments = rows(
        assign_shards(df.repartition(3), 8, "size", "copies", block_groups=500)
    )
    assert {(row[0], row[2]) for row in repartitioned_assignments} == {
        (row[0], row[2]) for row in assignments
    }


def test_edge_case_rows_are_written_in_slot_order(awkward_docs, tmp_path):
    sharded_df = assign_shards(awkward_docs, 3, F.octet_length("text"), "text")
    assert_preserves_other_columns(sharded_df, "slot")
    shard_sizes = validate_and_get_shard_sizes(
        rows(sharded_df.select("text", F.octet_length("text"), "shard", "slot")), 3
    )
    assert sum(shard_sizes) == sum(
        len((text or "").encode()) for _, text in EDGE_CASE_TEXTS
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    slots = [
        [
            slot
            for file in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert sorted(slots) == [[0], [0], list(range(len(EDGE_CASE_TEXTS) - 2))]


def test_fewer_groups_than_shards(awkward_docs, no_docs):
    assert assign_shards(no_docs, 40, F.lit(1), "text").collect() == []
    sharded_df = assign_shards(awkward_docs, 40, F.lit(1), "text").select(
        "text", F.lit(1), "shard", "slot"
    )
    assert validate_and_get_shard_sizes(rows(sharded_df), 40) == [0] * 28 + [1] * 11 + [
        3
    ]
