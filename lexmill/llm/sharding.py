"""Size-balanced sharding with Karmarkar-Karp differencing, keeping each group of rows in one shard.

Each group starts as a partial partition with one non-empty subset. The two partial partitions with the largest spread
are merged, pairing the largest subset of one with the smallest of the other, until only one remains.

The groups do not all fit in one task, so they are sorted by size and split into blocks, which are assigned in three
waves: the block of largest groups, all middle blocks in parallel, and the block of smallest groups. Each block includes
the current shard loads as an extra partial partition, scaled by the block's share of its wave. Each wave therefore
corrects the imbalance left by earlier waves, and the last one does so at the finest granularity.
"""

import heapq
import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.expressions import (
    ColumnOrName,
    as_column,
    typed_literal,
    integer_divide,
)
from lexmill.llm.rows import join_group_results, unique_column_name
from lexmill.plans.ranking import number_rows
from lexmill.plans.staging import checkpoint


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: ColumnOrName,
    group: ColumnOrName,
    *,
    block_groups: int = 20_000,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's zero-based, contiguous position within its shard.

    Rows with the same ``group``, including null, share a shard and have consecutive slots. A null or negative ``size``
    is treated as 0. A group larger than the average shard size gets its own shard, and some shards stay empty if there
    are few groups. Shard assignment depends only on the groups and their sizes, not on row order or partitioning.
    ``block_groups`` is the number of groups assigned per task and should be much larger than ``num_shards``.

    Equal-sized groups are assigned in hash order, which is also their order within a shard. Rows within a group,
    including duplicates, keep their input order. Empty input produces empty output. A row can be as large as task
    memory allows; its contents are not inspected beyond its size.
    """
    metadata_name = unique_column_name(df, "placing")
    metadata = F.struct(
        F.xxhash64(group).alias("key"),
        F.greatest(as_column(size).cast("long"), F.lit(0)).alias("size"),
        F.monotonically_increasing_id().alias("row"),
    )
    # Checkpoint to keep the row IDs stable. They allow even exact duplicate rows to be distributed across tasks.
    checkpointed = checkpoint(df.withColumn(metadata_name, metadata))
    key = F.col(metadata_name)["key"]
    row_id = F.col(metadata_name)["row"]
    groups = (
        checkpointed.select(f"{metadata_name}.*")
        .groupBy("key")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    )
    assignments, row_counts = _assign_groups_to_shards(groups, num_shards, block_groups)

    numbered = number_rows(
        join_group_results(checkpointed, key, row_id, assignments),
        ["shard", key, row_id],
        "slot",
    ).frame
    shard_offsets = typed_literal(
        (row_counts.cumsum() - row_counts).tolist(), "array<bigint>"
    )
    return numbered.withColumn(
        "slot", F.col("slot") - F.get(shard_offsets, "shard")
    ).drop(metadata_name)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one ``shard=N`` Parquet directory per shard under a new ``path``. File names sort in slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, block_groups: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the ``shard`` for each group ``key``, and the row count of each shard."""
    ranked = number_rows(groups, [F.desc("size"), "key"], "rank")
    num_blocks = max(1, math.ceil(ranked.rows / block_groups))
    blocked = ranked.frame.withColumn(
        "block", integer_divide(F.col("rank") * num_blocks, max(1, ranked.rows))
    )
    waves = [(0, 0), (1, num_blocks - 2), (max(1, num_blocks - 1), num_blocks - 1)]
    loads = np.zeros(num_shards, np.int64)
    row_counts = np.zeros(num_shards, np.int64)
    assignments = None
    for first_block, last_block in (wave for wave in waves if wave[0] <= wave[1]):
        wave_df = checkpoint(
            _assign_wave(
                blocked.where(F.col("block").between(first_block, last_block)),
                loads - loads.min(),
            )
        )
        for shard, size, num_rows in (
            wave_df.groupBy("shard").sum("size", "rows").collect()
        ):
            loads[shard] += size
            row_counts[shard] += num_rows
        assignments = wave_df if assignments is None else assignments.union(wave_df)
    return assignments.select("key", "shard"), row_counts


def _assign_wave(groups: DataFrame, loads: np.ndarray) -> DataFrame:
    wave_size, num_blocks = groups.agg(
        F.sum("size"), F.max("block") - F.min("block") + 1
    ).first()

    def assign_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank").select(["key", "size", "rows"])
        sizes = block["size"].to_numpy()
        scaled_loads = np.rint(loads * (sizes.sum() / max(1, wave_size))).astype(
            np.int64
        )
        return block.append_column(
            "shard", pa.array(largest_differencing(sizes, scaled_loads), pa.int32())
        )

    by_block = groups.withColumn("block", F.col("block").cast("int")).repartitionById(
        num_blocks or 1, "block"
    )
    return by_block.groupBy("block").applyInArrow(
        assign_block, "key long, size long, rows long, shard int"
    )


def largest_differencing(sizes: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Return a shard for each item so that the shard totals, starting from ``loads``, are nearly equal."""
    num_shards, num_items = len(loads), len(sizes)
    # Shards and items share one ID space, with shards first. Subsets form a union-find forest in ``parents``, each
    # rooted at its lowest ID. ``empty_id`` is the sentinel for an empty subset.
    empty_id = num_shards + num_items
    parents = np.arange(empty_id + 1)
    heap = [
        (-size, num_shards + item, None) for item, size in enumerate(sizes.tolist())
    ]
    heapq.heapify(heap)
    tiebreaker = count(empty_id)

    def push(sums: np.ndarray, roots: np.ndarray) -> None:
        order = sums.argsort(kind="stable")
        heapq.heappush(
            heap,
            (
                int(sums[order[0]] - sums[order[-1]]),
                next(tiebreaker),
                (sums[order], roots[order]),
            ),
        )

    def pop() -> tuple[np.ndarray, np.ndarray]:
        negative_spread, entry_id, partition = heapq.heappop(heap)
        if partition is None:
            partition = np.zeros(num_shards, np.int64), np.full(num_shards, empty_id)
            partition[0][-1], partition[1][-1] = -negative_spread, entry_id
        return partition

    push(loads, np.arange(num_shards))
    while len(heap) > 1:
        (sums, roots), (other_sums, other_roots) = pop(), pop()
        merged_roots = np.minimum(roots, other_roots[::-1])
        parents[np.maximum(roots, other_roots[::-1])] = merged_roots
        push(sums + other_sums[::-1], merged_roots)
    while (parents[:empty_id] >= num_shards).any():
        parents = parents[parents]
    return parents[num_shards:empty_id]
