"""Exact top-k inner product search by norm-bucketed retrieval (Teflioudi, Gemulla and Mykytiuk 2015).

Vectors are sorted by norm and split into buckets of similar norm, which are assigned to partitions round-robin. To
enter a query's top k, a vector must reach the current k-th best score. For each bucket this implies a minimum cosine
similarity, the *local threshold*. If it exceeds 1, the bucket is skipped. Otherwise it bounds both the norm and each
coordinate of qualifying vectors; the cheaper bound selects the candidates, whose inner products are then computed.

Buckets are partitioned once, and queries are broadcast to them in size-limited chunks (waves). Each wave searches the
largest-norm vectors first, then blocks that grow eightfold, pruning each with the k-th best scores from earlier blocks.
A block therefore returns about 7 * k rows per query, however many partitions it spans, and nothing else is shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lexmill.functions.expressions import all_finite, integer_divide
from lexmill.llm.rows import rebatch_by_bytes
from lexmill.plans.arrays import flat_values
from lexmill.plans.packing import split_for_broadcast
from lexmill.plans.ranking import number_rows, top_per_group
from lexmill.plans.staging import checkpoint, stage

_BUCKET_ROWS = 512
_BLOCK_GROWTH = 8
_BYTES_PER_TASK = 32 * 2**20
# Prefix lengths are rounded up to a multiple of this, so queries with similar prefixes share a matrix multiplication.
_PREFIX_STEP = 64
_QUERIES_AT_ONCE = 2048
_FOCUS_COORDINATES = 4
# Approximate cost of an inner product of two gathered vectors, relative to one within a matrix multiplication.
_GATHER_COST = 8
# Tolerance applied to every bound so that floating-point rounding never prunes a tie.
_SLACK = 1e-7


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    vector: str = "embedding",
    id_column: str = "vec_id",
    *,
    exclude_own_id: bool = True,
    block_rows: int = 8192,
    wave_bytes: int | None = None,
) -> DataFrame:
    """Return each query's ``k`` largest inner products: ``query_id``, 1-based ``rank``, ``candidate_id`` and ``score``.

    IDs are integers, and ties go to the smaller ID. Scores are exact longs if both inputs hold integer vectors, and
    doubles otherwise; integer vectors that could overflow a long raise an error. Rows with a null ID or vector, or a
    null or non-finite component, are dropped. Shorter vectors are zero-padded. Duplicate candidate rows are kept,
    duplicate query rows are deduplicated, and query rows with the same ID share one ranking.

    The result is empty if either input is empty. The first block has ``block_rows`` candidates. Each wave of queries is
    limited to ``wave_bytes`` (by default the broadcast limit), and a task holds one wave and 32 MB of candidates.
    """
    is_integral = all(
        isinstance(df.schema[vector].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    numeric_type = "bigint" if is_integral else "double"
    distinct_queries = stage(
        _prepare_vectors(queries, vector, id_column, numeric_type).distinct()
    )
    numbered = number_rows(
        _prepare_vectors(candidates, vector, id_column, numeric_type),
        [F.desc("norm"), "id"],
        "position",
    )
    sc = queries.sparkSession.sparkContext
    position = F.col("position")
    num_partitions = max(
        sc.defaultParallelism, math.ceil(numbered.bytes / _BYTES_PER_TASK)
    )
    partition_id = (integer_divide(position, _BUCKET_ROWS) % num_partitions).cast("int")
    partitioned = checkpoint(
        numbered.frame.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions(position)
    )

    def search_wave(wave: DataFrame) -> DataFrame:
        hit_schema = f"query_id long, candidate_id long, score {numeric_type}"
        top_k = queries.sparkSession.createDataFrame(
            [], f"{hit_schema}, rank int"
        ).limit(0)
        start = 0
        stop = block_rows
        while start < numbered.rows:
            kth_hits = (
                top_k.where(F.col("rank") == k)
                .drop("rank")
                .toDF("id", "last_id", "last_score")
            )
            min_score = F.coalesce(F.col("last_score").cast("double"), F.lit(-math.inf))
            broadcast_wave = sc.broadcast(
                wave.join(kth_hits, "id", "left")
                .withColumn("floor", min_score)
                .toArrow()
            )
            block = partitioned.where(position.between(start, stop - 1))
            hits = block.mapInArrow(
                partial(_search_partition, broadcast_wave, k, exclude_own_id),
                hit_schema,
            ).union(top_k.drop("rank"))
            top_k = checkpoint(
                top_per_group(hits, ["query_id"], [F.desc("score"), "candidate_id"], k)
            )
            broadcast_wave.destroy()
            start, stop = stop, stop * _BLOCK_GROWTH
        return top_k.select("query_id", "rank", "candidate_id", "score")

    return reduce(
        DataFrame.union,
        map(search_wave, split_for_broadcast(distinct_queries, wave_bytes)),
    )


def _search_partition(
    wave: Broadcast, k: int, exclude_own_id: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top hits in this partition, keeping only those that outrank its current k-th hit."""
    score = pc.field("score")
    last_score = pc.field("last_score")
    wins_tie = (score == last_score) & (pc.field("candidate_id") < pc.field("last_id"))
    for candidates in map(pa.table, rebatch_by_bytes(batches, _BYTES_PER_TASK)):
        for offset in range(0, len(wave.value), _QUERIES_AT_ONCE):
            queries = wave.value.slice(offset, _QUERIES_AT_ONCE)
            hits = _search_block(queries, candidates, k, exclude_own_id)
            kth_hits = queries.select(["last_id", "last_score"]).take(
                pc.index_in(hits["query_id"], queries["id"])
            )
            joined = pa.table(
                [*hits.columns, *kth_hits.columns],
                [*hits.column_names, *kth_hits.column_names],
            )
            better_hits = joined.filter(
                last_score.is_null() | (score > last_score) | wins_tie
            )
            yield from better_hits.select(hits.column_names).to_batches()


def _prepare_vectors(
    rows: DataFrame, vector: str, id_column: str, number: str
) -> DataFrame:
    typed = rows.select(
        F.col(id_column).cast("long"), F.col(vector).cast(f"array<{number}>")
    ).toDF("id", "vector")
    norm = F.sqrt(
        F.aggregate(
            F.col("vector").cast("array<double>"),
            F.lit(0.0),
            lambda acc, x: acc + x * x,
        )
    )
    return typed.where(F.col("id").isNotNull() & all_finite("vector")).withColumn(
        "norm", norm
    )


class _VectorBatch:
    """The IDs, zero-padded vectors, norms and unit vectors of an Arrow table, as NumPy arrays."""

    def __init__(self, table: pa.Table, width: int):
        values = flat_values(table["vector"])
        lengths = table["vector"].combine_chunks().value_lengths().to_numpy()
        self.ids = table["id"].to_numpy()
        self.norms = table["norm"].to_numpy()
        self.exact = np.zeros((len(table), width), values.dtype)
        self.exact[np.arange(width) < lengths[:, None]] = values
        self.directions = self.exact / np.where(self.norms > 0, self.norms, 1)[:, None]


def _search_block(
    query_batch: pa.Table, block: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` hits in one block, pruning candidates that cannot reach its ``floor`` score."""
    width = max(
        table["vector"].combine_chunks().value_lengths().to_numpy().max(initial=1)
        for table in (query_batch, block)
    )
    queries = _VectorBatch(query_batch, width)
    floors = query_batch["floor"].to_numpy().copy()
    focus_dims = np.argsort(-np.abs(queries.directions), axis=1)[:, :_FOCUS_COORDINATES]
    top_k = [
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, queries.exact.dtype),
    ]
    block = block.sort_by("position")
    for offset in range(0, len(block), _BUCKET_ROWS):
        bucket = _VectorBatch(block.slice(offset, _BUCKET_ROWS), width)
        if (
            queries.exact.dtype.kind == "i"
            and queries.norms.max(initial=0) * bucket.norms[0] >= 2.0**63
        ):
            raise OverflowError(
                "These integer vectors are too long for 64-bit products; cast them to double."
            )
        query_idx, candidate_idx = _find_candidate_pairs(
            queries, focus_dims, floors, bucket, k, exclude_own_id
        )
        hits = (
            query_idx,
            bucket.ids[candidate_idx],
            _pairwise_inner_products(
                queries.exact, query_idx, bucket.exact, candidate_idx
            ),
        )
        query_idx, ids, scores = (np.concatenate(pair) for pair in zip(top_k, hits))
        order = np.lexsort((ids, -scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = [column[order[rank < k]] for column in (query_idx, ids, scores)]
        np.maximum.at(
            floors, query_idx[order[rank == k - 1]], scores[order[rank == k - 1]]
        )
    return pa.table(
        {"query_id": queries.ids[top_k[0]], "candidate_id": top_k[1], "score": top_k[2]}
    )


def _find_candidate_pairs(
    queries: _VectorBatch,
    focus_dims: np.ndarray,
    floors: np.ndarray,
    bucket: _VectorBatch,
    k: int,
    exclude_own_id: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query indices and bucket row indices of the pairs that no bound prunes."""
    max_scores = queries.norms * bucket.norms[0]
    thresholds = (
        np.divide(
            floors,
            max_scores,
            out=np.where(floors > 0, np.inf, -np.inf),
            where=max_scores > 0,
        )
        - _SLACK
    )
    active = np.flatnonzero(thresholds <= 1)
    prefix_lengths = np.searchsorted(
        -bucket.norms, -thresholds[active].clip(min=0) * bucket.norms[0], "right"
    )
    low, high = _feasible_region(
        queries.directions[active[:, None], focus_dims[active]],
        thresholds[active, None],
    )

    # Concatenate one sorted list per dimension; an offset of 4 per dimension keeps their value ranges disjoint.
    sorted_idx = np.argsort(bucket.directions.T, axis=1)
    keys = (
        np.take_along_axis(bucket.directions.T, sorted_idx, axis=1)
        + 4 * np.arange(len(sorted_idx))[:, None]
    ).ravel()
    begin, end = (
        np.searchsorted(keys, bound[:, 0] + 4 * focus_dims[active, 0])
        for bound in (low, high)
    )
    prune_by_coordinate = (end - begin) * _GATHER_COST < prefix_lengths

    scan_counts = np.where(prune_by_coordinate, end - begin, 0)
    row = np.repeat(np.arange(len(active)), scan_counts)
    candidate_idx = sorted_idx.ravel()[
        np.arange(len(row))
        - np.repeat(scan_counts.cumsum() - scan_counts - begin, scan_counts)
    ]
    coordinates = bucket.directions[candidate_idx[:, None], focus_dims[active[row]]]
    is_feasible = ((coordinates >= low[row]) & (coordinates <= high[row])).all(axis=1)
    if exclude_own_id:
        is_feasible &= queries.ids[active[row]] != bucket.ids[candidate_idx]

    rounded_lengths = (-(-prefix_lengths // _PREFIX_STEP) * _PREFIX_STEP).clip(
        max=len(bucket.ids)
    )
    prefix_pairs = (
        _scan_prefix(
            queries,
            active[~prune_by_coordinate & (rounded_lengths == rows)],
            floors,
            bucket,
            rows,
            k,
            exclude_own_id,
        )
        for rows in np.unique(rounded_lengths[~prune_by_coordinate])
    )
    return tuple(
        map(
            np.concatenate,
            zip((active[row[is_feasible]], candidate_idx[is_feasible]), *prefix_pairs),
        )
    )


def _feasible_region(
    coordinates: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds on each coordinate of the unit vectors that meet a query's cosine threshold.

    A non-positive threshold gives the full range.
    """
    cone_angle = np.where(thresholds > 0, np.arccos(thresholds.clip(0, 1)), np.pi)
    angle = np.arccos(coordinates.clip(-1, 1))
    return (
        np.cos((angle + cone_angle).clip(max=np.pi)) - _SLACK,
        np.cos((angle - cone_angle).clip(min=0)) + _SLACK,
    )


def _scan_prefix(
    queries: _VectorBatch,
    asking: np.ndarray,
    floors: np.ndarray,
    bucket: _VectorBatch,
    rows: int,
    k: int,
    exclude_own_id: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Score the queries at indices ``asking`` against the bucket's ``rows`` largest-norm vectors.

    Returns the index pairs that may be in the top ``k``.
    """
    scores = queries.exact[asking].astype(float) @ bucket.exact[:rows].T.astype(float)
    if exclude_own_id:
        scores[queries.ids[asking, None] == bucket.ids[:rows]] = -np.inf
    min_scores = floors[asking]
    if rows > k:
        rows_over_k = np.flatnonzero((scores >= min_scores[:, None]).sum(axis=1) > k)
        min_scores[rows_over_k] = np.partition(scores[rows_over_k], -k, axis=1)[:, -k]
    min_scores -= _SLACK * queries.norms[asking] * bucket.norms[0]
    row, candidate_idx = np.nonzero(
        (scores >= min_scores[:, None]) & (scores > -np.inf)
    )
    return asking[row], candidate_idx


def _pairwise_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each pair of rows, in chunks of about one million components."""
    chunks = np.array_split(
        np.arange(len(left_rows)), 1 + len(left_rows) * left.shape[1] // 2**20
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", left[left_rows[chunk]], right[right_rows[chunk]])
            for chunk in chunks
        ]
    )
