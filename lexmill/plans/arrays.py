"""Helpers for converting numeric arrays between Spark rows and NumPy, and for summing arrays across tasks."""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lexmill.functions.expressions import ColumnOrName, integer_divide
from lexmill.functions.randomness import random_key

PARTIAL_SUM_SCHEMA = "part int, values array<double>"
_FAN_IN = 16


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return flat_values(lists).reshape(-1, width)


def flat_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten the lists into a single NumPy array."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy()


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to one list per row. This is the inverse of ``to_matrix``."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def slice_by_element_count(
    batch: pa.RecordBatch | pa.Array, lists: pa.Array, target_elements: int
) -> Iterator:
    """Split a batch into slices whose ``lists`` hold about ``target_elements``, counting one extra element per list."""
    sizes = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_elements, prepend=-1)
    )
    return (
        batch.slice(start, stop - start)
        for start, stop in pairwise([*starts, len(batch)])
    )


def rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a possibly empty list of tuples to a record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def hash_block_id(keys: Sequence[ColumnOrName], n_blocks: int) -> Column:
    """Return a zero-based block ID that depends only on the row's keys."""
    return F.pmod(random_key(0, *keys), F.lit(n_blocks)).cast("int")


def repartition_by_keys(
    df: DataFrame, keys: Sequence[ColumnOrName], n_partitions: int
) -> DataFrame:
    """Hash-partition rows by key, with the same partition assignment on any cluster."""
    return df.repartitionById(n_partitions, hash_block_id(keys, n_partitions))


def by_block(df: DataFrame, n_blocks: int, block_col: str = "block") -> GroupedData:
    """Group rows by zero-based block ID, one block per partition. Hash partitioning would make some blocks collide."""
    return df.repartitionById(n_blocks, block_col).groupBy(block_col)


def partial_sum(part_id: int, values: np.ndarray) -> pa.Table:
    """Wrap one task's partial sum for ``tree_sum`` as a single row with the schema ``PARTIAL_SUM_SCHEMA``."""
    row = values.astype(np.float64).reshape(1, -1)
    return pa.table(
        {"part": pa.array([part_id], pa.int32()), "values": from_matrix(row)}
    )


def tree_sum(parts: DataFrame, n_parts: int) -> np.ndarray:
    """Sum ``n_parts`` partial sums, numbered from 0, using tree aggregation in a deterministic order."""
    while n_parts > _FAN_IN:
        parts = parts.groupBy(integer_divide("part", _FAN_IN)).applyInArrow(
            _merge_partial_sums, PARTIAL_SUM_SCHEMA
        )
        n_parts = math.ceil(n_parts / _FAN_IN)
    return flat_values(_merge_partial_sums(parts.toArrow())["values"])


def _merge_partial_sums(parts: pa.Table) -> pa.Table:
    values = flat_values(parts.sort_by("part")["values"]).reshape(len(parts), -1)
    return partial_sum(parts["part"][0].as_py() // _FAN_IN, values.sum(axis=0))
