"""Truncated SVD of a large sparse symmetric matrix, by randomized subspace iteration (Halko et al., 2011).

MLlib's SVD holds one row per word in a single process. Here both the matrix and the tall basis are partitioned
into blocks, each multiplication takes one shuffle, and only a small Gram matrix is collected to the driver.

Column ``c`` is assigned to block ``c % num_blocks``. A column too dense for one block is salted across the
following blocks, and basis row ``c`` is replicated to each of them. The basis is shuffled as "panels": rows
of ``block``, ``ids`` and flattened ``values``, where values with the same id are partial sums.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.randomness import random_key, uniform_at_step
from lexmill.plans.arrays import (
    PARTIAL_SUM_SCHEMA,
    by_block,
    flat_values,
    from_matrix,
    partial_sum,
    tree_sum,
    to_lists,
)
from lexmill.plans.lookups import lookup_each
from lexmill.plans.staging import checkpoint, stage

_PANEL_SCHEMA = "block int, ids array<bigint>, values binary"
_BLOCK_SCHEMA = "block int, columns array<bigint>, rows array<bigint>, copies array<bigint>, entries binary"
_ENTRY_DTYPE = np.dtype(
    [("row", np.int32), ("column", np.int32), ("value", np.float64)]
)

# The spectrum of a co-occurrence matrix decays slowly, so the basis is much wider than the rank.
_OVERSAMPLING = 3
# Forming a Gram matrix squares the condition number, and double precision can handle up to about 10^12.
_MAX_CONDITION_NUMBER = 1e5
_ZERO_TOLERANCE = 1e-7
_COMPONENT_BATCH_SIZE = 8


def factorize_symmetric(
    entries: DataFrame,
    rank: int,
    num_iterations: int = 11,
    entries_per_block: int = 1_000_000,
) -> DataFrame:
    """Factorize a matrix of ``row``, ``column`` and ``value`` entries into a ``vector`` of U * S per non-empty ``row``.

    Components are ordered by descending singular value, and are zero beyond the rank of the matrix.
    """
    staged = stage(entries)
    if staged.rows == 0:
        return staged.frame.select(
            "row", F.array_repeat(F.lit(0.0), rank).alias("vector")
        )
    num_blocks = max(
        entries.sparkSession.sparkContext.defaultParallelism,
        math.ceil(staged.rows / entries_per_block),
    )
    matrix = _BlockMatrix(
        _pack(staged.frame, num_blocks, entries_per_block), num_blocks
    )

    panels = None
    transform = np.eye(_OVERSAMPLING * rank)
    remaining, steps = num_iterations, 1
    while remaining:
        for _ in range(steps):
            panels = matrix.times(panels, transform)
            transform = np.eye(transform.shape[1])
        panels = checkpoint(panels)
        remaining = remaining - steps
        singular_values, right_vectors = matrix.principal_axes(panels, len(transform))
        transform = right_vectors / singular_values
        # Run as many steps between orthonormalizations as precision allows, and finish with a single step.
        max_stable_steps = (
            steps
            * math.log(_MAX_CONDITION_NUMBER)
            / math.log(max(singular_values[0] / singular_values[-1], 2))
        )
        steps = max(1, min(int(max_stable_steps), 3 * steps, remaining - 1))
    top_vectors = right_vectors[:, :rank]
    return matrix.rows(
        panels, np.pad(top_vectors, [(0, 0), (0, rank - top_vectors.shape[1])])
    )


def _pack(entries: DataFrame, num_blocks: int, entries_per_block: int) -> DataFrame:
    """Pack entries into one row per block, with its distinct column and row ids and its entries as indices into them."""
    num_salts = F.least(
        F.ceil(F.count("*") / (entries_per_block / 4)), F.lit(num_blocks)
    )
    dense_columns = stage(
        entries.groupBy("column")
        .agg(num_salts.alias("spread"))
        .where(F.col("spread") > 1)
    )
    replicated_rows = dense_columns.select(
        F.col("column").alias("row"), F.col("spread").alias("copies")
    )
    entries = lookup_each(
        entries, [(dense_columns, ["column"]), (replicated_rows, ["row"])], "left"
    )
    block_id = (F.col("column") + F.pmod(random_key(0, "row"), "spread")) % num_blocks
    assigned_entries = entries.fillna(1, ["spread", "copies"]).withColumn(
        "block", block_id.cast("int")
    )

    def pack_block(table: pa.Table) -> pa.Table:
        packed = np.empty(len(table), _ENTRY_DTYPE)
        columns, packed["column"] = np.unique(table["column"], return_inverse=True)
        rows, first_indices, packed["row"] = np.unique(
            table["row"], return_index=True, return_inverse=True
        )
        packed["value"] = table["value"]
        array_cols = {
            "columns": [columns],
            "rows": [rows],
            "copies": [table["copies"].to_numpy()[first_indices]],
        }
        sorted_entries = packed[np.lexsort((packed["row"], packed["column"]))]
        return pa.table(
            {
                "block": table["block"][:1],
                **array_cols,
                "entries": [sorted_entries.tobytes()],
            }
        )

    return checkpoint(
        by_block(assigned_entries, num_blocks).applyInArrow(pack_block, _BLOCK_SCHEMA)
    )


@dataclass(frozen=True)
class _BlockMatrix:
    packed: DataFrame
    blocks: int

    def times(self, panels: DataFrame | None, transform: np.ndarray) -> DataFrame:
        """Multiply the matrix by ``panels @ transform``, or by a random basis if ``panels`` is None."""
        num_blocks = self.blocks

        def multiply_by_random_basis(block: pa.Table) -> pa.Table:
            draws = [
                uniform_at_step(flat_values(block["columns"]), step) - 0.5
                for step in range(len(transform))
            ]
            return _multiply_block(block, np.stack(draws, axis=1), num_blocks)

        def multiply_by_panels(block: pa.Table, block_panels: pa.Table) -> pa.Table:
            ids, basis = _sum_panels(block_panels, len(transform))
            return _multiply_block(
                block,
                basis[np.searchsorted(ids, flat_values(block["columns"]))] @ transform,
                num_blocks,
            )

        grouped_blocks = by_block(self.packed, num_blocks)
        if panels is None:
            return grouped_blocks.applyInArrow(multiply_by_random_basis, _PANEL_SCHEMA)
        return grouped_blocks.cogroup(by_block(panels, num_blocks)).applyInArrow(
            multiply_by_panels, _PANEL_SCHEMA
        )

    def principal_axes(
        self, panels: DataFrame, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-zero singular values of the panels in descending order, and their right singular vectors."""
        num_blocks = self.blocks

        def compute_partial_gram(block_panels: pa.Table) -> pa.Table:
            _, basis = _sum_owned_rows(block_panels, width, num_blocks)
            return partial_sum(block_panels["block"][0].as_py(), basis.T @ basis)

        gram = tree_sum(
            by_block(panels, num_blocks).applyInArrow(
                compute_partial_gram, PARTIAL_SUM_SCHEMA
            ),
            num_blocks,
        )
        eigenvectors, eigenvalues, _ = np.linalg.svd(
            gram.reshape(width, width), hermitian=True
        )
        is_nonzero = eigenvalues > eigenvalues[0] * _ZERO_TOLERANCE**2
        return np.sqrt(eigenvalues[is_nonzero]), eigenvectors[:, is_nonzero]

    def rows(self, panels: DataFrame, transform: np.ndarray) -> DataFrame:
        """Return ``panels @ transform`` as a DataFrame of ``row`` and ``vector``."""
        num_blocks = self.blocks

        def unpack(block_panels: pa.Table) -> pa.Table:
            ids, basis = _sum_owned_rows(block_panels, len(transform), num_blocks)
            return pa.table({"row": ids, "vector": from_matrix(basis @ transform)})

        return by_block(panels, num_blocks).applyInArrow(
            unpack, "row bigint, vector array<double>"
        )


def _multiply_block(block: pa.Table, basis: np.ndarray, num_blocks: int) -> pa.Table:
    """Compute one block's partial product, as one panel per target block that owns or replicates any of its rows."""
    entries = np.frombuffer(b"".join(block["entries"].to_pylist()), _ENTRY_DTYPE)
    row_indices = entries["row"].astype(np.intp)
    col_indices = entries["column"].astype(np.intp)
    values = entries["value"].copy()
    row_ids = flat_values(block["rows"])
    replica_counts = flat_values(block["copies"])

    source_rows = np.repeat(np.arange(len(row_ids)), replica_counts)
    replica_indices = np.arange(len(source_rows)) - np.repeat(
        np.cumsum(replica_counts) - replica_counts, replica_counts
    )
    target_blocks = (row_ids[source_rows] + replica_indices) % num_blocks
    source_rows = source_rows[np.argsort(target_blocks, kind="stable")]
    block_ids, panel_sizes = np.unique(target_blocks, return_counts=True)

    # The product is by far the largest array, so write it once, in output order, and pass its buffer to Arrow zero-copy.
    product = np.empty((len(source_rows), basis.shape[1]))
    for start in range(0, basis.shape[1], _COMPONENT_BATCH_SIZE):
        batch = slice(start, start + _COMPONENT_BATCH_SIZE)
        sums = [
            np.bincount(row_indices, values * component[col_indices], len(row_ids))[
                source_rows
            ]
            for component in basis[:, batch].T.copy()
        ]
        product[:, batch] = np.transpose(sums)
    offsets = pa.array(
        np.append(0, np.cumsum(panel_sizes)) * product[0].nbytes, pa.int32()
    )
    return pa.table(
        {
            "block": block_ids.astype(np.int32),
            "ids": to_lists(row_ids[source_rows], panel_sizes),
            "values": pa.Array.from_buffers(
                pa.binary(),
                len(panel_sizes),
                [None, offsets.buffers()[1], pa.py_buffer(product)],
            ),
        }
    )


def _sum_panels(panels: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids in a block's panels and the summed values for each id."""
    ids = np.unique(flat_values(panels["ids"]))
    basis = np.zeros((len(ids), width))
    for panel_ids, values in zip(panels["ids"], panels["values"]):
        basis[np.searchsorted(ids, panel_ids.values)] += np.frombuffer(
            values.as_buffer()
        ).reshape(-1, width)
    return ids, basis


def _sum_owned_rows(
    panels: pa.Table, width: int, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_sum_panels``, but exclude replicas of rows owned by other blocks."""
    ids, basis = _sum_panels(panels, width)
    is_owned = ids % num_blocks == panels["block"][0].as_py()
    return ids[is_owned], basis[is_owned]
