"""Bin packing of rows with widely varying sizes into partitions or broadcast chunks of roughly equal byte size."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.expressions import ColumnOrName, as_column
from lexmill.plans.lookups import get_broadcast_limit
from lexmill.plans.ranking import number_rows
from lexmill.plans.staging import Measured, estimate_row_bytes

_MIN_BROADCAST_BYTES = 2**20


def repartition_by_size(
    df: DataFrame, row_bytes: ColumnOrName, task_bytes: int
) -> DataFrame:
    """Repartition rows, each representing ``row_bytes`` of work, into partitions of about ``task_bytes``.

    If the total is less than ``task_bytes`` per core, the work is spread evenly across the cores.
    """
    packed, n_bins = _pack(
        df, row_bytes, task_bytes, df.sparkSession.sparkContext.defaultParallelism
    )
    return packed.repartitionById(n_bins, "_pack").drop("_pack")


def split_for_broadcast(
    table: Measured, max_bytes: int | None = None
) -> Iterator[DataFrame]:
    """Split a table into chunks that are each at most ``max_bytes`` or a single row.

    ``max_bytes`` defaults to the broadcast limit, with a minimum of 1 MB. The limit holds only if the caller finishes
    with one chunk before broadcasting the next.
    """
    max_bytes = max_bytes or max(
        get_broadcast_limit(table.frame.sparkSession), _MIN_BROADCAST_BYTES
    )
    if table.bytes <= max_bytes:
        return iter([table.frame])
    packed, n_bins = _pack(table.frame, estimate_row_bytes(table.frame), max_bytes // 2)
    return (
        packed.where(F.col("_pack") == bin_id).drop("_pack") for bin_id in range(n_bins)
    )


def _pack(
    df: DataFrame, row_bytes: ColumnOrName, target_bytes: int, min_bins: int = 1
) -> tuple[DataFrame, int]:
    """Return the rows with a bin ID in ``_pack``, and the number of bins.

    A row at or above the target size gets its own bin. The rest are assigned round-robin, largest first, so that
    their bins differ by less than the target size and none reaches twice the target.
    """
    row_bytes = as_column(row_bytes)
    rank = F.col("_pack")
    ranked = number_rows(df, [row_bytes.desc()], "_pack").frame
    total_bytes = ranked.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    target_bytes = max(1, min(target_bytes, math.ceil(total_bytes / min_bins)))
    n_large_rows, remaining_bytes = ranked.agg(
        F.count_if(row_bytes >= target_bytes),
        F.zeroifnull(F.sum(F.when(row_bytes < target_bytes, row_bytes))),
    ).first()
    n_shared_bins = max(1, math.ceil(remaining_bytes / target_bytes))
    bin_id = F.when(rank < n_large_rows, rank).otherwise(
        n_large_rows + (rank - n_large_rows) % n_shared_bins
    )
    return ranked.withColumn("_pack", bin_id.cast("int")), n_large_rows + n_shared_bins
