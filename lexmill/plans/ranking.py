"""Row numbering and top-k selection that avoid shuffling a whole table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmill.functions.expressions import ColumnOrName, typed_literal
from lexmill.plans.lookups import lookup
from lexmill.plans.staging import Measured, checkpoint, size_aggregates

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition ID in the bits above.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 0
) -> Measured:
    """Assign consecutive row numbers in the given order, which should have no ties.

    The rows are range-partitioned, sorted in parallel and checkpointed. Only the partition sizes are
    collected to the driver, to compute each partition's starting offset.
    """
    checkpointed = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = (
        checkpointed.groupBy(partition_id).agg(*size_aggregates(checkpointed)).collect()
    )
    row_counts = {index: count for index, count, _ in partition_sizes}
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=start,
        )
    )
    row_number = (
        F.get(typed_literal(offsets, "array<bigint>"), partition_id)
        + F.col(output_col) % 2**_ROW_BITS
    )
    return Measured(
        checkpointed.withColumn(output_col, row_number),
        sum(row_counts.values()),
        sum(size for _, _, size in partition_sizes),
    )


def number_rows_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Number rows from 0 within groups of any size, and add ``group_size``. Group keys must not be null."""
    numbered = number_rows(df, [*group_cols, *order_by], output_col).frame
    group_stats = numbered.groupBy(*group_cols).agg(
        F.min(output_col).alias("_first"), F.count("*").alias("group_size")
    )
    return (
        lookup(numbered, group_stats, group_cols)
        .withColumn(output_col, F.col(output_col) - F.col("_first"))
        .drop("_first")
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a one-based ``rank``.

    For ``k`` up to 1,000, Spark limits each group to ``k`` rows per task before the shuffle, so a
    skewed group costs no more than any other.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def top_rows(df: DataFrame, ascending_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows in ascending order, with a one-based ``rank``. Negate a number to sort descending."""
    keyed = df.select(F.struct(*ascending_by).alias("key"), F.struct("*").alias("row"))
    top_k = (
        keyed.orderBy("key")
        .limit(k)
        .agg(F.sort_array(F.collect_list(F.struct("key", "row"))).alias("best"))
    )
    return top_k.select(F.posexplode("best")).select(
        (F.col("pos") + 1).alias("rank"), "col.row.*"
    )
