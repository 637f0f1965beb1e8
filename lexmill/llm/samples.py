"""Size limits for training samples. A row limit alone is not enough when texts can be very long."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmill.functions.expressions import ColumnOrName


def take_within_budget(
    df: DataFrame,
    group: str,
    order_by: Sequence[ColumnOrName],
    size: ColumnOrName,
    budget: int,
) -> DataFrame:
    """Return each group's first rows, up to and including the row whose cumulative size reaches ``budget``.

    Rows are never truncated. Each group is sorted in a single task, so its row count must already be bounded.
    """
    preceding_rows = (
        Window.partitionBy(group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = df.withColumn("_spent", F.sum(size).over(preceding_rows))
    return cumulative_df.where(F.isnull("_spent") | (F.col("_spent") < budget)).drop(
        "_spent"
    )
