"""Output locations and writers for job tables, files and reports."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lexmill.plans.staging import new_scratch_path
from lexmill.sources.folders import VersionedDirectory

logger = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class JobOutput:
    """The output directory of a single job run."""

    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
        df.write.parquet(self.path(name), partitionBy=list(partition_by))
        return (
            df.sparkSession.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def csv(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write a directory of CSV files with headers."""
        df.write.options(**CSV_OPTIONS).partitionBy(*partition_by).csv(
            self.path(f"{name}.csv")
        )

    def report(self, name: str, metrics_df: DataFrame) -> DataFrame:
        """Log metrics, sorted by their first column, and write them to a single CSV file.

        The rows are collected to the driver, so their count must not grow with the input size.
        """
        table = metrics_df.toArrow().sort_by(metrics_df.columns[0])
        for row in table.to_pylist():
            logger.info("%s: %s", name, row)
        report_df = metrics_df.sparkSession.createDataFrame(table, metrics_df.schema)
        self.csv(name, report_df.coalesce(1))
        return report_df

    def report_rows(self, spark: SparkSession, name: str, rows: list[dict]) -> None:
        """Like ``report``, but for metrics that are already on the driver."""
        self.report(name, spark.createDataFrame(pa.Table.from_pylist(rows)))


@contextmanager
def job_output(spark: SparkSession, output_dir: str | None) -> Iterator[JobOutput]:
    """Create a run directory under ``output_dir``, defaulting to the shared scratch directory.

    When the block completes, this run supersedes earlier ones as the result of ``get_latest_output``.
    """
    with VersionedDirectory(
        spark, output_dir or new_scratch_path(spark, "output")
    ).new_version("run") as run_dir:
        yield JobOutput(run_dir)
    logger.info("Wrote %s", run_dir)


def get_latest_output(spark: SparkSession, output_dir: str) -> JobOutput:
    """Return the output of the latest completed run under ``output_dir``."""
    return JobOutput(VersionedDirectory(spark, output_dir).latest())
