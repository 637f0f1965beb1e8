"""Single-writer Parquet tables that support batch appends or upserts.

Each write is a new version of a ``VersionedDirectory``, so an interrupted write has no effect and can be retried.
Batch IDs are increasing, and a table ignores any ID at or below the last one it committed.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmill.plans.lookups import lookup
from lexmill.plans.staging import measure
from lexmill.sources.folders import StoragePath, VersionedDirectory

_MANIFEST_FILE = "_manifest.json"


class Run(NamedTuple):
    """A data directory for one bucket, with at most one row per key. ``path`` is relative to the table root."""

    path: str
    bytes: int


class AppendOnlyTable:
    """An append-only table whose existing data is never rewritten."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.folder = VersionedDirectory(spark, path)
        self.last_batch = max(
            (
                int(version.label.rpartition("-")[2])
                for version in self.folder.versions()
            ),
            default=-1,
        )

    def holds(self, batch_id: int) -> bool:
        return batch_id <= self.last_batch

    def add(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch idempotently. ``batch_id`` defaults to the next ID."""
        batch_id = self.last_batch + 1 if batch_id is None else batch_id
        if not self.holds(batch_id):
            self._store(changes, f"batch-{batch_id}")
            self.last_batch = batch_id

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self.spark.read.schema(self.schema).parquet(
            *(version.path for version in self.folder.versions())
        )

    def _store(self, changes: DataFrame, label: str) -> None:
        with self.folder.new_version(label) as path:
            changes.write.parquet(path)


class MergeTable(AppendOnlyTable):
    """A merge-on-read table with one row per key, stored in hash buckets as runs of decreasing size.

    ``merge`` must reduce rows to one per key, regardless of their order and grouping. A batch adds one run to each
    bucket it touches. A run is compacted only once at least ``min_runs`` newer runs total ``merge_share`` of its size,
    so each row is rewritten a logarithmic number of times. Every version has a manifest of its active runs.
    A new table is seeded with the rows in ``initial``, which are written with the first batch. The number of
    ``buckets`` is fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        initial: DataFrame | None = None,
        *,
        buckets: int = 8,
        merge_share: float = 0.5,
        min_runs: int = 8,
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.merge = merge
        self.initial = initial
        self.merge_share = merge_share
        self.min_runs = min_runs
        self._runs = self._stored_runs() or [[] for _ in range(buckets)]

    def read(self) -> DataFrame:
        """Read the current snapshot, merging only the keys that changed after their bucket's oldest run."""
        runs_by_bucket = self._stored_runs()
        if not runs_by_bucket and self.initial is not None:
            return self.initial
        base_df = self._read([run for runs in runs_by_bucket for run in runs[:1]])
        delta_runs = [run for runs in runs_by_bucket for run in runs[1:]]
        if not delta_runs:
            return base_df
        changed_keys = measure(self._read(delta_runs).select(*self.keys))
        unchanged_df, changed_df = (
            lookup(base_df, changed_keys, self.keys, how) for how in ("anti", "semi")
        )
        return unchanged_df.unionByName(
            self.merge(changed_df.unionByName(self._read(delta_runs)))
        ).select(self.schema.names)

    def paths_in_use(self) -> list[str]:
        """Return the directories of the current snapshot. A retention job may delete all other ``bucket=`` directories."""
        return [
            f"{self.folder.path}/{run.path}"
            for runs in self._stored_runs()
            for run in runs
        ]

    def _store(self, changes: DataFrame, label: str) -> None:
        runs_by_bucket = [list(runs) for runs in self._runs]
        with self.folder.new_version(label) as path:
            if self.last_batch < 0 and self.initial is not None:
                self._write(self.initial, f"{path}/initial", runs_by_bucket)
            self._write(self.merge(changes), f"{path}/changes", runs_by_bucket)
            runs_to_compact = []
            for runs in runs_by_bucket:
                compaction_start = self._first_due(runs)
                runs_to_compact += runs[compaction_start:]
                del runs[compaction_start:]
            if runs_to_compact:
                self._write(
                    self.merge(self._read(runs_to_compact)),
                    f"{path}/merged",
                    runs_by_bucket,
                )
            StoragePath(self.spark, f"{path}/{_MANIFEST_FILE}").create(
                json.dumps(runs_by_bucket)
            )
        self._runs = runs_by_bucket

    def _first_due(self, runs: list[Run]) -> int:
        """Return the index of the first run to compact, or ``len(runs)`` if no compaction is needed."""
        for index, run in enumerate(runs[: -self.min_runs]):
            if (
                sum(newer_run.bytes for newer_run in runs[index + 1 :])
                >= self.merge_share * run.bytes
            ):
                return index
        return len(runs)

    def _write(self, df: DataFrame, path: str, runs_by_bucket: list[list[Run]]) -> None:
        """Write ``df`` partitioned by bucket, and append a run to ``runs_by_bucket`` for each bucket that received rows."""
        bucketed_df = df.withColumn(
            "bucket", F.pmod(F.xxhash64(*self.keys), F.lit(len(runs_by_bucket)))
        )
        bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            path
        )
        for name in StoragePath(self.spark, path).names():
            if name.startswith("bucket="):
                size_bytes = StoragePath(self.spark, f"{path}/{name}").size()
                relative_path = path[len(self.folder.path) + 1 :]
                runs_by_bucket[int(name.removeprefix("bucket="))].append(
                    Run(f"{relative_path}/{name}", size_bytes)
                )

    def _stored_runs(self) -> list[list[Run]]:
        versions = self.folder.versions()
        manifest = (
            StoragePath(self.spark, f"{versions[-1].path}/{_MANIFEST_FILE}").text()
            if versions
            else "[]"
        )
        return [[Run(*run) for run in runs] for runs in json.loads(manifest)]

    def _read(self, runs: list[Run]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.folder.path}/{run.path}" for run in runs)
        )
