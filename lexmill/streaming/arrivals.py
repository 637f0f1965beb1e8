"""Base class for streams that ingest a directory of Parquet files into a table with exactly-once semantics."""

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lexmill.sources.merge_table import AppendOnlyTable, MergeTable
from lexmill.sources.tables import SCHEMAS


class StreamingTable:
    """A persisted table that is updated incrementally from a file stream.

    Writes are idempotent: on restart, Spark replays the unfinished batch with the same ID, and the table
    skips IDs it has already committed. The checkpoint is stored inside the table directory, so the two
    stay in sync. A table without ``keys`` is append-only.
    """

    source: ClassVar[str]
    schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, path: str):
        self.spark, table_args = spark, (spark, path, StructType.fromDDL(self.schema))
        self.table = (
            MergeTable(*table_args, self.keys, self.merge)
            if self.keys
            else AppendOnlyTable(*table_args)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame. Override for operations that keep state across micro-batches."""
        return stream_df

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to append or upsert for one micro-batch."""
        raise NotImplementedError

    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce existing and new rows to one row per key."""
        raise NotImplementedError

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read()

    def follow(
        self, source_dir: str, files_per_batch: int = 1000, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. It triggers every ``interval`` or, if unset, processes the available files and stops."""
        reader = self.spark.readStream.schema(SCHEMAS[self.source]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        writer = (
            self.prepare(reader.parquet(source_dir))
            .writeStream.foreachBatch(self._store)
            .option("checkpointLocation", f"{self.table.folder.path}/_checkpoint")
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, source_dir: str, files_per_batch: int = 1000) -> DataFrame:
        """Ingest all files that have arrived since the last run and return the updated table."""
        self.follow(source_dir, files_per_batch).awaitTermination()
        return self.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.holds(batch_id):
            # Consume the replayed batch anyway: the state store is only updated when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.add(self.changes(batch_df), batch_id)
