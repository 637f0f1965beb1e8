"""Materialize intermediate results in shared storage and measure their size.

A checkpoint is computed once, truncates the lineage and survives the loss of any executor.
"""

import atexit
import math
import operator
import shutil
import tempfile
import threading
import uuid
from dataclasses import dataclass
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    MapType,
    NumericType,
    StringType,
    StructType,
    UserDefinedType,
)

from lexmill.functions.expressions import named
from lexmill.sources.folders import TempDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SLOT_BYTES = 8
_setup_lock = threading.Lock()
_scratch_tables: WeakKeyDictionary[DataFrame, TempDirectory] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(
                CHECKPOINT_SETTING, None
            ) or _create_local_folder(sc.master)
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def _create_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="lexmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``frame`` as Parquet at a new ``path``. This is smaller than a checkpoint and allows column and range pruning."""
    spark = frame.sparkSession
    if path:
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)
    temp_dir = TempDirectory(spark, get_shared_folder(spark), "table")
    stored_df = store(frame, temp_dir.path)
    _scratch_tables[stored_df] = temp_dir
    return stored_df


def delete_scratch_table(stored_df: DataFrame) -> None:
    """Delete a table that ``store`` wrote to a generated path; ignore any other. Call only once nothing reads it."""
    if temp_dir := _scratch_tables.pop(stored_df, None):
        temp_dir.remove()


@dataclass(frozen=True)
class Measured:
    """A DataFrame with its exact row count and approximate in-memory size."""

    frame: DataFrame
    rows: int
    bytes: int

    def select(self, *columns: Column | str) -> "Measured":
        """Project columns. The projection must not widen the rows, so that the measured size remains an upper bound."""
        return Measured(self.frame.select(*columns), self.rows, self.bytes)

    def where(self, condition: Column) -> "Measured":
        """Filter rows, keeping ``rows`` and ``bytes`` as upper bounds."""
        return Measured(self.frame.where(condition), self.rows, self.bytes)

    def spread(self, *keys: str, rows_per_task: int) -> DataFrame:
        """Repartition across all cores, for work that is expensive relative to its input size."""
        num_cores = self.frame.sparkSession.sparkContext.defaultParallelism
        return self.frame.repartition(
            max(num_cores, math.ceil(self.rows / rows_per_task)), *keys
        )


def measure(frame: DataFrame) -> Measured:
    """Measure a DataFrame that is cheap to rescan. Optimizer estimates are unreliable after an explode."""
    row_count, size_bytes = frame.agg(*size_aggregates(frame)).collect()[0]
    return Measured(frame, row_count, size_bytes or 0)


def size_aggregates(frame: DataFrame) -> list[Column]:
    """Return aggregate expressions for the row count and estimated size in bytes."""
    return [F.count("*"), F.sum(estimate_row_bytes(frame))]


def estimate_row_bytes(frame: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    return reduce(
        operator.add,
        (_bytes(named(field.name), field.dataType) for field in frame.schema),
    )


def stage(frame: DataFrame | Measured) -> Measured:
    """Checkpoint and measure a DataFrame, unless it is already measured."""
    # An ``Observation`` would save the second pass, but in Spark 4.1 it leaves the session unable to
    # serialize fitted MLlib models.
    return frame if isinstance(frame, Measured) else measure(checkpoint(frame))


def _bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value in Spark's internal row format."""
    if isinstance(data_type, UserDefinedType):
        return _bytes(F.unwrap_udt(value), data_type.sqlType())
    zero = F.lit(0).cast("long")
    if isinstance(data_type, StructType):
        payload_bytes = reduce(
            operator.add,
            (_bytes(value[field.name], field.dataType) for field in data_type),
            zero,
        )
    elif isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        payload_bytes = _bytes(F.map_keys(value), keys_type) + _bytes(
            F.map_values(value), values_type
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        is_32_bit = isinstance(data_type.elementType, (FloatType, IntegerType))
        payload_bytes = F.array_size(value).cast("long") * (4 if is_32_bit else 8)
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _bytes(x, data_type.elementType)
        )
    else:
        return F.lit(_SLOT_BYTES)
    return F.coalesce(payload_bytes, zero) + 2 * _SLOT_BYTES
