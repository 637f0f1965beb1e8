"""Read raw text files into DataFrames.

Spark's built-in readers skip empty files and names that start with a dot or an underscore, and they collect the whole
listing on one node. Directories of whole files are therefore listed and read inside tasks, using Arrow file systems.
"""

import os
import posixpath
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from lexmill.plans.arrays import rows_to_batch
from lexmill.plans.packing import repartition_by_size
from lexmill.plans.ranking import number_rows
from lexmill.plans.staging import stage
from lexmill.sources.folders import StoragePath

_DIRS_PER_TASK = 100
_LISTING_BATCH_SIZE = 10_000
_BYTES_PER_TASK = 128 * 2**20
# Opening a file takes about as long as processing this much text.
_FILE_OPEN_COST_BYTES = 16 * 2**10
_BYTES_PER_BATCH = 16 * 2**20
_CHECKSUM_FILE_RE = re.compile(r"\.(.+)\.crc", re.DOTALL)
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
        "is_folder": pa.bool_(),
    }
)

# Takes an open file and a byte range, and returns a tuple of field values.
RangeProcessor = Callable[[pa.NativeFile, int, int], tuple]


@dataclass(frozen=True)
class FileTree:
    """A listing of all ``files`` under a root, as ``path`` (relative to the root), ``modified_at`` and ``size``.

    Hidden and empty files are included. Only a Hadoop checksum file ``.x.crc`` next to a file ``x`` is skipped.
    A file's name or extension does not affect how it is read.
    """

    uri: str
    files: DataFrame

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "FileTree":
        """List a directory tree breadth-first, processing the directories of each level in parallel.

        Each directory is listed sequentially. Fetching file metadata, which is the slow part on a mounted file
        system, is distributed evenly across tasks even if one directory contains all files.
        """
        uri = re.sub("^s3[an]:", "s3:", StoragePath(spark, root).uri())
        folders = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
        levels = []
        while not folders.isEmpty():
            listing = stage(
                folders.mapInArrow(
                    partial(_list_directories, uri), from_arrow_schema(_ENTRY_SCHEMA)
                )
            )
            repartitioned_df = listing.spread("path", rows_per_task=_LISTING_BATCH_SIZE)
            levels.append(
                stage(
                    repartitioned_df.mapInArrow(
                        partial(_resolve_file_metadata, uri), repartitioned_df.schema
                    )
                )
            )
            folders = (
                levels[-1]
                .where(F.col("is_folder"))
                .spread("path", rows_per_task=_DIRS_PER_TASK)
            )
        entries = reduce(DataFrame.union, (level.frame for level in levels))
        return cls(uri, entries.where(~F.col("is_folder")).drop("is_folder"))

    def whole_files(self) -> DataFrame:
        """Return the files, each with a ``start``/``stop`` byte range covering the whole file."""
        return self.files.withColumns(
            {"start": F.lit(0).cast("long"), "stop": F.col("size")}
        )

    def map_ranges(
        self, ranges: DataFrame, work: RangeProcessor, fields: str
    ) -> DataFrame:
        """Apply ``work`` to each row's byte range ``[start, stop)`` of ``path`` and append the results as ``fields``.

        Tasks are balanced by total bytes, even if the range sizes are skewed.
        """
        result_schema = StructType.fromDDL(fields)
        repartitioned_df = repartition_by_size(
            ranges,
            F.col("stop") - F.col("start") + _FILE_OPEN_COST_BYTES,
            _BYTES_PER_TASK,
        )
        return repartitioned_df.mapInArrow(
            partial(_map_ranges, self.uri, work, to_arrow_schema(result_schema)),
            StructType([*ranges.schema, *result_schema]),
        )

    def read(self, ranges: DataFrame, compression: str | None = None) -> DataFrame:
        """Add the ``content`` of each range, decoded as UTF-8. Invalid bytes become the replacement character."""

        def read_range(file: pa.NativeFile, start: int, stop: int) -> tuple[bytes]:
            return (
                pa.input_stream(
                    pa.py_buffer(file.read_at(stop - start, start)), compression
                ).read(),
            )

        raw_df = self.map_ranges(ranges, read_range, "content binary")
        return raw_df.withColumn(
            "content", F.make_valid_utf8(F.col("content").cast("string"))
        )


def read_whole_files(
    spark: SparkSession, root: str, compression: str | None = None
) -> DataFrame:
    """Read every file of a ``FileTree`` as ``path``, ``modified_at`` and ``content``.

    Files are decompressed only if a ``compression`` codec, such as ``gzip`` or ``zstd``, is given. It applies to all files.
    """
    tree = FileTree.under(spark, root)
    return tree.read(tree.whole_files(), compression).select(
        "path", "modified_at", "content"
    )


def read_numbered_files(
    spark: SparkSession, root: str, compression: str | None = None
) -> DataFrame:
    """Read every file as ``file_id`` (zero-based, in path order), ``path`` and ``content``. Only the listing is sorted."""
    tree = FileTree.under(spark, root)
    numbered_df = number_rows(tree.whole_files(), ["path"], "file_id").frame
    return tree.read(numbered_df, compression).select("file_id", "path", "content")


def _list_directories(
    uri: str, folders: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    paths = (path for batch in folders for path in batch["path"].to_pylist())
    entries = (
        entry
        for directory in paths
        for entry in iter_directory_entries(filesystem, root, directory)
    )
    while chunk := list(islice(entries, _LISTING_BATCH_SIZE)):
        yield rows_to_batch(chunk, _ENTRY_SCHEMA)


def iter_directory_entries(
    filesystem: fs.FileSystem, root: str, directory: str
) -> Iterator[tuple]:
    """Yield a directory's entries. Mounted file systems stream paths only; other stores list all at once, with metadata."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(posixpath.join(root, directory)) as entries:
            yield from (
                (posixpath.join(directory, entry.name), None, None, None)
                for entry in entries
            )
    else:
        file_infos = filesystem.get_file_info(
            fs.FileSelector(posixpath.join(root, directory))
        )
        yield from filter(None, (_to_entry(directory, info) for info in file_infos))


def _to_entry(directory: str, info: fs.FileInfo) -> tuple | None:
    """Convert a file or directory to a listing entry. Return None for anything else, such as a pipe or broken link."""
    if info.type not in (fs.FileType.File, fs.FileType.Directory):
        return None
    return (
        posixpath.join(directory, info.base_name),
        (info.mtime_ns or 0) // 1000,
        info.size,
        not info.is_file,
    )


def _resolve_file_metadata(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch metadata for entries that lack it, and drop checksum files."""
    filesystem, root = fs.FileSystem.from_uri(uri)

    def resolve_entry(entry: dict) -> tuple | None:
        directory, name = posixpath.split(entry["path"])
        checksum_match = _CHECKSUM_FILE_RE.fullmatch(name)
        if (
            checksum_match
            and filesystem.get_file_info(
                posixpath.join(root, directory, checksum_match[1])
            ).is_file
        ):
            return None
        if entry["is_folder"] is None:
            return _to_entry(
                directory,
                filesystem.get_file_info(posixpath.join(root, directory, name)),
            )
        return tuple(entry.values())

    for batch in batches:
        yield rows_to_batch(
            list(filter(None, map(resolve_entry, batch.to_pylist()))), _ENTRY_SCHEMA
        )


def _map_ranges(
    uri: str, work: RangeProcessor, fields: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        results, batch_bytes = [], 0
        for num_processed, row in enumerate(
            batch.select(["path", "start", "stop"]).to_pylist(), 1
        ):
            with filesystem.open_input_file(posixpath.join(root, row["path"])) as file:
                results.append(tuple(work(file, row["start"], row["stop"])))
            batch_bytes += row["stop"] - row["start"]
            if batch_bytes >= _BYTES_PER_BATCH or num_processed == len(batch):
                columns = [
                    *batch[num_processed - len(results) : num_processed].columns,
                    *rows_to_batch(results, fields).columns,
                ]
                yield pa.record_batch(columns, [*batch.column_names, *fields.names])
                results, batch_bytes = [], 0


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a large text file in parallel as zero-based ``line_no`` and ``line``. Invalid UTF-8 bytes are dropped."""
    sanitized = F.replace(
        F.make_valid_utf8("value"), F.lit("\N{REPLACEMENT CHARACTER}")
    )
    lines = spark.read.text(path).select(
        F.when(F.is_valid_utf8("value"), F.col("value"))
        .otherwise(sanitized)
        .alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("index"),
    )
    return number_rows(lines, ["file", "block", "index"], "line_no").frame.select(
        "line_no", "line"
    )
