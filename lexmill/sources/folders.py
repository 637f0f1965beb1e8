"""Path and directory utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark import RDD
from pyspark.sql import SparkSession


class StoragePath:
    """A Hadoop path with the file operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of everything in the directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in the directory, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def create(self, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._file_system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def text(self) -> str:
        """Read a small file as text."""
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()


def remove_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint directory that this application wrote for ``rdd``."""
    checkpoint_dir = StoragePath(spark, rdd.getCheckpointFile())
    checkpoint_dir._file_system.delete(checkpoint_dir._path, True)


class TempDirectory(StoragePath):
    """A uniquely named temporary directory that its creator can remove."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)


class Version(NamedTuple):
    path: str
    label: str


class VersionedDirectory:
    """A single-writer directory whose content is replaced by adding a numbered version.

    A version is visible only once its commit marker is written. Readers therefore never see partial output, an
    interrupted run leaves the last committed version in place, and nothing is ever deleted or renamed.
    """

    _MARKERS = "_committed"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._last_number = None

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        names = StoragePath(self.spark, f"{self.path}/{self._MARKERS}").names()
        return [
            Version(f"{self.path}/{name}", name.partition("-")[2]) for name in names
        ]

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"{self.path} holds no finished output.")
        return versions[-1].path

    @contextmanager
    def new_version(self, label: str) -> Iterator[str]:
        """Yield an unused path to write to, and commit it if the block exits without an error."""
        if self._last_number is None:
            prefixes = (
                name.partition("-")[0]
                for name in StoragePath(self.spark, self.path).names()
            )
            self._last_number = max(
                (int(prefix) for prefix in prefixes if prefix.isdecimal()), default=0
            )
        self._last_number += 1
        name = f"{self._last_number:08d}-{label}"
        yield f"{self.path}/{name}"
        StoragePath(self.spark, f"{self.path}/{self._MARKERS}/{name}").create()
