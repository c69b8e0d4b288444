"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

LISTING_THRESHOLD_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"
MAX_DRIVER_LISTED_PATHS = 128
_listing_lock = threading.Lock()


class Folder:
    """A folder on the Hadoop file system determined by its path. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._path_of = self._hadoop.Path
        self._jvm = spark.sparkContext._jvm
        hadoop_path = self._path_of(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._root = self._fs.makeQualified(hadoop_path)
        self.path = self._root.toString()
        if self.path.startswith("file:"):
            # Bypass the local checksum layer, which creates .crc files and rejects names containing a colon.
            self._fs = self._fs.getRawFileSystem()

    def _child(self, name: str):
        return self._path_of(f"{self.path}/{name}")

    def resolved_path(self) -> str:
        """Return the path on the underlying file system, resolving any mount table such as ViewFs."""
        return (
            self._fs.resolvePath(self._root).toString()
            if self._fs.exists(self._root)
            else self.path
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with the given name."""
        return self._fs.exists(self._child(name))

    def file_size(self, name: str) -> int | None:
        """Return the size in bytes of a file directly in this folder, or ``None`` if there is no such file."""
        path = self._child(name)
        return (
            self._fs.getFileStatus(path).getLen()
            if "/" not in name and self._fs.isFile(path)
            else None
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as ``*/part-*``."""
        statuses = self._fs.globStatus(
            self._path_of(f"{exact_path(self.path)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in self._paths(statuses)
        )

    def _paths(self, statuses) -> list[str]:
        """Fetch the paths of file statuses in bulk to avoid several JVM round trips per file."""
        if statuses is None:
            return []
        joined_paths = self._jvm.scala.Predef.genericWrapArray(
            self._hadoop.FileUtil.stat2Paths(statuses)
        ).mkString("\0")
        return joined_paths.split("\0") if joined_paths else []

    def bytes_below(self, name: str) -> int:
        """Return the total size in bytes of all files under a child path."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, never overwriting an existing one."""
        temp_path = self._child(f"_{uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


class ManagedFolder(Folder):
    """A uniquely named folder under ``parent``. This is the only kind of folder the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._root, True)


def exact_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@contextmanager
def listing_in_place(spark: SparkSession) -> Iterator[None]:
    """Let readers list up to a few years of month folders directly, which beats starting a job for it."""
    with _listing_lock:
        if spark.conf.get(LISTING_THRESHOLD_KEY, None) is not None:
            yield
            return
        spark.conf.set(LISTING_THRESHOLD_KEY, MAX_DRIVER_LISTED_PATHS)
        try:
            yield
        finally:
            spark.conf.unset(LISTING_THRESHOLD_KEY)
