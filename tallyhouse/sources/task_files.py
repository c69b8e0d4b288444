"""List and read input files inside Spark tasks, using PyArrow file systems.

Spark's built-in file sources skip names that begin with a dot or an underscore, do not detect modified files,
and either fail the whole job for one unreadable file or skip it without reporting why.
"""

import os
import re
import sys
import time
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes with a native Arrow client, mapped to the Arrow scheme. Other schemes are opened through libhdfs.
ARROW_SCHEMES = {
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

# Object stores report modification times with one-second resolution.
CLOCK_TICK_SECONDS = 1

# Layout of Hadoop's local .crc sidecar files: magic bytes, bytes per checksum, then CRC-32 checksums, four bytes each.
CHECKSUM_MARK, CHECKSUM_BYTES = b"crc\0", 4

# Matches the escape sequences that replace non-UTF-8 bytes in listed file names.
ESCAPED_BYTE = re.compile(r"\\x[89a-f][0-9a-f]")


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a file system and the path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    if scheme in ARROW_SCHEMES:
        return fs.FileSystem.from_uri(f"{ARROW_SCHEMES[scheme]}:{quote(rest, '/:@')}")
    authority, fs_path = re.fullmatch(r"(?://([^/]*))?(.*)", rest, re.DOTALL).groups()
    return fs.HadoopFileSystem(f"{scheme}://{authority or '/'}", port=0), fs_path


class DropFolder:
    """A landing directory, identified by its fully qualified Hadoop path.

    A file's *stamp* is a version string that changes on every write, even if the size and content stay the same.
    """

    def __init__(self, path: str):
        self._fs, self._root = locate(path)
        self._is_local = isinstance(self._fs, fs.LocalFileSystem)

    def entries(self, suffix: str) -> list[tuple[str, int, str | None]]:
        """List the name, size and stamp of each file ending in ``suffix``, sorted by name. Not recursive."""
        file_infos = self._fs.get_file_info(fs.FileSelector(self._root))
        files = [
            (name, info)
            for info in file_infos
            if info.is_file and (name := _get_file_name(info)).endswith(suffix)
        ]
        if not self._is_local:
            # Wait one clock tick: later writes get a newer stamp, and earlier writes are included in the read.
            time.sleep(CLOCK_TICK_SECONDS)
        return sorted((name, *self._size_and_stamp(name, info)) for name, info in files)

    def entry(self, name: str) -> tuple[str, int, str | None]:
        """Return one file's name, size and stamp. On failure the stamp is None, and ``open`` reports the cause."""
        try:
            return name, *self._size_and_stamp(
                name, self._fs.get_file_info(f"{self._root}/{name}")
            )
        except OSError:
            return name, 0, None

    def _size_and_stamp(self, name: str, info: fs.FileInfo) -> tuple[int, str | None]:
        if not self._is_local:
            return (info.size, str(info.mtime_ns)) if info.is_file else (0, None)
        try:
            stat_result = os.stat(f"{self._root}/{name}")
        except OSError:
            return 0, None
        # A sender can backdate mtime but not ctime, so include both.
        return (
            stat_result.st_size,
            f"{stat_result.st_mtime_ns}/{stat_result.st_ctime_ns}",
        )

    @contextmanager
    def open(self, name: str, size: int, stamp: str | None) -> Iterator["OpenFile"]:
        """Open a listed file. Raise ``OSError`` on any failure, or if the file has changed since it was listed.

        ``FileNotFoundError`` is raised only if the file is missing, not if this host cannot reach the directory.
        """
        try:
            stream = self._fs.open_input_file(f"{self._root}/{name}")
        except FileNotFoundError as exc:
            if ESCAPED_BYTE.search(name):
                raise OSError("the file's name is not UTF-8") from exc
            if self._fs.get_file_info(self._root).type != fs.FileType.Directory:
                raise OSError(f"the folder is out of reach: {exc}") from exc
            raise
        with stream:
            yield OpenFile(
                stream, size, f"{self._root}/.{name}.crc" if self._is_local else None
            )
        if self.entry(name) != (name, size, stamp):
            raise OSError("the file has changed since it was listed")


class OpenFile:
    """A byte-range file reader. Reads within the most recently fetched range are served from a buffer."""

    def __init__(self, stream: pa.NativeFile, size: int, checksum_path: str | None):
        self.size = size
        self._stream = stream
        self._start = 0
        self._held = b""
        self._checksum_path = checksum_path
        self._bytes_per_sum = 0
        if checksum_path and os.path.isfile(checksum_path):
            with open(checksum_path, "rb") as crc_file:
                if crc_file.read(len(CHECKSUM_MARK)) == CHECKSUM_MARK:
                    self._bytes_per_sum = int.from_bytes(crc_file.read(CHECKSUM_BYTES))

    def read(self, start: int, stop: int) -> bytes:
        """Read bytes from ``start`` up to ``stop`` or the end of the file."""
        stop = min(stop, self.size)
        chunk_size = self._bytes_per_sum or 1
        if start < self._start or stop > self._start + len(self._held):
            aligned_start = start - start % chunk_size
            aligned_stop = min(stop + -stop % chunk_size, self.size)
            data = self._stream.read_at(aligned_stop - aligned_start, aligned_start)
            if len(data) < aligned_stop - aligned_start:
                raise OSError(
                    f"the file ends after {aligned_start + len(data)} of its {self.size} bytes"
                )
            if self._bytes_per_sum:
                self._verify(aligned_start, data)
            self._start, self._held = aligned_start, data
        return self._held[start - self._start : stop - self._start]

    def _verify(self, first: int, data: bytes) -> None:
        with open(self._checksum_path, "rb") as crc_file:
            crc_file.seek(
                len(CHECKSUM_MARK) + CHECKSUM_BYTES * (1 + first // self._bytes_per_sum)
            )
            for pos in range(0, len(data), self._bytes_per_sum):
                if zlib.crc32(data[pos : pos + self._bytes_per_sum]) != int.from_bytes(
                    crc_file.read(CHECKSUM_BYTES)
                ):
                    raise OSError(
                        f"checksum error at byte {first + pos}, by {self._checksum_path}"
                    )


def _get_file_name(info: fs.FileInfo) -> str:
    try:
        path = info.path
    except UnicodeDecodeError as exc:
        path = exc.object.decode(errors="backslashreplace")
    return path.rpartition("/")[2]


def build_manifest_batch(entries: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert ``DropFolder`` entries, already sorted by name, to a batch of manifest rows."""
    rows = [(*entry, position) for position, entry in enumerate(entries, start=1)]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
