"""WARC records, WARC files, and a content-addressed archive that deduplicates payloads.

A record is a row of two binary columns. ``header`` is everything before the payload: the WARC fields and,
for an HTTP message, its header too. ``payload`` is the rest of the record's block.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate, literal
from tallyhouse.llm.frames import (
    LARGE_ROW_WRITE_OPTIONS,
    column,
    lean_jobs,
    encode_utf8,
)
from tallyhouse.operators.joins import lookup, salted_join
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.scratch import Scratch, materialize
from tallyhouse.sources.task_files import locate

CRLF = "\r\n"
BLANK_LINE = 2 * CRLF
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "header binary, payload binary"
HEADER_SCHEMA = "header binary, address binary, length bigint"
PAYLOAD_SCHEMA = "address binary, payload binary"
BYTES_PER_BATCH = 8 << 20
GZIP_MAGIC = b"\x1f\x8b"


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Build one record per page, with id ``urn:page:<id>:<SHA-1>``, the given ``date`` and a UTF-8 HTML payload.

    Among duplicate payloads of at least ``min_revisit_bytes``, the page with the largest id is the response, and
    the others are revisits that refer to it and have no payload. Null HTML is treated as empty, a null URL becomes
    ``about:invalid``, and line breaks in URLs are escaped. Pages with a null id, and all pages tied for the
    largest id, are responses. Duplicate rows produce duplicate records, and other columns are ignored. Page size
    is bounded by the 2 GB cell limit, and empty input returns no records.
    """
    hashed_pages = pages.select(
        column(id_column).cast("long").alias("id"),
        column(url_column).alias("url"),
        encode_utf8(html_column).alias("body"),
    ).withColumn("address", _hash_payload("body"))
    large_pages = hashed_pages.filter(F.length("body") >= min_revisit_bytes)
    duplicates = aggregate(
        large_pages, ["address"], original="max(id)", first="min(id)"
    ).filter("first < original")
    flagged_pages = lookup(
        hashed_pages, materialize(duplicates.drop("first")), ["address"], "left"
    ).selectExpr("*", "coalesce(id < original, false) AS revisit", "sha1(body) AS sha1")
    http_header = _build_header(
        "'HTTP/1.1 200 OK'",
        "'Content-Type: text/html; charset=utf-8'",
        "'Content-Length: ' || length(body)",
    )
    warc_header = _build_header(
        "'WARC/1.1'",
        "'WARC-Type: ' || IF(revisit, 'revisit', 'response')",
        "'WARC-Record-ID: <urn:page:' || coalesce(string(id), '') || ':' || sha1 || '>'",
        literal(f"WARC-Date: {date}"),
        r"'WARC-Target-URI: ' || replace(replace(coalesce(url, 'about:invalid'), '\r', '%0D'), '\n', '%0A')",
        "'WARC-Payload-Digest: sha1:' || sha1",
        f"IF(revisit, 'WARC-Profile: {REVISIT_PROFILE}', NULL)",
        "IF(revisit, 'WARC-Refers-To: <urn:page:' || original || ':' || sha1 || '>', NULL)",
        "'Content-Type: application/http; msgtype=response'",
        "'Content-Length: ' || (octet_length(http) + IF(revisit, 0, length(body)))",
    )
    return flagged_pages.withColumn("http", F.expr(http_header)).selectExpr(
        f"binary({warc_header} || http) AS header", "IF(revisit, X'', body) AS payload"
    )


def get_warc_field(name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    warc_header = F.substring_index(F.col("header").cast("string"), BLANK_LINE, 1)
    return F.nullif(
        F.regexp_extract(
            warc_header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1
        ),
        F.lit(""),
    )


def extract_page_id(name: str) -> Column:
    """Extract the page id from a field containing a ``build_page_records`` record id; null for any other value."""
    return F.regexp_extract(get_warc_field(name), r"^<urn:page:(-?\d+):", 1).try_cast(
        "long"
    )


class Archive:
    """Two Parquet tables in a folder: verbatim record headers, and payloads keyed by their SHA-256 hash."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def add(self, records: DataFrame) -> None:
        """Append records, skipping payloads already in the archive. Concurrent writers are not supported.

        Addresses are computed from the payload, never taken from a header. A null header or payload is treated as
        empty. Payloads are written first, so a failed job leaves no orphaned headers. ``records`` is
        evaluated twice and must return the same rows both times.
        """
        rows = records.select(
            encode_utf8("header").alias("header"),
            encode_utf8("payload").alias("payload"),
        )
        rows = rows.withColumn("address", _hash_payload("payload"))
        new_payloads = rows.select("address", "payload").dropDuplicates(["address"])
        if self.folder.has("payloads"):
            new_payloads = new_payloads.join(
                self._read("payloads", PAYLOAD_SCHEMA).select("address"),
                "address",
                "left_anti",
            )
        with lean_jobs(self.spark):
            new_payloads.write.mode("append").options(
                **LARGE_ROW_WRITE_OPTIONS
            ).parquet(f"{self.folder.path}/payloads")
            headers = rows.selectExpr(
                "header", "address", "bigint(length(payload)) AS length"
            )
            headers.write.mode("append").option("compression", "zstd").parquet(
                f"{self.folder.path}/headers"
            )

    def records(self) -> DataFrame:
        """Return all records as they were added, in no particular order, with a ``full_payload`` column.

        ``full_payload`` is the record's own payload or, for an empty revisit, that of the referenced record (null
        if it is not in the archive). Payload hashes are verified on read, and a corrupt or missing payload fails
        the job. An empty archive returns no records.
        """
        headers = self._read("headers", HEADER_SCHEMA)
        is_revisit = (get_warc_field("WARC-Type") == "revisit") & (F.col("length") == 0)
        with_targets = headers.withColumns(
            {
                "revisit": is_revisit,
                "target": F.when(is_revisit, get_warc_field("WARC-Refers-To")),
            }
        )
        record_addresses = headers.filter(~is_revisit).select(
            get_warc_field("WARC-Record-ID").alias("target"), "address"
        )
        targets = record_addresses.join(
            with_targets.select("target").distinct(), "target"
        )
        with Scratch(self.spark) as scratch:
            targets = scratch.materialize(
                aggregate(targets, ["target"], referred="min(address)")
            )
            resolved = materialize(
                lookup(with_targets, targets, ["target"], "left").selectExpr(
                    "header",
                    "coalesce(revisit, false) AS revisit",
                    "coalesce(referred, address) AS address",
                    "coalesce(revisit, false) AND referred IS NULL AS dangling",
                )
            )
        payloads = self._read("payloads", PAYLOAD_SCHEMA)
        verified_payloads = payloads.select(
            "address",
            F.when(
                _hash_payload("payload") == F.col("address"), F.col("payload")
            ).alias("stored"),
        )
        payload_or_error = "coalesce(stored, raise_error('payload ' || lower(hex(address)) || ' is damaged or missing'))"
        return salted_join(resolved, verified_payloads, ["address"], "left").selectExpr(
            "header",
            f"IF(revisit, X'', {payload_or_error}) AS payload",
            f"IF(dangling, NULL, {payload_or_error}) AS full_payload",
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.folder.path}/{name}"] * self.folder.has(name)
        )


def write_warc_files(
    records: DataFrame,
    output_dir: str,
    records_per_file: int = 10_000,
    compression: str = "none",
) -> None:
    """Write records as WARC files to a new directory, uncompressed or with ``gzip``."""
    blocks = records.select(
        F.concat(encode_utf8("header"), encode_utf8("payload")).cast("string")
    )
    blocks.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression=compression, lineSep=BLANK_LINE
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from uncompressed or gzipped WARC files of any size. A malformed record fails the job.

    The format is not splittable, so each file is streamed by a single task, one batch of records at a time.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS path")
    )
    return files.mapInArrow(_parse_files, RECORD_SCHEMA)


def _hash_payload(payload_column: str) -> Column:
    return F.unhex(F.sha2(payload_column, 256))


def _build_header(*lines: str) -> str:
    """Return a SQL expression that joins the non-null lines into a header."""
    return f"concat_ws({literal(CRLF)}, {', '.join(lines)}) || {literal(BLANK_LINE)}"


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"header": pa.binary(), "payload": pa.binary()})
    for path in (
        unquote(uri) for batch in batches for uri in batch["path"].to_pylist()
    ):
        filesystem, fs_path = locate(path)
        with io.BufferedReader(
            filesystem.open_input_stream(fs_path, compression=None)
        ) as file:
            stream, buffer, buffered_bytes = (
                (
                    gzip.GzipFile(fileobj=file)
                    if file.peek().startswith(GZIP_MAGIC)
                    else file
                ),
                [],
                0,
            )
            for header, payload in _parse_records(stream, path):
                buffer.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, schema)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while line := stream.readline():
        if not line.strip():
            continue
        lines = [line]
        while lines[-1].strip():
            lines.append(stream.readline())
        warc_header = b"".join(lines)
        length_match = re.search(rb"(?im)^Content-Length:[ \t]*(\d+)", warc_header)
        if (
            not warc_header.startswith(b"WARC/")
            or not length_match
            or len(block := stream.read(int(length_match[1]))) < int(length_match[1])
        ):
            raise ValueError(f"{path} has a broken or cut record: {line[:40]!r}")
        http_end = re.search(
            rb"(?im)^Content-Type:[ \t]*application/http", warc_header
        ) and re.search(rb"\r?\n\r?\n", block)
        payload_start = http_end.end() if http_end else 0
        yield warc_header + block[:payload_start], block[payload_start:]
