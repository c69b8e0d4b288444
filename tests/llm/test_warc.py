"""Test WARC record round trips through files and the content-addressed archive. All pages are synthetic."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import warc
from tests.llm.corpora import make_df, with_colliding_columns

BODY = "é\r\n\r\nWARC/1.1\r\n" * 100
PAGES = [
    (1, "http://a.example/", BODY),
    (3, "http://b.example/\r\nWARC-Type: revisit", BODY),
    (3, "http://b.example/\r\nWARC-Type: revisit", BODY),
    (2, None, BODY),
    (None, "http://c.example/", BODY),
    (4, "http://d.example/", None),
    (5, "http://e.example/", ""),
]


@pytest.fixture
def records(spark):
    return warc.build_page_records(
        with_colliding_columns(
            make_df(spark, "page_id long, url string, html string", PAGES)
        )
    )


def as_bytes(records_df) -> list[tuple[bytes, bytes]]:
    return sorted(map(tuple, records_df.select("header", "payload").collect()))


def test_highest_page_id_is_response_and_duplicates_are_revisits(records):
    fields_df = records.select(
        warc.extract_page_id("WARC-Record-ID"),
        warc.get_warc_field("warc-type"),
        warc.extract_page_id("WARC-Refers-To"),
    )
    responses = [(page_id, "response", None) for page_id in (3, 3, 4, 5, None)]
    assert sorted(map(tuple, fields_df.collect()), key=str) == [
        (1, "revisit", 3),
        (2, "revisit", 3),
        *responses,
    ]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_warc_files_round_trip(spark, records, tmp_path, compression):
    warc.write_warc_files(
        records, str(tmp_path / "files"), records_per_file=2, compression=compression
    )
    assert as_bytes(warc.read_warc_files(spark, str(tmp_path / "files"))) == as_bytes(
        records
    )


def test_read_fails_on_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.0\r\nContent-Length: 10\r\n\r\nshort")
    with pytest.raises(Exception, match="broken or cut record"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_archive_deduplicates_payloads_and_round_trips_losslessly(
    spark, records, tmp_path
):
    orphan_header = (
        b"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:lost>\r\n\r\n"
    )
    extra_records = [
        (b"odd \xff header", bytes(range(256))),
        (b"again", BODY.encode()),
        (orphan_header, b""),
    ]
    archive = warc.Archive(spark, str(tmp_path / "archive"))
    archive.add(records)
    archive.add(make_df(spark, warc.RECORD_SCHEMA, [*extra_records, (None, None)]))
    assert as_bytes(archive.records()) == sorted(
        [*as_bytes(records), *extra_records, (b"", b"")]
    )
    stored_rows = pq.read_table(tmp_path / "archive" / "payloads").to_pylist()
    assert sorted(row["payload"] for row in stored_rows) == [
        b"",
        bytes(range(256)),
        BODY.encode(),
    ]
    assert all(
        row["address"] == hashlib.sha256(row["payload"]).digest() for row in stored_rows
    )
    revisit_df = archive.records().filter(warc.get_warc_field("WARC-Type") == "revisit")
    assert sorted((row.full_payload for row in revisit_df.collect()), key=bool) == [
        None,
        BODY.encode(),
        BODY.encode(),
    ]


def test_read_fails_on_corrupted_payload(spark, tmp_path):
    archive = warc.Archive(spark, str(tmp_path / "archive"))
    archive.add(make_df(spark, warc.RECORD_SCHEMA, [(b"header", b"payload")]))
    (tmp_path / "copy" / "payloads").mkdir(parents=True)
    (tmp_path / "copy" / "headers").symlink_to(tmp_path / "archive" / "headers")
    # Deliberately corrupted for the test.
    corrupted_table = pa.table(
        {"address": [hashlib.sha256(b"payload").digest()], "payload": [b"paylo4d"]}
    )
    pq.write_table(corrupted_table, tmp_path / "copy" / "payloads" / "part.parquet")
    with pytest.raises(Exception, match="damaged or missing"):
        warc.Archive(spark, str(tmp_path / "copy")).records().collect()


def test_empty_archive_returns_no_records(spark, tmp_path):
    assert warc.Archive(spark, str(tmp_path / "archive")).records().isEmpty()


def test_files_are_streamed_instead_of_loaded_whole(
    spark, records, tmp_path, configure
):
    configure("spark.sql.sources.binaryFile.maxLength", 10)
    warc.write_warc_files(records, str(tmp_path / "a b+%20"))
    assert as_bytes(warc.read_warc_files(spark, str(tmp_path / "a b+%20"))) == as_bytes(
        records
    )
