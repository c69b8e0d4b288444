"""Tests for reading CSV files. The malformed files are synthetic."""

import csv
import io
import random
import struct
import zlib

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.errors import PythonException

from tallyhouse.sources import csv_blocks, csv_files, task_files
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.task_files import OpenFile
from tests.builders import values
from tests.observe import counting_jobs


@pytest.fixture
def read(spark, tmp_path):
    """Yield a function that writes files to a temporary folder and reads the folder."""
    with Scratch(spark) as scratch:

        def write_and_read(files):
            for name, content in files.items():
                (tmp_path / name).write_bytes(
                    content.encode() if isinstance(content, str) else content
                )
            return csv_files.read_csv_folder(scratch, str(tmp_path))

        yield write_and_read


def test_each_file_is_parsed_with_its_own_header(read):
    result = read(
        {
            "a.csv": 'order_id,city,note\nK1," Le Mans, ""old""\n\ntown",x\n \t\nK2\nK3,a,b,c\nK4,back\\slash,\n',
            "b.csv": '\n\ufeff"city","two\nlines",Order_ID,order_id,city\r\n27" Wide,,no,K5,second\r\n"",,,K6,',
            "c.CSV": "order_id\nignored\n",
            "d.csv.tmp": "order_id\nignored\n",
        }
    )
    assert values(
        result.records.orderBy("source_file", "row_num"),
        "row_num",
        "order_id",
        "city",
        "malformed",
    ) == [
        (2, "K1", ' Le Mans, "old"\n\ntown', False),
        (3, "K2", None, False),
        (4, None, None, True),
        (5, "K4", "back\\slash", False),
        (2, "K5", '27" Wide', False),
        (3, "K6", None, False),
    ]
    file_stats_df = csv_files.describe_files(result).orderBy("load_order")
    assert values(
        file_stats_df,
        "source_file",
        "records",
        "over_wide",
        "too_short",
        "extra_columns",
    ) == [
        ("a.csv", 4, 1, 1, 1),
        ("b.csv", 2, 0, 0, 3),
    ]


def test_parse_errors_are_isolated_per_file(read):
    result = read(
        {
            "blank.csv": "\n  \n",
            "good.csv": "order_id\nK1\n",
            "header.csv": "order_id\n",
            "latin.csv": b"order_id\nK\xe92\n",
            "nothing.csv": "",
            "unclosed.csv": 'order_id\nK3\n"K4\nK5\n',
        }
    )
    assert values(result.files.orderBy("load_order"), "error_msg") == [
        "the file has no header line",
        None,
        None,
        "the file is not valid UTF-8",
        "the file has no header line",
        "a quoted field is never closed",
    ]
    assert values(result.records, "order_id") == ["K1"]


@pytest.mark.parametrize("block_bytes", [200, 10**6])
def test_multiline_field_is_parsed_at_any_split_size(read, configure, block_bytes):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    city = "Troy\n" + "K1,Albany\n" * 100
    result = read({"long.csv": f'order_id,city\nK2,"{city}"\nK3,Waco\n'})
    assert values(result.records.orderBy("row_num"), "row_num", "order_id", "city") == [
        (2, "K2", city),
        (3, "K3", "Waco"),
    ]


def test_missing_and_unreadable_files_do_not_affect_other_files(spark, tmp_path):
    for name in ("a.csv", "bad b+%20.csv", "c.csv", "e.csv"):
        (tmp_path / name).write_text(f"order_id\n{name}\n")
    # Write invalid checksums to trigger a file system read error.
    for name in ("bad b+%20.csv", "e.csv"):
        (tmp_path / f".{name}.crc").write_bytes(b"crc\0\0\0\2\0bad!")
    with Scratch(spark) as scratch:
        names = [
            *csv_files.list_csv_files(spark, str(tmp_path)),
            "_gone.csv",
            "gone.csv",
        ]
        result = csv_files.read_csv_files(scratch, str(tmp_path), names)
        assert sorted(values(result.records, "order_id")) == ["a.csv", "c.csv"]
        failed = {
            name: error is not None
            for name, error in values(result.files, "source_file", "error_msg")
        }
        assert failed == {
            "a.csv": False,
            "bad b+%20.csv": True,
            "c.csv": False,
            "e.csv": True,
        }


def test_reads_file_names_with_special_characters(read, tmp_path):
    names = [
        "_under.csv",
        ".dot.csv",
        "a b+c%20d.csv",
        "[x]{y,z}*?.csv",
        "#1=2.csv",
        "\xe9\U0001f4e6.csv",
        ".csv",
    ]
    names += ["2025-01-01T10:00.csv", "back\\slash\n.csv"]
    (tmp_path / "folder.csv").mkdir()
    result = read({name: f"order_id\n{index}\n" for index, name in enumerate(names)})
    assert values(result.records.orderBy("order_id"), "source_file") == names
    assert values(result.files.orderBy("load_order"), "source_file") == sorted(names)


def test_empty_folder_returns_no_files_or_records(read):
    result = read({})
    assert (result.files.count(), result.records.count()) == (0, 0)


@pytest.mark.parametrize("block_bytes", [97, 1500])
def test_records_and_row_numbers_are_independent_of_split_boundaries(
    read, configure, block_bytes
):
    rng = random.Random(block_bytes)
    tokens = [
        "a",
        "b c",
        ",",
        '"',
        '""',
        "\n",
        "\n\n",
        "\n,\n",
        "\xe9",
        " ",
        "x" * 150 + "\n",
    ]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow(["order_id", "city", "state"])
    for order_id in range(120):
        writer.writerow(
            [
                order_id,
                *("".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(2)),
            ]
        )
        buffer.write(
            rng.choice(
                [
                    "",
                    "",
                    "\n",
                    f'{order_id},27" Wide,5"\n',
                    f'{order_id},one " mark,"a\nb"\n',
                ]
            )
        )
    expected_rows = [row for row in csv.reader(io.StringIO(buffer.getvalue())) if row][
        1:
    ]
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    configure("spark.sql.files.maxPartitionNum", 8)
    result = read({"split.csv": buffer.getvalue()})
    assert values(
        result.records.orderBy("row_num"), "row_num", "order_id", "city", "state"
    ) == [
        (row_num, *(cell or None for cell in row))
        for row_num, row in enumerate(expected_rows, start=2)
    ]


def test_unreadable_files_report_causes_without_extra_spark_jobs(spark, read, tmp_path):
    with counting_jobs(spark) as baseline_jobs:
        assert (
            read(
                {f"{index:02}.csv": f"order_id\nK{index}\n" for index in range(14)}
            ).records.count()
            == 14
        )
    # Give ten files invalid checksums, and three more an encoding, quoting or header error.
    bad_checksums = {
        f".{index:02}.csv.crc": b"crc\0\0\0\2\0bad!" for index in range(10)
    }
    with counting_jobs(spark) as corrupt_read_jobs:
        result = read(
            bad_checksums
            | {"10.csv": b"order_id\n\xff\n", "11.csv": 'order_id\n"\n', "12.csv": "\n"}
        )
        assert result.records.count() == 1
    assert len(corrupt_read_jobs) == len(baseline_jobs)
    outcomes = values(result.files.orderBy("load_order"), "cause", "error_msg")
    assert [cause for cause, _ in outcomes] == ["storage"] * 10 + [
        "encoding",
        "quoting",
        "no_header",
        None,
    ]
    assert all(
        message.startswith("checksum error at byte 0") for _, message in outcomes[:10]
    )


def test_storage_error_message_is_preserved(spark, tmp_path):
    (tmp_path / "loop.csv").symlink_to("loop.csv")
    (tmp_path / "good.csv").write_text("order_id\nK1\n")
    with Scratch(spark) as scratch:
        files_df = csv_files.read_csv_files(
            scratch, str(tmp_path), ["good.csv", "loop.csv"]
        ).files.orderBy("load_order")
        valid_outcome, (cause, message) = values(files_df, "cause", "error_msg")
    assert (
        valid_outcome == (None, None)
        and cause == "storage"
        and "Too many levels of symbolic links" in message
    )


def test_one_corrupt_block_fails_whole_file_and_valid_checksums_pass(read, configure):
    configure("spark.sql.files.maxPartitionBytes", 300)
    content = b"order_id\n" + b"K1\n" * 500
    checksums = b"crc\0" + struct.pack(
        ">4I", 512, *(zlib.crc32(content[pos : pos + 512]) for pos in (0, 512, 1024))
    )
    result = read(
        {
            "a.csv": content,
            ".a.csv.crc": checksums,
            "b.csv": content[:-2] + b"2\n",
            ".b.csv.crc": checksums,
        }
    )
    assert values(result.records.groupBy("source_file").count()) == [("a.csv", 500)]
    assert "at byte 1024" in result.files.filter("cause = 'storage'").first().error_msg


def test_file_digest_depends_on_content_not_split_size(read, configure):
    part_x, part_y = (
        b"order_id".ljust(csv_blocks.DIGEST_PART_BYTES - 1, fill) + b"\n"
        for fill in (b"x", b"y")
    )
    contents = (
        part_x + part_y + b"K1",
        part_x + part_y + b"K1",
        part_y + part_x + b"K1",
        part_x + part_y + b"K2",
    )
    files = {f"{name}.csv": content for name, content in zip("abcd", contents)}
    digests = values(read(files).files.orderBy("load_order"), "file_digest")
    configure("spark.sql.files.maxPartitionBytes", 300_001)
    assert values(read({}).files.orderBy("load_order"), "file_digest") == digests
    assert digests[0] == digests[1] and len(set(digests)) == 3


def test_file_modified_between_passes_raises(read, tmp_path):
    result = read({"a.csv": "order_id\nK1\n"})
    (tmp_path / "a.csv").write_text("order_id\nK2\n")
    with pytest.raises(PythonException, match="a.csv: the file has changed"):
        result.records.collect()


def test_block_parser_matches_stdlib_csv_reader_on_random_input():
    rng = random.Random(5)
    for _ in range(400):
        text = "h,i,j\n" + "".join(
            rng.choices(
                ['"', '"', '""', ",", ",", "\n", "\r\n", "\r", "a", "\xe9"], k=30
            )
        )
        content, block_bytes, start_offsets, in_quotes = (
            text.encode(),
            rng.randrange(1, 20),
            [],
            False,
        )
        for start in range(0, len(content), block_bytes):
            file = OpenFile(pa.BufferReader(content), len(content), None)
            summary = csv_blocks.summarize_block(file, start, start + block_bytes)
            start_offsets += [summary[f"first_byte_{in_quotes:d}"]] * summary[
                f"records_{in_quotes:d}"
            ]
            in_quotes = summary[f"exit_{in_quotes:d}"]
            assert summary["is_utf8"] and summary["header"] == (
                None if start else ["h", "i", "j"]
            )
        *expected, last_row = [
            row for row in csv.reader(io.StringIO(text + "\nend", newline="")) if row
        ]
        assert in_quotes == (last_row != ["end"])
        if not in_quotes:
            bounds, actual = [*sorted(set(start_offsets)), len(content)], []
            for fields in (
                csv_blocks.Fields(content[start:stop])
                for start, stop in zip(bounds, bounds[1:])
            ):
                columns = [
                    fields.column(index, fields.widths > 0).to_pylist()
                    for index in range(max(fields.widths))
                ]
                actual += [
                    [cell or "" for cell in row[:width]]
                    for row, width in zip(zip(*columns), fields.widths)
                ]
            assert actual == expected and len(start_offsets) == len(expected)


def test_non_utf8_file_name_and_unreachable_folder_are_storage_errors(
    spark, read, tmp_path
):
    result = read({"caf\udce9.csv": "order_id\nK1\n", "good.csv": "order_id\nK2\n"})
    assert sorted(values(result.files, "source_file", "cause")) == [
        ("caf\\xe9.csv", "storage"),
        ("good.csv", None),
    ]
    with Scratch(spark) as scratch:
        unreachable_result = csv_files.read_csv_files(
            scratch, str(tmp_path / "unmounted"), ["a.csv"]
        )
        assert values(unreachable_result.files, "cause") == ["storage"]


def test_remote_folder_detects_changed_and_missing_files(tmp_path, monkeypatch):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "_a.csv").write_text("order_id\nK1\n")
    bucket = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(task_files, "locate", lambda path: (bucket, "drop"))
    folder = task_files.DropFolder("s3a://bucket/drop")
    (entry,) = folder.entries(".csv")
    with folder.open(*entry) as file:
        assert file.read(9, 99) == b"K1\n"
    (tmp_path / "drop" / "_a.csv").write_text("order_id\nK2\n")
    with pytest.raises(OSError, match="has changed"), folder.open(*entry):
        pass
    with pytest.raises(FileNotFoundError), folder.open(*folder.entry("gone.csv")):
        pass


def test_viewfs_path_is_resolved_through_mount_table(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "a.csv").write_text("order_id\nK1\n")
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.orders.link./inbox", tmp_path.as_uri()
    )
    with Scratch(spark) as scratch:
        assert values(
            csv_files.read_csv_folder(scratch, "viewfs://orders/inbox/drop").records,
            "order_id",
        ) == ["K1"]
