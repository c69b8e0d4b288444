"""Read input CSV files into one DataFrame of string columns, mapping each file's columns by its own header.

Spark's CSV reader is unsuitable here: it aligns files by column position, does not expose row numbers, reads a file
with quoted newlines in a single task, and fails the job on one unreadable file. Instead, the files in a folder's
*manifest* (one row per file) are split into byte ranges, which tasks read in two passes:

1. A block may start inside a quoted field, so it is summarized for both quote states in a single row. Read errors
   are also recorded as rows. Window functions then resolve each block's quote state and each file's status.
2. The blocks of valid files, now with exact record boundaries and row numbers, are parsed into fields.

Record text is never shuffled or persisted, and neither file names nor contents pass through the driver.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import aggregate, literal, with_sql_columns
from tallyhouse.schema import ORDER_COLUMNS, to_ddl
from tallyhouse.sources.csv_blocks import (
    DIGEST_WORDS,
    SUMMARY_TYPES,
    Fields,
    summarize_block,
)
from tallyhouse.sources.datasets import arrow_schema, create_local_dataframe
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.task_files import DropFolder, build_manifest_batch

SUFFIX = ".csv"
MANIFEST_TYPES = {
    "source_file": "string",
    "file_bytes": "bigint",
    "stamp": "string",
    "load_order": "bigint",
}

# A task holds one block in memory at a time. The block size is capped by spark.sql.files.maxPartitionBytes.
BLOCK_BYTES = 8 * 1024 * 1024
TASK_BYTES = 128 * 1024 * 1024
OPEN_COST_BYTES = 512 * 1024

# Error messages by failure cause. A fourth cause, ``storage``, uses the message of the underlying I/O error.
FILE_ERROR_MESSAGES = {
    "encoding": "the file is not valid UTF-8",
    "quoting": "a quoted field is never closed",
    "no_header": "the file has no header line",
}

# Prefix of the error that fails the job if a file validated in the first pass changes or is unreadable in the second.
LOST_BETWEEN_PASSES = "[FILE_LOST_BETWEEN_PASSES]"

ORDER_COLUMN_ARRAY = f"array({', '.join(map(literal, ORDER_COLUMNS))})"


@dataclass(frozen=True)
class Delivery:
    """A batch of CSV files after the first pass. The second pass runs each time ``records`` is evaluated."""

    folder: str
    blocks: DataFrame
    tasks: int

    @cached_property
    def files(self) -> DataFrame:
        """One row per file that still exists: its manifest columns, ``file_digest``, ``file_records``,
        ``header_width``, ``absent_columns`` and ``extra_columns``, plus ``cause`` and ``error_msg`` if it failed.
        """
        return self.blocks.filter("start = 0").drop(
            "start", "first_byte", "end_byte", "records_before", "field_indexes"
        )

    @cached_property
    def records(self) -> DataFrame:
        """The feed columns of all valid files, with ``surplus_fields`` and ``malformed`` to flag field count
        mismatches. All field values are discarded for a record with too many fields.
        """
        return with_sql_columns(
            self.read(ORDER_COLUMNS), malformed="surplus_fields > 0"
        )

    @cached_property
    def keys(self) -> DataFrame:
        """Like ``records``, but with ``order_id`` as the only order column, which is enough to detect duplicates."""
        return with_sql_columns(self.read(["order_id"]), malformed="surplus_fields > 0")

    def only(self, condition: str) -> "Delivery":
        """Filter the batch by a SQL condition on the columns of ``files``."""
        return replace(self, blocks=self.blocks.filter(condition))

    def read(self, columns: Sequence[str]) -> DataFrame:
        """Read the records with only the given order columns, without copying the other fields."""

        def parse_block(drop_folder: DropFolder, block: dict) -> pa.RecordBatch:
            try:
                with drop_folder.open(
                    block["source_file"], block["file_bytes"], block["stamp"]
                ) as file:
                    fields = Fields(file.read(block["first_byte"], block["end_byte"]))
            except OSError as exc:
                raise OSError(
                    f"{LOST_BETWEEN_PASSES} {block['source_file']}: {exc}"
                ) from exc
            surplus = fields.widths - block["header_width"]
            indexes = dict(zip(ORDER_COLUMNS, block["field_indexes"]))
            arrays = {
                "source_file": pa.repeat(block["source_file"], len(surplus)),
                "row_num": block["records_before"] + 1 + np.arange(len(surplus)),
                "absent_columns": pa.repeat(
                    pa.scalar(block["absent_columns"], pa.list_(pa.string())),
                    len(surplus),
                ),
                **{
                    name: fields.column(
                        indexes[name], (surplus <= 0) & (indexes[name] >= 0)
                    )
                    for name in columns
                },
                "surplus_fields": surplus.astype(np.int32),
            }
            return pa.record_batch(arrays).slice(0 if block["records_before"] else 1)

        types = {
            "source_file": "string",
            "row_num": "bigint",
            "absent_columns": "array<string>",
        }
        types |= dict.fromkeys(columns, "string") | {"surplus_fields": "int"}
        valid_blocks_df = self.blocks.filter("cause IS NULL AND first_byte IS NOT NULL")
        return _map_blocks(
            valid_blocks_df.repartition(self.tasks), self.folder, parse_block, types
        )


def build_folder_manifest(scratch: Scratch, folder: str) -> DataFrame:
    """Build a manifest of the ``.csv`` files in a folder, listing them in a single task."""
    seed_df = scratch.spark.range(1, numPartitions=1)
    return _build_manifest(
        scratch, folder, seed_df, lambda source, _: source.entries(SUFFIX)
    )


def build_manifest_from_names(
    scratch: Scratch, folder: str, file_names: Iterable[str]
) -> DataFrame:
    """Build a manifest of the named files in a folder, including any that do not exist."""
    names_df = create_local_dataframe(
        scratch.spark, {"names": "array<string>"}, [(sorted(set(file_names)),)]
    )
    return _build_manifest(
        scratch,
        folder,
        names_df,
        lambda source, batch: map(source.entry, batch["names"][0].as_py()),
    )


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted CSV file names in a folder, so that callers can select which to load."""
    with Scratch(spark) as scratch:
        return sorted(
            row.source_file for row in build_folder_manifest(scratch, folder).collect()
        )


def read_manifest(scratch: Scratch, folder: str, manifest_df: DataFrame) -> Delivery:
    """Run the first pass over the files in a materialized manifest, preserving any extra manifest columns.

    Missing files are skipped. A file that cannot be fully read gets a failure cause, yields no records and is excluded
    from the second pass. The result is valid as long as ``scratch`` is open and the files are unchanged.
    """
    spark = scratch.spark
    path = Folder(scratch.spark, folder).resolved_path()
    block_bytes = min(
        BLOCK_BYTES, spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    last_block_index = f"greatest(file_bytes - 1, 0) DIV {block_bytes}"
    num_blocks, total_bytes = manifest_df.selectExpr(
        f"sum({last_block_index} + 1)", f"sum(file_bytes + {OPEN_COST_BYTES})"
    ).first()
    num_tasks = (
        min(
            num_blocks,
            max(spark.sparkContext.defaultParallelism, total_bytes // TASK_BYTES),
        )
        if num_blocks
        else 1
    )
    types = dict(manifest_df.dtypes) | {
        "start": "bigint",
        **SUMMARY_TYPES,
        "is_gone": "boolean",
        "read_error": "string",
    }
    schema = arrow_schema(types)

    def summarize(drop_folder: DropFolder, block: dict) -> pa.RecordBatch:
        try:
            with drop_folder.open(
                block["source_file"], block["file_bytes"], block["stamp"]
            ) as file:
                summary = summarize_block(
                    file, block["start"], block["start"] + block_bytes
                )
        except OSError as exc:
            summary = {
                "is_gone": isinstance(exc, FileNotFoundError),
                "read_error": str(exc) or repr(exc),
            }
        return pa.RecordBatch.from_pylist([block | summary], schema)

    blocks_df = with_sql_columns(
        manifest_df,
        start=f"explode(sequence(0L, ({last_block_index}) * {block_bytes}, {block_bytes}L))",
    )
    summaries_df = _map_blocks(blocks_df.repartition(num_tasks), path, summarize, types)
    return Delivery(
        path,
        scratch.materialize(
            _resolve_block_boundaries(summaries_df, manifest_df.columns)
        ),
        num_tasks,
    )


def read_csv_files(
    scratch: Scratch, folder: str, file_names: Iterable[str]
) -> Delivery:
    """Read the named CSV files in a folder."""
    return read_manifest(
        scratch, folder, build_manifest_from_names(scratch, folder, file_names)
    )


def read_csv_folder(scratch: Scratch, folder: str) -> Delivery:
    """Read all CSV files in a folder."""
    return read_manifest(scratch, folder, build_folder_manifest(scratch, folder))


def describe_files(delivery: Delivery) -> DataFrame:
    """Return each file's load order, record counts and header differences from the expected schema."""
    counts_df = aggregate(
        delivery.read(columns=()),
        ["source_file"],
        records="count(*)",
        over_wide="count_if(surplus_fields > 0)",
        too_short="count_if(surplus_fields < 0)",
    )
    return delivery.files.join(counts_df, "source_file", "left").selectExpr(
        "source_file",
        "load_order",
        "header_width IS NOT NULL AS has_header",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("records", "over_wide", "too_short")
        ),
        "array_join(sort_array(absent_columns), ',') AS absent_columns",
        "coalesce(extra_columns, 0) AS extra_columns",
    )


def _build_manifest(
    scratch: Scratch,
    folder: str,
    seed_df: DataFrame,
    list_entries: Callable[[DropFolder, pa.RecordBatch], Iterable[tuple]],
) -> DataFrame:
    path = Folder(scratch.spark, folder).resolved_path()
    schema = arrow_schema(MANIFEST_TYPES)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_manifest_batch(list_entries(DropFolder(path), batch), schema)
            for batch in batches
        )

    return scratch.materialize(seed_df.mapInArrow(list_files, to_ddl(MANIFEST_TYPES)))


def _map_blocks(
    blocks_df: DataFrame,
    folder: str,
    block_fn: Callable[[DropFolder, dict], pa.RecordBatch],
    types: Mapping[str, str],
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        drop_folder = DropFolder(folder)
        return (
            block_fn(drop_folder, block)
            for batch in batches
            for block in batch.to_pylist()
        )

    return blocks_df.mapInArrow(process_partition, to_ddl(types))


def _resolve_block_boundaries(
    summaries_df: DataFrame, manifest_columns: Sequence[str]
) -> DataFrame:
    """Return one row per block with the byte range and row offset of the records starting in it, plus file metadata.

    A block preserves the quote state, toggles it or forces it to a fixed value. A block's initial state is therefore
    the last forced state, toggled once for each toggling block since.
    """

    def over_file(frame_start: str, frame_end: str) -> str:
        return f"OVER (PARTITION BY source_file ORDER BY start ROWS BETWEEN {frame_start} AND {frame_end})"

    preceding_window = over_file("UNBOUNDED PRECEDING", "1 PRECEDING")
    file_window = over_file("UNBOUNDED PRECEDING", "UNBOUNDED FOLLOWING")
    toggle_counts_df = with_sql_columns(
        summaries_df, flips=f"count_if(exit_0 AND NOT exit_1) {preceding_window}"
    )
    quote_state_df = with_sql_columns(
        toggle_counts_df,
        forced=f"last(IF(exit_0 = exit_1, int(exit_0) + flips, NULL), true) {preceding_window}",
    )
    starts_in_quotes = "(coalesce(forced, 0) + flips) % 2 = 1"
    resolved_df = with_sql_columns(
        quote_state_df,
        **{
            name: f"IF({starts_in_quotes}, {name}_1, {name}_0)"
            for name in ("records", "first_byte", "exit")
        },
    )
    next_record_start = (
        "lead(first_byte) IGNORE NULLS OVER (PARTITION BY source_file ORDER BY start)"
    )
    digest_parts = ", ".join(
        f"lpad(hex(bit_xor({word}) {file_window}), 16, '0')" for word in DIGEST_WORDS
    )
    enriched_df = with_sql_columns(
        resolved_df,
        end_byte=f"coalesce({next_record_start}, file_bytes)",
        records_before=f"coalesce(sum(records) {preceding_window}, 0)",
        file_records=f"greatest(sum(records) {file_window} - 1, 0)",
        header=f"first(header) {file_window}",
        is_gone=f"bool_or(is_gone) {file_window}",
        read_error=f"first(read_error, true) {file_window}",
        is_utf8=f"bool_and(is_utf8) {file_window}",
        is_unclosed=f"last(exit) {file_window}",
        file_digest=f"lower(concat({digest_parts}))",
    )
    classified_df = with_sql_columns(
        enriched_df.filter("is_gone IS NOT TRUE"),
        cause="""CASE WHEN read_error IS NOT NULL THEN 'storage' WHEN NOT is_utf8 THEN 'encoding'
                      WHEN is_unclosed THEN 'quoting' WHEN header IS NULL THEN 'no_header' END""",
    )
    message_cases = " ".join(
        f"WHEN '{cause}' THEN {literal(message)}"
        for cause, message in FILE_ERROR_MESSAGES.items()
    )
    return classified_df.selectExpr(
        *manifest_columns,
        *("start", "first_byte", "end_byte", "records_before"),
        "IF(read_error IS NULL, file_digest, NULL) AS file_digest",
        "file_records",
        "array_size(header) AS header_width",
        f"transform({ORDER_COLUMN_ARRAY}, name -> int(array_position(header, name)) - 1) AS field_indexes",
        f"array_except({ORDER_COLUMN_ARRAY}, header) AS absent_columns",
        f"array_size(header) - array_size(array_intersect({ORDER_COLUMN_ARRAY}, header)) AS extra_columns",
        "cause",
        f"CASE cause {message_cases} ELSE read_error END AS error_msg",
    )
