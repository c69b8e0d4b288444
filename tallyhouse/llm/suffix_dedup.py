"""Exact substring deduplication: use a suffix array to remove every passage that occurred earlier in the corpus.

Sorting a suffix costs far more than scanning a byte, so the text is first reduced without affecting the result:
provably unique text is filtered out, and identical segments are deduplicated so that only the earliest is sorted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate, union_by_name
from tallyhouse.llm.arrays import (
    flatten_binary_array,
    merge_intervals,
    lengths_to_offsets,
    slice_by_budget,
)
from tallyhouse.llm.difference_cover import SuffixSorter
from tallyhouse.llm.frames import (
    LARGE_ROW_WRITE_OPTIONS,
    wrap_rows,
    column,
    lean_jobs,
    unwrap_rows,
    encode_utf8,
)
from tallyhouse.llm.parcels import unpack_messages
from tallyhouse.llm.relays import FAN_OUT, RelayPlan
from tallyhouse.llm.repeat_screen import find_candidate_segments
from tallyhouse.llm.suffix_orders import OFFSET_DTYPE
from tallyhouse.sources.scratch import Scratch, materialize

SHORTEST_WINDOW, LONGEST_WINDOW = 24, 10_000
# Anchor lengths as fractions of the window: a cheap prefilter over all text, then a more selective one over the rest.
ANCHOR_FRACTIONS = (0.35, 0.85)
MAX_ID = 2**63 - 1
BLOCK_SCHEMA = "block long, text binary, lengths binary, origins array<struct<id long, tie long, start int>>"
SPANS_SCHEMA = "array<struct<start int, stop int>>"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    suffixes_per_task: int = 500_000,
    whole_characters: bool = False,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add ``spans``, the ``(start, stop)`` byte ranges removed from each text, and ``kept_bytes``, the remaining text.

    A byte is removed if it is part of a substring of ``min_bytes`` UTF-8 bytes that also starts earlier, either in a
    document with a smaller id or at a lower offset in the same one. Matches never cross documents, may overlap, and
    are evaluated against the original input. Spans are maximal and sorted, and may start or end inside a multi-byte
    character. Set ``whole_characters`` to drop the resulting partial characters from ``kept_bytes``.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as one document and
    get the same result; different texts with the same id are ordered by hash. Existing ``spans`` and ``kept_bytes``
    columns are replaced, and empty input gives no rows. A very long text, up to 2 GB, is prefiltered and trimmed by a
    single task, but its suffix sort is distributed.

    Regardless of corpus size, a task holds about ``suffixes_per_task`` suffixes in memory at once and sends them to
    at most ``fan_out`` destinations. Neither setting changes the result.
    """
    if not SHORTEST_WINDOW <= min_bytes <= LONGEST_WINDOW:
        raise ValueError(
            f"min_bytes must be from {SHORTEST_WINDOW} to {LONGEST_WINDOW}"
        )
    doc_keys = {
        "id": F.coalesce(column(id_column).cast("long"), F.lit(MAX_ID)),
        "tie": F.xxhash64(encode_utf8(text_column), column(id_column).isNull()),
    }
    pieces = docs.select(
        *(key.alias(name) for name, key in doc_keys.items()),
        F.lit(0).alias("start"),
        encode_utf8(text_column).alias("data"),
    )
    with Scratch(docs.sparkSession) as scratch, lean_jobs(docs.sparkSession):
        span_dfs = []
        # Delete the prefilter's intermediate data before the sort, when disk usage peaks.
        with Scratch(docs.sparkSession) as prefilter_scratch:
            for anchor_fraction in ANCHOR_FRACTIONS:
                candidates = find_candidate_segments(
                    pieces,
                    min_bytes,
                    int(anchor_fraction * min_bytes),
                    suffixes_per_task,
                    fan_out,
                )
                pieces, duplicate_spans = _deduplicate_segments(
                    prefilter_scratch, candidates
                )
                span_dfs.append(scratch.materialize(duplicate_spans))
            blocks, total_bytes = _store_blocks(scratch, pieces, suffixes_per_task)
        sorter = SuffixSorter(scratch, suffixes_per_task, fan_out)
        repeats = sorter.repeats(blocks.drop("origins"), total_bytes, min_bytes)
        span_dfs.append(
            _find_repeated_spans(repeats, blocks, min_bytes, sorter.relays(total_bytes))
        )
        spans_by_doc = materialize(
            aggregate(
                union_by_name(span_dfs),
                ["id", "tie"],
                covered="collect_set(struct(start, stop))",
            )
        )
    docs_with_spans = wrap_rows(docs, **doc_keys).join(
        spans_by_doc, ["id", "tie"], "left"
    )
    text = F.coalesce(F.col("row")[text_column].cast("binary"), F.lit(b""))
    # Pass null for texts without repeats to avoid serializing them to the Python worker.
    trimmed_docs = docs_with_spans.select(
        "row",
        _remove_spans(
            F.when(F.col("covered").isNotNull(), text),
            F.col("covered"),
            whole_characters,
        ).alias("cut"),
    )
    spans = F.coalesce("cut.spans", F.array().cast(SPANS_SCHEMA))
    return unwrap_rows(
        trimmed_docs, {"spans": spans, "kept_bytes": F.coalesce("cut.kept_bytes", text)}
    )


def _deduplicate_segments(
    scratch: Scratch, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the earliest occurrence of each distinct candidate segment, and the spans of its later duplicates."""
    segments = scratch.materialize(candidates, LARGE_ROW_WRITE_OPTIONS)
    hashed_segments = segments.selectExpr(
        "unhex(sha2(data, 256)) AS digest", "struct(id, tie, start) AS origin", "data"
    )
    deduplicated = aggregate(
        hashed_segments, ["digest"], origin="min(origin)", data="any_value(data)"
    ).select("origin.*", "data")
    first_occurrences = scratch.materialize(deduplicated, LARGE_ROW_WRITE_OPTIONS)
    duplicate_spans = segments.selectExpr(
        "id", "tie", "start", "start + length(data) AS stop"
    ).join(
        first_occurrences.select("id", "tie", "start"),
        ["id", "tie", "start"],
        "left_anti",
    )
    return first_occurrences, duplicate_spans


def _store_blocks(
    scratch: Scratch, segments: DataFrame, block_bytes: int
) -> tuple[DataFrame, int]:
    """Materialize the segments as blocks in corpus order, and return the blocks and their total text size in bytes."""
    (total_bytes,) = segments.selectExpr("coalesce(sum(length(data)), 0)").first()
    repartitioned = segments.repartitionByRange(
        total_bytes // (4 * block_bytes) + 1, "id", "tie", "start"
    )
    sorted_segments = repartitioned.sortWithinPartitions("id", "tie", "start")
    blocks = sorted_segments.mapInArrow(
        lambda batches: _pack_blocks(batches, block_bytes), BLOCK_SCHEMA
    )
    return scratch.materialize(blocks, LARGE_ROW_WRITE_OPTIONS), total_bytes


def _find_repeated_spans(
    repeats: DataFrame, blocks: DataFrame, window_bytes: int, relay_plan: RelayPlan
) -> DataFrame:
    """Map the repeated windows in each block back to document spans ``(id, tie, start, stop)``."""
    return (
        relay_plan.grouped(blocks.drop("text"), "block")
        .cogroup(relay_plan.grouped(repeats, "block"))
        .applyInArrow(
            lambda block, messages: _find_block_spans(block, messages, window_bytes),
            "id long, tie long, start int, stop int",
        )
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate sorted segments into blocks with monotonically increasing ids."""
    block_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        data, offsets = flatten_binary_array(batch["data"])
        origins = batch.select(["id", "tie", "start"]).to_struct_array()
        for chunk in slice_by_budget(np.diff(offsets), block_bytes):
            bounds = offsets[chunk.start : chunk.stop + 1]
            binary_columns = [data[bounds[0] : bounds[-1]].tobytes()], [
                np.diff(bounds).astype(OFFSET_DTYPE).tobytes()
            ]
            block_origins = pa.ListArray.from_arrays(
                [0, chunk.stop - chunk.start], pa.concat_arrays([origins[chunk]])
            )
            yield pa.record_batch(
                [[block_id], *binary_columns, block_origins],
                ["block", "text", "lengths", "origins"],
            )
            block_id += 1


def _find_block_spans(
    block: pa.Table, messages: pa.Table, window_bytes: int
) -> pa.Table:
    offsets = np.sort(unpack_messages(messages["records"], OFFSET_DTYPE)[0]).astype(
        np.int64
    )
    starts, stops = merge_intervals(offsets, offsets + 1)
    bounds = lengths_to_offsets(
        np.frombuffer(block["lengths"][0].as_buffer(), OFFSET_DTYPE)
    )
    segment_idx = np.searchsorted(bounds, starts, side="right") - 1
    origins = block["origins"][0].values.take(segment_idx)
    shift = origins.field("start").to_numpy() - bounds[segment_idx]
    spans = (starts + shift).astype(np.int32), (
        stops + shift + window_bytes - 1
    ).astype(np.int32)
    return pa.table(
        [origins.field("id"), origins.field("tie"), *spans],
        ["id", "tie", "start", "stop"],
    )


def _remove_spans(
    text_col: Column, spans_col: Column, whole_characters: bool
) -> Column:
    """Return a struct of the merged spans and the bytes outside them. Both fields are null if ``spans_col`` is null."""
    result_type = pa.struct(
        {
            "spans": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
            "kept_bytes": pa.binary(),
        }
    )

    def remove_text_spans(text: bytes, spans: list[dict]) -> dict:
        merged_spans, kept_parts, cursor = [], [], 0
        for start, stop in sorted((span["start"], span["stop"]) for span in spans):
            if not merged_spans or start > cursor:
                kept_parts.append(text[cursor:start])
                merged_spans.append({"start": start})
            merged_spans[-1]["stop"] = cursor = max(cursor, stop)
        kept_parts.append(text[cursor:])
        output_parts = (
            [part.decode("utf-8", "ignore").encode() for part in kept_parts]
            if whole_characters
            else kept_parts
        )
        return {"spans": merged_spans, "kept_bytes": b"".join(output_parts)}

    @F.arrow_udf(f"spans {SPANS_SCHEMA}, kept_bytes binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                remove_text_spans(text.as_py(), spans.as_py()) if spans.is_valid else {}
                for text, spans in zip(texts, span_lists)
            ],
            result_type,
        )

    return remove_spans_udf(text_col, spans_col)
