"""Prefilter that drops provably unique text, so the suffix array is only built on candidate repeats.

Every window of a text has an anchor (a minimizer): the fixed-length substring whose leading bytes hash lowest.
The anchor depends only on the window's bytes, so equal windows have equal anchors, and a window with a unique
anchor is itself unique. There are no false negatives: a hash collision only retains extra text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    flatten_binary_array,
    merge_intervals,
    ranges,
    run_start_mask,
    slice_by_budget,
)
from tallyhouse.llm.parcels import unpack_messages
from tallyhouse.llm.relays import FAN_OUT, MESSAGE_SCHEMA, RelayPlan

# A run of consecutive windows in one piece that share an anchor. ``repeated`` is set once the anchor is seen twice.
RUN_DTYPE = np.dtype(
    [
        ("anchor", "<u8"),
        ("piece", "<u8"),
        ("start", "<u4"),
        ("windows", "<u2"),
        ("repeated", "?"),
    ]
)
BYTES_PER_BATCH = 4 << 20
# Anchors are selected in chunks of this many bytes, so a 16-bit position can be packed with a 16-bit hash.
SCAN_CHUNK_SIZE = 1 << 16
# Content-defined chunking: split at about one in this many anchors, so equal passages give equal segments at any offset.
ANCHORS_PER_SPLIT = 8
MAX_WINDOWS_PER_SEGMENT = 1 << 16


def find_candidate_segments(
    pieces: DataFrame,
    window_bytes: int,
    anchor_bytes: int,
    runs_per_bucket: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Reduce pieces ``(id, tie, start, data)`` to segments with the same schema that cover every repeated window.

    Each window belongs to at most one segment. When a passage is split, both segments include the overlapping bytes.
    """
    keyed_pieces = pieces.filter(F.length("data") >= window_bytes).withColumn(
        "piece", F.xxhash64("id", "tie", "start")
    )
    (total_bytes,) = keyed_pieces.selectExpr("coalesce(sum(length(data)), 0)").first()
    relay_plan = RelayPlan(
        2 * total_bytes // (window_bytes - anchor_bytes + 2) // runs_per_bucket + 1,
        fan_out,
    )
    messages = keyed_pieces.select("piece", "data").mapInArrow(
        lambda batches: _send_runs(batches, window_bytes, anchor_bytes, relay_plan),
        MESSAGE_SCHEMA,
    )
    runs = relay_plan.deliver(
        messages,
        RUN_DTYPE,
        lambda node, buckets, node_runs: _reroute_repeated_runs(
            node, buckets, node_runs, relay_plan
        ),
    )
    repeated_runs = relay_plan.grouped(runs, "target").applyInArrow(
        lambda incoming: _filter_repeated_runs(incoming, relay_plan), MESSAGE_SCHEMA
    )
    spans = relay_plan.grouped(
        relay_plan.deliver(repeated_runs, RUN_DTYPE), "target"
    ).applyInArrow(
        lambda incoming: _build_segments(incoming, window_bytes),
        "piece long, offset int, length int",
    )
    segments = keyed_pieces.join(spans, "piece").selectExpr(
        "id",
        "tie",
        "start + offset AS start",
        "substring(data, offset + 1, length) AS data",
    )
    return segments.filter(F.length("data") >= window_bytes)


def compute_anchor_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    piece_keys: np.ndarray,
    window_bytes: int,
    anchor_bytes: int,
) -> np.ndarray:
    """Return the anchor runs of the pieces starting at ``offsets``, skipping windows that cross a piece boundary."""
    candidates_per_window = window_bytes - anchor_bytes + 1
    chunk_runs = []
    for chunk_start in range(
        0, len(data) - window_bytes + 1, SCAN_CHUNK_SIZE - window_bytes + 1
    ):
        chunk_anchors = _choose_anchors(
            data[chunk_start : chunk_start + SCAN_CHUNK_SIZE],
            candidates_per_window,
            anchor_bytes,
        )
        is_run_start = run_start_mask(chunk_anchors)
        # Also split runs where each piece's windows begin and end.
        boundaries = (
            offsets[
                np.searchsorted(offsets, chunk_start) : np.searchsorted(
                    offsets, chunk_start + SCAN_CHUNK_SIZE, side="right"
                )
            ]
            - chunk_start
        )
        boundaries = np.concatenate((boundaries, boundaries - window_bytes + 1))
        is_run_start[
            boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        chunk_runs.append(
            (
                run_starts + chunk_start,
                np.diff(run_starts, append=len(is_run_start)),
                chunk_anchors[run_starts].astype(np.int64) + chunk_start,
            )
        )
    starts, window_counts, anchor_offsets = map(np.concatenate, zip(*chunk_runs))
    piece_idx = np.searchsorted(offsets, starts, side="right") - 1
    within_piece = starts + window_bytes <= offsets[piece_idx + 1]
    runs = np.zeros(np.count_nonzero(within_piece), RUN_DTYPE)
    runs["anchor"], runs["piece"] = (
        _hash_at(data, anchor_offsets[within_piece], anchor_bytes),
        piece_keys[piece_idx[within_piece]],
    )
    runs["start"], runs["windows"] = (starts - offsets[piece_idx])[
        within_piece
    ], window_counts[within_piece]
    return runs


def _choose_anchors(
    data: np.ndarray, candidates_per_window: int, anchor_bytes: int
) -> np.ndarray:
    """Return the anchor offset for each window in a chunk, breaking ties by the leftmost position."""
    num_positions = len(data) - anchor_bytes + 1
    words = np.ndarray(num_positions + 4, "<u4", data, strides=1).copy()
    hashes = words[:num_positions] * np.uint32(0x9E3779B1) + words[4:] * np.uint32(
        0x85EBCA77
    )
    rolling_min = hashes & np.uint32(0xFFFF0000) | np.arange(
        num_positions, dtype=np.uint32
    )
    width = 1
    while width < candidates_per_window:
        step = min(width, candidates_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    return rolling_min.astype(np.uint16)


def _hash_at(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = np.zeros(len(starts), np.uint64)
    for shift in (*range(0, length - 8, 8), length - 8):
        hashes = (hashes ^ words[starts + shift]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _mark_repeated(runs: np.ndarray) -> np.ndarray:
    """Set ``repeated`` in place on runs that share an anchor, and return a mask selecting one run per anchor."""
    order = np.argsort(runs["anchor"])
    is_first = run_start_mask(runs["anchor"][order])
    runs["repeated"][order[~(is_first & np.append(is_first[1:], True))]] = True
    is_representative = np.zeros(len(runs), bool)
    is_representative[order[is_first]] = True
    return is_representative


def _send_runs(
    batches: Iterator[pa.RecordBatch],
    window_bytes: int,
    anchor_bytes: int,
    relay_plan: RelayPlan,
) -> Iterator[pa.RecordBatch]:
    """Send one run per anchor to the anchor's bucket. The rest are known repeats and are bucketed by piece."""
    for batch in batches:
        data, offsets = flatten_binary_array(batch["data"])
        piece_keys = batch["piece"].to_numpy().view(np.uint64)
        for chunk in slice_by_budget(np.diff(offsets), BYTES_PER_BATCH):
            bounds = offsets[chunk.start : chunk.stop + 1]
            runs = compute_anchor_runs(
                data[bounds[0] : bounds[-1]],
                bounds - bounds[0],
                piece_keys[chunk],
                window_bytes,
                anchor_bytes,
            )
            buckets = np.where(
                _mark_repeated(runs),
                _bucket_by_anchor(runs, relay_plan),
                _bucket_by_piece(runs, relay_plan),
            )
            yield from relay_plan.send(
                batch["piece"][chunk.start].as_py(), buckets, runs
            ).to_batches()


def _bucket_by_anchor(runs: np.ndarray, relay_plan: RelayPlan) -> np.ndarray:
    return ((runs["anchor"] >> np.uint64(8)) % np.uint64(relay_plan.nodes)).view(
        np.int64
    )


def _bucket_by_piece(runs: np.ndarray, relay_plan: RelayPlan) -> np.ndarray:
    return (runs["piece"] % np.uint64(relay_plan.nodes)).view(np.int64)


def _reroute_repeated_runs(
    node: int, buckets: np.ndarray, runs: np.ndarray, relay_plan: RelayPlan
) -> np.ndarray:
    """Mark runs that share an anchor on this relay node, and forward only one of them to the anchor's bucket."""
    pending_idx = np.flatnonzero(buckets == _bucket_by_anchor(runs, relay_plan))
    pending_runs = runs[pending_idx]
    buckets = buckets.copy()
    buckets[pending_idx[~_mark_repeated(pending_runs)]] = node
    runs[pending_idx] = pending_runs
    return buckets


def _filter_repeated_runs(messages: pa.Table, relay_plan: RelayPlan) -> pa.Table:
    """Keep the runs whose anchor repeats, and send each to its piece's bucket."""
    runs = unpack_messages(messages["records"], RUN_DTYPE)[0].copy()
    _mark_repeated(runs)
    runs = runs[runs["repeated"]]
    return relay_plan.send(
        messages["target"][0].as_py(), _bucket_by_piece(runs, relay_plan), runs
    )


def _build_segments(messages: pa.Table, window_bytes: int) -> pa.Table:
    """Merge each piece's runs into segments, then split them at selected anchors and at the maximum length."""
    runs = unpack_messages(messages["records"], RUN_DTYPE)[0]
    piece_keys, piece_idx = np.unique(runs["piece"], return_inverse=True)
    positions = piece_idx << 32 | runs["start"]
    order = np.argsort(positions)
    starts, ends = merge_intervals(
        positions[order], (positions + runs["windows"])[order]
    )
    anchor_splits = positions[order][
        runs["anchor"][order] % np.uint64(ANCHORS_PER_SPLIT) == 0
    ]
    min_segments = (ends - starts - 1) // MAX_WINDOWS_PER_SEGMENT + 1
    length_splits = (
        np.repeat(starts, min_segments)
        + ranges(np.zeros_like(min_segments), min_segments) * MAX_WINDOWS_PER_SEGMENT
    )
    segment_starts = np.union1d(
        length_splits, anchor_splits[1:][np.diff(anchor_splits) >= 2 * window_bytes]
    )
    segment_stops = np.minimum(
        np.append(segment_starts[1:], ends[-1]),
        ends[np.searchsorted(starts, segment_starts, side="right") - 1],
    )
    columns = [
        piece_keys[segment_starts >> 32].view(np.int64),
        (segment_starts & 0xFFFFFFFF).astype(np.int32),
        (segment_stops - segment_starts + window_bytes - 1).astype(np.int32),
    ]
    return pa.table(columns, ["piece", "offset", "length"])
