"""Executor-side CSV parsing: summarize a byte range of a file or split its records into fields."""

import hashlib
import re
import sys
from codecs import BOM_UTF8

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tallyhouse.sources.task_files import OpenFile

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUOTE, COMMA, SPACE, TAB, LINE_FEED, RETURN = b'", \t\n\r'
LINE_END = re.compile(rb"[\n\r]")
QUOTED_FIELD = r'(?s)^"(?P<inner>(?:[^"]|"")*)"?(?P<rest>.*)'
READ_AHEAD_BYTES = 64 * 1024

# A file's digest is the XOR of the SHA-256 digests of its chunks of this size, each hashed with its offset. This
# makes the digest independent of the block size and of the order in which blocks are combined.
DIGEST_PART_BYTES = 1024 * 1024
DIGEST_WORDS = ("digest_0", "digest_1", "digest_2", "digest_3")

# For each initial quote state, outside (0) or inside (1) a quoted field: the number of records that start in the
# block, the offset of the first one, and whether the block ends inside a quoted field.
SUMMARY_TYPES = {
    **{
        f"{name}_{state}": "bigint"
        for name in ("records", "first_byte")
        for state in (0, 1)
    },
    **dict.fromkeys(("exit_0", "exit_1", "is_utf8"), "boolean"),
    **dict.fromkeys(DIGEST_WORDS, "bigint"),
    "header": "array<string>",
}


def summarize_block(file: OpenFile, start: int, stop: int) -> dict:
    """Return the ``SUMMARY_TYPES`` fields for lines starting in a byte range. Only the first block has a header."""
    offset, lines = _read_whole_lines(file, start, stop)
    summary = {"is_utf8": _is_utf8(lines)}
    digest = np.zeros(len(DIGEST_WORDS), ">i8")
    for state, (starts, ends_in_quotes) in enumerate(
        _find_record_starts(offset, lines)
    ):
        first_byte = int(starts[0]) if len(starts) else None
        summary |= {
            f"records_{state}": len(starts),
            f"first_byte_{state}": first_byte,
            f"exit_{state}": ends_in_quotes,
        }
    for chunk_start in range(
        start + -start % DIGEST_PART_BYTES, min(stop, file.size), DIGEST_PART_BYTES
    ):
        chunk_hash = hashlib.sha256(
            chunk_start.to_bytes(8)
            + file.read(chunk_start, chunk_start + DIGEST_PART_BYTES)
        )
        digest ^= np.frombuffer(chunk_hash.digest(), digest.dtype)
    return (
        summary
        | dict(zip(DIGEST_WORDS, digest.tolist()))
        | {"header": None if start else _read_header(file)}
    )


class Fields:
    """Complete CSV lines, tokenized at unquoted commas and line terminators."""

    def __init__(self, lines: bytes):
        data = np.frombuffer(lines + b"\n", np.uint8)
        quotes = np.flatnonzero(data == QUOTE)
        separators = np.flatnonzero(_is_line_end(data) | (data == COMMA))
        stops = np.append(
            separators[:-1][~_inside_quotes(data, quotes, separators[:-1])[0]],
            separators[-1],
        )
        starts = np.append(0, stops[:-1] + 1)
        last_fields = np.flatnonzero(data[stops] != COMMA)
        first_fields = np.append(0, last_fields[:-1] + 1)
        is_record = _is_non_blank(data, starts[first_fields])
        self._firsts = first_fields[is_record]
        self.widths = (last_fields - first_fields + 1)[is_record]
        # Strip enclosing quotes by narrowing the field's bounds. Only fields with embedded quotes need unescaping.
        is_quoted = data[starts] == QUOTE
        can_strip = is_quoted & (data[stops - 1] == QUOTE)
        can_strip[can_strip] = (
            np.searchsorted(quotes, stops[can_strip])
            - np.searchsorted(quotes, starts[can_strip])
            == 2
        )
        bounds = np.column_stack((starts + can_strip, stops - can_strip))
        self._is_escaped = is_quoted & ~can_strip
        self._is_empty = bounds[:, 0] == bounds[:, 1]
        self._fields_and_gaps = pa.LargeStringArray.from_buffers(
            bounds.size - 1, *map(pa.py_buffer, (bounds, data))
        )

    def column(self, index: int, row_mask: np.ndarray) -> pa.Array:
        """Return field ``index`` of each record, with null where it is empty, missing or ``row_mask`` is false."""
        is_present = row_mask & (index < self.widths)
        indices = np.where(is_present, self._firsts + index, 0)
        values = self._fields_and_gaps.take(
            pa.array(2 * indices, mask=~is_present | self._is_empty[indices])
        ).cast(pa.string())
        is_escaped = pa.array(is_present & self._is_escaped[indices])
        if not is_escaped.true_count:
            return values
        inner, rest = pc.extract_regex(
            values.filter(is_escaped), QUOTED_FIELD
        ).flatten()
        unescaped = pc.binary_join_element_wise(
            pc.replace_substring(inner, '""', '"'), rest, ""
        )
        return pc.replace_with_mask(values, is_escaped, unescaped)


def _is_line_end(data: np.ndarray) -> np.ndarray:
    return (data == LINE_FEED) | (data == RETURN)


def _is_non_blank(data: np.ndarray, line_starts: np.ndarray) -> np.ndarray:
    """Return whether each consecutive line contains anything other than spaces and tabs."""
    return np.logical_or.reduceat(
        (data != SPACE) & (data != TAB) & ~_is_line_end(data), line_starts
    )


def _is_utf8(lines: bytes) -> bool:
    try:
        lines.decode()
    except UnicodeDecodeError:
        return False
    return True


def _inside_quotes(
    data: np.ndarray,
    quotes: np.ndarray,
    positions: np.ndarray,
    first_field_offset: int = 0,
) -> list[np.ndarray]:
    """Return two masks of the positions inside a quoted field: for data starting outside quotes, then inside.

    An even-length run of quotes leaves the state unchanged. An odd-length run at the start of a field toggles it.
    Any other odd-length run resets it to unquoted, since it either closes a field or is a literal, as in ``27" Wide``.
    """
    run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
    odd_runs = quotes[run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]]
    is_toggle = (
        (odd_runs == first_field_offset)
        | (data[odd_runs - 1] == COMMA)
        | _is_line_end(data[odd_runs - 1])
    )
    runs_before = np.searchsorted(odd_runs, positions)
    last_reset = np.maximum.accumulate(
        np.append(0, np.where(is_toggle, 0, np.arange(len(odd_runs)) + 1))
    )[runs_before]
    in_quotes = (runs_before - last_reset) & 1 == 1
    return [in_quotes, in_quotes ^ (last_reset == 0)]


def _find_record_starts(offset: int, lines: bytes) -> list[tuple[np.ndarray, bool]]:
    """For each initial quote state, return the records' file offsets and whether the data ends inside quotes."""
    data = np.frombuffer(lines, np.uint8)
    line_starts = np.append(0, np.flatnonzero(_is_line_end(data[:-1])) + 1)[: len(data)]
    line_starts = line_starts[_is_non_blank(data, line_starts)]
    first_field_offset = (
        len(BOM_UTF8) if offset == 0 and lines.startswith(BOM_UTF8) else 0
    )
    masks = _inside_quotes(
        data,
        np.flatnonzero(data == QUOTE),
        np.append(line_starts, len(data)),
        first_field_offset,
    )
    return [
        (offset + line_starts[~in_quotes[:-1]], bool(in_quotes[-1]))
        for in_quotes in masks
    ]


def _read_whole_lines(file: OpenFile, start: int, stop: int) -> tuple[int, bytes]:
    """Read the complete lines that start in a byte range, returning their starting offset and bytes."""
    file.read(max(start - 1, 0), stop + READ_AHEAD_BYTES)
    offset = _find_next_line_start(file, start, stop)
    return offset, (
        file.read(offset, _find_next_line_start(file, stop, file.size))
        if offset < stop
        else b""
    )


def _find_next_line_start(file: OpenFile, start: int, limit: int) -> int:
    """Return the first line start at or after ``start``, or an offset >= ``limit`` if there is none before it."""
    if start == 0:
        return 0
    for offset in range(start - 1, min(limit, file.size), READ_AHEAD_BYTES):
        if match := LINE_END.search(file.read(offset, offset + READ_AHEAD_BYTES)):
            return offset + match.end()
    return limit


def _read_header(file: OpenFile) -> list[str | None] | None:
    """Return the fields of the file's first record, or None if it is missing or has an unclosed quote."""
    starts, in_quotes = [], False
    for start in range(0, file.size, READ_AHEAD_BYTES):
        new_starts, in_quotes = _find_record_starts(
            *_read_whole_lines(file, start, start + READ_AHEAD_BYTES)
        )[in_quotes]
        starts += new_starts[:2].tolist()
        if len(starts) > 1:
            break
    else:
        if in_quotes or not starts:
            return None
    text = file.read(*[*starts, file.size][:2]).decode("utf-8-sig", errors="replace")
    # Prepend a comma so that a header containing only a byte-order mark is not skipped as a blank line.
    fields = Fields(f",{text}".encode())
    return [
        fields.column(index, np.True_)[0].as_py()
        for index in range(1, fields.widths[0])
    ]
