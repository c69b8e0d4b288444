"""Byte-range chunking of two tokenizations, token links within chunks, and a monoid for merging alignment groups.

Groups are packed as little-endian 32-bit codes, one per token: a group's A tokens, then its B tokens. A code is the
token id shifted left by two bits, with ``IS_B`` set for B tokens and ``IS_LAST`` for a group's last token on each side.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    ranges,
)

CODE_DTYPE = np.dtype("<u4")
IS_LAST, IS_B, FLAG_BITS = 1, 2, 2
GROUP_END_FLAGS = IS_B | IS_LAST

# A chunk holds every token that overlaps its byte range. ``lead`` counts the first token's bytes before the range,
# and ``trail`` counts the last token's bytes after it.
SIDES = "ab"
CHUNK_SCHEMA = "chunk int, chunks int, " + ", ".join(
    f"{s}_ids binary, {s}_lead int, {s}_trail int" for s in SIDES
)

# A pair of token ids is packed into one 64-bit integer, with A's id in the high 32 bits.
PAIR_SHIFT = 32


class Fragment(NamedTuple):
    """The partial alignment of a byte range, built from the tokens that end in it.

    ``prefix`` extends to the first token boundary shared by both tokenizers, and its group may start before the range.
    ``suffix`` follows the last shared boundary. With no such boundary, ``closed`` is ``None`` and all tokens are in
    ``prefix``.
    """

    prefix: bytes = b""
    closed: bytes | None = None
    suffix: bytes = b""

    def then(self, other: "Fragment") -> "Fragment":
        """Merge with the next adjacent fragment. The operation is associative, with ``Fragment()`` as its identity."""
        if self.closed is None:
            return other._replace(prefix=_merge_groups(self.prefix + other.prefix))
        boundary_group = _merge_groups(self.suffix + other.prefix)
        if other.closed is None:
            return self._replace(suffix=boundary_group)
        return Fragment(
            self.prefix, self.closed + boundary_group + other.closed, other.suffix
        )


def _merge_groups(packed: bytes, drop_last: Sequence[bool] = (False, False)) -> bytes:
    """Merge packed tokens into a single group, optionally dropping the last token of either side."""
    codes = np.frombuffer(packed, CODE_DTYPE) & ~CODE_DTYPE.type(IS_LAST)
    sides = [
        codes[codes & IS_B == flag][: -1 if drop else None]
        for flag, drop in zip((0, IS_B), drop_last)
    ]
    for side in sides:
        side[-1:] |= IS_LAST
    return np.concatenate(sides).tobytes()


def _get_id_dtype(token_lengths: np.ndarray) -> np.dtype:
    return np.dtype("<u2" if len(token_lengths) <= 1 << 16 else "<u4")


def split_into_chunks(
    sides: Sequence[tuple[np.ndarray, np.ndarray]],
    token_lengths: Sequence[np.ndarray],
    chunk_bytes: int,
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Split texts, given as each side's token ids and offsets, into chunks of at most ``chunk_bytes``.

    Returns each chunk's text index and the ``CHUNK_SCHEMA`` columns. A text with no tokens produces one chunk.
    """
    token_bounds = [
        lengths_to_offsets(lengths[ids])
        for (ids, _), lengths in zip(sides, token_lengths)
    ]
    text_bounds = token_bounds[0][sides[0][1]]
    counts = np.maximum(1, -(-np.diff(text_bounds) // chunk_bytes))
    text_idx = np.repeat(np.arange(len(counts)), counts)
    chunk_idx = ranges(np.zeros_like(counts), counts)
    starts = text_bounds[text_idx] + chunk_idx * chunk_bytes
    stops = np.minimum(starts + chunk_bytes, text_bounds[text_idx + 1])
    columns = {
        "chunk": pa.array(chunk_idx, pa.int32()),
        "chunks": pa.array(counts[text_idx], pa.int32()),
    }
    for side, (ids, _), bounds, dtype in zip(
        SIDES, sides, token_bounds, map(_get_id_dtype, token_lengths)
    ):
        start_idx = np.searchsorted(bounds, starts, side="right") - 1
        stop_idx = np.searchsorted(bounds, stops)
        token_ids = ids[ranges(start_idx, stop_idx - start_idx)].astype(dtype)
        columns[f"{side}_ids"] = build_binary_array(
            token_ids, lengths_to_offsets(stop_idx - start_idx) * dtype.itemsize
        )
        columns[f"{side}_lead"] = pa.array(starts - bounds[start_idx], pa.int32())
        columns[f"{side}_trail"] = pa.array(bounds[stop_idx] - stops, pa.int32())
    return text_idx, columns


class ChunkBatch:
    """A batch of concatenated chunks, with tokens clipped to chunk boundaries.

    Between consecutive token boundaries from either side, exactly one A token overlaps exactly one B token.
    """

    def __init__(self, batch: pa.RecordBatch, token_lengths: Sequence[np.ndarray]):
        self.ids = []
        self.offsets = []
        self.sticks_out = []
        token_ends = []
        for side, lengths in zip(SIDES, token_lengths):
            data, offsets = flatten_binary_array(batch[f"{side}_ids"])
            ids = data.view(_get_id_dtype(lengths))
            offsets = offsets // ids.itemsize
            clipped_lengths = lengths[ids]
            trail_bytes = batch[f"{side}_trail"].to_numpy()
            non_empty = offsets[1:] > offsets[:-1]
            clipped_lengths[offsets[:-1][non_empty]] -= batch[
                f"{side}_lead"
            ].to_numpy()[non_empty]
            clipped_lengths[offsets[1:][non_empty] - 1] -= trail_bytes[non_empty]
            self.ids.append(ids)
            self.offsets.append(offsets)
            self.sticks_out.append(trail_bytes > 0)
            token_ends.append(np.cumsum(clipped_lengths))
        end_flags = np.zeros(
            token_ends[0][-1] + 1 if len(token_ends[0]) else 0, np.uint8
        )
        end_flags[token_ends[0]] = 1
        end_flags[token_ends[1]] |= 2
        # One entry per overlap: a bitmask of the sides whose token ends there, and the token index on each side.
        self.endings = end_flags[end_flags > 0]
        self.positions = [
            np.cumsum(is_end, dtype=np.int32) - is_end
            for is_end in (self.endings & 1, self.endings >> 1)
        ]

    def token_counts(self) -> list[np.ndarray]:
        """Return the number of tokens that end in each chunk, for each side."""
        return [
            np.diff(offsets) - continues
            for offsets, continues in zip(self.offsets, self.sticks_out)
        ]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed id pair of every overlap that ends in a chunk, and each chunk's offset into the pairs."""
        a_ids, b_ids = (
            ids[positions] for ids, positions in zip(self.ids, self.positions)
        )
        offsets = np.searchsorted(self.positions[0], self.offsets[0].astype(np.int32))
        both_continue = self.sticks_out[0] & self.sticks_out[1]
        pairs = np.delete(
            a_ids.astype(np.int64) << PAIR_SHIFT | b_ids, offsets[1:][both_continue] - 1
        )
        return pairs, offsets - lengths_to_offsets(both_continue)

    def fragments(self) -> Iterator[tuple[Fragment, int]]:
        """Yield each chunk's fragment and the number of groups that end in the chunk."""
        last_indices = [positions[self.endings == 3] for positions in self.positions]
        group_sizes = np.column_stack(
            [np.diff(last_idx, prepend=-1) for last_idx in last_indices]
        )
        is_b = np.repeat(np.tile([False, True], len(group_sizes)), group_sizes.ravel())
        codes = np.empty(len(is_b), CODE_DTYPE)
        for ids, last_idx, flag, mask in zip(
            self.ids, last_indices, (0, IS_B), (~is_b, is_b)
        ):
            side_codes = ids.astype(CODE_DTYPE) << FLAG_BITS | flag
            side_codes[last_idx] |= IS_LAST
            codes[mask] = side_codes
        group_offsets = np.concatenate(([0], last_indices[0] + last_indices[1] + 2))
        chunk_offsets = np.searchsorted(
            group_offsets, self.offsets[0] + self.offsets[1]
        ).tolist()

        def pack_groups(start: int, stop: int) -> bytes:
            return codes[group_offsets[start] : group_offsets[stop]].tobytes()

        for start, stop, *continues in zip(
            chunk_offsets,
            chunk_offsets[1:],
            *(flags.tolist() for flags in self.sticks_out),
        ):
            partial_group = b""
            if any(continues):
                stop -= 1
                partial_group = _merge_groups(pack_groups(stop, stop + 1), continues)
            if start == stop:
                yield Fragment(partial_group), 0
            else:
                yield Fragment(
                    pack_groups(start, start + 1),
                    pack_groups(start + 1, stop),
                    partial_group,
                ), stop - start
