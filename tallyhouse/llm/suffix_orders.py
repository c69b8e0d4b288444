"""Task-local suffix encoding and comparison for one level of the difference-cover recursion.

Symbols, lexicographic names and ranks are big-endian byte rows, so they can be compared bytewise. Each suffix is
encoded as a record: the few symbols and ranks that determine its order, followed by its offset in its block.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

import numpy as np

from tallyhouse.llm.arrays import run_start_mask

Block = Mapping[str, np.ndarray]
OFFSET_DTYPE = np.dtype("<u4")

# Positions 1 and 2 modulo 3 are sampled. For each pair of residues, this shift moves both to sampled positions.
COMMON_SHIFT = ((1, 1, 2), (1, 0, 0), (2, 0, 0))


@dataclass(frozen=True)
class Level:
    """A recursion level: one string per block, whose ``wanted`` suffixes are sorted by their first ``depth`` symbols.

    ``symbols`` returns a block's string as rows of ``width`` bytes. ``size`` is the approximate total length.
    """

    symbols: Callable[[Block], np.ndarray]
    wanted: Callable[[Block], np.ndarray]
    width: int
    depth: int
    size: int

    def sample(self) -> "Level":
        """Return the next level, whose symbols are the triples at 1 modulo 3 followed by those at 2 modulo 3."""

        def extract_triples(block: Block) -> np.ndarray:
            symbols = self.symbols(block)
            return extract_windows(
                np.pad(symbols, ((0, 2), (0, 0))), get_sample_positions(len(symbols)), 3
            )

        def get_wanted_mask(block: Block) -> np.ndarray:
            wanted = np.pad(self.wanted(block), (2, 0))
            return (wanted[2:] | wanted[1:-1] | wanted[:-2])[
                get_sample_positions(len(wanted) - 2)
            ]

        return Level(
            extract_triples,
            get_wanted_mask,
            3 * self.width,
            (self.depth - 2) // 3,
            2 * self.size // 3,
        )

    def each_symbol(self) -> "Level":
        """Return a depth-1 level whose ranks serve as lexicographic names for all of this level's symbols."""
        return replace(
            self, wanted=lambda block: np.ones(len(self.wanted(block)), bool), depth=1
        )

    def renamed(self, column: str, width: int) -> "Level":
        """Return this level with its symbols replaced by the lexicographic names in each block's ``column``."""
        return replace(
            self, symbols=lambda block: block[column].reshape(-1, width), width=width
        )


@dataclass(frozen=True)
class DirectOrder:
    """Suffix ordering for prefixes short enough to store in the record and compare directly."""

    level: Level

    @property
    def width(self) -> int:
        """Record size in bytes."""
        return self.level.depth * self.level.width + OFFSET_DTYPE.itemsize

    def records(self, block: Block, positions: np.ndarray) -> np.ndarray:
        """Build the records for the suffixes at ``positions``."""
        return _concat_byte_columns(
            extract_windows(self.level.symbols(block), positions, self.level.depth),
            _encode_offsets(positions),
        )

    def ranks(self, records: np.ndarray) -> np.ndarray:
        """Return each record's rank: the number of records with a smaller prefix."""
        order, sorted_ranks = sort_keys(records[:, : -OFFSET_DTYPE.itemsize])
        return _restore_order(order, sorted_ranks)

    def slots(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return twice the number of sorted, distinct ``splitters`` below each record, plus one on an exact match."""
        return _search_splitters(
            records[:, : -OFFSET_DTYPE.itemsize], splitters[:, : -OFFSET_DTYPE.itemsize]
        )


@dataclass(frozen=True)
class CoverOrder:
    """Suffix ordering based on the ranks of sampled suffixes, stored in each block's ``ranks``.

    A prefix consists of up to two symbols, a sampled suffix's prefix (represented by its rank), and up to four
    more symbols. A record stores the first two symbols, the two ranks among its first three positions, and the
    trailing symbols, which is enough to compare any two prefixes exactly.
    """

    level: Level
    rank_width: int

    @property
    def ranked_depth(self) -> int:
        """Number of symbols covered by a sampled suffix's rank."""
        return (self.level.depth - 2) // 3 * 3

    @property
    def width(self) -> int:
        """Record size in bytes."""
        return (
            (2 + self.level.depth - self.ranked_depth) * self.level.width
            + 2 * self.rank_width
            + OFFSET_DTYPE.itemsize
        )

    def records(self, block: Block, positions: np.ndarray) -> np.ndarray:
        """Build the records for the suffixes at ``positions``."""
        symbols = self.level.symbols(block)
        ranks = block["ranks"].reshape(-1, self.rank_width)
        # The next positions at 1 and at 2 modulo 3, as indexes into the two halves of the sample.
        mod1_indices = (positions + 1) // 3
        mod2_indices = (len(symbols) + 1) // 3 + positions // 3
        return _concat_byte_columns(
            extract_windows(symbols, positions, 2),
            np.take(ranks, mod1_indices, axis=0),
            np.take(ranks, mod2_indices, axis=0),
            extract_windows(
                symbols,
                positions + self.ranked_depth,
                self.level.depth - self.ranked_depth,
            ),
            _encode_offsets(positions),
        )

    def ranks(self, records: np.ndarray) -> np.ndarray:
        """For each record, count those with a smaller prefix by merging the three residue classes pairwise."""
        groups = _group_by_residue(records)
        grouped_records = [np.take(records, indices, axis=0) for indices in groups]
        ranks = np.zeros(len(records), np.int64)
        for first, second in ((0, 1), (1, 2), (2, 0)):
            shift = COMMON_SHIFT[first][second]
            pair_indices = np.concatenate((groups[first], groups[second]))
            order, sorted_ranks = sort_keys(
                np.vstack(
                    [self._keys(grouped_records[r], r, shift) for r in (first, second)]
                )
            )
            # Each residue class is in two merges; count smaller records of the same class only when it is first.
            is_second = order >= len(groups[first])
            smaller_in_second = np.concatenate(([0], np.cumsum(is_second)))[
                sorted_ranks
            ]
            ranks[pair_indices[order]] += sorted_ranks - smaller_in_second * is_second
        return ranks

    def slots(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return twice the number of sorted, distinct ``splitters`` below each record, plus one on an exact match."""
        slots = np.zeros(len(records), np.int64)
        grouped_splitters = [splitters[group] for group in _group_by_residue(splitters)]
        for residue, indices in enumerate(_group_by_residue(records)):
            residue_records = np.take(records, indices, axis=0)
            keys = {
                shift: self._keys(residue_records, residue, shift)
                for shift in set(COMMON_SHIFT[residue])
            }
            slots[indices] = sum(
                _search_splitters(
                    keys[shift],
                    self._keys(grouped_splitters[other_residue], other_residue, shift),
                )
                for other_residue, shift in enumerate(COMMON_SHIFT[residue])
            )
        return slots

    def _keys(self, records: np.ndarray, residue: int, shift: int) -> np.ndarray:
        symbol_width = self.level.width
        rank_width = self.rank_width
        rank_start = 2 * symbol_width + ((residue + shift) % 3 - 1) * rank_width
        tail_start = (2 + shift) * symbol_width + 2 * rank_width
        return _concat_byte_columns(
            records[:, : shift * symbol_width],
            records[:, rank_start : rank_start + rank_width],
            records[:, tail_start : -OFFSET_DTYPE.itemsize],
        )


SuffixOrder = DirectOrder | CoverOrder


def get_sample_positions(length: int) -> np.ndarray:
    """Return the sampled positions of a string, in the order used by the next level."""
    return np.concatenate((np.arange(1, length, 3), np.arange(2, length, 3)))


def extract_windows(
    symbols: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return the bytes of the ``depth`` symbols starting at each position."""
    width = symbols.shape[1]
    windows = np.ndarray(
        max(len(symbols) - depth + 1, 0), f"V{depth * width}", symbols, strides=width
    )
    return windows[positions].view(np.uint8).reshape(-1, depth * width)


def extract_offsets(records: np.ndarray) -> np.ndarray:
    """Return the offset stored at the end of each record."""
    return records[:, -OFFSET_DTYPE.itemsize :].view(OFFSET_DTYPE).flatten()


def build_rank_records(
    ranks: np.ndarray, width: int, records: np.ndarray
) -> np.ndarray:
    """Encode each rank in ``width`` bytes and append the offset of the corresponding record."""
    return _concat_byte_columns(
        ranks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :],
        records[:, -OFFSET_DTYPE.itemsize :],
    )


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of byte rows and, for each row in that order, the number of smaller rows.

    Each pass sorts 64-bit integers that pack a row's run id, next key bits and index, which is several times
    faster than an argsort. Only runs whose rows still differ go on to the next pass.
    """
    indices = np.arange(len(keys))
    order = indices.copy()
    is_run_start = indices == 0
    unresolved = indices
    bit_offset = 0
    words = [
        _to_uint64_prefixes(keys[:, start : start + 8])
        for start in range(0, keys.shape[1], 8)
    ]
    run_ids = np.zeros(len(keys), np.uint64)
    while len(unresolved):
        index_bits = len(run_ids).bit_length()
        key_bits = min(64 - index_bits - int(run_ids[-1]).bit_length(), 64 - bit_offset)
        packed = run_ids << key_bits | words[0] << bit_offset >> 64 - key_bits
        packed = np.sort(packed << index_bits | indices[: len(run_ids)].view(np.uint64))
        permutation, run_starts = (packed & (1 << index_bits) - 1).view(
            np.int64
        ), run_start_mask(packed >> index_bits)
        order[unresolved], is_run_start[unresolved] = (
            order[unresolved][permutation],
            run_starts,
        )
        words_consumed, bit_offset = divmod(bit_offset + key_bits, 64)
        words, differs = [
            word[permutation] for word in words[words_consumed:]
        ], np.zeros(len(run_ids), bool)
        for word in words:
            differs |= run_start_mask(word)
        run_ids = np.cumsum(run_starts) - 1
        needs_sort = np.zeros(run_ids[-1] + 1, bool)
        needs_sort[run_ids[differs & ~run_starts]] = True
        remaining = np.flatnonzero(needs_sort[run_ids])
        unresolved, words, run_ids = (
            unresolved[remaining],
            [word[remaining] for word in words],
            np.cumsum(run_starts[remaining], dtype="u8") - 1,
        )
    return order, np.maximum.accumulate(indices * is_run_start)


def _concat_byte_columns(*parts: np.ndarray) -> np.ndarray:
    """Concatenate byte matrices horizontally. NumPy copies a row much faster as one element than byte by byte."""
    widths = [part.shape[1] for part in parts]
    rows = np.empty((len(parts[0]), sum(widths)), np.uint8)
    for part, width, stop in zip(parts, widths, np.cumsum(widths)):
        if width:
            rows[:, stop - width : stop].view(f"V{width}")[:] = part.view(f"V{width}")
    return rows


def _to_uint64_prefixes(keys: np.ndarray) -> np.ndarray:
    """Read each row of up to eight bytes as a big-endian uint64, zero-padded on the right."""
    if keys.shape[1] < 8:
        keys = _concat_byte_columns(
            keys, np.zeros((len(keys), 8 - keys.shape[1]), np.uint8)
        )
    return keys.view(">u8")[:, 0].astype(np.uint64)


def _to_byte_strings(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel()


def _search_splitters(keys: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """Find each key's slot by its first eight bytes, comparing full keys only on a tie with a splitter."""
    prefixes = _to_uint64_prefixes(keys[:, :8])
    bounds = _to_uint64_prefixes(splitters[:, :8])
    insertion_points = np.searchsorted(bounds, prefixes)
    tied_indices = np.flatnonzero(
        np.append(bounds, np.uint64(0))[insertion_points] == prefixes
    )
    tied_keys = _to_byte_strings(keys[tied_indices])
    bounds = _to_byte_strings(splitters)
    slots = 2 * insertion_points
    slots[tied_indices] = np.searchsorted(bounds, tied_keys) + np.searchsorted(
        bounds, tied_keys, side="right"
    )
    return slots


def _restore_order(order: np.ndarray, values: np.ndarray) -> np.ndarray:
    result = np.empty_like(values)
    result[order] = values
    return result


def _encode_offsets(positions: np.ndarray) -> np.ndarray:
    return (
        positions.astype(OFFSET_DTYPE).view(np.uint8).reshape(-1, OFFSET_DTYPE.itemsize)
    )


def _group_by_residue(records: np.ndarray) -> list[np.ndarray]:
    residues = extract_offsets(records) % 3
    return [np.flatnonzero(residues == residue) for residue in range(3)]
