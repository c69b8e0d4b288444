"""Byte-level BPE encoding and decoding with a given vocabulary of ranked byte strings.

Each task pre-tokenizes its texts into pieces, deduplicates them, and buckets pieces of similar length into the
rows of a padded matrix of token ids. At each step, every row merges its leftmost lowest-ranked pair, looked up
in a hash table, and shifts the remaining tokens left. Rows with no mergeable pair are removed from the matrix.
"""

import base64
import pickle
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    slice_by_budget,
)
from tallyhouse.llm.frames import column, encode_utf8

# The pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The tiktoken library treats them as symbols.
NEWER_CODE_POINTS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CODE_POINTS_PATTERN = (
    "["
    + regex.sub(
        r"\w+", lambda match: chr(int(match[0], 16)), NEWER_CODE_POINTS
    ).translate({10: None, 32: None})
    + "]"
)

# Sentinel used as matrix padding and as the rank of a pair that cannot be merged.
NO_TOKEN = np.iinfo(np.int32).max
BYTES_PER_BATCH = 2 << 20
TOKENS_PER_BATCH = 1 << 20
MAX_MATRIX_WIDTH = 512


class MergeRankTable:
    """An open-addressing hash table that maps a pair of token ids to the rank of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self.bits = max(4, (4 * len(ranks)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_TOKEN, np.int32)
        keys = self._key(left, right)
        slots = self._home(keys)
        while len(keys):
            is_empty = self.keys[slots] < 0
            self.keys[slots[is_empty]] = keys[is_empty]
            inserted = self.keys[slots] == keys
            self.ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = self._next(slots[~inserted])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``NO_TOKEN`` if it is missing, in the same shape as the inputs."""
        keys = self._key(left, right).ravel()
        result = np.full(len(keys), NO_TOKEN, np.int32)
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while len(keys):
            stored_keys = self.keys[slots]
            hit = stored_keys == keys
            result[pending[hit]] = self.ranks[slots[hit]]
            collided = ~hit & (stored_keys >= 0)
            keys = keys[collided]
            pending = pending[collided]
            slots = self._next(slots[collided])
        return result.reshape(left.shape)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self.bits)
        ).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self.keys) - 1)


class Vocabulary:
    """A BPE vocabulary: byte strings, their ranks (which are also their token ids) and a pre-tokenization pattern."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"a byte-level vocabulary needs a token for every byte; {missing[0]} has none"
            )
        self.ranks, self.pattern = dict(ranks), pattern
        self.older_pattern = "(?V1)" + regex.sub(
            r"\\p\{[LN]\}",
            lambda match: f"[{match[0]}--{_NEWER_CODE_POINTS_PATTERN}]",
            pattern,
        )
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self.pairs = MergeRankTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local file on the submitting machine with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text in a binary array as token ids. The array must not contain nulls."""
        batch_slices = slice_by_budget(
            pc.binary_length(texts).to_numpy(), BYTES_PER_BATCH
        )
        encoded = [
            self._encode_part(texts[batch_slice].to_pylist())
            for batch_slice in batch_slices
        ]
        return pa.concat_arrays(encoded or [pa.array([], pa.list_(pa.int32()))])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        filled_lists = id_lists.fill_null(pa.scalar([], id_lists.type))
        decoded = [pa.array([], pa.binary())]
        for batch_slice in slice_by_budget(
            pc.list_value_length(filled_lists).to_numpy(), TOKENS_PER_BATCH
        ):
            ids, offsets = flatten_list_array(filled_lists[batch_slice])
            ids = ids.fill_null(-1).to_numpy()
            tokens = self.tokens.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
            )
            unknown_cumsum = lengths_to_offsets(
                tokens.is_null().to_numpy(zero_copy_only=False)
            )[offsets]
            data, token_offsets = flatten_binary_array(tokens.fill_null(b""))
            is_valid = pc.and_(
                id_lists[batch_slice].is_valid(), pa.array(np.diff(unknown_cumsum) == 0)
            )
            decoded.append(
                pc.if_else(
                    is_valid, build_binary_array(data, token_offsets[offsets]), None
                )
            )
        return pa.concat_arrays(decoded)

    def _encode_part(self, texts: Sequence[bytes]) -> pa.Array:
        unique_pieces, indices_by_text = _pretokenize(texts, self.pattern)
        # The pattern that excludes newer code points is slower and only splits differently when they are present.
        if regex.search(
            _NEWER_CODE_POINTS_PATTERN, "".join(set("".join(unique_pieces)))
        ):
            unique_pieces, indices_by_text = _pretokenize(texts, self.older_pattern)
        ids, starts, lengths = self._encode_pieces(
            [piece.encode("utf-8", "surrogateescape") for piece in unique_pieces]
        )
        piece_idx = np.concatenate(indices_by_text)
        offsets = lengths_to_offsets(lengths[piece_idx])[
            lengths_to_offsets([len(indices) for indices in indices_by_text])
        ]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids[ranges(starts[piece_idx], lengths[piece_idx])]
        )

    def _encode_pieces(
        self, pieces: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat id buffer, start offsets and token counts. Each piece's tokens start at its byte offset."""
        data, offsets = flatten_binary_array(pa.array(pieces, pa.large_binary()))
        ids = self.of_byte[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        piece_ranks = np.array(
            [
                self.ranks.get(piece, NO_TOKEN) if piece else NO_TOKEN
                for piece in pieces
            ],
            np.int32,
        )
        in_vocabulary = piece_ranks != NO_TOKEN
        ids[starts[in_vocabulary]], lengths[in_vocabulary] = (
            piece_ranks[in_vocabulary],
            1,
        )
        widths = np.where(
            lengths > 1,
            1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64),
            0,
        )
        for width in np.unique(widths[widths > 0]):
            bucket = np.flatnonzero(widths == width)
            if width <= MAX_MATRIX_WIDTH:
                self._merge_rows(ids, starts, lengths, bucket)
                continue
            for piece in bucket:
                merged = self._merge_long_row(
                    ids[starts[piece] : starts[piece] + lengths[piece]]
                )
                ids[starts[piece] : starts[piece] + len(merged)], lengths[piece] = (
                    merged,
                    len(merged),
                )
        return ids, starts, lengths

    def _merge_rows(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        """Apply BPE merges to the given pieces in place. ``ranks[row, i]`` ranks the pair starting at ``tokens[row, i]``."""
        # An extra padding column after the longest piece gives every token a right neighbour.
        token_mask = np.arange(lengths[pieces].max() + 1) < lengths[pieces, None]
        tokens, ranks = (
            np.full(token_mask.shape, NO_TOKEN, np.int32) for _ in range(2)
        )
        tokens[token_mask] = ids[ranges(starts[pieces], lengths[pieces])]
        pair_mask = token_mask[:, 1:]
        ranks[:, :-1][pair_mask] = self.pairs.lookup(
            tokens[:, :-1][pair_mask], tokens[:, 1:][pair_mask]
        )
        while len(pieces):
            cols = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(cols)), cols]
            done = merged == NO_TOKEN
            final_tokens = tokens[done]
            lengths[pieces[done]] = (final_tokens != NO_TOKEN).sum(axis=1)
            ids[ranges(starts[pieces[done]], lengths[pieces[done]])] = final_tokens[
                final_tokens != NO_TOKEN
            ]
            pieces, tokens, ranks, cols, merged = (
                values[~done] for values in (pieces, tokens, ranks, cols, merged)
            )
            before_gap, rows = np.arange(tokens.shape[1] - 1) <= cols[
                :, None
            ], np.arange(len(cols))
            tokens, ranks = (
                np.where(before_gap, matrix[:, :-1], matrix[:, 1:])
                for matrix in (tokens, ranks)
            )
            tokens[rows, cols] = merged
            ranks[rows, cols] = self.pairs.lookup(merged, tokens[rows, cols + 1])
            # For column 0, index -1 wraps around to the padding column, whose pairs never merge.
            ranks[rows, cols - 1] = self.pairs.lookup(tokens[rows, cols - 1], merged)

    def _merge_long_row(self, tokens: np.ndarray) -> np.ndarray:
        """Apply BPE merges to one long piece, batching consecutive merges of the same rank into a single step."""
        tokens = np.append(tokens, np.int32(NO_TOKEN))
        ranks = self.pairs.lookup(tokens, np.roll(tokens, -1))
        while (min_rank := ranks.min()) != NO_TOKEN:
            idx = np.flatnonzero(ranks == min_rank)
            # In a run of overlapping pairs, such as "aaaa", merge every other pair.
            run_start = np.maximum.accumulate(
                np.where(run_start_mask(idx - np.arange(len(idx))), idx, 0)
            )
            idx = idx[(idx - run_start) % 2 == 0]
            merged = np.full(len(idx), min_rank)
            left_tokens = np.where(
                np.diff(idx, prepend=-3) == 2, merged, tokens[idx - 1]
            )
            new_ranks = np.minimum(
                self.pairs.lookup(left_tokens, merged),
                self.pairs.lookup(merged, tokens[idx + 2]),
            )
            # Stop after the first merge that creates a lower-ranked pair, because that pair must be merged next.
            if len(preempting := np.flatnonzero(new_ranks < min_rank)):
                idx = idx[: preempting[0] + 1]
            tokens[idx] = min_rank
            tokens = np.delete(tokens, idx + 1)
            ranks = np.delete(ranks, idx + 1)
            idx = idx - np.arange(len(idx))
            changed = np.concatenate((idx - 1, idx))
            ranks[changed] = self.pairs.lookup(tokens[changed], tokens[changed + 1])
        return tokens[:-1]


def _pretokenize(
    texts: Sequence[bytes], pattern: str
) -> tuple[list[str], list[np.ndarray]]:
    """Split texts into pieces and return the unique pieces, plus each text as an array of indices into them."""
    piece_to_index = defaultdict(count().__next__)
    find_pieces = regex.compile(pattern).findall
    split_texts = (
        find_pieces(text.decode("utf-8", "surrogateescape")) for text in texts
    )
    indices_by_text = [
        np.fromiter(map(piece_to_index.__getitem__, pieces), np.int32, len(pieces))
        for pieces in split_texts
    ]
    return list(piece_to_index), indices_by_text


class _PickleByValue:
    """A wrapper that serializes with cloudpickle and unpickles as the wrapped object.

    Broadcasts use plain pickle, which would require the object's class to be importable on the executors.
    """

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


class Tokenizer:
    """Column functions backed by a broadcast vocabulary, whose size does not depend on the data.

    Rows are processed independently, so duplicate rows give identical results and empty input gives empty output.
    Even a very long text is encoded by a single task, and its ids must fit within the 2 GB limit per value.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self.shared = spark.sparkContext.broadcast(_PickleByValue(vocabulary))

    def encode(self, text_column: str) -> Column:
        """Encode a text column as token ids. Null text yields no ids, and special tokens are treated as plain text.

        Invalid UTF-8 bytes are encoded like punctuation, so any input round-trips.
        """
        broadcast_vocabulary = self.shared

        @F.arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            return broadcast_vocabulary.value.encode(texts)

        return bpe_encode(encode_utf8(text_column))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes, or to null if the list is null or contains a null or out-of-vocabulary id."""
        broadcast_vocabulary = self.shared

        @F.arrow_udf("binary")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return broadcast_vocabulary.value.decode(id_lists)

        return bpe_decode(ids)

    def round_trip(self, text_column: str) -> Column:
        """Return a struct of ``packed_ids`` (little-endian 32-bit integers) and the bytes ``decoded`` from them.

        Encoding and decoding share one Python worker, and the ids reach the JVM already in training shard format.
        """
        broadcast_vocabulary = self.shared

        @F.arrow_udf("packed_ids binary, decoded binary")
        def bpe_pack_and_decode(id_lists: pa.Array) -> pa.Array:
            ids, offsets = flatten_list_array(id_lists)
            packed = build_binary_array(
                ids.to_numpy().astype("<u4", copy=False).view(np.uint8), 4 * offsets
            )
            return pa.StructArray.from_arrays(
                [packed, broadcast_vocabulary.value.decode(id_lists)],
                ["packed_ids", "decoded"],
            )

        return bpe_pack_and_decode(self.encode(text_column))


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column, replacing any existing column of that name. Requires no shuffle."""
    return docs.withColumn("token_ids", tokenizer.encode(text_column))


def decode_texts(
    docs: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a binary ``decoded`` column, replacing any existing column of that name."""
    return docs.withColumn("decoded", tokenizer.decode(column(ids_column)))
