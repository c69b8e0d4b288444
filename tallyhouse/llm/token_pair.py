"""A byte-level BPE tokenizer (A) and a SentencePiece tokenizer (B), run side by side on batches of texts."""

import json
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tallyhouse.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
    lengths_to_offsets,
)

SPACE, PIECE_SPACE = 0x20, "▁"
WORDS_PER_BATCH = 2048

# Byte-level vocabularies map these bytes to the same code points, and all others to code points from U+0100 up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(PRINTABLE_BYTES)))
}


class Tokens(NamedTuple):
    """The concatenated token ids of several texts, with each text's start offset."""

    ids: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Tokens":
        """Return the tokens of the texts at ``indices``."""
        ids, offsets = flatten_list_array(
            pa.LargeListArray.from_arrays(self.offsets, self.ids).take(indices)
        )
        return Tokens(ids.to_numpy(), offsets)


@dataclass
class TokenizerPair:
    """Both tokenizers' file contents, serialized with each task so executors do not need the files."""

    a_json: str
    b_model: bytes

    @classmethod
    def from_files(cls, a_path: str, b_path: str) -> "TokenizerPair":
        """Read a ``tokenizers`` JSON file and a SentencePiece model."""
        return cls(Path(a_path).read_text(encoding="utf-8"), Path(b_path).read_bytes())

    def __reduce__(self) -> tuple:
        return TokenizerPair, (self.a_json, self.b_model)

    @cached_property
    def _a(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.a_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.b_model)

    @cached_property
    def token_bytes(self) -> tuple[pa.Array, pa.Array]:
        """Lookup tables from token id to bytes, for A and for B."""
        a_vocab = (
            self._a.id_to_token(token_id) or ""
            for token_id in range(self._a.get_vocab_size())
        )
        a_bytes = [
            (
                bytes(map(CHAR_TO_BYTE.get, token))
                if CHAR_TO_BYTE.keys() >= set(token)
                else token.encode()
            )
            for token in a_vocab
        ]
        b_pieces = enumerate(self._b.id_to_piece(list(range(self._b.get_piece_size()))))
        b_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if self._b.is_byte(token_id)
                else piece.replace(PIECE_SPACE, " ").encode()
            )
            for token_id, piece in b_pieces
        ]
        return pa.array(a_bytes, pa.binary()), pa.array(b_bytes, pa.binary())

    @cached_property
    def stops_at_words(self) -> bool:
        """Whether both tokenizers always treat a space after a visible character as a hard boundary."""
        config = json.loads(self.a_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        a_splits_words = (
            not config["normalizer"]
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
        )
        return (
            a_splits_words
            and not pc.any(
                pc.match_substring_regex(self.token_bytes[1], "[^ ] ")
            ).as_py()
        )

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Prefix each text (given as bytes) with a space and tokenize it with A and B, encoding distinct words once.

        A text gets no tokens if it is empty, or if either tokenizer's ids do not round-trip to the prefixed text.
        """
        data, offsets = flatten_binary_array(texts)
        data = np.insert(data, offsets[:-1], SPACE)
        offsets = offsets + np.arange(len(offsets))
        word_offsets = (
            np.union1d(offsets, _find_word_starts(data, offsets))
            if self.stops_at_words
            else offsets
        )
        words = build_binary_array(data, word_offsets).dictionary_encode()
        encodings = self._encode_each(
            [word.decode(errors="replace") for word in words.dictionary.to_pylist()]
        )
        is_lossless = np.ones(len(words.dictionary), bool)
        for encoding, token_bytes in zip(encodings, self.token_bytes):
            decoded, byte_offsets = flatten_binary_array(token_bytes.take(encoding.ids))
            is_lossless &= np.asarray(
                pc.equal(
                    build_binary_array(decoded, byte_offsets[encoding.offsets]),
                    words.dictionary,
                )
            )
        word_ids = words.indices.to_numpy()
        text_starts = np.searchsorted(word_offsets, offsets)
        is_valid = np.logical_and.reduceat(is_lossless[word_ids], text_starts[:-1])
        word_counts = np.diff(text_starts)
        a, b = (
            encoding.take(word_ids[np.repeat(is_valid, word_counts)])
            for encoding in encodings
        )
        text_bounds = lengths_to_offsets(word_counts * is_valid)
        return Tokens(a.ids, a.offsets[text_bounds]), Tokens(
            b.ids, b.offsets[text_bounds]
        )

    def _encode_each(self, words: list[str]) -> tuple[Tokens, Tokens]:
        """Encode space-prefixed words with both tokenizers. The space is stripped for B, which adds its own."""
        a_ids, a_counts, b_ids, b_counts = [], [], [], []
        for batch in batched(words, WORDS_PER_BATCH):
            a_encoding = self._a.encode(
                list(batch), is_pretokenized=True, add_special_tokens=False
            )
            a_ids.append(np.array(a_encoding.ids, np.int32))
            a_counts.append(np.bincount(a_encoding.word_ids, minlength=len(batch)))
            b_encodings = self._b.encode([word[1:] for word in batch], num_threads=1)
            b_ids.append(np.fromiter(chain.from_iterable(b_encodings), np.int32))
            b_counts.append(np.fromiter(map(len, b_encodings), np.int64))
        return (
            Tokens(np.concatenate(a_ids), lengths_to_offsets(np.concatenate(a_counts))),
            Tokens(np.concatenate(b_ids), lengths_to_offsets(np.concatenate(b_counts))),
        )


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of spaces guaranteed to follow a visible character, excluding any that ends its text.

    Non-ASCII whitespace and SentencePiece's space marker all have a UTF-8 lead byte of C2 or E1 to E3.
    """
    is_space = data == SPACE
    is_space[offsets[1:] - 1] = False
    space_positions = np.flatnonzero(is_space)
    prev1, prev2, prev3 = (
        data[np.maximum(space_positions - lag, 0)] for lag in (1, 2, 3)
    )
    return space_positions[
        (prev1 > SPACE) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    ]
