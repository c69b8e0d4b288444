"""Test cross-tokenizer alignment against a reference implementation that encodes whole texts. Texts are synthetic."""

import hashlib
import os
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
import tokenizers

from tallyhouse.llm import queries
from tallyhouse.llm.alignment import (
    BYTES_PER_PAIR,
    MEASURES,
    align_tokenizers,
    hash_groups,
    unpacked_groups,
)
from tallyhouse.llm.fragments import ChunkBatch, Fragment, split_into_chunks
from tallyhouse.llm.token_pair import TokenizerPair
from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING
from tallyhouse.sources.scratch import Scratch
from tests.llm.corpora import documents, generate_prose

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  ",
    "a",
    "a ",
    " a  b   ",
    "it's  we'll\n\n x\t y \r\n",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "has ▁ mark",
    "😀😀 語語語 \U0010ffff",
    "a  b  c\x85 d\x1c e　   f",
    "\0 \x7f �",
    "=" * 700,
    "1234567 3.14",
    "é" * 90,
]


def tokenizer_paths() -> list[str]:
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in queries.ALIGNED_FILES
    ]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.from_files(*tokenizer_paths())


@cache
def libraries():
    a_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_paths()[0])
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_paths()[1]
    )


def reference_alignment(text: str | None) -> tuple[list, list]:
    """Return a text's aligned token groups and its links (pairs of overlapping tokens)."""
    a_tokenizer, b_tokenizer = libraries()
    encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(b_tokenizer.id_to_piece, b_ids))
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [], []
    a_ids = encoding.ids
    a_ends, b_ends = (
        [0, *accumulate(map(len, tokens))] for tokens in (encoding.tokens, pieces)
    )
    boundaries = [
        (bisect_left(a_ends, pos), bisect_left(b_ends, pos))
        for pos in sorted(set(a_ends) & set(b_ends))
    ]
    groups = [
        (a_ids[start[0] : end[0]], b_ids[start[1] : end[1]])
        for start, end in zip(boundaries, boundaries[1:])
    ]
    links = [
        (a_id, b_id)
        for a_id, start, end in zip(a_ids, a_ends, a_ends[1:])
        for b_id in b_ids[bisect_right(b_ends, start) - 1 : bisect_left(b_ends, end)]
    ]
    return groups, links


def reference_rows(docs: list[tuple]) -> tuple[Counter, Counter]:
    """Return the expected rows and the document frequency of each linked token pair."""
    alignments = [reference_alignment(text) for _, text in docs]
    counts = Counter(link for _, links in alignments for link in set(links))
    max_counts = Counter()
    rows = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), (groups, links) in zip(docs, alignments):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        scores = sum(counts[link] == max_counts[link[0]] for link in links), sum(
            map(counts.get, links)
        )
        digest = hashlib.sha256(serialized.encode()).hexdigest() if groups else ""
        rows[doc_id, *token_counts, len(groups), len(links), *scores, digest] += 1
    return rows, counts


@pytest.mark.parametrize("data", ["generated", "awkward", "empty"])
def test_query_matches_reference(spark, corpus_folders, data):
    docs = (
        queries.read_table(spark, corpus_folders[data], "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert (
        Counter(
            map(tuple, queries.token_alignment(spark, corpus_folders[data]).collect())
        )
        == reference_rows(docs)[0]
    )


@pytest.mark.parametrize(
    ("chunk_bytes", "fan_in", "common_pairs"), [(1, 32, 10**5), (7, 4, 40), (64, 16, 0)]
)
def test_result_is_independent_of_chunking_and_broadcast_limit(
    spark, configure, pair, chunk_bytes, fan_in, common_pairs
):
    configure(BROADCAST_LIMIT_SETTING, common_pairs * BYTES_PER_PAIR)
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 100), generate_prose(2, 60)]),
        *[(None, generate_prose(3, 20)), (4, "a")] * 2,
    ]
    expected_rows, expected_counts = reference_rows(docs)
    with Scratch(spark) as scratch:
        alignment = align_tokenizers(
            scratch,
            documents(spark, docs),
            pair,
            chunk_bytes=chunk_bytes,
            fan_in=fan_in,
        )
        result = alignment.documents.select(
            "doc_id", *MEASURES, hash_groups(pair), unpacked_groups()
        ).collect()
        assert {
            (row.a_id, row.b_id): row.documents
            for row in alignment.link_counts.collect()
        } == expected_counts
    assert Counter(tuple(row)[:-1] for row in result) == expected_rows
    assert all(
        list(map(tuple, row[-1])) == reference_alignment(dict(docs)[row.doc_id])[0]
        for row in result
    )


def test_fragment_composition_is_associative(pair):
    lengths = [
        pc.binary_length(token_bytes).to_numpy() for token_bytes in pair.token_bytes
    ]
    rng = random.Random(4)
    tokens = pair.encode(pa.array([(generate_prose(5, 30) + "=" * 99).encode()]))

    def build_fragments(chunk_bytes: int) -> list[Fragment]:
        chunks = ChunkBatch(
            pa.record_batch(split_into_chunks(tokens, lengths, chunk_bytes)[1]), lengths
        )
        return [fragment for fragment, _ in chunks.fragments()]

    def compose_randomly(parts: list[Fragment]) -> Fragment:
        if len(parts) == 1:
            return Fragment().then(parts[0]).then(Fragment())
        split_index = rng.randrange(1, len(parts))
        return compose_randomly(parts[:split_index]).then(
            compose_randomly(parts[split_index:])
        )

    (expected,) = build_fragments(10**6)
    for parts in map(build_fragments, (1, 2, 3, 11)):
        assert compose_randomly(parts) == expected and compose_randomly(
            parts[3:-4]
        ) == reduce(Fragment.then, parts[3:-4])
    assert any(part.suffix for part in parts) and any(
        part.closed is None for part in parts
    )


def test_per_word_encoding_matches_whole_text_encoding(pair):
    rng = random.Random(6)
    spaces = [char for char in map(chr, range(0x3001)) if char.isspace()] + [
        "᠎",
        "​",
        "﻿",
    ]
    alphabet = [*" " * 30, *spaces, *"aé語😀1.'ßя", "'s", "the", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 14))) for _ in range(4000)
    ]
    a_ids, b_ids = (
        np.split(side.ids, side.offsets[1:-1])
        for side in pair.encode(pa.array([text.encode() for text in texts]))
    )
    assert [ids.tolist() for ids in a_ids] == [
        libraries()[0].encode(f" {text}").ids for text in texts
    ]
    assert [ids.tolist() for ids in b_ids] == libraries()[1].encode(texts)


def test_invalid_utf8_produces_no_tokens(pair):
    a_tokens, b_tokens = pair.encode(pa.array([b"fine", b"not \xff fine"]))
    assert (
        np.diff(a_tokens.offsets).tolist()
        == np.diff(b_tokens.offsets).tolist()
        == [1, 0]
    )
