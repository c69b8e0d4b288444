"""Byte-level BPE tests: comparison with tiktoken and encode/decode round trips."""

import hashlib
import os
import pickle
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bpe, queries
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    generate_prose,
)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_rank_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)
    )


def make_tiktoken_encoder(vocabulary: bpe.Vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def assert_matches_tiktoken(vocabulary: bpe.Vocabulary, texts: list[str]) -> None:
    data = pa.array([text.encode() for text in texts], pa.binary())
    ids = vocabulary.encode(data)
    assert ids.to_pylist() == list(map(make_tiktoken_encoder(vocabulary), texts))
    assert vocabulary.decode(ids) == data


def test_edge_case_texts_match_tiktoken(vocabulary):
    spaces = "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u180e\u2000\u200b\u2028\u2029\u202f\u205f\u3000\ufeff"
    texts = [
        "",
        " ",
        "it's I'LL we've",
        "<|endoftext|>",
        "a  b   \n\n c ",
        "½ ٣3 Ⅷ",
        "😀👩‍👩‍👧",
        "\0",
        generate_prose("bpe", 3000),
    ]
    assert_matches_tiktoken(
        vocabulary,
        texts
        + [f"a{space * repeats}b.{space}" for space in spaces for repeats in (1, 3)],
    )


def test_all_unicode_characters_match_tiktoken(vocabulary):
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    texts = [
        "'s".join(characters[start : start + 64]) + "'s"
        for start in range(0, len(characters), 64)
    ]
    encode = make_tiktoken_encoder(vocabulary)
    ids = vocabulary.encode(pa.array([text.encode() for text in texts]))
    assert [
        hex(ord(text[0]))
        for text, actual in zip(texts, ids.to_pylist())
        if actual != encode(text)
    ] == []


def test_vocabulary_pickle_round_trip(vocabulary):
    assert_matches_tiktoken(
        pickle.loads(pickle.dumps(bpe._PickleByValue(vocabulary))), ["it's \u0558's"]
    )


def test_very_long_pieces_match_tiktoken(vocabulary):
    letters = "".join(random.Random(0).choices("etaoinshré", k=20_000))
    assert_matches_tiktoken(
        vocabulary,
        ["a" * 30_001, " " * 5000 + "x", "=" * 513, "ab" * 4000, letters, "語" * 700],
    )


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", min_size=1, max_size=30), min_size=1),
)
def test_arbitrary_merge_ranks_match_tiktoken(tokens, words):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([byte]) for byte in range(256)] + [t.encode() for t in tokens]
        )
    }
    assert_matches_tiktoken(
        bpe.Vocabulary(ranks),
        [*words, "".join(words) * (600 // len("".join(words)) + 1)],
    )


def test_invalid_utf8_round_trips_and_unknown_ids_decode_to_null(vocabulary):
    invalid_utf8 = pa.array([b"a\xff\xc3 b\xed\xa0\x80"])
    assert vocabulary.decode(vocabulary.encode(invalid_utf8)) == invalid_utf8
    ids = pa.array(
        [None, [], [-1], [10**6], [None], [vocabulary.ranks[b"a"]]],
        pa.list_(pa.int32()),
    )
    assert vocabulary.decode(ids).to_pylist() == [None, b"", None, None, None, b"a"]


def test_encode_and_decode_add_columns_to_every_row(spark, vocabulary):
    rows = [(1, "Hello world"), (1, "Hello world"), (None, "é"), (2, None)]
    tokenizer = bpe.Tokenizer(spark, vocabulary)
    docs = documents(spark, rows).selectExpr("*", "0 AS token_ids")
    result = bpe.decode_texts(bpe.encode_texts(docs, tokenizer), tokenizer)
    actual = result.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.token_ids, row.decoded) == (
            make_tiktoken_encoder(vocabulary)(row.text or ""),
            (row.text or "").encode(),
        )
    assert_colliding_columns_preserved(result)


@pytest.mark.parametrize("data", ["generated", "awkward", "empty"])
def test_round_trip_query_matches_tiktoken(spark, corpus_folders, vocabulary, data):
    encode = make_tiktoken_encoder(vocabulary)
    expected = []
    for doc in queries.read_table(spark, corpus_folders[data], "documents").collect():
        ids = encode(doc.text or "")
        digests = (
            hashlib.sha256(value).hexdigest()
            for value in (struct.pack(f"<{len(ids)}I", *ids), (doc.text or "").encode())
        )
        expected.append((doc.doc_id, len(ids), *digests))
    assert sorted(
        map(tuple, queries.token_round_trip(spark, corpus_folders[data]).collect())
    ) == sorted(expected)
