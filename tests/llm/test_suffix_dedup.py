"""Compare suffix-array deduplication with a brute-force reference that tracks every window."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, repeat_screen
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.difference_cover import SuffixSorter
from tallyhouse.llm.suffix_dedup import remove_repeats
from tallyhouse.llm.suffix_orders import CoverOrder, Level, sort_keys
from tallyhouse.sources.scratch import Scratch
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    make_df,
    generate_prose,
)


def brute_force(texts: list[bytes], window_size: int) -> list[tuple[list, bytes]]:
    seen, results = set(), []
    for text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if text[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(text[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def smaller_counts(keys: list[bytes]) -> list[int]:
    first_index = {}
    for index, key in enumerate(sorted(keys)):
        first_index.setdefault(key, index)
    return [first_index[key] for key in keys]


@given(
    st.integers(1, 30),
    st.lists(st.binary(min_size=30, max_size=30), min_size=1, max_size=60),
)
def test_sort_keys_orders_rows_of_bytes(width, rows):
    keys = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, 30)[:, :width] & 0x80
    order, ranks = sort_keys(keys)
    assert (
        ranks.tolist()
        == smaller_counts([row.tobytes() for row in keys[order]])
        == sorted(ranks)
    )


@settings(deadline=None)
@given(
    st.integers(5, 16),
    st.lists(st.sampled_from([0, 0, 0, 0, 255]), min_size=20, max_size=120),
)
def test_cover_order_sorts_prefixes_exactly_from_sampled_ranks(depth, symbols):
    text = np.array(symbols, np.uint8)
    valid_mask = np.arange(len(text)) <= len(text) - depth
    level = Level(
        lambda block: text.reshape(-1, 1), lambda block: valid_mask, 1, depth, len(text)
    )
    sample = level.sample()
    triples = sample.symbols({})
    ranks = smaller_counts(
        [
            triples[start : start + sample.depth].tobytes()
            for start in range(len(triples))
        ]
    )
    order = CoverOrder(level, 1)
    positions = np.flatnonzero(valid_mask)
    records = order.records({"ranks": np.array(ranks, np.uint8)}, positions)
    prefixes = [text[start : start + depth].tobytes() for start in positions]
    assert order.ranks(records).tolist() == smaller_counts(prefixes)
    bounds = sorted(set(prefixes))[::3]
    splitters = records[[prefixes.index(bound) for bound in bounds]]
    expected = [
        2 * sum(bound < prefix for bound in bounds) + (prefix in bounds)
        for prefix in prefixes
    ]
    assert order.slots(records, splitters).tolist() == expected


def test_anchors_cover_all_windows_and_match_for_equal_windows():
    passage = generate_prose("passage", 9000).encode()
    texts = [passage, b"x" * 100, b"ab" * 200 + passage + b"!", passage[77:]]
    offsets = lengths_to_offsets([len(text) for text in texts])
    runs = repeat_screen.compute_anchor_runs(
        np.frombuffer(b"".join(texts), np.uint8),
        offsets,
        np.arange(4, dtype=np.uint64),
        100,
        35,
    )
    anchors, covered = {}, []
    for anchor, text_id, start, window_count, _ in runs.tolist():
        for offset in range(start, start + window_count):
            assert (
                anchors.setdefault(texts[text_id][offset : offset + 100], anchor)
                == anchor
            )
            covered.append((text_id, offset))
    assert covered == [
        (text_id, offset)
        for text_id, text in enumerate(texts)
        for offset in range(len(text) - 99)
    ]


@pytest.mark.parametrize(
    ("depth", "per_range", "fan_out", "hops"),
    [(330, 1500, 1024, 1), (100, 500, 5, 2), (44, 500, 3, 3)],
)
def test_suffix_sorter_finds_all_repeats_across_recursion_levels(
    spark, depth, per_range, fan_out, hops
):
    rng = random.Random(1)
    base = bytes(rng.choices(b"\0ab\xff", k=900))
    segments = [
        base[rng.randrange(300) :][: rng.randint(depth, 600)] + bytes([i])
        for i in range(16)
    ]
    segments += [b"\0" * 2500, b"abc" * 300, base]
    groups = [segments[start : start + 4] for start in range(0, len(segments), 4)]
    rows = [
        (7 * i, b"".join(group), np.array([len(s) for s in group], "<u4").tobytes())
        for i, group in enumerate(groups)
    ]
    seen, expected = set(), set()
    for i, group in enumerate(groups):
        for segment_offset, segment in zip(
            lengths_to_offsets([len(s) for s in group]).tolist(), group
        ):
            for start in range(len(segment) - depth + 1):
                if segment[start : start + depth] in seen:
                    expected.add((7 * i, segment_offset + start))
                seen.add(segment[start : start + depth])
    with Scratch(spark) as scratch:
        blocks_df = scratch.materialize(
            make_df(spark, "block long, text binary, lengths binary", rows)
        )
        sorter = SuffixSorter(scratch, per_range, fan_out)
        total_bytes = sum(map(len, segments))
        assert len(sorter.relays(total_bytes).spans) == hops
        actual = sorter.repeats(blocks_df, total_bytes, depth).collect()
    assert {
        (row.block, offset)
        for row in actual
        for offset in np.frombuffer(row.records, "<u4").tolist()
    } == expected


def test_edge_cases_and_frequent_passages_match_brute_force(spark):
    passage = generate_prose("hot", 60)
    window = "".join(random.Random(0).choices("abcdefghij", k=100))
    texts = [
        f"{generate_prose(i, 20)} {passage} {generate_prose(-i, 9)}"
        for i in range(1, 60)
    ]
    texts += [
        None,
        "",
        "short",
        "short",
        f"1{window}2",
        f"3{window}4",
        f"5{window[:99]}6",
        window[:50],
        window[50:],
    ]
    texts += [
        "a" * 150_000,
        "a" * 100,
        "é" * 51,
        "ab" * 400,
        texts[0],
        generate_prose("long", 20_000) * 2,
        f"è{passage}",
        f"é{passage}",
    ]
    rows = [(10 * i - 20, text) for i, text in enumerate(texts)]
    result_df = remove_repeats(
        documents(spark, [*rows, rows[0], rows[1], (None, passage)]),
        suffixes_per_task=3000,
    )
    expected = brute_force([(text or "").encode() for text in (*texts, passage)], 100)
    expected_by_id = dict(zip([*(doc_id for doc_id, _ in rows), None], expected))
    actual = result_df.select("doc_id", "spans", "kept_bytes").collect()
    assert len(actual) == len(rows) + 3
    for row in actual:
        assert ([tuple(span) for span in row.spans], row.kept_bytes) == expected_by_id[
            row.doc_id
        ], row.doc_id
    assert_colliding_columns_preserved(result_df)


def test_prefilter_and_sort_match_brute_force_with_multi_hop_shuffle(spark):
    rng = random.Random(5)
    words = generate_prose("shared", 400).split()
    passages = [
        " ".join(words[rng.randrange(350) :][: rng.randint(5, 50)]) for _ in range(50)
    ]
    texts = [
        f"{generate_prose(i, 25)} {passage} {'=' * (40 + i)}"
        for i, passage in enumerate(passages)
    ]
    docs_df = documents(spark, list(enumerate(texts))).repartition(8, "doc_id")
    actual = (
        remove_repeats(docs_df, min_bytes=44, suffixes_per_task=500, fan_out=4)
        .orderBy("doc_id")
        .collect()
    )
    expected = brute_force([text.encode() for text in texts], 44)
    assert [
        ([tuple(span) for span in row.spans], row.kept_bytes) for row in actual
    ] == expected


@pytest.mark.parametrize("data", ["generated", "empty"])
def test_repeated_passages_query_matches_brute_force(spark, corpus_folders, data):
    docs = sorted(
        queries.read_table(spark, corpus_folders[data], "documents")
        .select("doc_id", "text")
        .collect()
    )
    texts = [(doc.text or "").encode() for doc in docs]
    expected = [
        (
            doc.doc_id,
            len(text),
            len(text) - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc, text, (spans, deduped_text) in zip(
            docs, texts, brute_force(texts, 100)
        )
    ]
    assert (
        sorted(
            map(tuple, queries.repeated_passages(spark, corpus_folders[data]).collect())
        )
        == expected
    )
