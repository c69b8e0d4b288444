"""Test SimHash and embedding near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import build_spanning_edges
from tallyhouse.llm.embedding_dedup import Quantised, group_similar_embeddings
from tallyhouse.llm.frames import WORD_PATTERN
from tallyhouse.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    group_by_simhash,
)
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    reference_connected_components,
    documents,
    make_df,
    generate_prose,
    with_colliding_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def reference_simhash_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    edges = (
        (a, b)
        for (a, hash_a), (b, hash_b) in combinations(fingerprints, 2)
        if (hash_a ^ hash_b).bit_count() <= 4
    )
    roots = reference_connected_components(
        (doc_id for doc_id, _ in fingerprints), edges
    )
    return sorted(
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in fingerprints
    )


def reference_embedding_groups(rows: list[tuple]) -> list[tuple]:
    valid_rows = [
        (vec_id, np.array(vector) / np.linalg.norm(vector), (label, len(vector)))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(valid_rows, 2)
        if a[2] == b[2] and a[1] @ b[1] >= 0.93
    ]
    roots = reference_connected_components((row[0] for row in rows), edges)
    endpoints = [node for edge in edges for node in edge]
    return sorted(
        (vec_id, endpoints.count(vec_id), root, vec_id == root)
        for vec_id, root in roots.items()
    )


@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30)), max_size=50))
def test_spanning_edges_preserve_connected_components(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    roots = reference_connected_components(
        (node for edge in edges for node in edge), edges
    )
    assert dict(zip(*build_spanning_edges(left, right))) == {
        node: root for node, root in roots.items() if node != root
    }


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_at_least_one_mask_excludes_all_flipped_bits_within_radius(radius):
    masks = np.array(build_covering_masks(radius), np.int64).view(np.uint64)
    flips = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), radius)],
        np.uint64,
    )
    assert len(masks) == 2 ** (radius + 1) - 1
    assert ((flips[:, None] & masks) == 0).any(axis=1).all()


def test_simhash_groups_large_near_duplicate_cluster_with_small_tiles(spark):
    words = generate_prose("crowd", 300).split()
    rng = random.Random(0)
    texts = [
        " ".join(word if rng.random() > 0.006 else "edit" for word in words)
        for _ in range(150)
    ]
    texts += [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É",
        "é",
        "a b c",
        generate_prose("long", 70_000),
        *(generate_prose(n, 30) for n in range(20)),
    ]
    rows = [(1000 - 7 * i, text) for i, text in enumerate(texts)]
    rows += [rows[0], (rows[-1][0], texts[-2])]
    result = group_by_simhash(
        documents(spark, [*rows, (None, "one")]), tile_size=4
    ).collect()
    assert sorted(
        tuple(row) for row in result if row.doc_id is not None
    ) == reference_simhash_groups(rows)
    assert [row.component_id for row in result if row.doc_id is None] == [None]


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    deduped = drop_near_duplicates(
        documents(
            spark, [(5, "a b"), (2, "A  B"), (9, "c"), (None, "c"), (7, None), (8, "")]
        )
    )
    assert sorted(str(row.doc_id) for row in deduped.collect()) == [
        "2",
        "7",
        "9",
        "None",
    ]
    assert_colliding_columns_preserved(deduped)


@pytest.mark.parametrize("data", ["generated", "empty"])
def test_simhash_query_matches_brute_force(spark, corpus_folders, data):
    rows = (
        queries.read_table(spark, corpus_folders[data], "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        map(
            tuple,
            queries.simhash_near_duplicates(spark, corpus_folders[data]).collect(),
        )
    ) == reference_simhash_groups(rows)


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_quantised_cosine_error_bound_is_valid_and_tight(width):
    rng = np.random.default_rng(width)
    vectors = Quantised.of(
        rng.standard_normal((200, width)) * 10.0 ** rng.integers(-300, 300, (200, 1))
    )
    estimates, error_bounds = vectors.estimates(vectors)
    errors = np.abs(estimates - vectors.units @ vectors.units.T)
    assert (
        vectors.codes.dtype == np.int8
        and (errors <= error_bounds).all()
        and (errors + error_bounds).max() < 0.04
    )


def test_embedding_groups_near_threshold_with_small_tiles(spark):
    rng = np.random.default_rng(0)
    cluster = (rng.standard_normal(16) + 0.33 * rng.standard_normal((120, 16))).tolist()
    angle = np.arccos(0.93)
    vectors = [(vector, "a") for vector in cluster + cluster[:3] * 4] + [
        (cluster[0], "b"),
        (cluster[0], None),
        (cluster[0], None),
    ]
    vectors += [
        ([np.cos(theta).item(), np.sin(theta).item()], "a")
        for theta in (0, angle - 1e-9, -angle - 1e-9)
    ]
    vectors += [
        (invalid, "a")
        for invalid in (
            None,
            [],
            [0.0, -0.0],
            [1.0, None],
            [float("inf"), 1.0],
            [float("nan"), 1.0],
        )
    ] * 2
    rows = [(500 - i, vector, label) for i, (vector, label) in enumerate(vectors)]
    df = make_df(
        spark,
        "vec_id long, embedding array<double>, label string",
        [*rows, (None, cluster[0], "a")],
    )
    result = group_similar_embeddings(
        with_colliding_columns(df), tile_size=16
    ).collect()
    assert sorted(
        tuple(row) for row in result if row.vec_id is not None
    ) == reference_embedding_groups(rows)
    assert [tuple(row) for row in result if row.vec_id is None] == [
        (None, 0, None, True)
    ]


def test_duplicate_ids_merge_their_groups(spark):
    rows = [
        (1, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (5, [0.0, 1.0]),
        (3, [0.0, 1.0]),
        (3, [0.0, 1.0]),
    ]
    result = group_similar_embeddings(
        make_df(spark, "vec_id long, embedding array<float>", rows), label_column=None
    )
    assert sorted(map(tuple, result.collect())) == [
        (1, 1, 1, True),
        *[(3, 2, 1, False)] * 2,
        (5, 1, 1, False),
        (5, 2, 1, False),
    ]


@pytest.mark.parametrize("data", ["generated", "awkward", "empty"])
def test_embedding_query_matches_brute_force(spark, corpus_folders, data):
    rows = (
        queries.read_table(spark, corpus_folders[data], "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert sorted(
        map(
            tuple,
            queries.embedding_near_duplicates(spark, corpus_folders[data]).collect(),
        )
    ) == reference_embedding_groups(rows)
