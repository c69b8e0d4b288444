"""Test approximate nearest neighbour search against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.cross_polytope import CrossPolytope, hadamard_transform
from tallyhouse.llm.neighbours import find_nearest_neighbours, compute_recall_per_query
from tests.llm.corpora import make_df, with_colliding_columns

SCHEMA = "vec_id long, embedding array<double>"


def units(count: int, dim: int, seed: int) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def exact_cosine_similarities(
    rows: list[tuple], query_ids: set[int]
) -> dict[int, dict[int, float]]:
    """Return the cosine similarity between each valid query vector and every candidate."""
    unit_vectors = {}
    for vec_id, vector in rows:
        if (
            vec_id is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            scaled = np.array(vector) / np.abs(vector).max()
            unit_vectors[vec_id] = scaled / np.linalg.norm(scaled)
    return {
        query: {
            candidate: float((unit * unit_vectors[query]).sum())
            for candidate, unit in unit_vectors.items()
            if candidate != query and len(unit) == len(unit_vectors[query])
        }
        for query in query_ids & unit_vectors.keys()
    }


def validate_and_compute_recall(
    result, ground_truth: dict[int, dict[int, float]], k: int = 5
) -> float:
    """Validate neighbour counts, scores and ordering, then return recall@k."""
    rows_by_query = defaultdict(list)
    for row in sorted(result.collect()):
        rows_by_query[row.query_id].append(row)
    assert rows_by_query.keys() == {
        query for query, scores in ground_truth.items() if scores
    }
    hits = total = 0
    for query, rows in rows_by_query.items():
        top_k = sorted(
            ground_truth[query],
            key=lambda candidate: (-ground_truth[query][candidate], candidate),
        )[:k]
        assert [row.rank for row in rows] == list(range(1, len(top_k) + 1))
        assert [row.score for row in rows] == pytest.approx(
            [ground_truth[query][row.vec_id] for row in rows], abs=1e-14
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits = hits + len({row.vec_id for row in rows} & set(top_k))
        total = total + len(top_k)
    return hits / total if total else 1.0


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(5):
        assert hadamard_transform(np.eye(len(matrix))) == pytest.approx(
            matrix / np.sqrt(len(matrix))
        )
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])


def test_similar_vectors_have_much_higher_collision_rate():
    hasher = CrossPolytope.for_rows(50, 128, 1, tables=4, seed=1)
    vectors = units(2000, 50, 1)
    noisy_buckets = hasher.buckets(0.95 * vectors + 0.31 * units(2000, 50, 2))
    assert (noisy_buckets == hasher.buckets(vectors)).mean() > 0.4 and (
        noisy_buckets == hasher.buckets(vectors[::-1])
    ).mean() < 0.02
    assert len(np.unique(noisy_buckets)) == hasher.bucket_count == 4 * 128


def test_probes_start_at_query_bucket_and_visit_each_bucket_once():
    hasher = CrossPolytope.for_rows(4, 256, 1, tables=3, seed=2)
    vectors = units(20, 4, 3)
    all_probes = hasher.probes(vectors, 10**6)
    assert (
        hasher.axes == (4, 4, 2) and (np.sort(all_probes) == np.arange(3 * 256)).all()
    )
    assert (hasher.buckets(vectors) == all_probes[:, :1]).any(axis=1).all()
    assert all(
        (hasher.probes(vectors, count) == all_probes[:, :count]).all()
        for count in (1, 5, 20, 300)
    )


@pytest.mark.parametrize("data", ["generated", "awkward", "empty"])
def test_nearest_vectors_query_reaches_90_percent_recall(spark, corpus_folders, data):
    rows = (
        queries.read_table(spark, corpus_folders[data], "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    ground_truth = exact_cosine_similarities(
        rows, {vec_id for vec_id, _ in rows if vec_id % 50 == 0}
    )
    assert (
        validate_and_compute_recall(
            queries.nearest_vectors(spark, corpus_folders[data]), ground_truth
        )
        >= 0.9
    )


def test_recall_holds_for_unsampled_queries_with_few_probes(spark, caplog):
    clustered = units(100, 24, 4).repeat(40, axis=0) + 0.4 * units(4000, 24, 5)
    rows = list(enumerate(clustered.tolist()))
    df = make_df(spark, SCHEMA, rows)
    with caplog.at_level("INFO", "tallyhouse.llm.neighbours"):
        result = find_nearest_neighbours(
            df, df.filter("vec_id % 13 = 0"), sample_queries=60, bucket_rows=8
        )
    assert (
        validate_and_compute_recall(
            result, exact_cosine_similarities(rows, set(range(0, 4000, 13)))
        )
        >= 0.9
    )
    assert (
        caplog.records[-1].args[0]
        < CrossPolytope.for_rows(24, 4000, 8, 8, 0).bucket_count / 100
    )


def test_handles_edge_case_rows_ties_and_bucket_skew(spark):
    hot_vector = units(1, 6, 6)[0]
    vectors = (
        [hot_vector.tolist()] * 60
        + (hot_vector + 1e-3 * units(60, 6, 7)).tolist()
        + units(30, 6, 8).tolist()
    )
    vectors += [
        None,
        [],
        [0.0] * 6,
        [None] * 6,
        [float("nan")] * 6,
        [float("inf")] + [1.0] * 5,
        [3.0],
    ]
    vectors += [[1e300, 1e299], [1e-300, 3e-300], [-1.0, 0.0]]
    rows = [*enumerate(vectors), (130, vectors[130]), (None, vectors[0])]
    df = with_colliding_columns(make_df(spark, SCHEMA, rows))
    result = find_nearest_neighbours(df, df, recall=1.0, tables=2, tile_size=16)
    assert (
        validate_and_compute_recall(
            result, exact_cosine_similarities(rows, set(range(len(vectors))))
        )
        == 1.0
    )
    assert [
        row.vec_id for row in result.filter("query_id = 2").orderBy("rank").collect()
    ] == [0, 1, 3, 4, 5]


def test_query_with_too_few_candidates_probes_more_buckets(spark):
    rows = list(enumerate(units(9, 4, 9).tolist()))
    df = make_df(spark, SCHEMA, rows)
    validate_and_compute_recall(
        find_nearest_neighbours(df, df, recall=0.01, tables=2),
        exact_cosine_similarities(rows, set(range(9))),
    )


def test_recall_per_query_counts_true_neighbours(spark):
    rows = list(
        enumerate([*units(60, 6, 9).tolist(), None, [0.0] * 6, [1.0], [2.0], [1.0] * 2])
    )
    query_ids = {0, 7, 14, 21, 60, 61, 62, 64}
    ranked = {
        query: sorted(scores, key=scores.get, reverse=True)
        for query, scores in exact_cosine_similarities(rows, query_ids).items()
    }
    retrieved = {0: ranked[0][:5] * 2, 7: ranked[7][3:8], 14: ranked[14][-5:], 62: [63]}
    pairs = [
        (query, neighbour)
        for query, neighbours in retrieved.items()
        for neighbour in neighbours
    ]
    vectors = spark.createDataFrame(rows, SCHEMA)
    pairs_df = spark.createDataFrame(pairs, "query_id long, vec_id long")
    recall_df = compute_recall_per_query(
        pairs_df, vectors, vectors.filter(vectors.vec_id.isin(query_ids)), tile_size=3
    )
    assert sorted(map(tuple, recall_df.collect())) == [
        (0, 5, 5),
        (7, 5, 2),
        (14, 5, 0),
        (21, 5, 0),
        (62, 1, 1),
    ]
    assert compute_recall_per_query(pairs_df, vectors.limit(0), vectors).isEmpty()
