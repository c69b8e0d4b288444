"""Approximate nearest neighbour search by cosine similarity: cross-polytope LSH candidates with exact reranking.

Every vector is indexed in each hash table, and the number of buckets grows with the row count. The number of buckets
probed per query is tuned by running a brute-force search on a bounded sample of the queries and choosing the smallest
count that meets the target recall. Each bucket is scored in tiles, and each tile emits only its top matches per query.
"""

import logging
from collections.abc import Iterator, Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate, union_by_name, with_sql_columns
from tallyhouse.llm.arrays import run_start_mask
from tallyhouse.llm.cross_polytope import CrossPolytope
from tallyhouse.llm.frames import column, lean_jobs
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.sources.scratch import Scratch, materialize

logger = logging.getLogger(__name__)

VALID_VECTOR_FILTER = """id IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
MATCH_SCHEMA = "query_id long, vec_id long, score double"

# Allows for floating-point differences between a cosine computed by matrix product and one computed pairwise.
ROUNDING_TOLERANCE = 1e-10
VALUES_PER_BATCH = 1 << 21

# Hash tables are searched across several jobs to limit how many copies of the vectors are in shuffle files at once.
TABLES_PER_JOB = 2

# Multiplier applied to the probe count when a query finds too few neighbours.
PROBE_GROWTH = 8

Hashers = Mapping[int, CrossPolytope]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.97,
    sample_queries: int = 256,
    tables: int = 8,
    bucket_rows: int = 256,
    tile_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (cosine similarity). Scores are
    exact in double precision, and ties are broken by the smaller id. A query never matches the vector with its own
    id, and returns fewer than ``k`` rows only if there are no more vectors of the same dimension. The probe count is
    tuned to meet ``recall`` on at most ``sample_queries`` queries; nothing else is sampled, and no bucket is capped.

    A row is dropped if its id or vector is null, or the vector is empty, all zeros or contains a null or non-finite
    value. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored. If
    either input is empty, the result is empty.
    """
    spark = vectors.sparkSession
    with Scratch(spark) as scratch, lean_jobs(spark):
        # Among identical vectors only the k smallest ids can be returned. Keep one extra in case of a self-match.
        pruned_df = top_per_group(
            _select_valid_vectors(vectors, id_column, vector_column),
            ["vector"],
            "id",
            k + 1,
        )
        corpus_df = scratch.materialize(pruned_df.drop("position"))
        row_counts = dict(corpus_df.groupBy("width").count().collect())
        hashers = {
            dim: CrossPolytope.for_rows(dim, n, bucket_rows, tables, seed)
            for dim, n in row_counts.items()
        }
        index_df = scratch.materialize(_with_bucket_keys(corpus_df, hashers))
        pending_df = scratch.materialize(
            _select_valid_vectors(queries, id_column, vector_column).filter(
                F.col("width").isin(list(row_counts))
            )
        )
        probe_count, match_dfs = (
            _tune_probe_count(index_df, pending_df, hashers, k, recall, sample_queries),
            [],
        )
        while True:
            probe_df = scratch.materialize(
                _with_bucket_keys(pending_df, hashers, probe_count)
            )
            match_dfs += _search(scratch, index_df, probe_df, k, tables, tile_size)
            ranked_df = scratch.materialize(_rank_top_k(union_by_name(match_dfs), k))
            unexhausted_dims = [
                dim
                for dim, hasher in hashers.items()
                if probe_count < hasher.bucket_count
            ]
            completed_df = ranked_df.filter(f"rank = {int(k)}").selectExpr(
                "query_id AS id"
            )
            pending_df = (
                probe_df.drop("keys")
                .filter(F.col("width").isin(unexhausted_dims))
                .join(completed_df, "id", "left_anti")
            )
            if pending_df.isEmpty():
                return materialize(ranked_df)
            probe_count *= PROBE_GROWTH


def compute_recall_per_query(
    matches: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_size: int = 1024,
) -> DataFrame:
    """Count the true top-``k`` neighbours (``wanted``) and those present in ``matches`` (``reached``) per ``query_id``.

    The probe count is tuned on a sample, so use this to check recall on the remaining queries. Every query is
    compared with every vector, in tiles, so the cost is that of a cross join. Filtering and tie-breaking follow
    ``find_nearest_neighbours``. Queries with no candidates are omitted, and duplicates in ``matches`` count once.
    """
    spark = vectors.sparkSession
    with Scratch(spark) as scratch, lean_jobs(spark):
        index_df, probe_df = (
            scratch.materialize(
                with_sql_columns(
                    _select_valid_vectors(df, id_column, vector_column),
                    keys="array(0L)",
                )
            )
            for df in (vectors, queries)
        )
        (ground_truth_df,) = _search(
            scratch, index_df, probe_df, k, tables=1, tile_size=tile_size
        )
        retrieved_df = matches.selectExpr(
            "query_id", "vec_id", "true AS is_found"
        ).distinct()
        joined_df = ground_truth_df.join(retrieved_df, ["query_id", "vec_id"], "left")
        return materialize(
            aggregate(
                joined_df, ["query_id"], wanted="count(*)", reached="count(is_found)"
            )
        )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    return with_sql_columns(
        aggregate(vectors_df.filter(VALID_VECTOR_FILTER), ["id"], vector="min(vector)"),
        width="size(vector)",
    )


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    deduplicated_df = aggregate(matches_df, ["query_id", "vec_id"], score="max(score)")
    top_k_df = top_per_group(deduplicated_df, ["query_id"], "score DESC, vec_id", k)
    return top_k_df.selectExpr("query_id", "position AS rank", "vec_id", "score")


class _Vectors:
    """A batch of double-precision vectors of the same dimension.

    Each vector is scaled by a power of two, which is exact and keeps its squared values within floating-point range.
    """

    def __init__(self, rows: pa.RecordBatch):
        values = (
            rows["vector"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .astype(np.float64)
            .reshape(len(rows), -1)
        )
        self.ids = rows["id"].to_numpy()
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))
        self.units = self.values / self.norms[:, None]

    def nearest(self, candidates: "_Vectors", k: int) -> pa.RecordBatch:
        """Return the top ``k`` candidates for each query in this batch as ``MATCH_SCHEMA`` rows.

        Each score depends only on its two vectors, so identical vectors tie.
        """
        cosines = self.units @ candidates.units.T
        cosines[self.ids[:, None] == candidates.ids] = -np.inf
        effective_k = min(k, len(candidates.ids))
        thresholds = (
            np.maximum(np.partition(cosines, -effective_k, axis=1)[:, -effective_k], -1)
            - ROUNDING_TOLERANCE
        )
        query_idx, candidate_idx = np.nonzero(cosines >= thresholds[:, None])
        scores = np.empty(len(query_idx))
        chunk_size = max(1, VALUES_PER_BATCH // self.values.shape[1])
        for start in range(0, len(query_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            scores[chunk] = (
                self.values[query_idx[chunk]] * candidates.values[candidate_idx[chunk]]
            ).sum(axis=1)
        scores /= self.norms[query_idx] * candidates.norms[candidate_idx]
        order = np.lexsort((candidates.ids[candidate_idx], -scores, query_idx))
        positions = np.arange(len(query_idx))
        top_k = order[
            positions - np.maximum.accumulate(positions * run_start_mask(query_idx)) < k
        ]
        matches = {
            "query_id": self.ids[query_idx[top_k]],
            "vec_id": candidates.ids[candidate_idx[top_k]],
            "score": scores[top_k],
        }
        return pa.record_batch(matches)


def _group_by_dimension(rows: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    dims = rows["width"].to_numpy()
    return (
        (dim, rows.filter(pa.array(dims == dim))) for dim in np.unique(dims).tolist()
    )


def _with_bucket_keys(
    rows: DataFrame, hashers: Hashers, probe_count: int = 0
) -> DataFrame:
    """Add a ``keys`` column with each vector's bucket keys, or with the keys to probe if ``probe_count`` is nonzero."""
    chunk_size = max(1, VALUES_PER_BATCH // max(probe_count, 1))

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )
        for dim, group in (
            dim_group for chunk in chunks for dim_group in _group_by_dimension(chunk)
        ):
            hasher = hashers[dim]
            unit_vectors = _Vectors(group).units
            keys = (
                hasher.probes(unit_vectors, probe_count)
                if probe_count
                else hasher.buckets(unit_vectors)
            )
            offsets = np.arange(len(group) + 1) * keys.shape[1]
            yield group.append_column(
                "keys", pa.ListArray.from_arrays(offsets, keys.ravel())
            )

    return rows.mapInArrow(add_keys, f"{rows.schema.toDDL()}, keys array<long>")


def _tune_probe_count(
    index_df: DataFrame,
    queries_df: DataFrame,
    hashers: Hashers,
    k: int,
    recall: float,
    sample_size: int,
) -> int:
    """Return the smallest probe count that meets the target ``recall`` on a sample of the queries."""
    sample_table = (
        queries_df.orderBy(F.xxhash64("id"), "id")
        .limit(sample_size)
        .toArrow()
        .combine_chunks()
    )
    samples_by_dim = {
        dim: _Vectors(group)
        for batch in sample_table.to_batches()
        for dim, group in _group_by_dimension(batch)
    }

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        dim_groups = (
            dim_group for batch in batches for dim_group in _group_by_dimension(batch)
        )
        return (
            samples_by_dim[dim].nearest(_Vectors(group), k)
            for dim, group in dim_groups
            if dim in samples_by_dim
        )

    ground_truth_df = _rank_top_k(
        index_df.drop("keys").mapInArrow(brute_force_search, MATCH_SCHEMA), k
    )
    missed = (
        index_df.join(F.broadcast(ground_truth_df), F.col("id") == F.col("vec_id"))
        .select("width", "query_id", "keys")
        .collect()
    )
    total, required_probes, probe_limit = len(missed), [], 1
    while len(required_probes) < recall * total:
        probe_limit *= PROBE_GROWTH
        probe_sequences = {
            query_id: keys
            for dim, queries in samples_by_dim.items()
            for query_id, keys in zip(
                queries.ids.tolist(), hashers[dim].probes(queries.units, probe_limit)
            )
        }
        hits = [
            np.flatnonzero(np.isin(probe_sequences[row.query_id], row["keys"]))
            for row in missed
        ]
        required_probes += [
            int(positions[0]) + 1 for positions in hits if len(positions)
        ]
        missed = [row for row, positions in zip(missed, hits) if not len(positions)]
    probe_count = max(sorted(required_probes)[: ceil(recall * total)], default=1)
    logger.info(
        "%d probes reach %d of %d sampled neighbours",
        probe_count,
        sum(required <= probe_count for required in required_probes),
        total,
    )
    return probe_count


def _search(
    scratch: Scratch,
    index_df: DataFrame,
    probe_df: DataFrame,
    k: int,
    tables: int,
    tile_size: int,
) -> list[DataFrame]:
    """Search the probed buckets and return one DataFrame of top-``k`` matches per job.

    To handle skew, the vectors and queries of an oversized bucket are each hash-partitioned into tiles, and every
    query tile is compared with every vector tile.
    """
    combined_df = union_by_name(
        [
            with_sql_columns(index_df, is_query="false"),
            with_sql_columns(probe_df, is_query="true"),
        ]
    )
    exploded_df = combined_df.selectExpr(
        "width", "explode(keys) AS key", "is_query", "id", "vector"
    )
    tile_counts_df = aggregate(
        exploded_df,
        ["width", "key"],
        row_tiles=f"int(ceil(count_if(NOT is_query) / {int(tile_size)}))",
        query_tiles=f"int(ceil(count_if(is_query) / {int(tile_size)}))",
    )
    tile_counts_df = scratch.materialize(
        tile_counts_df.filter("bigint(row_tiles) * query_tiles > 1")
    )

    def build_tile_expr(count_column: str, partition_condition: str) -> str:
        all_tiles = f"sequence(0, coalesce({count_column}, 1) - 1)"
        hashed_tile = f"array(int(pmod(xxhash64(id), coalesce({count_column}, 1))))"
        return f"explode(IF({partition_condition}, {hashed_tile}, {all_tiles}))"

    def search_tile(tile: pa.Table) -> pa.Table:
        (batch,) = tile.combine_chunks().to_batches()
        is_query = np.asarray(batch["is_query"])
        if is_query.all() or not is_query.any():
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        queries, candidates = (
            _Vectors(batch.filter(pa.array(mask))) for mask in (is_query, ~is_query)
        )
        return pa.Table.from_batches([queries.nearest(candidates, k)])

    match_dfs = []
    for job in range(ceil(tables / TABLES_PER_JOB)):
        tiled_df = lookup(
            exploded_df.filter(f"key % {tables} DIV {TABLES_PER_JOB} = {job}"),
            tile_counts_df,
            ["width", "key"],
            "left",
        )
        tiled_df = with_sql_columns(
            tiled_df, row_tile=build_tile_expr("row_tiles", "NOT is_query")
        )
        tiled_df = with_sql_columns(
            tiled_df, query_tile=build_tile_expr("query_tiles", "is_query")
        ).drop("row_tiles", "query_tiles")
        matches_df = tiled_df.groupBy(
            "width", "key", "row_tile", "query_tile"
        ).applyInArrow(search_tile, MATCH_SCHEMA)
        match_dfs.append(scratch.materialize(_rank_top_k(matches_df, k).drop("rank")))
    return match_dfs
