"""Near-duplicate text detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): any two fingerprints
within the Hamming radius match under at least one mask, so bucketing never misses a pair.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate
from tallyhouse.llm.arrays import (
    flatten_list_array,
    ranges,
    slice_by_budget,
    build_spanning_edges,
)
from tallyhouse.llm.frames import (
    join_lookup,
    wrap_rows,
    column,
    lean_jobs,
    unwrap_rows,
    encode_utf8,
)
from tallyhouse.llm.tiles import build_tile_pairs, with_component_id
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import Scratch, materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 16
PAIRS_PER_BATCH = 1 << 19
FINGERPRINTS_PER_TASK = 20_000


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_size: int = 256,
) -> DataFrame:
    """Return each document's id, hex ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are linked. Identical fingerprints are deduplicated
    before the search, large buckets are compared in tiles, and each task emits only a spanning forest.

    A null or blank text has fingerprint zero and is linked like any other. Rows that share an id each produce an
    output row, and their components are merged. A row with a null id gets a null ``component_id``. Other
    columns are ignored, and empty input gives an empty result. Each text, however long, is hashed by a single task,
    using time and memory proportional to its word count.
    """
    hashed_docs = docs.select(
        column(id_column).cast("long").alias("id"),
        compute_fingerprint(text_column, shingle_words).alias("bits"),
    )
    with Scratch(docs.sparkSession) as scratch, lean_jobs(docs.sparkSession):
        fingerprints = scratch.materialize(hashed_docs)
        distinct_fingerprints = scratch.materialize(
            aggregate(fingerprints.filter("id IS NOT NULL"), ["bits"], node="min(id)")
        )
        buckets_sql = ", ".join(
            f"struct({mask}L AS mask, bits & {mask}L AS key)"
            for mask in build_covering_masks(max_distance)
        )
        # Repartition before the explode, which turns a small file of fingerprints into many rows.
        repartitioned = distinct_fingerprints.repartition(
            distinct_fingerprints.count() // FINGERPRINTS_PER_TASK + 1
        )
        bucket_members = repartitioned.selectExpr(
            f"explode(array({buckets_sql})) AS bucket", "struct(node, bits) AS member"
        )
        near_duplicate_edges = build_tile_pairs(
            scratch, bucket_members, tile_size
        ).mapInArrow(
            lambda batches: _find_near_duplicate_edges(batches, max_distance),
            "a long, b long",
        )
        edges = near_duplicate_edges.unionByName(
            _build_shared_id_edges(fingerprints, distinct_fingerprints)
        )
        components = scratch.materialize(
            with_component_id(scratch, distinct_fingerprints, edges).drop("node")
        )
        result = lookup(fingerprints, components, ["bits"], "left").select(
            F.col("id").alias(id_column),
            F.expr("lower(lpad(hex(bits), 16, '0'))").alias("fingerprint"),
            F.expr("IF(id IS NULL, NULL, component_id)").alias("component_id"),
        )
        return materialize(result)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each component, plus those with a null id, preserving all columns.

    If several rows share that smallest id, keep only the one that sorts first when cast to a string.
    """
    components = group_by_simhash(
        docs, shingle_words, max_distance, id_column, text_column
    )
    id_counts = aggregate(
        components.withColumnRenamed(id_column, "key"),
        ["key", "component_id"],
        times="count(*)",
    )
    duplicate_ids = materialize(
        id_counts.filter("key != component_id OR times > 1").selectExpr(
            "key", "key != component_id AS loses"
        )
    )
    flagged_docs = join_lookup(
        wrap_rows(docs), F.col("row")[id_column].cast("long"), duplicate_ids
    )
    deduplicated = flagged_docs.filter("loses IS NULL").select("row")
    if not duplicate_ids.filter("NOT loses").isEmpty():
        ties_by_id = flagged_docs.filter("NOT loses").groupBy(F.col("row")[id_column])
        deduplicated = deduplicated.union(
            ties_by_id.agg(F.expr("min_by(row, string(row)) AS only")).select("only")
        )
    return unwrap_rows(deduplicated, {})


def compute_fingerprint(text_column: str, shingle_words: int) -> Column:
    """Compute a text's 64-bit SimHash: each bit is set if it is set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased first. Every occurrence of a shingle is counted, and a text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.fromiter(fingerprints, np.uint64, len(texts)).view(np.int64))

    return simhash(encode_utf8(text_column))


def build_covering_masks(radius: int) -> list[int]:
    """Build ``2^(radius + 1) - 1`` signed 64-bit masks such that any ``radius`` bits are all unset in at least one.

    Each bit is assigned a non-zero vector of ``radius + 1`` bits, and mask ``v`` selects the bits whose vector has an
    odd dot product with ``v``. No set of ``radius`` vectors spans the space, so some ``v`` is orthogonal to them all.
    """
    if not 0 <= radius <= 10:
        raise ValueError(
            "the radius must be from 0 to 10; the number of tables doubles with each bit"
        )
    vectors = range(1, 2 ** (radius + 1))
    vector_by_bit = np.resize(
        np.random.default_rng(0).permutation(vectors), FINGERPRINT_BITS
    ).tolist()
    masks = (
        sum(
            ((vector & v).bit_count() & 1) << bit
            for bit, vector in enumerate(vector_by_bit)
        )
        for v in vectors
    )
    return [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS) for mask in masks
    ]


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, SHINGLES_PER_BATCH):
        batch_words = words[start : start + SHINGLES_PER_BATCH + width - 1]
        shingles = map(b" ".join, zip(*(batch_words[shift:] for shift in range(width))))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes(),
        "little",
    )


def _find_near_duplicate_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges for the fingerprints within ``max_distance`` in each tile pair, batching small tiles."""
    for batch in batches:
        (left, left_offsets), (right, right_offsets) = flatten_list_array(
            batch["left"]
        ), flatten_list_array(batch["right"])
        left_bits, right_bits = (
            side.field("bits").to_numpy().view(np.uint64) for side in (left, right)
        )
        left_nodes, right_nodes = (
            side.field("node").to_numpy() for side in (left, right)
        )
        candidate_counts = np.repeat(np.diff(right_offsets), np.diff(left_offsets))
        candidate_starts = np.repeat(right_offsets[:-1], np.diff(left_offsets))
        for chunk in slice_by_budget(candidate_counts, PAIRS_PER_BATCH):
            left_idx = np.repeat(
                np.arange(chunk.start, chunk.stop), candidate_counts[chunk]
            )
            right_idx = ranges(candidate_starts[chunk], candidate_counts[chunk])
            is_match = (
                np.bitwise_count(left_bits[left_idx] ^ right_bits[right_idx])
                <= max_distance
            )
            yield pa.record_batch(
                list(
                    build_spanning_edges(
                        left_nodes[left_idx[is_match]], right_nodes[right_idx[is_match]]
                    )
                ),
                ["a", "b"],
            )


def _build_shared_id_edges(
    fingerprints: DataFrame, distinct_fingerprints: DataFrame
) -> DataFrame:
    """Build edges from each id with multiple fingerprints to the nodes representing those fingerprints."""
    shared_ids = aggregate(
        fingerprints, ["id"], several="min(bits) != max(bits)"
    ).filter("several")
    return (
        fingerprints.distinct()
        .join(shared_ids, "id")
        .join(distinct_fingerprints, "bits")
        .selectExpr("id AS a", "node AS b")
    )
