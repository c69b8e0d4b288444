"""Near-duplicate detection by cosine similarity, screened with 8-bit tile products and verified in double precision.

A unit vector is represented as ``scale * codes + error``, with codes from -127 to 127 and a known norm of ``error``.
By the Cauchy-Schwarz inequality, the dot product of two quantized vectors is off by at most ``e1 + e2 + e1 * e2``,
so an estimate further than that from the threshold needs no verification. Vectors are quantized once and only their
codes are replicated to tiles. Full vectors are fetched only for ambiguous pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate
from tallyhouse.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    build_spanning_edges,
)
from tallyhouse.llm.frames import arrow_type, column, lean_jobs
from tallyhouse.llm.tiles import build_tile_pairs, with_component_id
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import Scratch, materialize

MAX_QUANTIZED_VALUE = 127
# Allows for floating-point rounding in both the error bound and the cosine it is compared with.
ROUNDING_TOLERANCE = 1e-9
VALUES_PER_BATCH = 1 << 21
VALID_VECTOR_FILTER = """id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""

QUANTIZED_SCHEMA = "struct<codes: binary, scale: double, error: double>"
# A tile pair emits three kinds of row: a vector's ``links`` count, a spanning forest edge ``(a, b)``, or a left or
# right vector that needs verification, in which case ``(a, b)`` identifies the tile pair.
MATCH_SCHEMA = "serial long, links long, a long, b long, is_left boolean"


def group_similar_embeddings(
    vectors_df: DataFrame,
    threshold: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    tile_size: int = 4096,
) -> DataFrame:
    """Return one row per vector: its id, ``n_links``, ``component_id`` (the smallest connected id) and ``kept``.

    Vectors with the same label and dimension are linked if their cosine similarity is at least ``threshold``;
    without a label column, all share one label. The result is exact. Identical vectors are deduplicated first, each
    label is split into tiles, and each tile pair emits only link counts and a spanning forest. Compute cost is
    quadratic in the number of distinct vectors per label, so labels should be moderately sized clusters.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or contains a null
    or non-finite value. Such rows are kept, with a null ``component_id`` if the id is null. Rows that share an id
    each produce an output row and merge their components. Other columns are ignored; empty input returns no rows.
    """
    if not -1 <= threshold < 1:
        raise ValueError("the threshold must be at least -1 and below 1")
    input_df = vectors_df.select(
        column(id_column).cast("long").alias("id"),
        (column(label_column) if label_column else F.lit(0)).alias("label"),
        column(vector_column).alias("vector"),
    )
    digest_expr = "unhex(sha2(to_json(struct(label, vector)), 256))"
    with Scratch(vectors_df.sparkSession) as scratch, lean_jobs(
        vectors_df.sparkSession
    ):
        keyed_df = scratch.materialize(
            input_df.withColumn(
                "key", F.expr(f"IF({VALID_VECTOR_FILTER}, {digest_expr}, NULL)")
            )
        )
        valid_df = keyed_df.filter("key IS NOT NULL")
        distinct_df = aggregate(
            valid_df,
            ["key", "label"],
            node="min(id)",
            copies="count(*)",
            vector="any_value(vector)",
        )
        distinct_df = scratch.materialize(
            distinct_df.withColumns(
                {
                    "serial": F.monotonically_increasing_id(),
                    "coded": _quantize_vectors("vector"),
                }
            )
        )
        matches_df = _find_similar_pairs(scratch, distinct_df, threshold, tile_size)
        degrees_df = aggregate(
            matches_df.filter("links IS NOT NULL"), ["serial"], links="sum(links)"
        )
        shared_ids_df = aggregate(
            valid_df, ["id"], several="min(key) != max(key)"
        ).filter("several")
        shared_id_edges_df = (
            valid_df.select("id", "key")
            .distinct()
            .join(shared_ids_df, "id")
            .join(distinct_df, "key")
        )
        edges_df = (
            matches_df.filter("serial IS NULL")
            .select("a", "b")
            .union(shared_id_edges_df.select("id", "node"))
        )
        components_df = with_component_id(
            scratch, distinct_df.select("key", "serial", "node", "copies"), edges_df
        )
        components_df = components_df.join(degrees_df, "serial", "left")
        components_df = scratch.materialize(
            components_df.selectExpr(
                "key", "component_id", "copies - 1 + coalesce(links, 0) AS n_links"
            )
        )
        result_df = lookup(
            keyed_df.select("id", "key"), components_df, ["key"], "left"
        ).select(
            F.col("id").alias(id_column),
            F.expr("coalesce(n_links, 0)").alias("n_links"),
            F.expr("coalesce(component_id, id)").alias("component_id"),
            F.expr("coalesce(component_id = id, true)").alias("kept"),
        )
        return materialize(result_df)


@dataclass(frozen=True)
class Quantised:
    """Double-precision unit vectors and their 8-bit codes, with a scale and quantization error norm per vector."""

    units: np.ndarray | None
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Normalize and quantize row vectors, which must be finite and non-zero."""
        vectors = vectors.astype(np.float64)
        # Scaling by a power of two is exact and prevents overflow and underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1) / MAX_QUANTIZED_VALUE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            unit_vectors,
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    @classmethod
    def of_tile(cls, tile: pa.StructArray) -> "Quantised":
        """Load a tile's stored codes, and compute unit vectors if the tile includes full vectors."""
        codes, scales, errors = tile.field("coded").flatten()
        unit_vectors = (
            cls.of(_to_matrix(tile.field("vector"))).units
            if "vector" in tile.type.names
            else None
        )
        return cls(
            unit_vectors,
            flatten_binary_array(codes)[0].view(np.int8).reshape(len(tile), -1),
            *map(np.asarray, (scales, errors)),
        )

    def estimates(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise cosine similarity estimates and their error bounds."""
        # NumPy has no fast integer matrix multiplication, so use a float type that represents these sums exactly.
        dtype = (
            np.float32
            if self.codes.shape[1] * MAX_QUANTIZED_VALUE**2 < 2**24
            else np.float64
        )
        products = (
            self.codes.astype(dtype) @ other.codes.astype(dtype).T
        ) * self.scales[:, None]
        products *= other.scales
        return products, (1 + self.errors[:, None]) * (1 + other.errors) - (
            1 - ROUNDING_TOLERANCE
        )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _quantize_vectors(vector_column: str) -> Column:
    @F.arrow_udf(QUANTIZED_SCHEMA)
    def quantize(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        parts = []
        for dim in np.unique(dims):
            quantized = Quantised.of(_to_matrix(vectors.filter(pa.array(dims == dim))))
            codes = build_binary_array(
                quantized.codes.ravel(), np.arange(len(quantized.codes) + 1) * dim
            )
            parts.append(
                pa.StructArray.from_arrays(
                    [codes, quantized.scales, quantized.errors],
                    ["codes", "scale", "error"],
                )
            )
        return pa.concat_arrays(parts).take(np.argsort(np.argsort(dims, kind="stable")))

    return quantize(vector_column)


def _find_similar_pairs(
    scratch: Scratch, distinct_df: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return ``MATCH_SCHEMA`` rows from quantized screening and full-precision verification of ambiguous pairs."""
    schema = pa.schema(arrow_type(MATCH_SCHEMA))

    def compare_tile_pairs(
        pairs_df: DataFrame, compare: Callable[[_TilePair], Iterator[dict]]
    ) -> DataFrame:
        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for left, right, diagonal in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                for columns in compare(
                    _TilePair(left.values, right.values, diagonal.as_py(), threshold)
                ):
                    nulls = pa.nulls(len(next(iter(columns.values()))))
                    yield pa.record_batch(
                        {name: columns.get(name, nulls) for name in schema.names}
                    ).cast(schema)

        return scratch.materialize(
            pairs_df.select("left", "right", "diagonal").mapInArrow(
                compare_batches, MATCH_SCHEMA
            )
        )

    member_fields = "node, serial, copies, coded"
    members_df = distinct_df.selectExpr(
        "struct(label, length(coded.codes)) AS bucket",
        f"struct({member_fields}) AS member",
    )
    screened_df = compare_tile_pairs(
        build_tile_pairs(scratch, members_df, tile_size), _TilePair.screen
    )
    ambiguous_df = distinct_df.join(screened_df.filter("is_left IS NOT NULL"), "serial")
    ambiguous_pairs_df = aggregate(
        ambiguous_df.selectExpr(
            "a", "b", "is_left", f"struct({member_fields}, vector) AS member"
        ),
        ["a", "b"],
        left="collect_list(member) FILTER (WHERE is_left)",
        right="collect_list(member) FILTER (WHERE NOT is_left)",
        diagonal="a = b",
    )
    return screened_df.union(compare_tile_pairs(ambiguous_pairs_df, _TilePair.confirm))


class _TilePair:
    """Compares two tiles in batches of left rows. On the diagonal, ordering by ``serial`` counts each pair once."""

    def __init__(
        self,
        left: pa.StructArray,
        right: pa.StructArray,
        diagonal: bool,
        threshold: float,
    ):
        self.left = left
        self.right = right
        self.diagonal = diagonal
        self.threshold = threshold
        self.columns = Quantised.of_tile(right)

    def screen(self) -> Iterator[dict]:
        """Yield results for definite matches, followed by the vectors that need full-precision verification."""
        left_masks = []
        right_mask = np.zeros(len(self.right), bool)
        for batch, _, is_definite, is_ambiguous in self._bands():
            yield from self._findings(batch, *np.nonzero(is_definite))
            left_masks.append(is_ambiguous.any(axis=1))
            right_mask |= is_ambiguous.any(axis=0)
        serials = [tile.field("serial").to_numpy() for tile in (self.left, self.right)]
        for is_left, to_verify in (
            (True, serials[0][np.concatenate(left_masks)]),
            (False, serials[1][right_mask]),
        ):
            tile_pair = {
                "a": serials[0].min(),
                "b": serials[1].min(),
                "is_left": is_left,
            }
            yield {"serial": to_verify} | {
                name: np.full(len(to_verify), value)
                for name, value in tile_pair.items()
            }

    def confirm(self) -> Iterator[dict]:
        """Yield results for the ambiguous pairs that meet the threshold in double precision."""
        for batch, quantized, _, is_ambiguous in self._bands():
            left_idx, right_idx = np.nonzero(is_ambiguous)
            is_match = np.empty(len(left_idx), bool)
            chunk_size = max(1, VALUES_PER_BATCH // quantized.units.shape[1])
            for start in range(0, len(left_idx), chunk_size):
                chunk = slice(start, start + chunk_size)
                cosines = np.einsum(
                    "ij,ij->i",
                    quantized.units[left_idx[chunk]],
                    self.columns.units[right_idx[chunk]],
                )
                is_match[chunk] = cosines >= self.threshold
            yield from self._findings(batch, left_idx[is_match], right_idx[is_match])

    def _bands(
        self,
    ) -> Iterator[tuple[pa.StructArray, Quantised, np.ndarray, np.ndarray]]:
        batch_size = max(1, VALUES_PER_BATCH // len(self.right))
        for batch in (
            self.left[start : start + batch_size]
            for start in range(0, len(self.left), batch_size)
        ):
            quantized = Quantised.of_tile(batch)
            estimates, error_bounds = quantized.estimates(self.columns)
            is_candidate = estimates + error_bounds >= self.threshold
            if self.diagonal:
                is_candidate &= (
                    batch.field("serial").to_numpy()[:, None]
                    < self.right.field("serial").to_numpy()
                )
            is_definite = is_candidate & (estimates - error_bounds >= self.threshold)
            yield batch, quantized, is_definite, is_candidate & ~is_definite

    def _findings(
        self, batch: pa.StructArray, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> Iterator[dict]:
        for side, side_idx, other, other_idx in (
            (batch, left_idx, self.right, right_idx),
            (self.right, right_idx, batch, left_idx),
        ):
            degrees = np.bincount(
                side_idx, other.field("copies").to_numpy()[other_idx], len(side)
            ).astype(np.int64)
            yield {
                "serial": side.field("serial").to_numpy()[degrees > 0],
                "links": degrees[degrees > 0],
            }
        endpoints = build_spanning_edges(
            batch.field("node").to_numpy()[left_idx],
            self.right.field("node").to_numpy()[right_idx],
        )
        yield dict(zip("ab", endpoints))
