"""Tiled pairwise comparison within groups, so that no task has to hold an entire large group."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate
from tallyhouse.llm.arrays import build_spanning_edges
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import Scratch

EDGES_PER_TASK = 500_000


def build_tile_pairs(scratch: Scratch, members: DataFrame, tile_size: int) -> DataFrame:
    """Turn ``(bucket, member)`` rows into ``(left, right, diagonal)`` rows covering all pairs within each bucket.

    Each bucket is hash-partitioned on the unique ``member.node`` into tiles of about ``tile_size`` members.
    ``left`` and ``right`` hold the members of two tiles, or of the same tile if ``diagonal``. Any two
    members of a bucket are paired in exactly one row. Single-member buckets are dropped.
    """
    tile_counts = aggregate(
        members, ["bucket"], tiles=f"int(ceil(count(*) / {int(tile_size)}))"
    )
    assignments = lookup(
        members,
        scratch.materialize(tile_counts.filter("tiles > 1")),
        ["bucket"],
        "left",
    ).selectExpr(
        "bucket",
        "member",
        "coalesce(tiles, 1) AS tiles",
        "int(pmod(xxhash64(member.node), coalesce(tiles, 1))) AS tile",
    )
    tiles = aggregate(
        assignments, ["bucket", "tiles", "tile"], members="collect_list(member)"
    )
    replicated_tiles = tiles.filter("tiles > 1 OR size(members) > 1").selectExpr(
        "bucket", "tile", "members", "explode(sequence(0, tiles - 1)) AS partner"
    )
    pairs = aggregate(
        replicated_tiles.selectExpr(
            "bucket",
            "least(tile, partner) AS low",
            "greatest(tile, partner) AS high",
            "tile",
            "members",
        ),
        ["bucket", "low", "high"],
        left="any_value(IF(tile = low, members, NULL), true)",
        right="any_value(IF(tile = high, members, NULL), true)",
    )
    return pairs.filter("left IS NOT NULL AND right IS NOT NULL").selectExpr(
        "left", "right", "low = high AS diagonal"
    )


def with_component_id(
    scratch: Scratch, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add ``component_id``, the smallest ``node`` in each row's connected component, given edges ``(a, b)``.

    Each task first contracts a bounded subset of the edges into stars, so the global search needs few iterations.
    """
    materialized_edges = scratch.materialize(edges)
    star_edges = materialized_edges.coalesce(
        materialized_edges.count() // EDGES_PER_TASK + 1
    ).mapInArrow(_contract_to_stars, "a long, b long")
    with_roots = lookup(
        nodes, connected_components(scratch, star_edges), ["node"], "left"
    )
    return with_roots.withColumn("component_id", F.coalesce("root", "node")).drop(
        "root"
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_buffer() -> pa.RecordBatch:
        return pa.record_batch(
            list(
                build_spanning_edges(
                    *(
                        np.concatenate([batch[endpoint] for batch in buffer])
                        for endpoint in "ab"
                    )
                )
            ),
            ["a", "b"],
        )

    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (edge_count := edge_count + len(batch)) >= 2 * EDGES_PER_TASK:
            yield contract_buffer()
            buffer, edge_count = [], 0
    if buffer:
        yield contract_buffer()
