"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate
from tallyhouse.operators.joins import fits_broadcast, salted_join
from tallyhouse.sources.scratch import Scratch


def connected_components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. The result is valid for the lifetime of ``scratch``.
    """
    oriented_edges = links.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = scratch.materialize(oriented_edges.distinct())
    # No step adds edges and each edge has at most one minimum neighbour, so one size check covers all iterations.
    can_broadcast = fits_broadcast(edges)

    def with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
        min_neighbours = aggregate(edges, ["high"], least="min(low)").withColumnRenamed(
            "high", join_key
        )
        if can_broadcast:
            return edges.join(F.broadcast(min_neighbours), join_key, "left")
        return salted_join(edges, min_neighbours, [join_key], "left")

    while not _is_forest_of_stars(edges):
        # Large-star: replace each edge's lower endpoint with that node's minimum neighbour.
        large_star = with_min_neighbour(edges, "low").selectExpr(
            "high", "coalesce(least, low) AS low"
        )
        edges = (
            large_star if can_broadcast else scratch.materialize(large_star.distinct())
        )
        # Small-star: connect each node and its smaller neighbours to their minimum.
        small_star = with_min_neighbour(edges, "high").selectExpr(
            "IF(low = least, high, low) AS high", "least AS low"
        )
        edges = scratch.materialize(small_star.distinct())
    return edges.selectExpr("high AS node", "low AS root")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node is either a root or points to exactly one root."""
    endpoints = edges.selectExpr(
        "inline(array(struct(high AS node, 1 AS up), struct(low AS node, 0 AS up)))"
    )
    degrees = aggregate(endpoints, ["node"], up="sum(up)", degree="count(*)")
    return degrees.filter("up > 0 AND degree > 1").isEmpty()
