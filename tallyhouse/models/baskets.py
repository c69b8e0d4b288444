"""Frequent itemset mining for pairs and triples of products that a customer buys on the same day.

The search is level-wise, as in Apriori: candidate pairs come from frequent products, and candidate triples
from frequent pairs. MLlib's FP-growth cannot limit itemsets to three products, and a marketplace
account that buys every best seller every day produces exponentially many larger itemsets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate, union_by_name, with_sql_columns
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import Scratch, materialize

BASKET_KEYS = ("customer_id", "order_date")

# Baskets with at most this many frequent items are replicated once per item; larger baskets are never replicated.
MAX_SMALL_BASKET_SIZE = 32


def find_frequent_itemsets(
    orders: DataFrame, min_baskets: int = 3, inverse_min_support: int = 1000
) -> DataFrame:
    """Return frequent pairs and triples with their support and lift.

    An itemset must occur in at least ``min_baskets`` baskets and have support of at least ``1 / inverse_min_support``.
    """
    purchases = orders.filter("customer_id IS NOT NULL").select(
        *BASKET_KEYS, "product_name"
    )
    with Scratch(orders.sparkSession) as scratch:
        basket_products = scratch.materialize(purchases.distinct())
        total_baskets = basket_products.select(*BASKET_KEYS).distinct().count()
        is_frequent = f"baskets >= {min_baskets} AND baskets * {inverse_min_support} >= {total_baskets}"
        # Assign item ids in name order, so sorting by id also sorts by name.
        frequent_products = (
            aggregate(basket_products, ["product_name"], baskets="count(*)")
            .filter(is_frequent)
            .orderBy("product_name")
        )
        items = materialize(
            frequent_products.withColumn("item", F.monotonically_increasing_id())
        )
        basket_items = lookup(basket_products, items.drop("baskets"), ["product_name"])
        item_lists = aggregate(
            basket_items, BASKET_KEYS, items="sort_array(collect_list(item))"
        )
        baskets = scratch.materialize(item_lists.filter("array_size(items) >= 2"))
        pairs = materialize(
            count_pairs(with_sql_columns(baskets, prefix="0L"))
            .filter(is_frequent)
            .drop("prefix")
        )
        triples = materialize(
            count_pairs(_project_baskets_by_prefix(scratch, baskets, pairs)).filter(
                is_frequent
            )
        )
    itemsets = union_by_name(
        [
            triples.toDF("item_1", "item_2", "item_3", "baskets"),
            pairs.toDF("item_1", "item_2", "baskets"),
        ]
    )
    return _with_names_and_lift(itemsets, items, total_baskets)


def _with_names_and_lift(
    itemsets: DataFrame, items: DataFrame, total_baskets: int
) -> DataFrame:
    for position in (1, 2, 3):
        item_lookup = items.selectExpr(
            f"item AS item_{position}",
            f"product_name AS product_{position}",
            f"baskets / {total_baskets}D AS support_{position}",
        )
        itemsets = itemsets.join(item_lookup, f"item_{position}", "left")
    return itemsets.selectExpr(
        "product_1",
        "product_2",
        "product_3",
        "baskets",
        f"baskets / {total_baskets}D AS support",
        f"baskets / {total_baskets}D / (support_1 * support_2 * coalesce(support_3, 1)) AS lift",
    )


def _project_baskets_by_prefix(
    scratch: Scratch, baskets: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Project each basket on every item that can start a triple, keeping the later items it frequently pairs with.

    Large baskets, such as a marketplace account's, are exploded rather than replicated: each item's partners are
    semi-joined with the basket and regrouped. The cost is bounded by the number of frequent pairs and is spread
    across many tasks.
    """
    partners = aggregate(
        pairs.withColumnRenamed("left", "prefix"),
        ["prefix"],
        partners="collect_list(right)",
    )
    partners = scratch.materialize(partners.filter("array_size(partners) >= 2"))
    small_baskets = baskets.filter(
        f"array_size(items) BETWEEN 3 AND {MAX_SMALL_BASKET_SIZE}"
    ).selectExpr("*", "explode(items) AS prefix")
    small_projections = lookup(small_baskets, partners, ["prefix"]).selectExpr(
        "prefix", "array_intersect(items, partners) AS items"
    )
    large_basket_items = baskets.filter(
        f"array_size(items) > {MAX_SMALL_BASKET_SIZE}"
    ).selectExpr(*BASKET_KEYS, "explode(items) AS item")
    prefixes = large_basket_items.withColumnRenamed("item", "prefix").repartition(
        *BASKET_KEYS, "prefix"
    )
    candidates = lookup(prefixes, partners, ["prefix"]).selectExpr(
        *BASKET_KEYS, "prefix", "explode(partners) AS item"
    )
    matches = candidates.join(large_basket_items, [*BASKET_KEYS, "item"], "left_semi")
    large_projections = aggregate(
        matches, [*BASKET_KEYS, "prefix"], items="collect_list(item)"
    )
    return small_projections.union(large_projections.select("prefix", "items")).filter(
        "array_size(items) >= 2"
    )


def count_pairs(baskets: DataFrame, tile: int = 2048) -> DataFrame:
    """For each ``prefix`` and item pair, count the rows whose ``items`` contain both items.

    Each task multiplies its baskets' incidence matrix by its transpose, one tile at a time. Pairs are never
    enumerated per basket; only partial counts are shuffled. The helpers are nested so that they are serialized
    with the task and executors do not need the package installed.
    """

    def build_incidence_tile(
        rows: np.ndarray, columns: np.ndarray, start: int, num_items: int
    ) -> np.ndarray:
        in_tile = (columns >= start) & (columns < start + tile)
        matrix = np.zeros(
            (rows[-1] + 1, min(tile, num_items - start)), dtype=np.float32
        )
        matrix[rows[in_tile], columns[in_tile] - start] = 1
        return matrix

    def count_cooccurrences(
        prefix: int, item_lists: pa.ListArray
    ) -> Iterator[pa.RecordBatch]:
        rows = item_lists.value_parent_indices().to_numpy()
        items, columns = np.unique(item_lists.flatten().to_numpy(), return_inverse=True)
        for left_start in range(0, len(items), tile):
            left_tile = build_incidence_tile(rows, columns, left_start, len(items))
            for right_start in range(left_start, len(items), tile):
                if right_start == left_start:
                    cooccurrences = np.triu(left_tile.T @ left_tile, 1)
                else:
                    cooccurrences = left_tile.T @ build_incidence_tile(
                        rows, columns, right_start, len(items)
                    )
                left, right = np.nonzero(cooccurrences)
                counts = [
                    np.full(len(left), prefix),
                    items[left_start + left],
                    items[right_start + right],
                    cooccurrences[left, right].astype(np.int64),
                ]
                yield pa.record_batch(
                    counts, names=["prefix", "left", "right", "baskets"]
                )

    def count_pairs_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch["prefix"].to_numpy()
            order = np.argsort(prefixes, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(prefixes[order])) + 1):
                for start in range(0, len(group), tile):
                    yield from count_cooccurrences(
                        prefixes[group[0]],
                        batch["items"].take(group[start : start + tile]),
                    )

    schema = "prefix bigint, left bigint, right bigint, baskets bigint"
    partial_counts = baskets.select("prefix", "items").mapInArrow(
        count_pairs_in_batches, schema
    )
    return aggregate(
        partial_counts, ["prefix", "left", "right"], baskets="sum(baskets)"
    )
