"""Identity resolution: group the customer ids that belong to the same buyer."""

from pyspark.sql import DataFrame

from tallyhouse.functions.measures import REVENUE
from tallyhouse.functions.sql import aggregate, with_sql_columns
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import Scratch, materialize

IDENTITY_MATCH_KEY = ("customer_name", "city")


def identity_groups(orders: DataFrame) -> DataFrame:
    """Assign each customer id to a connected component of ids linked by a shared name and city.

    Ids with the same match key are linked to their minimum id rather than pairwise, so the number of edges
    stays linear instead of quadratic for very common names.
    """
    identified_orders = orders.filter("customer_id IS NOT NULL")
    matchable_orders = identified_orders.filter(
        "customer_name IS NOT NULL AND city IS NOT NULL"
    )
    with Scratch(orders.sparkSession) as scratch:
        customer_keys = scratch.materialize(
            matchable_orders.select("customer_id", *IDENTITY_MATCH_KEY).distinct()
        )
        key_stats = aggregate(
            customer_keys, IDENTITY_MATCH_KEY, hub="min(customer_id)", ids="count(*)"
        )
        shared_keys = scratch.materialize(key_stats.filter("ids > 1").drop("ids"))
        edges = lookup(customer_keys, shared_keys, IDENTITY_MATCH_KEY).selectExpr(
            "customer_id AS a", "hub AS b"
        )
        components = connected_components(scratch, edges).withColumnRenamed(
            "node", "customer_id"
        )
        customers = aggregate(identified_orders, ["customer_id"], revenue=REVENUE).join(
            components, "customer_id", "left"
        )
        members = materialize(
            with_sql_columns(customers, group_id="coalesce(root, customer_id)").drop(
                "root"
            )
        )
    group_totals = materialize(
        aggregate(members, ["group_id"], size="count(*)", total=REVENUE).filter(
            "size > 1"
        )
    )
    return lookup(members, group_totals, ["group_id"], "left").selectExpr(
        "customer_id",
        "group_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(total, revenue) AS group_revenue",
    )
