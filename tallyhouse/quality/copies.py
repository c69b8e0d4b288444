"""Reconcile a restored or migrated copy of the orders table against the original."""

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aggregate, literal, union_by_name
from tallyhouse.operators.joins import salted_join
from tallyhouse.schema import STORED_TYPES

COMPARED_COLUMNS = sorted(name for name in STORED_TYPES if name != "order_id")


def reconcile_copy(orders: DataFrame, copy: DataFrame) -> DataFrame:
    """Return one row per mismatched order id, with status ``lost``, ``extra``, ``repeated`` or ``changed``.

    ``copies`` counts the id's rows in the copy, with all null ids grouped together. ``changed_columns`` lists the
    columns that differ in any of those rows, and ``revenue_gap`` sums to the difference in total revenue.
    Each wide row is shuffled once; after the join, column differences are carried as a bitmask. Salting spreads a
    skewed key, such as an invalid id shared by many rows, across tasks before aggregation.
    """
    original = orders.selectExpr(
        "order_id", f"struct({', '.join(COMPARED_COLUMNS)}) AS original"
    )
    diff_mask = " + ".join(
        f"IF({name} <=> original.{name}, 0, {1 << bit})"
        for bit, name in enumerate(COMPARED_COLUMNS)
    )
    comparison_dfs = [
        salted_join(copy, original, ["order_id"], "left").selectExpr(
            "order_id", "true AS is_copy", "revenue", f"{diff_mask} AS differences"
        ),
        orders.selectExpr("order_id", "false AS is_copy", "-revenue AS revenue"),
    ]
    totals = aggregate(
        union_by_name(comparison_dfs),
        ["order_id"],
        copies="count_if(is_copy)",
        is_stored="NOT bool_and(is_copy)",
        differences="bit_or(differences)",
        revenue_gap="CAST(coalesce(sum(revenue), 0) AS decimal(23,2))",
    )
    changed_names = ", ".join(
        f"IF(getbit(differences, {bit}) = 1, {literal(name)}, NULL)"
        for bit, name in enumerate(COMPARED_COLUMNS)
    )
    return totals.filter("copies != 1 OR NOT is_stored OR differences != 0").selectExpr(
        "order_id",
        """CASE WHEN copies = 0 THEN 'lost' WHEN NOT is_stored THEN 'extra'
                WHEN copies > 1 THEN 'repeated' ELSE 'changed' END AS status""",
        "copies",
        f"IF(copies > 0 AND is_stored, concat_ws(',', {changed_names}), NULL) AS changed_columns",
        "revenue_gap",
    )
