"""Auditing the tables that are kept up from changes against what the whole order table gives.

An adjustment builds on the stored result, so a wrong row, as after a partial restore or an edit by hand, would stay
wrong for good. ``refresh.rebuild_derived`` mends whatever is found here.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aggregate, literal, stack
from tallyhouse.operators import dimensions, summaries
from tallyhouse.operators.summaries import CUSTOMER_KEY, MONTHLY_KEY, PRODUCT_KEY
from tallyhouse.sources.store import Snapshot
from tallyhouse.sources.tables import (
    CUSTOMER_ORDERS,
    LATEST_ORDERS,
    MONTHLY_SUMMARY,
    PRODUCT_SUMMARY,
    SALES,
)

KEY_COLUMNS = (
    "month",
    "region",
    "category",
    "sub_category",
    "product_name",
    "customer_id",
)

# Equal means can differ in their last bits if they come from different sums.
COMPARED_PLACES = 12


def derived_drift(state: Snapshot) -> DataFrame:
    """One row per group of a derived table that disagrees with the orders; none if all are current and sound.

    ``relation`` names the table, and key columns that it does not have are null. The products' latest orders are
    checked only in a store that keeps them.
    """
    orders = state.scan(SALES)
    counts = aggregate(
        state.read(CUSTOMER_ORDERS),
        [*CUSTOMER_KEY, "slot"],
        order_count="sum(order_count)",
    )
    checks = {
        MONTHLY_SUMMARY: (
            state.read(MONTHLY_SUMMARY),
            summaries.monthly_summary(orders),
            MONTHLY_KEY,
        ),
        PRODUCT_SUMMARY: (
            state.scan(PRODUCT_SUMMARY),
            summaries.product_summary(orders),
            PRODUCT_KEY,
        ),
        CUSTOMER_ORDERS: (
            counts.filter("order_count != 0"),
            summaries.customer_orders(orders),
            CUSTOMER_KEY,
        ),
    }
    if state.has(LATEST_ORDERS):
        checks[LATEST_ORDERS] = (
            state.read(LATEST_ORDERS),
            dimensions.latest_orders(orders),
            ["product_name"],
        )
    found = stack(
        differences(*check).selectExpr(f"{literal(table.name)} AS relation", "*")
        for table, check in checks.items()
    )
    return found.select("relation", *KEY_COLUMNS, "status", "changed_columns")


def differences(
    stored: DataFrame, expected: DataFrame, key: Sequence[str]
) -> DataFrame:
    """The keys whose stored row is ``missing``, ``surplus``, ``repeated`` or ``changed``; null equals null.

    ``expected`` has one row per key. For a changed row, ``changed_columns`` names what differs, in name order.
    """
    types = {name: kind for name, kind in sorted(expected.dtypes) if name not in key}
    fields = ", ".join(
        f"round({name}, {COMPARED_PLACES}) AS {name}" if kind == "double" else name
        for name, kind in types.items()
    )
    sides = {"stored": stored, "expected": expected}
    met = aggregate(
        stack(
            rows.selectExpr(*key, f"struct({fields}) AS {side}")
            for side, rows in sides.items()
        ),
        key,
        copies="count(stored)",
        **{side: f"max({side})" for side in sides},
    )
    names = ", ".join(
        f"IF(stored.{name} <=> expected.{name}, NULL, {literal(name)})"
        for name in types
    )
    return met.filter("copies != 1 OR NOT stored <=> expected").selectExpr(
        *key,
        """CASE WHEN copies = 0 THEN 'missing' WHEN expected IS NULL THEN 'surplus'
                WHEN copies > 1 THEN 'repeated' ELSE 'changed' END AS status""",
        f"IF(copies = 1 AND expected IS NOT NULL, concat_ws(',', {names}), NULL) AS changed_columns",
    )
