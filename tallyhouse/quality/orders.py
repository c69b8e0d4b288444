"""Constraint checks and anomaly detection for stored orders."""

from fractions import Fraction

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import ORDER_MONTH, to_utc_date
from tallyhouse.functions.measures import ORDER_COUNT, REVENUE, to_money
from tallyhouse.functions.sql import aggregate, union_by_name, with_sql_columns
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import exact_quantiles
from tallyhouse.operators.validation import stored_checks
from tallyhouse.schema import UNIQUE_KEYS
from tallyhouse.sources.scratch import materialize


def count_constraint_violations(orders: DataFrame) -> DataFrame:
    """Count the rows that violate each constraint of the orders table; all counts are zero for a valid table.

    Parquet does not enforce constraints. Loads do, but an externally written table may violate them.
    """
    count_exprs = (
        f"struct('{check.field}', '{check.reason}', count_if({check.fails}))"
        for check in stored_checks()
    )
    violation_counts = aggregate(
        orders, [], counts=f"array({', '.join(count_exprs)})"
    ).selectExpr("inline(counts)")
    duplicate_counts = (
        orders.selectExpr(
            f"'{key}'", "'unique'", f"count({key}) - count(DISTINCT {key})"
        )
        for key in UNIQUE_KEYS
    )
    return union_by_name(
        df.toDF("column_name", "rule", "violations")
        for df in (violation_counts, *duplicate_counts)
    )


def find_amount_mismatches(orders: DataFrame) -> DataFrame:
    """Return orders whose revenue or profit differs from the expected amount by more than a cent.

    Expected revenue comes from price, quantity and discount; expected profit is revenue minus cost.
    Corrections cause these mismatches because they update only revenue and profit.
    """
    differences = orders.selectExpr(
        "order_id",
        "CAST(revenue - unit_price * (1 - discount) * quantity AS decimal(26,4)) AS revenue_gap",
        "CAST(profit - (revenue - cost) AS decimal(14,2)) AS profit_gap",
    )
    return differences.filter("abs(revenue_gap) > 0.01 OR abs(profit_gap) > 0.01")


def summarize_late_orders(orders: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarize late-arriving orders by month and region to show their impact on already published reports."""
    with_lag = with_sql_columns(
        orders,
        month=ORDER_MONTH,
        lag=f"datediff({to_utc_date('created_at')}, order_date)",
    )
    is_late = f"lag > {int(late_after_days)}"
    return aggregate(
        with_lag,
        ["month", "region"],
        orders=ORDER_COUNT,
        revenue=REVENUE,
        late_orders=f"count_if({is_late})",
        late_revenue=to_money(f"sum(IF({is_late}, revenue, 0))"),
        max_lag_days="max(lag)",
    )


def find_price_outliers(
    orders: DataFrame, factor: int = 3, min_orders: int = 5
) -> DataFrame:
    """Return orders priced more than ``factor`` times above or below their product's exact median price."""
    prices = orders.select("order_id", "product_name", "unit_price")
    medians = exact_quantiles(
        prices, "unit_price", {"median_price": Fraction(1, 2)}, ["product_name"]
    )
    with_median = lookup(
        prices,
        materialize(medians.filter(f"n >= {int(min_orders)}").drop("n")),
        ["product_name"],
    )
    direction_expr = f"""CASE WHEN unit_price > {factor} * median_price THEN 'high'
                         WHEN {factor} * unit_price < median_price THEN 'low' END"""
    classified = with_median.selectExpr(
        *prices.columns, "median_price", f"{direction_expr} AS direction"
    )
    return classified.filter("direction IS NOT NULL")
