"""Order table summaries, computed in full or updated incrementally."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions import measures
from tallyhouse.functions.dates import ORDER_MONTH
from tallyhouse.functions.sql import aggregate, union_by_name, with_sql_columns

MONTHLY_KEY = ("month", "region", "category")
CUSTOMER_KEY = (*MONTHLY_KEY, "customer_id")
PRODUCT_KEY = ("product_name", "category", "sub_category")

# Additive summary columns, mapped to the SQL expression for one order's contribution.
MONTHLY_SUMS = {
    "order_count": "1",
    "total_units": "quantity",
    "total_revenue": "revenue",
    "total_profit": "profit",
}
PRODUCT_SUMS = {**MONTHLY_SUMS, "total_discount": "discount"}

# Stored counts are sorted by this hash bucket, so a scan filters on a bounded list of values for any number of customers.
CUSTOMER_BUCKET = "int(pmod(xxhash64(customer_id), 1024))"

SUMMED_REVENUE = measures.to_money("sum(total_revenue)")
SUMMED_PROFIT = measures.to_money("sum(total_profit)")


def order_totals(orders: DataFrame) -> DataFrame:
    """Pre-aggregate orders by month, region, category and sub-category, with the order count in ``orders``.

    Reports that need neither a finer grain nor distinct customers can read this rollup instead of the orders.
    """
    return aggregate(
        with_sql_columns(orders, order_date=ORDER_MONTH),
        ["order_date", "region", "category", "sub_category"],
        orders=measures.ORDER_COUNT,
        quantity=measures.UNITS,
        revenue=measures.REVENUE,
        profit=measures.PROFIT,
    )


def order_count(df: DataFrame) -> str:
    """Return the SQL aggregate that counts orders in either order rows or ``order_totals`` output."""
    return (
        "coalesce(sum(orders), 0)" if "orders" in df.columns else measures.ORDER_COUNT
    )


def monthly_summary(
    orders: DataFrame, customer_counts: DataFrame | None = None
) -> DataFrame:
    """Aggregate revenue, profit, units, orders, exact distinct customers and margin by month, region and category.

    Pass the stored ``customer_orders`` of these orders as ``customer_counts`` to avoid shuffling customer ids.
    """
    df = with_sql_columns(orders, month=ORDER_MONTH)
    order_count_expr = measures.ORDER_COUNT
    customer_count_expr = measures.CUSTOMER_COUNT
    if customer_counts is not None:
        df = union_by_name(
            [df, customer_counts.selectExpr(*MONTHLY_KEY, "true AS is_customer")]
        )
        order_count_expr = "count_if(is_customer IS NULL)"
        customer_count_expr = "count(is_customer)"
    return aggregate(
        df,
        ["month", "region", "category"],
        total_revenue=measures.REVENUE,
        total_profit=measures.PROFIT,
        total_units=measures.UNITS,
        order_count=order_count_expr,
        unique_customers=customer_count_expr,
        profit_margin_pct=measures.MARGIN_PCT,
    )


def customer_orders(orders: DataFrame) -> DataFrame:
    """Return the ``order_count`` for each customer and monthly summary group."""
    orders_with_customer = with_sql_columns(
        orders.filter("customer_id IS NOT NULL"), month=ORDER_MONTH
    )
    return with_sql_columns(
        aggregate(orders_with_customer, CUSTOMER_KEY, order_count=measures.ORDER_COUNT),
        slot=CUSTOMER_BUCKET,
    )


def build_signed_deltas(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Union removed orders (``sign`` = -1) with added orders (``sign`` = 1)."""
    return removed.selectExpr("*", "-1 AS sign").unionByName(
        added.selectExpr("*", "1 AS sign")
    )


def aggregate_customer_deltas(deltas: DataFrame) -> DataFrame:
    """Sum signed deltas by customer and monthly summary group. Orders rewritten without changes cancel out."""
    contributions = _signed_measures(
        with_sql_columns(deltas, month=ORDER_MONTH), CUSTOMER_KEY, MONTHLY_SUMS
    )
    net_deltas = aggregate(
        contributions, CUSTOMER_KEY, **{name: f"sum({name})" for name in MONTHLY_SUMS}
    )
    return with_sql_columns(
        net_deltas.filter(" OR ".join(f"{name} != 0" for name in MONTHLY_SUMS)),
        slot=CUSTOMER_BUCKET,
    )


def update_monthly_summary(
    summary: DataFrame, customer_deltas: DataFrame, customer_counts: DataFrame
) -> DataFrame:
    """Apply ``aggregate_customer_deltas`` output to the monthly summary, dropping groups with no orders left.

    A group gains a customer whose order count rises from zero, and loses one whose count falls to zero.
    ``customer_counts`` must contain all previous ``customer_orders`` rows of the customers whose count changes,
    and may contain others.
    """
    previous_counts = customer_counts.selectExpr(
        *CUSTOMER_KEY, "order_count AS earlier"
    )
    previous_count_expr = "coalesce(sum(earlier), 0)"
    count_delta_expr = "coalesce(sum(order_count), 0)"
    per_customer = aggregate(
        union_by_name([customer_deltas, previous_counts]),
        CUSTOMER_KEY,
        **{name: f"sum({name})" for name in MONTHLY_SUMS},
        unique_customers=f"IF(customer_id IS NULL, 0, bigint({previous_count_expr} + {count_delta_expr} > 0) - bigint({previous_count_expr} > 0))",
    )
    totals = aggregate(
        union_by_name([summary, per_customer]),
        MONTHLY_KEY,
        total_revenue=SUMMED_REVENUE,
        total_profit=SUMMED_PROFIT,
        total_units="sum(total_units)",
        order_count="sum(order_count)",
        unique_customers="sum(unique_customers)",
        profit_margin_pct=measures.margin_pct(SUMMED_PROFIT, SUMMED_REVENUE),
    )
    return totals.filter("order_count > 0")


def product_summary(orders: DataFrame) -> DataFrame:
    """Aggregate orders, units, revenue, profit, average discount and margin by product.

    ``total_discount`` is stored alongside the average so that incremental updates are exact.
    """
    return _aggregate_products(
        _signed_measures(orders.selectExpr("*", "1 AS sign"), PRODUCT_KEY, PRODUCT_SUMS)
    )


def update_product_summary(summary: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply signed order deltas (see ``build_signed_deltas``) to the product summary."""
    contributions = summary.select(*PRODUCT_KEY, *PRODUCT_SUMS).unionByName(
        _signed_measures(deltas, PRODUCT_KEY, PRODUCT_SUMS)
    )
    return _aggregate_products(contributions).filter("order_count > 0")


def _signed_measures(
    deltas: DataFrame, key_columns: Sequence[str], measure_exprs: Mapping[str, str]
) -> DataFrame:
    return deltas.selectExpr(
        *key_columns,
        *(
            f"IF(sign < 0, -{expr}, {expr}) AS {name}"
            for name, expr in measure_exprs.items()
        ),
    )


def _aggregate_products(contributions: DataFrame) -> DataFrame:
    return aggregate(
        contributions,
        PRODUCT_KEY,
        order_count="sum(order_count)",
        total_units="sum(total_units)",
        total_revenue=SUMMED_REVENUE,
        total_profit=SUMMED_PROFIT,
        avg_discount=measures.safe_divide("sum(total_discount)", "sum(order_count)"),
        profit_margin_pct=measures.margin_pct(SUMMED_PROFIT, SUMMED_REVENUE),
        total_discount=measures.to_money("sum(total_discount)"),
    )
