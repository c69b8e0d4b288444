"""Time series reports. Window functions run on daily or monthly aggregates, never on individual orders."""

from fractions import Fraction

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import ORDER_MONTH
from tallyhouse.functions.measures import (
    MARGIN_PCT,
    ORDER_COUNT,
    PROFIT,
    REVENUE,
    UNITS,
    safe_divide,
    to_money,
)
from tallyhouse.functions.sql import aggregate, with_sql_columns
from tallyhouse.operators.ranking import quantile_expr


def compute_revenue_growth(orders: DataFrame) -> DataFrame:
    """Return monthly revenue, year-to-date revenue, and month-over-month and year-over-year growth per region.

    Missing months are zero-filled across the table's full date range.
    """
    monthly = aggregate(
        with_sql_columns(orders, month=ORDER_MONTH),
        ["region", "month"],
        revenue=REVENUE,
    )
    series = aggregate(
        monthly,
        ["region"],
        revenues="map_from_entries(collect_list(struct(month, revenue)))",
    )
    # These unpartitioned windows process only one row per region and avoid a second scan of the orders.
    min_month = "min(array_min(map_keys(revenues))) OVER ()"
    max_month = "max(array_max(map_keys(revenues))) OVER ()"
    month_spine = with_sql_columns(
        with_sql_columns(
            series, span=f"sequence({min_month}, {max_month}, INTERVAL 1 MONTH)"
        ),
        month="explode(span)",
    )
    filled = month_spine.selectExpr(
        "region",
        "month",
        f"{to_money('coalesce(try_element_at(revenues, month), 0)')} AS revenue",
    )

    def build_growth_sql(lag_months: int) -> str:
        prior_revenue = (
            f"lag(revenue, {lag_months}) OVER (PARTITION BY region ORDER BY month)"
        )
        return safe_divide(f"revenue - {prior_revenue}", prior_revenue)

    return with_sql_columns(
        filled,
        ytd_revenue=to_money(
            "sum(revenue) OVER (PARTITION BY region, year(month) ORDER BY month)"
        ),
        mom_growth=build_growth_sql(1),
        yoy_growth=build_growth_sql(12),
    )


def compute_rolling_sales(orders: DataFrame) -> DataFrame:
    """Return daily, 7-day and 28-day revenue and 28-day distinct customers for each region and day with orders.

    Each purchase opens an activity interval that lasts 28 days or until the customer's next purchase, if sooner.
    Emitting +1 at the start of each interval and -1 at its end turns the exact distinct count into a running sum.
    """
    customer_days = aggregate(
        orders, ["region", "customer_id", "order_date"], revenue=REVENUE
    )
    next_order_date = (
        "lead(order_date) OVER (PARTITION BY region, customer_id ORDER BY order_date)"
    )
    intervals = with_sql_columns(
        customer_days,
        until=f"least(date_add(order_date, 28), {next_order_date})",
        active="int(customer_id IS NOT NULL)",
    )
    events = intervals.selectExpr(
        "region",
        f"""inline(array(struct(order_date, revenue, active AS change),
                         struct(until AS order_date, {to_money("NULL")} AS revenue, -active AS change)))""",
    )
    daily = aggregate(
        events, ["region", "order_date"], revenue=REVENUE, change="sum(change)"
    )

    def build_rolling_sum_sql(column: str, lookback: str) -> str:
        return f"sum({column}) OVER (PARTITION BY region ORDER BY unix_date(order_date) RANGE {lookback} PRECEDING)"

    rolling_totals = with_sql_columns(
        daily,
        revenue_7d=to_money(build_rolling_sum_sql("revenue", "6")),
        revenue_28d=to_money(build_rolling_sum_sql("revenue", "27")),
        customers_28d=build_rolling_sum_sql("change", "UNBOUNDED"),
    )
    return rolling_totals.filter("revenue IS NOT NULL").drop("change")


def summarize_shipping_delays(orders: DataFrame) -> DataFrame:
    """Summarize days from order to shipment per month, region and category.

    Unshipped orders and orders shipped before their order date are counted separately.
    """
    keys = ["month", "region", "category"]
    delays = with_sql_columns(
        orders, month=ORDER_MONTH, days="datediff(ship_date, order_date)"
    )
    histogram = aggregate(delays, [*keys, "days"], times="count(*)")
    valid_count = "IF(days >= 0, times, 0)"
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY days"
    cumulative = with_sql_columns(
        histogram,
        delay="IF(days >= 0, days, NULL)",
        reached=f"sum({valid_count}) OVER ({window_spec})",
        total=f"sum({valid_count}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    )
    return aggregate(
        cumulative,
        keys,
        unshipped="sum(IF(days IS NULL, times, 0))",
        shipped_early="sum(IF(days < 0, times, 0))",
        shipped="max(total)",
        mean_days=safe_divide("sum(delay * times)", "max(total)"),
        median_days=quantile_expr(Fraction(1, 2), "delay", "reached", "total"),
        p95_days=quantile_expr(Fraction(95, 100), "delay", "reached", "total"),
    )


def summarize_discount_bands(orders: DataFrame) -> DataFrame:
    """Summarize discount cost, volume, margin and loss-making orders per category and discount band."""
    band_expr = """CASE WHEN discount = 0 THEN 'none' WHEN discount <= 0.10 THEN 'low'
                   WHEN discount <= 0.30 THEN 'medium' ELSE 'high' END"""
    return aggregate(
        with_sql_columns(orders, band=band_expr),
        ["category", "band"],
        orders=ORDER_COUNT,
        loss_orders="count_if(profit < 0)",
        units=UNITS,
        revenue=REVENUE,
        profit=PROFIT,
        discount_given="CAST(sum(unit_price * discount * quantity) AS decimal(32,4))",
        margin_pct=MARGIN_PCT,
    )
