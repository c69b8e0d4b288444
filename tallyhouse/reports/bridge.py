"""Revenue bridge: decompose year-over-year change into assortment, volume, price and discount effects."""

from pyspark.sql import DataFrame

from tallyhouse.functions.measures import to_money
from tallyhouse.functions.sql import aggregate, scalar_aggregate, with_sql_columns

MARKET_KEYS = ("year", "region", "category")


def compute_revenue_bridge(orders: DataFrame) -> DataFrame:
    """Return prior- and current-year revenue and five components that sum to the change.

    There is one row per year (except the first), region and category. Products sold in only one of the two
    years count as new or lost. For the others, the volume effect is the change in units times prior-year
    revenue per unit, the price effect is the change in list price times current-year units, and the discount
    effect is the residual, which includes later corrections. Effects are rounded to whole cents per product,
    without floating-point arithmetic.
    """
    yearly_sales = aggregate(
        with_sql_columns(orders, year="year(order_date)"),
        [*MARKET_KEYS, "product_name"],
        units="sum(quantity)",
        gross="sum(CAST(unit_price * 100 AS decimal(10,0)) * quantity)",
        net="sum(CAST(revenue * 100 AS decimal(12,0)))",
    )
    # Emit each row twice: as current-year sales (side 1) and as the next year's baseline (side 0).
    exploded = with_sql_columns(
        with_sql_columns(yearly_sales, side="explode(array(0, 1))"),
        year="year + 1 - side",
    )
    min_year, max_year = (
        scalar_aggregate(orders, f"year({agg_func}(order_date))")
        for agg_func in ("min", "max")
    )
    pivoted = aggregate(
        exploded.filter((exploded.year > min_year) & (exploded.year <= max_year)),
        [*MARKET_KEYS, "product_name"],
        **{
            f"{measure}_{side}": f"CAST(sum(IF(side = {side}, {measure}, NULL)) AS decimal(38,0))"
            for measure in ("units", "gross", "net")
            for side in (0, 1)
        },
    )
    effects = with_sql_columns(
        pivoted,
        volume=_rounded_division_sql("(units_1 - units_0) * net_0", "units_0"),
        price=_rounded_division_sql("gross_1 * units_0 - units_1 * gross_0", "units_0"),
    )
    return aggregate(
        effects,
        MARKET_KEYS,
        previous_revenue=to_money(_sum_cents_as_amount_sql("net_0")),
        revenue=to_money(_sum_cents_as_amount_sql("net_1")),
        new_products=to_money(
            _sum_cents_as_amount_sql("IF(net_0 IS NULL, net_1, NULL)")
        ),
        lost_products=to_money(
            _sum_cents_as_amount_sql("IF(net_1 IS NULL, -net_0, NULL)")
        ),
        **{
            f"{name}_effect": f"CAST({_sum_cents_as_amount_sql(cents_expr)} AS decimal(32,2))"
            for name, cents_expr in {
                "volume": "volume",
                "price": "price",
                "discount": "net_1 - net_0 - volume - price",
            }.items()
        },
    )


def _rounded_division_sql(numerator: str, denominator: str) -> str:
    """Build SQL that divides two integers, rounding half away from zero. The denominator must be positive."""
    adjusted = (
        f"(2 * ({numerator}) + IF({numerator} < 0, -{denominator}, {denominator}))"
    )
    return f"CAST(({adjusted} - {adjusted} % (2 * {denominator})) / (2 * {denominator}) AS decimal(38,0))"


def _sum_cents_as_amount_sql(cents_expr: str) -> str:
    return f"coalesce(sum({cents_expr}), 0) * 0.01"
