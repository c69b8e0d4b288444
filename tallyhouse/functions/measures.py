"""Sales measures shared by all reports and summaries."""


def rounded_ratio(numerator: str, denominator: str, places: int, precision: int) -> str:
    """Divide two decimals and round once, half away from zero; null for a zero denominator.

    Decimal division already rounds, and double rounding can be off by one in the last digit. The remainder
    beyond one extra decimal place is therefore subtracted first, which makes the division exact.
    """
    scaled = f"({numerator}) * {10 ** (places + 1)}"
    divisor = f"nullif({denominator}, 0)"
    quotient = f"({scaled} - {scaled} % {divisor}) / {divisor}"
    return f"CAST({quotient} * 0.{'0' * places}1 AS decimal({precision},{places}))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Compute an unrounded ratio as a double; null for a zero denominator."""
    return f"try_divide(double({numerator}), double({denominator}))"


def margin_pct(profit: str, revenue: str) -> str:
    """Compute profit as a percentage of revenue, rounded to two decimal places."""
    return rounded_ratio(f"{profit} * 100", revenue, places=2, precision=29)


def to_money(amount: str) -> str:
    """Cast an amount to the decimal type used for monetary totals."""
    return f"CAST({amount} AS decimal(22,2))"


# order_id is the table's unique key, so the row count equals the distinct order count and avoids a shuffle by id.
ORDER_COUNT = "count(*)"
CUSTOMER_COUNT = "count(DISTINCT customer_id)"
UNITS = "sum(quantity)"
REVENUE = to_money("sum(revenue)")
PROFIT = to_money("sum(profit)")
MARGIN = safe_divide(PROFIT, REVENUE)
MARGIN_PCT = margin_pct(PROFIT, REVENUE)
MEAN_DISCOUNT = safe_divide("sum(discount)", ORDER_COUNT)
MEAN_DISCOUNT_PCT = rounded_ratio(
    "sum(discount) * 100", ORDER_COUNT, places=1, precision=5
)
