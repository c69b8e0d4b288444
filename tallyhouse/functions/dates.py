"""Date expressions that are independent of the session time zone."""

ORDER_YEAR = "year(order_date)"
ORDER_MONTH_NUMBER = "month(order_date)"
ORDER_MONTH = "trunc(order_date, 'month')"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def year_month(date: str) -> str:
    """Encode a date's year and month as an integer such as 202403."""
    return f"(year({date}) * 100 + month({date}))"


def calendar_months_between(start_date: str, end_date: str) -> str:
    """Count the calendar months from ``start_date`` to ``end_date``, ignoring the day of the month."""
    return f"((year({end_date}) - year({start_date})) * 12 + month({end_date}) - month({start_date}))"
