"""Monthly revenue forecasts per region and category.

A few large orders can dominate revenue, so trend and seasonality are estimated from order counts instead.
A forecast is the product of the series' baseline monthly revenue, the overall order growth, the global
seasonal factor for the calendar month, and a series-specific seasonal adjustment.

The full history is used, with exponentially decaying weights. Each factor is a ratio of observed to expected orders,
shrunk towards 1, so a short or sparse history degrades smoothly to a flat mean. The shrinkage of the series-specific
adjustment is estimated from the months before the forecast, using the between-series variance beyond sampling noise.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import ORDER_MONTH, calendar_months_between
from tallyhouse.functions.measures import ORDER_COUNT, REVENUE, to_money
from tallyhouse.functions.sql import aggregate, scalar_aggregate, with_sql_columns
from tallyhouse.sources.scratch import materialize

SERIES_KEYS = ("region", "category")

# The weight of a month relative to the same month a year later.
YEAR_WEIGHT = 0.7

# Pseudocount that shrinks the growth and global seasonal factors towards 1.
PRIOR_ORDERS = 1

# Exponent that damps growth when it is extrapolated.
DAMPING = 0.8


def forecast_revenue(orders: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast the next ``horizon`` months and backtest on a holdout of the latest ``horizon`` months."""
    with_month = with_sql_columns(orders, month=ORDER_MONTH)
    monthly_totals = materialize(
        aggregate(
            with_month, [*SERIES_KEYS, "month"], orders=ORDER_COUNT, revenue=REVENUE
        )
    )
    grid = _with_yoy_growth(_build_forecast_grid(monthly_totals, horizon))
    forecasts = with_sql_columns(
        _with_seasonality(grid).filter("months_back <= 0"),
        forecast=f"coalesce(level, 0) * pow(growth, {DAMPING} * -months_back / 12) * common_season * own_season",
    )
    actual_expr = f"IF(kind = 'test', {to_money('revenue')}, NULL) AS actual"
    return forecasts.selectExpr(*SERIES_KEYS, "month", "kind", actual_expr, "forecast")


def _build_forecast_grid(monthly_totals: DataFrame, horizon: int) -> DataFrame:
    """Build a zero-filled grid of series and months through the horizon, for both the backtest and the forecast.

    ``months_back`` counts back from the first forecast month. Only earlier months have a nonzero ``weight``.
    """
    date_range = scalar_aggregate(
        monthly_totals, "struct(min(month) AS first, max(month) AS last)"
    )
    series_by_kind = with_sql_columns(
        monthly_totals.select(*SERIES_KEYS).distinct().withColumn("span", date_range),
        kind="explode(array('test', 'future'))",
    )
    origins = with_sql_columns(
        series_by_kind,
        origin=f"add_months(span.last, IF(kind = 'test', {1 - horizon}, 1))",
    )
    offsets_expr = f"explode(sequence({1 - horizon}, greatest(int({calendar_months_between('span.first', 'origin')}), 0)))"
    grid = with_sql_columns(
        with_sql_columns(origins, months_back=offsets_expr),
        month="add_months(origin, -months_back)",
    )
    return with_sql_columns(
        grid.join(monthly_totals, [*SERIES_KEYS, "month"], "left"),
        orders="coalesce(orders, 0)",
        revenue="coalesce(revenue, 0)",
        weight=f"IF(months_back > 0, pow({YEAR_WEIGHT}, months_back / 12), 0D)",
    )


def _with_yoy_growth(grid: DataFrame) -> DataFrame:
    """Add the year-over-year ``growth`` in total orders, using only months that have a prior-year value."""
    with_prior_year = with_sql_columns(
        grid,
        year_before=f"lag(orders, 12) OVER (PARTITION BY kind, {', '.join(SERIES_KEYS)} ORDER BY month)",
    )
    current, previous = (
        _window_sum(f"IF(year_before IS NULL, 0, weight * {name})")
        for name in ("orders", "year_before")
    )
    return with_sql_columns(
        with_prior_year,
        growth=f"({current} + {PRIOR_ORDERS}) / ({previous} + {PRIOR_ORDERS})",
    )


def _with_seasonality(grid: DataFrame) -> DataFrame:
    """Add the revenue ``level`` at the forecast origin, the global ``common_season`` and per-series ``own_season``."""
    # Exposure is the weight adjusted for growth relative to the origin, so older months count as lower-volume ones.
    with_exposure = with_sql_columns(
        grid,
        calendar_month="month(month)",
        exposure="weight * pow(growth, -months_back / 12)",
    )
    series_month_keys = (*SERIES_KEYS, "calendar_month")
    grand_total, month_total, series_total = (
        _window_sum("weight * orders", *keys)
        for keys in ((), ("calendar_month",), SERIES_KEYS)
    )
    expected_month_total = f"{grand_total} * try_divide({_window_sum('exposure', 'calendar_month')}, {_window_sum('exposure')})"
    seasonal_stats = with_sql_columns(
        with_exposure,
        level=f"try_divide({_window_sum('weight * revenue', *SERIES_KEYS)}, {_window_sum('exposure', *SERIES_KEYS)})",
        common_season=f"({month_total} + {PRIOR_ORDERS}) / (coalesce({expected_month_total}, 0) + {PRIOR_ORDERS})",
        seen=_window_sum("weight * orders", *series_month_keys),
        expected=f"{month_total} * try_divide({series_total}, {grand_total})",
        chance=_window_sum("weight * weight * orders", *series_month_keys),
    )
    # Use the latest twelve months so that each (series, calendar month) pair is counted once.
    excess_variance, scale = (
        _window_sum(f"IF(months_back BETWEEN 1 AND 12, {term}, 0)")
        for term in ("pow(seen - expected, 2) - chance", "pow(expected, 2)")
    )
    with_variance = with_sql_columns(
        seasonal_stats, variance=f"greatest(try_divide({excess_variance}, {scale}), 0)"
    )
    return with_sql_columns(
        with_variance,
        own_season="coalesce((1 + variance * seen) / (1 + variance * expected), 1)",
    )


def _window_sum(expr: str, *partition_keys: str) -> str:
    """Build a window sum expression. Partitions hold one row per series and month, regardless of order volume."""
    return f"sum({expr}) OVER (PARTITION BY {', '.join(('kind', *partition_keys))})"
