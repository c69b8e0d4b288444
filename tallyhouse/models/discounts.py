"""Log-linear regression of order quantity on discount."""

from pyspark.sql import DataFrame

from tallyhouse.functions.measures import ORDER_COUNT
from tallyhouse.functions.sql import aggregate

GROUP_KEYS = ("category", "sub_category", "segment")


def fit_discount_response(orders: DataFrame) -> DataFrame:
    """Fit ``ln(quantity) = intercept + slope * discount`` by least squares per sub-category and segment.

    The fit needs only moments, which each task can partially aggregate. A group with a constant discount gets
    null estimates. Otherwise, a group with a constant quantity gets a zero slope and a null ``r_squared``.
    """
    observations = orders.selectExpr(
        *GROUP_KEYS, "double(discount) AS x", "ln(quantity) AS y"
    )
    regression_stats = aggregate(
        observations,
        GROUP_KEYS,
        orders=ORDER_COUNT,
        x_varies="min(x) < max(x)",
        y_varies="min(y) < max(y)",
        mean_x="avg(x)",
        mean_y="avg(y)",
        slope="IF(min(y) < max(y), regr_slope(y, x), 0)",
        r_squared="regr_r2(y, x)",
    )

    def build_estimate_expr(expr: str, is_defined: str, alias: str) -> str:
        return f"CASE WHEN NOT ({is_defined}) THEN NULL WHEN abs({expr}) < 1e-9 THEN 0D ELSE {expr} END AS {alias}"

    return regression_stats.selectExpr(
        *GROUP_KEYS,
        "orders",
        build_estimate_expr("mean_y - slope * mean_x", "x_varies", "intercept"),
        build_estimate_expr("slope", "x_varies", "slope"),
        build_estimate_expr("r_squared", "x_varies AND y_varies", "r_squared"),
    )
