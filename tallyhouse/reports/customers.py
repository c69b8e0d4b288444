"""Customer reports. Orders with a null customer ID are excluded."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import ORDER_MONTH, calendar_months_between
from tallyhouse.functions.measures import ORDER_COUNT, REVENUE, safe_divide
from tallyhouse.functions.sql import aggregate, scalar_aggregate, with_sql_columns
from tallyhouse.operators.ranking import exact_quantiles
from tallyhouse.sources.scratch import materialize

# The input expression for each score. Recency is negated so that higher is always better.
RFM_SCORE_INPUTS = {
    "r_score": "-recency_days",
    "f_score": "orders",
    "m_score": "revenue",
}


def summarize_customer_activity(orders: DataFrame) -> DataFrame:
    """Return each customer's order count, revenue and recency in days as of the table's latest order date."""
    customers = aggregate(
        orders.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        last_day="max(order_date)",
        orders=ORDER_COUNT,
        revenue=REVENUE,
    )
    as_of_date = scalar_aggregate(orders, "max(order_date)")
    return customers.select(
        "customer_id",
        F.datediff(as_of_date, "last_day").alias("recency_days"),
        "orders",
        "revenue",
    )


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value; ties get the same score.

    A customer ranks strictly above at least k/5 of all customers if and only if their value exceeds the
    k/5 quantile. Four quintile cutoffs per measure therefore avoid a global ranking of customers.
    """
    customers = materialize(summarize_customer_activity(orders))
    score_structs = ", ".join(
        f"struct('{score}' AS score, CAST({expr} AS decimal(22,2)) AS value)"
        for score, expr in RFM_SCORE_INPUTS.items()
    )
    quintiles = {f"cut_{k}": Fraction(k, 5) for k in range(1, 5)}
    cutoffs_df = exact_quantiles(
        customers.selectExpr(f"inline(array({score_structs}))"),
        "value",
        quintiles,
        ["score"],
    )
    cutoffs = {
        row.score: [row[name] for name in quintiles] for row in cutoffs_df.collect()
    }

    def build_score_sql(score: str) -> str:
        return " + ".join(
            [
                "1",
                *(
                    f"int({RFM_SCORE_INPUTS[score]} > {cutoff:f})"
                    for cutoff in cutoffs.get(score, [])
                ),
            ]
        )

    return with_sql_columns(
        customers, **{score: build_score_sql(score) for score in RFM_SCORE_INPUTS}
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Return active customers, retention and revenue by acquisition month and months since acquisition."""
    with_month = with_sql_columns(
        orders.filter("customer_id IS NOT NULL"), month=ORDER_MONTH
    )
    monthly_activity = aggregate(with_month, ["customer_id", "month"], revenue=REVENUE)
    with_cohort = with_sql_columns(
        monthly_activity, cohort_month="min(month) OVER (PARTITION BY customer_id)"
    )
    with_age = with_sql_columns(
        with_cohort, months_since=calendar_months_between("cohort_month", "month")
    )
    cohort_totals = aggregate(
        with_age,
        ["cohort_month", "months_since"],
        active_customers="count(*)",
        revenue=REVENUE,
    )
    with_cohort_size = with_sql_columns(
        cohort_totals,
        cohort_size="first(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_since)",
    )
    return with_cohort_size.selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        f"{safe_divide('active_customers', 'cohort_size')} AS retention",
        "revenue",
    )
