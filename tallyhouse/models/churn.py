"""Churn prediction: each customer's risk of placing no order within the prediction horizon.

Features are computed as of a cutoff one horizon before the latest order, so scores can be backtested against
actual outcomes. Training features are taken one horizon before that, with labels known by the cutoff.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate, scalar_aggregate, with_sql_columns
from tallyhouse.sources.scratch import materialize

FEATURES = {
    "log_recency": "ln(1 + recency_days)",
    "log_tenure": "ln(1 + tenure_days)",
    "log_visits": "ln(visits)",
    "log_recent_visits": "ln(1 + recent_visits)",
    "log_year_visits": "ln(1 + year_visits)",
    # Estimated number of missed visits, based on the customer's usual visit frequency.
    "log_overdue": "ln(1 + double(recency_days) * visits / (tenure_days - recency_days + 90))",
}

# Predictions are shrunk towards a recency baseline, weighted as this many minority-class examples.
RECENCY_EXAMPLES = 50


def predict_churn_risk(
    orders: DataFrame, horizon_days: int = 180, backtest: bool = True
) -> DataFrame:
    """Return ``recency_days``, ``risk`` and the ``churned`` outcome for each customer known at the cutoff.

    If ``backtest`` is false, the cutoff is the latest order date and ``churned`` is null, as it is not yet known.
    """
    features = materialize(
        _build_customer_features(orders, horizon_days, horizon_days if backtest else 0)
    )
    examples = features.filter("is_example")
    (minority_count,) = examples.selectExpr(
        "least(count_if(churned), count_if(NOT churned))"
    ).first()
    model_weight = minority_count / (minority_count + RECENCY_EXAMPLES)
    baseline_expr = f"double(recency_days) / (recency_days + {horizon_days})"
    risk_expr = f"{model_weight!r}D * {_fit_logistic_model(examples) if minority_count else 0} + {1 - model_weight!r}D * {baseline_expr}"
    return features.filter("NOT is_example").selectExpr(
        "customer_id",
        "recency_days",
        f"{'churned' if backtest else 'boolean(NULL)'} AS churned",
        f"{risk_expr} AS risk",
    )


def _build_customer_features(
    orders: DataFrame, horizon_days: int, cutoff_days_ago: int
) -> DataFrame:
    """Compute each customer's features at the cutoff (for scoring) and one horizon earlier (for training)."""
    visits = (
        orders.filter("customer_id IS NOT NULL")
        .select("customer_id", "order_date")
        .distinct()
    )
    with_days_ago = visits.withColumn(
        "days_ago",
        F.datediff(scalar_aggregate(orders, "max(order_date)"), "order_date"),
    )
    snapshot_visits = with_sql_columns(
        with_days_ago, is_example="explode(array(false, true))"
    )
    with_age = with_sql_columns(
        snapshot_visits,
        age=f"days_ago - {cutoff_days_ago} - IF(is_example, {horizon_days}, 0)",
    )
    customer_stats = aggregate(
        with_age,
        ["customer_id", "is_example"],
        recency_days="min(IF(age >= 0, age, NULL))",
        tenure_days="max(age)",
        visits="count_if(age >= 0)",
        recent_visits=f"count_if(age >= 0 AND age < {horizon_days})",
        year_visits="count_if(age >= 0 AND age < 365)",
        churned=f"count_if(age < 0 AND age >= {-horizon_days}) = 0",
    )
    return with_sql_columns(customer_stats.filter("visits > 0"), **FEATURES)


def _fit_logistic_model(examples: DataFrame) -> str:
    """Fit a logistic regression on ``churned`` and return it as a SQL expression. Both classes must be present."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    training = assembler.transform(with_sql_columns(examples, label="double(churned)"))
    model = LogisticRegression(regParam=0.005, maxIter=25, tol=1e-4).fit(training)
    terms = (
        f"({float(weight)!r}D) * {name}"
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return f"1 / (1 + exp(-(({model.intercept!r}D) + {' + '.join(terms)})))"
