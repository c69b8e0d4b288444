"""Naive Bayes imputation of missing order segments from purchase, weekday and location features."""

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import calendar_months_between
from tallyhouse.functions.sql import aggregate, scalar_aggregate, with_sql_columns
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

# Maps each feature to its input expressions and its smoothing strength, as a pseudocount of orders.
# Category, discount and quantity are not independent, so they are combined into one feature.
FEATURES = {
    "purchase": ("category, discount, least(quantity, 10)", 3),
    "weekday": ("dayofweek(order_date)", 10),
    "place": ("region, state, city", 30),
}


def impute_segments(orders: DataFrame, test_months: int = 6) -> DataFrame:
    """Return a ``predicted_segment`` for orders with a null segment and for a holdout of the latest ``test_months``.

    Training computes one count per feature value and segment. No customer identifiers are used.
    """
    with_features = with_sql_columns(
        orders.withColumn("latest", scalar_aggregate(orders, "max(order_date)")),
        is_training=f"segment IS NOT NULL AND {calendar_months_between('order_date', 'latest')} >= {int(test_months)}",
        **{
            name: f"xxhash64('{name}', {input_exprs})"
            for name, (input_exprs, _) in FEATURES.items()
        },
    )
    segment_counts = materialize(_count_segments(with_features.filter("is_training")))
    targets = with_features.filter("NOT is_training").select(
        "order_id", "segment", *FEATURES
    )
    for name in FEATURES:
        feature_counts = segment_counts.filter(f"kind = '{name}'").selectExpr(
            f"clue AS {name}", f"counts AS {name}_counts"
        )
        targets = lookup(targets, feature_counts, [name], "left")
    segment_totals = scalar_aggregate(
        segment_counts.filter("kind = 'any'"), "first(counts)"
    )
    with_totals = with_sql_columns(
        targets.withColumn("totals", segment_totals),
        total="aggregate(map_values(totals), 0L, (a, b) -> a + b)",
    )
    segment_losses = f"transform(map_entries(totals), prior -> struct(-({_log_odds_expr()}) AS loss, prior.key AS segment))"
    best_segment = f"array_min({segment_losses}).segment"
    return with_totals.selectExpr(
        "order_id", "segment AS actual_segment", f"{best_segment} AS predicted_segment"
    )


def _count_segments(training: DataFrame) -> DataFrame:
    """Build a map from segment to order count for each feature value. The kind ``any`` counts all orders."""
    feature_structs = (
        f"struct('{kind}' AS kind, {value} AS clue)"
        for kind, value in [*zip(FEATURES, FEATURES), ("any", "0L")]
    )
    unpivoted = training.selectExpr(
        "segment", f"inline(array({', '.join(feature_structs)}))"
    )
    counts = aggregate(unpivoted, ["kind", "clue", "segment"], n="count(*)")
    return aggregate(
        counts,
        ["kind", "clue"],
        counts="map_from_entries(collect_list(struct(segment, n)))",
    )


def _log_odds_expr() -> str:
    """Build the score expression for the segment in ``prior``: its log prior plus a smoothed log lift per feature."""
    prior_probability = "prior.value / total"
    log_lifts = (
        f"ln(1 + coalesce(try_element_at({name}_counts, prior.key), 0) / ({smoothing} * {prior_probability}))"
        for name, (_, smoothing) in FEATURES.items()
    )
    return " + ".join([f"ln({prior_probability})", *log_lifts])
