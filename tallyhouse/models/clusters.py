"""K-means clustering of customers on recency, frequency and monetary (RFM) features."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aggregate, with_sql_columns
from tallyhouse.reports.customers import summarize_customer_activity
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import Scratch, materialize

Point = list[float]

RFM_FEATURES = {
    "r": "ln(1 + recency_days)",
    "f": "ln(orders)",
    "m": "ln(1 + greatest(revenue, 0))",
}


def cluster_customers(orders: DataFrame, k: int = 5, num_runs: int = 4) -> DataFrame:
    """Assign each customer a ``cluster``, numbered in descending order of spending.

    Centroids are fitted on the distinct feature vectors, weighted by customer count, and the lowest-cost model
    of ``num_runs`` initializations is kept. Each customer is then assigned to the nearest centroid.
    """
    customers = materialize(summarize_customer_activity(orders))
    features = _standardize(with_sql_columns(customers, **RFM_FEATURES))
    with Scratch(orders.sparkSession) as scratch:
        centroids = _fit_centres(scratch, features, k, num_runs)
    with_distances = with_sql_columns(
        features, distances=f"array({', '.join(map(_squared_distance, centroids))})"
    )
    return with_distances.selectExpr(
        *customers.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS cluster",
    )


def _squared_distance(centroid: Point) -> str:
    return " + ".join(
        f"pow({name} - ({value!r}D), 2)" for name, value in zip(RFM_FEATURES, centroid)
    )


def _standardize(features: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    moments = features.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in RFM_FEATURES)
    ).first()
    scaled_exprs = {
        name: f"({name} - ({mean!r}D)) / {stddev!r}D" if stddev else "0D"
        for name, (mean, stddev) in zip(RFM_FEATURES, moments)
    }
    return with_sql_columns(features, **scaled_exprs)


def _fit_centres(
    scratch: Scratch, features: DataFrame, k: int, num_runs: int
) -> list[Point]:
    points = with_sql_columns(features, point=f"array({', '.join(RFM_FEATURES)})")
    weighted_points = scratch.materialize(
        aggregate(points, ["point"], weight="double(count(*))")
    )
    if len(first_rows := weighted_points.take(k + 1)) <= k:
        return _sort_by_spending(
            [row.point for row in first_rows] or [[0.0] * len(RFM_FEATURES)]
        )
    training = weighted_points.select(
        array_to_vector("point").alias("features"), "weight"
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed, weightCol="weight", initSteps=3, maxIter=100, tol=0.01
        ).fit(training)

    models = run_concurrently(
        scratch.spark, *(partial(fit, seed) for seed in range(num_runs))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return _sort_by_spending(
        [centroid.tolist() for centroid in best_model.clusterCenters()]
    )


def _sort_by_spending(centroids: list[Point]) -> list[Point]:
    return sorted(centroids, key=lambda centroid: centroid[::-1], reverse=True)
