"""Entry points that run each model on the orders table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    baskets,
    churn,
    clusters,
    discounts,
    forecast,
    identity,
    product_names,
    recommendations,
    segments,
)
from tallyhouse.sources.datasets import read_dataset, read_orders


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how quantity responds to discount, per sub-category and segment."""
    return discounts.fit_discount_response(read_orders(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue per region and category six months ahead, with a backtest on the latest six months."""
    return forecast.forecast_revenue(read_orders(spark, data_dir))


def customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn risk (no order in 180 days) along with the actual outcome."""
    return churn.predict_churn_risk(read_orders(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by recency, frequency and revenue."""
    return clusters.cluster_customers(read_orders(spark, data_dir))


def segment_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing order segments, holding out the latest six months for evaluation."""
    return segments.impute_segments(read_orders(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customer ids that belong to the same buyer."""
    return identity.identity_groups(read_orders(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs and triples of products that are frequently bought together on the same day."""
    return baskets.find_frequent_itemsets(read_orders(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, holding out the last 90 days for evaluation."""
    return recommendations.recommend(read_orders(spark, data_dir))


def product_name_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product name in the orders to its catalog product."""
    return product_names.consolidate_names(
        read_orders(spark, data_dir), read_dataset(spark, data_dir, "product_catalog")
    )


def consolidated_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and profit per product across all spelling variants."""
    return product_names.consolidated_totals(
        product_name_consolidation(spark, data_dir)
    )


def phone_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each manually entered product name in the phone orders to its catalog product."""
    return product_names.consolidate_names(
        read_dataset(spark, data_dir, "phone_orders"),
        read_dataset(spark, data_dir, "product_catalog"),
    )
