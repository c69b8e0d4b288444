"""Entry points that run the reports on the order table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports import bridge, customers, estimates, trends
from tallyhouse.sources.datasets import read_dataset, read_orders, write_dataset
from tallyhouse.sources.scratch import make_unique_path


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month growth, year-over-year growth and year-to-date revenue per region."""
    return trends.compute_revenue_growth(read_orders(spark, data_dir))


def rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per region with rolling revenue and active customer counts."""
    return trends.compute_rolling_sales(read_orders(spark, data_dir))


def shipping_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from order to shipment per month, region and category."""
    return trends.summarize_shipping_delays(read_orders(spark, data_dir))


def discount_band_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, margin and loss-making orders per category and discount band."""
    return trends.summarize_discount_bands(read_orders(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each customer."""
    return customers.compute_rfm_scores(read_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by monthly acquisition cohort."""
    return customers.compute_cohort_retention(read_orders(spark, data_dir))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly customer sketches and use them to estimate monthly, yearly and all-time distinct customers."""
    sketches = write_dataset(
        estimates.build_customer_sketches(read_orders(spark, data_dir)),
        make_unique_path(spark, "customer-sketches"),
    )
    return estimates.estimate_distinct_customers(sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per year, region and category."""
    return estimates.estimate_order_value_quantiles(read_orders(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for roughly 0.5% or more of a region's orders."""
    return estimates.find_heavy_hitters(read_orders(spark, data_dir))


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a weighted 1% sample of the orders, stratified by region and category."""
    return write_dataset(
        estimates.draw_stratified_sample(read_orders(spark, data_dir)),
        make_unique_path(spark, "order-sample"),
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose yearly revenue change per region and category into assortment, volume, price and discount effects."""
    return bridge.compute_revenue_bridge(read_orders(spark, data_dir))
