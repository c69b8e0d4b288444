"""Entry points that run the data quality reports on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.quality import audit, copies, feed, orders
from tallyhouse.sources.datasets import read_dataset, read_feed, read_orders


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid and invalid row counts and the pass rate for each file."""
    return feed.summarize_validation(read_feed(spark, data_dir))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate and redelivered orders for each file."""
    return feed.summarize_duplicates(read_feed(spark, data_dir))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected rows by reason, with the first example of each."""
    return feed.summarize_rejection_reasons(read_feed(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how many values the cleaning step fixes in each feed column."""
    return feed.profile_columns(read_feed(spark, data_dir))


def load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of files and rows loaded per day."""
    return audit.daily_totals(read_dataset(spark, data_dir, "etl_runs"))


def file_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current load status of each file in the audit log."""
    return audit.file_status(read_dataset(spark, data_dir, "etl_runs"))


def order_table_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored orders that violate each table constraint, including unique keys."""
    return orders.count_constraint_violations(read_orders(spark, data_dir))


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose amounts are inconsistent with one another."""
    return orders.find_amount_mismatches(read_orders(spark, data_dir))


def late_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each month's revenue comes from late-arriving orders."""
    return orders.summarize_late_orders(read_orders(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose price is an outlier for their product."""
    return orders.find_price_outliers(read_orders(spark, data_dir))


def reconcile_order_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that differ between the restored copy and the order table, with the revenue impact."""
    return copies.reconcile_copy(
        read_orders(spark, data_dir), read_dataset(spark, data_dir, "restored_orders")
    )


def restored_table_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the restored copy that violate each order table constraint."""
    return orders.count_constraint_violations(
        read_dataset(spark, data_dir, "restored_orders")
    )
