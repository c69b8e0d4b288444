"""Entry points that run the write jobs against the datasets in a data directory.

The input datasets are never modified. Each job creates a new store in the shared checkpoint directory,
initializes it from the datasets, and returns results read back from that store.
"""

from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate, literal, union_by_name
from tallyhouse.operators.ranking import last_id
from tallyhouse.operators.validation import Rules
from tallyhouse.plans import drift, layout, load, merge, migrate, refresh, repair, setup
from tallyhouse.plans.layout import Slice
from tallyhouse.plans.merge import merge_staged
from tallyhouse.schema import ORDER_COLUMNS
from tallyhouse.sources.datasets import (
    dataset_path,
    read_dataset,
    read_feed,
    read_orders,
    read_staged,
)
from tallyhouse.sources.scratch import make_unique_path
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import (
    AUDIT_LOG,
    MONTHLY_SUMMARY,
    PRODUCT_SUMMARY,
    PRODUCTS,
    REGIONS,
    SALES,
    Table,
)

DATASET_BY_TABLE = {
    SALES: "stored_orders",
    PRODUCTS: "product_catalog",
    REGIONS: "sales_regions",
    AUDIT_LOG: "etl_runs",
}


def new_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a store with the given tables initialized from the datasets in ``data_dir``."""
    store = Store(spark, make_unique_path(spark, "store"))
    setup.adopt(
        store,
        {table: dataset_path(data_dir, DATASET_BY_TABLE[table]) for table in tables},
    )
    return store


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the orders table and return the table."""
    run = load.load_feed(new_store(spark, data_dir, SALES), read_feed(spark, data_dir))
    return run.snapshot.read(SALES).selectExpr(*ORDER_COLUMNS)


def load_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the orders table and return the refreshed monthly summary."""
    return load.load_feed(
        new_store(spark, data_dir, SALES), read_feed(spark, data_dir)
    ).snapshot.read(MONTHLY_SUMMARY)


def load_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the orders table and return the stored report of rejected rows."""
    run = load.load_feed(new_store(spark, data_dir, SALES), read_feed(spark, data_dir))
    return run.rejected_rows().select("source_file", "row_num", "order_id", "error")


def repair_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, reprocess the rejected records with three extra date formats, and return their outcomes."""
    store = new_store(spark, data_dir, SALES)
    load.load_feed(store, read_feed(spark, data_dir))
    return repair.repair_rejected(
        store, Rules(extra_date_formats=("yyyy/M/d", "yyyyMMdd", "d/M/yyyy"))
    )


def load_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files not recorded as loaded in the audit log, and return row counts for each file."""
    run = load.load_feed(
        new_store(spark, data_dir, SALES, AUDIT_LOG),
        read_feed(spark, data_dir),
        pending_only=True,
    )
    return run.audit_rows().selectExpr(
        "source_file",
        "rows_inserted",
        "rows_loaded - rows_inserted AS rows_updated",
        "rows_rejected",
    )


def bootstrap_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize an empty store, run the initial load, and return the row count of each core table."""
    store = new_store(spark, data_dir)
    setup.initialize(store)
    return setup.row_counts(load.load_feed(store, read_feed(spark, data_dir)).snapshot)


def upsert_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged batches into the orders table and return the table."""
    return (
        merge_staged(new_store(spark, data_dir, SALES), read_staged(spark, data_dir))
        .read(SALES)
        .selectExpr(*ORDER_COLUMNS)
    )


def withdraw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged batches, withdraw the one with the most orders, and return those orders' current state."""
    store = new_store(spark, data_dir, SALES)
    staged = read_staged(spark, data_dir)
    baseline = store.latest()
    merge_staged(store, staged)
    batch_sizes = aggregate(staged, ["source_file"], orders="count(DISTINCT order_id)")
    largest_batch = batch_sizes.orderBy(F.desc("orders"), "source_file").first()
    return merge.withdraw_batch(
        store, staged, largest_batch.source_file if largest_batch else "", baseline
    )


def row_metadata(
    spark: SparkSession,
    data_dir: str,
    load_time: datetime = datetime(2025, 8, 1, tzinfo=UTC),
) -> DataFrame:
    """Merge the staged batches at ``load_time`` and return every order's id and creation time."""
    merged = merge_staged(
        new_store(spark, data_dir, SALES), read_staged(spark, data_dir), load_time
    )
    return merged.scan(SALES).selectExpr(
        "order_id", "first_file IS NOT NULL AS is_new", "id", "created_at"
    )


def refresh_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both summaries, merge the staged batches, refresh the summaries, and return the product summary."""
    store = new_store(spark, data_dir, SALES)
    refresh.refresh_summaries(store)
    merge_staged(store, read_staged(spark, data_dir))
    return refresh.refresh_summaries(store).read(PRODUCT_SUMMARY)


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last staged batch separately and return the incrementally updated monthly summary."""
    store = new_store(spark, data_dir, SALES)
    staged = read_staged(spark, data_dir)
    is_last_batch = (
        F.col("source_file") == staged.selectExpr("max(source_file)").first()[0]
    )
    merge_staged(store, staged.filter(~is_last_batch), with_summaries=True)
    return merge_staged(store, staged.filter(is_last_batch), with_summaries=True).read(
        MONTHLY_SUMMARY
    )


def summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summaries, merge the staged batches without a refresh, and return the stale groups."""
    store = new_store(spark, data_dir, SALES)
    refresh.rebuild_derived(store)
    return drift.detect_drift(merge_staged(store, read_staged(spark, data_dir)))


def refresh_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the product dimension, merge the staged batches, and return the incrementally updated dimension."""
    store = new_store(spark, data_dir, SALES, PRODUCTS)
    setup.refresh_products(store)
    merge_staged(store, read_staged(spark, data_dir))
    return setup.refresh_products(store).read(PRODUCTS).drop("created_at")


def seed_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the missing standard regions and return the dimension, with the added rows flagged."""
    regions = setup.seed_regions(new_store(spark, data_dir, REGIONS)).read(REGIONS)
    return regions.withColumn(
        "added", F.col("id") > last_id(read_dataset(spark, data_dir, "sales_regions"))
    )


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the product dimension from the orders and return it, with new products flagged."""
    products = setup.refresh_products(new_store(spark, data_dir, SALES, PRODUCTS)).read(
        PRODUCTS
    )
    is_new = F.col("id") > last_id(read_dataset(spark, data_dir, "product_catalog"))
    return products.drop("created_at").withColumn("is_new", is_new)


def sales_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders table in its storage layout and return totals for one slice per supported access pattern."""
    orders = layout.store_orders(
        new_store(spark, data_dir), read_orders(spark, data_dir)
    ).scan(SALES)
    date_range = {"first_day": date(2024, 3, 15), "last_day": date(2024, 4, 14)}
    customer_id = (
        aggregate(orders, [], least="coalesce(min(customer_id), '')").collect()[0].least
    )
    slices = {
        "date": Slice(**date_range),
        "region": Slice(region="West"),
        "category": Slice(category="Furniture"),
        "sub_category": Slice(sub_category="Lamps"),
        "customer": Slice(customer_id=customer_id),
        "segment": Slice(segment="Corporate"),
        "date_region": Slice(**date_range, region="West"),
        "date_category": Slice(**date_range, category="Furniture"),
    }
    return layout.slice_totals(
        {name: layout.select(orders, slice_spec) for name, slice_spec in slices.items()}
    )


def adopt_restored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the restored copy as the orders table of an empty store and return each row's outcome."""
    dump = read_dataset(spark, data_dir, "restored_orders")
    return migrate.dump_outcomes(migrate.import_dump(new_store(spark, data_dir), dump))
