"""Initialize a store and maintain its dimension tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import literal, union_by_name
from tallyhouse.operators import dimensions
from tallyhouse.plans.refresh import follow_products
from tallyhouse.quality.orders import count_constraint_violations
from tallyhouse.schema import to_ddl
from tallyhouse.session import run_concurrently
from tallyhouse.sources.filesystem import exact_path
from tallyhouse.sources.store import Draft, Snapshot, Store
from tallyhouse.sources.tables import CORE_TABLES, REGIONS, SALES, Table


def initialize(store: Store) -> Snapshot:
    """Create any missing tables and seed the standard regions. Safe to run on a store in use."""
    draft = store.begin()
    create_jobs = [
        partial(draft.create, table) for table in CORE_TABLES if table is not REGIONS
    ]
    run_concurrently(store.spark, partial(_add_missing_regions, draft), *create_jobs)
    return draft.commit()


def adopt(store: Store, paths: Mapping[Table, str]) -> Snapshot:
    """Register trusted external Parquet data as tables, without copying or ever modifying it."""
    draft = store.begin()
    for table, path in paths.items():
        draft.adopt(table, path)
    return draft.commit()


def adopt_orders(store: Store, path: str) -> Snapshot:
    """Register external Parquet data as the orders table after validating it against the table's constraints."""
    orders = store.spark.read.schema(to_ddl(SALES.types)).parquet(exact_path(path))
    if (
        violations := count_constraint_violations(orders)
        .filter("violations > 0")
        .collect()
    ):
        details = ", ".join(
            f"{row.column_name} ({row.rule}): {row.violations}" for row in violations
        )
        raise ValueError(
            f"{path} has rows that break the order table's constraints: {details}"
        )
    return adopt(store, {SALES: path})


def seed_regions(store: Store) -> Snapshot:
    """Insert any missing standard regions into the region dimension."""
    draft = store.begin()
    _add_missing_regions(draft)
    return draft.commit()


def _add_missing_regions(draft: Draft) -> None:
    regions = draft.base.read(REGIONS)
    missing = dimensions.missing_regions(regions)
    if not draft.base.has(REGIONS) or not missing.isEmpty():
        draft.replace(REGIONS, regions.unionByName(missing))


def refresh_products(store: Store) -> Snapshot:
    """Upsert every sold product into the product dimension, using the labels and cost from its latest order.

    After the first call, the dimension is refreshed whenever the summaries are.
    """
    draft = store.begin()
    follow_products(draft, draft.so_far())
    return draft.commit()


def row_counts(snapshot: Snapshot) -> DataFrame:
    """Return the row count of each core table, read from storage."""
    return union_by_name(
        snapshot.scan(table).selectExpr(
            f"{literal(table.name)} AS relation", "count(*) AS row_count"
        )
        for table in CORE_TABLES
    )
