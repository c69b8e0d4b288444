"""Table definitions for the store."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from tallyhouse import schema
from tallyhouse.functions.dates import to_utc_date


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and physical layout.

    ``bookkeeping`` columns are internal to the jobs that maintain the table and are hidden from readers.
    Growing tables are partitioned by the month of ``month_of``, so that jobs can append to them or
    rewrite individual partitions.
    """

    name: str
    types: Mapping[str, str]
    bookkeeping: Mapping[str, str] = field(default_factory=dict)
    month_of: str | None = None
    sort_by: tuple[str, ...] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def stored_types(self) -> dict[str, str]:
        """The types of all stored columns, including bookkeeping columns."""
        return {**self.types, **self.bookkeeping}


# Month partitions allow pruning by date. Within a load's files, sorting and small pages enable data skipping on
# dimension columns through Parquet statistics, and the Bloom filter skips row groups without a given customer.
# ``plans.layout`` further optimizes the layout across the whole table.
SALES = Table(
    "sales",
    schema.STORED_TYPES,
    bookkeeping={"first_file": "string", "last_file": "string"},
    month_of="order_date",
    sort_by=("region", "category", "sub_category", "segment", "order_date"),
    write_options={
        "parquet.page.row.count.limit": "4096",
        "parquet.bloom.filter.enabled#customer_id": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    },
)

# Later files that redelivered an order unchanged. Tracking them separately avoids rewriting the wide order row.
CONFIRMATIONS = Table(
    "order_confirmations",
    {"order_id": "string", "order_date": "date", "last_file": "string"},
    month_of="order_date",
    sort_by=("order_id",),
)

# Change data for a single merge: the pre-image (sign -1) and post-image (sign 1) of each changed order.
ORDER_CHANGES = Table(
    "order_changes",
    {
        "sign": "int",
        **{
            name: schema.ORDER_TYPES[name]
            for name in schema.DERIVED_TABLE_SOURCE_COLUMNS
        },
    },
)

PRODUCTS = Table("products", schema.PRODUCT_TYPES)

# The latest order for each product sold, which supplies the product dimension's attributes and cost.
LATEST_ORDERS = Table(
    "product_latest_orders",
    {
        name: schema.ORDER_TYPES[name]
        for name in ("product_name", *schema.PRODUCT_SOURCE_COLUMNS)
    },
)

REGIONS = Table("regions", schema.REGION_TYPES)

# One row per file load attempt. For CSV files, it also records the version read and the cause of any failure.
AUDIT_LOG = Table(
    "etl_runs",
    {
        **schema.AUDIT_TYPES,
        "rows_inserted": "bigint",
        "cause": "string",
        "file_bytes": "bigint",
        "file_digest": "string",
    },
    bookkeeping={"stamp": "string"},
    month_of=to_utc_date("run_at"),
    sort_by=("source_file",),
)

# Files redelivered with the same content as their last load. Recording their new stamps avoids rereading them.
UNCHANGED_DELIVERIES = Table(
    "unchanged_deliveries",
    {
        "run_at": "timestamp",
        "source_file": "string",
        "file_bytes": "bigint",
        "stamp": "string",
    },
    month_of=to_utc_date("run_at"),
    sort_by=("source_file",),
)

# Records rejected during each file's latest successful load.
REJECTED_ROWS = Table(
    "rejected_rows",
    {
        "run_at": "timestamp",
        "source_file": "string",
        "row_num": "bigint",
        "order_id": "string",
        "error": "string",
        "absent_columns": "array<string>",
        "cells": f"struct<{schema.to_ddl(dict.fromkeys(schema.ORDER_COLUMNS, 'string'))}>",
    },
    month_of=to_utc_date("run_at"),
    sort_by=schema.RECORD_KEY,
)

MONTHLY_SUMMARY = Table(
    "mv_monthly_revenue",
    {
        "month": "date",
        "region": "string",
        "category": "string",
        "total_revenue": "decimal(22,2)",
        "total_profit": "decimal(22,2)",
        "total_units": "bigint",
        "order_count": "bigint",
        "unique_customers": "bigint",
        "profit_margin_pct": "decimal(29,2)",
    },
)

# State for exact distinct customer counts in the monthly summary: a customer's rows sum to their orders per group.
CUSTOMER_ORDERS = Table(
    "monthly_customer_orders",
    {
        "month": "date",
        "region": "string",
        "category": "string",
        "customer_id": "string",
        "slot": "int",
        "order_count": "bigint",
    },
    month_of="month",
    sort_by=("slot", "customer_id"),
)

PRODUCT_SUMMARY = Table(
    "mv_product_performance",
    {
        "product_name": "string",
        "category": "string",
        "sub_category": "string",
        "order_count": "bigint",
        "total_units": "bigint",
        "total_revenue": "decimal(22,2)",
        "total_profit": "decimal(22,2)",
        "avg_discount": "double",
        "profit_margin_pct": "decimal(29,2)",
    },
    bookkeeping={"total_discount": "decimal(22,2)"},
)

# Dump rows rejected from the orders table, and the original dump positions of the accepted rows.
QUARANTINE = Table(
    "quarantined_orders",
    {
        **schema.RESTORED_TYPES,
        "outcome": "string",
        "reason": "string",
        "blocked_by": "bigint",
    },
)
DUMP_POSITIONS = Table("dump_positions", {"id": "bigint", "row_no": "bigint"})

PUBLISHED_TABLES = (SALES, MONTHLY_SUMMARY, PRODUCT_SUMMARY)
CORE_TABLES = (SALES, PRODUCTS, REGIONS, AUDIT_LOG, MONTHLY_SUMMARY, PRODUCT_SUMMARY)
