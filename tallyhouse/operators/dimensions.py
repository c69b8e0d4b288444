"""Maintain the region and product dimension tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import rounded_ratio
from tallyhouse.functions.sql import aggregate, union_by_name
from tallyhouse.operators.ranking import assign_ids, last_id
from tallyhouse.schema import PRODUCT_SOURCE_COLUMNS, PRODUCT_TYPES, REGION_TYPES
from tallyhouse.sources.datasets import create_local_dataframe

# Sales regions seeded in every installation, with their time zones.
STANDARD_COUNTRY = "United States"
STANDARD_REGIONS = {
    "East": "America/New_York",
    "West": "America/Los_Angeles",
    "Central": "America/Chicago",
    "South": "America/Chicago",
}

PRODUCT_ATTRIBUTES_STRUCT = f"struct({', '.join(PRODUCT_SOURCE_COLUMNS)})"


def missing_regions(regions: DataFrame) -> DataFrame:
    """Return new dimension rows for the standard regions with no exact name match in ``regions``."""
    standard = create_local_dataframe(
        regions.sparkSession,
        {
            "position": "int",
            "region_name": "string",
            "country": "string",
            "timezone": "string",
        },
        [
            (position, name, STANDARD_COUNTRY, timezone)
            for position, (name, timezone) in enumerate(
                STANDARD_REGIONS.items(), start=1
            )
        ],
    )
    missing = standard.join(regions, "region_name", "left_anti")
    return missing.withColumn("id", last_id(regions) + F.col("position")).select(
        *REGION_TYPES
    )


def latest_orders(orders: DataFrame) -> DataFrame:
    """Return the latest order for each product by order date, breaking ties by highest order id."""
    return aggregate(
        orders, ["product_name"], latest=f"max({PRODUCT_ATTRIBUTES_STRUCT})"
    ).select("product_name", "latest.*")


def update_latest_orders(latest: DataFrame, changes: DataFrame) -> DataFrame:
    """Incrementally update ``latest_orders`` with removed (``sign`` -1) and added (``sign`` 1) orders.

    If a product's latest order is removed and none at least as recent is added, its latest order is unknown (null).
    """
    combined = union_by_name(
        [latest.selectExpr("*", "0 AS sign"), changes.select(*latest.columns, "sign")]
    )
    signs = {"removed": -1, "stored": 0, "added": 1}
    latest_by_sign = aggregate(
        combined,
        ["product_name"],
        **{
            name: f"max({PRODUCT_ATTRIBUTES_STRUCT}) FILTER (WHERE sign = {sign})"
            for name, sign in signs.items()
        },
    )
    is_same_or_newer = (
        "(added.order_date, added.order_id) >= (stored.order_date, stored.order_id)"
    )
    latest_expr = f"IF(removed = stored, IF({is_same_or_newer}, added, NULL), greatest(stored, added))"
    return latest_by_sign.selectExpr("product_name", f"{latest_expr} AS latest").select(
        "product_name", "latest.*"
    )


def derive_product_attributes(latest: DataFrame) -> DataFrame:
    """Derive categories and unit cost from ``latest_orders``; the cost is null if it overflows the catalog type."""
    unit_cost = rounded_ratio("cost", "quantity", places=2, precision=12)
    return latest.selectExpr(
        "product_name",
        "category",
        "sub_category",
        f"try_cast({unit_cost} AS {PRODUCT_TYPES['base_cost']}) AS base_cost",
    )


def upsert_products(
    catalog: DataFrame, attributes: DataFrame, load_time: datetime
) -> DataFrame:
    """Upsert ``derive_product_attributes`` output into the catalog, preserving existing ids and creation times.

    If the unit cost is null, an existing product keeps its current cost and a new one defaults to 0.
    """
    updates = attributes.selectExpr(
        "product_name", "struct(category, sub_category, base_cost) AS sold"
    )
    existing_products = catalog.join(updates, "product_name", "left").selectExpr(
        "id",
        "product_name",
        *(
            f"IF(sold IS NULL, {name}, sold.{name}) AS {name}"
            for name in ("category", "sub_category")
        ),
        "coalesce(sold.base_cost, base_cost) AS base_cost",
        "created_at",
    )
    new_products = assign_ids(
        attributes.join(catalog, "product_name", "left_anti"),
        last_id(catalog),
        ["product_name"],
    )
    defaults = {
        "created_at": F.lit(load_time),
        "base_cost": F.expr("coalesce(base_cost, 0.00)"),
    }
    return existing_products.unionByName(
        new_products.withColumns(defaults).select(*PRODUCT_TYPES)
    )
