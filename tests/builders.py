"""Test data builders. Each row specifies only the relevant values; the rest default to those of a valid order."""

import re
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schema

DEFAULT_TIMESTAMP = datetime(2025, 1, 10, 12, tzinfo=UTC)

VALID_CELLS = {
    "order_id": "K1",
    "order_date": "2024-03-05",
    "ship_date": "2024-03-08",
    "region": "East",
    "state": "NY",
    "city": "Albany",
    "category": "Furniture",
    "sub_category": "Chairs",
    "product_name": "Stool",
    "quantity": "2",
    "unit_price": "50.00",
    "discount": "0.10",
    "revenue": "90.00",
    "cost": "60.00",
    "profit": "30.00",
    "customer_id": "C1",
    "customer_name": "Ada",
    "segment": "Consumer",
}

HEADER = ",".join(VALID_CELLS)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def _make_arrow_array(dtype: str, values: list) -> pa.Array:
    """Build an Arrow array for a Spark type. Dates and numbers may be given as strings."""
    if dtype.startswith("decimal"):
        precision, scale = map(int, re.findall(r"\d+", dtype))
        return pa.array(
            [None if value is None else Decimal(value) for value in values],
            pa.decimal128(precision, scale),
        )
    parse = {"date": date.fromisoformat, "int": int, "bigint": int}.get(dtype, str)
    return pa.array(
        [parse(value) if isinstance(value, str) else value for value in values],
        ARROW_TYPES[dtype],
    )


def make_arrow_table(types: Mapping[str, str], rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from rows with the given Spark types."""
    rows = list(rows)
    return pa.table(
        {
            name: _make_arrow_array(dtype, [row.get(name) for row in rows])
            for name, dtype in types.items()
        }
    )


def make_df(
    spark: SparkSession, types: Mapping[str, str], rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from rows with the given Spark types."""
    return spark.createDataFrame(make_arrow_table(types, rows), schema.to_ddl(types))


def make_feed_rows(rows: Iterable[Mapping]) -> list[dict]:
    """Build feed records numbered from row 2, each with a distinct order ID unless overridden."""
    defaults = {
        **VALID_CELLS,
        "source_file": "a.csv",
        "received_at": DEFAULT_TIMESTAMP,
        "absent_columns": [],
    }
    return [
        {**defaults, "row_num": i, "order_id": f"K{i}", **row}
        for i, row in enumerate(rows, start=2)
    ]


def make_staged_rows(rows: Iterable[Mapping]) -> list[dict]:
    """Build staged rows that share one order ID unless overridden."""
    return [
        {**VALID_CELLS, "source_file": "a.csv", "staged_at": DEFAULT_TIMESTAMP, **row}
        for row in rows
    ]


def make_order_rows(rows: Iterable[Mapping]) -> list[dict]:
    """Build stored orders with order IDs K1, K2 and so on."""
    indexed_rows = enumerate(rows, start=1)
    return [
        {
            **VALID_CELLS,
            "id": i,
            "order_id": f"K{i}",
            "created_at": DEFAULT_TIMESTAMP,
            **row,
        }
        for i, row in indexed_rows
    ]


def make_feed_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a feed DataFrame using ``make_feed_rows``."""
    return make_df(spark, schema.FEED_TYPES, make_feed_rows(rows))


def make_staged_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a staged orders DataFrame using ``make_staged_rows``."""
    return make_df(spark, schema.STAGED_TYPES, make_staged_rows(rows))


def orders(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a stored orders DataFrame using ``make_order_rows``."""
    return make_df(spark, schema.STORED_TYPES, make_order_rows(rows))


def catalog(spark: SparkSession, *names: str, base_cost: str = "10.00") -> DataFrame:
    """Build a catalog DataFrame for the named products, with IDs starting at 1."""
    defaults = {
        "category": "Furniture",
        "base_cost": base_cost,
        "created_at": DEFAULT_TIMESTAMP,
    }
    rows = (
        {**defaults, "id": i, "product_name": name}
        for i, name in enumerate(names, start=1)
    )
    return make_df(spark, schema.PRODUCT_TYPES, rows)


def make_csv_text(*rows: Mapping) -> str:
    """Build CSV text with the full header and one record per row."""
    return "".join(
        f"{line}\n"
        for line in (
            HEADER,
            *(",".join({**VALID_CELLS, **row}.values()) for row in rows),
        )
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in row order, as scalars for a single column and as tuples otherwise.

    Decimals and dates are converted to strings to keep expected values short.
    """
    rows = [
        tuple(
            str(value) if isinstance(value, (Decimal, date)) else value for value in row
        )
        for row in (df.select(*columns) if columns else df).collect()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows
