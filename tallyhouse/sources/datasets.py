"""Read and write the Parquet datasets in a data directory using explicit schemas."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schema

DATASET_TYPES = {
    "order_feed": schema.FEED_TYPES,
    "staged_orders": schema.STAGED_TYPES,
    "stored_orders": schema.STORED_TYPES,
    "restored_orders": schema.RESTORED_TYPES,
    "phone_orders": schema.PHONE_ORDER_TYPES,
    "product_catalog": schema.PRODUCT_TYPES,
    "sales_regions": schema.REGION_TYPES,
    "etl_runs": schema.AUDIT_TYPES,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return a dataset's path, ``<name>.parquet``, which may be a file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its schema from ``DATASET_TYPES``."""
    return spark.read.schema(schema.to_ddl(DATASET_TYPES[name])).parquet(
        dataset_path(data_dir, name)
    )


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders table."""
    return read_dataset(spark, data_dir, "stored_orders")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order feed, parsed into fields but not yet cleaned."""
    return read_dataset(spark, data_dir, "order_feed")


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, validated rows staged for merging, one batch per source file."""
    return read_dataset(spark, data_dir, "staged_orders")


def write_dataset(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and return a DataFrame that reads from it."""
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, types: Mapping[str, str], rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, as a local relation that needs no Python worker."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(types)}
    return spark.createDataFrame(pa.table(columns), schema.to_ddl(types))


def arrow_schema(types: Mapping[str, str]) -> pa.Schema:
    """Convert Spark column types to the Arrow schema that task output must match."""
    return to_arrow_schema(StructType.fromDDL(schema.to_ddl(types)))
