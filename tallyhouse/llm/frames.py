"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.operators.joins import lookup

# Words are delimited by the six ASCII whitespace characters, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Parquet options for intermediate tables with large values: small row groups keep read batches small.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

LOW_FOOTPRINT_SETTINGS = {
    # Delete shuffle files when the job ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the batch size, since Python workers retain the memory of their largest batch until they exit.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


@contextmanager
def lean_jobs(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings that reduce disk and off-heap memory usage for jobs that write tables."""
    original_conf = {key: spark.conf.get(key) for key in LOW_FOOTPRINT_SETTINGS}
    for key, value in LOW_FOOTPRINT_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def arrow_type(spark_type: str | DataType) -> pa.DataType:
    """Convert a Spark type or DDL string to the Arrow type that tasks must return."""
    return to_arrow_type(
        DataType.fromDDL(spark_type) if isinstance(spark_type, str) else spark_type
    )


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, even if the name contains dots."""
    return F.col(quote_identifier(name))


def encode_utf8(name: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(column(name).cast("binary"), F.lit(b""))


def wrap_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add working columns beside it, avoiding name collisions."""
    return rows.select(
        F.struct(*map(column, rows.columns)).alias("row"),
        *(c.alias(n) for n, c in extra_columns.items())
    )


def unwrap_rows(rows: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Reverse ``wrap_rows`` and append ``new_columns``, dropping any input columns with the same names."""
    new_names = {name.lower() for name in new_columns}
    retained_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_names
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in retained_names),
        *(c.alias(n) for n, c in new_columns.items())
    )


def join_lookup(rows: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join a materialized lookup table with one row per ``key``, adding its other columns (null if unmatched).

    The lookup table is broadcast if its measured size is small enough. Otherwise hot keys are salted.
    """
    joined_df = lookup(wrap_rows(rows, key=join_key), lookup_df, ["key"], "left")
    return unwrap_rows(
        joined_df, {name: F.col(name) for name in lookup_df.columns if name != "key"}
    )
