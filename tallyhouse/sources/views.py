"""Permanent catalog views over a commit's data files, for sessions and tools that do not use the store API."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.functions.sql import literal
from tallyhouse.sources.filesystem import exact_path
from tallyhouse.sources.tables import Table


def quote_identifier(name: str) -> str:
    """Quote and escape a string for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database for views if it does not exist. Its location stays empty, so dropping it deletes no data."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {literal(location)}"
    )


def create_or_alter_view(
    spark: SparkSession,
    database: str,
    table: Table,
    base_path: str,
    subpaths: Sequence[str],
    external_paths: Sequence[str],
) -> None:
    """Point the table's view at ``subpaths`` under ``base_path`` and at ``external_paths``.

    An existing view is altered atomically rather than replaced, so it is never missing from the catalog.
    """
    patterns = [f"{exact_path(base_path)}/{{{','.join(subpaths)}}}"] if subpaths else []
    columns = ", ".join(
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in table.types.items()
    )
    nulls = ", ".join(f"NULL AS {name}" for name in table.types)
    sources = [
        f"parquet.{quote_identifier(pattern)}"
        for pattern in (*patterns, *map(exact_path, external_paths))
    ]
    query = " UNION ALL ".join(
        f"SELECT {columns} FROM {source}"
        for source in sources or [f"(SELECT {nulls} LIMIT 0)"]
    )
    view = f"{quote_identifier(database)}.{table.name}"
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )
