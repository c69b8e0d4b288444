"""Helpers for composing Spark SQL expressions and applying them to a DataFrame."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(expr: str, values: Iterable[str]) -> str:
    """Check whether ``expr`` exactly equals one of ``values``; null for null input."""
    return f"{expr} IN ({', '.join(map(literal, values))})"


def full_match(expr: str, pattern: str) -> str:
    """Check whether the entire value of ``expr`` matches a regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{expr} RLIKE {literal(anchored)}"


def prevent_pushdown(expr: str) -> str:
    """Wrap an expression in a generator to block predicate pushdown.

    Spark pushes a filter below the projections that compute its columns, re-evaluating them for every
    reference. For a validation result over all cleaned values, that creates hundreds of copies of the
    cleaning expressions. Filters on a generator's output are never pushed below it.
    """
    return f"explode(array({expr}))"


def with_sql_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace the named columns in one projection; every expression reads the original values."""
    columns = {**{name: f"`{name}`" for name in rows.columns}, **expressions}
    return rows.selectExpr(*(f"{sql} AS `{name}`" for name, sql in columns.items()))


def aggregate(rows: DataFrame, keys: Iterable[str], **measures: str) -> DataFrame:
    """Group by the key columns and compute the named measures; without keys the result is one row."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in measures.items())
    )


def scalar_aggregate(rows: DataFrame, measure: str) -> Column:
    """Return a global aggregate as a scalar subquery, so each row can reference it without a join."""
    return rows.selectExpr(measure).scalar()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
