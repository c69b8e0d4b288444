"""Surrogate ids, running totals and order statistics that avoid moving a table or group to a single partition."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate, scalar_aggregate, with_sql_columns
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

# Expressions for a row's ``position``, which is stored with it, and the id of the partition that wrote it.
POSITION = "monotonically_increasing_id()"
WRITER_PARTITION_ID = "shiftright(position, 33)"


def last_id(rows: DataFrame) -> Column:
    """Return the maximum ``id``, or zero if there is none, as a scalar subquery."""
    return scalar_aggregate(rows, "greatest(max(id), 0)")


def assign_ids(rows: DataFrame, base_id: Column, order_by: Sequence[str]) -> DataFrame:
    """Add an ``id`` greater than ``base_id`` that increases with a unique sort key.

    Each range partition is numbered independently, which leaves gaps between partitions. A retried
    task gets the same range and assigns the same ids.
    """
    ordered = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = ordered.withColumn("id", F.monotonically_increasing_id())
    return numbered.withColumn("id", base_id + F.col("id") + 1)


def assign_ids_without_shuffle(
    rows: DataFrame, base_id: Column, group_key: str
) -> DataFrame:
    """Add a unique ``id`` above ``base_id`` that increases with the string ``group_key``, without shuffling the rows.

    The rows must be stored with their ``POSITION``. The span of positions for each group and writer partition is
    offset past all preceding spans, so only one row per span is sorted. The ids may have gaps.
    """
    span_key = ["span_group", "span_task"]
    keyed = with_sql_columns(
        rows, span_group=f"coalesce({group_key}, '')", span_task=WRITER_PARTITION_ID
    )
    spans = materialize(
        aggregate(
            keyed,
            span_key,
            low="min(position)",
            width="max(position) - min(position) + 1",
        )
    )
    offsets = running_totals(spans, span_key, {"reached": "width"}).selectExpr(
        *span_key, "reached - width + 1 - low AS lift"
    )
    with_offsets = lookup(keyed, materialize(offsets), span_key)
    return with_offsets.withColumn(
        "id", base_id + F.col("lift") + F.col("position")
    ).drop(*span_key, "lift")


def running_totals(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    totals: Mapping[str, str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums, including the current row, ordered by a unique sort key within each group.

    ``totals`` maps each output column to the SQL expression to sum; ``<name>_overall`` holds the group
    total. Each range partition is summed independently and offset by the preceding partitions' totals, so a
    large group is spread over many tasks. The ``group_by`` columns must not be null.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_key = [*group_by, "range"]
    subtotals = aggregate(
        partitioned,
        partition_key,
        **{name: f"sum({expr})" for name, expr in totals.items()},
    )
    # Each group has one subtotal row per partition, so the partition count bounds this window's size.
    group_window = Window.partitionBy(*group_by or [F.lit(0)]).orderBy("range")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        *partition_key,
        *(
            (F.sum(name).over(group_window) - F.col(name)).alias(f"{name}_before")
            for name in totals
        ),
        *(
            F.sum(name).over(unbounded_window).alias(f"{name}_overall")
            for name in totals
        ),
    )
    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_totals = partitioned.join(offsets, partition_key).withColumns(
        {
            name: F.col(f"{name}_before") + F.sum(F.expr(expr)).over(running_window)
            for name, expr in totals.items()
        }
    )
    return with_totals.drop("range", *(f"{name}_before" for name in totals))


def quantile_expr(
    quantile: Fraction, value: str, cumulative_count: str, total: str
) -> str:
    """Return a SQL aggregate that selects the value at rank ``ceil(quantile * total)`` in a cumulative histogram."""
    return f"min(IF({cumulative_count} * {quantile.denominator} >= {total} * {quantile.numerator}, {value}, NULL))"


def exact_quantiles(
    rows: DataFrame,
    value: str,
    quantiles: Mapping[str, Fraction],
    group_by: Sequence[str],
) -> DataFrame:
    """Return each group's row count ``n`` and, for each quantile, the value at rank ``ceil(quantile * n)``.

    Value counts are pre-aggregated before the shuffle, then accumulated across range partitions.
    """
    histogram = aggregate(rows, [*group_by, value], times="count(*)")
    cumulative = running_totals(histogram, [value], {"reached": "times"}, group_by)
    return aggregate(
        cumulative,
        group_by,
        n="max(reached_overall)",
        **{
            name: quantile_expr(quantile, value, "reached", "reached_overall")
            for name, quantile in quantiles.items()
        },
    )


def top_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with their rank as ``position``; each task shuffles only its top rows."""
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(group_by)} ORDER BY {order_by})"
    )
    return with_sql_columns(rows, position=rank_expr).filter(
        f"position <= {int(limit)}"
    )
