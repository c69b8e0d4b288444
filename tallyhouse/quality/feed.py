"""Data quality metrics for source feed files."""

from pyspark.sql import DataFrame

from tallyhouse.functions import cells
from tallyhouse.functions.measures import safe_divide
from tallyhouse.functions.sql import (
    aggregate,
    literal,
    is_in,
    scalar_aggregate,
    with_sql_columns,
)
from tallyhouse.operators import cleaning, validation
from tallyhouse.operators.validation import STANDARD_RULES, Rules
from tallyhouse.schema import DATE_COLUMNS, NUMBER_COLUMNS, ORDER_COLUMNS
from tallyhouse.sources.datasets import create_local_dataframe
from tallyhouse.sources.scratch import materialize


def summarize_validation(feed: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Count the cleaned rows that pass and fail the business rules per file, with the pass rate as a percentage."""
    validated = validation.validate(cleaning.clean(feed), rules)
    counts = aggregate(
        validated, ["source_file"], valid_rows="count_if(valid)", total_rows="count(*)"
    )
    return counts.selectExpr(
        "source_file",
        "valid_rows",
        "total_rows - valid_rows AS invalid_rows",
        "total_rows",
        "100D * valid_rows / total_rows AS pass_rate",
    )


def summarize_duplicates(feed: DataFrame) -> DataFrame:
    """Count each file's records before and after deduplication, and the orders also present in an earlier file."""
    orders = cleaning.count_duplicates(feed)
    # Partition null ids by row number to avoid a skewed window; a non-null id has at most one row per file.
    first_file = "min(source_file) OVER (PARTITION BY order_id, IF(order_id IS NULL, row_num, NULL))"
    return aggregate(
        with_sql_columns(
            orders, resent=f"order_id IS NOT NULL AND source_file > {first_file}"
        ),
        ["source_file"],
        rows_before="sum(copies)",
        rows_after="count(*)",
        rows_removed="sum(copies) - count(*)",
        resent_orders="count_if(resent)",
    )


def summarize_rejection_reasons(
    feed: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return each rejection reason for cleaned rows, with its row count, file count, share and first occurrence."""
    validated = validation.with_first_error(
        cleaning.clean(feed), validation.value_checks(rules)
    )
    rejected = validated.filter("message IS NOT NULL").withColumnRenamed(
        "message", "reason"
    )
    per_file = aggregate(
        rejected,
        ["reason", "source_file"],
        rejected_rows="count(*)",
        row_num="min(row_num)",
    )
    reasons = materialize(
        aggregate(
            per_file,
            ["reason"],
            rejected_rows="sum(rejected_rows)",
            files="count(*)",
            first="min(struct(source_file, row_num))",
        )
    )
    with_total = reasons.withColumn(
        "total", scalar_aggregate(reasons, "sum(rejected_rows)")
    )
    return with_total.selectExpr(
        "reason",
        "rejected_rows",
        "files",
        f"{safe_divide('rejected_rows', 'total')} AS share",
        "first.source_file AS first_file",
        "first.row_num AS first_row_num",
    )


def profile_columns(feed: DataFrame) -> DataFrame:
    """Count absent, missing, unparseable and valid cells per order column, with statistics on the populated cells.

    Cells are grouped by value first, so each distinct value is parsed only once.
    """
    stack_args = ", ".join(
        f"{literal(name)}, {cells.is_absent(name)}, {name}" for name in ORDER_COLUMNS
    )
    unpivoted = feed.selectExpr(
        f"stack({len(ORDER_COLUMNS)}, {stack_args}) AS (column_name, absent, cell)"
    )
    cleaned = with_sql_columns(
        unpivoted, text=f"IF(absent, NULL, {cells.clean_text('cell')})"
    )
    value_counts = aggregate(
        cleaned,
        ["column_name", "text"],
        times="count(*)",
        absent="count_if(absent)",
        padded="count_if(cell != text)",
    )
    is_unparseable = f"""text IS NOT NULL AND CASE
        WHEN {is_in("column_name", DATE_COLUMNS)} THEN {cells.parse_date("text")} IS NULL
        WHEN {is_in("column_name", NUMBER_COLUMNS)} THEN {cells.parse_number("text")} IS NULL
        ELSE false END"""
    # Add a placeholder row per column so that every column is reported even when the feed is empty.
    placeholders = create_local_dataframe(
        feed.sparkSession,
        {"column_name": "string"},
        [(name,) for name in ORDER_COLUMNS],
    )
    classified = with_sql_columns(value_counts, unreadable=is_unparseable).unionByName(
        placeholders, allowMissingColumns=True
    )
    count_exprs = {
        "absent_cells": "absent",
        "missing_cells": "IF(text IS NULL, times - absent, 0)",
        "unreadable_cells": "IF(unreadable, times, 0)",
        "good_cells": "IF(text IS NOT NULL AND NOT unreadable, times, 0)",
        "padded_cells": "padded",
    }
    return aggregate(
        classified,
        ["column_name"],
        **{name: f"coalesce(sum({expr}), 0)" for name, expr in count_exprs.items()},
        distinct_values="count(text)",
        max_length="max(length(text))",
    )
