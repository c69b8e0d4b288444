"""Audit trail for the order upsert: change log, version history and ignored corrections.

Rows are deduplicated before windowing, so each order's window has at most one row per file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import literal, with_sql_columns
from tallyhouse.operators.joins import bloom_filter_rows
from tallyhouse.schema import CORRECTABLE_COLUMNS, IMMUTABLE_COLUMNS

ORDER_HISTORY_WINDOW = "OVER (PARTITION BY order_id ORDER BY source_file NULLS FIRST)"


def _build_order_states(
    stored: DataFrame, staged: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union stored and staged rows with ``columns`` in a ``state`` struct; stored rows have a null ``source_file``."""
    state_expr = f"struct({', '.join(columns)}) AS state"
    deduplicated = staged.select("order_id", "source_file", *columns).distinct()
    staged_states = deduplicated.selectExpr("order_id", "source_file", state_expr)
    return stored.selectExpr(
        "order_id", "string(NULL) AS source_file", state_expr
    ).unionByName(staged_states)


def change_log(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Classify each staged row as insert, update or unchanged, with its old and new values."""
    states = _build_order_states(
        bloom_filter_rows(stored, staged, "order_id"), staged, CORRECTABLE_COLUMNS
    )
    transitions = with_sql_columns(
        states, prior=f"lag(state) {ORDER_HISTORY_WINDOW}"
    ).filter("source_file IS NOT NULL")
    return transitions.selectExpr(
        "source_file",
        "order_id",
        "CASE WHEN prior IS NULL THEN 'insert' WHEN prior <=> state THEN 'unchanged' ELSE 'update' END AS action",
        *(
            f"{struct_column}.{name} AS {prefix}_{name}"
            for name in CORRECTABLE_COLUMNS
            for struct_column, prefix in (("prior", "old"), ("state", "new"))
        ),
        "CAST(state.revenue - coalesce(prior.revenue, 0) AS decimal(13,2)) AS revenue_delta",
    )


def version_history(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's revenue, profit and ship date, versioned by source file."""
    transitions = with_sql_columns(
        _build_order_states(stored, staged, CORRECTABLE_COLUMNS),
        prior=f"lag(state) {ORDER_HISTORY_WINDOW}",
    )
    versions = transitions.filter("NOT prior <=> state").selectExpr(
        "order_id",
        f"row_number() {ORDER_HISTORY_WINDOW} AS version",
        "state.*",
        "source_file AS from_file",
        f"lead(source_file) {ORDER_HISTORY_WINDOW} AS to_file",
    )
    return with_sql_columns(versions, is_current="to_file IS NULL")


def ignored_corrections(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return, as strings, the staged values that the upsert ignores because their column is immutable."""
    states = _build_order_states(
        bloom_filter_rows(stored, staged, "order_id"), staged, IMMUTABLE_COLUMNS
    )
    mismatches = with_sql_columns(
        states, kept=f"first(state) {ORDER_HISTORY_WINDOW}"
    ).filter("NOT kept <=> state")
    comparison_exprs = (
        f"struct({literal(name)} AS column_name, "
        f"string(kept.{name}) AS kept_value, string(state.{name}) AS ignored_value)"
        for name in IMMUTABLE_COLUMNS
    )
    comparisons = mismatches.selectExpr(
        "source_file", "order_id", f"inline(array({', '.join(comparison_exprs)}))"
    )
    return comparisons.filter("NOT kept_value <=> ignored_value")
