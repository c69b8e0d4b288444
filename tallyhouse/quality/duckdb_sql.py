"""Independent DuckDB SQL reference queries for this package's reports.

The tests run these queries on the datasets and compare the results with the output of the Spark jobs.
"""

from tallyhouse.operators.duckdb_sql import (
    IS_ABSENT,
    AMOUNTS,
    COLUMNS,
    VALIDATED_ROWS,
    DEDUPLICATED_RECORDS,
    MAX_LENGTHS,
    NULL_MARKERS,
    REQUIRED,
    parse_date,
    render_per_column,
    parse_number,
    strip,
)
from tallyhouse.reports.duckdb_sql import MONTH, REVENUE


def utc_day(timestamp: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


PASS_RATES = f"""
SELECT source_file, count(*) - count(reason) AS valid_rows, count(reason) AS invalid_rows, count(*) AS total_rows,
       100 * (count(*) - count(reason)) / count(*) AS pass_rate
FROM ({VALIDATED_ROWS}) GROUP BY 1"""

DUPLICATE_SUMMARY = f"""
WITH kept AS ({DEDUPLICATED_RECORDS})
SELECT source_file, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after, sum(copies - 1)::BIGINT AS rows_removed,
       count(*) FILTER (EXISTS (SELECT 1 FROM kept e WHERE e.order_id = kept.order_id
           AND e.source_file < kept.source_file)) AS resent_orders
FROM kept GROUP BY 1"""

REJECTION_REASONS = f"""
SELECT reason, count(*) AS rejected_rows, count(DISTINCT source_file) AS files,
       count(*) / sum(count(*)) OVER () AS share,
       min(source_file) AS first_file, first(row_num ORDER BY source_file, row_num) AS first_row_num
FROM ({VALIDATED_ROWS}) WHERE reason IS NOT NULL GROUP BY 1"""

_CELLS = f"SELECT '@' AS column_name, {IS_ABSENT} AS absent, @ AS cell, {strip('@')} AS text FROM order_feed"

COLUMN_PROFILE = f"""
WITH cells AS ({render_per_column(_CELLS, COLUMNS, " UNION ALL ")}),
judged AS (
    SELECT *, CASE WHEN absent THEN 'absent'
                   WHEN cell IS NULL OR cell IN {NULL_MARKERS} OR text IN ('', 'nan') THEN 'missing'
                   WHEN column_name LIKE '%date' AND {parse_date("text")} IS NULL THEN 'unreadable'
                   WHEN column_name IN ('quantity', {render_per_column("'@'", AMOUNTS)}) AND {parse_number("text")} IS NULL
                       THEN 'unreadable'
                   ELSE 'good' END AS kind, kind IN ('unreadable', 'good') AS filled
    FROM cells)
SELECT column_name, {render_per_column("count(*) FILTER (kind = '@') AS @_cells", ("absent", "missing", "unreadable", "good"))},
       count(*) FILTER (filled AND cell != text) AS padded_cells,
       count(DISTINCT text) FILTER (filled) AS distinct_values,
       (max(length(text)) FILTER (filled))::INTEGER AS max_length
FROM (SELECT unnest([{render_per_column("'@'", COLUMNS)}]) AS column_name) LEFT JOIN judged USING (column_name) GROUP BY 1"""

DAILY_LOAD_TOTALS = f"""
SELECT {utc_day("run_at")} AS run_date, count(*) FILTER (status = 'success') AS files_succeeded,
       count(*) FILTER (status != 'success') AS files_failed,
       {render_per_column("coalesce(sum(@) FILTER (status = 'success'), 0)::BIGINT AS @", ("rows_loaded", "rows_rejected"))}
FROM etl_runs GROUP BY 1"""

FILE_STATUS = """
SELECT source_file, count(*) AS attempts, arg_max(status, turn) AS last_status, max(run_at) AS last_run_at,
       arg_max(rows_loaded, turn) FILTER (status = 'success') AS rows_loaded,
       count(*) - coalesce(max(turn) FILTER (status = 'success'), 0) AS failures_since
FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY run_at, id) AS turn FROM etl_runs
WHERE source_file IS NOT NULL)
GROUP BY 1"""

_CONSTRAINTS = {
    **{
        (name, "null"): f"{name} IS NULL"
        for name in (*REQUIRED, "id", "cost", "created_at")
    },
    **{
        (name, "length"): f"length({name}) > {limit}"
        for name, limit in MAX_LENGTHS.items()
    },
    **{
        (name, "range"): f"abs({name}) >= 10000000000"
        for name in ("revenue", "cost", "profit")
    },
    ("quantity", "range"): "quantity < 1",
    ("unit_price", "range"): "unit_price < 0",
    ("discount", "range"): "discount < 0 OR discount > 1",
    **{
        (key, "unique"): f"{key} IS NOT NULL AND {key}_copy > 1"
        for key in ("id", "order_id")
    },
}

CONSTRAINT_VIOLATIONS = f"""
WITH numbered AS (SELECT *, {render_per_column("row_number() OVER (PARTITION BY @) AS @_copy", ("id", "order_id"))}
    FROM stored_orders)
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, '{rule}' AS rule, count(*) AS violations FROM numbered WHERE {predicate}"
    for (name, rule), predicate in _CONSTRAINTS.items()
)

AMOUNT_MISMATCHES = """
SELECT order_id, (revenue - unit_price::DECIMAL(24,2) * quantity * (1 - discount)::DECIMAL(4,2))::DECIMAL(26,4)
    AS revenue_gap,
       (profit - revenue + cost)::DECIMAL(14,2) AS profit_gap
FROM stored_orders WHERE abs(revenue_gap) > 0.01 OR abs(profit_gap) > 0.01"""

LATE_ORDERS = f"""
SELECT {MONTH} AS month, region, count(*) AS orders, {REVENUE} AS revenue, count(*) FILTER (lag > 7) AS late_orders,
       coalesce(sum(revenue) FILTER (lag > 7), 0)::DECIMAL(22,2) AS late_revenue, max(lag)::INTEGER AS max_lag_days
FROM (SELECT *, {utc_day("created_at")} - order_date AS lag FROM stored_orders) GROUP BY 1, 2"""

PRICE_OUTLIERS = """
SELECT order_id, product_name, unit_price, median_price, IF(unit_price > median_price, 'high', 'low') AS direction
FROM stored_orders
JOIN (SELECT product_name, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price FROM stored_orders
    GROUP BY 1 HAVING count(*) >= 5)
USING (product_name)
WHERE unit_price > 3 * median_price OR 3 * unit_price < median_price"""

_COMPARED_COLUMNS = sorted({"id", "created_at", *COLUMNS} - {"order_id"})

RESTORED_ORDER_MISMATCHES = f"""
WITH compared AS (
    SELECT order_id, count(row_no) AS copies, count(s.id) > 0 AS is_stored,
           concat_ws(',', {render_per_column("IF(bool_or(r.@ IS DISTINCT FROM s.@), '@', NULL)", _COMPARED_COLUMNS)}) AS changed,
           (coalesce(sum(r.revenue), 0) - coalesce(min(s.revenue), 0))::DECIMAL(23,2) AS revenue_gap
    FROM restored_orders r FULL JOIN stored_orders s USING (order_id) GROUP BY order_id)
SELECT order_id,
       CASE WHEN copies = 0 THEN 'lost' WHEN NOT is_stored THEN 'extra'
            WHEN copies > 1 THEN 'repeated' ELSE 'changed' END AS status,
       copies, IF(status IN ('lost', 'extra'), NULL, changed) AS changed_columns, revenue_gap
FROM compared WHERE status != 'changed' OR changed != ''"""

RESTORED_CONSTRAINT_VIOLATIONS = CONSTRAINT_VIOLATIONS.replace(
    "stored_orders", "restored_orders"
)
