"""Independent DuckDB SQL reference queries for the expected output of this package's jobs.

The tests compare the Spark jobs with these queries. Surrogate ids are excluded because their values are arbitrary.
"""

from tallyhouse.operators.duckdb_sql import (
    ACCEPTED_ROWS,
    ALL_COLUMNS,
    CATEGORIES,
    MAX_LENGTHS,
    REGIONS,
    SCREENED_ROWS,
    SEGMENTS,
    parse_date,
    strip,
)
from tallyhouse.reports import duckdb_sql as reports


def build_upsert_sql(staged: str, stored: str = "stored_orders") -> str:
    """Build a query for the orders table after upserting the staged rows in file name order."""
    return f"""
SELECT {ALL_COLUMNS} FROM (
    SELECT * REPLACE (last(revenue) OVER turns AS revenue, last(profit) OVER turns AS profit,
           last(ship_date) OVER turns AS ship_date)
    FROM (SELECT NULL::VARCHAR AS source_file, {ALL_COLUMNS} FROM {stored} UNION ALL SELECT source_file, {ALL_COLUMNS}
    FROM {staged})
    WINDOW turns AS (PARTITION BY order_id ORDER BY source_file NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING
        AND UNBOUNDED FOLLOWING)
    QUALIFY row_number() OVER turns = 1)"""


NO_ORDERS = "(SELECT * FROM stored_orders WHERE false)"

UPSERTED_ORDERS = build_upsert_sql("staged_orders")
LOADED_ORDERS = build_upsert_sql(f"({ACCEPTED_ROWS})")
LOADED_MONTHLY_SUMMARY = reports.monthly_summary_sql(f"({LOADED_ORDERS})")
UPSERTED_MONTHLY_SUMMARY = reports.monthly_summary_sql(f"({UPSERTED_ORDERS})")
UPSERTED_PRODUCT_SUMMARY = reports.product_summary_sql(f"({UPSERTED_ORDERS})")

REJECTED_ROWS = f"""
SELECT source_file, row_num, order_id, 'Row ' || row_num || ': ' || coalesce(reason, CASE broken[1][2]
           WHEN 'length' THEN broken[1][1] || ' is longer than ' || (MAP {MAX_LENGTHS})[broken[1][1]] || ' characters'
           ELSE broken[1][1] || ' is out of range' END) AS error
FROM ({SCREENED_ROWS}) WHERE NOT accepted"""

PENDING_FILE_OUTCOMES = f"""
WITH pending AS (
    SELECT source_file, accepted,
           accepted AND order_id NOT IN (SELECT order_id FROM stored_orders)
               AND row_number() OVER (PARTITION BY order_id, accepted ORDER BY source_file) = 1 AS inserted
    FROM ({SCREENED_ROWS}) screened
    WHERE NOT EXISTS (SELECT 1 FROM etl_runs r WHERE r.source_file = screened.source_file AND status = 'success'))
SELECT source_file, count(*) FILTER (inserted) AS rows_inserted,
       count(*) FILTER (accepted AND NOT inserted) AS rows_updated,
       count(*) FILTER (NOT accepted) AS rows_rejected
FROM pending GROUP BY 1"""

FIRST_LOAD_ROW_COUNTS = f"""
WITH sales AS ({build_upsert_sql(f"({ACCEPTED_ROWS})", NO_ORDERS)})
SELECT 'sales' AS relation, count(*) AS row_count FROM sales
UNION ALL SELECT 'products', 0
UNION ALL SELECT 'regions', 4
UNION ALL SELECT 'etl_runs', count(DISTINCT source_file) FROM order_feed
UNION ALL SELECT 'mv_monthly_revenue', count(*) FROM ({reports.monthly_summary_sql("sales")})
UNION ALL SELECT 'mv_product_performance', count(*) FROM ({reports.product_summary_sql("sales")})"""

CREATION_TIMES = """
SELECT order_id, stored_orders.id IS NULL AS is_new,
       coalesce(created_at, TIMESTAMPTZ '2025-08-01 00:00:00+00') AS created_at
FROM (SELECT order_id FROM stored_orders UNION SELECT order_id FROM staged_orders) LEFT JOIN stored_orders
    USING (order_id)"""

SEEDED_REGIONS = """
SELECT region_name, country, timezone, false AS added FROM sales_regions
UNION ALL
SELECT name, 'United States', zone, true
FROM (VALUES ('East', 'America/New_York'), ('West', 'America/Los_Angeles'), ('Central', 'America/Chicago'),
    ('South', 'America/Chicago')) v(name, zone)
WHERE name NOT IN (SELECT region_name FROM sales_regions)"""


def _with_sold_products(catalog: str, orders: str) -> str:
    return f"""
SELECT product_name, latest.category, latest.sub_category,
       coalesce(TRY_CAST(unit_cost AS DECIMAL(10,2)), base_cost, 0)::DECIMAL(10,2) AS base_cost, base_cost IS NULL AS is_new
FROM (SELECT *, {reports.rounded_division_sql("cost", "quantity::BIGINT", 2, 12)} AS unit_cost FROM {orders}
      QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY order_date DESC, order_id DESC) = 1) latest
LEFT JOIN {catalog} listed USING (product_name)
UNION ALL
SELECT product_name, category, sub_category, base_cost, false FROM {catalog} ANTI JOIN {orders} USING (product_name)"""


REFRESHED_PRODUCTS = _with_sold_products("product_catalog", "stored_orders")
UPSERTED_PRODUCTS = f"""
SELECT * EXCLUDE (is_new) FROM ({_with_sold_products(f"({REFRESHED_PRODUCTS})", f"({UPSERTED_ORDERS})")})"""

_PERIOD = "order_date BETWEEN DATE '2024-03-15' AND DATE '2024-04-14'"
_SLICES = {
    "date": _PERIOD,
    "region": "region = 'West'",
    "category": "category = 'Furniture'",
    "sub_category": "sub_category = 'Lamps'",
    "customer": "customer_id = (SELECT min(customer_id) FROM stored_orders)",
    "segment": "segment = 'Corporate'",
    "date_region": f"{_PERIOD} AND region = 'West'",
    "date_category": f"{_PERIOD} AND category = 'Furniture'",
}
SLICE_TOTALS = " UNION ALL ".join(
    f"SELECT '{name}' AS slice, count(*) AS orders, {reports.REVENUE} AS revenue, {reports.PROFIT} AS profit "
    f"FROM stored_orders WHERE {condition}"
    for name, condition in _SLICES.items()
)

RELATION_TOTALS = f"""
SELECT relation, row_count, orders, units, revenue, profit
FROM (SELECT 'sales' AS relation, count(*) AS row_count FROM stored_orders
      UNION ALL SELECT 'mv_monthly_revenue', count(*) FROM ({reports.MONTHLY_SUMMARY})
      UNION ALL SELECT 'mv_product_performance', count(*) FROM ({reports.PRODUCT_SUMMARY})),
     ({reports.KPI_SHEET})"""

EXPORTED_FIGURES = f"""
SELECT 'sales_summary' AS report, NULL::VARCHAR AS group_1, NULL::VARCHAR AS group_2, orders, revenue, profit
FROM ({reports.KPI_SHEET})
UNION ALL SELECT 'sales_by_region', region, NULL, orders, revenue, profit FROM ({reports.SALES_BY_REGION})
UNION ALL SELECT 'sales_by_category', category, sub_category, orders, revenue, profit FROM ({reports.SALES_BY_CATEGORY})
UNION ALL SELECT 'sales_by_segment', segment, NULL, orders, revenue, profit FROM ({reports.SALES_BY_SEGMENT})
UNION ALL SELECT 'timeseries_month', period::VARCHAR, NULL, orders, revenue, profit FROM ({reports.SALES_PER_MONTH})
UNION ALL SELECT 'timeseries_year', period::VARCHAR, NULL, orders, revenue, profit FROM ({reports.SALES_PER_YEAR})"""

DASHBOARD_SHEETS = f"""
SELECT sheet, month, region, category, sub_category, revenue, profit, units, orders, margin FROM (
    SELECT 'trend' AS sheet, * FROM ({reports.TREND_SHEET})
    UNION ALL BY NAME SELECT 'region' AS sheet, * FROM ({reports.REGION_SHEET})
    UNION ALL BY NAME SELECT 'mix' AS sheet, * FROM ({reports.MIX_SHEET})
    UNION ALL BY NAME SELECT 'kpi' AS sheet, * FROM ({reports.KPI_SHEET}))"""

WITHDRAWN_ORDERS = f"""
WITH largest AS (SELECT source_file FROM staged_orders GROUP BY 1 ORDER BY count(DISTINCT order_id) DESC, 1 LIMIT 1),
with_batch AS ({UPSERTED_ORDERS}),
without_batch AS ({build_upsert_sql("(FROM staged_orders ANTI JOIN largest USING (source_file))")})
SELECT order_id, without_batch.* EXCLUDE (order_id),
       CASE WHEN without_batch.region IS NULL THEN 'deleted'
            WHEN with_batch IS DISTINCT FROM without_batch THEN 'changed' ELSE 'unchanged' END AS action
FROM with_batch LEFT JOIN without_batch USING (order_id)
WHERE order_id IN (SELECT order_id FROM staged_orders JOIN largest USING (source_file))"""


def _normalize_label(column: str, labels: str) -> str:
    """Build an expression that maps a value to its canonical label, ignoring ASCII case. Other values pass through."""
    stripped = strip(column)
    matches = f"list_filter([{labels[1:-1]}], lambda label: lower(label) = lower({stripped}) AND strlen({stripped}) = length({stripped}))"
    return f"coalesce({matches}[1], {column}) AS {column}"


def _normalize_date(column: str) -> str:
    """Build an expression that converts standard and extra date formats to ISO. Unparseable values pass through."""
    stripped = strip(column)
    formats_by_pattern = {
        r"\d{4}/\d\d?/\d\d?": "%Y/%m/%d",
        r"\d{8}": "%Y%m%d",
        r"\d\d?/\d\d?/\d{4}": "%d/%m/%Y",
    }
    when_clauses = " ".join(
        f"WHEN regexp_full_match({stripped}, '{pattern}') THEN try_strptime({stripped}, '{date_format}')"
        for pattern, date_format in formats_by_pattern.items()
    )
    parsed = f"coalesce({parse_date(stripped)}, (CASE {when_clauses} END)::DATE)"
    return (
        f"IF(year({parsed}) > 0, strftime({parsed}, '%Y-%m-%d'), {column}) AS {column}"
    )


def _use_repaired_feed(statement: str) -> str:
    return statement.replace("order_feed", "mended")


REPAIR_OUTCOMES = f"""
WITH first_load AS MATERIALIZED ({ACCEPTED_ROWS}),
loaded AS MATERIALIZED ({build_upsert_sql("first_load")}),
mended AS MATERIALIZED (
    SELECT * REPLACE ({_normalize_label("region", REGIONS)}, {_normalize_label("category", CATEGORIES)}, {_normalize_label("segment", SEGMENTS)},
                      {_normalize_date("order_date")}, {_normalize_date("ship_date")})
    FROM order_feed SEMI JOIN (FROM ({SCREENED_ROWS}) WHERE NOT accepted) USING (source_file, row_num)),
applied AS MATERIALIZED (
    FROM ({_use_repaired_feed(ACCEPTED_ROWS)}) r
    WHERE NOT EXISTS (FROM first_load f WHERE f.order_id = r.order_id AND f.source_file > r.source_file)),
outcomes AS (
    SELECT source_file, row_num, order_id,
           CASE WHEN NOT accepted THEN 'rejected'
                WHEN NOT EXISTS (FROM applied a WHERE a.order_id = r.order_id AND a.source_file = r.source_file)
                    THEN 'superseded'
                WHEN order_id IN (SELECT order_id FROM loaded)
                  OR EXISTS (FROM applied a WHERE a.order_id = r.order_id AND a.source_file < r.source_file) THEN 'updated'
                ELSE 'inserted' END AS outcome
    FROM ({_use_repaired_feed(SCREENED_ROWS)}) r)
SELECT outcomes.*, order_date, ship_date, region, revenue
FROM outcomes LEFT JOIN ({build_upsert_sql("applied", "loaded")}) USING (order_id)"""


def _relations_after(commit_no: int, batch_filter: str) -> str:
    """Build a query for the three relations after merging the batches that match a filter on ``from_end`` (1-based)."""
    return f"""(
WITH sales AS MATERIALIZED ({build_upsert_sql(f"(FROM numbered WHERE {batch_filter})")})
SELECT {commit_no} AS commit_no, * FROM (
    SELECT 'sales' AS relation, count(*) AS order_count, {reports.UNITS} AS total_units,
           {reports.REVENUE} AS total_revenue, {reports.PROFIT} AS total_profit FROM sales
    UNION ALL BY NAME SELECT 'mv_monthly_revenue' AS relation, * FROM ({reports.monthly_summary_sql("sales")})
    UNION ALL BY NAME SELECT 'mv_product_performance' AS relation, * FROM ({reports.product_summary_sql("sales")})))"""


_BATCHES_BY_COMMIT = (
    "false",
    "from_end > 2",
    "from_end > 1",
    "true",
    "from_end != 2",
    "from_end > 2",
)

RELATIONS_BY_COMMIT = f"""
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY source_file DESC) AS from_end FROM staged_orders)
SELECT commit_no, relation, month, region, product_name, category, sub_category, order_count, unique_customers,
       total_units, total_revenue, total_profit, avg_discount, profit_margin_pct
FROM ({" UNION ALL ".join(_relations_after(*commit) for commit in enumerate(_BATCHES_BY_COMMIT))})"""

_SATISFIES_CONSTRAINTS = f"""
{" AND ".join(f"coalesce(length({name}), 0) <= {limit}" for name, limit in MAX_LENGTHS.items())}
AND COLUMNS('^(id|order_id|order_date|region|category|product_name|created_at)$') IS NOT NULL
AND quantity >= 1 AND unit_price >= 0 AND discount BETWEEN 0 AND 1 AND abs(COLUMNS('^(revenue|cost|profit)$')) < 1e10"""

DUMP_OUTCOMES = f"""
WITH RECURSIVE sound AS (SELECT row_no, id, order_id FROM restored_orders WHERE {_SATISFIES_CONSTRAINTS}),
passes AS (
    SELECT *, false AS is_kept FROM sound
    UNION ALL
    SELECT row_no, id, order_id,
           row_no = min(row_no) OVER (PARTITION BY id) AND row_no = min(row_no) OVER (PARTITION BY order_id)
    FROM (FROM passes QUALIFY NOT bool_or(is_kept) OVER (PARTITION BY id)
                          AND NOT bool_or(is_kept) OVER (PARTITION BY order_id))),
kept AS (FROM passes WHERE is_kept),
holders AS (
    SELECT sound.row_no, least(by_id.row_no, by_order.row_no) AS holder
    FROM sound LEFT JOIN kept by_id ON by_id.id = sound.id
               LEFT JOIN kept by_order ON by_order.order_id = sound.order_id)
SELECT row_no, id, order_id, revenue,
       CASE WHEN holder IS NULL THEN 'invalid' WHEN holder = row_no THEN 'kept' ELSE 'duplicate' END AS outcome,
       nullif(holder, row_no) AS blocked_by
FROM restored_orders LEFT JOIN holders USING (row_no)"""


def _build_drift_sql(
    relation: str, summary_template: str, key_columns: str, *measures: str
) -> str:
    """Build a query that diffs a summary of ``{orders}`` by group between the stored and the upserted orders."""
    join_condition = " AND ".join(
        f"was.{name} IS NOT DISTINCT FROM due.{name}" for name in key_columns.split()
    )
    diff_exprs = ", ".join(
        f"IF(was.{name} IS DISTINCT FROM due.{name}, '{name}', NULL)"
        for name in sorted(measures)
    )
    return f"""
SELECT '{relation}' AS relation, {", ".join(f"due.{name}" for name in key_columns.split())},
       IF(was.order_count IS NULL, 'missing', 'changed') AS status,
       IF(was.order_count IS NULL, NULL, concat_ws(',', {diff_exprs})) AS changed_columns
FROM ({summary_template.format(orders="upserted")}) due LEFT JOIN ({summary_template.format(orders="stored_orders")}) was ON {join_condition}"""


_TOTALS = (
    "order_count",
    "total_units",
    "total_revenue",
    "total_profit",
    "profit_margin_pct",
)
_PRODUCT_TOTALS = f"""
SELECT product_name, category, sub_category, count(*) AS order_count, {reports.UNITS} AS total_units,
       {reports.REVENUE} AS total_revenue, {reports.PROFIT} AS total_profit, {reports.MARGIN_PCT} AS profit_margin_pct,
       round(avg(discount), 12) AS avg_discount, sum(discount) AS total_discount
FROM {{orders}} GROUP BY 1, 2, 3"""
_CUSTOMER_COUNTS = f"""
SELECT {reports.MONTH} AS month, region, category, customer_id, count(*) AS order_count
FROM {{orders}} WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3, 4"""
_DRIFTS = (
    _build_drift_sql(
        "mv_monthly_revenue",
        reports.monthly_summary_sql("{orders}"),
        "month region category",
        *_TOTALS,
        "unique_customers",
    ),
    _build_drift_sql(
        "mv_product_performance",
        _PRODUCT_TOTALS,
        "product_name category sub_category",
        *_TOTALS,
        "avg_discount",
        "total_discount",
    ),
    _build_drift_sql(
        "monthly_customer_orders",
        _CUSTOMER_COUNTS,
        "month region category customer_id",
        "order_count",
    ),
)

STALE_GROUPS = f"""
WITH upserted AS MATERIALIZED ({UPSERTED_ORDERS})
SELECT relation, month, region, category, sub_category, product_name, customer_id, status, changed_columns
FROM ({" UNION ALL BY NAME ".join(_DRIFTS)}) WHERE changed_columns IS DISTINCT FROM ''"""
