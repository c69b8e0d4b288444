"""Independent DuckDB SQL reference implementations of this package's exact reports.

The tests compare the Spark results against these queries, run on the same datasets.
"""


def rounded_division_sql(
    numerator: str, denominator: str, scale: int, precision: int
) -> str:
    """Build SQL that divides scale-2 decimals using integer arithmetic, rounding half away from zero."""
    dividend = f"(({numerator}) * 100)::HUGEINT * {10**scale}"
    divisor = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    unscaled = f"sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"(({unscaled})::DECIMAL(30,0) * 0.{'0' * (scale - 1)}1)::DECIMAL({precision},{scale})"


MONTH = "date_trunc('month', order_date)::DATE"
YEAR = "year(order_date)::INTEGER"
ORDERS = "count(DISTINCT order_id)"
CUSTOMERS = "count(DISTINCT customer_id)"
UNITS = "sum(quantity)::BIGINT"
REVENUE = "sum(revenue)::DECIMAL(22,2)"
PROFIT = "sum(profit)::DECIMAL(22,2)"
MARGIN = "sum(profit)::DOUBLE / nullif(sum(revenue), 0)::DOUBLE"
MARGIN_PCT = rounded_division_sql("100 * sum(profit)", "sum(revenue)", 2, 29)

SALES_SUMMARY = f"""
SELECT {ORDERS} AS total_orders, {CUSTOMERS} AS total_customers, {UNITS} AS total_units, {REVENUE} AS total_revenue,
       {PROFIT} AS total_profit, {rounded_division_sql("100 * sum(discount)", "count(*)", 1, 5)} AS avg_discount_pct,
       {MARGIN_PCT} AS profit_margin_pct
FROM stored_orders"""

SALES_ROW_COUNT = "SELECT count(*) AS sales_rows FROM stored_orders"

SALES_BY_REGION = f"""
SELECT region, {ORDERS} AS orders, {REVENUE} AS revenue, {PROFIT} AS profit, {MARGIN_PCT} AS margin_pct
FROM stored_orders GROUP BY region"""

REGIONS_WITH_SALES = f"""
SELECT r.id, region_name, country, timezone, {ORDERS} AS orders, {REVENUE} AS revenue, {PROFIT} AS profit,
       {MARGIN_PCT} AS margin_pct
FROM sales_regions r LEFT JOIN stored_orders ON region = region_name GROUP BY ALL"""

SALES_BY_CATEGORY = f"""
SELECT category, sub_category, {ORDERS} AS orders, {UNITS} AS units, {REVENUE} AS revenue, {PROFIT} AS profit,
       {MARGIN_PCT} AS margin_pct
FROM stored_orders GROUP BY category, sub_category"""

SALES_BY_SEGMENT = f"""
SELECT segment, {CUSTOMERS} AS customers, {ORDERS} AS orders, {REVENUE} AS revenue, {PROFIT} AS profit
FROM stored_orders WHERE segment IS NOT NULL GROUP BY segment"""

SALES_PER_MONTH = f"""
SELECT {MONTH} AS period, {REVENUE} AS revenue, {PROFIT} AS profit, {ORDERS} AS orders FROM stored_orders GROUP BY 1"""

SALES_PER_YEAR = f"""
SELECT make_date({YEAR}, 1, 1) AS period, {REVENUE} AS revenue, {PROFIT} AS profit, {ORDERS} AS orders
FROM stored_orders GROUP BY 1"""


def monthly_summary_sql(relation: str) -> str:
    """Build the monthly summary query for a table or subquery."""
    return f"""
SELECT {MONTH} AS month, region, category, {REVENUE} AS total_revenue, {PROFIT} AS total_profit, {UNITS} AS total_units,
       {ORDERS} AS order_count, {CUSTOMERS} AS unique_customers, {MARGIN_PCT} AS profit_margin_pct
FROM {relation} GROUP BY 1, 2, 3"""


_PRODUCT_MEASURES = f"""
{ORDERS} AS order_count, {UNITS} AS total_units, {REVENUE} AS total_revenue, {PROFIT} AS total_profit,
avg(discount) AS avg_discount, {MARGIN_PCT} AS profit_margin_pct"""


def product_summary_sql(relation: str) -> str:
    """Build the product summary query for a table or subquery."""
    return f"SELECT product_name, category, sub_category, {_PRODUCT_MEASURES} FROM {relation} GROUP BY 1, 2, 3"


MONTHLY_SUMMARY = monthly_summary_sql("stored_orders")
PRODUCT_SUMMARY = product_summary_sql("stored_orders")

TOP_PRODUCTS = f"""
SELECT (row_number() OVER (ORDER BY total_revenue DESC, product_name, category, sub_category NULLS LAST))::INTEGER
    AS position,
       * EXCLUDE (avg_discount)
FROM ({PRODUCT_SUMMARY}) QUALIFY position <= 10"""

PRODUCT_DETAILS = f"""
SELECT p.id, p.product_name, p.category, p.sub_category, base_cost, {_PRODUCT_MEASURES}
FROM product_catalog p LEFT JOIN stored_orders o ON o.product_name = p.product_name GROUP BY 1, 2, 3, 4, 5"""

TOP_PRODUCTS_BY_MARKET = f"""
SELECT month, region, category, (row_number() OVER (market ORDER BY revenue DESC, product_name))::INTEGER AS position,
       product_name, revenue, units, revenue::DOUBLE / nullif(sum(revenue) OVER market, 0)::DOUBLE AS market_share
FROM (SELECT {MONTH} AS month, region, category, product_name, {REVENUE} AS revenue, {UNITS} AS units
      FROM stored_orders GROUP BY 1, 2, 3, 4)
WINDOW market AS (PARTITION BY month, region, category)
QUALIFY position <= 5"""

ABC_CLASSES = f"""
SELECT product_name, revenue, position, reached::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN reached - revenue < total * 0.80 THEN 'A' WHEN reached - revenue < total * 0.95 THEN 'B'
           ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER ranking AS position, sum(revenue) OVER ranking AS reached,
             sum(revenue) OVER () AS total
      FROM (SELECT product_name, {REVENUE} AS revenue FROM stored_orders GROUP BY 1 HAVING sum(revenue) > 0)
      WINDOW ranking AS (ORDER BY revenue DESC, product_name))"""

CALCULATED_FIELDS = f"""
SELECT order_id, {YEAR} AS order_year, month(order_date)::INTEGER AS order_month,
       profit::DOUBLE / nullif(revenue, 0)::DOUBLE AS profit_margin
FROM stored_orders"""
ORDER_MARGINS = f"SELECT order_id, profit_margin FROM ({CALCULATED_FIELDS})"
ORDER_YEARS = f"SELECT order_id, order_year FROM ({CALCULATED_FIELDS})"
ORDER_MONTH_NUMBERS = f"SELECT order_id, order_month FROM ({CALCULATED_FIELDS})"

REVENUE_PER_ORDER = f"""
SELECT {YEAR} AS order_year, state, segment, {ORDERS} AS orders, {REVENUE} AS revenue,
       sum(revenue)::DOUBLE / {ORDERS} AS revenue_per_order
FROM stored_orders GROUP BY 1, 2, 3"""

TREND_SHEET = f"SELECT {MONTH} AS month, region, {REVENUE} AS revenue FROM stored_orders GROUP BY 1, 2"
REGION_SHEET = f"SELECT region, {REVENUE} AS revenue, {PROFIT} AS profit FROM stored_orders GROUP BY 1"
MIX_SHEET = f"SELECT category, sub_category, {REVENUE} AS revenue, {MARGIN} AS margin FROM stored_orders GROUP BY 1, 2"

KPI_SHEET = f"""
SELECT {REVENUE} AS revenue, {PROFIT} AS profit, {UNITS} AS units, {ORDERS} AS orders, {MARGIN} AS margin
FROM stored_orders"""

SALES_CUBE = f"""
SELECT grouping(order_year, region, category, segment)::INTEGER AS rolled_up, order_year, region, category, segment,
       {ORDERS} AS orders,
       {CUSTOMERS} AS customers, {UNITS} AS units, {REVENUE} AS revenue, {PROFIT} AS profit, {MARGIN_PCT} AS margin_pct
FROM (SELECT *, {YEAR} AS order_year FROM stored_orders)
GROUP BY CUBE (order_year, region, category, segment) HAVING count(*) > 0"""

GEOGRAPHY_ROLLUP = f"""
WITH places AS (
    SELECT grouping(region, state, city) AS mask, region, state, city, {ORDERS} AS orders, {REVENUE} AS revenue,
           {PROFIT} AS profit
    FROM stored_orders GROUP BY ROLLUP (region, state, city))
SELECT CASE p.mask WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'region' END AS level, p.region, p.state, p.city,
       p.orders, p.revenue, p.profit,
       p.revenue::DOUBLE / nullif(above.revenue, 0)::DOUBLE AS parent_share
FROM places p JOIN places above
  ON above.mask = 2 * p.mask + 1 AND (p.mask = 3 OR above.region = p.region)
      AND (p.mask > 0 OR above.state IS NOT DISTINCT FROM p.state)"""

REVENUE_GROWTH = f"""
WITH months AS (SELECT unnest(generate_series(min({MONTH}), max({MONTH}), INTERVAL 1 MONTH))::DATE AS month
    FROM stored_orders),
filled AS (
    SELECT region, month, coalesce(revenue, 0)::DECIMAL(22,2) AS revenue
    FROM (SELECT DISTINCT region FROM stored_orders) CROSS JOIN months LEFT JOIN ({TREND_SHEET}) USING (region, month))
SELECT now.region, now.month, now.revenue,
       (SELECT {REVENUE} FROM filled f WHERE f.region = now.region AND year(f.month) = year(now.month)
           AND f.month <= now.month) AS ytd_revenue,
       (now.revenue - m.revenue)::DOUBLE / nullif(m.revenue, 0)::DOUBLE AS mom_growth,
       (now.revenue - y.revenue)::DOUBLE / nullif(y.revenue, 0)::DOUBLE AS yoy_growth
FROM filled now
LEFT JOIN filled m ON m.region = now.region AND m.month = now.month - INTERVAL 1 MONTH
LEFT JOIN filled y ON y.region = now.region AND y.month = now.month - INTERVAL 12 MONTH"""

ROLLING_SALES = f"""
SELECT d.region, d.order_date, sum(IF(o.order_date = d.order_date, revenue, 0))::DECIMAL(22,2) AS revenue,
       sum(IF(o.order_date > d.order_date - 7, o.revenue, 0))::DECIMAL(22,2) AS revenue_7d,
       sum(o.revenue)::DECIMAL(22,2) AS revenue_28d,
       {CUSTOMERS} AS customers_28d
FROM (SELECT DISTINCT region, order_date FROM stored_orders) d
JOIN stored_orders o ON o.region = d.region AND o.order_date BETWEEN d.order_date - 27 AND d.order_date
GROUP BY 1, 2"""

SHIPPING_DELAYS = f"""
SELECT * EXCLUDE (delays), list_avg(delays) AS mean_days, delays[(shipped + 1) // 2] AS median_days,
       delays[(95 * shipped + 99) // 100] AS p95_days
FROM (SELECT {MONTH} AS month, region, category, count(*) FILTER (ship_date IS NULL) AS unshipped,
             count(*) FILTER (ship_date < order_date) AS shipped_early,
             count(*) FILTER (ship_date >= order_date) AS shipped,
             list_sort(list((ship_date - order_date)::INTEGER) FILTER (ship_date >= order_date)) AS delays
      FROM stored_orders GROUP BY 1, 2, 3)"""

DISCOUNT_BANDS = f"""
SELECT category, CASE WHEN discount > 0.3 THEN 'high' WHEN discount > 0.1 THEN 'medium' WHEN discount > 0 THEN 'low'
    ELSE 'none' END AS band,
       {ORDERS} AS orders, count(*) FILTER (profit < 0) AS loss_orders, {UNITS} AS units, {REVENUE} AS revenue,
       {PROFIT} AS profit,
       sum(unit_price::DECIMAL(24,2) * quantity * discount)::DECIMAL(32,4) AS discount_given, {MARGIN_PCT} AS margin_pct
FROM stored_orders GROUP BY 1, 2"""

CUSTOMER_ACTIVITY = f"""
SELECT customer_id, ((SELECT max(order_date) FROM stored_orders) - max(order_date))::INTEGER AS recency_days,
       {ORDERS} AS orders, {REVENUE} AS revenue
FROM stored_orders WHERE customer_id IS NOT NULL GROUP BY 1"""

RFM_SCORES = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
          (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
          (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM ({CUSTOMER_ACTIVITY})"""

COHORT_RETENTION = f"""
WITH joined AS (
    SELECT customer_id, min({MONTH}) AS cohort_month, count(*) OVER (PARTITION BY min({MONTH})) AS cohort_size
    FROM stored_orders WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, {MONTH})::INTEGER AS months_since, cohort_size,
       {CUSTOMERS} AS active_customers,
       {CUSTOMERS} / cohort_size AS retention, {REVENUE} AS revenue
FROM stored_orders JOIN joined USING (customer_id) GROUP BY 1, 2, 3"""

REVENUE_BRIDGE = """
WITH sold AS (
    SELECT year(order_date)::INT AS year, region, category, product_name, sum(quantity) AS q,
           sum((unit_price * 100)::HUGEINT * quantity) AS g, sum((revenue * 100)::HUGEINT) AS r
    FROM stored_orders GROUP BY ALL),
paired AS (
    SELECT year, region, category, a.r AS r0, b.r AS r1, (b.q - a.q) * a.r AS v, b.g * a.q - b.q * a.g AS p,
           sign(v) * ((2 * abs(v) + a.q) // (2 * a.q)) AS volume, sign(p) * ((2 * abs(p) + a.q) // (2 * a.q)) AS price
    FROM (SELECT * REPLACE (year + 1 AS year) FROM sold) a FULL JOIN sold b USING (year, region, category, product_name))
SELECT year, region, category,
       (coalesce(sum(r0), 0)::DECIMAL(34,0) * 0.01)::DECIMAL(22,2) AS previous_revenue,
       (coalesce(sum(r1), 0)::DECIMAL(34,0) * 0.01)::DECIMAL(22,2) AS revenue,
       (coalesce(sum(r1) FILTER (r0 IS NULL), 0)::DECIMAL(34,0) * 0.01)::DECIMAL(22,2) AS new_products,
       (coalesce(-sum(r0) FILTER (r1 IS NULL), 0)::DECIMAL(34,0) * 0.01)::DECIMAL(22,2) AS lost_products,
       (coalesce(sum(volume), 0)::DECIMAL(34,0) * 0.01)::DECIMAL(32,2) AS volume_effect,
       (coalesce(sum(price), 0)::DECIMAL(34,0) * 0.01)::DECIMAL(32,2) AS price_effect,
       (coalesce(sum(r1 - r0 - volume - price), 0)::DECIMAL(34,0) * 0.01)::DECIMAL(32,2) AS discount_effect
FROM paired WHERE year > (SELECT min(year) FROM sold) AND year <= (SELECT max(year) FROM sold)
GROUP BY year, region, category"""
