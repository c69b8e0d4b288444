"""Brute-force DuckDB reference queries for the models that have an exact solution.

The tests validate the output of the Spark jobs against these queries.
"""

DISCOUNT_RESPONSE = """
SELECT category, sub_category, segment, count(*) AS orders,
       CASE WHEN count(DISTINCT discount) > 1 THEN regr_intercept(ln(quantity), discount) END AS intercept,
       CASE WHEN count(DISTINCT discount) > 1 THEN regr_slope(ln(quantity), discount) END AS slope,
       CASE WHEN count(DISTINCT discount) > 1 AND count(DISTINCT quantity) > 1
           THEN regr_r2(ln(quantity), discount) END AS r_squared
FROM stored_orders GROUP BY 1, 2, 3"""

IDENTITY_GROUPS = """
WITH RECURSIVE
sightings AS (SELECT DISTINCT customer_id, customer_name, city FROM stored_orders WHERE customer_id IS NOT NULL),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM sightings a JOIN sightings b
    USING (customer_name, city)),
reach(customer_id, other) AS (
    SELECT DISTINCT customer_id, customer_id FROM sightings
    UNION SELECT customer_id, b FROM reach JOIN links ON a = other)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size, sum(revenue)::DECIMAL(22,2) AS group_revenue
FROM reach JOIN (SELECT customer_id AS other, sum(revenue) AS revenue FROM stored_orders GROUP BY 1) USING (other)
GROUP BY 1"""

FREQUENT_ITEMSETS = """
WITH contents AS (SELECT DISTINCT customer_id, order_date, product_name AS name FROM stored_orders
    WHERE customer_id IS NOT NULL),
total AS (SELECT count(DISTINCT (customer_id, order_date)) AS n FROM contents),
singles AS (SELECT name, count(*) / any_value(n) AS support FROM contents, total GROUP BY 1),
sets AS (
    SELECT a.name AS product_1, b.name AS product_2, NULL::VARCHAR AS product_3, count(*) AS baskets
    FROM contents a JOIN contents b USING (customer_id, order_date) WHERE a.name < b.name GROUP BY 1, 2
    UNION ALL
    SELECT a.name, b.name, c.name, count(*)
    FROM contents a JOIN contents b USING (customer_id, order_date) JOIN contents c USING (customer_id, order_date)
    WHERE a.name < b.name AND b.name < c.name GROUP BY 1, 2, 3)
SELECT sets.*, baskets / n AS support, baskets / n / (a.support * b.support * coalesce(c.support, 1)) AS lift
FROM sets JOIN singles a ON a.name = product_1 JOIN singles b ON b.name = product_2
    LEFT JOIN singles c ON c.name = product_3, total
WHERE baskets >= 3 AND baskets * 1000 >= n"""
