"""Independent DuckDB SQL reference implementations of this package's queries.

The tests compare the output of the Spark jobs with these queries, run on the same datasets.
"""

AMOUNTS = ("unit_price", "discount", "revenue", "cost", "profit")
COLUMNS = (
    "order_id",
    "order_date",
    "ship_date",
    "region",
    "state",
    "city",
    "category",
    "sub_category",
    "product_name",
    "quantity",
    "unit_price",
    "discount",
    "revenue",
    "cost",
    "profit",
    "customer_id",
    "customer_name",
    "segment",
)
REQUIRED = (
    "order_id",
    "order_date",
    "region",
    "category",
    "product_name",
    "quantity",
    "unit_price",
    "discount",
    "revenue",
    "profit",
)
IMMUTABLE_COLUMNS = tuple(
    name
    for name in COLUMNS
    if name not in ("order_id", "ship_date", "revenue", "profit")
)
ALL_COLUMNS = ", ".join(COLUMNS)
MAX_LENGTHS = {
    "order_id": 20,
    "region": 50,
    "state": 50,
    "city": 100,
    "category": 50,
    "sub_category": 50,
    "product_name": 255,
    "customer_id": 20,
    "customer_name": 100,
    "segment": 30,
}

WHITESPACE_PATTERN = r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NULL_MARKERS = (
    "('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', "
    "'#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
)
REGIONS = "('East', 'West', 'Central', 'South')"
CATEGORIES = "('Technology', 'Furniture', 'Office Supplies')"
SEGMENTS = "('Consumer', 'Corporate', 'Home Office')"


def render_per_column(
    template: str, columns: tuple[str, ...], separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", name) for name in columns)


def strip(column: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({column}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def parse_number(text: str) -> str:
    """Return SQL that parses trimmed text as a double, or null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST({text} AS DOUBLE)
        WHEN regexp_full_match({text}, '[+-]?[iI][nN][fF]([iI][nN][iI][tT][yY])?')
            THEN IF({text} LIKE '-%', '-inf', 'inf')::DOUBLE END"""


def parse_date(text: str) -> str:
    """Return SQL that parses trimmed text as a date, or null if it is invalid."""
    return rf"""CASE WHEN {text} LIKE '0000-%' OR {text} LIKE '%/0000' THEN NULL
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_strptime({text}[:10], '%Y-%m-%d')
        WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({text}, '%m/%d/%Y') END::DATE"""


def round_to_cents(value: str) -> str:
    """Return SQL that rounds a double to two decimal places, half to even."""
    return f"(IF(isfinite(({value}) * 100), round_even(({value}) * 100, 0), ({value}) * 100) / 100 + 0)"


IS_ABSENT = "list_contains(absent_columns, '@')"

_NORMALIZE_TEXT_TEMPLATE = f"CASE WHEN NOT {IS_ABSENT} AND @ NOT IN {NULL_MARKERS} THEN nullif(nullif({strip('@')}, ''), 'nan') END AS @"
_COERCE_NUMBER_TEMPLATE = f"CASE WHEN NOT {IS_ABSENT} THEN coalesce({parse_number('@')}, IF('@' = 'quantity', 1, 0)) END AS @"

_NORMALIZED = f"SELECT * REPLACE ({render_per_column(_NORMALIZE_TEXT_TEMPLATE, COLUMNS)}) FROM order_feed"

_TYPED = f"""
SELECT * REPLACE (
    CASE WHEN quantity >= -9223372036854775808e0 AND quantity < 9223372036854775808e0
        THEN trunc(quantity)::BIGINT END AS quantity,
    {render_per_column(round_to_cents("@") + " AS @", AMOUNTS)})
FROM (
    SELECT * REPLACE (
        IF(list_contains(absent_columns, 'segment'), 'Consumer', segment) AS segment,
        {render_per_column(parse_date("@") + " AS @", ("order_date", "ship_date"))},
        {render_per_column(_COERCE_NUMBER_TEMPLATE, ("quantity", *AMOUNTS))})
    FROM ({_NORMALIZED}))"""

DERIVED_RECORDS = f"""
WITH clamped AS (
    SELECT * REPLACE (CASE WHEN discount IS NOT NULL THEN least(greatest(discount, 0), 1) END AS discount),
           discount AS sent_discount, revenue AS sent_revenue, profit AS sent_profit,
           NOT list_has_any(absent_columns, ['unit_price', 'quantity', 'discount']) AS priced
    FROM ({_TYPED})),
earned AS (SELECT * REPLACE (IF(priced, {round_to_cents("unit_price * quantity * (1 - discount)")}, revenue) AS revenue)
    FROM clamped)
SELECT * REPLACE (
    IF(NOT list_contains(absent_columns, 'cost') AND (priced OR NOT list_contains(absent_columns, 'revenue')),
       {round_to_cents("revenue - cost")}, profit) AS profit)
FROM earned"""

STRIPPED_CELLS = f"SELECT source_file, row_num, {render_per_column(strip('@') + ' AS @', COLUMNS)} FROM order_feed"
NORMALIZED_CELLS = f"SELECT source_file, row_num, {ALL_COLUMNS} FROM ({_NORMALIZED})"
CLEAN_TEXT = f"SELECT source_file, row_num, {', '.join(MAX_LENGTHS)} FROM ({_TYPED})"
SEGMENTS_WITH_DEFAULT = f"SELECT source_file, row_num, segment FROM ({_TYPED})"
PARSED_DATES = f"SELECT source_file, row_num, order_date, ship_date FROM ({_TYPED})"
COERCED_NUMBERS = (
    f"SELECT source_file, row_num, quantity, {', '.join(AMOUNTS)} FROM ({_TYPED})"
)
DERIVED_AMOUNTS = (
    f"SELECT source_file, row_num, discount, revenue, profit FROM ({DERIVED_RECORDS})"
)
CLAMPED_DISCOUNTS = (
    f"SELECT source_file, row_num, sent_discount, discount FROM ({DERIVED_RECORDS})"
)
DERIVED_REVENUES = (
    f"SELECT source_file, row_num, sent_revenue, revenue FROM ({DERIVED_RECORDS})"
)
DERIVED_PROFITS = (
    f"SELECT source_file, row_num, sent_profit, profit FROM ({DERIVED_RECORDS})"
)

_DEDUP_WINDOW = "PARTITION BY source_file, order_id, IF(list_contains(absent_columns, 'order_id'), row_num, NULL)"

DEDUPLICATED_RECORDS = f"""
SELECT source_file, row_num, order_id, count(*) OVER copies AS copies, min(row_num) OVER copies AS first_row_num
FROM ({_NORMALIZED})
WINDOW copies AS ({_DEDUP_WINDOW})
QUALIFY row_num = max(row_num) OVER copies"""

CLEAN_ROWS = f"""
SELECT source_file, row_num, {ALL_COLUMNS} FROM ({DERIVED_RECORDS}) QUALIFY row_num = max(row_num) OVER ({_DEDUP_WINDOW})"""

REJECTION_REASON = f"""CASE {render_per_column("WHEN @ IS NULL THEN 'missing required field ''@'''", REQUIRED, " ")}
    WHEN region NOT IN {REGIONS} THEN 'unknown region ''' || region || ''''
    WHEN category NOT IN {CATEGORIES} THEN 'unknown category ''' || category || ''''
    WHEN quantity <= 0 THEN 'quantity must be > 0, got ' || quantity
    WHEN unit_price < 0 THEN 'unit_price must be >= 0'
    WHEN segment NOT IN {SEGMENTS} THEN 'unknown segment ''' || segment || '''' END"""

VALIDATED_ROWS = f"SELECT *, {REJECTION_REASON} AS reason FROM ({CLEAN_ROWS})"

VALIDATION_RESULTS = f"""
SELECT source_file, row_num, order_id, reason IS NULL AS valid, 'Row ' || row_num || ': ' || reason AS error
FROM ({VALIDATED_ROWS})"""

_CONSTRAINT_VIOLATIONS_EXPR = f"""list_filter([
    {render_per_column("IF(@ IS NULL, ['@', 'null'], NULL)", REQUIRED)},
    {", ".join(f"IF(length({name}) > {limit}, ['{name}', 'length'], NULL)" for name, limit in MAX_LENGTHS.items())},
    IF(quantity < 1 OR quantity > 2147483647, ['quantity', 'range'], NULL),
    IF(unit_price < 0 OR unit_price >= 1e8, ['unit_price', 'range'], NULL),
    {render_per_column("IF(isnan(@) OR abs(@) >= 1e10, ['@', 'range'], NULL)", ("revenue", "cost", "profit"))}
], lambda broken: broken IS NOT NULL)"""

CONSTRAINT_VIOLATIONS = f"""
SELECT source_file, row_num, broken[1] AS column_name, broken[2] AS rule
FROM (SELECT source_file, row_num, unnest({_CONSTRAINT_VIOLATIONS_EXPR}) AS broken FROM ({CLEAN_ROWS}))"""

SCREENED_ROWS = f"""
SELECT *, reason IS NULL AND len(broken) = 0 AS accepted
FROM (SELECT *, {_CONSTRAINT_VIOLATIONS_EXPR} AS broken FROM ({VALIDATED_ROWS}))"""

ACCEPTED_ROWS = f"""
SELECT * REPLACE (
    TRY_CAST(quantity AS INTEGER) AS quantity, TRY_CAST(unit_price AS DECIMAL(10,2)) AS unit_price,
        TRY_CAST(discount AS DECIMAL(4,2)) AS discount,
    {render_per_column("TRY_CAST(coalesce(@, 0) AS DECIMAL(12,2)) AS @", ("revenue", "cost", "profit"))})
FROM (SELECT source_file, {ALL_COLUMNS} FROM ({SCREENED_ROWS}) WHERE accepted)"""

_RAW_FAILURES = rf"""
WITH sent AS (
    SELECT source_file, row_num,
           {render_per_column(f"CASE WHEN NOT {IS_ABSENT} AND {strip('@')} != '' THEN @ END AS @", REQUIRED)},
           CASE WHEN NOT list_contains(absent_columns, 'segment') THEN nullif(segment, '') END AS segment
    FROM order_feed),
parsed AS (
    SELECT *, {strip("quantity")} AS digits, {parse_number(strip("unit_price"))} AS price,
           {parse_number(strip("discount"))} AS rate,
           order_date NOT LIKE '0000%' AND CASE
               WHEN regexp_full_match(order_date, '\d{{4}}-\d\d-\d\d') THEN try_strptime(order_date, '%Y-%m-%d')
               WHEN regexp_full_match(order_date, '\d{{8}}')
                   THEN try_strptime(order_date, '%Y%m%d') END IS NOT NULL AS is_day
    FROM sent)
SELECT source_file, row_num, list_filter([
    {render_per_column("IF(@ IS NULL, ['@', 'missing', 'missing required field ''@'''], NULL)", REQUIRED)},
    IF(order_date IS NOT NULL AND NOT is_day, ['order_date', 'invalid', 'invalid order_date ''' || order_date || ''''],
        NULL),
    IF(region NOT IN {REGIONS}, ['region', 'unknown', 'unknown region ''' || region || ''''], NULL),
    IF(category NOT IN {CATEGORIES}, ['category', 'unknown', 'unknown category ''' || category || ''''], NULL),
    CASE WHEN NOT regexp_full_match(digits, '[+-]?\d+') THEN ['quantity', 'invalid',
        'invalid quantity ''' || quantity || '''']
         WHEN NOT regexp_full_match(digits, '\+?0*[1-9]\d*')
         THEN ['quantity', 'range', 'quantity must be > 0, got ' || coalesce(TRY_CAST(digits AS BIGINT)::VARCHAR,
         digits)] END,
    CASE WHEN unit_price IS NOT NULL AND price IS NULL THEN ['unit_price', 'invalid',
        'invalid unit_price ''' || unit_price || '''']
         WHEN price < 0 THEN ['unit_price', 'range', 'unit_price must be >= 0'] END,
    CASE WHEN discount IS NOT NULL AND rate IS NULL THEN ['discount', 'invalid',
        'invalid discount ''' || discount || '''']
         WHEN rate NOT BETWEEN 0 AND 1 THEN ['discount', 'range',
         'discount must be between 0 and 1, got ' || {strip("discount")}] END,
    IF(segment NOT IN {SEGMENTS}, ['segment', 'unknown', 'unknown segment ''' || segment || ''''], NULL)
], lambda failure: failure IS NOT NULL) AS failures
FROM parsed"""

RAW_VALIDATION_RESULTS = f"SELECT source_file, row_num, failures[1][1] AS field, failures[1][2] AS reason FROM ({_RAW_FAILURES})"

RAW_FIRST_ERRORS = f"""
SELECT source_file, row_num, 'Row ' || row_num || ': ' || failures[1][3] AS error FROM ({_RAW_FAILURES})"""

_ALL_RAW_FAILURES = f"""
SELECT source_file, row_num, failure[1] AS field, failure[2] AS reason, 'Row ' || row_num || ': ' || failure[3] AS error
FROM (SELECT source_file, row_num, unnest(failures) AS failure FROM ({_RAW_FAILURES}))"""

MISSING_FIELDS = f"{_ALL_RAW_FAILURES} WHERE reason = 'missing'"
BAD_ORDER_DATES = (
    f"{_ALL_RAW_FAILURES} WHERE reason != 'missing' AND field = 'order_date'"
)
BAD_REGIONS = f"{_ALL_RAW_FAILURES} WHERE reason != 'missing' AND field = 'region'"
BAD_CATEGORIES = f"{_ALL_RAW_FAILURES} WHERE reason != 'missing' AND field = 'category'"
BAD_QUANTITIES = f"{_ALL_RAW_FAILURES} WHERE reason != 'missing' AND field = 'quantity'"
BAD_PRICES = f"{_ALL_RAW_FAILURES} WHERE reason != 'missing' AND field = 'unit_price'"
BAD_DISCOUNTS = f"{_ALL_RAW_FAILURES} WHERE reason != 'missing' AND field = 'discount'"
BAD_SEGMENTS = f"{_ALL_RAW_FAILURES} WHERE reason != 'missing' AND field = 'segment'"

_ORDER_STATES = f"""
SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY source_file NULLS FIRST) AS turn
FROM (SELECT NULL::VARCHAR AS source_file, {ALL_COLUMNS} FROM stored_orders
      UNION ALL SELECT DISTINCT source_file, {ALL_COLUMNS} FROM staged_orders)"""

_STATE_TRANSITIONS = f"""
WITH states AS ({_ORDER_STATES})
SELECT new.source_file, new.order_id,
       CASE WHEN old.order_id IS NULL THEN 'insert'
            WHEN {render_per_column("old.@ IS NOT DISTINCT FROM new.@", ("revenue", "profit", "ship_date"), " AND ")}
                THEN 'unchanged'
            ELSE 'update' END AS action,
       {render_per_column("old.@ AS old_@, new.@ AS new_@", ("revenue", "profit", "ship_date"))},
       (new.revenue - coalesce(old.revenue, 0))::DECIMAL(13,2) AS revenue_delta
FROM states new LEFT JOIN states old ON old.order_id = new.order_id AND old.turn = new.turn - 1"""

CHANGE_LOG = f"SELECT * FROM ({_STATE_TRANSITIONS}) WHERE source_file IS NOT NULL"

VERSION_HISTORY = f"""
SELECT order_id, (row_number() OVER versions)::INTEGER AS version, new_revenue AS revenue, new_profit AS profit,
       new_ship_date AS ship_date,
       source_file AS from_file, lead(source_file) OVER versions AS to_file,
       lead(source_file) OVER versions IS NULL AS is_current
FROM ({_STATE_TRANSITIONS})
WHERE action != 'unchanged'
WINDOW versions AS (PARTITION BY order_id ORDER BY source_file NULLS FIRST)"""

IGNORED_CORRECTIONS = f"WITH states AS ({_ORDER_STATES}) " + render_per_column(
    """SELECT sent.source_file, sent.order_id, '@' AS column_name, kept.@::VARCHAR AS kept_value,
        sent.@::VARCHAR AS ignored_value
       FROM states sent JOIN states kept ON kept.order_id = sent.order_id AND kept.turn = 1
       WHERE kept.@ IS DISTINCT FROM sent.@""",
    IMMUTABLE_COLUMNS,
    " UNION ALL ",
)
