"""Data cleaning: parse raw values, recompute amounts and deduplicate orders within each file.

Every step takes a feed: a DataFrame with ``source_file``, ``row_num``, ``absent_columns`` and the order columns.
Each record lists the columns missing from its file, so files with different schemas are cleaned in one query plan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import cells
from tallyhouse.functions.cells import is_absent, round_to_cents
from tallyhouse.functions.sql import aggregate, literal, with_sql_columns
from tallyhouse.operators.joins import find_duplicate_keys, split_by_bloom_filter
from tallyhouse.schema import AMOUNT_COLUMNS, DATE_COLUMNS, ORDER_COLUMNS

# Defaults for missing or unparseable numbers, and for files without a segment column.
DEFAULT_QUANTITY = 1
DEFAULT_AMOUNT = 0
DEFAULT_SEGMENT = "Consumer"

REVENUE_IS_DERIVED = (
    f"NOT ({' OR '.join(map(is_absent, ('unit_price', 'quantity', 'discount')))})"
)
PROFIT_IS_DERIVED = (
    f"NOT {is_absent('cost')} AND ({REVENUE_IS_DERIVED} OR NOT {is_absent('revenue')})"
)

# Hash of the deduplication key. Duplicates always share it, and collisions are rare.
DEDUP_KEY_HASH = "xxhash64(source_file, order_id, alone)"

# A record's position in its file's bitmap.
BITMAP_WORD_INDEX = "shiftright(row_num, 6)"
BITMAP_BIT_MASK = "shiftleft(1L, int(row_num & 63))"


def as_feed(df: DataFrame, source_file: str, row_num: str = "row_num") -> DataFrame:
    """Convert a DataFrame to a single-file feed, marking any missing order columns as absent.

    ``row_num`` names a column of unique numbers that defines the record order.
    """
    absent_columns = [name for name in ORDER_COLUMNS if name not in df.columns]
    return df.select(
        F.lit(source_file).alias("source_file"),
        F.col(row_num).cast("bigint").alias("row_num"),
        F.lit(absent_columns).cast("array<string>").alias("absent_columns"),
        *(
            F.expr(f"string({'NULL' if name in absent_columns else name}) AS {name}")
            for name in ORDER_COLUMNS
        ),
    )


def strip_strings(feed: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Trim leading and trailing whitespace, preserving case and inner spacing."""
    return with_sql_columns(
        feed, **{name: cells.strip_whitespace(name) for name in columns}
    )


def normalize_nulls(
    feed: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Trim values and convert absent columns, blanks and null markers such as ``N/A`` to null."""
    return with_sql_columns(
        feed,
        **{
            name: f"IF({is_absent(name)}, NULL, {cells.clean_text(name)})"
            for name in columns
        },
    )


def default_segment(feed: DataFrame) -> DataFrame:
    """Fill in the default segment for files without that column. Empty values in other files stay null."""
    return with_sql_columns(
        feed, segment=f"IF({is_absent('segment')}, {literal(DEFAULT_SEGMENT)}, segment)"
    )


def parse_dates(feed: DataFrame, extra_formats: Sequence[str] = ()) -> DataFrame:
    """Parse the normalized date columns. Values that match no default or extra format become null."""
    return with_sql_columns(
        feed, **{name: cells.parse_date(name, extra_formats) for name in DATE_COLUMNS}
    )


def coerce_numerics(feed: DataFrame) -> DataFrame:
    """Parse the normalized numeric columns, replacing missing and unparseable values with defaults.

    The quantity is truncated and amounts are rounded to cents. Absent columns stay null.
    """
    defaults = {
        "quantity": DEFAULT_QUANTITY,
        **dict.fromkeys(AMOUNT_COLUMNS, DEFAULT_AMOUNT),
    }
    parsed = with_sql_columns(
        feed,
        **{
            name: f"IF({is_absent(name)}, NULL, coalesce({cells.parse_number(name)}, {default}D))"
            for name, default in defaults.items()
        },
    )
    return with_sql_columns(
        parsed,
        quantity=cells.truncated("quantity"),
        **{name: round_to_cents(name) for name in AMOUNT_COLUMNS},
    )


def clamp_discount(df: DataFrame) -> DataFrame:
    """Clamp the discount to [0, 1]. A percentage such as 15 therefore becomes a 100% discount."""
    return with_sql_columns(
        df,
        discount="CASE WHEN discount < 0 THEN 0D WHEN discount > 1 THEN 1D ELSE discount END",
    )


def derive_revenue(df: DataFrame) -> DataFrame:
    """Recompute revenue, overwriting the source value, for files with price, quantity and discount columns."""
    revenue_expr = round_to_cents("unit_price * quantity * (1D - discount)")
    return with_sql_columns(
        df, revenue=f"IF({REVENUE_IS_DERIVED}, {revenue_expr}, revenue)"
    )


def derive_profit(df: DataFrame) -> DataFrame:
    """Recompute profit, overwriting the source value, for files with a cost and a supplied or derived revenue."""
    return with_sql_columns(
        df,
        profit=f"IF({PROFIT_IS_DERIVED}, {round_to_cents('revenue - cost')}, profit)",
    )


def derive_amounts(df: DataFrame) -> DataFrame:
    """Clamp the discount, then recompute revenue and profit."""
    return derive_profit(derive_revenue(clamp_discount(df)))


def clean_cells(
    feed: DataFrame, done: Sequence[str] = (), date_formats: Sequence[str] = ()
) -> DataFrame:
    """Apply row-level cleaning, which also works on streams. ``done`` lists the columns already normalized."""
    normalized = normalize_nulls(
        feed, [name for name in ORDER_COLUMNS if name not in done]
    )
    return derive_amounts(
        coerce_numerics(parse_dates(default_segment(normalized), date_formats))
    )


def _with_dedup_key(feed: DataFrame) -> DataFrame:
    """Normalize ``order_id`` and add ``alone``, which together with ``source_file`` form the deduplication key.

    Null ids within a file are treated as equal. Malformed records and those without an id column get a unique key.
    """
    skip_dedup = is_absent("order_id") + (
        " OR malformed" if "malformed" in feed.columns else ""
    )
    return with_sql_columns(
        normalize_nulls(feed, ["order_id"]), alone=f"IF({skip_dedup}, row_num, NULL)"
    )


def find_duplicate_hashes(feed: DataFrame) -> DataFrame:
    """Return the ``copy_hash`` of each order duplicated within a file, plus any rare hash collisions."""
    return find_duplicate_keys(
        _with_dedup_key(feed).selectExpr(f"{DEDUP_KEY_HASH} AS copy_hash"), "copy_hash"
    )


def keep_last(feed: DataFrame, duplicate_hashes: DataFrame | None = None) -> DataFrame:
    """Keep the last record per order and file, valid or not, with its ``order_id`` normalized.

    Spark also applies the rank limit before the shuffle, so each task emits one record per order. If the
    materialized output of ``find_duplicate_hashes`` is supplied, records without duplicates skip the shuffle.
    """
    keyed = _with_dedup_key(feed)
    if duplicate_hashes is None:
        return _deduplicate_by_key(keyed)
    possible_duplicates, unique_records = split_by_bloom_filter(
        with_sql_columns(keyed, copy_hash=DEDUP_KEY_HASH), duplicate_hashes, "copy_hash"
    )
    return unique_records.drop("copy_hash", "alone").unionByName(
        _deduplicate_by_key(possible_duplicates.drop("copy_hash"))
    )


def _deduplicate_by_key(keyed: DataFrame) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY source_file, order_id, alone ORDER BY row_num DESC)"
    return (
        with_sql_columns(keyed, from_end=rank_expr)
        .filter("from_end = 1")
        .drop("from_end", "alone")
    )


def count_duplicates(feed: DataFrame) -> DataFrame:
    """Return the occurrence count and first row number for each record that ``keep_last`` retains."""
    occurrences = aggregate(
        _with_dedup_key(feed),
        ["source_file", "order_id", "alone"],
        row_num="max(row_num)",
        copies="count(*)",
        first_row_num="min(row_num)",
    )
    return occurrences.select(
        "source_file", "row_num", "order_id", "copies", "first_row_num"
    )


def build_dedup_bitmap(feed: DataFrame) -> DataFrame:
    """Build a bitmap of the records that ``keep_last`` retains, packed 64 per row.

    ``row_num`` must be unique within each file. The only order column required is ``order_id``.
    """
    last_records = with_sql_columns(count_duplicates(feed), row_word=BITMAP_WORD_INDEX)
    return aggregate(
        last_records,
        ["source_file", "row_word"],
        kept_bits=f"bit_or({BITMAP_BIT_MASK})",
    )


def deduplicate_with_bitmap(feed: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Return the same records as ``keep_last`` in a single pass without a shuffle.

    ``bitmap`` comes from ``build_dedup_bitmap`` and must be small enough to broadcast.
    """
    with_bitmap = with_sql_columns(feed, row_word=BITMAP_WORD_INDEX).join(
        F.broadcast(bitmap), ["source_file", "row_word"]
    )
    return normalize_nulls(
        with_bitmap.filter(f"kept_bits & {BITMAP_BIT_MASK} != 0").drop(
            "row_word", "kept_bits"
        ),
        ["order_id"],
    )


def clean(feed: DataFrame) -> DataFrame:
    """Run the full cleaning stage, deduplicating first to avoid cleaning records that would be dropped."""
    return clean_cells(keep_last(feed), done=["order_id"])


def clean_with_raw_cells(
    deduplicated: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Clean the output of ``keep_last``, preserving the raw values in a ``cells`` struct."""
    return clean_cells(
        with_sql_columns(deduplicated, cells=f"struct({', '.join(ORDER_COLUMNS)})"),
        ["order_id"],
        date_formats,
    )
