"""Join helpers: salting for skewed keys, and broadcast joins and Bloom filters for when one side is small."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, MapType, StringType, StructField

from tallyhouse.functions.sql import aggregate, with_sql_columns

BROADCAST_LIMIT_SETTING = "spark.tallyhouse.broadcastBytes"
ROWS_PER_SALT_SETTING = "spark.tallyhouse.rowsPerSalt"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_ROWS_PER_SALT = 1_000_000

# Size of one Bloom filter word and of one column value in a broadcast hash table.
BYTES_PER_FILTER_WORD = 40
BYTES_PER_VALUE = 16

# Above this many keys per word, the Bloom filter's false positive rate exceeds one third.
MAX_KEYS_PER_FILTER_WORD = 24

# Helper columns added by the Bloom filter, and its membership predicate.
FILTER_COLUMNS = ("key_hash", "word", "bits", "set_bits")
PASSES_FILTER = "bits & set_bits = bits"

# A hot key must hold more than 1 / MAX_HOT_KEYS of the rows, which caps the number of hot keys.
MAX_HOT_KEYS = 10_000


def broadcast_limit(spark: SparkSession) -> int:
    """Return the library's broadcast threshold for a single join, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table's estimated size is within the broadcast limit. Triggers a Spark job."""
    row_size_expr = " + ".join(map(_estimate_size_expr, table.schema))
    (size_bytes,) = table.selectExpr(
        f"coalesce(sum({BYTES_PER_VALUE}L + {row_size_expr}), 0)"
    ).first()
    return size_bytes <= broadcast_limit(table.sparkSession)


def _estimate_size_expr(column: StructField) -> str:
    """Return SQL that conservatively estimates a value's size in memory; nested types use their string length."""
    if isinstance(column.dataType, (StringType, BinaryType)):
        return f"{BYTES_PER_VALUE} + coalesce(octet_length(`{column.name}`), 0)"
    if isinstance(column.dataType, AtomicType):
        return str(BYTES_PER_VALUE)
    return (
        f"{BYTES_PER_VALUE} + coalesce(octet_length(string(`{column.name}`)), 0) * 4L"
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key, using a broadcast join if it fits and a salted join otherwise.

    ``table`` is read twice, so it should be stored or materialized. ``how`` must be an inner or left join.
    """
    return choose_lookup_join(table)(rows, table, on, how)


def choose_lookup_join(largest_table: DataFrame) -> Callable[..., DataFrame]:
    """Return the join function ``lookup`` would choose, reusable for any table no larger than ``largest_table``."""
    return _broadcast_join if fits_broadcast(largest_table) else salted_join


def _broadcast_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    return rows.join(F.broadcast(table), list(on), how)


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts hot keys to reduce skew, replicating only their matching ``table`` rows.

    The salt is a hash of the row, so partitioning is deterministic across task retries. Rows
    should be distinct, since duplicates get the same salt.
    """
    on = list(on)
    min_rows_per_salt = int(
        rows.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )
    rows_per_salt = max(min_rows_per_salt, rows.count() // MAX_HOT_KEYS + 1)
    salt_counts = aggregate(rows, on, salts=f"int(ceil(count(*) / {rows_per_salt}))")
    hot_keys_arrow = salt_counts.filter("salts > 1").toArrow()
    if not hot_keys_arrow.num_rows:
        return rows.join(table, on, how)
    hot_keys = F.broadcast(
        rows.sparkSession.createDataFrame(hot_keys_arrow, salt_counts.schema)
    )
    hashable_columns = (
        f"`{column.name}`"
        for column in rows.schema
        if not isinstance(column.dataType, MapType)
    )
    row_hash = f"xxhash64({', '.join(hashable_columns)})"
    salted = with_sql_columns(
        rows.join(hot_keys, on, "left"),
        salt=f"int(pmod({row_hash}, coalesce(salts, 1)))",
    ).drop("salts")
    replicated = with_sql_columns(
        table.join(hot_keys, on, "left"),
        salt="explode(sequence(0, coalesce(salts, 1) - 1))",
    ).drop("salts")
    return salted.join(replicated, [*on, "salt"], how).drop("salt")


def bloom_filter_rows(
    rows: DataFrame, keys: DataFrame, key: str, key_count: int = 0
) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys``, plus some false positives, without shuffling ``rows``.

    Use this to prefilter a large table before an exact join with a much smaller one. The Bloom filter
    consists of 64-bit words and is sized by the broadcast limit, so more keys only raise the false
    positive rate: about 2% for 12 million keys at the default limit. Filtering is skipped if
    ``key_count`` is too high for it to be selective.
    """
    if key_count > MAX_KEYS_PER_FILTER_WORD * _max_filter_words(rows.sparkSession):
        return rows
    return (
        _join_bloom_filter(rows, keys, key, "inner")
        .filter(PASSES_FILTER)
        .drop(*FILTER_COLUMNS)
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible matches (see ``bloom_filter_rows``) and non-matches.

    The filter has no false negatives, so only the first result needs an exact join or aggregation. Rows with equal
    keys, including null, stay together. Each result reads ``rows`` and ``keys``, so both should be materialized.
    """
    joined = _join_bloom_filter(rows, keys, key, "left")
    might_match = f"coalesce({PASSES_FILTER}, false)"
    return joined.filter(might_match).drop(*FILTER_COLUMNS), joined.filter(
        f"NOT {might_match}"
    ).drop(*FILTER_COLUMNS)


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur more than once, shuffling only the key column."""
    return aggregate(rows, [key], times="count(*)").filter("times > 1").select(key)


def _max_filter_words(spark: SparkSession) -> int:
    return max(1, broadcast_limit(spark) // BYTES_PER_FILTER_WORD)


def _join_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, how: str
) -> DataFrame:
    """Join rows to a Bloom filter of ``keys``, adding each row's bitmask (``bits``) and its word's ``set_bits``."""
    num_words = _max_filter_words(rows.sparkSession)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key_hash, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )

    def with_hash_columns(table: DataFrame) -> DataFrame:
        hashed = table.selectExpr("*", f"xxhash64({key}) AS key_hash")
        return hashed.selectExpr(
            "*", f"pmod(key_hash, {num_words}L) AS word", f"{bitmask_expr} AS bits"
        )

    bloom_filter = aggregate(
        with_hash_columns(keys.select(key)), ["word"], set_bits="bit_or(bits)"
    )
    return with_hash_columns(rows).join(F.broadcast(bloom_filter), "word", how)
