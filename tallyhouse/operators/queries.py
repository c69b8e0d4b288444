"""Entry points that run each cleaning, validation and history step on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import with_sql_columns
from tallyhouse.operators import cleaning, history, validation
from tallyhouse.schema import (
    DATE_COLUMNS,
    NUMBER_COLUMNS,
    ORDER_COLUMNS,
    RECORD_KEY,
    TEXT_COLUMNS,
)
from tallyhouse.sources.datasets import (
    read_feed,
    read_orders,
    read_staged,
    write_dataset,
)
from tallyhouse.sources.scratch import make_unique_path


def strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from every value in the feed."""
    return cleaning.strip_strings(read_feed(spark, data_dir)).selectExpr(
        *RECORD_KEY, *ORDER_COLUMNS
    )


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim every value in the feed and convert missing values, blanks and null markers to null."""
    return cleaning.normalize_nulls(read_feed(spark, data_dir)).selectExpr(
        *RECORD_KEY, *ORDER_COLUMNS
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text columns of every record."""
    normalized = cleaning.normalize_nulls(read_feed(spark, data_dir), TEXT_COLUMNS)
    return cleaning.default_segment(normalized).selectExpr(*RECORD_KEY, *TEXT_COLUMNS)


def default_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's segment, using the default when the source file lacks the column."""
    return clean_text(spark, data_dir).select(*RECORD_KEY, "segment")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's order and ship dates; invalid dates become null."""
    normalized = cleaning.normalize_nulls(read_feed(spark, data_dir), DATE_COLUMNS)
    return cleaning.parse_dates(normalized).select(*RECORD_KEY, *DATE_COLUMNS)


def _read_coerced_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.coerce_numerics(
        cleaning.normalize_nulls(read_feed(spark, data_dir), NUMBER_COLUMNS)
    )


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the six numeric columns, using defaults for missing or unparseable values."""
    return _read_coerced_feed(spark, data_dir).select(*RECORD_KEY, *NUMBER_COLUMNS)


def derive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each record's discount and recompute its revenue and profit."""
    return cleaning.derive_amounts(_read_coerced_feed(spark, data_dir)).select(
        *RECORD_KEY, "discount", "revenue", "profit"
    )


def _compare_raw_and_derived(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    amounts = cleaning.derive_amounts(
        with_sql_columns(_read_coerced_feed(spark, data_dir), sent=column)
    )
    return amounts.selectExpr(*RECORD_KEY, f"sent AS sent_{column}", column)


def clamp_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's original and clamped discount."""
    return _compare_raw_and_derived(spark, data_dir, "discount")


def derive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's original and recomputed revenue."""
    return _compare_raw_and_derived(spark, data_dir, "revenue")


def derive_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's original and recomputed profit."""
    return _compare_raw_and_derived(spark, data_dir, "profit")


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by order and file, returning the last record and the number of occurrences."""
    return cleaning.count_duplicates(read_feed(spark, data_dir))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning stage on the feed."""
    return cleaning.clean(read_feed(spark, data_dir)).selectExpr(
        *RECORD_KEY, *ORDER_COLUMNS
    )


def split_valid_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned rows to valid and rejected partitions in one pass, and return the validation results."""
    validated = validation.validate(clean_sales(spark, data_dir))
    path = make_unique_path(spark, "validated")
    validated.write.partitionBy("valid").parquet(path)
    return (
        spark.read.schema(validated.schema)
        .parquet(path)
        .select(*RECORD_KEY, "order_id", "valid", "error")
    )


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column and rule for each order table constraint violation in the cleaned rows."""
    failures = validation.all_failures(
        clean_sales(spark, data_dir), validation.constraint_checks()
    )
    return failures.selectExpr(*RECORD_KEY, "field AS column_name", "reason AS rule")


def conform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each file's accepted rows to the order table schema and write them to staging for the upsert."""
    return write_dataset(
        validation.get_accepted_rows(validation.screen(clean_sales(spark, data_dir))),
        make_unique_path(spark, "staged"),
    )


def validate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field and reason of each raw record's first validation failure."""
    raw = validation.prepare_raw_cells(read_feed(spark, data_dir))
    return validation.with_first_failure(raw, validation.text_checks()).select(
        *RECORD_KEY, "field", "reason"
    )


def first_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's first error message, or null if the record is valid."""
    raw = validation.prepare_raw_cells(read_feed(spark, data_dir))
    return validation.with_first_error(raw, validation.text_checks()).select(
        *RECORD_KEY, "error"
    )


def _get_raw_failures(
    spark: SparkSession, data_dir: str, field: str | None
) -> DataFrame:
    """Return raw validation failures for ``field``, or missing required values if ``field`` is None."""
    checks = [
        check
        for check in validation.text_checks()
        if field == (None if check.reason == "missing" else check.field)
    ]
    return validation.all_failures(
        validation.prepare_raw_cells(read_feed(spark, data_dir)), checks
    )


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report required fields that are missing or blank in the raw feed."""
    return _get_raw_failures(spark, data_dir, None)


def check_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw order dates that are not valid ISO dates."""
    return _get_raw_failures(spark, data_dir, "order_date")


def check_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown regions in the raw feed."""
    return _get_raw_failures(spark, data_dir, "region")


def check_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown categories in the raw feed."""
    return _get_raw_failures(spark, data_dir, "category")


def check_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw quantities that are not positive integers."""
    return _get_raw_failures(spark, data_dir, "quantity")


def check_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw unit prices that are non-numeric or negative."""
    return _get_raw_failures(spark, data_dir, "unit_price")


def check_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw discounts that are non-numeric or outside [0, 1]."""
    return _get_raw_failures(spark, data_dir, "discount")


def check_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown segments in the raw feed."""
    return _get_raw_failures(spark, data_dir, "segment")


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log for upserting the staged rows into the order table."""
    return history.change_log(
        read_orders(spark, data_dir), read_staged(spark, data_dir)
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged changes to immutable columns, which the upsert ignores."""
    return history.ignored_corrections(
        read_orders(spark, data_dir), read_staged(spark, data_dir)
    )


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of every order's revenue, profit and ship date."""
    versions = history.version_history(
        read_orders(spark, data_dir), read_staged(spark, data_dir)
    )
    return write_dataset(versions, make_unique_path(spark, "order-versions"))
