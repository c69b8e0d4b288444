"""Validate rows against business rules and order table constraints, and stage those that pass both.

Checks are declarative. The same list yields a row's first error, all its failures or a validity flag, in one
projection without a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions import cells
from tallyhouse.functions.sql import (
    prevent_pushdown,
    literal,
    full_match,
    is_in,
    with_sql_columns,
)
from tallyhouse.schema import (
    AMOUNT_COLUMNS,
    MAX_LENGTHS,
    ORDER_TYPES,
    RECORD_KEY,
    REQUIRED_COLUMNS,
)


@dataclass(frozen=True)
class Rules:
    """Required columns and allowed labels. Matching is case-sensitive.

    ``extra_date_formats``, such as ``d.M.yyyy``, are tried in order on dates that match no standard format.
    """

    required: Sequence[str] = REQUIRED_COLUMNS
    regions: Sequence[str] = ("East", "West", "Central", "South")
    categories: Sequence[str] = ("Technology", "Furniture", "Office Supplies")
    segments: Sequence[str] = ("Consumer", "Corporate", "Home Office")
    extra_date_formats: Sequence[str] = ()


STANDARD_RULES = Rules()


class Check(NamedTuple):
    """A row-level validation check. ``fails`` and ``message`` are SQL expressions; a null condition passes."""

    field: str
    reason: str
    fails: str
    message: str


def _message_with_value(prefix: str, value_expr: str) -> str:
    """Build the SQL for a message that ends with the offending value in single quotes."""
    opening = literal(f"{prefix} '")
    closing = literal("'")
    return f"concat({opening}, {value_expr}, {closing})"


def _required_check(field: str) -> Check:
    return Check(
        field,
        "missing",
        f"{field} IS NULL",
        literal(f"missing required field '{field}'"),
    )


def _not_null_check(field: str) -> Check:
    return Check(
        field, "null", f"{field} IS NULL", literal(f"{field} must not be null")
    )


def _allowed_values_check(field: str, allowed_values: Sequence[str]) -> Check:
    return Check(
        field,
        "unknown",
        f"NOT {is_in(field, allowed_values)}",
        _message_with_value(f"unknown {field}", field),
    )


def _format_check(field: str, valid_condition: str) -> Check:
    return Check(
        field,
        "invalid",
        f"{field} IS NOT NULL AND NOT ({valid_condition})",
        _message_with_value(f"invalid {field}", field),
    )


def _positive_quantity_check(failure_condition: str, quantity_expr: str) -> Check:
    return Check(
        "quantity",
        "range",
        failure_condition,
        f"concat('quantity must be > 0, got ', {quantity_expr})",
    )


def _non_negative_price_check(price_expr: str) -> Check:
    return Check(
        "unit_price", "range", f"{price_expr} < 0", "'unit_price must be >= 0'"
    )


def value_checks(rules: Rules = STANDARD_RULES) -> list[Check]:
    """Return the business rule checks for cleaned rows, in evaluation order."""
    return [
        *map(_required_check, rules.required),
        _allowed_values_check("region", rules.regions),
        _allowed_values_check("category", rules.categories),
        _positive_quantity_check("quantity <= 0", "quantity"),
        _non_negative_price_check("unit_price"),
        _allowed_values_check("segment", rules.segments),
    ]


def text_checks(rules: Rules = STANDARD_RULES) -> list[Check]:
    """Return the business rule checks for the output of ``prepare_raw_cells``, in evaluation order."""
    not_positive = full_match("quantity_text", r"-\d++|\+?0++")
    return [
        *map(_required_check, rules.required),
        _format_check(
            "order_date", f"{cells.parse_iso_date('order_date')} IS NOT NULL"
        ),
        _allowed_values_check("region", rules.regions),
        _allowed_values_check("category", rules.categories),
        _format_check("quantity", full_match("quantity_text", cells.INTEGER_PATTERN)),
        _positive_quantity_check(
            not_positive,
            "coalesce(string(try_cast(quantity_text AS bigint)), quantity_text)",
        ),
        _format_check("unit_price", "price_value IS NOT NULL"),
        _non_negative_price_check("price_value"),
        _format_check("discount", "discount_value IS NOT NULL"),
        Check(
            "discount",
            "range",
            "discount_value < 0 OR discount_value > 1",
            f"concat('discount must be between 0 and 1, got ', {cells.strip_whitespace('discount')})",
        ),
        _allowed_values_check("segment", rules.segments),
    ]


def constraint_checks() -> list[Check]:
    """Return the order table's constraint checks for cleaned rows. A null cost is allowed; it gets the default."""
    range_conditions = {
        "quantity": "quantity BETWEEN 1 AND 2147483647",
        "unit_price": "unit_price BETWEEN 0 AND 99999999.99D",
        **{name: f"abs({name}) < 1e10" for name in ("revenue", "cost", "profit")},
    }
    return [
        *map(_not_null_check, REQUIRED_COLUMNS),
        *(
            Check(
                name,
                "length",
                f"length({name}) > {limit}",
                literal(f"{name} is longer than {limit} characters"),
            )
            for name, limit in MAX_LENGTHS.items()
        ),
        *(
            Check(
                name, "range", f"NOT ({condition})", literal(f"{name} is out of range")
            )
            for name, condition in range_conditions.items()
        ),
    ]


def stored_checks() -> list[Check]:
    """Return the constraint checks for complete rows, which get no defaults, id or creation time from a load."""
    return [
        *constraint_checks(),
        *map(_not_null_check, ("id", "cost", "created_at")),
        Check(
            "discount",
            "range",
            "discount NOT BETWEEN 0 AND 1",
            literal("discount is out of range"),
        ),
    ]


MALFORMED_CHECK = Check(
    "record", "malformed", "malformed", "'more fields than the header'"
)


def prepare_raw_cells(feed: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Prepare raw cells for ``text_checks``. Only blanks count as missing, and only numbers are trimmed."""
    with_nulls = with_sql_columns(
        feed,
        segment=f"IF({cells.is_absent('segment')} OR segment = '', NULL, segment)",
        **{
            name: f"IF({cells.is_absent(name)} OR ({cells.is_blank(name)}), NULL, {name})"
            for name in rules.required
        },
    )
    trimmed = with_sql_columns(
        with_nulls,
        quantity_text=cells.strip_whitespace("quantity"),
        price_value=cells.strip_whitespace("unit_price"),
        discount_value=cells.strip_whitespace("discount"),
    )
    return with_sql_columns(
        trimmed,
        price_value=cells.parse_number("price_value"),
        discount_value=cells.parse_number("discount_value"),
    )


def _first_failure_expr(
    checks: Sequence[Check], build_result_expr: Callable[[Check], str]
) -> str:
    """Build a SQL expression that returns the result for a row's first failed check, or null if all pass."""
    branches = (
        f"WHEN {check.fails} THEN {build_result_expr(check)}" for check in checks
    )
    return prevent_pushdown(f"CASE {' '.join(branches)} END")


def _prefix_row_number(message_expr: str) -> str:
    return f"concat('Row ', row_num, ': ', {message_expr})"


def with_first_failure(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add the ``field`` and ``reason`` of each row's first failed check; both are null for valid rows."""
    failure_expr = _first_failure_expr(
        checks, lambda check: f"array({literal(check.field)}, {literal(check.reason)})"
    )
    return with_sql_columns(
        with_sql_columns(df, kind=failure_expr), field="kind[0]", reason="kind[1]"
    ).drop("kind")


def with_reason(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add the message of each row's first failed check as ``reason``; null for valid rows."""
    return with_sql_columns(
        df, reason=_first_failure_expr(checks, lambda check: check.message)
    )


def with_first_error(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add the ``message`` of each row's first failed check, and ``error``, which prefixes it with the row number."""
    validated = with_sql_columns(
        df, message=_first_failure_expr(checks, lambda check: check.message)
    )
    return with_sql_columns(validated, error=_prefix_row_number("message"))


def all_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per record and failed check, with ``field``, ``reason`` and ``error``."""
    invalid_rows = with_sql_columns(
        df, fails=_first_failure_expr(checks, lambda check: "true")
    ).filter("fails")
    failure_exprs = (
        f"IF({check.fails}, struct({literal(check.field)} AS field, {literal(check.reason)} AS reason, "
        f"{check.message} AS message), NULL)"
        for check in checks
    )
    failures = invalid_rows.selectExpr(
        *RECORD_KEY, f"inline(array_compact(array({', '.join(failure_exprs)})))"
    )
    return failures.selectExpr(
        *RECORD_KEY, "field", "reason", f"{_prefix_row_number('message')} AS error"
    )


def validate(cleaned: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add ``error`` and ``valid`` columns based only on the business rules."""
    return with_sql_columns(
        with_first_error(cleaned, value_checks(rules)), valid="message IS NULL"
    ).drop("message")


def screen(cleaned: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Validate cleaned rows for loading and cast them to the order table's schema.

    ``error`` is null for accepted rows. A constraint violation rejects only the offending row.
    Rejected rows keep their raw ``cells``, if present.
    """
    structure_checks = [MALFORMED_CHECK] if "malformed" in cleaned.columns else []
    validated = with_first_error(
        cleaned, [*structure_checks, *value_checks(rules), *constraint_checks()]
    )
    with_default_cost = with_sql_columns(validated, cost="coalesce(cost, 0D)")
    amount_casts = {
        name: cells.to_decimal(name, ORDER_TYPES[name]) for name in AMOUNT_COLUMNS
    }
    conformed = with_sql_columns(
        with_default_cost, quantity="try_cast(quantity AS int)", **amount_casts
    )
    diagnostic_exprs = [
        f"IF(error IS NULL, NULL, {name}) AS {name}"
        for name in ("absent_columns", "cells")
    ]
    return conformed.selectExpr(
        *RECORD_KEY,
        *ORDER_TYPES,
        "error",
        *(diagnostic_exprs if "cells" in cleaned.columns else ()),
    )


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the rows accepted by ``screen``, as staged batches for the upsert."""
    return validated.filter("error IS NULL").selectExpr("source_file", *ORDER_TYPES)


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows rejected by ``screen``, each with its error and any raw cells."""
    return validated.filter("error IS NOT NULL").drop(
        *(name for name in ORDER_TYPES if name != "order_id")
    )


def normalize_labels(feed: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Replace raw values with the allowed label they match, ignoring surrounding whitespace and ASCII case."""
    allowed_labels = {
        "region": rules.regions,
        "category": rules.categories,
        "segment": rules.segments,
    }

    def to_ascii_lower(expr: str) -> str:
        return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"

    def normalize_column(name: str) -> str:
        branches = (
            f"WHEN {to_ascii_lower(literal(label))} THEN {literal(label)}"
            for label in allowed_labels[name]
        )
        return f"CASE {to_ascii_lower(cells.strip_whitespace(name))} {' '.join(branches)} ELSE {name} END"

    return with_sql_columns(
        feed, **{name: normalize_column(name) for name in allowed_labels}
    )
