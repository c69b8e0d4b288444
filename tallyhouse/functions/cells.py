"""SQL expressions that clean raw cell values and parse them as text, dates or numbers.

Spark's built-in casts are too permissive for raw input (they accept ``1d`` as a number and
``2024-01-05 junk`` as a date), so every cast is guarded by a regex.
"""

import re
from collections.abc import Sequence

from tallyhouse.functions.sql import literal, full_match, is_in

# Unicode White_Space and the four information separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers written by spreadsheets and exporters. Only cells without surrounding whitespace match.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Values treated as missing after trimming.
BLANK_VALUES = ("", "nan")

YEAR_PATTERN = r"(?!0000)\d{4}"
ISO_DATE_PATTERN = rf"{YEAR_PATTERN}-\d\d-\d\d"
COMPACT_DATE_PATTERN = rf"({YEAR_PATTERN})(\d\d)(\d\d)"
US_DATE_PATTERN = rf"(\d\d?)/(\d\d?)/({YEAR_PATTERN})"
TIME_PATTERN = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
DATE_FIELD_PATTERNS = {
    "yyyy": YEAR_PATTERN,
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}
INTEGER_PATTERN = r"[+-]?\d++"
NUMBER_PATTERN = r"[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity))"


def is_absent(column: str) -> str:
    """Check whether the column is missing from the record's source file, as opposed to present but empty."""
    return f"array_contains(absent_columns, {literal(column)})"


def _may_be_padded(cell: str) -> str:
    """Check for possible surrounding whitespace. This rules out most unpadded cells far more cheaply than trimming."""
    return f"{cell} < '!' OR {cell} > '~' OR contains({literal(WHITESPACE)}, substring({cell}, -1))"


def strip_whitespace(cell: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"IF({_may_be_padded(cell)}, btrim({cell}, {literal(WHITESPACE)}), {cell})"


def is_blank(cell: str) -> str:
    """Check whether the cell is empty or contains only whitespace."""
    return (
        f"({cell} < '!' OR {cell} > '~') AND btrim({cell}, {literal(WHITESPACE)}) = ''"
    )


def clean_text(cell: str) -> str:
    """Trim the cell, converting null markers and blank values to null.

    Null markers are matched before trimming, so a padded ``NA`` is kept as text. The lambda trims a
    padded cell only once. It also excludes the projection from whole-stage code generation, which would
    put all columns into one method too large for the JVM to compile and run at less than half the speed.
    """
    trimmed = f"get(filter(array(btrim({cell}, {literal(WHITESPACE)})), text -> NOT {is_in('text', BLANK_VALUES)}), 0)"
    return f"CASE WHEN {is_in(cell, NULL_MARKERS)} THEN NULL WHEN {_may_be_padded(cell)} THEN {trimmed} ELSE {cell} END"


def parse_date(text: str, extra_formats: Sequence[str] = ()) -> str:
    """Parse a date in ``yyyy-MM-dd`` (time optional), ``M/d/yyyy`` or one of ``extra_formats``; null if invalid."""
    if extra_formats:
        return f"coalesce({', '.join([parse_date(text), *(_parse_date_with_format(text, date_format) for date_format in extra_formats)])})"
    return f"""try_cast(CASE
        WHEN {full_match(text, f"{ISO_DATE_PATTERN}(?:{TIME_PATTERN})?")} THEN substring({text}, 1, 10)
        WHEN {full_match(text, US_DATE_PATTERN)} THEN regexp_replace({text}, {literal(US_DATE_PATTERN)}, '$3-$1-$2')
    END AS date)"""


def _parse_date_with_format(text: str, date_format: str) -> str:
    """Parse a date using a format of ``yyyy``, ``MM`` or ``M``, ``dd`` or ``d`` and literals; null if invalid."""
    parts = re.split(f"({'|'.join(DATE_FIELD_PATTERNS)})", date_format)
    field_order = [field[0] for field in parts[1::2]]
    if sorted(field_order) != sorted("yMd"):
        raise ValueError(
            f"the date format {date_format!r} needs one year, one month and one day"
        )
    pattern = "".join(
        f"({DATE_FIELD_PATTERNS[part]})" if index % 2 else re.escape(part)
        for index, part in enumerate(parts)
    )
    iso_template = "-".join(f"${field_order.index(field) + 1}" for field in "yMd")
    return f"try_cast(IF({full_match(text, pattern)}, regexp_replace({text}, {literal(pattern)}, '{iso_template}'), NULL) AS date)"


def parse_iso_date(text: str) -> str:
    """Parse a date in ``yyyy-MM-dd`` or ``yyyyMMdd`` format; null if invalid."""
    return f"""try_cast(CASE
        WHEN {full_match(text, ISO_DATE_PATTERN)} THEN {text}
        WHEN {full_match(text, COMPACT_DATE_PATTERN)} THEN regexp_replace({text}, {literal(COMPACT_DATE_PATTERN)}, '$1-$2-$3')
    END AS date)"""


def parse_number(text: str) -> str:
    """Parse decimal notation, scientific notation or infinity to the nearest double; null if invalid."""
    return f"IF({full_match(text, NUMBER_PATTERN)}, try_cast({text} AS double), NULL)"


def truncated(number: str) -> str:
    """Truncate a double toward zero to a bigint; null on overflow."""
    return f"IF({number} < 9223372036854775808D, try_cast({number} AS bigint), NULL)"


def round_to_cents(number: str) -> str:
    """Round a double to two decimal places in double arithmetic, half to even, normalizing negative zero.

    ``bround`` differs because it rounds the decimal representation: it returns 1.02 for 1.015, not 1.01.
    """
    return f"(rint(({number}) * 100D) / 100D + 0D)"


def to_decimal(amount: str, decimal_type: str) -> str:
    """Cast a double from ``round_to_cents`` to a decimal type with scale 2; null on overflow."""
    return (
        f"try_cast(try_cast(rint({amount} * 100D) AS bigint) * 0.01 AS {decimal_type})"
    )
