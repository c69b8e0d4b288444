"""Test the cleaning rules on individual field values. The dirty values are synthetic."""

import math
import random
from datetime import date
from decimal import Decimal

from tallyhouse.operators import cleaning, validation
from tests.builders import make_feed_df, values


def get_cleaned_values(spark, column, raw_values):
    cleaned_df = cleaning.clean(
        make_feed_df(spark, *({column: value} for value in raw_values))
    )
    return dict(
        zip(raw_values, values(cleaned_df.orderBy("row_num"), column), strict=True)
    )


def test_text_is_trimmed_and_null_markers_match_only_unpadded(spark):
    expected = {
        " Fresno\t": "Fresno",
        "\xa0\u3000Le  Mans\x1f\n": "Le  Mans",
        "\u200bWaco": "\u200bWaco",
        "\xc9vry": "\xc9vry",
        "Orl\xe9": "Orl\xe9",
        "N/A": None,
        " N/A": "N/A",
        " nan ": None,
        "NAN": "NAN",
        "": None,
        "\u2003": None,
        None: None,
    }
    assert get_cleaned_values(spark, "city", expected) == expected


def test_dates_are_parsed_only_in_supported_formats(spark):
    expected = {
        "2024-02-29": "2024-02-29",
        " 2024-03-05T23:59:59 ": "2024-03-05",
        "2024-03-05 00:00:00": "2024-03-05",
        "3/5/2024": "2024-03-05",
        "0001-01-01": "0001-01-01",
        "12/31/9999": "9999-12-31",
        "2023-02-29": None,
        "31/03/2025": None,
        "20250314": None,
        "2024": None,
        "2024-3-5": None,
        "2024-03-05 24:00:00": None,
        "2024-03-05 junk": None,
        "0000-01-01": None,
    }
    assert get_cleaned_values(spark, "ship_date", expected) == expected


def test_quantities_are_defaulted_and_truncated(spark):
    expected = {
        "2.9": 2,
        "-2.9": -2,
        "1e2": 100,
        "+3": 3,
        "abc": 1,
        "1d": 1,
        "": 1,
        "inf": None,
        str(2**63): None,
    }
    assert get_cleaned_values(spark, "quantity", expected) == expected


def test_amounts_are_rounded_as_doubles_half_to_even(spark):
    expected = {
        "0.125": 0.12,
        "0.135": 0.14,
        "1.015": 1.01,
        "5.": 5.0,
        ".5": 0.5,
        "$5": 0.0,
        "-Inf": -math.inf,
    }
    assert get_cleaned_values(spark, "cost", expected) == expected


def test_random_amounts_match_python_parsing_and_rounding(spark):
    rng = random.Random(5)
    raw_values = [
        "".join(rng.choices("0123456789" * 2 + "55..+-e", k=rng.randrange(1, 14)))
        for _ in range(3000)
    ]

    def parse_amount(value):
        try:
            cents = float(value) * 100
        except ValueError:
            cents = 0
        return Decimal(round(cents)) / 100 if abs(cents) < 10**12 - 0.5 else None

    validated_df = validation.screen(
        cleaning.clean(make_feed_df(spark, *({"cost": value} for value in raw_values)))
    )
    assert [row.cost for row in validated_df.orderBy("row_num").collect()] == list(
        map(parse_amount, raw_values)
    )


def test_random_dates_match_python_calendar_validation(spark):
    rng = random.Random(6)
    expected = {}
    for _ in range(1500):
        year = rng.choice((0, 4, 100, 1582, 1900, 2000, 2023))
        month = rng.randrange(14)
        day = rng.randrange(33)
        try:
            iso_date = date(year, month, day).isoformat()
        except ValueError:
            iso_date = None
        expected |= {
            f"{year:04}-{month:02}-{day:02}": iso_date,
            f"{month}/{day}/{year:04}": iso_date,
        }
    assert get_cleaned_values(spark, "order_date", expected) == expected


def test_negative_zero_is_normalized(spark):
    assert (
        math.copysign(1, get_cleaned_values(spark, "cost", ["-0.004"])["-0.004"]) == 1
    )


def test_amounts_are_derived_from_available_columns(spark):
    source_amounts = {"revenue": "999", "profit": "888"}
    feed_df = make_feed_df(
        spark,
        source_amounts,
        {**source_amounts, "discount": "15"},
        {
            **source_amounts,
            "quantity": "1",
            "unit_price": "0.25",
            "discount": "0.5",
            "cost": "0.05",
        },
        {**source_amounts, "absent_columns": ["cost"]},
        {**source_amounts, "absent_columns": ["discount"]},
        {**source_amounts, "absent_columns": ["discount", "revenue"]},
        {**source_amounts, "absent_columns": ["revenue", "profit"]},
        {**source_amounts, "quantity": "inf"},
    )
    assert values(
        cleaning.clean(feed_df).orderBy("row_num"), "discount", "revenue", "profit"
    ) == [
        (0.1, 90.0, 30.0),
        (1.0, 0.0, -60.0),
        (0.5, 0.12, 0.07),
        (0.1, 90.0, 888.0),
        (None, 999.0, 939.0),
        (None, None, 888.0),
        (0.1, 90.0, 30.0),
        (0.1, None, None),
    ]


def test_segment_defaults_only_when_column_is_missing(spark):
    feed_df = make_feed_df(
        spark, {"segment": ""}, {"segment": None, "absent_columns": ["segment"]}
    )
    assert values(cleaning.clean(feed_df).orderBy("row_num"), "segment") == [
        None,
        "Consumer",
    ]


def test_deduplication_keeps_last_record_per_order_and_file(spark):
    row_without_id = {
        "source_file": "c.csv",
        "order_id": None,
        "absent_columns": ["order_id"],
    }
    feed_df = make_feed_df(
        spark,
        {"order_id": "A"},
        {"order_id": " A "},
        {"order_id": "a"},
        {"order_id": ""},
        {"order_id": "NULL"},
        {"order_id": "A", "source_file": "b.csv"},
        row_without_id,
        row_without_id,
    ).repartition(3)
    expected = [
        (3, "A", 2),
        (4, "a", 1),
        (6, None, 2),
        (7, "A", 1),
        (8, None, 1),
        (9, None, 1),
    ]
    assert (
        values(
            cleaning.count_duplicates(feed_df).orderBy("row_num"),
            "row_num",
            "order_id",
            "copies",
        )
        == expected
    )
    assert values(
        cleaning.keep_last(feed_df).orderBy("row_num"), "row_num", "order_id"
    ) == [row[:2] for row in expected]


def test_arbitrary_dataframe_can_be_cleaned_as_feed(spark):
    raw_df = spark.sql(
        "SELECT 7 AS line, ' K1' AS order_id, 3 AS quantity, 2.5 AS unit_price, 0 AS discount"
    )
    df = cleaning.clean(cleaning.as_feed(raw_df, "upload", row_num="line"))
    assert values(df, "row_num", "order_id", "revenue", "profit", "segment") == [
        (7, "K1", 7.5, None, "Consumer")
    ]
