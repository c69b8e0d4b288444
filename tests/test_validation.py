"""Test business rules, table constraints and their error messages. The invalid values are synthetic test data."""

from tallyhouse.operators import cleaning, validation
from tests.builders import make_feed_df, values


def assert_errors(validated_df, messages):
    expected = [
        message and f"Row {row_num}: {message}"
        for row_num, message in enumerate(messages, start=2)
    ]
    assert values(validated_df.orderBy("row_num"), "error") == expected


def test_load_validation_reports_first_error_per_row(spark):
    cases = [
        ({}, None),
        (
            {
                "segment": "",
                "ship_date": "soon",
                "quantity": "many",
                "absent_columns": ["cost"],
            },
            None,
        ),
        (
            {"order_date": "2024-02-30", "region": "North"},
            "missing required field 'order_date'",
        ),
        ({"absent_columns": ["discount"]}, "missing required field 'discount'"),
        ({"quantity": "inf"}, "missing required field 'quantity'"),
        ({"region": "North", "quantity": "0"}, "unknown region 'North'"),
        ({"category": "Toys"}, "unknown category 'Toys'"),
        ({"quantity": "0.5"}, "quantity must be > 0, got 0"),
        ({"unit_price": "-1"}, "unit_price must be >= 0"),
        ({"segment": "consumer"}, "unknown segment 'consumer'"),
        ({"customer_id": "\U0001f4e6" * 20}, None),
        ({"customer_id": "x" * 21}, "customer_id is longer than 20 characters"),
        ({"quantity": "2147483648", "unit_price": "0"}, "quantity is out of range"),
        ({"unit_price": "1e8"}, "unit_price is out of range"),
        (
            {"unit_price": "99999999.99", "quantity": "101", "discount": "0"},
            "revenue is out of range",
        ),
        ({"cost": "-inf"}, "cost is out of range"),
    ]
    rows, messages = zip(*cases)
    assert_errors(
        validation.screen(cleaning.clean(make_feed_df(spark, *rows))), messages
    )


def test_raw_values_are_validated_without_cleaning(spark):
    cases = [
        (
            {
                "order_date": "20240305",
                "quantity": " +2 ",
                "order_id": "NA",
                "segment": "",
            },
            None,
        ),
        ({"product_name": "\u3000"}, "missing required field 'product_name'"),
        ({"order_date": "3/5/2024"}, "invalid order_date '3/5/2024'"),
        ({"region": " East"}, "unknown region ' East'"),
        ({"quantity": "2.0"}, "invalid quantity '2.0'"),
        ({"quantity": "-03"}, "quantity must be > 0, got -3"),
        ({"quantity": "9" * 40}, None),
        ({"unit_price": "free"}, "invalid unit_price 'free'"),
        ({"discount": "15%"}, "invalid discount '15%'"),
        ({"discount": "1.5"}, "discount must be between 0 and 1, got 1.5"),
        ({"segment": " "}, "unknown segment ' '"),
    ]
    rows, messages = zip(*cases)
    assert_errors(
        validation.with_first_error(
            validation.prepare_raw_cells(make_feed_df(spark, *rows)),
            validation.text_checks(),
        ),
        messages,
    )


def test_all_failures_lists_every_constraint_violation(spark):
    cleaned_df = cleaning.clean(
        make_feed_df(
            spark,
            {},
            {"order_id": "x" * 21, "region": "", "unit_price": "inf", "discount": "1"},
        )
    )
    assert sorted(
        values(
            validation.all_failures(cleaned_df, validation.constraint_checks()),
            "row_num",
            "field",
            "reason",
        )
    ) == [
        (3, "order_id", "length"),
        (3, "profit", "range"),
        (3, "region", "null"),
        (3, "revenue", "range"),
        (3, "unit_price", "range"),
    ]


def test_allowed_values_are_configurable(spark):
    cleaned_df = cleaning.clean(
        make_feed_df(spark, {"region": "O'ahu"}, {"region": "East"})
    )
    assert_errors(
        validation.validate(cleaned_df, validation.Rules(regions=["O'ahu"])),
        [None, "unknown region 'East'"],
    )


def test_missing_cost_column_defaults_to_zero_and_keeps_supplied_profit(spark):
    feed_df = make_feed_df(
        spark, {"cost": None, "profit": "12.345", "absent_columns": ["cost"]}
    )
    assert values(
        validation.get_accepted_rows(validation.screen(cleaning.clean(feed_df))),
        "cost",
        "profit",
    ) == [("0.00", "12.34")]
