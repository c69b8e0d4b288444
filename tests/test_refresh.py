"""Test incremental refresh of summaries, the product dimension and published views from order table changes."""

import random

import pytest

from tallyhouse.operators import dimensions
from tallyhouse.operators.summaries import (
    customer_orders,
    monthly_summary,
    product_summary,
)
from tallyhouse.plans import layout, load, setup
from tallyhouse.plans.changes import SUMMARIZED_VERSION, Change
from tallyhouse.plans.merge import merge_staged, readmit_batch, withdraw_batch
from tallyhouse.plans.refresh import refresh_summaries
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import (
    CUSTOMER_ORDERS,
    LATEST_ORDERS,
    MONTHLY_SUMMARY,
    PRODUCT_SUMMARY,
    PRODUCTS,
    SALES,
)
from tests.builders import make_feed_df, orders, make_staged_df, values
from tests.compare import assert_same_table
from tests.observe import unreadable


def get_input_files(snapshot, table) -> set[str]:
    return set(snapshot.read(table).inputFiles())


def assert_matches_full_rebuild(snapshot):
    orders_df = snapshot.read(SALES)
    assert_same_table(
        snapshot.read(MONTHLY_SUMMARY).toArrow(), monthly_summary(orders_df).toArrow()
    )
    assert_same_table(
        snapshot.scan(PRODUCT_SUMMARY).toArrow(), product_summary(orders_df).toArrow()
    )
    if snapshot.has(LATEST_ORDERS):
        assert_same_table(
            snapshot.read(LATEST_ORDERS).toArrow(),
            dimensions.latest_orders(orders_df).toArrow(),
        )


def test_refresh_after_update_reads_no_order_files_or_customer_counts(spark, store):
    layout.store_orders(
        store, orders(spark, *({"customer_id": f"C{i % 3}"} for i in range(8)))
    )
    before = refresh_summaries(store)
    merged = merge_staged(
        store, make_staged_df(spark, {"order_id": "K3", "revenue": "1.00"})
    )
    changes_df = Change.since(merged, SUMMARIZED_VERSION).rows()
    assert sorted(values(changes_df, "sign", "order_id", "revenue")) == [
        (-1, "K3", "90.00"),
        (1, "K3", "1.00"),
    ]
    with unreadable(
        get_input_files(before, SALES)
        | get_input_files(merged, SALES)
        | get_input_files(before, CUSTOMER_ORDERS)
    ):
        after = refresh_summaries(store)
    assert after.folders_of(CUSTOMER_ORDERS) == before.folders_of(CUSTOMER_ORDERS)
    assert values(after.read(MONTHLY_SUMMARY), "total_revenue", "unique_customers") == [
        ("631.00", 3)
    ]


def test_refresh_after_non_merge_write_reads_only_changed_files(
    spark, store, configure
):
    configure("spark.sql.files.maxRecordsPerFile", 2)
    layout.store_orders(
        store, orders(spark, *({"customer_id": f"C{i % 7}"} for i in range(8)))
    )
    setup.refresh_products(store)
    before = refresh_summaries(store)
    (file,) = values(
        before.scan(SALES, located=True).filter("order_id = 'K3'"), "stored_file.path"
    )
    txn = store.begin()
    txn.append(
        SALES, before.scan(SALES, [file]).filter("order_id != 'K3'"), replacing=[file]
    )
    txn.commit()
    unchanged_files = get_input_files(before, SALES) & get_input_files(
        merge_staged(store, make_staged_df(spark, {"order_id": "N"})), SALES
    )
    with unreadable(unchanged_files):
        after = refresh_summaries(store)
    assert len(unchanged_files) == 3 and values(
        after.read(MONTHLY_SUMMARY), "order_count", "unique_customers"
    ) == [(8, 6)]
    assert_matches_full_rebuild(after)


def test_refresh_uses_final_state_of_order_inserted_then_replaced(spark, store):
    layout.store_orders(store, orders(spark, {}))
    setup.refresh_products(store)
    refresh_summaries(store)
    for file_name, order_date in (("b.csv", "2025-01-01"), ("a.csv", "2023-01-01")):
        row = {
            "order_id": "N",
            "source_file": file_name,
            "order_date": order_date,
            "customer_id": file_name,
        }
        merge_staged(store, make_staged_df(spark, row), by_file_name=True)
    assert_matches_full_rebuild(refresh_summaries(store))


def test_refresh_after_insert_skips_existing_orders_and_unaffected_months(spark, store):
    layout.store_orders(
        store, orders(spark, {}, {"order_date": "2024-01-01", "product_name": "Lamp"})
    )
    setup.refresh_products(store)
    before = refresh_summaries(store)
    customer_by_order = {"L": "C1", "M": "C2", "N": None, "A": "C2"}
    new_orders = [
        {"order_id": key, "customer_id": value, "cost": "9.00"}
        for key, value in customer_by_order.items()
    ]
    merge_staged(store, make_staged_df(spark, *new_orders))
    other_month_files = {
        path for path in get_input_files(before, CUSTOMER_ORDERS) if "202401" in path
    }
    with unreadable(get_input_files(before, SALES) | other_month_files):
        after = refresh_summaries(store)
    assert values(
        after.read(MONTHLY_SUMMARY).orderBy("month"), "order_count", "unique_customers"
    ) == [(1, 1), (5, 2)]
    products_df = after.read(PRODUCTS).orderBy("id")
    assert values(products_df, "product_name", "base_cost") == [
        ("Lamp", "30.00"),
        ("Stool", "4.50"),
    ]


def test_derived_tables_match_full_rebuild_after_inserts_updates_and_withdrawals(
    spark, store
):
    rng = random.Random(7)

    def make_random_order() -> dict:
        return {
            "order_date": f"2024-0{rng.randint(1, 3)}-1{rng.randint(0, 9)}",
            "region": rng.choice(["East", "West"]),
            "customer_id": rng.choice([None, *"ABCDE"]),
            "product_name": rng.choice(["Stool", "Lamp", "Desk", "Pen"]),
            "revenue": f"{rng.randint(-9, 99)}.50",
            "cost": f"{rng.randint(1, 99)}.00",
        }

    unchanged_order = {"order_date": "2020-01-01", "product_name": "Pen"}
    initial_rows = [
        *(make_random_order() for _ in range(12)),
        {**unchanged_order, "order_id": "Z"},
    ]
    before = layout.store_orders(store, orders(spark, *initial_rows))
    staged_rows = [
        {**make_random_order(), "source_file": file_name, "order_id": f"K{i}"}
        for file_name in "abc"
        for i in rng.sample(range(1, 30), 12)
    ]
    new_product_order = {
        "source_file": "b",
        "order_id": "Y",
        "order_date": "2025-05-05",
        "product_name": "Kite",
    }
    staged_df = make_staged_df(spark, *staged_rows, new_product_order)
    setup.refresh_products(store)
    refresh_summaries(store)
    merge_staged(store, staged_df.filter("source_file = 'a'"))
    assert_matches_full_rebuild(
        merge_staged(store, staged_df.filter("source_file > 'a'"), with_summaries=True)
    )
    for file_name in "ba":
        withdraw_batch(store, staged_df, file_name, before)
        assert_matches_full_rebuild(store.latest())
    expected_df = customer_orders(store.read(SALES)).drop("slot")
    counts_df = (
        store.read(CUSTOMER_ORDERS)
        .groupBy(*expected_df.columns[:-1])
        .sum("order_count")
        .toDF(*expected_df.columns)
    )
    assert_same_table(
        counts_df.filter("order_count != 0").toArrow(), expected_df.toArrow()
    )


def test_withdrawn_batches_are_skipped_until_readmitted(spark, store):
    before = store.latest()
    staged_df = make_staged_df(
        spark,
        *(
            {"source_file": name, "revenue": f"{i}.00"}
            for i, name in enumerate("abc", 1)
        ),
    )
    merge_staged(store, staged_df)
    withdraw_batch(store, staged_df, "b", before)
    assert values(
        withdraw_batch(Store(spark, store.root), staged_df, "c", before), "revenue"
    ) == ["1.00"]
    assert values(merge_staged(store, staged_df).read(SALES), "revenue") == ["1.00"]
    readmit_batch(store, "b")
    assert values(merge_staged(store, staged_df).read(SALES), "revenue") == ["2.00"]


def test_multi_commit_load_refreshes_summaries_in_every_commit(spark, store):
    load.load_feed(
        store,
        make_feed_df(spark, {"source_file": "a.csv"}, {"source_file": "b.csv"}),
        commits=2,
    )
    assert store.latest().version == 2
    assert [
        values(store.at(version).read(MONTHLY_SUMMARY), "order_count")
        for version in (1, 2)
    ] == [[1], [2]]
