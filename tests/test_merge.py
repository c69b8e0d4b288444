"""Tests for upserting into the orders table and refreshing the downstream summaries and dimensions."""

from datetime import UTC, datetime

import pytest

from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING
from tallyhouse.operators.summaries import monthly_summary, product_summary
from tallyhouse.plans import layout, merge, setup
from tallyhouse.plans.duckdb_sql import UPSERTED_ORDERS
from tallyhouse.plans.merge import merge_staged, withdraw_batch
from tallyhouse.plans.refresh import obsolete_folders, refresh_summaries
from tallyhouse.schema import ORDER_COLUMNS
from tallyhouse.sources.datasets import read_orders, read_staged
from tallyhouse.sources.tables import (
    CONFIRMATIONS,
    MONTHLY_SUMMARY,
    PRODUCT_SUMMARY,
    PRODUCTS,
    REGIONS,
    SALES,
)
from tests.builders import catalog, orders, make_staged_df, values
from tests.compare import assert_matches_sql, assert_same_table

LOAD_TIME = datetime(2025, 8, 1, tzinfo=UTC)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**7])
def test_upsert_updates_only_mutable_columns_of_existing_orders(
    spark, store, configure, broadcast_bytes
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    layout.store_orders(store, orders(spark, {"id": 40}, {"id": 7}))
    immutable_overrides = {"order_date": "2025-01-01", "region": "West"}
    staged_df = make_staged_df(
        spark,
        {
            "order_id": "K1",
            "source_file": "b.csv",
            **immutable_overrides,
            "revenue": "5.00",
            "ship_date": None,
        },
        {"order_id": "K1", "source_file": "a.csv", "revenue": "4.00"},
        {"order_id": "A", "source_file": "c.csv", "revenue": "3.00"},
        {"order_id": "Z", "source_file": "c.csv", "revenue": "2.00"},
        {
            "order_id": "Z",
            "source_file": "B.csv",
            **immutable_overrides,
            "revenue": "1.00",
        },
    )
    sales_df = (
        merge_staged(store, staged_df.unionByName(staged_df), LOAD_TIME)
        .read(SALES)
        .orderBy("id")
    )
    assert values(
        sales_df, "order_id", "order_date", "region", "revenue", "ship_date"
    ) == [
        ("K2", "2024-03-05", "East", "90.00", "2024-03-08"),
        ("K1", "2024-03-05", "East", "5.00", None),
        ("Z", "2025-01-01", "West", "2.00", "2024-03-08"),
        ("A", "2024-03-05", "East", "3.00", "2024-03-08"),
    ]
    ids, created_times = zip(
        *sales_df.selectExpr("id", "unix_seconds(created_at)").collect()
    )
    assert ids[:2] == (7, 40) and 40 < ids[2] < ids[3]
    assert [time == LOAD_TIME.timestamp() for time in created_times] == [
        False,
        False,
        True,
        True,
    ]


def test_only_partitions_with_updated_rows_are_rewritten(spark, store):
    days = ("2024-01-01", "2024-02-01", "2024-03-01")
    before = layout.store_orders(
        store, orders(spark, *({"order_date": day} for day in days))
    )
    staged_df = make_staged_df(
        spark,
        {"order_id": "K1", "revenue": "1.00"},
        {"order_id": "K2"},
        {"order_id": "N", "order_date": days[2]},
    )
    after = merge_staged(store, staged_df)
    assert set(before.folders_of(SALES)) - set(after.folders_of(SALES)) == set(
        before.folders_of(SALES, {202401})
    )
    assert [
        len(after.folders_of(SALES, {month})) for month in (202401, 202402, 202403)
    ] == [1, 1, 2]
    assert merge_staged(store, staged_df).version == after.version


@pytest.mark.parametrize(
    "min_file_bytes", [0, 10**9], ids=["rewritten in place", "rewritten with a shuffle"]
)
def test_incremental_merges_match_single_merge(
    spark, store, folders, monkeypatch, min_file_bytes
):
    monkeypatch.setattr(merge, "MIN_FILE_BYTES", min_file_bytes)
    data_dir = folders["awkward"]
    layout.store_orders(store, read_orders(spark, data_dir))
    for file_filter in (
        "source_file < 'a'",
        "source_file BETWEEN 'a' AND 'b'",
        "source_file > 'b'",
    ):
        refresh_summaries(store)
        merge_staged(store, read_staged(spark, data_dir).filter(file_filter))
    final = refresh_summaries(store)
    sales_df = final.read(SALES)
    assert_matches_sql(sales_df.select(*ORDER_COLUMNS), data_dir, UPSERTED_ORDERS)
    assert sales_df.select("id").distinct().count() == sales_df.count()
    assert_same_table(
        final.read(MONTHLY_SUMMARY).toArrow(), monthly_summary(sales_df).toArrow()
    )
    assert_same_table(
        final.scan(PRODUCT_SUMMARY).toArrow(), product_summary(sales_df).toArrow()
    )


def test_rewrite_compacts_small_files(spark, store):
    for order_id in "AB":
        merge_staged(store, make_staged_df(spark, {"order_id": order_id}))
    assert len(store.read(SALES).inputFiles()) == 2
    updates_df = make_staged_df(
        spark, *({"order_id": order_id, "profit": "0"} for order_id in "AB")
    )
    assert len(merge_staged(store, updates_df).read(SALES).inputFiles()) == 1


def test_single_update_rewrites_one_file_in_multi_file_partition(
    spark, store, configure
):
    configure("spark.sql.files.maxRecordsPerFile", 2)
    layout.store_orders(store, orders(spark, *[{}] * 6))
    files_before = set(refresh_summaries(store).read(SALES).inputFiles())
    merge_staged(store, make_staged_df(spark, {"order_id": "K3", "revenue": "1.00"}))
    final = refresh_summaries(store)
    files_after = set(final.read(SALES).inputFiles())
    assert (
        len(files_before) >= 3
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )
    assert values(final.read(PRODUCT_SUMMARY), "order_count", "total_revenue") == [
        (6, "451.00")
    ]
    assert values(final.read(MONTHLY_SUMMARY), "order_count", "total_revenue") == [
        (6, "451.00")
    ]
    merge_staged(store, make_staged_df(spark, {"order_id": "N"}))
    refresh_summaries(store)
    obsolete_files = [
        path.rpartition("/")[2] for path in obsolete_folders(store) if "/sales/" in path
    ]
    assert obsolete_files == [
        path.rpartition("/")[2] for path in files_before - files_after
    ]


def test_insert_reads_last_id_from_commit_metadata(spark, store, monkeypatch):
    layout.store_orders(store, orders(spark, {"id": 40}))
    merge_staged(store, make_staged_df(spark, {"order_id": "A"}))
    merge_staged(store, make_staged_df(spark, {"order_id": "A", "profit": "0"}))
    monkeypatch.setattr(merge, "last_id", None)
    assert values(
        merge_staged(store, make_staged_df(spark, {"order_id": "B"}))
        .read(SALES)
        .orderBy("id"),
        "id",
    ) == [40, 41, 42]


def test_withdraw_batch_reverts_its_changes_and_preserves_later_updates(spark, store):
    before = layout.store_orders(store, orders(spark, {}, {}, {}))
    bad_rows = [
        {"order_id": key, "source_file": "b.csv", "revenue": "1.00"}
        for key in ("K1", "K2", "M", "N")
    ]
    later_rows = [
        {"order_id": key, "source_file": "c.csv", "region": "West", "revenue": "2.00"}
        for key in ("K2", "N")
    ]
    staged_df = make_staged_df(
        spark, *bad_rows, {"order_id": "K3", "source_file": "b.csv"}, *later_rows
    )
    row_identities = set(
        merge_staged(store, staged_df)
        .read(SALES)
        .select("order_id", "id", "created_at")
        .collect()
    )
    assert values(
        withdraw_batch(store, staged_df, "b.csv", before).orderBy("order_id"),
        "region",
        "revenue",
        "action",
    ) == [
        ("East", "90.00", "changed"),
        ("East", "2.00", "unchanged"),
        ("East", "90.00", "unchanged"),
        (None, None, "deleted"),
        ("West", "2.00", "changed"),
    ]
    final = store.latest()
    assert (
        set(final.read(SALES).select("order_id", "id", "created_at").collect())
        < row_identities
    )
    assert (
        values(final.read(PRODUCT_SUMMARY), "total_revenue") == ["184.00"]
        and final.read(CONFIRMATIONS).isEmpty()
    )
    withdraw_batch(store, staged_df, "b.csv", before)
    assert store.latest().version == final.version


def test_summaries_refresh_incrementally_from_changed_partitions(spark, store):
    orders_df = orders(
        spark,
        {"order_date": "2024-01-01"},
        {"order_date": "2024-02-01", "discount": "0.30"},
    )
    layout.store_orders(store, orders_df)
    old_summary_df = refresh_summaries(store).read(PRODUCT_SUMMARY)
    merge_staged(store, make_staged_df(spark, {"order_id": "K2", "revenue": "10.00"}))
    merge_staged(
        store,
        make_staged_df(
            spark, {"order_id": "N", "order_date": "2024-02-02", "discount": "0.20"}
        ),
    )
    assert obsolete_folders(store) == []
    refreshed = refresh_summaries(store)
    assert values(
        refreshed.read(MONTHLY_SUMMARY).orderBy("month"),
        "total_revenue",
        "order_count",
        "unique_customers",
    ) == [
        ("90.00", 1, 1),
        ("100.00", 2, 1),
    ]
    assert values(refreshed.read(PRODUCT_SUMMARY), "total_revenue", "avg_discount") == [
        ("190.00", pytest.approx(0.2))
    ]
    assert values(old_summary_df, "total_revenue") == ["180.00"]
    assert refresh_summaries(store).version == refreshed.version


def test_initialize_is_idempotent(store):
    initial = setup.initialize(store)
    assert values(initial.read(REGIONS).orderBy("id")) == [
        (1, "East", "United States", "America/New_York"),
        (2, "West", "United States", "America/Los_Angeles"),
        (3, "Central", "United States", "America/Chicago"),
        (4, "South", "United States", "America/Chicago"),
    ]
    assert setup.initialize(store).version == initial.version


def test_adopt_orders_accepts_only_valid_external_tables(spark, store, tmp_path):
    valid_path = str(tmp_path / "sound")
    invalid_path = str(tmp_path / "unsound")
    orders(spark, {}, {}).write.parquet(valid_path)
    orders(
        spark, {}, {"order_id": "K1"}, {"discount": "1.01", "region": None}
    ).write.parquet(invalid_path)
    with pytest.raises(
        ValueError,
        match=r"region \(null\): 1, discount \(range\): 1, order_id \(unique\): 1$",
    ):
        setup.adopt_orders(store, invalid_path)
    assert setup.adopt_orders(store, valid_path).read(SALES).count() == 2
    original_files = sorted(path.name for path in (tmp_path / "sound").iterdir())
    assert (
        merge_staged(store, make_staged_df(spark, {"revenue": "1.00"}))
        .read(SALES)
        .count()
        == 2
    )
    assert (
        sorted(path.name for path in (tmp_path / "sound").iterdir()) == original_files
    )


def test_refresh_products_preserves_ids_and_uses_latest_order(spark, store):
    draft = store.begin()
    draft.replace(PRODUCTS, catalog(spark, "Kite", "Stool"))
    order_rows = (
        {"cost": "1.00"},
        {"cost": "0.05", "sub_category": None},
        {"product_name": "Lamp", "cost": "-0.05"},
    )
    draft.replace(SALES, orders(spark, *order_rows))
    draft.commit()
    products_df = setup.refresh_products(store).read(PRODUCTS).orderBy("id")
    assert values(products_df, "id", "product_name", "sub_category", "base_cost") == [
        (1, "Kite", None, "10.00"),
        (2, "Stool", None, "0.03"),
        (3, "Lamp", "Chairs", "-0.03"),
    ]
    assert (
        setup.refresh_products(store).read(PRODUCTS).orderBy("id").collect()
        == products_df.collect()
    )
