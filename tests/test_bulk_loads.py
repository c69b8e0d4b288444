"""Test shuffle volume and correctness for loads that are too large to broadcast. The orders are synthetic."""

from random import Random

import pytest

from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING
from tallyhouse.operators.summaries import customer_orders
from tallyhouse.plans import layout, load, merge, setup
from tallyhouse.plans.refresh import refresh_summaries
from tallyhouse.plans.repair import repair_rejected
from tallyhouse.sources import csv_files
from tallyhouse.sources.scratch import Scratch, materialize
from tallyhouse.sources.tables import (
    AUDIT_LOG,
    CUSTOMER_ORDERS,
    MONTHLY_SUMMARY,
    REJECTED_ROWS,
    SALES,
)
from tests.builders import make_csv_text, make_feed_df, orders, make_staged_df, values
from tests.observe import measuring_shuffles

ORDER_COUNT = 4000
NAME_BYTES = 240

# Lower bound on the size of one full shuffle of the orders, because their random names do not compress.
TOTAL_NAME_BYTES = ORDER_COUNT * NAME_BYTES


@pytest.fixture(autouse=True)
def small_limits(configure, monkeypatch):
    configure(BROADCAST_LIMIT_SETTING, 30_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(merge, "MIN_FILE_BYTES", 2000)


def wide_rows(**overrides):
    """Return orders K1, K2 and so on, each with a long, unique product name."""
    rng = Random(0)
    names = (rng.randbytes(NAME_BYTES // 2).hex() for _ in range(ORDER_COUNT))
    return [
        {"order_id": f"K{i}", "product_name": name, **overrides}
        for i, name in enumerate(names, start=1)
    ]


@pytest.mark.parametrize(
    "adopted", [False, True], ids=["month folders", "adopted data"]
)
def test_bulk_update_shuffles_only_affected_orders(spark, store, tmp_path, adopted):
    rows = wide_rows()
    rows[0]["order_date"] = rows[1]["order_date"] = "2021-01-01"
    if adopted:
        orders(spark, *rows).write.parquet(str(tmp_path / "orders"))
        setup.adopt(store, {SALES: str(tmp_path / "orders")})
    else:
        layout.store_orders(store, orders(spark, *rows))
    updated_ids = range(1, ORDER_COUNT, 16)
    updates_df = make_staged_df(
        spark, *({"order_id": f"K{i}", "revenue": "1.00"} for i in updated_ids)
    )
    with measuring_shuffles(spark) as shuffle_bytes:
        sales_df = merge.merge_staged(store, updates_df).read(SALES)
    assert values(sales_df.orderBy("id"), "id", "product_name", "revenue") == [
        (i, row["product_name"], "1.00" if i in updated_ids else "90.00")
        for i, row in enumerate(rows, start=1)
    ]
    assert sum(shuffle_bytes) < TOTAL_NAME_BYTES / 2


@pytest.mark.parametrize("by_file_name", [False, True])
def test_new_orders_are_merged_and_assigned_ids_without_full_shuffle(
    spark, store, by_file_name
):
    layout.store_orders(store, orders(spark, {"id": 70}))
    rows = [
        {**row, "source_file": f"{'cab'[i % 3]}.csv"}
        for i, row in enumerate(wide_rows())
    ]
    duplicates = [
        {"order_id": "K2", "source_file": "d.csv", "revenue": "2.00"},
        rows[2],
    ]
    staged_df = materialize(make_staged_df(spark, *rows, *duplicates))
    with measuring_shuffles(spark) as shuffle_bytes:
        sales_df = merge.merge_staged(store, staged_df, by_file_name=by_file_name).scan(
            SALES
        )
    existing, *inserted = sales_df.orderBy("id").collect()
    assert (existing.id, existing.order_id, existing.product_name) == (
        70,
        "K1",
        "Stool",
    )
    assert len({row.id for row in inserted}) == len(inserted) == ORDER_COUNT - 1
    assert [row.first_file for row in inserted] == sorted(
        row["source_file"] for row in rows[1:]
    )
    assert {row.order_id: (row.product_name, str(row.revenue)) for row in inserted} == {
        row["order_id"]: (
            row["product_name"],
            "2.00" if row["order_id"] == "K2" else "90.00",
        )
        for row in rows[1:]
    }
    assert sum(shuffle_bytes) < TOTAL_NAME_BYTES / 2


def wide_records():
    """Return the `wide_rows` orders with each product name split across columns that no summary reads."""
    names = ((row["order_id"], row["product_name"]) for row in wide_rows())
    return [
        {
            "order_id": order_id,
            "city": name[:100],
            "customer_name": name[100:200],
            "state": name[200:],
        }
        for order_id, name in names
    ]


def test_load_shuffles_only_duplicate_records(spark, store):
    duplicates = [
        {"order_id": " K1 ", "quantity": "4"},
        {"order_id": "K2", "region": "North"},
    ]
    feed_df = materialize(
        make_feed_df(
            spark, *wide_records(), *duplicates, {"order_id": None}, {"order_id": "N/A"}
        )
    )
    with measuring_shuffles(spark) as shuffle_bytes:
        result = load.load_feed(store, feed_df)
    assert values(
        result.snapshot.read(SALES).filter("order_id IN ('K1', 'K2')"),
        "city",
        "quantity",
    ) == [("Albany", 4)]
    assert values(
        result.snapshot.read(MONTHLY_SUMMARY), "order_count", "total_units"
    ) == [(ORDER_COUNT - 1, 2 * ORDER_COUNT)]
    assert values(result.rejected_rows().orderBy("row_num"), "error") == [
        f"Row {ORDER_COUNT + 3}: unknown region 'North'",
        f"Row {ORDER_COUNT + 5}: missing required field 'order_id'",
    ]
    assert sum(shuffle_bytes) < TOTAL_NAME_BYTES / 2


def test_redelivered_file_is_shuffled_only_once(spark, store, tmp_path):
    (landing_dir := tmp_path / "drop").mkdir()
    rows = wide_records()
    (landing_dir / "a.csv").write_text(
        make_csv_text({**rows[0], "region": "east"}, *rows[1:])
    )
    with measuring_shuffles(spark) as shuffle_bytes:
        first_load = load.load_csv_folder(store, str(landing_dir))
    assert (
        first_load.rejected_rows().count() == 1
        and sum(shuffle_bytes) < TOTAL_NAME_BYTES / 2
    )
    (landing_dir / "a.csv").write_text(
        make_csv_text(*rows, {"order_id": "K2", "quantity": "4"})
    )
    with Scratch(spark) as scratch:
        delivery = csv_files.read_csv_folder(scratch, str(landing_dir))
        with measuring_shuffles(spark) as shuffle_bytes:
            accepted_df = load.Load(store).commit_records(
                scratch, store.begin(), delivery.records, delivery.files
            )
        assert accepted_df.count() == ORDER_COUNT
    assert values(store.read(MONTHLY_SUMMARY), "order_count", "total_revenue") == [
        (ORDER_COUNT, f"{90 * ORDER_COUNT + 90}.00")
    ]
    assert store.read(REJECTED_ROWS).count() == 0
    assert sum(shuffle_bytes) < 2 * TOTAL_NAME_BYTES


def test_batch_rollback_shuffles_only_affected_orders(spark, store):
    base_snapshot = layout.store_orders(store, orders(spark, {"order_id": "A"}))
    bad_rows = [
        {"order_id": order_id, "source_file": "b.csv", "revenue": "1.00"}
        for order_id in ("K1", "N")
    ]
    staged_df = materialize(make_staged_df(spark, *wide_records(), *bad_rows))
    merge.merge_staged(store, staged_df, with_summaries=True)
    with measuring_shuffles(spark) as shuffle_bytes:
        outcomes_df = merge.withdraw_batch(store, staged_df, "b.csv", base_snapshot)
    assert sorted(values(outcomes_df, "order_id", "revenue", "action")) == [
        ("K1", "90.00", "changed"),
        ("N", None, "deleted"),
    ]
    assert max(shuffle_bytes) < TOTAL_NAME_BYTES / 2


def test_repair_shuffles_only_updated_orders(spark, store):
    miscased = (
        {"order_id": f"K{i}", "region": "east", "quantity": "4"} for i in range(1, 251)
    )
    load.load_feed(
        store,
        make_feed_df(
            spark,
            *wide_records(),
            *({**row, "source_file": "b.csv"} for row in miscased),
        ),
    )
    with measuring_shuffles(spark) as shuffle_bytes:
        outcomes_df = repair_rejected(store)
    assert values(outcomes_df, "outcome", "revenue") == [("updated", "180.00")] * 250
    assert sum(shuffle_bytes) < TOTAL_NAME_BYTES / 2


def test_pending_files_are_loaded_without_full_shuffle(spark, store):
    loaded_row = {"order_id": "K1", "source_file": "0.csv"}
    load.load_feed(store, make_feed_df(spark, loaded_row))
    feed_df = materialize(make_feed_df(spark, loaded_row, *wide_records()))
    with measuring_shuffles(spark) as shuffle_bytes:
        load.load_feed(store, feed_df, pending_only=True)
    assert values(
        store.read(AUDIT_LOG).orderBy("id"),
        "source_file",
        "rows_loaded",
        "rows_inserted",
    ) == [
        ("0.csv", 1, 1),
        ("a.csv", ORDER_COUNT, ORDER_COUNT - 1),
    ]
    assert sum(shuffle_bytes) < TOTAL_NAME_BYTES / 2


@pytest.mark.parametrize(
    "limit, passes", [(30_000, 1), (3000, 2)], ids=["bitmap fits", "bitmap too large"]
)
def test_bulk_load_finds_duplicates_without_parsing_all_columns(
    spark, store, tmp_path, configure, monkeypatch, limit, passes
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    (landing_dir := tmp_path / "drop").mkdir()
    duplicates = [{"order_id": f" K{i} ", "quantity": "4"} for i in (1, 62, 63, 64)]
    invalid_rows = [
        {"order_id": "K2", "segment": "Consumer,surplus"},
        {"order_id": ""},
        {"order_id": "N/A"},
    ]
    (landing_dir / "a.csv").write_text(
        make_csv_text(*wide_records(), *duplicates, *invalid_rows)
    )
    (landing_dir / "b.csv").write_text(
        make_csv_text({"order_id": "K1", "quantity": "6"})
    )
    parsed_row_count = spark.sparkContext.accumulator(0)
    original_read = csv_files.Delivery.read

    def count_rows(batches):
        for batch in batches:
            parsed_row_count.add(batch.num_rows)
            yield batch

    def read_and_count(delivery, columns):
        df = original_read(delivery, columns)
        return df.mapInArrow(count_rows, df.schema) if "city" in columns else df

    monkeypatch.setattr(csv_files.Delivery, "read", read_and_count)
    result = load.load_csv_folder(store, str(landing_dir))
    updated_df = result.snapshot.read(SALES).filter("quantity = 4").orderBy("order_id")
    assert values(updated_df, "order_id", "revenue") == [
        ("K1", "270.00"),
        *((f"K{n}", "180.00") for n in (62, 63, 64)),
    ]
    assert values(
        result.audit_rows().orderBy("id"), "rows_loaded", "rows_rejected"
    ) == [(ORDER_COUNT, 2), (1, 0)]
    assert values(result.rejected_rows().orderBy("row_num"), "row_num") == [
        ORDER_COUNT + 6,
        ORDER_COUNT + 8,
    ]
    assert parsed_row_count.value == passes * (ORDER_COUNT + 8)


def test_bulk_rejects_replace_earlier_rejects_without_full_shuffle(spark, store):
    load.load_feed(
        store,
        make_feed_df(
            spark,
            *({"source_file": name, "region": "Old"} for name in ("0.csv", "a.csv")),
        ),
    )
    rows = [{**row, "region": "North"} for row in wide_records()]
    feed_df = materialize(make_feed_df(spark, *rows))
    with measuring_shuffles(spark) as shuffle_bytes:
        load.load_feed(store, feed_df)
    rejected_df = store.read(REJECTED_ROWS).orderBy("source_file", "row_num")
    assert values(rejected_df, "source_file", "cells.region", "cells.city") == [
        ("0.csv", "Old", "Albany"),
        *(("a.csv", "North", row["city"]) for row in rows),
    ]
    assert sum(shuffle_bytes) < TOTAL_NAME_BYTES / 2


def test_summary_refresh_shuffles_customers_only_for_order_counts(spark, store):
    customers = [{"customer_id": row["product_name"][:20]} for row in wide_rows()]
    null_customers = [{"customer_id": None}, {"customer_id": None, "region": "West"}]
    sales_df = layout.store_orders(
        store, orders(spark, *customers, customers[0], *null_customers)
    ).scan(SALES)
    with measuring_shuffles(spark) as baseline_shuffle_bytes:
        store.begin().replace(CUSTOMER_ORDERS, customer_orders(sales_df))
    with measuring_shuffles(spark) as shuffle_bytes:
        summary_df = refresh_summaries(store).read(MONTHLY_SUMMARY)
    assert values(
        summary_df.orderBy("region"), "order_count", "unique_customers", "total_revenue"
    ) == [
        (ORDER_COUNT + 2, ORDER_COUNT, f"{90 * (ORDER_COUNT + 2)}.00"),
        (1, 0, "90.00"),
    ]
    assert sum(shuffle_bytes) < 1.1 * sum(baseline_shuffle_bytes)


def test_repair_does_not_shuffle_records_that_stay_rejected(spark, store):
    rows = [
        {**row, "region": "North" if i % 100 else "east"}
        for i, row in enumerate(wide_records())
    ]
    load.load_feed(store, make_feed_df(spark, *rows))
    with measuring_shuffles(spark) as shuffle_bytes:
        outcomes_df = repair_rejected(store)
    assert values(outcomes_df.orderBy("row_num"), "outcome") == (
        ["inserted"] + ["rejected"] * 99
    ) * (ORDER_COUNT // 100)
    assert values(store.read(REJECTED_ROWS).orderBy("row_num"), "cells.city") == [
        row["city"] for row in rows if row["region"] == "North"
    ]
    assert sum(shuffle_bytes) < TOTAL_NAME_BYTES / 2


def test_upserting_small_pending_file_does_not_shuffle_adopted_table(
    spark, store, tmp_path
):
    rows = wide_records()
    rows[0]["order_date"] = "2021-01-01"
    orders(spark, *rows).write.parquet(str(tmp_path / "orders"))
    setup.adopt(store, {SALES: str(tmp_path / "orders")})
    feed_df = make_feed_df(
        spark,
        *({"order_id": order_id, "quantity": "4"} for order_id in ("K1", "K2", "N")),
    )
    with measuring_shuffles(spark) as shuffle_bytes:
        result = load.load_feed(store, feed_df, pending_only=True)
    assert values(result.audit_rows(), "rows_loaded", "rows_inserted") == [(3, 1)]
    assert values(store.read(SALES).orderBy("id"), "city", "revenue") == [
        *((row["city"], "180.00" if i < 2 else "90.00") for i, row in enumerate(rows)),
        ("Albany", "180.00"),
    ]
    assert sum(shuffle_bytes) < TOTAL_NAME_BYTES / 2
