"""Tests for detecting and repairing drift between derived tables and the orders. The corruption is synthetic."""

from tallyhouse.functions.sql import with_sql_columns
from tallyhouse.plans import layout, setup
from tallyhouse.plans.drift import detect_drift, diff_tables
from tallyhouse.plans.merge import merge_staged, withdraw_batch
from tallyhouse.plans.refresh import rebuild_derived, refresh_summaries
from tallyhouse.sources.tables import (
    CUSTOMER_ORDERS,
    LATEST_ORDERS,
    MONTHLY_SUMMARY,
    PRODUCT_SUMMARY,
    PRODUCTS,
    SALES,
)
from tests.builders import make_df, orders, make_staged_df, values


def test_diff_tables_classifies_differences_and_matches_null_keys(spark):
    def make_table(*rows):
        types = {"name": "string", "units": "bigint", "label": "string"}
        return make_df(spark, types, (dict(zip(types, row)) for row in rows))

    stored_df = make_table(
        (None, 1, None),
        ("twice", 1, "a"),
        ("twice", 1, "a"),
        ("old", None, None),
        ("off", 2, None),
    )
    expected_df = make_table(
        (None, 1, None), ("twice", 1, "a"), ("new", None, None), ("off", 3, "a")
    )
    assert sorted(values(diff_tables(stored_df, expected_df, ["name"]))) == [
        ("new", "missing", None),
        ("off", "changed", "label,units"),
        ("old", "surplus", None),
        ("twice", "repeated", None),
    ]


def test_drift_persists_after_refresh_and_is_fixed_by_rebuild(spark, store):
    layout.store_orders(
        store, orders(spark, {}, {"customer_id": "C2", "product_name": "Lamp"})
    )
    setup.refresh_products(store)
    baseline = refresh_summaries(store)
    draft = store.begin()
    draft.replace(
        MONTHLY_SUMMARY,
        with_sql_columns(baseline.read(MONTHLY_SUMMARY), unique_customers="9"),
    )
    draft.replace(
        PRODUCT_SUMMARY, baseline.scan(PRODUCT_SUMMARY).filter("product_name != 'Lamp'")
    )
    draft.append(
        CUSTOMER_ORDERS, baseline.read(CUSTOMER_ORDERS).filter("customer_id = 'C2'")
    )
    draft.replace(
        LATEST_ORDERS,
        with_sql_columns(
            baseline.read(LATEST_ORDERS), cost="IF(product_name = 'Stool', 1, cost)"
        ),
    )
    draft.commit()
    drift_df = detect_drift(refresh_summaries(store))
    assert sorted(
        values(
            drift_df,
            "relation",
            "product_name",
            "customer_id",
            "status",
            "changed_columns",
        )
    ) == [
        ("monthly_customer_orders", None, "C2", "changed", "order_count"),
        ("mv_monthly_revenue", None, None, "changed", "unique_customers"),
        ("mv_product_performance", "Lamp", None, "missing", None),
        ("product_latest_orders", "Stool", None, "changed", "cost"),
    ]
    rebuilt = rebuild_derived(store)
    assert detect_drift(rebuilt).isEmpty() and rebuilt.folders_of(
        SALES
    ) == baseline.folders_of(SALES)
    assert sorted(values(rebuilt.read(PRODUCTS))) == sorted(
        values(baseline.read(PRODUCTS))
    )


def test_incremental_refresh_resumes_after_rebuild_and_net_zero_counts_are_not_drift(
    spark, store
):
    layout.store_orders(store, orders(spark, {}))
    before = rebuild_derived(store)
    batch_df = make_staged_df(spark, {"order_id": "N", "customer_id": "C2"})
    merge_staged(store, batch_df, with_summaries=True)
    withdraw_batch(store, batch_df, "a.csv", before)
    assert (
        store.read(CUSTOMER_ORDERS).count() == 3
        and detect_drift(store.latest()).isEmpty()
    )
    assert values(
        rebuild_derived(store).read(CUSTOMER_ORDERS), "customer_id", "order_count"
    ) == [("C1", 1)]
