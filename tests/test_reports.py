"""Test report properties not covered by the SQL comparison: row order, parameters, exports and estimation error."""

import json
import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tallyhouse.plans import layout
from tallyhouse.quality.copies import reconcile_copy
from tallyhouse.quality.orders import count_constraint_violations
from tallyhouse.reports import bridge, estimates, queries
from tallyhouse.sources.datasets import read_orders
from tallyhouse.sources.tables import SALES
from tests.builders import catalog, orders, values
from tests.compare import assert_same_table

DATASET_VARIANTS = ["generated", "awkward", "empty"]


def read_stored_orders(folder):
    orders_pdf = pd.read_parquet(f"{folder}/stored_orders.parquet")
    return orders_pdf.assign(order_year=[day.year for day in orders_pdf.order_date])


def test_layout_preserves_rows_and_date_slices_prune_partitions(spark, store, folders):
    orders_df = read_orders(spark, folders["awkward"])
    snapshot = layout.store_orders(store, orders_df)
    assert_same_table(snapshot.read(SALES).toArrow(), orders_df.toArrow())
    slice_df = layout.read_slice(
        snapshot, layout.Slice(date(2024, 3, 15), date(2024, 4, 14), region="West")
    )
    assert (
        len(slice_df.collect())
        == orders_df.where("order_date >= '2024-03-15' AND region = 'West'").count()
        > 0
    )
    scan = slice_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 2
    assert "EqualTo(region,West)" in scan.metadata().apply("PushedFilters")


@pytest.mark.parametrize("data", DATASET_VARIANTS)
def test_distinct_customer_estimates_are_within_tolerance_at_every_level(
    spark, folders, data
):
    orders_pdf = read_stored_orders(folders[data])
    truncate_by_level = {
        "month": lambda day: day.replace(day=1),
        "year": lambda day: day.replace(month=1, day=1),
        "all": lambda day: None,
    }
    expected = {}
    for row in orders_pdf.itertuples():
        for level, truncate in truncate_by_level.items():
            expected.setdefault(
                (level, truncate(row.order_date), row.region, row.category), []
            ).append(row.customer_id)
    actual = {
        row[:4]: row
        for row in queries.approx_unique_customers(spark, folders[data]).collect()
    }
    assert actual.keys() == expected.keys()
    for key, customer_ids in expected.items():
        exact_count = len(set(customer_ids) - {None})
        assert actual[key].orders == len(customer_ids)
        assert abs(actual[key].customers - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        )


@pytest.fixture(scope="module")
def crowd(spark):
    """Return orders with enough distinct customers, products and amounts to put sketches in estimation mode."""
    return spark.range(0, 300_000, 1, 6).selectExpr(
        "concat('K', id) AS order_id",
        "date_add(DATE '2024-01-01', int(id % 366)) AS order_date",
        "'East' AS region",
        "'Furniture' AS category",
        "concat('C', id % 120000) AS customer_id",
        "CASE WHEN id % 200 = 0 THEN 'often' WHEN id % 260 = 1 THEN 'less' ELSE string(id) END AS product_name",
        "CAST(id * 0.01 AS decimal(12,2)) AS revenue",
    )


def test_estimates_stay_within_error_bounds_at_high_cardinality(crowd):
    (customer_count,) = values(
        estimates.estimate_distinct_customers(
            estimates.build_customer_sketches(crowd)
        ).where("level = 'all'"),
        "customers",
    )
    assert customer_count == pytest.approx(120_000, rel=0.05)
    (quantiles,) = (
        estimates.estimate_order_value_quantiles(crowd)
        .select("p50", "p90", "p99")
        .collect()
    )
    assert [float(value) / 3000 for value in quantiles] == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.002
    )
    assert values(
        estimates.find_heavy_hitters(crowd), "product_name", "estimated_orders"
    ) == [("often", pytest.approx(1500, abs=300))]


@pytest.mark.parametrize("data", DATASET_VARIANTS)
def test_heavy_hitters_are_complete_and_within_error_bounds(spark, folders, data):
    orders_pdf = read_stored_orders(folders[data])
    region_totals = orders_pdf.groupby("region").size()
    actual = {
        row[:2]: row
        for row in queries.heavy_hitter_products(spark, folders[data]).collect()
    }
    for key, count in orders_pdf.groupby(["region", "product_name"]).size().items():
        region_total = region_totals[key[0]]
        if key in actual:
            assert (
                count >= 0.004 * region_total
                and abs(actual[key].estimated_orders - count) <= 0.001 * region_total
            )
            assert actual[key].region_orders == region_total
        else:
            assert count < 0.005 * region_total


@pytest.mark.parametrize("lanes", [1, 5])
def test_heavy_hitters_stay_within_error_bounds_after_merging_full_sketches(
    spark, lanes
):
    num_rows = 240_000
    name_expr = "CASE WHEN id % 200 = 0 THEN 'Spread' WHEN id < 1300 THEN 'Bunched' WHEN id % 260 = 1 THEN 'Rare' END"
    orders_df = spark.range(num_rows, numPartitions=12).selectExpr(
        "'East' AS region", f"coalesce({name_expr}, string(id)) AS product_name"
    )
    actual = {
        row.product_name: row
        for row in estimates.find_heavy_hitters(orders_df, lanes=lanes).collect()
    }
    assert actual.keys() == {"Spread", "Bunched"}
    for product, count in (("Spread", 1200), ("Bunched", 1293)):
        assert (
            abs(actual[product].estimated_orders - count) <= 0.0005 * num_rows
            and actual[product].region_orders == num_rows
        )


@pytest.mark.parametrize("data", DATASET_VARIANTS)
def test_stratified_sample_has_expected_size_weights_and_distribution(
    spark, folders, data
):
    sample_pdf = queries.dashboard_sample(spark, folders[data]).toArrow().to_pandas()
    assert sample_pdf.order_id.is_unique
    for (region, category), stratum in read_stored_orders(folders[data]).groupby(
        ["region", "category"]
    ):
        stratum_sample = sample_pdf[
            (sample_pdf.region == region) & (sample_pdf.category == category)
        ]
        assert len(stratum_sample) == math.ceil(len(stratum) / 100) and set(
            stratum_sample.order_id
        ) <= set(stratum.order_id)
        assert stratum_sample.weight.sum() == pytest.approx(len(stratum))
        for column in ("revenue", "order_date"):
            population, sampled = np.sort(stratum[column]), np.sort(
                stratum_sample[column]
            )
            ecdfs = [
                np.searchsorted(arr, population, "right") / len(arr)
                for arr in (population, sampled)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 2.5 / math.sqrt(
                len(stratum_sample)
            )


def test_sample_selects_lowest_hashes_regardless_of_partitioning(crowd):
    expected_df = (
        crowd.selectExpr("order_id", "xxhash64(0, order_id) AS draw")
        .orderBy("draw")
        .limit(3000)
    )
    assert set(
        values(estimates.draw_stratified_sample(crowd.repartition(5)), "order_id")
    ) == set(values(expected_df, "order_id"))


def test_revenue_bridge_matches_manual_calculation(spark):
    orders_df = orders(
        spark,
        {
            "order_date": "2023-05-01",
            "quantity": "3",
            "unit_price": "10.00",
            "revenue": "25.00",
        },
        {
            "order_date": "2024-05-01",
            "quantity": "5",
            "unit_price": "12.00",
            "revenue": "48.00",
        },
        {"order_date": "2023-05-01", "product_name": "Lamp", "revenue": "7.00"},
        {"order_date": "2024-05-01", "product_name": "Desk", "revenue": "100.00"},
    )
    # Stool revenue rises by 23: a volume effect (2 extra units at 25/3), a price effect (5 units at +2) and a residual.
    effects = ("100.00", "-7.00", "16.67", "10.00", "-3.67")
    assert values(bridge.compute_revenue_bridge(orders_df)) == [
        (2024, "East", "Furniture", "32.00", "148.00", *effects)
    ]


def test_reconciliation_and_constraint_checks_detect_corrupted_copy(spark):
    # The corrupted rows are synthetic test data.
    corrupted_df = orders(
        spark,
        {},
        {"revenue": "80.00", "city": None},
        {},
        {"id": 3, "order_id": "K3"},
        {"order_id": None},
    )
    assert values(
        reconcile_copy(orders(spark, {}, {}, {}, {}), corrupted_df).orderBy("order_id")
    ) == [
        (None, "extra", 1, None, "90.00"),
        ("K2", "changed", 1, "city,revenue", "-10.00"),
        ("K3", "repeated", 2, "", "90.00"),
        ("K4", "lost", 0, None, "-90.00"),
    ]
    expected_violations = [
        ("id", "unique", 1),
        ("order_id", "null", 1),
        ("order_id", "unique", 1),
    ]
    assert (
        sorted(
            values(count_constraint_violations(corrupted_df).where("violations > 0"))
        )
        == expected_violations
    )
