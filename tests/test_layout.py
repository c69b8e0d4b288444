"""Tests for Z-ordering the orders table, measuring data skipping from Parquet row group statistics."""

from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq

from tallyhouse.functions.sql import with_sql_columns
from tallyhouse.plans import layout
from tallyhouse.plans.merge import merge_staged
from tallyhouse.plans.refresh import refresh_summaries
from tallyhouse.sources.datasets import read_orders
from tallyhouse.sources.tables import SALES
from tests.builders import orders, make_staged_df, values
from tests.observe import unreadable


def row_group_scan_fraction(snapshot, column: str) -> float:
    """Return the fraction of row groups an equality filter must scan, averaged over the column's distinct values."""
    footers = [
        pq.read_metadata(unquote(urlparse(uri).path))
        for uri in snapshot.read(SALES).inputFiles()
    ]
    index = footers[0].schema.names.index(column)
    group_stats = [
        footer.row_group(i).column(index).statistics
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    bounds = [(stats.min, stats.max) for stats in group_stats if stats.has_min_max]
    filter_values = values(
        snapshot.read(SALES).select(column).dropna().distinct(), column
    )
    return (
        sum(low <= value <= high for value in filter_values for low, high in bounds)
        / len(filter_values)
        / len(group_stats)
    )


def test_filters_on_each_z_order_column_skip_most_row_groups(
    spark, store, folders, configure
):
    configure("spark.sql.files.maxRecordsPerFile", 25)
    single_month_df = with_sql_columns(
        read_orders(spark, folders["generated"]), order_date="DATE '2024-03-05'"
    )
    draft = store.begin()
    draft.replace(SALES, single_month_df)
    assert row_group_scan_fraction(draft.commit(), "customer_id") > 0.8
    clustered = layout.recluster(store)
    assert {
        column: fraction
        for column in layout.Z_ORDER_BITS
        if (fraction := row_group_scan_fraction(clustered, column)) >= 0.5
    } == {}
    assert sorted(clustered.read(SALES).collect()) == sorted(single_month_df.collect())


def test_recluster_rewrites_only_changed_partitions_and_preserves_rows_and_summaries(
    spark, store
):
    labels = (None, "", "it's", "\\", "${a}", "\0")
    orders_df = orders(
        spark,
        {"order_date": "2024-01-01"},
        *({"customer_id": label, "segment": label} for label in labels),
    )
    initial = layout.store_orders(store, orders_df)
    merged = merge_staged(
        store, make_staged_df(spark, {"order_id": "N"}), with_summaries=True
    )
    with unreadable(
        initial.scan(SALES, initial.folders_of(SALES, {202401})).inputFiles()
    ):
        clustered = layout.recluster(store)
    assert [
        len(snapshot.folders_of(SALES, {202403})) for snapshot in (merged, clustered)
    ] == [2, 1]
    assert sorted(clustered.scan(SALES).collect()) == sorted(
        merged.scan(SALES).collect()
    )
    assert (
        refresh_summaries(store).version
        == layout.recluster(store).version
        == clustered.version
    )
