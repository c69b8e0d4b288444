"""Incrementally refresh the summaries and the product dimension from the orders table.

Updates are computed from the rows removed from and added to the table, regardless of which jobs changed it or how
many commits have occurred since the last refresh. The rest of the orders table is not read.
"""

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import year_month
from tallyhouse.operators import dimensions, summaries
from tallyhouse.operators.joins import bloom_filter_rows
from tallyhouse.plans.changes import (
    CATALOGUED_VERSION,
    CONSUMER_VERSION_KEYS,
    SUMMARIZED_VERSION,
    Change,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.store import Draft, Snapshot, Store
from tallyhouse.sources.tables import (
    CUSTOMER_ORDERS,
    LATEST_ORDERS,
    MONTHLY_SUMMARY,
    PRODUCT_SUMMARY,
    PRODUCTS,
    SALES,
)


def refresh_summaries(store: Store) -> Snapshot:
    """Refresh the derived tables in a single commit; readers see the previous version until then."""
    draft = store.begin()
    follow_orders(draft)
    return draft.commit()


def rebuild_derived(store: Store) -> Snapshot:
    """Rebuild the derived tables from all orders in a single commit, without relying on their current contents.

    This corrects any drift and compacts the stored customer count deltas. Product ids are preserved.
    """
    draft = store.begin()
    follow_orders(draft, afresh=True)
    return draft.commit()


def follow_orders(draft: Draft, afresh: bool = False) -> None:
    """Refresh the derived tables within ``draft`` so that they are committed atomically with its orders table."""
    snapshot = draft.so_far()
    jobs = (
        [_update_summaries, follow_products]
        if CATALOGUED_VERSION in snapshot.marks
        else [_update_summaries]
    )
    input_snapshot = replace(snapshot, marks={}) if afresh else snapshot
    run_concurrently(
        snapshot.store.spark, *(partial(job, draft, input_snapshot) for job in jobs)
    )


def advance_consumer_versions(draft: Draft) -> None:
    """Advance the version markers of up-to-date derived tables for a draft that only moves orders between files."""
    for version_key in CONSUMER_VERSION_KEYS:
        if not Change.since(draft.base, version_key):
            draft.marks[version_key] = draft.so_far().version


def obsolete_folders(store: Store) -> list[str]:
    """Return the folders that neither the current tables nor the next refresh need."""
    snapshot = store.latest()
    return store.unused_folders(
        oldest_needed=min(
            snapshot.marks.get(key, snapshot.version) for key in CONSUMER_VERSION_KEYS
        )
    )


def _update_summaries(draft: Draft, now: Snapshot) -> None:
    if not (change := Change.since(now, SUMMARIZED_VERSION)):
        return
    if change.is_total or not now.has(CUSTOMER_ORDERS):
        orders = now.scan(SALES)
        jobs = (
            lambda: _build_monthly_summary(draft, orders),
            lambda: draft.replace(PRODUCT_SUMMARY, summaries.product_summary(orders)),
        )
    else:
        changes = change.rows()
        jobs = (
            lambda: _update_monthly_summary(draft, now, changes),
            lambda: draft.replace(
                PRODUCT_SUMMARY,
                summaries.update_product_summary(now.scan(PRODUCT_SUMMARY), changes),
            ),
        )
    run_concurrently(now.store.spark, *jobs)
    draft.marks[SUMMARIZED_VERSION] = now.version


def _build_monthly_summary(draft: Draft, orders: DataFrame) -> None:
    """Rebuild the customer order counts and the monthly summary.

    Rebuilt counts have one row per customer and group, so counting rows gives the number of distinct customers.
    """
    draft.replace(CUSTOMER_ORDERS, summaries.customer_orders(orders))
    draft.replace(
        MONTHLY_SUMMARY,
        summaries.monthly_summary(orders, draft.so_far().read(CUSTOMER_ORDERS)),
    )


def _update_monthly_summary(draft: Draft, now: Snapshot, changes: DataFrame) -> None:
    """Incrementally update the monthly summary and the customer order counts.

    Corrections do not move orders between customers, so they neither read nor write the stored counts. For other
    changes, partitions are pruned by month, pages are skipped by slot, and a Bloom filter limits the rows shuffled.
    """
    with Scratch(now.store.spark) as scratch:
        deltas = scratch.materialize(summaries.aggregate_customer_deltas(changes))
        count_deltas = deltas.filter("customer_id IS NOT NULL AND order_count != 0")
        months, slots, num_deltas = count_deltas.selectExpr(
            f"collect_set({year_month('month')})",
            "array_join(collect_set(slot), ', ')",
            "count(*)",
        ).first()
        counts, jobs = (
            now.scan(CUSTOMER_ORDERS, now.folders_of(CUSTOMER_ORDERS, months)),
            [],
        )
        if num_deltas:
            counts = bloom_filter_rows(
                counts.filter(f"slot IN ({slots})"),
                count_deltas,
                "customer_id",
                num_deltas,
            )
            jobs.append(partial(draft.append, CUSTOMER_ORDERS, count_deltas))
        updated_summary = summaries.update_monthly_summary(
            now.read(MONTHLY_SUMMARY), deltas, counts
        )
        run_concurrently(
            scratch.spark,
            partial(draft.replace, MONTHLY_SUMMARY, updated_summary),
            *jobs,
        )


def follow_products(draft: Draft, now: Snapshot) -> None:
    """Refresh the product dimension within ``draft`` from the orders in ``now``, the draft's current snapshot.

    A full table scan is only needed for products whose latest order was removed, for example by a withdrawal.
    """
    if not (change := Change.since(now, CATALOGUED_VERSION)):
        return
    with Scratch(now.store.spark) as scratch:
        if change.is_total:
            latest = dimensions.latest_orders(now.scan(SALES))
        else:
            updated = scratch.materialize(
                dimensions.update_latest_orders(now.read(LATEST_ORDERS), change.rows())
            )
            latest, unresolved = updated.filter("order_id IS NOT NULL"), updated.filter(
                "order_id IS NULL"
            )
            if count := unresolved.count():
                recomputed = dimensions.latest_orders(
                    bloom_filter_rows(
                        now.scan(SALES), unresolved, "product_name", count
                    )
                )
                latest = latest.unionByName(
                    recomputed.join(unresolved, "product_name", "left_semi")
                )
        draft.replace(LATEST_ORDERS, latest)
    attributes = dimensions.derive_product_attributes(
        draft.so_far().read(LATEST_ORDERS)
    )
    draft.replace(
        PRODUCTS,
        dimensions.upsert_products(now.read(PRODUCTS), attributes, datetime.now(UTC)),
    )
    draft.marks[CATALOGUED_VERSION] = now.version
