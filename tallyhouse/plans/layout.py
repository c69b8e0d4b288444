"""Partition and Z-order the orders table for data skipping, and read filtered slices of it."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import measures
from tallyhouse.functions.dates import year_month
from tallyhouse.functions.sql import literal, union_by_name
from tallyhouse.operators.zorder import z_order
from tallyhouse.plans.refresh import follow_orders, advance_consumer_versions
from tallyhouse.sources.store import (
    MONTH_PARTITION_COLUMN,
    PUBLISHED_PREFIX,
    Draft,
    Snapshot,
    Store,
    month_of,
)
from tallyhouse.sources.tables import SALES

# Z-order bits per slice filter column. The 16 bits in total give 65,536 buckets per month.
Z_ORDER_BITS = {
    "customer_id": 7,
    "segment": 2,
    "region": 2,
    "category": 2,
    "sub_category": 3,
}

# Commit marker holding the last store version in which every month partition was clustered.
CLUSTERED_VERSION = "clustered_version"


@dataclass(frozen=True)
class Slice:
    """A filter on orders: an inclusive date range and exact matches on dimension columns."""

    first_day: date | None = None
    last_day: date | None = None
    region: str | None = None
    category: str | None = None
    sub_category: str | None = None
    customer_id: str | None = None
    segment: str | None = None


def store_orders(store: Store, orders: DataFrame) -> Snapshot:
    """Overwrite the orders table, partitioned by month and Z-ordered by the other slice filter columns."""
    draft = store.begin()
    _write_clustered(draft, orders)
    if draft.base.marked(PUBLISHED_PREFIX):
        follow_orders(draft)
    return draft.commit()


def recluster(store: Store) -> Snapshot:
    """Recluster the month partitions that loads have modified since they were last clustered.

    Other partitions are neither read nor written. Row contents are unchanged, and up-to-date summaries stay valid.
    """
    draft = store.begin()
    current = draft.base
    last_clustered = store.at(draft.marks.get(CLUSTERED_VERSION, 0))
    changed_months = set(
        map(
            month_of,
            set(current.folders_of(SALES)) - set(last_clustered.folders_of(SALES)),
        )
    )
    if changed_months:
        # Adopted data is unpartitioned and may contain any month.
        retained_paths = [
            path
            for path in current.folders_of(SALES)
            if not changed_months & {None, month_of(path)}
        ]
        _write_clustered(
            draft,
            current.scan(
                SALES, sorted(set(current.folders_of(SALES)) - set(retained_paths))
            ),
            retained_paths,
        )
        advance_consumer_versions(draft)
    return draft.commit()


def _write_clustered(
    draft: Draft, orders: DataFrame, retained_paths: Sequence[str] = ()
) -> None:
    draft.replace(
        SALES,
        orders,
        (z_order(orders, Z_ORDER_BITS, "id"), "customer_id", "id"),
        retained_paths,
    )
    draft.marks[CLUSTERED_VERSION] = draft.so_far().version


def select(orders: DataFrame, slice_spec: Slice) -> DataFrame:
    """Filter a scan of the orders table to a slice.

    Spark cannot prune month partitions from a predicate on ``order_date``, so a partition filter is added too.
    """
    filters = {
        name: value for name, value in asdict(slice_spec).items() if value is not None
    }
    for name, operator in (("first_day", ">="), ("last_day", "<=")):
        if day := filters.pop(name, None):
            month = year_month(f"DATE '{day}'")
            orders = orders.filter(
                f"order_date {operator} DATE '{day}' AND {MONTH_PARTITION_COLUMN} {operator} {month}"
            )
    for name, value in filters.items():
        orders = orders.filter(F.col(name) == value)
    return orders


def read_slice(snapshot: Snapshot, slice_spec: Slice) -> DataFrame:
    """Read the stored orders that match a slice."""
    return select(snapshot.scan(SALES), slice_spec).selectExpr(*SALES.types)


def slice_totals(slices: Mapping[str, DataFrame]) -> DataFrame:
    """Return the order count, revenue and profit of each named slice, including empty slices."""
    agg_exprs = (
        f"{measures.ORDER_COUNT} AS orders",
        f"{measures.REVENUE} AS revenue",
        f"{measures.PROFIT} AS profit",
    )
    return union_by_name(
        df.selectExpr(f"{literal(name)} AS slice", *agg_exprs)
        for name, df in slices.items()
    )
