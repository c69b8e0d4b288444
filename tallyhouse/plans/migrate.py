"""Migrate an unvalidated dump into the orders table."""

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import with_sql_columns
from tallyhouse.operators import validation
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.unique_keys import find_unique_key_conflicts
from tallyhouse.plans.refresh import follow_orders
from tallyhouse.schema import UNIQUE_KEYS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.sources.tables import DUMP_POSITIONS, QUARANTINE, SALES


def import_dump(store: Store, dump: DataFrame) -> Snapshot:
    """Import a dump into an empty orders table, as if its rows were inserted sequentially in ``row_no`` order.

    No cleaning or defaults are applied, and accepted rows retain their id and creation time. A row that violates a
    column constraint is ``invalid``; one that shares an id or order id with an earlier accepted row is a
    ``duplicate``. Both are quarantined with all their values and a ``reason``. The orders table, quarantine and
    summaries are written in a single commit.
    """
    draft = store.begin()
    if not draft.base.read(SALES).isEmpty():
        raise ValueError(f"the order table of {store.root} already has rows")
    validated = validation.with_reason(dump, validation.stored_checks())
    with Scratch(store.spark) as scratch:
        valid_keys = scratch.materialize(
            validated.filter("reason IS NULL").select("row_no", *UNIQUE_KEYS)
        )
        conflicts = find_unique_key_conflicts(
            scratch, valid_keys, "row_no", UNIQUE_KEYS
        )
        classified = with_sql_columns(
            lookup(validated, conflicts, ["row_no"], "left"),
            outcome="CASE WHEN reason IS NOT NULL THEN 'invalid' WHEN blocked_by IS NOT NULL THEN 'duplicate' END",
            reason="coalesce(reason, concat('row ', blocked_by, ' has the same id or order_id'))",
        )

        def write_orders() -> None:
            draft.replace(SALES, classified.filter("outcome IS NULL"))
            follow_orders(draft)

        run_concurrently(
            store.spark,
            write_orders,
            lambda: draft.replace(
                DUMP_POSITIONS, valid_keys.join(conflicts, "row_no", "left_anti")
            ),
            lambda: draft.replace(QUARANTINE, classified.filter("outcome IS NOT NULL")),
        )
    return draft.commit()


def dump_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return the import outcome of every dump row, read from the orders table and the quarantine."""
    imported = snapshot.read(SALES).join(snapshot.read(DUMP_POSITIONS), "id")
    accepted = with_sql_columns(imported, outcome="'kept'", blocked_by="bigint(NULL)")
    columns = ("row_no", "id", "order_id", "revenue", "outcome", "blocked_by")
    return accepted.select(*columns).union(snapshot.read(QUARANTINE).select(*columns))
