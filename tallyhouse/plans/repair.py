"""Reprocess stored rejected records with more lenient date and label parsing."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aggregate, with_sql_columns
from tallyhouse.operators import cleaning, validation
from tallyhouse.operators.joins import split_by_bloom_filter
from tallyhouse.operators.validation import STANDARD_RULES, Rules
from tallyhouse.plans.merge import (
    is_bulk,
    exclude_withdrawn,
    packed,
    plan_merge,
    read_candidate_orders,
    write_changes,
)
from tallyhouse.plans.refresh import follow_orders
from tallyhouse.schema import RECORD_KEY
from tallyhouse.sources.scratch import Scratch, materialize
from tallyhouse.sources.store import Draft, Store
from tallyhouse.sources.tables import REJECTED_ROWS

RECORD_HASH = f"xxhash64({', '.join(RECORD_KEY)})"


def repair_rejected(store: Store, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Reprocess rejected records using case-insensitive labels and the extra date formats in ``rules``.

    Only records from each file's last successful load are stored, so replaced file versions are never restored.
    Withdrawn batches are also excluded. Records that now pass validation are merged in file name order, unless a
    later file has since supplied the same order. The same commit refreshes the summaries and removes the merged
    records from the rejected rows table, so rerunning the repair changes no orders. Returns each record's ``outcome``
    (``rejected``, ``superseded``, ``inserted`` or ``updated``) with its order's current dates, region and revenue.
    """
    draft = store.begin()
    snapshot = draft.base
    rejected = exclude_withdrawn(snapshot, snapshot.read(REJECTED_ROWS))
    records = validation.normalize_labels(
        rejected.select(*RECORD_KEY, "absent_columns", "cells.*"), rules
    )
    with Scratch(store.spark) as scratch:
        cleaned = cleaning.clean_cells(records, ["order_id"], rules.extra_date_formats)
        validated = scratch.materialize(validation.screen(cleaned, rules))
        valid = validated.filter("error IS NULL")
        existing = read_candidate_orders(snapshot, valid).selectExpr(
            "order_id", "last_file", "true AS is_stored"
        )
        first_files = aggregate(
            valid, ["order_id"], first_file="min(source_file)"
        ).join(existing, "order_id", "left")
        outcome_expr = """CASE WHEN source_file < last_file THEN 'superseded'
                          WHEN is_stored IS NULL AND source_file = first_file THEN 'inserted' ELSE 'updated' END"""
        repaired = scratch.materialize(
            with_sql_columns(valid.join(first_files, "order_id"), outcome=outcome_expr)
        )
        applied = repaired.filter("outcome != 'superseded'")
        if not applied.isEmpty():
            write_changes(
                draft,
                plan_merge(scratch, draft, validation.get_accepted_rows(applied)),
                datetime.now(UTC),
            )
            _remove_repaired_records(draft, applied)
        follow_orders(draft)
        invalid = with_sql_columns(
            validated.filter("error IS NOT NULL"), outcome="'rejected'"
        )
        columns = (*RECORD_KEY, "order_id", "outcome")
        outcomes = materialize(
            repaired.select(*columns).union(invalid.select(*columns))
        )
    stored = read_candidate_orders(draft.commit(), outcomes).select(
        "order_id", "order_date", "ship_date", "region", "revenue"
    )
    return outcomes.join(stored, "order_id", "left").select(
        *columns, *stored.columns[1:]
    )


def _remove_repaired_records(draft: Draft, applied: DataFrame) -> None:
    """Delete the applied records from the rejected rows table.

    For a large table, a Bloom filter lets rows that cannot match bypass the shuffle.
    """
    rejected, passthrough = draft.base.read(REJECTED_ROWS), None
    if is_bulk(rejected.sparkSession, row_count := rejected.count()):
        hashed_rejected, hashed_applied = (
            with_sql_columns(df, record_hash=RECORD_HASH) for df in (rejected, applied)
        )
        rejected, unmatched = split_by_bloom_filter(
            hashed_rejected, hashed_applied, "record_hash"
        )
        passthrough = packed(unmatched, row_count)
    remaining = rejected.join(applied, list(RECORD_KEY), "left_anti")
    draft.append(
        REJECTED_ROWS,
        remaining,
        replacing=draft.base.folders_of(REJECTED_ROWS),
        unmoved=passthrough,
    )
