"""Upsert orders: insert new ones, and update only revenue, profit and ship date on existing ones.

Any number of files are merged in one pass. Applying them in file name order is equivalent to taking an
order's immutable columns from its first file and its correctable columns from its last.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate, literal, with_sql_columns
from tallyhouse.operators.ranking import assign_ids, assign_ids_without_shuffle
from tallyhouse.schema import CORRECTABLE_COLUMNS, IMMUTABLE_COLUMNS, STORED_TYPES

LINEAGE_COLUMNS = ("first_file", "last_file")
UPDATED_COLUMNS = (*CORRECTABLE_COLUMNS, "last_file")
STORED_COLUMNS = (*STORED_TYPES, *LINEAGE_COLUMNS)

HAS_CHANGES = " OR ".join(
    f"NOT {name} <=> stored.{name}" for name in CORRECTABLE_COLUMNS
)
IS_NEWER = "stored.last_file IS NULL OR last_file > stored.last_file"
IS_NOT_OLDER = "stored.last_file IS NULL OR last_file >= stored.last_file"
MODIFIES_STORED_ROW = "action IN ('update', 'replace', 'delete')"


def deduplicate_staged(staged: DataFrame) -> DataFrame:
    """Return one row per staged order, with the names of its first and last source files."""
    first_and_last = aggregate(
        staged,
        ["order_id"],
        first=f"min(struct(source_file AS first_file, {', '.join(IMMUTABLE_COLUMNS)}))",
        last=f"max(struct(source_file AS last_file, {', '.join(CORRECTABLE_COLUMNS)}))",
    )
    return first_and_last.selectExpr("order_id", "first.*", "last.*")


def with_confirmations(stored: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Advance each stored row's ``last_file`` to account for later files that resent the order unchanged."""
    latest = aggregate(confirmations, ["order_id"], confirmed="max(last_file)")
    return with_sql_columns(
        stored.join(latest, "order_id", "left"),
        last_file="greatest(last_file, confirmed)",
    ).drop("confirmed")


def plan_changes(
    stored: DataFrame, staged: DataFrame, by_file_name: bool = False
) -> DataFrame:
    """Compare staged rows with stored rows and return one row per affected order, with its ``action``.

    The action is ``insert``, ``update``, or ``confirm`` for an unchanged order from a file after its ``last_file``.
    ``stored_date`` and ``stored_file`` locate an existing order. With ``by_file_name``, files are applied in name
    order even if they arrive out of order: a correction older than the stored one is ignored, and a file older
    than the one that inserted an order will ``replace`` the order's immutable columns.

    Only the join key and a few narrow columns are read from ``stored``, which must include ``stored_file``.
    """
    identity_columns = ("id", "created_at", "first_file") if by_file_name else ()
    stored_struct = f"struct({', '.join(('order_date', 'stored_file', *identity_columns, *UPDATED_COLUMNS))}) AS stored"
    joined = deduplicate_staged(staged).join(
        stored.selectExpr("order_id", stored_struct), "order_id", "left"
    )
    planned = (
        _plan_in_file_name_order(joined)
        if by_file_name
        else _plan_in_arrival_order(joined)
    )
    with_location = with_sql_columns(
        planned, stored_date="stored.order_date", stored_file="stored.stored_file"
    )
    return with_location.drop("stored").filter("action IS NOT NULL")


def plan_inserts(staged: DataFrame) -> DataFrame:
    """Plan inserts for new orders that are staged once. Equivalent to ``plan_changes`` without its null columns."""
    lineage_exprs = (f"source_file AS {name}" for name in LINEAGE_COLUMNS)
    return staged.selectExpr(
        "order_id",
        *IMMUTABLE_COLUMNS,
        *CORRECTABLE_COLUMNS,
        *lineage_exprs,
        "'insert' AS action",
    )


def _plan_in_arrival_order(joined: DataFrame) -> DataFrame:
    return with_sql_columns(
        joined,
        action=f"CASE WHEN stored IS NULL THEN 'insert' WHEN {HAS_CHANGES} THEN 'update' WHEN {IS_NEWER} THEN 'confirm' END",
        id="bigint(NULL)",
        created_at="timestamp(NULL)",
    )


def _plan_in_file_name_order(joined: DataFrame) -> DataFrame:
    return with_sql_columns(
        joined,
        action=f"""CASE WHEN stored IS NULL THEN 'insert'
                        WHEN first_file < stored.first_file THEN 'replace'
                        WHEN ({IS_NOT_OLDER}) AND ({HAS_CHANGES}) THEN 'update'
                        WHEN {IS_NEWER} THEN 'confirm' END""",
        id="stored.id",
        created_at="stored.created_at",
        **{
            name: f"IF({IS_NOT_OLDER}, {name}, stored.{name})"
            for name in UPDATED_COLUMNS
        },
    )


def plan_withdrawal(
    stored: DataFrame, baseline: DataFrame, other_batches: DataFrame, batch_name: str
) -> DataFrame:
    """Plan a batch rollback: return each of its stored orders with the values it would have without the batch.

    ``stored`` holds the batch's orders with their ``stored_file``, ``baseline`` their state before any batch, and
    ``other_batches`` their rows in all other batches. The ``action`` is ``delete`` for an order found only in this
    batch, ``replace`` for one whose values or lineage depend on it, and null otherwise. ``altered`` indicates
    whether any order column changes.
    """
    baseline_state = baseline.selectExpr(
        "order_id",
        f"struct(first_file, {', '.join((*IMMUTABLE_COLUMNS, *UPDATED_COLUMNS))}) AS old",
    )
    current_state = stored.selectExpr(
        "order_id",
        "id",
        "created_at",
        "stored_file",
        f"struct({', '.join(STORED_COLUMNS)}) AS now",
    )
    target_state = with_sql_columns(
        current_state.join(baseline_state, "order_id", "left").join(
            deduplicate_staged(other_batches), "order_id", "left"
        ),
        gone="old IS NULL AND last_file IS NULL",
        **{
            column: f"IF(old IS NULL, {column}, old.{column})"
            for column in ("first_file", *IMMUTABLE_COLUMNS)
        },
        **{
            column: f"IF(last_file IS NULL, old.{column}, {column})"
            for column in UPDATED_COLUMNS
        },
    )
    has_changes = " OR ".join(
        f"NOT {column} <=> now.{column}"
        for column in (*IMMUTABLE_COLUMNS, *CORRECTABLE_COLUMNS)
    )
    is_in_lineage = f"{literal(batch_name)} IN (now.first_file, now.last_file)"
    action_expr = f"CASE WHEN gone THEN 'delete' WHEN {has_changes} OR {is_in_lineage} THEN 'replace' END"
    return with_sql_columns(
        target_state,
        altered=has_changes,
        action=action_expr,
        stored_date="now.order_date",
    ).drop("old", "now", "gone")


def apply_corrections(
    stored: DataFrame, changes: DataFrame, use_broadcast: bool = False
) -> DataFrame:
    """Apply the planned updates, replacements and deletes. ``stored`` must contain every affected row.

    Set ``use_broadcast`` when the corrections have been measured as small enough to broadcast.
    """
    return (
        correct_in_place(stored, changes, use_broadcast)
        .selectExpr(*STORED_COLUMNS)
        .unionByName(get_replacement_rows(changes))
    )


def correct_in_place(
    stored: DataFrame, changes: DataFrame, use_broadcast: bool = False
) -> DataFrame:
    """Apply the planned updates to any subset of the stored rows, dropping replaced and deleted rows."""
    corrections = changes.filter(MODIFIES_STORED_ROW).selectExpr(
        "order_id", f"struct(action, {', '.join(UPDATED_COLUMNS)}) AS fix"
    )
    retained = stored.join(
        F.broadcast(corrections) if use_broadcast else corrections, "order_id", "left"
    ).filter("fix IS NULL OR fix.action = 'update'")
    return with_sql_columns(
        retained,
        **{name: f"IF(fix IS NULL, {name}, fix.{name})" for name in UPDATED_COLUMNS},
    ).drop("fix")


def get_replacement_rows(changes: DataFrame) -> DataFrame:
    """Return the new rows for replaced orders, which may fall in a different month."""
    return changes.filter("action = 'replace'").selectExpr(*STORED_COLUMNS)


def build_insert_rows(
    changes: DataFrame, last_id: Column, load_time: datetime
) -> DataFrame:
    """Build the rows to insert, with ``created_at`` set to ``load_time`` and new ids that increase in file order.

    Changes stored with a ``position`` column get their ids without a shuffle, and keep that column.
    """
    inserts = changes.filter("action = 'insert'")
    if "position" in changes.columns:
        with_ids = assign_ids_without_shuffle(inserts, last_id, "first_file")
        columns = (*STORED_COLUMNS, "position")
    else:
        with_ids = assign_ids(inserts, last_id, ["first_file", "order_id"])
        columns = STORED_COLUMNS
    return with_ids.withColumn("created_at", F.lit(load_time)).selectExpr(*columns)
