"""Merge staged batches into the orders table, and roll back individual batches."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import year_month
from tallyhouse.functions.sql import aggregate, union_by_name, with_sql_columns
from tallyhouse.operators import upsert
from tallyhouse.operators.joins import (
    broadcast_limit,
    bloom_filter_rows,
    find_duplicate_keys,
    split_by_bloom_filter,
)
from tallyhouse.operators.ranking import POSITION, WRITER_PARTITION_ID, last_id
from tallyhouse.plans.changes import CONSUMER_VERSION_KEYS, record_change
from tallyhouse.plans.refresh import follow_orders
from tallyhouse.schema import ORDER_COLUMNS
from tallyhouse.session import parse_byte_size, run_concurrently, small_splits
from tallyhouse.sources.scratch import Scratch, materialize
from tallyhouse.sources.store import (
    PUBLISHED_PREFIX,
    Draft,
    Snapshot,
    Store,
    last_id_marker,
)
from tallyhouse.sources.tables import CONFIRMATIONS, SALES

# Estimated size of one correction row in a join, excluding its order id and file name.
CORRECTION_BYTES = 128

# Below this size, opening files costs more than reading them, so a rewrite compacts them.
MIN_FILE_BYTES = 4 * 1024 * 1024

# Estimated size of a full order row in memory and in a Parquet file.
ORDER_BYTES = 400
STORED_ORDER_BYTES = 40

# Identifies the chunk of an adopted file that contains a row; a scan task reads roughly one chunk.
ADOPTED_CHUNK_KEY = "xxhash64(_metadata.file_path, _metadata.row_index DIV 500000)"

# Commit marker prefix for withdrawn batches.
WITHDRAWN_PREFIX = "withdrawn:"


def merge_staged(
    store: Store,
    staged: DataFrame,
    load_time: datetime | None = None,
    *,
    with_summaries: bool = False,
    by_file_name: bool = False,
    marks: Mapping[str, int] | None = None,
) -> Snapshot:
    """Upsert staged batches in file name order in a single commit. The merge is idempotent.

    Withdrawn batches are skipped. Summaries are refreshed in the same commit if ``with_summaries`` is set or the
    store's relations are published. ``by_file_name`` enforces file name precedence even across separate merges, and
    ``marks`` are committed together with the data.
    """
    draft = store.begin(marks)
    with Scratch(store.spark) as scratch:
        changes = plan_merge(
            scratch, draft, exclude_withdrawn(draft.base, staged), by_file_name
        )
        write_changes(draft, changes, load_time or datetime.now(UTC))
    if with_summaries or draft.base.marked(PUBLISHED_PREFIX):
        follow_orders(draft)
    return draft.commit()


def exclude_withdrawn(state: Snapshot, rows: DataFrame) -> DataFrame:
    """Filter out rows whose ``source_file`` is a withdrawn batch."""
    withdrawn = state.marked(WITHDRAWN_PREFIX)
    return rows.filter(~F.col("source_file").isin(withdrawn)) if withdrawn else rows


def readmit_batch(store: Store, name: str) -> Snapshot:
    """Clear a batch's withdrawal marker so that the next merge that includes the batch applies it."""
    draft = store.begin()
    draft.marks.pop(WITHDRAWN_PREFIX + name, None)
    return draft.commit()


def read_candidate_orders(state: Snapshot, keys: DataFrame) -> DataFrame:
    """Read the stored orders that may match ``keys``, with their file location and effective ``last_file``.

    Order ids tend to increase over time, so a range filter lets Parquet skip old months for a recent load, and
    a Bloom filter drops most other orders during the scan, leaving a few false positives. Shuffle size therefore
    scales with the number of keys rather than the table size.
    """
    min_id, max_id, key_count = keys.selectExpr(
        "min(order_id)", "max(order_id)", "count(*)"
    ).first()

    def prefilter(rows: DataFrame) -> DataFrame:
        return bloom_filter_rows(
            rows.filter(F.col("order_id").between(min_id, max_id)),
            keys,
            "order_id",
            key_count,
        )

    stored = prefilter(state.scan(SALES, located=True))
    return (
        upsert.with_confirmations(stored, prefilter(state.read(CONFIRMATIONS)))
        if state.folders_of(CONFIRMATIONS)
        else stored
    )


def is_bulk(spark: SparkSession, orders: int) -> bool:
    """Return whether the order count justifies extra passes over the keys to avoid shuffling most rows."""
    return orders * ORDER_BYTES > broadcast_limit(spark)


def plan_merge(
    scratch: Scratch, draft: Draft, staged: DataFrame, by_file_name: bool = False
) -> DataFrame:
    """Compute the changes that staged rows make to the orders table, and materialize them for reuse.

    A bulk merge first scans only the order ids to find orders that are already stored or staged more than once.
    Only those are shuffled; the rest are inserted directly.
    """
    stored = read_candidate_orders(draft.base, staged)
    if not is_bulk(scratch.spark, staged.count()):
        return scratch.materialize(upsert.plan_changes(stored, staged, by_file_name))
    order_ids = union_by_name(rows.select("order_id") for rows in (staged, stored))
    duplicate_keys = scratch.materialize(find_duplicate_keys(order_ids, "order_id"))
    possible_conflicts, new_orders = split_by_bloom_filter(
        staged, duplicate_keys, "order_id"
    )
    changes = upsert.plan_changes(
        read_candidate_orders(draft.base, duplicate_keys),
        possible_conflicts,
        by_file_name,
    )
    return scratch.materialize(
        with_sql_columns(
            union_by_name([changes, upsert.plan_inserts(new_orders)]), position=POSITION
        )
    )


def write_changes(draft: Draft, changes: DataFrame, load_time: datetime) -> None:
    """Write planned changes: append new orders and rewrite only the files that contain a modified order."""
    classified = changes.selectExpr(
        f"IF({upsert.MODIFIES_STORED_ROW}, 'rewrite', action) AS kind",
        f"IF({upsert.MODIFIES_STORED_ROW}, stored_file, NULL) AS file",
        f"{CORRECTION_BYTES} + octet_length(order_id) + coalesce(octet_length(last_file), 0) AS size",
    )
    change_stats = aggregate(classified, ["kind", "file"], size="sum(size)").collect()
    rewrites = [row for row in change_stats if row.kind == "rewrite"]
    change_kinds = {row.kind for row in change_stats}
    jobs = []
    if change_kinds & {"insert", "rewrite"}:
        jobs.append(
            partial(
                _write_orders,
                draft,
                changes,
                rewrites,
                load_time if "insert" in change_kinds else None,
            )
        )
    if "confirm" in change_kinds:
        confirmed = changes.filter("action = 'confirm'").selectExpr(
            "order_id", "stored_date AS order_date", "last_file"
        )
        jobs.append(partial(draft.append, CONFIRMATIONS, confirmed))
    if jobs:
        with small_splits(draft.base.store.spark):
            run_concurrently(changes.sparkSession, *jobs)


def withdraw_batch(
    store: Store, staged: DataFrame, name: str, baseline: Snapshot
) -> DataFrame:
    """Roll back the batch ``name`` as if it had never been merged, refreshing the summaries in the same commit.

    ``staged`` must contain every batch merged since the ``baseline`` snapshot, which must still be readable. The
    store records the name, so later withdrawals, loads, merges and repairs skip the batch if it is still present.
    Later corrections are preserved, and remaining orders keep their id and creation time. The operation is
    idempotent. Returns each of the batch's orders as now stored, marked ``deleted``, ``changed`` or ``unchanged``.
    """
    draft = store.begin({WITHDRAWN_PREFIX + name: 1})
    keys = materialize(
        staged.filter(F.col("source_file") == name).select("order_id").distinct()
    )
    staged_candidates = bloom_filter_rows(
        exclude_withdrawn(draft.so_far(), staged), keys, "order_id", keys.count()
    )
    # Spark would push a semi join below the Bloom filters and shuffle all rows. Keys are distinct, so use an inner join.
    current_orders, baseline_orders, remaining_staged = (
        rows.join(keys, "order_id")
        for rows in (
            read_candidate_orders(draft.base, keys),
            read_candidate_orders(baseline, keys),
            staged_candidates,
        )
    )
    changes = materialize(
        upsert.plan_withdrawal(current_orders, baseline_orders, remaining_staged, name)
    )
    write_changes(draft, changes.filter("action IS NOT NULL"), datetime.now(UTC))
    run_concurrently(
        store.spark,
        partial(_delete_confirmations, draft, name),
        partial(follow_orders, draft),
    )
    stored = read_candidate_orders(draft.commit(), keys).select(*ORDER_COLUMNS)
    outcomes = keys.join(
        changes.select("order_id", "altered"), "order_id", "left"
    ).join(stored, "order_id", "left")
    action = "CASE WHEN order_date IS NULL THEN 'deleted' WHEN altered THEN 'changed' ELSE 'unchanged' END"
    return outcomes.selectExpr(*ORDER_COLUMNS, f"{action} AS action")


def _write_orders(
    draft: Draft, changes: DataFrame, rewrites: list, insert_time: datetime | None
) -> None:
    """Write order changes, shuffling only rows that would produce small files or whose corrections need a shuffle join.

    Adopted data is not partitioned by month, so its first correction rewrites all of it into the store.
    """
    base = draft.base
    id_marker = last_id_marker(SALES)
    spark = base.store.spark
    file_sizes = {row.file.path: row.file.bytes for row in rewrites if row.file.path}
    adopted_paths = (
        base.folders_of(SALES, {None}) if len(file_sizes) < len(rewrites) else []
    )
    paths = [*file_sizes, *adopted_paths]
    min_bytes = _min_file_bytes(spark)
    large_files = {path for path, size in file_sizes.items() if size >= min_bytes}
    can_broadcast = sum(row.size for row in rewrites) <= broadcast_limit(spark)
    shuffled_parts, unshuffled_parts = [], []
    is_bulk_adoption = bool(adopted_paths) and is_bulk(
        spark, base.scan(SALES, adopted_paths).count()
    )
    if can_broadcast and len(large_files) in (0, len(paths)) and not is_bulk_adoption:
        affected_rows = base.scan(SALES, paths)
        corrected = upsert.apply_corrections(affected_rows, changes, can_broadcast)
        (unshuffled_parts if large_files else shuffled_parts).append(
            corrected if rewrites else corrected.limit(0)
        )
    else:
        keys = changes.filter(upsert.MODIFIES_STORED_ROW)
        candidate_parts = []

        def resolve_without_shuffle(rows: DataFrame) -> DataFrame:
            """Return the rows that need no shuffle join, ready to write, and add the rest to ``candidate_parts``."""
            if can_broadcast:
                return upsert.correct_in_place(rows, changes, can_broadcast)
            candidates, unmatched = split_by_bloom_filter(rows, keys, "order_id")
            candidate_parts.append(candidates.selectExpr(*upsert.STORED_COLUMNS))
            return unmatched

        if large_files:
            unshuffled_parts.append(
                resolve_without_shuffle(base.scan(SALES, sorted(large_files)))
            )
        if small_files := sorted(set(file_sizes) - large_files):
            shuffled_parts.append(
                resolve_without_shuffle(base.scan(SALES, small_files))
            )
        if adopted_paths:
            chunked = with_sql_columns(
                base.scan(SALES, adopted_paths), stretch=ADOPTED_CHUNK_KEY
            )
            dense, sparse = _split_by_density(
                resolve_without_shuffle(chunked), chunked, "stretch", min_bytes
            )
            unshuffled_parts.append(dense)
            shuffled_parts.append(sparse)
        affected_rows = (
            base.scan(SALES, paths) if can_broadcast else union_by_name(candidate_parts)
        )
        shuffled_parts.append(
            upsert.get_replacement_rows(changes)
            if can_broadcast
            else upsert.apply_corrections(affected_rows, changes)
        )
    if insert_time:
        max_id = (
            F.lit(base.marks[id_marker])
            if id_marker in base.marks
            else last_id(base.scan(SALES))
        )
        inserted = upsert.build_insert_rows(changes, max_id, insert_time)
        if "position" in inserted.columns:
            dense, inserted = _split_by_density(
                inserted,
                changes.filter("action = 'insert'"),
                WRITER_PARTITION_ID,
                min_bytes,
            )
            unshuffled_parts.append(dense)
        shuffled_parts.append(inserted)
    rows = union_by_name(
        part.selectExpr(*upsert.STORED_COLUMNS)
        for part in shuffled_parts or [unshuffled_parts[0].limit(0)]
    )
    unshuffled = (
        union_by_name(
            part.selectExpr(*upsert.STORED_COLUMNS) for part in unshuffled_parts
        )
        if unshuffled_parts
        else None
    )
    write = partial(draft.append, SALES, rows, replacing=paths, unmoved=unshuffled)
    run_concurrently(
        spark,
        write,
        partial(_record_changes, draft, affected_rows, changes, can_broadcast),
    )
    if insert_time:
        (draft.marks[id_marker],) = (
            base.scan(SALES, draft.written(SALES)).selectExpr("max(id)").first()
        )
    elif id_marker in base.marks:
        draft.marks[id_marker] = base.marks[id_marker]


def packed(rows: DataFrame, count: int) -> DataFrame:
    """Coalesce about ``count`` rows, without a shuffle, to at most one partition per core or full file, whichever is more."""
    spark = rows.sparkSession
    num_files = count * STORED_ORDER_BYTES // max(1, _min_file_bytes(spark))
    return rows.coalesce(max(spark.sparkContext.defaultParallelism, num_files))


def _min_file_bytes(spark: SparkSession) -> int:
    """Return the file size threshold for compaction, capped at the size that one shuffle partition can produce."""
    partition_bytes = parse_byte_size(
        spark, spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    )
    return min(MIN_FILE_BYTES, partition_bytes * STORED_ORDER_BYTES // ORDER_BYTES)


def _split_by_density(
    rows: DataFrame, source: DataFrame, stretch: str, min_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (dense, sparse) by whether their month fills a file within their chunk of ``source``.

    ``stretch`` is the SQL expression that identifies a row's chunk in the materialized ``source``.
    """
    group_keys = {"file_stretch": stretch, "file_month": year_month(SALES.month_of)}
    counts = aggregate(
        with_sql_columns(source, **group_keys), group_keys, file_rows="count(*)"
    )
    dense_groups = counts.filter(f"file_rows * {STORED_ORDER_BYTES} >= {min_bytes}")
    joined = with_sql_columns(rows, **group_keys).join(
        F.broadcast(dense_groups), list(group_keys), "left"
    )
    return joined.filter("file_rows IS NOT NULL"), joined.filter("file_rows IS NULL")


def _record_changes(
    draft: Draft, rewritten: DataFrame, changes: DataFrame, can_broadcast: bool
) -> None:
    """Record row-level changes for derived tables, if any exist, omitting unchanged orders in rewritten files."""
    if any(marker in draft.marks for marker in CONSUMER_VERSION_KEYS):
        keys = changes.filter(upsert.MODIFIES_STORED_ROW).select("order_id")
        with Scratch(changes.sparkSession) as scratch:
            old_rows = scratch.materialize(
                rewritten.join(
                    F.broadcast(keys) if can_broadcast else keys,
                    "order_id",
                    "left_semi",
                )
            )
            new_rows = union_by_name(
                [
                    upsert.apply_corrections(old_rows, changes, can_broadcast),
                    changes.filter("action = 'insert'"),
                ]
            )
            record_change(draft, old_rows, new_rows)


def _delete_confirmations(draft: Draft, name: str) -> None:
    matches = draft.base.scan(CONFIRMATIONS, located=True).filter(
        F.col("last_file") == name
    )
    if files := [
        row.path for row in matches.select("stored_file.path").distinct().collect()
    ]:
        draft.append(
            CONFIRMATIONS,
            draft.base.scan(CONFIRMATIONS, files).filter(F.col("last_file") != name),
            replacing=files,
        )
