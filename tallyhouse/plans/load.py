"""Load pipeline: clean, deduplicate, validate and upsert source files, write the audit log and refresh summaries.

All files in a load are processed in one plan rather than sequentially. Their orders, rejected rows, audit rows and
summaries are committed atomically, so no file is partially applied and the audit log and summaries stay consistent.
A file whose name was withdrawn is neither loaded nor logged until it is readmitted.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate, union_by_name, with_sql_columns
from tallyhouse.operators import cleaning, validation
from tallyhouse.operators.joins import fits_broadcast, lookup
from tallyhouse.operators.ranking import assign_ids, last_id, running_totals
from tallyhouse.operators.validation import STANDARD_RULES, Rules
from tallyhouse.plans import versions
from tallyhouse.plans.merge import (
    WITHDRAWN_PREFIX,
    is_bulk,
    exclude_withdrawn,
    packed,
    plan_merge,
    write_changes,
)
from tallyhouse.plans.refresh import follow_orders, refresh_summaries
from tallyhouse.schema import ORDER_COLUMNS
from tallyhouse.session import run_concurrently, small_splits
from tallyhouse.sources import csv_files
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.scratch import Scratch, materialize
from tallyhouse.sources.store import Draft, Snapshot, Store
from tallyhouse.sources.tables import (
    AUDIT_LOG,
    REJECTED_ROWS,
    SALES,
    UNCHANGED_DELIVERIES,
)

logger = logging.getLogger(__name__)

# Maximum commit attempts when a file changes or becomes unreadable while its records are being read.
MAX_READ_ATTEMPTS = 3

# File metadata collected in the first pass over a CSV file and written to the audit log.
FILE_METADATA_COLUMNS = ("error_msg", "cause", "file_bytes", "file_digest", "stamp")


@dataclass(frozen=True)
class LoadResult:
    """The run timestamp and resulting store snapshot of a completed load.

    ``orders`` is set for single-file loads and holds the loaded orders as now stored, with their ``action``.
    """

    run_at: datetime
    snapshot: Snapshot
    orders: DataFrame | None = None

    def audit_rows(self) -> DataFrame:
        """Return the audit rows of this load, one per file."""
        return self.snapshot.read(AUDIT_LOG).filter(
            F.col("run_at") == F.lit(self.run_at)
        )

    def rejected_rows(self) -> DataFrame:
        """Return the rows that this load rejected, each with its rejection reason and raw values."""
        return self.snapshot.read(REJECTED_ROWS).filter(
            F.col("run_at") == F.lit(self.run_at)
        )

    def report(self) -> dict[str, int]:
        """Log and return the counts of files, failed files, loaded rows and rejected rows."""
        (totals,) = aggregate(
            self.audit_rows(),
            [],
            files="count(*)",
            files_failed="count_if(status != 'success')",
            rows_loaded="coalesce(sum(rows_loaded), 0)",
            rows_rejected="coalesce(sum(rows_rejected), 0)",
        ).collect()
        logger.info("%d files, %d failed: %d rows loaded, %d rejected", *totals)
        return totals.asDict()


@dataclass(frozen=True)
class Load:
    """The configuration of one load, with methods to commit files using it.

    ``by_file_name`` enforces file name precedence even across separate loads.
    """

    store: Store
    rules: Rules = STANDARD_RULES
    by_file_name: bool = False
    run_at: datetime = field(default_factory=partial(datetime.now, UTC))

    def commit_csv_files(
        self, scratch: Scratch, folder: str, manifest: DataFrame
    ) -> DataFrame | None:
        """Commit the files in a manifest and return their accepted rows, or None if there was no file to load.

        Unreadable files are logged with their cause and do not block the others. If the manifest comes from
        ``versions.worth_reading``, files that turn out to have nothing new are neither loaded nor logged.
        """
        for attempts_left in reversed(range(MAX_READ_ATTEMPTS)):
            delivery = csv_files.read_manifest(scratch, folder, manifest)
            draft = self.store.begin()
            if "loaded" in manifest.columns:
                count_exprs = (
                    f"count_if({condition})"
                    for condition in (versions.IS_UNCHANGED, versions.IS_NEWS)
                )
                unchanged_count, changed_count = delivery.files.selectExpr(
                    *count_exprs
                ).first()
                if unchanged_count:
                    unchanged_files = delivery.files.filter(versions.IS_UNCHANGED)
                    draft.append(
                        UNCHANGED_DELIVERIES,
                        unchanged_files.withColumn("run_at", F.lit(self.run_at)),
                    )
                if not changed_count:
                    draft.commit()
                    return None
                delivery = delivery.only(versions.IS_NEWS)
            try:
                return self.commit_records(
                    scratch, draft, delivery.records, delivery.files, delivery.keys
                )
            except (PySparkException, Py4JJavaError) as exc:
                if csv_files.LOST_BETWEEN_PASSES not in str(exc) or not attempts_left:
                    raise
                logger.warning(
                    "a file of %s changed or failed while it was read; reading again",
                    folder,
                )

    def commit_records(
        self,
        scratch: Scratch,
        draft: Draft,
        records: DataFrame,
        files: DataFrame | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Validate records once, commit all resulting table changes, and return the accepted records.

        ``files`` holds the ``FILE_METADATA_COLUMNS`` of every file, including failed and empty ones, and
        ``keys`` holds the record keys of a CSV delivery.
        """
        run_at = F.lit(self.run_at)
        validated = screen_records(scratch, records, self.rules, files, keys)
        staged = validation.get_accepted_rows(validated)

        def write_rejected_rows() -> None:
            loaded = validated if files is None else files.filter("cause IS NULL")
            _replace_rejected_rows(
                scratch,
                draft,
                validation.get_rejected_rows(validated).withColumn("run_at", run_at),
                loaded,
            )

        def write_orders(changes: DataFrame) -> None:
            write_changes(draft, changes, self.run_at)
            if draft.so_far().folders_of(SALES) != draft.base.folders_of(SALES):
                follow_orders(draft)

        def write_audit_rows(changes: DataFrame) -> None:
            max_id = last_id(draft.base.read(AUDIT_LOG))
            outcomes = assign_ids(
                _summarize_file_outcomes(validated, changes, files),
                max_id,
                ["source_file"],
            )
            draft.append(AUDIT_LOG, outcomes.withColumn("run_at", run_at))

        def merge() -> None:
            changes = plan_merge(scratch, draft, staged, self.by_file_name)
            run_concurrently(
                scratch.spark,
                partial(write_orders, changes),
                partial(write_audit_rows, changes),
            )

        with small_splits(scratch.spark):
            run_concurrently(scratch.spark, merge, write_rejected_rows)
        snapshot = draft.commit()
        logger.info("committed version %d of %s", snapshot.version, self.store.root)
        return staged

    def commit_in_groups(
        self, folder: str, manifest: DataFrame, commits: int
    ) -> LoadResult:
        """Commit the files of a materialized manifest in file name order, in ``commits`` consecutive groups."""
        manifest = exclude_withdrawn(self.store.latest(), manifest)
        if manifest.isEmpty():
            logger.info("%s has no CSV files to load", folder)
        else:
            for group in _split_into_commit_groups(manifest, commits):
                with Scratch(self.store.spark) as scratch:
                    self.commit_csv_files(scratch, folder, group)
        return LoadResult(self.run_at, refresh_summaries(self.store))


def screen_records(
    scratch: Scratch,
    records: DataFrame,
    rules: Rules,
    files: DataFrame | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate to the last record per order and file, then clean, validate and materialize the result.

    A bulk load shuffles only records with duplicates. A delivery's ``files`` provide its record count and its
    ``keys`` identify the duplicates, so its CSV text is fully parsed only once and is never shuffled.
    """
    record_count = (
        records.count()
        if files is None
        else files.selectExpr("coalesce(sum(file_records), 0)").first()[0]
    )
    with small_splits(scratch.spark):
        deduplicated = (
            _deduplicate_bulk(scratch, records, keys)
            if is_bulk(scratch.spark, record_count)
            else cleaning.keep_last(records)
        )
        cleaned = cleaning.clean_with_raw_cells(deduplicated, rules.extra_date_formats)
        return scratch.materialize(validation.screen(cleaned, rules))


def _deduplicate_bulk(
    scratch: Scratch, records: DataFrame, keys: DataFrame | None
) -> DataFrame:
    if keys is not None and fits_broadcast(
        bitmap := scratch.materialize(cleaning.build_dedup_bitmap(keys))
    ):
        return cleaning.deduplicate_with_bitmap(records, bitmap)
    duplicate_hashes = scratch.materialize(
        cleaning.find_duplicate_hashes(records if keys is None else keys)
    )
    return cleaning.keep_last(records, duplicate_hashes)


def load_feed(
    store: Store,
    feed: DataFrame,
    pending_only: bool = False,
    commits: int = 1,
    rules: Rules = STANDARD_RULES,
) -> LoadResult:
    """Load the files of a feed in file name order.

    ``pending_only`` skips files that the audit log shows as loaded. ``commits`` splits the files
    into that many consecutive groups, each committed separately. Together they make a long load
    resumable: after an interruption, the same call resumes at the first uncommitted group.
    """
    load = Load(store, rules)
    for group in _split_into_commit_groups(
        exclude_withdrawn(store.latest(), feed), commits
    ):
        with Scratch(store.spark) as scratch:
            records = (
                _pending_records(scratch, group, store.read(AUDIT_LOG))
                if pending_only
                else group
            )
            if records is not None:
                load.commit_records(scratch, store.begin(), records)
    return LoadResult(load.run_at, refresh_summaries(store))


def load_csv_folder(
    store: Store,
    folder: str,
    pending_only: bool = False,
    commits: int = 1,
    rules: Rules = STANDARD_RULES,
) -> LoadResult:
    """Load every ``.csv`` file in a drop folder, or only those that are new or whose content changed since last loaded.

    With ``pending_only`` and multiple ``commits``, the same call resumes an interrupted load without rereading
    files that were already loaded.
    """
    with Scratch(store.spark) as scratch:
        manifest = csv_files.build_folder_manifest(scratch, folder)
        if pending_only:
            manifest = scratch.materialize(
                versions.worth_reading(store.latest(), manifest, retry_failed=True)
            )
        return Load(store, rules).commit_in_groups(folder, manifest, commits)


def load_csv_files(
    store: Store,
    folder: str,
    file_names: Iterable[str],
    commits: int = 1,
    rules: Rules = STANDARD_RULES,
) -> LoadResult:
    """Load the given files in file name order, in ``commits`` consecutive groups, each committed and logged separately.

    Missing files are skipped without an audit row, and unreadable files are logged as errors.
    """
    with Scratch(store.spark) as scratch:
        return Load(store, rules).commit_in_groups(
            folder,
            csv_files.build_manifest_from_names(scratch, folder, file_names),
            commits,
        )


def load_csv_file(
    store: Store, folder: str, stem: str, rules: Rules = STANDARD_RULES
) -> LoadResult:
    """Load the single file ``<stem>.csv``. If it does not exist, nothing is loaded and no audit row is written.

    The summaries are refreshed unless the file has no valid rows.
    """
    load = Load(store, rules)
    file_name = stem + csv_files.SUFFIX
    if Folder(store.spark, folder).file_size(
        file_name
    ) is not None and file_name not in store.latest().marked(WITHDRAWN_PREFIX):
        with Scratch(store.spark) as scratch:
            accepted = load.commit_csv_files(
                scratch,
                folder,
                csv_files.build_manifest_from_names(scratch, folder, [file_name]),
            )
            loaded_ids = materialize(accepted.select("order_id"))
        snapshot = store.latest() if loaded_ids.isEmpty() else refresh_summaries(store)
        orders = snapshot.read(SALES).join(loaded_ids, "order_id", "left_semi")
    else:
        logger.warning("%s has no file %s, or it was withdrawn", folder, file_name)
        snapshot = store.latest()
        orders = snapshot.read(SALES).limit(0)
    action = F.when(F.col("created_at") == F.lit(load.run_at), "inserted").otherwise(
        "updated"
    )
    return LoadResult(
        load.run_at, snapshot, orders.select(*ORDER_COLUMNS, action.alias("action"))
    )


def _pending_records(
    scratch: Scratch, feed: DataFrame, audit_log: DataFrame
) -> DataFrame | None:
    """Return the records of pending files, or None if there are none. The file name range is pushed down to the scan."""
    loaded_files = (
        audit_log.filter("status = 'success'").select("source_file").distinct()
    )
    pending_files = scratch.materialize(
        feed.select("source_file")
        .distinct()
        .join(loaded_files, "source_file", "left_anti")
    )
    min_file, max_file = pending_files.selectExpr(
        "min(source_file)", "max(source_file)"
    ).first()
    if min_file is None:
        return None
    return lookup(
        feed.filter(F.col("source_file").between(min_file, max_file)),
        pending_files,
        ["source_file"],
    )


def _split_into_commit_groups(feed: DataFrame, num_groups: int) -> list[DataFrame]:
    """Split a feed or manifest into contiguous file name ranges with roughly equal file counts."""
    if num_groups == 1:
        return [feed]
    files = running_totals(
        feed.select("source_file").distinct(), ["source_file"], {"position": "1"}
    )
    grouped = with_sql_columns(
        files, part=f"(position * {int(num_groups)} - 1) DIV position_overall"
    )
    bounds = aggregate(
        grouped, ["part"], low="min(source_file)", high="max(source_file)"
    ).collect()
    return [
        feed.filter(F.col("source_file").between(low, high))
        for _, low, high in sorted(bounds)
    ]


def _replace_rejected_rows(
    scratch: Scratch, draft: Draft, rejected: DataFrame, loaded: DataFrame
) -> None:
    """Write rejected rows, replacing those from earlier loads of the ``source_file`` names in ``loaded``.

    All new rows belong to the load's month partition, so large volumes are written without a shuffle.
    """
    stale_paths, unshuffled = [], None
    if is_bulk(scratch.spark, rejected_count := rejected.count()):
        rejected, unshuffled = rejected.limit(0), packed(rejected, rejected_count)
    if draft.base.folders_of(REJECTED_ROWS):
        file_names = scratch.materialize(
            loaded.selectExpr("source_file", "true AS is_replaced").distinct()
        )
        min_file, max_file = file_names.selectExpr(
            "min(source_file)", "max(source_file)"
        ).first()
        stored = draft.base.scan(REJECTED_ROWS, located=True).filter(
            F.col("source_file").between(min_file, max_file)
        )
        matches = (
            stored.select("source_file", "stored_file.path")
            .distinct()
            .join(file_names, "source_file")
        )
        if stale_paths := [
            row.path for row in matches.select("path").distinct().collect()
        ]:
            flagged_rows = lookup(
                draft.base.scan(REJECTED_ROWS, stale_paths),
                file_names,
                ["source_file"],
                "left",
            )
            rejected = rejected.unionByName(
                flagged_rows.filter("is_replaced IS NULL").select(*REJECTED_ROWS.types)
            )
    draft.append(REJECTED_ROWS, rejected, replacing=stale_paths, unmoved=unshuffled)


def _summarize_file_outcomes(
    validated: DataFrame, changes: DataFrame, files: DataFrame | None
) -> DataFrame:
    """Return one row per file with its row counts and status."""
    count_inputs = [
        validated.selectExpr("source_file", "error IS NULL AS is_loaded"),
        changes.filter("action = 'insert'").selectExpr(
            "first_file AS source_file", "true AS is_inserted"
        ),
    ]
    if files is not None:
        count_inputs.append(files.select("source_file"))
    counts = aggregate(
        union_by_name(count_inputs),
        ["source_file"],
        rows_loaded="count_if(is_loaded)",
        rows_rejected="count_if(NOT is_loaded)",
        rows_inserted="count_if(is_inserted)",
    )
    if files is None:
        with_metadata = with_sql_columns(
            counts, **dict.fromkeys(FILE_METADATA_COLUMNS, "NULL")
        )
    else:
        with_metadata = counts.join(
            files.select("source_file", *FILE_METADATA_COLUMNS), "source_file"
        )
    return with_sql_columns(
        with_metadata, status="IF(cause IS NULL, 'success', 'error')"
    )
