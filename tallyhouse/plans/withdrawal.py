"""Roll back a loaded CSV file using only the store and the landing folder.

Upserts overwrite rows, so the file's orders are recomputed by replaying later files on the snapshot preceding it.
The audit log identifies those files, and their sizes and digests verify that they are unchanged since loading.
"""

from bisect import bisect
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate
from tallyhouse.operators import validation
from tallyhouse.operators.ranking import last_id
from tallyhouse.operators.validation import STANDARD_RULES, Rules
from tallyhouse.plans.layout import CLUSTERED_VERSION
from tallyhouse.plans.load import screen_records
from tallyhouse.plans.merge import WITHDRAWN_PREFIX, withdraw_batch
from tallyhouse.sources import csv_files
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.sources.tables import AUDIT_LOG, CONFIRMATIONS, SALES

# Values that must match the audit log for a file to be considered unchanged.
FILE_FINGERPRINT = (
    "struct(file_bytes, file_digest, coalesce(rows_loaded, 0) AS rows_loaded)"
)


class ReplayError(ValueError):
    """Raised when the available files cannot reproduce the orders table. The store is left unchanged."""


def withdraw_csv_file(
    store: Store, folder: str, file_name: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Roll back ``file_name`` as if it had never been loaded, and return its orders as ``withdraw_batch`` does.

    This file and all files loaded since must be unchanged in ``folder``, have been loaded in file name order, and
    produce their original row counts under ``rules``. Earlier files are not read. Raises ``ReplayError`` if these
    conditions are not met, or if a merge, repair or readmission has occurred since. Later loads skip the file until
    it is readmitted.
    """
    current = store.latest()
    baseline = _find_baseline_snapshot(current, file_name)
    _require_only_loads(baseline, current)
    excluded_files = [
        name for name in current.marked(WITHDRAWN_PREFIX) if name != file_name
    ]
    replay_loads = _read_successful_loads(current).filter(
        (F.col("id") > last_id(baseline.read(AUDIT_LOG)))
        & ~F.col("source_file").isin(excluded_files)
    )
    measures = {"first_run": "min(run_at)", "last_run": "max(run_at)"}
    measures["logged"] = (
        f"IF(min({FILE_FINGERPRINT}) = max({FILE_FINGERPRINT}), max({FILE_FINGERPRINT}), NULL)"
    )
    with Scratch(store.spark) as scratch:
        loaded_files = scratch.materialize(
            aggregate(replay_loads, ["source_file"], **measures)
        )
        _require_name_order(loaded_files)
        manifest = scratch.materialize(
            csv_files.build_folder_manifest(scratch, folder).join(
                loaded_files, "source_file", "left_semi"
            )
        )
        delivery = csv_files.read_manifest(scratch, folder, manifest)
        staged = validation.get_accepted_rows(
            screen_records(
                scratch, delivery.records, rules, delivery.files, delivery.keys
            )
        )
        _require_matching_fingerprints(loaded_files, delivery.files, staged)
        return withdraw_batch(store, staged, file_name, baseline)


def _read_successful_loads(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(AUDIT_LOG).filter("status = 'success'")


def _find_baseline_snapshot(current: Snapshot, file_name: str) -> Snapshot:
    """Return the latest snapshot unaffected by this file or by any other file withdrawn after that snapshot."""
    baseline, visited, pending = current, set(), {file_name}
    while pending:
        baseline = current.store.at(
            min(
                baseline.version,
                *(_find_first_version_with_file(current, name) - 1 for name in pending),
            )
        )
        visited |= pending
        pending = (
            set(current.marked(WITHDRAWN_PREFIX))
            - set(baseline.marked(WITHDRAWN_PREFIX))
            - visited
        )
    return baseline


def _find_first_version_with_file(current: Snapshot, file_name: str) -> int:
    def is_loaded(version: int) -> bool:
        return (
            not _read_successful_loads(current.store.at(version))
            .filter(F.col("source_file") == file_name)
            .isEmpty()
        )

    if (
        version := bisect(range(current.version + 1), False, lo=1, key=is_loaded)
    ) > current.version:
        raise ReplayError(f"the audit log shows no load of {file_name}")
    return version


def _require_only_loads(baseline: Snapshot, current: Snapshot) -> None:
    tables = (SALES, CONFIRMATIONS, AUDIT_LOG)
    for old, new in pairwise(
        map(current.store.at, range(baseline.version, current.version + 1))
    ):
        changed_tables = {
            table for table in tables if old.folders_of(table) != new.folders_of(table)
        }
        old_withdrawn = set(old.marked(WITHDRAWN_PREFIX))
        new_withdrawn = set(new.marked(WITHDRAWN_PREFIX))
        is_replayable = (
            AUDIT_LOG in changed_tables
            or new_withdrawn > old_withdrawn
            or new.marks.get(CLUSTERED_VERSION) == new.version
        )
        if old_withdrawn - new_withdrawn or (changed_tables and not is_replayable):
            raise ReplayError(
                f"version {new.version} is a merge, repair or readmission"
            )


def _require_name_order(loaded_files: DataFrame) -> None:
    """Raise ``ReplayError`` unless the files were loaded in file name order.

    An order's state depends on both its first and last source file. Each run processes its files in name order,
    so only the ordering across runs needs checking.
    """
    for run_column in ("first_run", "last_run"):
        name_ranges = aggregate(
            loaded_files,
            [run_column],
            began=f"unix_micros({run_column})",
            low="min(source_file)",
            high="max(source_file)",
        )
        for earlier, later in pairwise(sorted(name_ranges.drop(run_column).collect())):
            if later.low < earlier.high:
                raise ReplayError(
                    f"{later.low} was loaded after {earlier.high}, out of name order"
                )


def _require_matching_fingerprints(
    loaded_files: DataFrame, current_files: DataFrame, staged: DataFrame
) -> None:
    row_counts = aggregate(staged, ["source_file"], rows_loaded="count(*)")
    joined = loaded_files.join(current_files, "source_file", "left").join(
        row_counts, "source_file", "left"
    )
    mismatch_count, first_file = (
        joined.filter(f"NOT logged <=> {FILE_FINGERPRINT}")
        .selectExpr("count(*)", "min(source_file)")
        .first()
    )
    if mismatch_count:
        raise ReplayError(
            f"{mismatch_count} of the files are gone or do not read as they were loaded, first {first_file}"
        )
