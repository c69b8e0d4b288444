"""Load history reports based on the audit log."""

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import to_utc_date
from tallyhouse.functions.sql import aggregate, with_sql_columns
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

SUCCEEDED = "status = 'success'"


def daily_totals(audit_log: DataFrame) -> DataFrame:
    """Count successful and failed attempts per UTC day, and the rows loaded and rejected by the successful ones."""
    return aggregate(
        with_sql_columns(audit_log, run_date=to_utc_date("run_at")),
        ["run_date"],
        files_succeeded=f"count_if({SUCCEEDED})",
        files_failed=f"count_if(NOT {SUCCEEDED})",
        rows_loaded=f"sum(IF({SUCCEEDED}, rows_loaded, 0))",
        rows_rejected=f"sum(IF({SUCCEEDED}, rows_rejected, 0))",
    )


def file_status(audit_log: DataFrame) -> DataFrame:
    """Return each file's attempt count, latest status, and number of failures since its last successful load.

    Uses two aggregations instead of a window, where a file with unbounded retries would create a skewed partition.
    """
    file_entries = audit_log.filter("source_file IS NOT NULL")
    attempts = file_entries.selectExpr(
        "source_file", "struct(run_at, id) AS turn", "status", "rows_loaded"
    )
    last_successes = aggregate(
        attempts.filter(SUCCEEDED),
        ["source_file"],
        success_turn="max(turn)",
        success_rows="max_by(rows_loaded, turn)",
    )
    return aggregate(
        lookup(attempts, materialize(last_successes), ["source_file"], "left"),
        ["source_file"],
        attempts="count(*)",
        last_status="max_by(status, turn)",
        last_run_at="max(turn.run_at)",
        rows_loaded="max(success_rows)",
        failures_since="count_if(success_turn IS NULL OR turn > success_turn)",
    )


def file_versions(audit_log: DataFrame) -> DataFrame:
    """Return each file version read, with its size, digest, attempt count, and whether it was loaded most recently.

    ``first_name`` is the first file name seen with the same digest, which reveals content sent under multiple names.
    """
    versions = aggregate(
        audit_log.filter("file_digest IS NOT NULL"),
        ["source_file", "file_bytes", "file_digest"],
        attempts="count(*)",
        first_id="min(id)",
        loaded_id=f"max(id) FILTER (WHERE {SUCCEEDED})",
    )
    current_versions = aggregate(versions, ["source_file"], current_id="max(loaded_id)")
    original_names = aggregate(
        versions, ["file_digest"], first_name="min_by(source_file, first_id)"
    )
    return (
        versions.join(current_versions, "source_file")
        .join(original_names, "file_digest")
        .selectExpr(
            *versions.columns[:4],
            "coalesce(loaded_id = current_id, false) AS is_current",
            "first_name",
        )
    )
