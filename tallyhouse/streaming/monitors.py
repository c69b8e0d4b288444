"""Streaming metrics and alerts for incoming orders.

These queries must not drop late rows, so they cannot use a watermark. Processed rows are therefore
tracked in a table for deduplication rather than in streaming state, which would grow unbounded.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import to_utc_date, year_month
from tallyhouse.functions.measures import REVENUE, to_money
from tallyhouse.functions.sql import aggregate, with_sql_columns
from tallyhouse.operators import cleaning, validation
from tallyhouse.operators.joins import lookup, bloom_filter_rows
from tallyhouse.operators.validation import STANDARD_RULES, Rules
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.sink import start_stream

# Deduplication key. Staged rows with the same key are exact duplicates, so they also share ``staged_at``.
STAGED_ROW_KEY = ("source_file", "order_id")

DAILY_PASS_RATES = Table(
    "daily_pass_rates",
    {
        "received_date": "date",
        "records": "bigint",
        "rejected": "bigint",
        "pass_rate": "double",
        "alert": "boolean",
    },
)
INTAKE_WINDOWS = Table(
    "intake_windows",
    {
        "start_date": "date",
        "region": "string",
        "staged_rows": "bigint",
        "revenue": "decimal(22,2)",
        "late_rows": "bigint",
    },
)
COUNTED_STAGED_ROWS = Table(
    "counted_handovers",
    {"source_file": "string", "order_id": "string", "staged_at": "timestamp"},
    month_of=to_utc_date("staged_at"),
    sort_by=STAGED_ROW_KEY,
)
BELOW_COST_ALERTS = Table(
    "below_cost_alerts",
    {
        "source_file": "string",
        "order_id": "string",
        "product_id": "bigint",
        "revenue": "decimal(12,2)",
        "shortfall": "decimal(22,2)",
    },
    bookkeeping={"staged_at": "timestamp"},
    month_of=to_utc_date("staged_at"),
    sort_by=STAGED_ROW_KEY,
)


def compute_daily_pass_rates(
    feed_df: DataFrame, alert_above_pct: int = 10, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute record and reject counts, pass rate and alert flag per UTC arrival date, in batch or streaming."""
    validated_df = with_sql_columns(
        validation.validate(cleaning.clean_cells(feed_df), rules),
        received_date=to_utc_date("received_at"),
    )
    daily_df = aggregate(
        validated_df,
        ["received_date"],
        records="count(*)",
        rejected="count_if(NOT valid)",
    )
    return with_sql_columns(
        daily_df,
        pass_rate="100D * (records - rejected) / records",
        alert=f"rejected * 100 > records * {alert_above_pct}",
    )


def monitor_validation(
    store: Store,
    feed_df: DataFrame,
    alert_above_pct: int = 10,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``DAILY_PASS_RATES`` from a stream of feed records. State is one row per day."""

    def write_batch(batch_df: DataFrame, batch_ids: dict[str, int]) -> None:
        txn = store.begin(batch_ids)
        txn.replace(DAILY_PASS_RATES, batch_df)
        txn.commit()

    rates_df = compute_daily_pass_rates(feed_df, alert_above_pct)
    return start_stream(
        store,
        "validation",
        rates_df,
        write_batch,
        output_mode="complete",
        every=trigger_interval,
    )


def compute_intake_windows(
    staged_df: DataFrame, window_days: int = 7, late_after_days: int = 30
) -> DataFrame:
    """Compute row count, revenue and late row count per region over sliding windows starting each UTC midnight.

    Rows are pre-aggregated by day, so only the daily totals are exploded into the overlapping windows.
    """
    daily_df = aggregate(
        with_sql_columns(staged_df, day=to_utc_date("staged_at")),
        ["day", "region"],
        staged_rows="count(*)",
        revenue=REVENUE,
        late_rows=f"count_if(datediff(day, order_date) > {late_after_days})",
    )
    windows_df = with_sql_columns(
        daily_df, start_date=f"explode(sequence(date_sub(day, {window_days - 1}), day))"
    )
    return _aggregate_windows(windows_df)


def _aggregate_windows(df: DataFrame) -> DataFrame:
    return aggregate(
        df,
        ["start_date", "region"],
        staged_rows="sum(staged_rows)",
        revenue=REVENUE,
        late_rows="sum(late_rows)",
    )


def monitor_intake(
    store: Store,
    staged_df: DataFrame,
    window_days: int = 7,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``INTAKE_WINDOWS`` from a stream of staged rows, counting redelivered rows once."""

    def write_batch(batch_df: DataFrame, batch_ids: dict[str, int]) -> None:
        txn = store.begin(batch_ids)
        with Scratch(store.spark) as scratch:
            projected_df = batch_df.select(
                *STAGED_ROW_KEY, "staged_at", "order_date", "region", "revenue"
            )
            new_rows_df = _deduplicate_new_rows(
                scratch, txn.base, COUNTED_STAGED_ROWS, projected_df
            )
            windows_df = txn.base.read(INTAKE_WINDOWS).unionByName(
                compute_intake_windows(new_rows_df, window_days)
            )
            run_concurrently(
                store.spark,
                lambda: txn.replace(INTAKE_WINDOWS, _aggregate_windows(windows_df)),
                lambda: txn.append(COUNTED_STAGED_ROWS, new_rows_df),
            )
        txn.commit()

    return start_stream(store, "intake", staged_df, write_batch, every=trigger_interval)


def below_cost(staged_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the staged rows whose revenue is below their catalog cost, with the difference as ``shortfall``."""
    sales_df = staged_df.select(
        *STAGED_ROW_KEY, "staged_at", "product_name", "quantity", "revenue"
    ).distinct()
    joined_df = lookup(
        sales_df,
        catalog_df.selectExpr("product_name", "id AS product_id", "base_cost"),
        ["product_name"],
    )
    below_cost_df = with_sql_columns(
        joined_df, shortfall=to_money("base_cost * quantity - revenue")
    ).filter("shortfall > 0")
    return below_cost_df.select(*BELOW_COST_ALERTS.stored_types)


def alert_below_cost(
    store: Store,
    staged_df: DataFrame,
    catalog_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends below-cost sales to ``BELOW_COST_ALERTS``, deduplicated by file and order."""

    def write_batch(batch_df: DataFrame, batch_ids: dict[str, int]) -> None:
        txn = store.begin(batch_ids)
        with Scratch(store.spark) as scratch:
            alerts_df = _deduplicate_new_rows(
                scratch, txn.base, BELOW_COST_ALERTS, below_cost(batch_df, catalog_df)
            )
            txn.append(BELOW_COST_ALERTS, alerts_df)
        txn.commit()

    return start_stream(
        store, "below_cost", staged_df, write_batch, every=trigger_interval
    )


def _deduplicate_new_rows(
    scratch: Scratch, snapshot: Snapshot, table: Table, df: DataFrame
) -> DataFrame:
    """Return the distinct staged rows not yet in ``table``, scanning only the month partitions present in ``df``."""
    distinct_df = scratch.materialize(df.distinct())
    months = {
        month
        for (month,) in distinct_df.selectExpr(year_month(table.month_of))
        .distinct()
        .collect()
    }
    existing_df = snapshot.scan(table, snapshot.folders_of(table, months))
    return distinct_df.join(
        bloom_filter_rows(existing_df, distinct_df, "order_id"),
        list(STAGED_ROW_KEY),
        "left_anti",
    )
