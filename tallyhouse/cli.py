"""Command-line interface to initialize a store, load CSV files into it and run reports."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.validation import Rules
from tallyhouse.plans import (
    drift,
    layout,
    load,
    merge,
    migrate,
    publish,
    refresh,
    repair,
    setup,
    withdrawal,
)
from tallyhouse.quality import audit
from tallyhouse.quality.orders import count_constraint_violations
from tallyhouse.reports import products, sales
from tallyhouse.schema import RESTORED_TYPES, to_ddl
from tallyhouse.session import build_session
from tallyhouse.sources.filesystem import exact_path
from tallyhouse.sources.json_records import json_lines, write_json_records
from tallyhouse.sources.scratch import owned_results
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.sources.tables import (
    AUDIT_LOG,
    CORE_TABLES,
    MONTHLY_SUMMARY,
    PRODUCT_SUMMARY,
    PRODUCTS,
    QUARANTINE,
    REGIONS,
    REJECTED_ROWS,
    SALES,
)
from tallyhouse.streaming.loads import stream_csv_folder

logger = logging.getLogger(__name__)

REPORTS: dict[str, Callable[[Snapshot, argparse.Namespace], DataFrame]] = {
    "health": lambda snapshot, _: sales.row_count(snapshot.read(SALES)),
    "summary": lambda snapshot, _: sales.summary(snapshot.read(SALES)),
    "by-region": lambda snapshot, _: sales.by_region(snapshot.read(SALES)),
    "by-category": lambda snapshot, _: sales.by_category(snapshot.read(SALES)),
    "by-segment": lambda snapshot, _: sales.by_segment(snapshot.read(SALES)),
    "timeseries": lambda snapshot, options: sales.timeseries(
        snapshot.read(SALES), options.granularity
    ),
    "monthly": lambda snapshot, _: sales.latest_month_first(
        snapshot.read(MONTHLY_SUMMARY)
    ),
    "top-products": lambda snapshot, _: products.top_of_summary(
        snapshot.read(PRODUCT_SUMMARY)
    ),
    "products": lambda snapshot, options: products.detail(
        snapshot.read(PRODUCTS), snapshot.read(SALES), options.product_id
    ),
    "regions": lambda snapshot, _: sales.regions_with_sales(
        snapshot.read(REGIONS), snapshot.read(SALES)
    ),
    "integrity": lambda snapshot, _: count_constraint_violations(snapshot.read(SALES)),
    "drift": lambda snapshot, _: drift.detect_drift(snapshot),
    "files": lambda snapshot, _: audit.file_status(snapshot.read(AUDIT_LOG)),
    "versions": lambda snapshot, _: audit.file_versions(snapshot.read(AUDIT_LOG)),
    "load-totals": lambda snapshot, _: audit.daily_totals(snapshot.read(AUDIT_LOG)),
    "rejected": lambda snapshot, _: snapshot.read(REJECTED_ROWS),
    "quarantine": lambda snapshot, _: snapshot.read(QUARANTINE),
}


def run_init(store: Store, options: argparse.Namespace) -> None:
    """Create any missing tables and seed the standard regions."""
    if options.orders:
        setup.adopt_orders(store, options.orders)
    if options.dump:
        migrate.import_dump(
            store,
            store.spark.read.schema(to_ddl(RESTORED_TYPES)).parquet(
                exact_path(options.dump)
            ),
        )
    setup.initialize(store)
    refresh.refresh_summaries(store)


def run_load(store: Store, options: argparse.Namespace) -> int:
    """Load the CSV files in a folder; the exit code is 1 if any file fails."""
    if options.file:
        result = load.load_csv_file(
            store, options.folder, options.file, _build_rules(options)
        )
    else:
        result = load.load_csv_folder(
            store,
            options.folder,
            options.pending,
            options.commits,
            _build_rules(options),
        )
    totals = result.report()
    print(json.dumps(totals))
    return 1 if totals["files_failed"] else 0


def run_watch(store: Store, options: argparse.Namespace) -> None:
    """Watch a folder and load each version of each CSV file once, as it arrives."""
    stream_options = {
        "every": options.every,
        "rules": _build_rules(options),
        "by_file_name": not options.as_they_come,
    }
    stream_csv_folder(store, options.folder, **stream_options).awaitTermination()


def run_publish(store: Store, options: argparse.Namespace) -> None:
    """Publish the order table and both summaries as catalog views that reflect all later commits."""
    publish.publish_relations(store, options.database)


def run_repair(store: Store, options: argparse.Namespace) -> None:
    """Reprocess stored rejected rows with case-insensitive labels and the given date formats."""
    print(
        json.dumps(
            dict(
                repair.repair_rejected(store, _build_rules(options))
                .groupBy("outcome")
                .count()
                .collect()
            )
        )
    )


def run_withdraw(store: Store, options: argparse.Namespace) -> int:
    """Roll back a loaded CSV file; the exit code is 1 if the folder's files cannot be replayed."""
    try:
        orders_df = withdrawal.withdraw_csv_file(
            store, options.folder, options.name, _build_rules(options)
        )
    except withdrawal.ReplayError as error:
        logger.error("%s is not withdrawn: %s", options.name, error)
        return 1
    print(json.dumps(dict(orders_df.groupBy("action").count().collect())))
    return 0


def run_readmit(store: Store, options: argparse.Namespace) -> None:
    """Allow a withdrawn file name to be loaded again."""
    merge.readmit_batch(store, options.name)


def run_refresh(store: Store, options: argparse.Namespace) -> None:
    """Refresh the product dimension and both summaries."""
    if options.recluster:
        layout.recluster(store)
    if options.full:
        refresh.rebuild_derived(store)
    setup.refresh_products(store)
    refresh.refresh_summaries(store)


def run_report(store: Store, options: argparse.Namespace) -> None:
    """Output a report as JSON records."""
    _write_output(REPORTS[options.name](store.latest(), options), options.out)


def run_sql(store: Store, options: argparse.Namespace) -> None:
    """Run a SQL query against the store's tables and output the result as JSON records."""
    publish.name_in_session(store.latest(), (*CORE_TABLES, REJECTED_ROWS, QUARANTINE))
    _write_output(store.spark.sql(options.query), options.out)


def run_export(store: Store, options: argparse.Namespace) -> None:
    """Export all sales reports as JSON and the dashboard sheets as Parquet, from a single snapshot of the orders."""
    orders_df = store.read(SALES)
    publish.export_reports(orders_df, f"{options.folder}/reports")
    publish.export_dashboard(orders_df, f"{options.folder}/dashboard")


def run_obsolete(store: Store, options: argparse.Namespace) -> None:
    """List the store's folders and files that are no longer needed."""
    for path in refresh.obsolete_folders(store):
        print(path)


def _build_rules(options: argparse.Namespace) -> Rules:
    return Rules(extra_date_formats=options.date_format)


def _write_output(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        write_json_records(df, output_dir)
    else:
        for line in json_lines(df):
            print(line)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--store", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--master", help="where Spark runs, if spark-submit does not say"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Store, argparse.Namespace], int | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    source_group = add_command("init", run_init).add_mutually_exclusive_group()
    source_group.add_argument(
        "--orders", help="an existing, sound Parquet order table to start from"
    )
    source_group.add_argument(
        "--dump",
        help="an unchecked Parquet dump with row_no; refused rows go to the quarantine",
    )
    load_parser = add_command("load", run_load)
    load_parser.add_argument("folder")
    selection_group = load_parser.add_mutually_exclusive_group()
    selection_group.add_argument(
        "--file", help="load only this file, named without .csv"
    )
    selection_group.add_argument(
        "--pending",
        action="store_true",
        help="skip files that the audit log shows as loaded",
    )
    load_parser.add_argument(
        "--commits",
        type=int,
        default=1,
        help="commit in so many groups; --pending resumes",
    )
    watch_parser = add_command("watch", run_watch)
    watch_parser.add_argument("folder")
    watch_parser.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    watch_parser.add_argument(
        "--as-they-come",
        action="store_true",
        help="apply files in order of arrival, not of name",
    )
    add_command("publish", run_publish).add_argument(
        "--database", default="default", help="where the views are created"
    )
    withdraw_parser = add_command("withdraw", run_withdraw)
    withdraw_parser.add_argument("folder")
    for subparser in (withdraw_parser, add_command("readmit", run_readmit)):
        subparser.add_argument("name", help="the file's name, with .csv")
    for subparser in (
        load_parser,
        watch_parser,
        withdraw_parser,
        add_command("repair", run_repair),
    ):
        subparser.add_argument(
            "--date-format",
            action="append",
            default=[],
            help="also read dates such as d.M.yyyy",
        )
    refresh_parser = add_command("refresh", run_refresh)
    refresh_parser.add_argument(
        "--recluster", action="store_true", help="also re-sort the orders"
    )
    refresh_parser.add_argument(
        "--full",
        action="store_true",
        help="compute them from all orders, not from the changes",
    )
    report_parser = add_command("report", run_report)
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument(
        "--granularity", default="month", help="for timeseries: month or year"
    )
    report_parser.add_argument(
        "--product-id", type=int, help="for products: only this one"
    )
    sql_parser = add_command("sql", run_sql)
    sql_parser.add_argument("query")
    for subparser in (report_parser, sql_parser):
        subparser.add_argument(
            "--out",
            help="write to this new folder instead of printing; for large results",
        )
    add_command("export", run_export).add_argument("folder")
    add_command("obsolete", run_obsolete)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    store = Store(spark or build_session(options.master), options.store)
    if options.run is not run_init and store.latest().version == 0:
        logger.error("%s holds no store; run init first", store.root)
        return 2
    with owned_results(store.spark):
        return options.run(store, options) or 0
