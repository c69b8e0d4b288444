"""A store of Parquet tables with atomic multi-table commits.

Spark writes every change to new folders. A small commit file then lists the folders that make up each
table, or the remaining files of a partially replaced folder. Readers see the previous snapshot until the
commit file exists, and data files are never overwritten::

    <root>/commits/0000000007.json
    <root>/sales/draft=<generation>-<id>/year_month=202403/part-*.parquet

The store supports one writer at a time. A second writer that started from the same snapshot fails on commit.
"""

import json
import logging
from bisect import bisect
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import year_month
from tallyhouse.functions.sql import union_by_name, with_sql_columns
from tallyhouse.schema import to_ddl
from tallyhouse.session import run_concurrently
from tallyhouse.sources import views
from tallyhouse.sources.filesystem import Folder, exact_path, listing_in_place
from tallyhouse.sources.tables import PUBLISHED_TABLES, Table

logger = logging.getLogger(__name__)

# Partition columns encoded in folder names.
DRAFT = "draft"
MONTH_PARTITION_COLUMN = "year_month"

# Optional scan column with the path of each row's data file, as listed in a commit, and the file's size.
STORED_FILE_COLUMN = "stored_file"

# Marker prefix for catalog databases whose views are refreshed on every commit.
PUBLISHED_PREFIX = "published:"

# Compaction thresholds: this many small folders of the same month and generation are compacted into one of the
# next generation. Each row is rewritten a logarithmic number of times, and never again once its folder is large.
FOLDERS_PER_FOLD = 16
LARGE_FOLDER_BYTES = 64 * 1024 * 1024


class ConcurrentCommitError(RuntimeError):
    """Raised when another job has committed since this job read its snapshot. Retry the job."""


def month_of(folder: str) -> int | None:
    """Parse the month partition from a folder or file path. Return ``None`` for unpartitioned or external data."""
    _, separator, suffix = folder.rpartition(f"/{MONTH_PARTITION_COLUMN}=")
    return (
        int(suffix.partition("/")[0]) if separator and not is_external(folder) else None
    )


def is_external(folder: str) -> bool:
    """Return whether a folder is outside the store. Managed folders are listed by relative path."""
    return not folder.startswith(f"{DRAFT}=")


def _get_partition_folder(path: str) -> str:
    """Return the month partition folder for a file or folder path listed in a commit."""
    return path if is_external(path) else "/".join(path.split("/")[:2])


def last_id_marker(table: Table) -> str:
    """Return the marker key for a table's ID high-water mark. Any write clears it unless the job sets it again."""
    return f"last_id:{table.name}"


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"


class Store:
    """A set of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).path
        self._commits = Folder(spark, f"{self.root}/commits")

    def latest(self) -> "Snapshot":
        """Return the latest snapshot, or the empty version 0 if nothing has been committed."""

        def is_uncommitted(version: int) -> bool:
            return not self._commits.has(_commit_name(version))

        # Versions are contiguous, so exponential search finds the latest without listing the whole commit log.
        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return self.at(bisect(range(1, upper_bound), False, key=is_uncommitted))

    def at(self, version: int) -> "Snapshot":
        """Return the snapshot at the given version."""
        if version == 0:
            return Snapshot(self, 0, {}, {})
        return Snapshot(
            self, version, **json.loads(self._commits.read_text(_commit_name(version)))
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table from the latest snapshot. Later commits do not affect the DataFrame."""
        return self.latest().read(table)

    def begin(self, marks: Mapping[str, int] | None = None) -> "Draft":
        """Begin a transaction on the latest snapshot. ``marks`` will be committed with it."""
        draft = Draft(self.latest())
        draft.marks.update(marks or {})
        return draft

    def unused_folders(self, oldest_needed: int) -> list[str]:
        """List folders and files unreferenced by any version from ``oldest_needed`` on, such as a crashed job's output.

        The library never deletes them. An operator may do so while no job is writing.
        """
        snapshots = map(self.at, range(oldest_needed, self.latest().version + 1))
        referenced = {
            f"{name}/{path}"
            for snapshot in snapshots
            for name, paths in snapshot.folders.items()
            for path in paths
        }
        root = Folder(self.spark, self.root)
        partitions = set(root.glob(f"*/{DRAFT}=*/{MONTH_PARTITION_COLUMN}=*"))
        unpartitioned = set(root.glob(f"*/{DRAFT}=*")) - {
            path.rpartition("/")[0] for path in partitions
        }
        partly_referenced = {
            path.rpartition("/")[0] for path in referenced if path.count("/") == 3
        } & partitions - referenced
        files = {
            file
            for folder in partly_referenced
            for file in root.glob(f"{folder}/part-*")
        }
        return sorted(
            f"{self.root}/{path}"
            for path in (partitions - partly_referenced | unpartitioned | files)
            - referenced
        )

    def publish(self, snapshot: "Snapshot") -> None:
        """Commit a snapshot as the latest version. If the catalog is unavailable, views refresh on the next commit."""
        commit_json = json.dumps(
            {"folders": snapshot.folders, "marks": snapshot.marks}, indent=1
        )
        try:
            self._commits.publish_text(_commit_name(snapshot.version), commit_json)
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"version {snapshot.version} of {self.root} already exists"
            ) from exc
        for database in snapshot.marked(PUBLISHED_PREFIX):
            try:
                snapshot.show_in(database)
            except (PySparkException, Py4JJavaError):
                logger.exception(
                    "version %d is committed, but the views in %s are behind",
                    snapshot.version,
                    database,
                )


@dataclass(frozen=True)
class Snapshot:
    """The state of all tables at one version. ``marks`` holds job progress markers as of that commit."""

    store: Store
    version: int
    folders: dict[str, list[str]]
    marks: dict[str, int]

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot."""
        return table.name in self.folders

    def marked(self, prefix: str) -> list[str]:
        """Return the marker keys that start with ``prefix``, with the prefix removed."""
        return [
            key.removeprefix(prefix) for key in self.marks if key.startswith(prefix)
        ]

    def show_in(self, database: str) -> None:
        """Create or update the published tables' views in a catalog database to read from this snapshot."""
        spark, root = self.store.spark, self.store.root

        def refresh_view(table: Table) -> None:
            managed_paths = [
                path for path in self.folders_of(table) if not is_external(path)
            ]
            external_paths = [
                path for path in self.folders_of(table) if is_external(path)
            ]
            views.create_or_alter_view(
                spark,
                database,
                table,
                f"{root}/{table.name}",
                managed_paths,
                external_paths,
            )

        views.create_database(spark, database, f"{root}/catalog/{database}")
        run_concurrently(
            spark, *(partial(refresh_view, table) for table in PUBLISHED_TABLES)
        )

    def folders_of(
        self, table: Table, months: Collection[int | None] | None = None
    ) -> list[str]:
        """Return the table's paths, optionally filtered by month. A month of ``None`` selects external data."""
        return [
            path
            for path in self.folders.get(table.name, [])
            if months is None or month_of(path) in months
        ]

    def paths_beside(self, table: Table, other_paths: Collection[str]) -> list[str]:
        """Return the table's paths, expanding a folder into its files if ``other_paths`` includes a file in it."""
        folders_to_expand = {
            _get_partition_folder(path)
            for path in other_paths
            if path != _get_partition_folder(path)
        }
        folder = Folder(self.store.spark, f"{self.store.root}/{table.name}")
        expanded = (
            folder.glob(f"{path}/part-*") if path in folders_to_expand else [path]
            for path in self.folders_of(table)
        )
        return [path for paths in expanded for path in paths]

    def read(self, table: Table) -> DataFrame:
        """Read a table, returning an empty DataFrame if it does not exist."""
        return self.scan(table).selectExpr(*table.types)

    def scan(
        self, table: Table, folders: Iterable[str] | None = None, located: bool = False
    ) -> DataFrame:
        """Scan a table, or only the given folders and files, including bookkeeping columns and ``year_month``.

        ``located`` adds ``stored_file``, a struct of ``path`` and ``bytes``. The path is empty for external data.
        """
        spark = self.store.spark
        base_path = f"{self.store.root}/{table.name}"
        folders = self.folders_of(table) if folders is None else list(folders)
        managed_paths = [
            exact_path(f"{base_path}/{path}")
            for path in folders
            if not is_external(path)
        ]
        external_paths = [exact_path(path) for path in folders if is_external(path)]
        types = (
            {**table.stored_types, MONTH_PARTITION_COLUMN: "int"}
            if table.month_of
            else table.stored_types
        )

        def with_file_metadata(rows: DataFrame, path: str, size: str) -> DataFrame:
            return (
                rows.selectExpr(
                    "*",
                    f"struct({path} AS path, {size} AS bytes) AS {STORED_FILE_COLUMN}",
                )
                if located
                else rows
            )

        dfs = []
        if managed_paths:
            with listing_in_place(spark):
                rows = (
                    spark.read.schema(to_ddl(types))
                    .option("basePath", base_path)
                    .parquet(*managed_paths)
                )
            dfs.append(
                with_file_metadata(
                    rows,
                    "substring_index(_metadata.file_path, '/', -3)",
                    "_metadata.file_size",
                ).drop(DRAFT)
            )
        if external_paths or not managed_paths:
            dfs.append(
                with_file_metadata(
                    _with_month_partition(
                        table,
                        spark.read.schema(to_ddl(table.stored_types)).parquet(
                            *external_paths
                        ),
                    ),
                    "''",
                    "0L",
                )
            )
        return union_by_name(dfs)


def _with_month_partition(table: Table, rows: DataFrame) -> DataFrame:
    """Add the partition column if the table is partitioned by month."""
    return (
        with_sql_columns(rows, **{MONTH_PARTITION_COLUMN: year_month(table.month_of)})
        if table.month_of
        else rows
    )


class Draft:
    """A transaction whose changes are written eagerly but are not visible to readers until ``commit``.

    A draft writes each table at most once. Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot):
        self.base = base
        self.marks = dict(base.marks)
        self._folders = dict(base.folders)

    def create(self, table: Table) -> None:
        """Create an empty table with its schema if it does not exist."""
        if table.name not in self._folders:
            empty_df = self.base.scan(table).selectExpr(*table.stored_types)
            self._folders[table.name] = (
                [] if table.month_of else self._write(table, empty_df)
            )

    def adopt(self, table: Table, path: str) -> None:
        """Initialize a table from external Parquet data, which is read in place and never modified."""
        if self._folders.get(table.name):
            raise ValueError(f"table {table.name} already has data")
        self.marks.pop(last_id_marker(table), None)
        self._folders[table.name] = [Folder(self.base.store.spark, path).path]

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        cluster_by: Sequence[str] = (),
        retained_paths: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``rows``, keeping only the existing folders and files in ``retained_paths``.

        ``cluster_by`` overrides the table's sort order with SQL expressions that order each month's rows uniquely.
        Range partitioning on them enables file skipping for filtered reads, at the cost of an extra pass over the data.
        """
        self._folders[table.name] = [
            *retained_paths,
            *self._write(table, rows, cluster_by),
        ]

    def append(
        self,
        table: Table,
        rows: DataFrame,
        replacing: Collection[str] = (),
        unmoved: DataFrame | None = None,
    ) -> None:
        """Append rows to a month-partitioned table, superseding the folders and files in ``replacing``.

        ``unmoved`` holds additional rows that are already colocated by month and need no shuffle.
        """
        replacing = set(replacing)
        retained_paths = [
            path
            for path in self.base.paths_beside(table, replacing)
            if path not in replacing
        ]
        new_paths, generation = self._write(table, rows, unmoved=unmoved), 0
        while paths_to_compact := self._crowded(
            table, retained_paths + new_paths, set(map(month_of, new_paths)), generation
        ):
            retained_paths, generation = [
                path
                for path in retained_paths + new_paths
                if path not in paths_to_compact
            ], generation + 1
            new_paths = self._write(
                table, self.base.scan(table, paths_to_compact), generation=generation
            )
        self._folders[table.name] = retained_paths + new_paths

    def written(self, table: Table) -> list[str]:
        """Return the folders that this draft has added to a table."""
        base_folders = set(map(_get_partition_folder, self.base.folders_of(table)))
        return [
            path
            for path in self._folders[table.name]
            if _get_partition_folder(path) not in base_folders
        ]

    def _crowded(
        self, table: Table, paths: list[str], months: set[int], generation: int
    ) -> set[str]:
        """Find a generation's small folders in months that are due for compaction. Only recent folders are checked."""
        folder = Folder(self.base.store.spark, f"{self.base.store.root}/{table.name}")
        paths_to_compact = set()
        candidates = [
            path
            for path in paths
            if path.startswith(f"{DRAFT}={generation}-")
            and path == _get_partition_folder(path)
        ]
        for month in months:
            recent_paths = [path for path in candidates if month_of(path) == month][
                -2 * FOLDERS_PER_FOLD :
            ]
            if len(recent_paths) >= FOLDERS_PER_FOLD:
                small_paths = [
                    path
                    for path in recent_paths
                    if folder.bytes_below(path) < LARGE_FOLDER_BYTES
                ]
                paths_to_compact.update(
                    small_paths if len(small_paths) >= FOLDERS_PER_FOLD else ()
                )
        return paths_to_compact

    def so_far(self) -> Snapshot:
        """Return a snapshot that includes this draft's uncommitted changes."""
        return Snapshot(
            self.base.store,
            self.base.version + 1,
            dict(self._folders),
            dict(self.marks),
        )

    def commit(self) -> Snapshot:
        """Commit all changes atomically."""
        if (self._folders, self.marks) == (self.base.folders, self.base.marks):
            return self.base
        snapshot = self.so_far()
        self.base.store.publish(snapshot)
        return snapshot

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        cluster_by: Sequence[str] = (),
        unmoved: DataFrame | None = None,
        generation: int = 0,
    ) -> list[str]:
        self.marks.pop(last_id_marker(table), None)
        draft_dir = f"{DRAFT}={generation}-{uuid4().hex}"
        folder = Folder(self.base.store.spark, f"{self.base.store.root}/{table.name}")
        rows = _with_month_partition(table, _conform_to_schema(table, rows))
        if not table.month_of:
            rows.write.parquet(f"{folder.path}/{draft_dir}")
            return [draft_dir]
        # Both range partitioning and rebalancing spread large months across tasks and avoid tiny files for small ones.
        sort_columns = [
            F.expr(expr)
            for expr in (MONTH_PARTITION_COLUMN, *(cluster_by or table.sort_by))
        ]
        rows = (
            rows.repartitionByRange(*sort_columns)
            if cluster_by
            else rows.hint("rebalance", MONTH_PARTITION_COLUMN)
        )
        if unmoved is not None:
            rows = rows.unionByName(
                _with_month_partition(table, _conform_to_schema(table, unmoved))
            )
        writer = rows.sortWithinPartitions(*sort_columns).write.options(
            **table.write_options
        )
        writer.partitionBy(MONTH_PARTITION_COLUMN).parquet(f"{folder.path}/{draft_dir}")
        return folder.glob(f"{draft_dir}/{MONTH_PARTITION_COLUMN}=*")


def _conform_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    """Select and cast columns to match the table's schema, filling missing bookkeeping columns with null."""
    missing_columns = set(table.bookkeeping) - set(rows.columns)
    exprs = {
        name: "NULL" if name in missing_columns else name for name in table.stored_types
    }
    return rows.selectExpr(
        *(
            f"CAST({exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in table.stored_types.items()
        )
    )
