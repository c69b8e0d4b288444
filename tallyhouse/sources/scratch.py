"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss and gives the planner accurate size statistics.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.datasets import write_dataset
from tallyhouse.sources.filesystem import ManagedFolder

RESULTS_FOLDER_KEY = "spark.tallyhouse.resultsFolder"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    It is optional only in local mode, which falls back to a temporary directory that Spark deletes on shutdown.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{SparkFiles.getRootDirectory()}"


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active ``owned_results`` folder, or else under the checkpoint directory."""
    return f"{spark.conf.get(RESULTS_FOLDER_KEY, None) or get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize a DataFrame that must remain readable after the job returns."""
    return write_dataset(rows, make_unique_path(rows.sparkSession, "table"), options)


@contextmanager
def owned_results(spark: SparkSession) -> Iterator[None]:
    """Scope the results materialized by this session's jobs to the ``with`` block, deleting their files on exit."""
    previous_path = spark.conf.get(RESULTS_FOLDER_KEY, "")
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), "results")
    spark.conf.set(RESULTS_FOLDER_KEY, folder.path)
    try:
        yield
    finally:
        spark.conf.set(RESULTS_FOLDER_KEY, previous_path)
        folder.remove()


class Scratch:
    """Temporary storage for a job's intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = ManagedFolder(spark, get_checkpoint_dir(spark), "scratch")

    def materialize(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize a DataFrame for the duration of the job. ``options`` are passed to the Parquet writer."""
        return write_dataset(rows, f"{self.folder.path}/{uuid4().hex}", options)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self.folder.remove()
