"""Helpers for building a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Results do not depend on these settings; the library also works with an externally created session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates more classes than the default codegen cache holds, and every micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Orders take about 10x their Parquet size in memory; this limit lets a task sort its partition without spilling.
MAX_PARTITION_BYTES = 16 * 1024 * 1024
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parse_byte_size(spark: SparkSession, size: str) -> int:
    """Convert a size string such as ``64m`` to bytes using Spark's own parser."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap file scan partitions at ``MAX_PARTITION_BYTES`` for jobs run inside this context."""
    original_limit = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    if parse_byte_size(spark, original_limit) <= MAX_PARTITION_BYTES:
        yield
        return
    spark.conf.set(MAX_PARTITION_BYTES_KEY, str(MAX_PARTITION_BYTES))
    try:
        yield
    finally:
        spark.conf.set(MAX_PARTITION_BYTES_KEY, original_limit)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise sit idle.

    Returns results in submission order. If a job fails, its exception is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
