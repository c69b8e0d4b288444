"""Test helpers for counting Spark jobs, verifying file pruning and measuring shuffle writes."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(job_group))


@contextmanager
def unreadable(uris: Iterable[str]) -> Iterator[None]:
    """Temporarily overwrite the given test files with zeros so that any job that reads one fails."""
    contents = {
        path: path.read_bytes()
        for path in (Path(unquote(urlparse(uri).path)) for uri in uris)
    }
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in contents.items():
            path.write_bytes(content)


@contextmanager
def measuring_shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write bytes of each stage in the block."""
    sc, shuffle_bytes = spark.sparkContext, []
    with counting_jobs(spark) as job_ids:
        yield shuffle_bytes
    stages = {
        stage
        for job_id in job_ids
        for stage in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    shuffle_bytes.extend(
        sc._jsc.sc().statusStore().lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
    )
