"""Shared fixtures for the Spark session, test data directories and an empty store."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.sources.store import Store
from tests import awkward


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session with a large UTC offset to expose accidental time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of the generated, edge-case and empty datasets."""
    return {
        "generated": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "awkward": awkward.write_datasets(tmp_path_factory.mktemp("awkward"), rows=400),
        "empty": awkward.write_datasets(tmp_path_factory.mktemp("empty"), rows=0),
    }


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Create a store with no commits."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets Spark config values for one test. They are unset on teardown."""
    changed_keys = []

    def set_conf(key: str, value: object) -> None:
        changed_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)
