"""Test the store's guarantees: atomic commits, snapshot isolation and immutable history."""

from pathlib import Path

import pytest

from tallyhouse.sources import store as store_module
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.scratch import (
    Scratch,
    materialize,
    owned_results,
    get_checkpoint_dir,
)
from tallyhouse.sources.store import ConcurrentCommitError, Store, month_of
from tallyhouse.sources.tables import REGIONS, SALES
from tests.builders import orders, values


def append(store, df):
    txn = store.begin()
    txn.append(SALES, df)
    return txn.commit()


def test_missing_table_reads_as_empty_with_declared_schema(store):
    assert store.read(SALES).dtypes == list(SALES.types.items())
    assert store.read(SALES).count() == 0


def test_commits_are_atomic_and_readers_keep_their_snapshot(spark, store):
    before_df = append(store, orders(spark, {})).read(SALES)
    txn = store.begin()
    txn.replace(SALES, orders(spark, {"order_id": "X"}))
    txn.create(REGIONS)
    assert values(store.read(SALES), "order_id") == ["K1"]
    assert not store.latest().has(REGIONS)
    txn.commit()
    assert values(store.read(SALES), "order_id") == ["X"]
    assert store.latest().has(REGIONS)
    assert (
        values(before_df, "order_id")
        == values(store.at(1).read(SALES), "order_id")
        == ["K1"]
    )


def test_concurrent_commit_fails_and_leaves_store_unchanged(store):
    first_txn = store.begin({"winner": 1})
    second_txn = store.begin({"winner": 2})
    first_txn.commit()
    with pytest.raises(ConcurrentCommitError):
        second_txn.commit()
    assert store.latest().marks == {"winner": 1}


def test_latest_version_is_resolved_after_each_commit(store):
    for version in range(1, 19):
        store.begin({"turn": version}).commit()
        assert store.latest().version == version
    assert store.begin().commit().version == 18


def test_compaction_merges_small_appends_by_generation_and_skips_large_folders(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_FOLD", 3)
    (large_folder,) = append(
        store, orders(spark, *({"customer_id": f"C{i}"} for i in range(5000)))
    ).folders_of(SALES)
    monkeypatch.setattr(
        store_module,
        "LARGE_FOLDER_BYTES",
        Folder(spark, f"{store.root}/sales").bytes_below(large_folder),
    )
    for i in range(13):
        snapshot = append(store, orders(spark, {"order_id": f"S{i}"}))
    folders = snapshot.folders_of(SALES)
    assert large_folder in folders and set(map(month_of, folders)) == {202403}
    # The 13 appends compact into groups of 9, 3 and 1. A folder's generation is how many times its rows were rewritten.
    assert sorted(
        path.removeprefix("draft=").partition("-")[0]
        for path in folders
        if path != large_folder
    ) == ["0", "1", "2"]
    assert (
        snapshot.read(SALES).select("order_id").distinct().count()
        == snapshot.read(SALES).count()
        == 5013
    )


def test_extreme_dates_round_trip_with_special_characters_in_root_path(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a [b] {c}+%20 year_month=1"))
    dates = ["0001-01-01", "1582-10-10", "9999-12-31"]
    stored_df = append(
        store, orders(spark, *({"order_date": order_date} for order_date in dates))
    ).read(SALES)
    assert values(stored_df.orderBy("id"), "order_date") == dates


def test_unused_folders_lists_replaced_and_uncommitted_writes(spark, store):
    replaced_folders = append(
        store, orders(spark, {}, {"order_date": "2024-04-01"})
    ).folders_of(SALES, {202403})
    store.begin().append(SALES, orders(spark, {"order_date": "2020-01-01"}))
    txn = store.begin()
    txn.append(SALES, orders(spark, {}), replacing=replaced_folders)
    txn.create(REGIONS)
    txn.commit()
    assert [path[-6:] for path in store.unused_folders(oldest_needed=1)] == ["202001"]
    assert sorted(path[-6:] for path in store.unused_folders(oldest_needed=2)) == [
        "202001",
        "202403",
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
        folder = Path(scratch.folder.path.removeprefix("file:"))
        assert (
            folder.parent == Path(get_checkpoint_dir(spark).removeprefix("file:"))
            and folder.exists()
        )
    assert not folder.exists() and folder.parent.exists()


def test_materialized_results_are_deleted_when_owning_context_exits(spark):
    with owned_results(spark):
        (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert Path(file.removeprefix("file://")).exists()
    assert (
        not Path(file.removeprefix("file://")).exists()
        and materialize(spark.range(3)).count() == 3
    )
