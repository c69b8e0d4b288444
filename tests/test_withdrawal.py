"""Test withdrawal (rollback) of loaded CSV files. The files are synthetic test data."""

import json

import pytest

from tallyhouse import cli
from tallyhouse.plans import load
from tallyhouse.plans.merge import merge_staged, readmit_batch
from tallyhouse.plans.withdrawal import ReplayError, withdraw_csv_file
from tallyhouse.sources.tables import MONTHLY_SUMMARY, SALES
from tests.builders import make_csv_text, make_feed_df, make_staged_df, values


def make_priced_csv(unit_price: int, *order_ids: str) -> str:
    common_fields = {
        "quantity": "1",
        "discount": "0",
        "unit_price": str(unit_price),
        "city": f"City {unit_price}",
    }
    return make_csv_text(
        *({**common_fields, "order_id": order_id} for order_id in order_ids)
    )


def test_withdrawn_files_are_rolled_back_and_skipped_until_readmitted(
    spark, store, tmp_path, capsys
):
    folder = str(tmp_path)
    files = {
        "a.csv": make_priced_csv(1, "K1", "K2"),
        "b.csv": make_priced_csv(2, "K1"),
        "c.csv": make_priced_csv(3, "K1", "K2"),
    }
    for file_name, content in files.items():
        (tmp_path / file_name).write_text(content)
    load.load_csv_folder(store, folder, commits=2)
    assert (
        values(withdraw_csv_file(store, folder, "a.csv"), "action") == ["changed"] * 2
    )

    # The snapshot just before c.csv still has rows from the withdrawn a.csv, but that file need no longer be readable.
    (tmp_path / "a.csv").write_text(make_priced_csv(9, "K9"))
    assert cli.main(["--store", store.root, "withdraw", folder, "c.csv"], spark) == 0
    assert json.loads(capsys.readouterr().out) == {"changed": 1, "deleted": 1}
    assert values(store.read(SALES), "order_id", "city", "revenue") == [
        ("K1", "City 2", "2.00")
    ]

    version = store.latest().version
    assert load.load_csv_file(store, folder, "c").orders.isEmpty()
    assert (
        load.load_csv_files(store, folder, ["a.csv", "c.csv"]).snapshot.version
        == version
    )
    assert (
        load.load_feed(store, make_feed_df(spark, {"source_file": "a.csv"}))
        .audit_rows()
        .isEmpty()
    )
    readmit_batch(store, "a.csv")
    load.load_csv_folder(store, folder)
    assert values(store.read(MONTHLY_SUMMARY), "order_count", "total_revenue") == [
        (2, "11.00")
    ]


def test_withdrawal_is_rejected_when_loads_cannot_be_replayed(spark, store, tmp_path):
    def assert_rejected(file_name: str, error_pattern: str) -> None:
        version = store.latest().version
        with pytest.raises(ReplayError, match=error_pattern):
            withdraw_csv_file(store, str(tmp_path), file_name)
        assert store.latest().version == version

    for stem in "ba":
        (tmp_path / f"{stem}.csv").write_text(make_priced_csv(1, "K1"))
        load.load_csv_file(store, str(tmp_path), stem)
    (tmp_path / "a.csv").write_text(make_priced_csv(2, "K1"))
    assert_rejected("never.csv", "no load of never.csv")
    assert_rejected("b.csv", "a.csv was loaded after b.csv")
    assert_rejected("a.csv", "do not read as they were loaded, first a.csv")
    merge_staged(store, make_staged_df(spark, {"source_file": "z"}))
    assert_rejected("a.csv", "is a merge")
    assert (
        cli.main(["--store", store.root, "withdraw", str(tmp_path), "a.csv"], spark)
        == 1
    )
