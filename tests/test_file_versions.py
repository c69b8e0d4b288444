"""Tests that batch loads, streaming and repairs handle redelivered files consistently. The files are synthetic."""

import os

import pytest

from tallyhouse.plans import load
from tallyhouse.plans.repair import repair_rejected
from tallyhouse.quality.audit import file_versions
from tallyhouse.sources.tables import AUDIT_LOG, MONTHLY_SUMMARY, REJECTED_ROWS, SALES
from tests.builders import make_csv_text, values


@pytest.fixture
def drop(tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    return folder


def make_priced_row(amount: str, **overrides: str) -> dict[str, str]:
    return {"quantity": "1", "discount": "0", "unit_price": amount, **overrides}


def read_audit_values(store, *columns: str) -> list:
    return values(store.read(AUDIT_LOG).orderBy("id"), "source_file", *columns)


def test_corrected_file_supersedes_rejected_rows_but_corrupt_redelivery_does_not(
    store, drop
):
    (drop / "a.csv").write_text(make_csv_text(make_priced_row("10.00", region="east")))
    (drop / "b.csv").write_text(
        make_csv_text(make_priced_row("5.00", order_id="K2", region="west"))
    )
    load.load_csv_folder(store, str(drop))
    (drop / "a.csv").write_text(make_csv_text(make_priced_row("99.00")))
    (drop / "b.csv").write_bytes(b"\xff")
    load.load_csv_folder(store, str(drop), pending_only=True)
    assert read_audit_values(store, "cause")[2:] == [
        ("a.csv", None),
        ("b.csv", "encoding"),
    ]
    assert values(repair_rejected(store), "source_file", "outcome") == [
        ("b.csv", "inserted")
    ]
    assert values(store.read(SALES).orderBy("order_id"), "revenue") == ["99.00", "5.00"]

    # A repaired record is applied only once, so it does not overwrite a later correction.
    (drop / "a.csv").write_text(make_csv_text(make_priced_row("7.00", order_id="K2")))
    (drop / "c.csv").write_bytes(b"\xff")
    load.load_csv_folder(store, str(drop), pending_only=True)
    assert repair_rejected(store).isEmpty()
    assert values(store.read(SALES).filter("order_id = 'K2'"), "revenue") == ["7.00"]
    history = values(
        file_versions(store.read(AUDIT_LOG)),
        "source_file",
        "attempts",
        "is_current",
        "first_name",
    )
    assert sorted(history) == [
        *[("a.csv", 1, False, "a.csv")] * 2,
        ("a.csv", 1, True, "a.csv"),
        ("b.csv", 1, True, "b.csv"),
        ("b.csv", 2, False, "b.csv"),
        ("c.csv", 1, False, "b.csv"),
    ]
