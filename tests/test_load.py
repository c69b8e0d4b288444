"""End-to-end load tests, from CSV input to reports. The files and their errors are synthetic."""

import json

import pytest

from tallyhouse import cli
from tallyhouse.operators.validation import Rules
from tallyhouse.plans import load
from tallyhouse.plans.repair import repair_rejected
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import AUDIT_LOG, MONTHLY_SUMMARY, SALES
from tests.builders import HEADER, make_csv_text, make_feed_df, values

FIRST_BATCH = f"""{HEADER}
K1,2023-01-05,2023-01-08,East,NY,Albany,Technology,Phones,Phone,2,100.00,0.10,999,120.00,999,C1,Ada,Consumer
 K2 ,2023-01-20,2023-01-22, West ,CA,Fresno,Furniture,Chairs,"Chair, 18"" oak",2.9,50.00,,0,70.00,0,C2,Bo,Corporate
K3,2023-02-01,2023-02-03,Central,IL,Peoria,Office Supplies,Paper,Paper,abc,10.00,1.5,0,4.00,0,C1,Ada,
K4,2023-02-10,2023-02-12,South,TX,Waco,Technology,Phones,Phone,1,100.00,0,0,60.00,0,C3,Cy,Home Office
K4,2024-03-10,2024-03-12,South,TX,Waco,Technology,Phones,Phone,3,100.00,-0.2,0,180.00,0,C3,Cy,Home Office
K5,2024-03-11,2024-03-13,East,NY,Albany,Furniture,Chairs,Stool,1,50.00,0,0,35.00,0,C2,Bo,Corporate
K5,2024-03-11,2024-03-13,North,NY,Albany,Furniture,Chairs,Stool,0,50.00,0,0,35.00,0,C2,Bo,Corporate
K6,2024-03-12,2024-03-14,East,NY,Albany,Toys,Kites,Kite,1,5.00,0,0,2.00,0,C1,Ada,Consumer
K7,2024-03-12,2024-03-14,East,NY,Albany,Furniture,Chairs,Stool,0.5,50.00,0,0,35.00,0,C1,Ada,Consumer
K8,2024-03-12,2024-03-14,East,NY,Albany,Furniture,Chairs,Stool,1,-1,0,0,35.00,0,C1,Ada,Consumer
K9,2024-03-12,2024-03-14,East,NY,Albany,Furniture,Chairs,Stool,1,50.00,0,0,35.00,0,C1,Ada,consumer
,2024-03-13,2024-03-15,East,NY,Albany,Furniture,Chairs,Stool,1,50.00,0,0,35.00,0,C1,Ada,Consumer
N/A,2024-03-14,2024-03-16,East,NY,Albany,Furniture,Chairs,Stool,1,50.00,0,0,35.00,0,C1,Ada,Consumer
K10,2024-03-15,2024-03-18,East,NY,Albany,Office Supplies,,Pen,1,0.25,0.50,0,0.05,0,,,Consumer
"""

SECOND_BATCH = f"""{HEADER}
K1,2024-06-01,2024-06-04,West,CA,Fresno,Technology,Phones,Phone,5,100.00,0,0,300.00,0,C9,Di,Corporate
K11,2024-06-02,2024-06-05,West,CA,Fresno,Furniture,Chairs,Stool,1,50.00,0,0,35.00,0,C9,Di,Corporate
"""

AUDIT_COLUMNS = (
    "source_file",
    "rows_loaded",
    "rows_inserted",
    "rows_rejected",
    "status",
)


@pytest.fixture
def drop(tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    return folder


def test_failures_are_logged_and_only_failed_files_are_retried(store, drop):
    (drop / "a.csv").write_text(make_csv_text({}, {"segment": "Consumer,surplus"}))
    (drop / "b.csv").write_text("\n")
    (drop / "c.csv").write_text(make_csv_text())
    (drop / "d.csv").write_text("order_id\nK8\nK9\n")
    result = load.load_csv_folder(store, str(drop))
    assert values(result.audit_rows().orderBy("id"), *AUDIT_COLUMNS) == [
        ("a.csv", 1, 1, 1, "success"),
        ("b.csv", 0, 0, 0, "error"),
        ("c.csv", 0, 0, 0, "success"),
        ("d.csv", 0, 0, 2, "success"),
    ]
    assert result.report() == {
        "files": 4,
        "files_failed": 1,
        "rows_loaded": 1,
        "rows_rejected": 3,
    }
    (drop / "b.csv").write_text(make_csv_text({"order_id": "K2"}))
    retry_result = load.load_csv_folder(store, str(drop), pending_only=True)
    assert values(retry_result.audit_rows(), *AUDIT_COLUMNS) == [
        ("b.csv", 1, 1, 0, "success")
    ]
    assert (
        load.load_csv_folder(store, str(drop), pending_only=True).snapshot.version
        == retry_result.snapshot.version
    )


def test_loading_missing_file_commits_nothing(store, drop):
    assert load.load_csv_file(store, str(drop), "missing").orders.count() == 0
    assert store.latest().version == 0


def test_file_without_valid_rows_is_logged_but_skips_refresh(store, drop):
    (drop / "a.csv").write_text(make_csv_text({"region": "North"}))
    result = load.load_csv_file(store, str(drop), "a")
    assert values(result.audit_rows(), *AUDIT_COLUMNS) == [
        ("a.csv", 0, 0, 1, "success")
    ]
    assert not result.snapshot.has(MONTHLY_SUMMARY)


def test_rejected_rows_are_repaired_from_stored_raw_values(spark, store):
    feed_df = make_feed_df(
        spark,
        {"order_id": "K1", "region": " wEST", "order_date": "5.3.2024"},
        {"order_id": "K2", "segment": "CONSUMER", "quantity": "4"},
        {"order_id": "K3", "region": "North"},
        {"order_id": "K2", "source_file": "0.csv"},
        {
            "order_id": "K1",
            "source_file": "b.csv",
            "category": "furniture",
            "quantity": "6",
        },
    )
    assert values(
        load.load_feed(store, feed_df).rejected_rows().filter("row_num = 2"),
        "cells.region",
    ) == [" wEST"]
    load.load_feed(
        store, make_feed_df(spark, {"order_id": "K2", "source_file": "c.csv"})
    )
    rules = Rules(extra_date_formats=["d.M.yyyy"])
    assert values(
        repair_rejected(store, rules).orderBy("row_num"),
        "outcome",
        "order_date",
        "region",
        "revenue",
    ) == [
        ("inserted", "2024-03-05", "West", "270.00"),
        ("superseded", "2024-03-05", "East", "90.00"),
        ("rejected", None, None, None),
        ("updated", "2024-03-05", "West", "270.00"),
    ]
    repaired = store.latest()
    assert (
        sum(map(float, values(repaired.read(MONTHLY_SUMMARY), "total_revenue"))) == 360
    )
    repair_rejected(store, rules)
    assert store.latest().version == repaired.version


def test_interrupted_load_resumes_from_last_commit(spark, store, monkeypatch):
    feed_df = make_feed_df(
        spark,
        {"source_file": "a.csv", "order_id": "K1"},
        {"source_file": "b.csv", "order_id": "K1", "quantity": "4"},
        {"source_file": "c.csv", "order_id": "K2"},
    )
    original_publish = store.publish

    def crash_at_second_commit(snapshot):
        if snapshot.version == 2:
            raise KeyboardInterrupt
        original_publish(snapshot)

    monkeypatch.setattr(store, "publish", crash_at_second_commit)
    with pytest.raises(KeyboardInterrupt):
        load.load_feed(store, feed_df, pending_only=True, commits=2)
    restarted_store = Store(spark, store.root)
    (committed,) = restarted_store.read(SALES).collect()
    assert (committed.order_id, str(committed.revenue)) == ("K1", "90.00")

    final = load.load_feed(
        restarted_store, feed_df, pending_only=True, commits=2
    ).snapshot
    updated, inserted = final.read(SALES).orderBy("id").collect()
    assert (updated.id, updated.created_at, str(updated.revenue)) == (
        committed.id,
        committed.created_at,
        "180.00",
    )
    assert inserted.order_id == "K2"
    assert values(final.read(AUDIT_LOG).orderBy("id"), "source_file") == [
        "a.csv",
        "b.csv",
        "c.csv",
    ]
    assert values(final.read(MONTHLY_SUMMARY), "total_revenue") == ["270.00"]


def test_cli_end_to_end(spark, store, drop, capsys):
    def run_cli(*args):
        assert cli.main(["--store", store.root, *args], spark) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    (drop / "batch_1.csv").write_text(FIRST_BATCH)
    assert cli.main(["--store", store.root, "report", "health"], spark) == 2
    run_cli("init")
    assert run_cli("report", "health") == [{"sales_rows": 0}]
    assert run_cli("load", str(drop)) == [
        {"files": 1, "files_failed": 0, "rows_loaded": 5, "rows_rejected": 6}
    ]
    assert run_cli("report", "timeseries", "--granularity", "year") == [
        {"period": "2023-01-01", "revenue": 280.0, "profit": 86.0, "orders": 3},
        {"period": "2024-01-01", "revenue": 300.12, "profit": 120.07, "orders": 2},
    ]
    run_cli("publish", "--database", "from_command_line")
    assert spark.newSession().table("from_command_line.sales").count() == 5
    run_cli("refresh")
    run_cli("refresh", "--full")
    (phone,) = run_cli("sql", "SELECT id FROM products WHERE product_name = 'Phone'")
    assert [
        row["total_revenue"]
        for row in run_cli("report", "products", "--product-id", str(phone["id"]))
    ] == [480.0]
    assert {name: len(run_cli("report", name)) for name in cli.REPORTS} == {
        "health": 1,
        "summary": 1,
        "by-region": 4,
        "by-category": 4,
        "by-segment": 3,
        "timeseries": 3,
        "monthly": 5,
        "top-products": 4,
        "products": 4,
        "regions": 4,
        "integrity": 31,
        "drift": 0,
        "files": 1,
        "versions": 1,
        "load-totals": 1,
        "rejected": 6,
        "quarantine": 0,
    }
