"""Tests for importing an unvalidated dump. The invalid rows are synthetic."""

import random

import pytest

from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from tallyhouse.operators.unique_keys import find_unique_key_conflicts
from tallyhouse.plans.merge import merge_staged
from tallyhouse.plans.migrate import import_dump, dump_outcomes
from tallyhouse.schema import RESTORED_TYPES
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import MONTHLY_SUMMARY, QUARANTINE, SALES
from tests.builders import make_df, make_order_rows, make_staged_df, values


def find_conflicts_sequentially(rows: list[tuple]) -> dict[int, int]:
    row_no_by_key, conflicts = {}, {}
    for row_no, *keys in sorted(rows):
        if conflicting_rows := [
            row_no_by_key[key] for key in enumerate(keys) if key in row_no_by_key
        ]:
            conflicts[row_no] = min(conflicting_rows)
        else:
            row_no_by_key |= dict.fromkeys(enumerate(keys), row_no)
    return conflicts


@pytest.mark.parametrize(
    ("rows_per_walk", "broadcast_bytes"), [(10**6, 10**7), (250, 0)]
)
def test_unique_key_conflicts_match_sequential_inserts(
    spark, configure, rows_per_walk, broadcast_bytes
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    configure(ROWS_PER_SALT_SETTING, 100)
    rng = random.Random(3)
    chained_keys = [(i // 2, f"chain {(i + 1) // 2}") for i in range(400)]
    skewed_keys = [
        (rng.randrange(190, 900), rng.choice(["UNKNOWN", str(rng.randrange(600))]))
        for _ in range(800)
    ]
    rows = [
        (3 * position - 500, *keys)
        for position, keys in enumerate(chained_keys + skewed_keys)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "row_no long, id long, order_id string"
    )
    with Scratch(spark) as scratch:
        conflicts_df = find_unique_key_conflicts(
            scratch,
            scratch.materialize(df),
            "row_no",
            ["id", "order_id"],
            rows_per_walk,
        )
        assert sorted(values(conflicts_df)) == sorted(
            find_conflicts_sequentially(rows).items()
        )


def test_import_dump_quarantines_bad_rows_and_new_ids_follow_max_imported_id(
    spark, store
):
    rows = make_order_rows(
        [
            {"id": 1, "order_id": "A", "quantity": "0"},
            {"id": 1, "order_id": "A"},
            {"id": 1, "order_id": "B"},
            {"id": 70, "order_id": "B", "region": "north"},
            {"id": 70, "order_id": "A"},
            {"id": 3, "order_id": "a "},
            {"id": 900, "order_id": "C".ljust(21)},
            {"id": None},
            {"id": 901, "created_at": None},
        ]
    )
    dump_df = make_df(
        spark,
        RESTORED_TYPES,
        ({**row, "row_no": row_no} for row_no, row in enumerate(rows, start=1)),
    )
    snapshot = import_dump(store, dump_df)
    outcomes = values(dump_outcomes(snapshot).orderBy("row_no"), "outcome")
    assert outcomes == [
        "invalid",
        "kept",
        "duplicate",
        "kept",
        "duplicate",
        "kept",
        "invalid",
        "invalid",
        "invalid",
    ]
    assert values(snapshot.read(QUARANTINE).orderBy("row_no"), "reason") == [
        "quantity is out of range",
        "row 2 has the same id or order_id",
        "row 2 has the same id or order_id",
        "order_id is longer than 20 characters",
        "id must not be null",
        "created_at must not be null",
    ]
    assert (
        snapshot.read(QUARANTINE).select(*dump_df.columns).exceptAll(dump_df).isEmpty()
    )
    assert (
        snapshot.version == 1
        and sum(values(snapshot.read(MONTHLY_SUMMARY), "order_count")) == 3
    )
    merged = merge_staged(store, make_staged_df(spark, {"order_id": "N"}))
    assert values(merged.read(SALES).orderBy("id"), "id") == [1, 3, 70, 71]
    with pytest.raises(ValueError, match="already has rows"):
        import_dump(store, dump_df)
