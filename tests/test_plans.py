"""Test the physical plan properties that determine how jobs scale."""

import re

import pytest

from tallyhouse.operators import cleaning, upsert, validation
from tallyhouse.operators import queries as operators
from tallyhouse.plans.merge import read_candidate_orders
from tallyhouse.plans.queries import new_store
from tallyhouse.quality import queries as quality
from tallyhouse.reports import queries as reports
from tallyhouse.sources import csv_files
from tallyhouse.sources.datasets import read_feed, read_staged
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import SALES


@pytest.fixture
def plan_of(configure):
    """Return a function that renders a physical plan, with auto-broadcast disabled to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan):
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


def columns_read(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    "query, expected_shuffles",
    [
        (operators.clean_text, 0),
        (operators.derive_amounts, 0),
        (operators.validate_raw_rows, 0),
        (operators.clean_sales, 1),
        (operators.check_table_constraints, 1),
        (quality.amount_reconciliation, 0),
        (quality.validation_summary, 2),
        (reports.heavy_hitter_products, 1),
        (reports.rolling_sales, 4),
    ],
)
def test_jobs_run_in_jvm_with_expected_shuffle_count(
    spark, folders, plan_of, query, expected_shuffles
):
    plan = plan_of(query(spark, folders["generated"]))
    assert count_shuffles(plan) == expected_shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_duplicates_are_dropped_before_shuffle(spark, folders, plan_of):
    pre_shuffle_plan = plan_of(
        cleaning.keep_last(read_feed(spark, folders["generated"]))
    ).split("Exchange")[1]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_filtering_accepted_rows_does_not_recompute_cleaning(
    spark, folders, plan_of, configure
):
    configure("spark.sql.debug.maxToStringFields", 1000)
    validated_df = validation.screen(
        cleaning.clean(read_feed(spark, folders["generated"]))
    )
    assert plan_of(validation.get_accepted_rows(validated_df)).count(
        "btrim"
    ) <= plan_of(validated_df).count("btrim")


def test_upsert_planning_prunes_columns_and_filters_target_before_shuffle(
    spark, folders, plan_of
):
    staged_df = read_staged(spark, folders["generated"])
    target_df = read_candidate_orders(
        new_store(spark, folders["generated"], SALES).latest(), staged_df
    )
    plan = plan_of(upsert.plan_changes(target_df, staged_df))
    assert {
        "order_id",
        "order_date",
        "ship_date",
        "revenue",
        "profit",
        "last_file",
    } in columns_read(plan)
    pre_shuffle_plan = plan[: plan.index("stored_orders")].rsplit(
        "Exchange hashpartitioning", 1
    )[1]
    assert "BroadcastHashJoin" in pre_shuffle_plan


def test_csv_reader_does_not_materialize_or_shuffle_file_contents(
    spark, tmp_path, plan_of, monkeypatch
):
    (tmp_path / "a.csv").write_text(
        "order_id,city\n" + 'K1,Troy\nK2,"two\nlines"\n' * 500
    )
    with Scratch(spark) as scratch:
        scratch_dfs, materialize = [], scratch.materialize
        monkeypatch.setattr(
            scratch,
            "materialize",
            lambda df: scratch_dfs.append(materialize(df)) or scratch_dfs[-1],
        )
        records_df = csv_files.read_csv_folder(scratch, str(tmp_path)).records
        assert [df.count() for df in scratch_dfs] == [
            1,
            1,
        ] and records_df.count() == 1000
        assert "Troy" not in str([df.collect() for df in scratch_dfs])
        assert not re.search(
            "Exchange|Sort|Window", plan_of(records_df).partition("MapInArrow")[0]
        )
