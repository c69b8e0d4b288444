"""Test joins, ranking, connected components and exact rounding against brute-force references."""

import random
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from tallyhouse.functions.measures import margin_pct
from tallyhouse.operators import joins, ranking
from tallyhouse.operators.components import connected_components
from tallyhouse.sources.scratch import Scratch
from tests.builders import make_df, values


@pytest.fixture
def many_tasks(configure):
    """Disable AQE coalescing so that small tables span all shuffle partitions, as large ones would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def no_broadcasts(configure):
    configure(joins.BROADCAST_LIMIT_SETTING, 0)
    configure(joins.ROWS_PER_SALT_SETTING, 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join(spark, no_broadcasts, how):
    df = spark.range(600).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 300, 7).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS label"
    )
    joined_df = joins.lookup(df, lookup_df, ["key"], how)
    assert sorted(values(joined_df), key=repr) == sorted(
        values(df.join(lookup_df, "key", how)), key=repr
    )


def test_salted_lookup_spreads_hot_key_across_partitions(
    spark, no_broadcasts, many_tasks
):
    df = spark.range(4000).selectExpr("id", "0L AS key")
    joined_df = joins.lookup(df, spark.range(1).selectExpr("id AS key"), ["key"])
    assert (
        max(
            values(
                joined_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count(),
                "count",
            )
        )
        < 1000
    )


@pytest.mark.parametrize("filter_bytes, most", [(0, 5000), (4000, 600), (10**6, 250)])
def test_bloom_filter_has_no_false_negatives(spark, configure, filter_bytes, most):
    configure(joins.BROADCAST_LIMIT_SETTING, filter_bytes)
    df, keys_df = (
        spark.range(0, 5000, step).selectExpr("concat('K', id) AS key")
        for step in (1, 20)
    )
    candidate_keys = values(joins.bloom_filter_rows(df, keys_df, "key"), "key")
    assert set(values(keys_df, "key")) <= set(candidate_keys)
    assert len(set(candidate_keys)) == len(candidate_keys) <= most


def test_bloom_filter_is_skipped_when_key_count_exceeds_capacity(spark, configure):
    configure(joins.BROADCAST_LIMIT_SETTING, 400)
    df = spark.range(5000).selectExpr("id AS key")
    assert joins.bloom_filter_rows(df, df, "key", key_count=5000) is df


def test_ids_are_unique_and_increase_in_key_order(spark, many_tasks):
    df = spark.range(500).selectExpr("hash(id) AS key").repartition(5)
    ids = values(
        ranking.assign_ids(df, ranking.last_id(spark.range(90, 100)), ["key"]).orderBy(
            "key"
        ),
        "id",
    )
    assert ids == sorted(set(ids)) and ids[0] == 100 and len(ids) == 500


def test_ids_are_stable_when_lost_shuffle_output_is_recomputed(spark, many_tasks):
    df = spark.range(2000).selectExpr("hash(id) AS key").repartition(5)
    with_ids_df = ranking.assign_ids(
        df, ranking.last_id(spark.range(1)), ["key"]
    ).repartition(3, "key")
    first_run = sorted(with_ids_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(with_ids_df.collect()) == first_run


def test_running_totals_accumulate_across_range_partitions(spark, many_tasks):
    df = spark.range(300).selectExpr(
        "IF(id % 10 = 0, 'small', 'hot') AS part", "id", "id % 7 - 2 AS amount"
    )
    totals = (
        ranking.running_totals(
            df.repartition(4), ["id"], {"reached": "amount"}, ["part"]
        )
        .orderBy("id")
        .collect()
    )
    for group_key in ("small", "hot"):
        group_rows = [row for row in totals if row.part == group_key]
        assert [row.reached for row in group_rows] == list(
            accumulate(row.amount for row in group_rows)
        )
        assert {row.reached_overall for row in group_rows} == {group_rows[-1].reached}


def test_quantiles_are_exact(spark, many_tasks):
    rng = random.Random(1)
    groups = {
        name: sorted(rng.randrange(-40, 40) for _ in range(size))
        for name, size in zip("abcd", (1, 2, 20, 501))
    }
    df = make_df(
        spark,
        {"name": "string", "x": "int"},
        ({"name": name, "x": x} for name in groups for x in groups[name]),
    )
    quantiles_df = ranking.exact_quantiles(
        df, "x", {"half": Fraction(1, 2), "most": Fraction(19, 20)}, ["name"]
    )
    assert values(quantiles_df.orderBy("name")) == [
        (name, len(xs), xs[-(-len(xs) // 2) - 1], xs[-(-len(xs) * 19 // 20) - 1])
        for name, xs in groups.items()
    ]


def reference_connected_components(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return {
        node: min(component)
        for component in components
        for node in component
        if node != min(component)
    }


def run_connected_components(spark, edges):
    edges_df = make_df(
        spark, {"a": "int", "b": "int"}, ({"a": a, "b": b} for a, b in edges)
    )
    with Scratch(spark) as scratch:
        return sorted(values(connected_components(scratch, edges_df)))


def test_connected_components_on_long_chains_and_stars(spark):
    chain = random.Random(2).sample(range(300), 300)
    star = [(999, node) for node in range(500, 600)]
    edges = [*zip(chain, chain[1:]), *star, (700, 700), (701, 702), (702, 701)]
    assert run_connected_components(spark, edges) == sorted(
        reference_connected_components(edges).items()
    )


def test_connected_components_without_broadcasts(spark, no_broadcasts):
    edges = [(99, node) for node in range(50)] + [(60, 61), (61, 62)]
    assert run_connected_components(spark, edges) == sorted(
        reference_connected_components(edges).items()
    )


CENTS = st.integers(-(10**18), 10**18)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=50, max_size=100))
@example(
    [
        (1, 20000),
        (-1, 20000),
        (1, -20000),
        (5, 0),
        (0, 5),
        (10**17, 2 * 10**21 + 1),
        (10**21, 1),
    ]
)
def test_margin_is_rounded_once_half_away_from_zero(spark, pairs):
    def compute_exact_margin(profit, revenue):
        basis_points = Fraction(10000 * profit, revenue)
        return (
            Decimal(int(basis_points + Fraction(1 if basis_points > 0 else -1, 2)))
            / 100
        )

    schema = {"turn": "int", "profit": "decimal(22,2)", "revenue": "decimal(22,2)"}
    rows = (
        {"turn": i, "profit": Decimal(p) / 100, "revenue": Decimal(r) / 100}
        for i, (p, r) in enumerate(pairs)
    )
    margins = (
        make_df(spark, schema, rows)
        .orderBy("turn")
        .selectExpr(margin_pct("profit", "revenue"))
        .collect()
    )
    assert [margin for (margin,) in margins] == [
        compute_exact_margin(p, r) if r else None for p, r in pairs
    ]


def test_broadcast_size_check_accounts_for_binary_length(spark, configure):
    configure(joins.BROADCAST_LIMIT_SETTING, 5000)
    dfs = (
        spark.range(10).selectExpr(f"binary(space({size})) AS blob")
        for size in (10, 1000)
    )
    assert list(map(joins.fits_broadcast, dfs)) == [True, False]
