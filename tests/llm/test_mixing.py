"""Tests for source mixing: target sizes, sampling rates and document repeat counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import mixing
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_df,
    with_colliding_columns,
)

SIZES = [("a", 10), ("b", 40), ("c", 950), ("d", 0), (None, 1000), ("e", None)]


@pytest.mark.parametrize(
    ("weights", "share", "expected"),
    [
        ((1,), 1, {"a": 30, "b": 120, "c": 925, None: 925}),
        ((1, 2, 3), 0.009, {"a": 2, "b": 4, "c": 6, None: 6}),
        ({"a": 5, "c": 1, None: 3}, 1, {"a": 30, "c": 492.5, None: 1477.5}),
        ((1,), 10, {"a": 30, "b": 120, "c": 2850, None: 3000}),
        ({"absent": 1}, 1, {}),
    ],
)
def test_excess_from_capped_sources_is_redistributed_by_weight(
    spark, weights, share, expected
):
    rates = mixing.compute_sampling_rates(
        make_df(spark, "source string, size long", SIZES), weights, F.col("size"), share
    ).collect()
    assert {row.source: row.target for row in rates} == pytest.approx(
        {source: expected.get(source, 0) for source, _ in SIZES}
    )


def test_sampling_follows_source_rates_regardless_of_partitioning(spark):
    rows = [
        (doc_id, "hot" if doc_id % 4 else "rare", "two words") for doc_id in range(4000)
    ]
    docs = with_colliding_columns(
        make_df(
            spark,
            "doc_id long, source string, text string",
            [*rows, (None, "rare", None), (0, "rare", "")],
        )
    )
    mixed = mixing.mix_sources(docs, {"hot": 2, "rare": 3})
    copy_counts = Counter(
        (row.doc_id, row.source) for row in mixed.filter("text != ''").collect()
    )
    assert mixed.columns == docs.columns
    assert {
        source: {
            n for (_, doc_source), n in copy_counts.items() if doc_source == source
        }
        for source in ("hot", "rare")
    } == {"hot": {1}, "rare": {2, 3}}
    assert sum(
        n for (_, source), n in copy_counts.items() if source == "rare"
    ) == pytest.approx(2400, rel=0.03)
    assert sum(copy_counts.values()) == pytest.approx(4000, rel=0.03)
    assert (
        mixing.mix_sources(docs.repartition(7), {"hot": 2, "rare": 3})
        .exceptAll(mixed)
        .isEmpty()
    )
    assert_colliding_columns_preserved(mixed)
