"""Test that multi-hop shuffles deliver every record, keep groups small and use a linear number of messages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.relays import MESSAGE_SCHEMA, RelayPlan
from tallyhouse.llm.sample_sort import COPY, SampleSort
from tallyhouse.llm.suffix_orders import DirectOrder, Level
from tallyhouse.sources.scratch import Scratch
from tests.llm.corpora import make_df


@pytest.mark.parametrize(
    ("groups", "hops"), [(1, 1), (1024, 1), (1025, 2), (65_537, 2), (34_000_000, 3)]
)
def test_plan_has_a_node_for_every_group(groups, hops):
    plan = RelayPlan(groups)
    assert len(plan.spans) == hops and plan.spans[-1] == 1
    assert groups <= plan.nodes <= 1.1 * groups


@pytest.mark.parametrize("groups", [1000, 100_000, 34_000_000])
def test_messages_per_sender_stay_bounded_as_group_count_grows(groups):
    addresses = np.random.default_rng(0).integers(groups, size=200_000)
    assert RelayPlan(groups).send(0, addresses, addresses).num_rows <= 1024


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        RelayPlan(10, fan_out=1)


def test_delivers_every_record_with_bounded_message_count(spark):
    groups, group_size = 64, 640
    plan = RelayPlan(groups, fan_out=4)
    records = np.arange(groups * group_size).reshape(groups, group_size)
    sent = pa.concat_tables(
        plan.send(sender, batch % groups << 32, batch)
        for sender, batch in enumerate(records)
    )
    received = plan.deliver(
        spark.createDataFrame(sent, MESSAGE_SCHEMA), records.dtype
    ).collect()
    actual = [
        (record, row.target)
        for row in received
        for record in np.frombuffer(row.records, records.dtype).tolist()
    ]
    assert sorted(actual) == [
        (record, record % groups << 32) for record in range(groups * group_size)
    ]
    assert max(sent.num_rows, len(received)) <= 4 * groups


def test_ranges_stay_ordered_and_bounded_under_prefix_skew(spark):
    rng, depth, range_size = random.Random(3), 6, 600
    texts = [rng.randbytes(400) + b"m" * 200 for _ in range(36)]
    level = Level(
        lambda block: block["text"].reshape(-1, 1),
        lambda block: np.arange(len(block["text"])) <= len(block["text"]) - depth,
        1,
        depth,
        36 * range_size,
    )
    order = DirectOrder(level)
    plan = RelayPlan(36, fan_out=6)
    with Scratch(spark) as scratch:
        blocks_df = scratch.materialize(
            make_df(spark, "block long, text binary", list(enumerate(texts)))
        )
        messages = SampleSort(scratch, blocks_df, order, plan).parcels().collect()
    prefixes, compared_prefixes = {}, {}
    for row in messages:
        batch = [
            bytes(row.records[offset : offset + depth])
            for offset in range(0, len(row.records), order.width)
        ]
        prefixes.setdefault(row.target, []).extend(batch)
        if row.kind != COPY:
            compared_prefixes.setdefault(row.target, []).extend(batch)
    sorted_prefixes = [
        prefix for target in sorted(prefixes) for prefix in sorted(prefixes[target])
    ]
    assert sorted_prefixes == sorted(
        text[i : i + depth] for text in texts for i in range(len(text) - depth + 1)
    )
    assert max(map(len, compared_prefixes.values())) <= 2 * range_size
    assert (
        sum(batch.count(b"m" * depth) for batch in compared_prefixes.values())
        <= plan.radix
    )
    assert len(messages) <= 2 * plan.radix * plan.nodes
