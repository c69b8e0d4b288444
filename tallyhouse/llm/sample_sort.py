"""Multi-level sample sort that uses a splitter tree to partition suffixes into ordered ranges of a fixed expected size.

Each block compares its suffixes with the root splitters and routes them to coarse ranges. The relay nodes of each range
subdivide it with that range's splitters, until a range fits in one task. A range is identified by its first leaf and has
its splitter as an inclusive lower bound. Only the root splitters are collected to the driver; the rest stay in tables.

When several suffixes equal a splitter, each sender forwards only the earliest. The rest are known duplicates that
rank first in their range, so they are spread across all nodes to keep a common prefix from causing skew.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import build_binary_array, run_start_mask
from tallyhouse.llm.parcels import pack_messages, unpack_messages
from tallyhouse.llm.relays import (
    ADDRESS_DTYPE,
    MESSAGE_SCHEMA,
    RelayPlan,
    assign_relay_node,
)
from tallyhouse.llm.suffix_orders import Block, SuffixOrder
from tallyhouse.sources.scratch import Scratch

SAMPLES_PER_RANGE = 64

# A suffix is greater than its range's splitter, its sender's earliest match for it, or a later duplicate of that match.
ABOVE, EQUAL, COPY = KINDS = range(3)

# ``blocks`` holds one block id per record, or a single id if the message comes directly from that block.
SUFFIX_MESSAGE_SCHEMA = (
    "sender long, target long, kind long, blocks binary, records binary"
)
SPLITTER_SCHEMA = "target long, splitters array<binary>"


@dataclass(frozen=True)
class SuffixPartition:
    """The suffix records on one node, in text order, with the block, range and kind of each."""

    node: int
    records: np.ndarray
    blocks: np.ndarray
    ranges: np.ndarray
    kinds: np.ndarray

    def unsettled(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexes and records of the suffixes that still need comparing. All belong to the same range."""
        indexes = np.flatnonzero(self.kinds != COPY)
        return indexes, (
            self.records
            if len(indexes) == len(self.kinds)
            else np.take(self.records, indexes, axis=0)
        )


class SampleSort:
    """Range partitioner for the suffixes that ``order`` selects from stored ``blocks``. Construction samples once per hop."""

    def __init__(
        self,
        scratch: Scratch,
        blocks: DataFrame,
        order: SuffixOrder,
        relay_plan: RelayPlan,
    ):
        self.blocks = blocks
        self.order = order
        self.relays = relay_plan
        self.root = _decode_records([], order)
        self.branches: list[DataFrame] = []
        if relay_plan.nodes > 1:
            self._grow_tree(scratch)

    def parcels(self, sample_rate: float | None = None) -> DataFrame:
        """Return messages routing all suffixes, or a ``sample_rate`` fraction, to the finest ranges built so far."""
        order = self.order
        root_splitters = self.root
        spans = self.relays.spans
        seed = len(self.branches) + 1

        def send_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for partition in _iter_block_suffixes(batches, order, sample_rate, seed):
                yield from _partition_suffixes(
                    partition, order, root_splitters, spans[0]
                ).to_batches()

        messages = self.blocks.mapInArrow(send_suffixes, SUFFIX_MESSAGE_SCHEMA)
        for splitters, span, next_span in zip(self.branches, spans, spans[1:]):
            messages = self._relay(messages, splitters, span, next_span)
        return messages

    def each_range(self, range_fn: Callable[[SuffixPartition], pa.Table]) -> DataFrame:
        """Return the messages ``range_fn`` emits for each full range. Its input may include duplicates from other ranges."""
        order = self.order
        return self._by_node(self.parcels(), 1).applyInArrow(
            lambda key, incoming: range_fn(_merge_messages(key, incoming, order)),
            MESSAGE_SCHEMA,
        )

    def _grow_tree(self, scratch: Scratch) -> None:
        order, spans = self.order, self.relays.spans
        sample_rates = [
            SAMPLES_PER_RANGE * (self.relays.nodes // span) / (order.level.size + 1)
            for span in spans
        ]

        def sample_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for partition in _iter_block_suffixes(batches, order, sample_rates[0], 0):
                yield pa.record_batch(
                    [[0], [partition.records.tobytes()]], ["target", "records"]
                )

        root_splitters = self._choose(
            self.blocks.mapInArrow(sample_suffixes, "target long, records binary")
        ).toArrow()
        self.root = _decode_records(root_splitters["splitters"].to_pylist(), order)
        parent_splitters = scratch.spark.createDataFrame(
            root_splitters, SPLITTER_SCHEMA
        )
        for span, sample_rate in zip(spans, sample_rates[1:]):
            # A range's own splitter represents all samples equal to it, regardless of their count.
            lower_bounds = parent_splitters.selectExpr(
                "target", "posexplode(splitters) AS (place, records)"
            ).selectExpr(
                f"target + (place + int(target = 0)) * {span}L AS target", "records"
            )
            sample = (
                self.parcels(sample_rate)
                .filter(F.col("kind") == ABOVE)
                .select("target", "records")
            )
            parent_splitters = scratch.materialize(
                self._choose(sample.unionByName(lower_bounds))
            )
            self.branches.append(parent_splitters)

    def _choose(self, sample: DataFrame) -> DataFrame:
        order = self.order
        num_subranges = self.relays.radix
        return sample.groupBy("target").applyInArrow(
            lambda range_sample: _choose_splitters(range_sample, order, num_subranges),
            SPLITTER_SCHEMA,
        )

    def _relay(
        self, messages: DataFrame, splitters: DataFrame, span: int, next_span: int
    ) -> DataFrame:
        order = self.order

        def forward_messages(
            key: tuple[pa.Scalar], incoming: pa.Table, node_splitters: pa.Table
        ) -> pa.Table:
            return _partition_suffixes(
                _merge_messages(key, incoming, order),
                order,
                _decode_records(node_splitters["splitters"].to_pylist(), order),
                next_span,
            )

        # The table is small, but the explode multiplies it by ``span``, so replicate each range in its own task.
        repartitioned = splitters.repartition(self.relays.nodes // span, "target")
        replicated = repartitioned.selectExpr(
            f"explode(sequence(target, target + {span - 1})) AS node", "splitters"
        )
        cogrouped = self._by_node(messages, span).cogroup(
            self.relays.grouped(replicated, "node")
        )
        return cogrouped.applyInArrow(forward_messages, SUFFIX_MESSAGE_SCHEMA)

    def _by_node(self, messages: DataFrame, span: int) -> GroupedData:
        node = F.when(
            F.col("kind") == COPY, assign_relay_node(self.relays.nodes)
        ).otherwise(F.col("target") + assign_relay_node(span))
        return self.relays.grouped(messages.withColumn("node", node), "node")


def _iter_block_suffixes(
    batches: Iterator[pa.RecordBatch],
    order: SuffixOrder,
    sample_rate: float | None,
    seed: int,
) -> Iterator[SuffixPartition]:
    """Yield each block's selected suffixes, or a sample of them, assigned to the root range."""
    for block_id, block in _iter_blocks(batches):
        positions = np.flatnonzero(order.level.wanted(block))
        if sample_rate is not None:
            rng = np.random.default_rng([block_id, seed])
            positions = rng.choice(
                positions, rng.binomial(len(positions), min(sample_rate, 1.0))
            )
        if count := len(positions):
            records = order.records(block, positions)
            block_ids = np.array([block_id], ADDRESS_DTYPE)
            yield SuffixPartition(
                block_id,
                records,
                block_ids,
                np.zeros(count, np.int64),
                np.full(count, ABOVE, np.int8),
            )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        payload = batch.drop_columns("block")
        for row_idx, block_id in enumerate(batch["block"].to_pylist()):
            yield block_id, {
                name: np.frombuffer(payload[name][row_idx].as_buffer(), np.uint8)
                for name in payload.schema.names
            }


def _decode_records(
    record_lists: Sequence[Sequence[bytes]], order: SuffixOrder
) -> np.ndarray:
    return np.frombuffer(
        b"".join(record for records in record_lists for record in records), np.uint8
    ).reshape(-1, order.width)


def _choose_splitters(
    range_sample: pa.Table, order: SuffixOrder, num_subranges: int
) -> pa.Table:
    """Return distinct splitters that divide a range's sample into ``num_subranges``. Only the first range overall has none."""
    target = range_sample["target"][0].as_py()
    records = unpack_messages(
        range_sample["records"], np.dtype((np.uint8, order.width))
    )[0]
    ranks = order.ranks(records)
    quantile_idx = np.argsort(ranks)[
        np.arange(0 if target else 1, num_subranges) * len(records) // num_subranges
    ]
    splitters = [
        record.tobytes()
        for record in records[quantile_idx[run_start_mask(ranks[quantile_idx])]]
    ]
    return pa.table(
        [[target], pa.array([splitters], pa.list_(pa.binary()))],
        ["target", "splitters"],
    )


def _partition_suffixes(
    partition: SuffixPartition, order: SuffixOrder, splitters: np.ndarray, span: int
) -> pa.Table:
    """Build messages routing suffixes to subranges of ``span`` leaves each. Known duplicates keep their range."""
    pending_idx, records = partition.unsettled()
    slots = order.slots(records, splitters)
    range_ids = partition.ranges.copy()
    kinds = partition.kinds.copy()
    has_lower_bound = range_ids[pending_idx[:1]].any()
    range_ids[pending_idx] += ((slots + 1 >> 1) - has_lower_bound) * span
    equal_idx = np.flatnonzero(slots & 1)
    kinds[pending_idx[equal_idx]] = COPY
    kinds[pending_idx[equal_idx[np.unique(slots[equal_idx], return_index=True)[1]]]] = (
        EQUAL
    )
    routing_keys = range_ids * len(KINDS) + kinds
    unique_keys, packed_records = pack_messages(routing_keys, partition.records)
    if len(partition.blocks) == 1:
        packed_block_ids = build_binary_array(
            partition.blocks.repeat(len(unique_keys)),
            np.arange(len(unique_keys) + 1) * ADDRESS_DTYPE.itemsize,
        )
    else:
        packed_block_ids = pack_messages(routing_keys, partition.blocks)[1]
    columns = [
        np.full(len(unique_keys), partition.node, np.int64),
        *np.divmod(unique_keys, len(KINDS)),
        packed_block_ids,
        packed_records,
    ]
    return pa.table(columns, ["sender", "target", "kind", "blocks", "records"])


def _merge_messages(
    key: tuple[pa.Scalar], messages: pa.Table, order: SuffixOrder
) -> SuffixPartition:
    """Merge a node's messages. Equal suffixes from the same block are always routed together and keep their order."""
    records, counts = unpack_messages(
        messages["records"], np.dtype((np.uint8, order.width))
    )
    block_ids = unpack_messages(messages["blocks"], ADDRESS_DTYPE)[0]
    if len(block_ids) < len(records):
        block_ids = block_ids.repeat(counts)
    range_ids = messages["target"].to_numpy()
    kinds = messages["kind"].to_numpy().astype(np.int8)
    text_order = np.argsort(block_ids, kind="stable")
    metadata = (
        values[text_order]
        for values in (block_ids, range_ids.repeat(counts), kinds.repeat(counts))
    )
    return SuffixPartition(
        key[0].as_py(), np.take(records, text_order, axis=0), *metadata
    )
