"""Multi-hop shuffle that routes messages to a large number of groups with a bounded fan-out per sender.

A direct shuffle from n senders to n groups produces n^2 messages, degrading to one message per record. Instead, records
are routed in hops, as in a butterfly network. Each hop narrows a record's destination to a shorter span of consecutive
nodes. One relay node in that span, chosen by hashing the sender, merges its messages and repartitions them. Each node
therefore holds about as many records as a sender, and the message count per hop grows linearly with the record count.
"""

import itertools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm.parcels import pack_messages, unpack_messages

# At this fan-out, half a million records still produce messages of several kilobytes each.
FAN_OUT = 1024
GROUPS_PER_TASK = 4

ADDRESS_DTYPE = np.dtype("<i8")
# ``target`` is the first node of a span. On the last hop it is the destination address, and ``addresses`` is null.
MESSAGE_SCHEMA = "sender long, target long, addresses binary, records binary"

RerouteFn = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


class RelayPlan:
    """Routing plan that connects about ``num_groups`` senders to as many similarly sized groups in the fewest hops.

    ``spans`` holds the number of possible destination nodes for a record after each hop; the last entry is 1.
    """

    def __init__(self, num_groups: int, fan_out: int = FAN_OUT):
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        num_hops = next(
            hops for hops in itertools.count(1) if fan_out**hops >= num_groups
        )
        self.radix = next(
            radix for radix in itertools.count(1) if radix**num_hops >= num_groups
        )
        self.nodes = self.radix**num_hops
        self.spans = [
            self.radix**remaining_hops for remaining_hops in reversed(range(num_hops))
        ]

    def grouped(self, df: DataFrame, key: str) -> GroupedData:
        """Group rows by node or address, scaling the partition count to keep the data per task bounded."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(self.nodes, parallelism), math.ceil(self.nodes / GROUPS_PER_TASK)
        )
        return df.repartition(num_partitions, key).groupBy(key)

    def send(
        self, sender: int, addresses: np.ndarray, records: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Build the messages that move records one hop towards their addresses, which must be non-negative.

        Runs inside a task. ``sender`` determines the route and must be stable across task retries.
        """
        addresses = addresses.astype(ADDRESS_DTYPE, copy=False)
        span = self.spans[hop]
        if span == 1:
            targets, packed_records = pack_messages(addresses, records)
            packed_addresses = pa.nulls(len(targets), pa.binary())
        else:
            span_starts = _hash_addresses(addresses) % self.nodes // span * span
            (targets, packed_records), (_, packed_addresses) = pack_messages(
                span_starts, records
            ), pack_messages(span_starts, addresses)
        senders = np.full(len(targets), sender, np.int64)
        return pa.table(
            [senders, targets, packed_addresses, packed_records],
            ["sender", "target", "addresses", "records"],
        )

    def deliver(
        self,
        messages: DataFrame,
        record_dtype: np.dtype,
        reroute_fn: RerouteFn | None = None,
    ) -> DataFrame:
        """Route messages through the remaining hops until each ``target`` is the final address of its records.

        ``reroute_fn(node, addresses, records)`` lets a relay redirect records to reduce skew on a hot address early.
        """
        for hop in range(1, len(self.spans)):
            messages = self._relay(messages, hop, record_dtype, reroute_fn)
        return messages

    def _relay(
        self,
        messages: DataFrame,
        hop: int,
        record_dtype: np.dtype,
        reroute_fn: RerouteFn | None,
    ) -> DataFrame:
        def forward_messages(
            key: tuple[pa.Scalar, ...], incoming: pa.Table
        ) -> pa.Table:
            # Message order is nondeterministic, so sort to ensure a retried task reroutes the same records.
            node = key[0].as_py()
            incoming = incoming.sort_by(
                [("sender", "ascending"), ("records", "ascending")]
            )
            addresses = unpack_messages(incoming["addresses"], ADDRESS_DTYPE)[0]
            records = unpack_messages(incoming["records"], record_dtype)[0].copy()
            return self.send(
                node,
                reroute_fn(node, addresses, records) if reroute_fn else addresses,
                records,
                hop,
            )

        assigned = messages.withColumn(
            "node", F.col("target") + assign_relay_node(self.spans[hop - 1])
        )
        return self.grouped(assigned, "node").applyInArrow(
            forward_messages, MESSAGE_SCHEMA
        )


def assign_relay_node(span: int) -> Column:
    """Hash each message to one of ``span`` nodes, spreading out adjacent senders because they hold similar records."""
    return F.pmod(F.xxhash64("sender", "target"), F.lit(span))


def _hash_addresses(addresses: np.ndarray) -> np.ndarray:
    """Hash addresses so that they spread evenly across nodes even when they are not consecutive."""
    hashes = addresses.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(16)).view(np.int64)
