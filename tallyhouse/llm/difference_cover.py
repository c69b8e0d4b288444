"""Distributed suffix sorting up to a given prefix length, using the difference cover {1, 2} modulo 3 (DC3).

Based on Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006), in the parallel
form of Kulla and Sanders (2007): sort the triples at the sampled positions and assign lexicographic names,
recursively rank the string of names, and merge all suffixes using those ranks. Each level covers three times as
much text as the previous one, so the recursion stops as soon as the prefix length is reached.

The text is stored as one block per row. Every sort is a sample sort over all blocks: suffixes are range-partitioned
by splitters and sorted within each range, and their ranks are shuffled back to their blocks. Both shuffles use as
many relay stages as the input size requires, so more text increases the number of ranges but never their size.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import lengths_to_offsets, ranges, run_start_mask
from tallyhouse.llm.frames import LARGE_ROW_WRITE_OPTIONS
from tallyhouse.llm.parcels import unpack_messages
from tallyhouse.llm.relays import FAN_OUT, RelayPlan
from tallyhouse.llm.sample_sort import SampleSort, SuffixPartition
from tallyhouse.llm.suffix_orders import (
    OFFSET_DTYPE,
    Block,
    CoverOrder,
    DirectOrder,
    Level,
    SuffixOrder,
    extract_offsets,
    build_rank_records,
)
from tallyhouse.sources.filesystem import ManagedFolder, exact_path
from tallyhouse.sources.scratch import Scratch

# Symbols up to NAME_BYTES skip lexicographic naming and prefixes up to DIRECT_BYTES are sorted directly,
# because neither would get any smaller.
NAME_BYTES = 4
DIRECT_BYTES = 40

# Each range reserves ranks for this multiple of its expected size, well above the skew from random splitters.
RANK_HEADROOM = 8

# Maps a range partition to its replies: a destination block and a record for each suffix it reports on.
RangeHandler = Callable[[SuffixPartition], tuple[np.ndarray, np.ndarray]]


class SuffixSorter:
    """Sorts the suffixes of ``(block, text, lengths)`` rows, where ``lengths`` holds the text's 32-bit segment lengths."""

    def __init__(
        self, scratch: Scratch, suffixes_per_range: int, fan_out: int = FAN_OUT
    ):
        self.scratch = scratch
        self.suffixes_per_range = suffixes_per_range
        self.fan_out = fan_out
        self._stored: ManagedFolder | None = None

    def relays(self, size: int) -> RelayPlan:
        """Return the relay plan for routing records to the ranges or blocks of a string of ``size`` symbols."""
        return RelayPlan(size // self.suffixes_per_range + 1, self.fan_out)

    def repeats(self, blocks_df: DataFrame, size: int, depth: int) -> DataFrame:
        """Return ``(block, records)`` rows with the offsets whose ``depth``-byte prefix also occurs at an earlier position.

        Positions are ordered by block and offset, and prefixes that cross a segment boundary are ignored.
        ``blocks_df`` must be materialized, and ``size`` must approximate its total text size in bytes.
        """

        def build_full_prefix_mask(block: Block) -> np.ndarray:
            lengths = block["lengths"].view(OFFSET_DTYPE).astype(np.int64)
            mask = np.zeros(len(block["text"]), bool)
            mask[ranges(lengths_to_offsets(lengths)[:-1], lengths - depth + 1)] = True
            return mask

        text_level = Level(
            lambda block: block["text"].reshape(-1, 1),
            build_full_prefix_mask,
            1,
            depth,
            size,
        )
        reply_plan = self.relays(size)
        blocks_df, order = self._prepare(blocks_df, text_level, reply_plan)
        return self._sort(
            blocks_df,
            order,
            lambda partition: _compare_adjacent(partition, order),
            OFFSET_DTYPE,
            reply_plan,
        )

    def _prepare(
        self, blocks_df: DataFrame, level: Level, reply_plan: RelayPlan
    ) -> tuple[DataFrame, SuffixOrder]:
        """Return the blocks, with sample ranks added if needed, and the sort order for the level's suffixes."""
        if level.depth * level.width <= DIRECT_BYTES:
            return blocks_df, DirectOrder(level)
        sample = level.sample()
        input_columns = blocks_df.columns
        if sample.width > NAME_BYTES:
            names_column = f"names_{len(input_columns)}"
            blocks_df, width = self._rank(
                blocks_df,
                DirectOrder(sample.each_symbol()),
                input_columns,
                names_column,
                reply_plan,
            )
            sample = sample.renamed(names_column, width)
        blocks_df, width = self._rank(
            *self._prepare(blocks_df, sample, reply_plan),
            input_columns,
            "ranks",
            reply_plan,
        )
        return blocks_df, CoverOrder(level, width)

    def _rank(
        self,
        blocks_df: DataFrame,
        order: SuffixOrder,
        keep_columns: Sequence[str],
        rank_column: str,
        reply_plan: RelayPlan,
    ) -> tuple[DataFrame, int]:
        """Return the blocks with ``keep_columns`` and a new column of ranks by position, plus the rank width in bytes.

        A suffix's rank is its range index times a fixed stride, plus its rank within the range.
        """
        num_ranges = self.relays(order.level.size).nodes
        stride = RANK_HEADROOM * math.ceil(order.level.size / num_ranges) + 1024
        width = math.ceil((num_ranges * stride).bit_length() / 8)
        reply_dtype = np.dtype([("rank", f"V{width}"), ("offset", OFFSET_DTYPE)])
        replies_df = self._sort(
            blocks_df,
            order,
            lambda partition: _rank_range(partition, order, stride, width),
            reply_dtype,
            reply_plan,
        )
        projected_df = blocks_df.select(*keep_columns)
        ranked_df = (
            reply_plan.grouped(projected_df, "block")
            .cogroup(reply_plan.grouped(replies_df, "block"))
            .applyInArrow(
                lambda block, messages: block.append_column(
                    rank_column, _order_ranks_by_position(messages, reply_dtype)
                ),
                f"{projected_df.schema.toDDL()}, {rank_column} binary",
            )
        )
        return self._store(ranked_df), width

    def _sort(
        self,
        blocks_df: DataFrame,
        order: SuffixOrder,
        handler: RangeHandler,
        reply_dtype: np.dtype,
        reply_plan: RelayPlan,
    ) -> DataFrame:
        """Range-partition the suffixes, apply ``handler`` to each range and return the replies as ``(block, records)`` rows."""
        sample_sort = SampleSort(
            self.scratch, blocks_df, order, self.relays(order.level.size)
        )
        messages_df = sample_sort.each_range(
            lambda partition: reply_plan.send(partition.node, *handler(partition))
        )
        return reply_plan.deliver(messages_df, reply_dtype).selectExpr(
            "target AS block", "records"
        )

    def _store(self, blocks_df: DataFrame) -> DataFrame:
        """Materialize the blocks as Parquet and delete the previous version, which they fully supersede."""
        folder = ManagedFolder(self.scratch.spark, self.scratch.folder.path, "blocks")
        blocks_df.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(folder.path)
        if self._stored:
            self._stored.remove()
        self._stored = folder
        return self.scratch.spark.read.schema(blocks_df.schema).parquet(
            exact_path(folder.path)
        )


def _rank_range(
    partition: SuffixPartition, order: SuffixOrder, stride: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    unresolved_idx, records = partition.unsettled()
    ranks = partition.ranges * stride
    local_ranks = order.ranks(records)
    if local_ranks.max(initial=0) >= stride:
        raise OverflowError(
            f"a range holds {len(records)} suffixes; the text is far larger than its stated size"
        )
    ranks[unresolved_idx] += local_ranks
    return partition.blocks, build_rank_records(ranks, width, partition.records)


def _order_ranks_by_position(messages: pa.Table, reply_dtype: np.dtype) -> pa.Array:
    records = unpack_messages(messages["records"], reply_dtype)[0]
    ranks = np.zeros(records["offset"].max() + 1, reply_dtype["rank"])
    ranks[records["offset"]] = records["rank"]
    return pa.array([ranks.tobytes()], pa.binary())


def _compare_adjacent(
    partition: SuffixPartition, order: SuffixOrder
) -> tuple[np.ndarray, np.ndarray]:
    """Build a range's slice of the suffix array and return the suffixes with the same prefix as their predecessor."""
    unresolved_idx, records = partition.unsettled()
    ranks = order.ranks(records)
    is_duplicate = np.ones(len(partition.records), bool)
    suffix_array = np.sort(ranks << 32 | np.arange(len(records))) & 0xFFFFFFFF
    is_duplicate[unresolved_idx[suffix_array]] = ~run_start_mask(ranks[suffix_array])
    return (
        partition.blocks[is_duplicate],
        extract_offsets(partition.records)[is_duplicate],
    )
