"""Align two tokenizations of a corpus: group tokens that cover the same bytes and link tokens that overlap.

Texts are encoded once and stored as byte-range chunks. The first pass over the chunks computes the document frequency
of each linked id pair. The second converts every chunk to a fragment, and a tree reduction merges the fragments of
multi-chunk documents. Tokens are never exploded into rows, and single-chunk documents are never shuffled.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate, union_by_name, with_sql_columns
from tallyhouse.llm.arrays import (
    flatten_binary_array,
    lengths_to_offsets,
    run_start_mask,
    slice_by_budget,
)
from tallyhouse.llm.fragments import (
    CHUNK_SCHEMA,
    CODE_DTYPE,
    GROUP_END_FLAGS,
    FLAG_BITS,
    IS_B,
    IS_LAST,
    PAIR_SHIFT,
    ChunkBatch,
    Fragment,
    split_into_chunks,
)
from tallyhouse.llm.frames import (
    LARGE_ROW_WRITE_OPTIONS,
    arrow_type,
    column,
    lean_jobs,
    encode_utf8,
)
from tallyhouse.llm.token_pair import TokenizerPair
from tallyhouse.operators.joins import broadcast_limit
from tallyhouse.sources.scratch import Scratch

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
FRAGMENT_SCHEMA = "struct<prefix: binary, closed: binary, suffix: binary>"
TEXT_BYTES_PER_BATCH = 4 << 20
ID_BYTES_PER_BATCH = 1 << 19

# Task memory per pair: its ids, count, flag and hash index entry.
BYTES_PER_PAIR = 48


class Alignment(NamedTuple):
    """Result of aligning two tokenizations.

    ``documents`` contains ``doc_id``, the ``MEASURES`` and the packed ``groups``, which ``unpacked_groups`` decodes.

    ``link_counts`` contains every linked ``a_id`` and ``b_id``, the pair's document frequency (``documents``), and
    ``is_best``, which is true if no pair with that ``a_id`` has a higher frequency.
    """

    documents: DataFrame
    link_counts: DataFrame


def align_tokenizers(
    scratch: Scratch,
    docs: DataFrame,
    tokenizers: TokenizerPair,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = 32 * 1024,
    fan_in: int = 16,
) -> Alignment:
    """Align both encodings of each text, prefixed with a space. The result is valid for the lifetime of ``scratch``.

    Token boundaries shared by both tokenizers split a text into groups, and tokens whose bytes overlap are linked.
    ``n_best`` counts a document's links whose pair ``is_best``, including ties, and ``count_sum`` sums the document
    frequencies of all its links.

    A text that is null or empty, or that a tokenizer cannot reproduce byte for byte, has no tokens and zero for all
    measures. Every row is a separate document, even if its id is null or duplicated. A very long text is encoded by
    the task that reads it and aligned across many tasks; its groups take four bytes per token and must fit in one
    2 GB value. Other columns are ignored; an empty table produces no rows.
    """
    texts_df = docs.select(
        F.monotonically_increasing_id().alias("row"),
        column(id_column).alias("doc_id"),
        encode_utf8(text_column).alias("text"),
    )
    with lean_jobs(scratch.spark):
        table = _ChunkTable.of(scratch, texts_df, tokenizers, chunk_bytes)
        counts_df = scratch.materialize(_count_links(table))
    (max_chunks,) = table.rows.selectExpr("coalesce(max(chunks), 1)").first()

    # Broadcast the most frequent pairs, up to the size limit, for map-side lookup. Any remaining pairs are joined.
    max_broadcast_pairs = broadcast_limit(scratch.spark) // BYTES_PER_PAIR
    top_pairs = (
        counts_df.orderBy(F.desc("documents"), "pair")
        .limit(max_broadcast_pairs)
        .toArrow()
    )
    broadcast_pairs = scratch.spark.sparkContext.broadcast(
        [values.to_numpy() for values in top_pairs.columns]
    )

    multi_chunk_df = _build_fragments(
        table,
        table.rows.where("chunks > 1").repartition("row", "chunk"),
        broadcast_pairs,
    )
    single_chunk_df = _build_fragments(
        table, table.rows.where("chunks = 1"), broadcast_pairs
    )
    aligned_df = single_chunk_df.unionByName(
        _merge_fragments(multi_chunk_df, max_chunks, fan_in)
    )
    if top_pairs.num_rows == max_broadcast_pairs:
        aligned_df = with_sql_columns(
            aligned_df.join(
                _score_rare_links(table, counts_df, broadcast_pairs), "row", "left"
            ),
            n_best="n_best + coalesce(rare_best, 0)",
            count_sum="count_sum + coalesce(rare_sum, 0)",
        )
    groups_expr = "concat(fragment.prefix, coalesce(fragment.closed, X'')) AS groups"
    id_exprs = (
        f"int(shiftright(pair, {PAIR_SHIFT})) AS a_id",
        f"int(pair % {1 << PAIR_SHIFT}) AS b_id",
    )
    return Alignment(
        aligned_df.selectExpr("doc_id", *MEASURES, groups_expr),
        counts_df.selectExpr(*id_exprs, "documents", "is_best"),
    )


def unpacked_groups(groups_column: str = "groups") -> Column:
    """Decode packed groups into an array of structs holding each group's ``a`` and ``b`` token ids."""

    @F.arrow_udf("array<struct<a: array<int>, b: array<int>>>")
    def unpack_groups(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(packed)
        codes = data.view(CODE_DTYPE)
        codes_by_side = (
            codes[codes & IS_B == flag].astype(np.int32) for flag in (0, IS_B)
        )
        id_lists = [
            pa.ListArray.from_arrays(
                np.append(0, np.flatnonzero(side_codes & IS_LAST) + 1),
                side_codes >> FLAG_BITS,
            )
            for side_codes in codes_by_side
        ]
        group_offsets = lengths_to_offsets(codes & GROUP_END_FLAGS == GROUP_END_FLAGS)[
            offsets // CODE_DTYPE.itemsize
        ]
        return pa.ListArray.from_arrays(
            group_offsets, pa.StructArray.from_arrays(id_lists, ["a", "b"])
        )

    return unpack_groups(column(groups_column))


def hash_groups(tokenizers: TokenizerPair, groups_column: str = "groups") -> Column:
    """Compute the SHA-256 of packed groups serialized as ``a1,a2|b1;a3|b2,b3``; an empty string if there are none."""
    vocab_size = max(map(len, tokenizers.token_bytes))

    @F.arrow_udf("string")
    def digest_groups(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        delimiters = {0: b",", IS_LAST: b"|", IS_B: b",", GROUP_END_FLAGS: b";"}
        code_to_bytes = np.array(
            [
                b"%d%b" % (token_id, delimiters[flags])
                for token_id in range(vocab_size)
                for flags in sorted(delimiters)
            ]
        )

        def digest(packed: pa.Buffer) -> str:
            serialized = (
                code_to_bytes.take(np.frombuffer(packed, CODE_DTYPE))
                .tobytes()
                .translate(None, b"\0")
            )
            return (
                hashlib.sha256(memoryview(serialized)[:-1]).hexdigest()
                if serialized
                else ""
            )

        for batch in batches:
            yield pa.array(
                [digest(packed.as_buffer()) for packed in batch], pa.string()
            )

    return digest_groups(column(groups_column))


@dataclass(frozen=True)
class _ChunkTable:
    """Materialized chunks of all documents, with the byte length of every token in each vocabulary."""

    rows: DataFrame
    token_lengths: Sequence[np.ndarray]

    @classmethod
    def of(
        cls,
        scratch: Scratch,
        texts_df: DataFrame,
        tokenizers: TokenizerPair,
        chunk_bytes: int,
    ) -> "_ChunkTable":
        token_lengths = [
            pc.binary_length(token_bytes).to_numpy()
            for token_bytes in tokenizers.token_bytes
        ]

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
                doc_indices, columns = split_into_chunks(
                    tokenizers.encode(batch["text"]), token_lengths, chunk_bytes
                )
                yield pa.record_batch(
                    {name: batch[name].take(doc_indices) for name in ("row", "doc_id")}
                    | columns
                )

        chunks_df = texts_df.mapInArrow(
            encode,
            f"row long, doc_id {dict(texts_df.dtypes)['doc_id']}, {CHUNK_SCHEMA}",
        )
        return cls(
            scratch.materialize(chunks_df, LARGE_ROW_WRITE_OPTIONS), token_lengths
        )

    def mapped(
        self,
        chunks_df: DataFrame,
        func: Callable[[Iterator], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to ``chunks_df``, passing it size-limited batches, each paired with its ``ChunkBatch``."""
        token_lengths = self.token_lengths

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return func(
                (batch, ChunkBatch(batch, token_lengths))
                for batch in _split_batches(batches, "a_ids", ID_BYTES_PER_BATCH)
            )

        return chunks_df.mapInArrow(map_partition, schema)


def _split_batches(
    batches: Iterator[pa.RecordBatch], column_name: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_budget(
                pc.binary_length(batch[column_name]).to_numpy(), max_bytes
            )
        )


def _count_distinct_pairs(
    chunks: ChunkBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's distinct pairs, and the chunk index, pair index and link count of each (chunk, pair)."""
    pairs, offsets = chunks.links()
    pair_indices, distinct_pairs = pd.factorize(pairs)
    keys = np.sort(
        np.repeat(np.arange(len(offsets) - 1) * len(distinct_pairs), np.diff(offsets))
        + pair_indices
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    return (
        distinct_pairs,
        *np.divmod(keys[run_starts], max(1, len(distinct_pairs))),
        np.diff(run_starts, append=len(keys)),
    )


def _count_links(table: _ChunkTable) -> DataFrame:
    """Compute the document frequency of each linked pair and flag the most frequent pairs per A token id.

    Single-chunk documents are counted within their batch. Only pairs from multi-chunk documents need a shuffle
    to deduplicate.
    """

    def count_documents(batches: Iterator) -> Iterator[pa.RecordBatch]:
        for _, chunks in batches:
            pairs, _, pair_indices, _ = _count_distinct_pairs(chunks)
            yield pa.record_batch(
                {
                    "pair": pairs,
                    "documents": np.bincount(pair_indices, minlength=len(pairs)),
                }
            )

    def list_pairs(batches: Iterator) -> Iterator[pa.RecordBatch]:
        for batch, chunks in batches:
            pairs, chunk_indices, pair_indices, _ = _count_distinct_pairs(chunks)
            yield pa.record_batch(
                {"row": batch["row"].take(chunk_indices), "pair": pairs[pair_indices]}
            )

    single_chunk_df = table.mapped(
        table.rows.where("chunks = 1"), count_documents, "pair long, documents long"
    )
    multi_chunk_df = table.mapped(
        table.rows.where("chunks > 1"), list_pairs, "row long, pair long"
    ).distinct()
    counts_df = aggregate(
        union_by_name(
            [single_chunk_df, multi_chunk_df.selectExpr("pair", "1L AS documents")]
        ),
        ["pair"],
        documents="sum(documents)",
    )
    # Each window partition has at most one row per B token id.
    return with_sql_columns(
        counts_df,
        is_best=f"documents = max(documents) OVER (PARTITION BY shiftright(pair, {PAIR_SHIFT}))",
    )


def _build_fragments(
    table: _ChunkTable, chunks_df: DataFrame, broadcast_pairs: Broadcast
) -> DataFrame:
    """Build each chunk's ``fragment`` and partial ``MEASURES``, scoring only links whose pair was broadcast."""
    fragment_type = arrow_type(FRAGMENT_SCHEMA)

    def align(batches: Iterator) -> Iterator[pa.RecordBatch]:
        top_pairs, doc_counts, is_best = broadcast_pairs.value
        # A lookup miss returns index -1, which selects the appended zero.
        pair_lookup = pd.Index(top_pairs)
        scores = (np.append(is_best, False), np.append(doc_counts, 0))
        for batch, chunks in batches:
            pairs, offsets = chunks.links()
            pair_indices = pair_lookup.get_indexer(pairs)
            score_sums = (
                np.diff(lengths_to_offsets(score[pair_indices])[offsets])
                for score in scores
            )
            fragments, group_counts = zip(*chunks.fragments())
            measures = (
                *chunks.token_counts(),
                np.array(group_counts),
                np.diff(offsets),
                *score_sums,
            )
            keys = {name: batch[name] for name in ("row", "doc_id", "chunk")}
            yield pa.record_batch(
                keys
                | dict(zip(MEASURES, measures))
                | {"fragment": pa.array(fragments, fragment_type)}
            )

    measures_ddl = ", ".join(f"{name} long" for name in MEASURES)
    schema = f"row long, doc_id {dict(chunks_df.dtypes)['doc_id']}, chunk int, {measures_ddl}, fragment {FRAGMENT_SCHEMA}"
    return table.mapped(chunks_df, align, schema)


def _merge_fragments(
    fragments_df: DataFrame, max_chunks: int, fan_in: int
) -> DataFrame:
    """Tree-reduce to one fragment per document. Each level is a shuffle that merges ``fan_in`` adjacent fragments."""
    fragment_type = arrow_type(FRAGMENT_SCHEMA)

    @F.arrow_udf(FRAGMENT_SCHEMA)
    def compose_fragments(runs: pa.Array) -> pa.Array:
        return pa.array(
            [
                reduce(Fragment.then, (Fragment(**fields) for fields in run.as_py()))
                for run in runs
            ],
            fragment_type,
        )

    while max_chunks > 1:
        grouped_df = aggregate(
            with_sql_columns(
                fragments_df,
                chunk=f"int(chunk DIV {int(fan_in)})",
                fragment="struct(chunk, fragment)",
            ),
            ["row", "doc_id", "chunk"],
            **{name: f"sum({name})" for name in MEASURES},
            fragment="sort_array(collect_list(fragment)).fragment",
        )
        fragments_df = grouped_df.withColumn("fragment", compose_fragments("fragment"))
        max_chunks = -(-max_chunks // fan_in)
    return fragments_df


def _score_rare_links(
    table: _ChunkTable, counts_df: DataFrame, broadcast_pairs: Broadcast
) -> DataFrame:
    """Score each document's links whose pair was not broadcast. These are the rarest, so the join has no hot key."""

    def list_rare_pairs(batches: Iterator) -> Iterator[pa.RecordBatch]:
        pair_lookup = pd.Index(broadcast_pairs.value[0])
        for batch, chunks in batches:
            pairs, chunk_indices, pair_indices, link_counts = _count_distinct_pairs(
                chunks
            )
            pairs_batch = pa.record_batch(
                {
                    "row": batch["row"].take(chunk_indices),
                    "pair": pairs[pair_indices],
                    "links": link_counts,
                }
            )
            yield pairs_batch.filter(
                pa.array((pair_lookup.get_indexer(pairs) < 0)[pair_indices])
            )

    rare_links_df = table.mapped(
        table.rows, list_rare_pairs, "row long, pair long, links long"
    ).join(counts_df, "pair")
    return aggregate(
        rare_links_df,
        ["row"],
        rare_best="sum(IF(is_best, links, 0))",
        rare_sum="sum(links * documents)",
    )
