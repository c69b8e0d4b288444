"""Enforce multiple unique keys with the same result as inserting rows one at a time.

Only accepted rows block later ones, so a row's outcome can depend on an arbitrarily long chain of conflicts.
Most rows have no duplicate keys and are resolved by one count per key. The rest are resolved iteratively, with
each iteration accepting two kinds of rows: those that come first for all their keys, which shrinks even a huge
duplicate group at once, and those accepted by a single-task sequential scan of the earliest rows, which resolves
long chains in large batches.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aggregate, union_by_name, with_sql_columns
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import Scratch

MAX_ROWS_PER_SCAN = 1_000_000


def find_unique_key_conflicts(
    scratch: Scratch,
    df: DataFrame,
    sequence_column: str,
    keys: Sequence[str],
    max_rows_per_scan: int = MAX_ROWS_PER_SCAN,
) -> DataFrame:
    """Return each rejected row's sequence number, with that of the earliest conflicting accepted row as ``blocked_by``.

    ``sequence_column`` must contain distinct integers, and keys must be non-null. No task holds more than
    ``max_rows_per_scan`` rows.
    """
    key_rows = df.selectExpr(f"{sequence_column} AS turn", *keys)
    duplicates_by_key = {
        key: scratch.materialize(
            aggregate(key_rows, [key], turn="min(turn)", times="count(*)").filter(
                "times > 1"
            )
        )
        for key in keys
    }
    conflicting = scratch.materialize(
        _with_key_owner(key_rows, duplicates_by_key)
        .filter("holder IS NOT NULL")
        .drop("holder")
    )
    unresolved, accepted_batches = conflicting, []
    while unresolved.count() > max_rows_per_scan:
        deduplicated = _deduplicate_sequentially(
            _take_earliest_batch(unresolved, max_rows_per_scan), keys
        )
        accepted_batches.append(
            scratch.materialize(
                deduplicated.unionByName(
                    _first_for_all_keys(unresolved, keys)
                ).distinct()
            )
        )
        remaining = _with_key_owner(
            unresolved, dict.fromkeys(keys, accepted_batches[-1])
        ).filter("holder IS NULL")
        unresolved = scratch.materialize(remaining.drop("holder"))
    accepted = union_by_name(
        [
            *accepted_batches,
            scratch.materialize(_deduplicate_sequentially(unresolved, keys)),
        ]
    )
    rejected = _with_key_owner(conflicting, dict.fromkeys(keys, accepted)).filter(
        "holder != turn"
    )
    return scratch.materialize(
        rejected.selectExpr(f"turn AS {sequence_column}", "holder AS blocked_by")
    )


def _with_key_owner(df: DataFrame, owners_by_key: dict[str, DataFrame]) -> DataFrame:
    """Add ``holder``, the lowest matching ``turn`` across the lookup tables. Each table must be unique on its key."""
    df = with_sql_columns(df, holder="bigint(NULL)")
    for key, owners in owners_by_key.items():
        joined = lookup(df, owners.selectExpr(key, "turn AS held_by"), [key], "left")
        df = with_sql_columns(joined, holder="least(holder, held_by)").drop("held_by")
    return df


def _first_for_all_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    first_per_key = (aggregate(df, [key], turn="min(turn)") for key in keys)
    return reduce(lambda left, right: left.join(right, "turn"), first_per_key)


def _take_earliest_batch(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the rows of the earliest ``turn`` buckets that together fit in ``max_rows``. One bucket always fits."""
    bucket_expr = f"turn DIV {max_rows} - int(turn % {max_rows} < 0)"
    buckets = aggregate(
        with_sql_columns(df, stretch=bucket_expr),
        ["stretch"],
        size="count(*)",
        last_turn="max(turn)",
    )
    selected_buckets = with_sql_columns(
        buckets, reached="sum(size) OVER (ORDER BY stretch)"
    ).filter(f"reached <= {max_rows}")
    return df.filter(
        df.turn <= selected_buckets.selectExpr("max(last_turn)").first()[0]
    )


def _deduplicate_sequentially(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_by_key = [set() for _ in keys]

        def try_insert(*values: object) -> bool:
            if is_unique := not any(
                value in seen for value, seen in zip(values, seen_by_key)
            ):
                for value, seen in zip(values, seen_by_key):
                    seen.add(value)
            return is_unique

        for batch in batches:
            yield batch.filter(
                pa.array(
                    map(try_insert, *(batch[key].to_pylist() for key in keys)),
                    pa.bool_(),
                )
            )

    return (
        df.repartition(1)
        .sortWithinPartitions("turn")
        .mapInArrow(deduplicate_partition, df.schema)
    )
