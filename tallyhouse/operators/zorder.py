"""Z-order sort key for clustering rows on multiple columns.

A lexicographic sort gives row groups a narrow value range only in the leading columns. Z-ordering recursively
bisects each column's sorted values and interleaves the resulting bits. Each row group then covers a narrow range
in every column, so Parquet min/max statistics let a filter on any of them skip most row groups.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import literal

SAMPLE_ROWS = 20_000


def z_order(
    df: DataFrame, bits_per_column: Mapping[str, int], unique_column: str
) -> str:
    """Build the SQL for a Z-order key over string columns, using at most the given number of bits for each.

    Splits are roughly balanced on a sample of about ``SAMPLE_ROWS`` rows, so a frequent value gets its own bucket.
    The sample affects only the data layout. Nulls sort with the lowest values.
    """
    stride = df.count() // SAMPLE_ROWS + 1
    sample = (
        df.filter(f"pmod(xxhash64({unique_column}), {stride}) = 0")
        .select(*bits_per_column)
        .toArrow()
    )
    interleaved_columns = [
        name
        for level in range(max(bits_per_column.values()))
        for name, num_bits in bits_per_column.items()
        if level < num_bits
    ]
    bucket_exprs = []
    for name in bits_per_column:
        bit_masks = [
            1 << (len(interleaved_columns) - 1 - position)
            for position, column in enumerate(interleaved_columns)
            if column == name
        ]
        bucket_exprs.append(
            _build_bucket_expr(
                name,
                sorted(Counter(sample[name].drop_null().to_pylist()).items()),
                bit_masks,
            )
        )
    return " + ".join(bucket_exprs)


def _build_bucket_expr(
    column: str, value_counts: Sequence[tuple[str, int]], bit_masks: Sequence[int]
) -> str:
    """Build a SQL binary search over sorted value counts that sets a bit whenever a value is in the upper half."""
    if not bit_masks or len(value_counts) < 2:
        return "0L"
    cumulative_counts = list(accumulate(count for _, count in value_counts))
    split_index = min(
        range(1, len(value_counts)),
        key=lambda i: abs(2 * cumulative_counts[i - 1] - cumulative_counts[-1]),
    )
    lower_expr, upper_expr = (
        _build_bucket_expr(column, half, bit_masks[1:])
        for half in (value_counts[:split_index], value_counts[split_index:])
    )
    return f"IF({column} >= {literal(value_counts[split_index][0])}, {bit_masks[0]}L + {upper_expr}, {lower_expr})"
