"""Pack small fixed-width records into one binary value per destination to reduce shuffle overhead.

Spark's per-row overhead far exceeds the dozen or so bytes of a suffix or anchor record. Each task therefore sorts
its records by destination and emits one row per destination for Spark to partition and shuffle.
"""

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    run_start_mask,
)


def pack_messages(
    destinations: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct destinations, which must be non-negative, and their packed records in input order."""
    sort_keys = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(sort_keys[order]))
    record_size = records.itemsize * int(np.prod(records.shape[1:]))
    data = np.take(records, order, axis=0).reshape(-1).view(np.uint8)
    return destinations[order[group_starts]].astype(np.int64), build_binary_array(
        data, np.append(group_starts, len(order)) * record_size
    )


def unpack_messages(
    messages: pa.ChunkedArray, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated records from all messages and the record count of each message."""
    data, offsets = flatten_binary_array(
        messages.cast(pa.large_binary()).combine_chunks()
    )
    return np.frombuffer(data, record_dtype), np.diff(offsets) // record_dtype.itemsize
