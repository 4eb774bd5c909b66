"""Helpers for groups stored as contiguous runs in a single array, for use inside Spark tasks."""

import numpy as np
import pyarrow as pa


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given ``counts[i]`` items in group ``i``, return each item's group id and 0-based index in its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each one that differs from its predecessor in any key."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def position_in_run(is_start: np.ndarray) -> np.ndarray:
    """Return each element's offset from the start of its run, as marked by ``is_start``."""
    indices = np.arange(len(is_start))
    return indices - np.maximum.accumulate(indices * is_start)


def group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the stable sort indices, and the group boundaries in sorted order."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(is_run_start(keys[order]))
    return keys[order[starts]], order, np.append(starts, len(keys))


def to_blobs(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize the records between consecutive bounds into binary blobs, which are opaque to Spark."""
    data = np.ascontiguousarray(records).reshape(-1).view(np.uint8)
    offsets = np.asarray(bounds, np.int64) * (len(data) // max(len(records), 1))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_blobs(blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize the blobs into one concatenated, read-only array of records."""
    return np.frombuffer(b"".join(blob.as_buffer() for blob in blobs), dtype)
