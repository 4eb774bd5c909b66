"""Multikey quicksort (Bentley and Sedgewick, 1997) over the rows of a byte matrix, run within a single task."""

import numpy as np

from wardlens.functions.runs import is_run_start, position_in_run

_TOKEN_BYTES = 8


def multikey_argsort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows lexicographically. The sort is not stable.

    Each partition is split three ways by comparing each row's current token with a random pivot. Only rows
    equal to the pivot advance to the next token, so a common prefix is never compared twice. Each step is
    vectorised across all active partitions.
    """
    n_rows, width = rows.shape
    tokens = np.pad(rows, ((0, 0), (0, -width % _TOKEN_BYTES))).view(">u8")
    order = np.empty(n_rows, np.int64)
    row_ids = np.random.default_rng(0).permutation(n_rows)
    partition_ids = np.zeros(n_rows, np.int64)
    starts, depths = np.zeros((2, 1), np.int64)
    while len(row_ids):
        current_tokens = tokens[row_ids, depths[partition_ids]].astype(np.uint64)
        pivots = np.empty(len(starts), np.uint64)
        pivots[partition_ids] = current_tokens
        pivots = pivots[partition_ids]
        partition_ids = (
            3 * partition_ids + (current_tokens >= pivots) + (current_tokens > pivots)
        )

        sizes = np.bincount(partition_ids, minlength=3 * len(starts))
        n_less, n_equal = sizes[::3], sizes[1::3]
        starts = np.column_stack(
            [starts, starts + n_less, starts + n_less + n_equal]
        ).ravel()
        depths = np.column_stack([depths, depths + 1, depths]).ravel()
        is_active_partition = (sizes > 1) & (depths < tokens.shape[1])

        is_active_row = is_active_partition[partition_ids]
        finished = np.flatnonzero(~is_active_row)
        finished = finished[np.argsort(partition_ids[finished])]
        order[
            starts[partition_ids[finished]]
            + position_in_run(is_run_start(partition_ids[finished]))
        ] = row_ids[finished]
        row_ids = row_ids[is_active_row]
        partition_ids = (np.cumsum(is_active_partition) - 1)[
            partition_ids[is_active_row]
        ]
        starts = starts[is_active_partition]
        depths = depths[is_active_partition]
    return order


def common_prefix_length(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    """Return the row-wise common prefix length in bytes. ``other_rows`` may be a single row, which is broadcast."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows, other_rows, out=mismatches[:, :-1])
    return mismatches.argmax(axis=1)
