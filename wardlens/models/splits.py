"""Vectorized Gini split selection for many tree nodes within a single task.

Splits are computed from histograms alone: the total and positive sample counts per node, column and value.
Partial histograms merge exactly, so a node gets the same split however its rows are partitioned.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wardlens.functions.hashing import hash64, hash_to_uniform
from wardlens.functions.runs import is_run_start, position_in_run, expand_counts

HISTOGRAM_DTYPE = np.dtype(
    [
        ("node", "i4"),
        ("column", "i4"),
        ("value", "f8"),
        ("draws", "f8"),
        ("positives", "f8"),
    ]
)
_SPLIT_STAT_FIELDS = ("threshold", "right_draws", "right_positives", "decrease")
SPLIT_DTYPE = np.dtype(
    [("node", "i4"), ("feature", "i4"), *((name, "f8") for name in _SPLIT_STAT_FIELDS)]
)

# Salts hashed with a node's seed, one for each kind of random choice.
_FEATURE_ORDER, _FEATURE_COUNT = -1, -2


@dataclass(frozen=True)
class FeatureLayout:
    """The layout of a row's ``cells``: ``numbers`` numeric values, then one level index per categorical column.

    ``levels`` holds the cardinality of each categorical column. The features are the numeric values plus a
    one-hot indicator per level. The indicators are never materialized.
    """

    numbers: int
    levels: tuple[int, ...]

    @property
    def columns(self) -> int:
        """The number of columns in an encoded row."""
        return self.numbers + len(self.levels)

    @cached_property
    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """The column index and level index of each feature."""
        return expand_counts(np.array([1] * self.numbers + list(self.levels)))

    def values(
        self, cells: np.ndarray, rows: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Return the value of feature ``features[i]`` for each row index ``rows[i]``."""
        columns, levels = (lookup[features] for lookup in self.features)
        raw_values = cells[rows, columns]
        return np.where(columns < self.numbers, raw_values, raw_values == levels)


def build_histogram(
    column: int,
    nodes: np.ndarray,
    codes: np.ndarray,
    values: np.ndarray,
    draws: np.ndarray,
    positives: np.ndarray,
) -> np.ndarray:
    """Build a ``HISTOGRAM_DTYPE`` array for the column values ``values[codes]``, sorted by node and value."""
    keys = nodes.astype(np.int64) * len(values) + codes
    unique_keys = None
    if keys.max(initial=0) > 8 * len(keys):
        unique_keys, keys = np.unique(keys, return_inverse=True)
    totals = np.bincount(keys, draws)
    nonempty = np.flatnonzero(totals)
    histogram = np.empty(len(nonempty), HISTOGRAM_DTYPE)
    histogram["node"], codes = np.divmod(
        nonempty if unique_keys is None else unique_keys, len(values)
    )
    histogram["column"], histogram["value"] = column, values[codes]
    histogram["draws"], histogram["positives"] = (
        totals[nonempty],
        np.bincount(keys, positives)[nonempty],
    )
    return histogram


def merged(entries: np.ndarray, n_columns: int) -> list[np.ndarray]:
    """Merge partial histograms of the same nodes into one histogram per column."""

    def merge_column(column: int) -> np.ndarray:
        column_entries = entries[entries["column"] == column]
        values, codes = np.unique(column_entries["value"], return_inverse=True)
        return build_histogram(
            column,
            column_entries["node"],
            codes,
            values,
            column_entries["draws"],
            column_entries["positives"],
        )

    return [merge_column(column) for column in range(n_columns)]


def _mark_bin_starts(histogram: np.ndarray, max_bins: int) -> np.ndarray:
    """Flag bin starts, binning each node's values by the longest bit prefix that gives at most ``max_bins`` bins."""
    is_bin_start = np.ones(len(histogram), bool)
    indices_to_bin = np.flatnonzero(
        np.bincount(histogram["node"])[histogram["node"]] > max_bins
    )
    if len(indices_to_bin):
        bits = histogram["value"][indices_to_bin].view(np.uint64)
        is_node_start = is_run_start(histogram["node"][indices_to_bin])
        powers = np.uint64(1) << np.arange(64, dtype=np.uint64)
        prefix_lengths = np.where(
            is_node_start,
            0,
            64 - np.searchsorted(powers, bits ^ np.roll(bits, 1), "right"),
        )
        nodes = np.cumsum(is_node_start) - 1
        bin_counts = (
            np.bincount(nodes * 64 + prefix_lengths, minlength=64 * (nodes[-1] + 1))
            .reshape(-1, 64)
            .cumsum(axis=1)
        )
        is_bin_start[indices_to_bin] = bin_counts[nodes, prefix_lengths] <= max_bins
    return is_bin_start


def compact_histograms(
    histograms: Sequence[np.ndarray], layout: FeatureLayout, max_bins: int
) -> np.ndarray:
    """Concatenate the histograms, reducing each numeric bin to its two endpoints. This does not affect the splits."""

    def compact_bins(histogram: np.ndarray) -> np.ndarray:
        is_bin_start = _mark_bin_starts(histogram, max_bins)
        is_bin_end = np.roll(is_bin_start, -1)
        endpoints = histogram[is_bin_start | is_bin_end]
        is_lower = is_bin_start[is_bin_start | is_bin_end]
        endpoints["draws"], endpoints["positives"] = 1, 0
        endpoints["draws"][is_lower] = (
            np.add.reduceat(histogram["draws"], np.flatnonzero(is_bin_start))
            - ~is_bin_end[is_bin_start]
        )
        endpoints["positives"][is_lower] = np.add.reduceat(
            histogram["positives"], np.flatnonzero(is_bin_start)
        )
        return endpoints

    return np.concatenate(
        [
            *map(compact_bins, histograms[: layout.numbers]),
            *histograms[layout.numbers :],
        ]
    )


def find_best_splits(
    histograms: Sequence[np.ndarray],
    seeds: np.ndarray,
    layout: FeatureLayout,
    max_bins: int,
) -> np.ndarray:
    """Return a ``SPLIT_DTYPE`` record for each node with a non-constant feature, sorted by node.

    Each node randomly samples sqrt(n_features) features, and keeps sampling if they are all constant. Thresholds
    are midpoints between adjacent values, or between adjacent bins if there are more than ``max_bins`` values.
    """
    draws, positives = (
        np.bincount(histograms[0]["node"], histograms[0][name])
        for name in ("draws", "positives")
    )

    def evaluate_splits(
        entries: np.ndarray,
        features,
        thresholds,
        right_draws: np.ndarray,
        right_positives: np.ndarray,
    ) -> np.ndarray:
        splits = np.empty(len(entries), SPLIT_DTYPE)
        nodes = entries["node"]
        left_impurity = _weighted_gini(
            draws[nodes] - right_draws, positives[nodes] - right_positives
        )
        decrease = (
            _weighted_gini(draws[nodes], positives[nodes])
            - left_impurity
            - _weighted_gini(right_draws, right_positives)
        )
        for name, values in zip(
            SPLIT_DTYPE.names,
            (
                nodes,
                features,
                thresholds,
                right_draws,
                right_positives,
                decrease.clip(0),
            ),
        ):
            splits[name] = values
        return splits

    candidates = []
    for column, histogram in enumerate(histograms):
        if column < layout.numbers:
            cuts = np.flatnonzero(
                _mark_bin_starts(histogram, max_bins) & ~is_run_start(histogram["node"])
            )
            node_ends = np.searchsorted(
                histogram["node"], histogram["node"][cuts], "right"
            )
            prefix_sums = (
                np.cumulative_sum(histogram[name], include_initial=True)
                for name in ("draws", "positives")
            )
            low = histogram["value"][cuts - 1]
            high = histogram["value"][cuts]
            thresholds = np.where(low / 2 + high / 2 < high, low / 2 + high / 2, low)
            candidates.append(
                _select_best_per_node(
                    evaluate_splits(
                        histogram[cuts],
                        column,
                        thresholds,
                        *(s[node_ends] - s[cuts] for s in prefix_sums)
                    )
                )
            )
        else:
            levels = histogram[histogram["draws"] < draws[histogram["node"]]]
            features = np.searchsorted(layout.features[0], column) + levels["value"]
            candidates.append(
                evaluate_splits(
                    levels, features, 0.5, levels["draws"], levels["positives"]
                )
            )
    return _select_best_per_node(
        _sample_features(np.concatenate(candidates), seeds, len(layout.features[0]))
    )


def _weighted_gini(draws: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Return the Gini impurity multiplied by the sample count."""
    return 2 * positives * (draws - positives) / draws


def _select_best_per_node(splits: np.ndarray) -> np.ndarray:
    """Return the split with the largest impurity decrease for each node, keeping the first on ties."""
    is_node_start = is_run_start(splits["node"])
    max_decrease = np.maximum.reduceat(
        splits["decrease"], np.flatnonzero(is_node_start)
    )
    best = splits[splits["decrease"] == max_decrease[np.cumsum(is_node_start) - 1]]
    return best[is_run_start(best["node"])]


def _sample_features(
    candidates: np.ndarray, seeds: np.ndarray, n_features: int
) -> np.ndarray:
    """Return the candidate splits for each node's randomly sampled features, in sampling order.

    Constant features have no candidates; only their count affects the sample.
    """
    nodes = candidates["node"].astype(np.int64)
    n_candidates = np.bincount(nodes, minlength=len(seeds))
    n_sampled = 0
    for i in range(math.isqrt(n_features)):
        n_sampled = n_sampled + (
            hash_to_uniform(seeds, _FEATURE_COUNT, i) * (n_features - i)
            < n_candidates - n_sampled
        )
    random_keys = hash64(
        hash64(seeds, _FEATURE_ORDER)[nodes], candidates["feature"]
    ) >> np.uint64(32)
    order = np.argsort((nodes << 32) | random_keys.view(np.int64), kind="stable")
    return candidates[
        order[
            position_in_run(is_run_start(nodes[order]))
            < np.maximum(n_sampled, 1)[nodes[order]]
        ]
    ]
