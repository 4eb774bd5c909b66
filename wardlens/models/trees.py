"""Vectorized training and traversal of decision trees stored as arrays of nodes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardlens.functions.hashing import hash64
from wardlens.functions.runs import is_run_start, position_in_run
from wardlens.models.splits import FeatureLayout, find_best_splits, build_histogram
from wardlens.operators.sampling import SEED

# Sentinel for the feature and child IDs of a leaf.
NONE = -1
NODE_SCHEMA = """
    tree int, node_id long, depth int, draws long, positives long, shrunk_by double,
    feature int, threshold double, decrease double, left_id long, right_id long
"""
_NUMPY_TYPES = {"int": "i4", "long": "i8", "double": "f8"}
_STORED_FIELDS = [
    (name, _NUMPY_TYPES[sql_type])
    for name, sql_type in map(str.split, NODE_SCHEMA.split(","))
]
# A node's random choices are determined by its seed, which depends only on its path from the root.
NODE_DTYPE = np.dtype([*_STORED_FIELDS, ("seed", "u8")])


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Trees are fully grown unless ``max_depth`` is set.

    ``max_bins`` caps the thresholds evaluated per node and numeric feature. A node with at most ``subtree_draws``
    bootstrap samples is grown to completion in a single task, which affects performance but not the trees.

    Pure leaves with few samples give noisy probabilities, so splitting a node with ``n`` samples scales the change
    in the estimate by ``n / (n + shrinkage)`` (hierarchical shrinkage; Agarwal et al., 2022). This does not affect
    the splits. Set ``shrinkage`` to 0 to disable it.
    """

    trees: int = 100
    max_depth: int | None = None
    seed: int = SEED
    max_bins: int = 1_024
    subtree_draws: int = 500_000
    shrinkage: float = 50

    def __post_init__(self):
        if min(self.trees, self.max_bins - 1, self.subtree_draws) < 1:
            raise ValueError(
                "A forest needs a tree, two bins and room for a draw in a subtree."
            )

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return whether each node contains both classes and has not reached ``max_depth``."""
        is_impure = (nodes["positives"] > 0) & (nodes["positives"] < nodes["draws"])
        return (
            is_impure
            if self.max_depth is None
            else is_impure & (nodes["depth"] < self.max_depth)
        )


def create_leaves(count: int, **fields: np.ndarray | int) -> np.ndarray:
    """Create ``count`` unsplit nodes with the given field values."""
    nodes = np.zeros(count, NODE_DTYPE)
    for name, values in (
        dict.fromkeys(["feature", "left_id", "right_id"], NONE) | fields
    ).items():
        nodes[name] = values
    return nodes


def to_table(nodes: np.ndarray) -> pa.Table:
    """Convert a node array to an Arrow table with ``NODE_SCHEMA``."""
    return pa.table({name: nodes[name].copy() for name, _ in _STORED_FIELDS})


def from_table(table: pa.Table) -> np.ndarray:
    """Convert an Arrow table with ``NODE_SCHEMA`` to a node array."""
    return create_leaves(
        table.num_rows, **{name: table[name].to_numpy() for name, _ in _STORED_FIELDS}
    )


def estimate_probabilities(nodes: np.ndarray) -> np.ndarray:
    """Return each node's positive rate, shrunk towards the rates of its ancestors."""
    return np.clip(nodes["positives"] / nodes["draws"] - nodes["shrunk_by"], 0, 1)


def apply_splits(
    level: np.ndarray,
    splits: np.ndarray,
    group_ids: np.ndarray,
    last_ids: np.ndarray,
    id_step: int,
    shrinkage: float,
) -> np.ndarray:
    """Apply the splits to ``level`` in place and return the child nodes in left, right order.

    ``group_ids`` identifies each node's tree or subtree and must be sorted. New node IDs increment by ``id_step``
    from the group's entry in ``last_ids``, which is also updated in place.
    """
    split_indices = splits["node"]
    parent_indices = splits["node"].repeat(2)
    parents = level[parent_indices]
    group_ids = group_ids[parent_indices]
    children = create_leaves(
        len(parent_indices),
        tree=parents["tree"],
        node_id=last_ids[group_ids]
        + id_step * (position_in_run(is_run_start(group_ids)) + 1),
        depth=parents["depth"] + 1,
        seed=hash64(parents["seed"], np.arange(len(parent_indices)) % 2),
    )
    for name in ("draws", "positives"):
        right_counts = splits[f"right_{name}"]
        children[name] = np.column_stack(
            [level[name][split_indices] - right_counts, right_counts]
        ).ravel()
    rate_delta = (
        children["positives"] / children["draws"]
        - parents["positives"] / parents["draws"]
    )
    children["shrunk_by"] = parents["shrunk_by"] + rate_delta * shrinkage / (
        parents["draws"] + shrinkage
    )
    np.maximum.at(last_ids, group_ids, children["node_id"])
    for name in ("feature", "threshold", "decrease"):
        level[name][split_indices] = splits[name]
    level["left_id"][split_indices], level["right_id"][split_indices] = (
        children["node_id"].reshape(-1, 2).T
    )
    return children


def grow_subtrees(
    subtree_roots: np.ndarray,
    nodes: np.ndarray,
    cells: np.ndarray,
    draws: np.ndarray,
    positives: np.ndarray,
    layout: FeatureLayout,
    settings: ForestSettings,
) -> np.ndarray:
    """Grow subtrees level by level and return their roots and all descendants.

    ``nodes`` maps each row to an index in ``subtree_roots``.
    """
    encoded_columns = [np.unique(column, return_inverse=True) for column in cells.T]
    level, group_ids, last_ids = (
        subtree_roots.copy(),
        np.arange(len(subtree_roots)),
        subtree_roots["node_id"].copy(),
    )
    rows, tree_levels = np.arange(len(cells)), []
    draws, positives = draws.astype(np.float64), positives.astype(np.float64)
    while True:
        tree_levels.append(level)
        level["draws"], level["positives"] = (
            np.bincount(nodes, counts, len(level)) for counts in (draws, positives)
        )
        is_active = settings.may_split(level)[nodes]
        if not is_active.any():
            return np.concatenate(tree_levels)
        rows, nodes, draws, positives = (
            values[is_active] for values in (rows, nodes, draws, positives)
        )
        histograms = [
            build_histogram(k, nodes, codes[rows], values, draws, positives)
            for k, (values, codes) in enumerate(encoded_columns)
        ]
        splits = find_best_splits(histograms, level["seed"], layout, settings.max_bins)

        node_to_split = np.full(len(level), NONE)
        node_to_split[splits["node"]] = np.arange(len(splits))
        is_active = node_to_split[nodes] != NONE
        rows, row_to_split, draws, positives = (
            values[is_active]
            for values in (rows, node_to_split[nodes], draws, positives)
        )
        nodes = 2 * row_to_split + (
            layout.values(cells, rows, splits["feature"][row_to_split])
            > splits["threshold"][row_to_split]
        )
        level = apply_splits(level, splits, group_ids, last_ids, 1, settings.shrinkage)
        group_ids = group_ids[splits["node"]].repeat(2)


def find_child_indices(nodes: np.ndarray) -> np.ndarray:
    """Return each node's left and right child indices, with ``NONE`` for leaves and children not in ``nodes``."""
    ids, ranks = np.unique(
        np.stack([nodes["node_id"], nodes["left_id"], nodes["right_id"]]),
        return_inverse=True,
    )
    keys = nodes["tree"].astype(np.int64) * len(ids) + ranks
    order = np.argsort(keys[0])
    child_keys = keys[1:].T
    child_indices = order[
        np.searchsorted(keys[0, order], child_keys).clip(max=len(nodes) - 1)
    ]
    return np.where(keys[0, child_indices] == child_keys, child_indices, NONE)


def descend(
    nodes: np.ndarray,
    children: np.ndarray,
    start: int,
    cells: np.ndarray,
    rows: np.ndarray,
    layout: FeatureLayout,
) -> np.ndarray:
    """Traverse the tree from ``start`` and return the index of the last node in ``nodes`` that each row reaches."""
    features = nodes["feature"]
    thresholds = nodes["threshold"]
    node_indices = np.full(len(rows), start)
    active = np.arange(len(rows))
    while len(active := active[children[node_indices[active], 0] != NONE]):
        current = node_indices[active]
        goes_right = (
            layout.values(cells, rows[active], features[current]) > thresholds[current]
        )
        node_indices[active] = children[current, goes_right.view(np.uint8)]
    return node_indices
