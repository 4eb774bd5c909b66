"""Tests for fully grown forests: splits match brute force, and trees do not depend on the execution strategy."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import create_df, collect_rows
from wardlens.models import forest, trees
from wardlens.models.splits import (
    FeatureLayout,
    find_best_splits,
    compact_histograms,
    merged,
    build_histogram,
)
from wardlens.models.trees import NONE, ForestSettings

LAYOUT = FeatureLayout(2, (3, 9))


def generate_training_data(num_rows):
    rng = np.random.default_rng(num_rows)
    numeric_features = [
        rng.normal(size=num_rows).round(2),
        rng.integers(2, size=num_rows),
    ]
    cells = (
        np.column_stack(
            [
                *numeric_features,
                rng.integers(3, size=num_rows),
                rng.integers(9, size=num_rows),
            ]
        )
        + 0.0
    )
    return cells, (
        cells[:, 0] + (cells[:, 3] == 4) + rng.normal(size=num_rows) > 0.5
    ).astype(int)


def compute_tallies(nodes, cells, labels):
    encoded = enumerate(np.unique(column, return_inverse=True) for column in cells.T)
    return [
        build_histogram(column, nodes, codes, values, np.ones(len(cells)), labels)
        for column, (values, codes) in encoded
    ]


def impurity_decrease(labels, right_mask):
    groups = (labels, labels[right_mask], labels[~right_mask])
    parent, *children = (
        len(group) * (1 - group.mean() ** 2 - (1 - group.mean()) ** 2)
        for group in groups
    )
    return parent - sum(children)


def trees_to_tuples(nodes):
    """Convert each tree to nested tuples, omitting tree and node IDs."""
    nodes_by_id = {
        (node["tree"], node["node_id"]): node for node in nodes.toArrow().to_pylist()
    }

    def subtree_to_tuple(tree, node_id):
        node = nodes_by_id.pop((tree, node_id))
        children = [
            subtree_to_tuple(tree, node[side])
            for side in ("left_id", "right_id")
            if node[side] != NONE
        ]
        return (
            node["draws"],
            node["positives"],
            node["feature"],
            node["threshold"],
            *children,
        )

    tree_tuples = [
        subtree_to_tuple(tree, 0) for tree in sorted({tree for tree, _ in nodes_by_id})
    ]
    assert not nodes_by_id
    return tree_tuples


def test_leaves_are_pure_or_unsplittable_and_thresholds_are_optimal():
    cells, labels = generate_training_data(400)
    cells[:40] = cells[0]
    root = trees.create_leaves(1, tree=1, seed=7)
    nodes = trees.grow_subtrees(
        root, np.zeros(400, int), cells, np.ones(400), labels, LAYOUT, ForestSettings()
    )
    children = trees.find_child_indices(nodes)
    queue = [(0, np.arange(400))]
    for node_index, rows in queue:
        node, node_labels = nodes[node_index], labels[rows]
        assert (node["draws"], node["positives"]) == (len(rows), node_labels.sum())
        assert (node["feature"] == NONE) == (
            len(set(node_labels)) == 1 or (cells[rows] == cells[rows[0]]).all()
        )
        if node["feature"] != NONE:
            values = LAYOUT.values(cells, rows, np.full(len(rows), node["feature"]))
            best = max(
                impurity_decrease(node_labels, values > value)
                for value in np.unique(values)[:-1]
            )
            right_mask = values > node["threshold"]
            assert [
                impurity_decrease(node_labels, right_mask),
                node["decrease"],
            ] == pytest.approx([best, best], abs=1e-9)
            queue += zip(children[node_index], [rows[~right_mask], rows[right_mask]])
    assert len(queue) == len(nodes)


def test_depth_is_unlimited_by_default():
    cells = np.arange(200.0)[:, None]
    labels = np.arange(200) % 2
    root = trees.create_leaves(1, tree=1)
    nodes = trees.grow_subtrees(
        root,
        np.zeros(200, int),
        cells,
        np.ones(200),
        labels,
        FeatureLayout(1, ()),
        ForestSettings(),
    )
    assert nodes["depth"].max() == 199


def test_each_node_samples_sqrt_of_feature_count():
    layout, num_nodes = FeatureLayout(16, ()), 4_000
    node_cells = np.zeros((4, 16))
    node_cells[:, 0], node_cells[:, 1] = [0, 0, 1, 1], [0, 1, 0, 1]
    histograms = compute_tallies(
        np.arange(num_nodes).repeat(4),
        np.tile(node_cells, (num_nodes, 1)),
        np.tile([0, 0, 1, 1], num_nodes),
    )
    splits = find_best_splits(histograms, np.arange(num_nodes), layout, 16)
    prob_neither_sampled = 12 / 16 * 11 / 15
    assert len(splits) == num_nodes
    assert np.mean(splits["feature"] == 0) == pytest.approx(
        4 / 16 + prob_neither_sampled / 2, abs=0.025
    )


def test_compacted_partition_histograms_give_same_splits_as_full_data():
    (cells, labels), nodes, seeds = (
        generate_training_data(6_000),
        np.arange(6_000) % 40,
        np.arange(40),
    )
    partials = [
        compute_tallies(nodes[rows], cells[rows], labels[rows])
        for rows in np.split(np.arange(6_000), [200, 3_000])
    ]
    compacted = [compact_histograms(partial, LAYOUT, 8) for partial in partials]
    assert all(np.sum(points["column"] == 0) <= 40 * 2 * 8 for points in compacted)
    splits = find_best_splits(
        merged(np.concatenate(compacted), LAYOUT.columns), seeds, LAYOUT, 8
    )
    assert (
        splits.tolist()
        == find_best_splits(
            compute_tallies(nodes, cells, labels), seeds, LAYOUT, 8
        ).tolist()
    )


def test_distributed_and_single_task_runs_give_same_trees_and_scores(
    spark, monkeypatch
):
    cells, labels = generate_training_data(1_000)
    df = create_df(
        spark,
        "key long, cells array<double>, label int",
        zip(range(1_000), cells.tolist(), labels.tolist()),
    )
    settings = ForestSettings(trees=4, max_bins=16)
    baseline = forest.train_forest(df, LAYOUT, settings)
    baseline_trees = trees_to_tuples(baseline.nodes)
    scores = dict(collect_rows(baseline.score(df).select("key", "probability")))
    assert [tree[0] for tree in baseline_trees] == [1_000] * 4 and len(
        set(baseline_trees)
    ) == 4

    def predict_probability(node, row):
        estimate = node[1] / node[0]
        while node[2] != NONE:
            num_samples, positives, feature, threshold, *children = node
            node = children[int(LAYOUT.values(cells, row, feature) > threshold)]
            estimate += (
                (node[1] / node[0] - positives / num_samples)
                * num_samples
                / (num_samples + settings.shrinkage)
            )
        return estimate

    assert scores == pytest.approx(
        {
            row: np.mean([predict_probability(tree, row) for tree in baseline_trees])
            for row in range(1_000)
        }
    )

    for name, value in {
        "MAX_BROADCAST_NODES": 200,
        "MERGE_FAN_IN": 2,
        "ROWS_PER_BLOCK": 334,
    }.items():
        monkeypatch.setattr(forest, name, value)
    distributed = forest.train_forest(
        df.repartition(5), LAYOUT, replace(settings, subtree_draws=450)
    )
    assert trees_to_tuples(distributed.nodes) == baseline_trees
    assert (
        dict(collect_rows(distributed.score(df).select("key", "probability"))) == scores
    )
