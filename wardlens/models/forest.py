"""A binary random forest classifier with fully grown trees (Breiman, 2001). MLlib limits tree depth to 30.

The large nodes near each root form the top tree and are split across the cluster, one level per job: each block
of rows builds histograms of its bootstrap samples, and the histograms are merged (Panda et al., 2009). A node
that is small enough becomes a subtree root (``bud`` in the schemas). Its samples are shuffled to a single task,
which grows the whole subtree. Both paths produce the same splits.

The forest is stored as a DataFrame of nodes, since its size scales with the data. Training only brings the top
trees to the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.hashing import hash64
from wardlens.functions.matrices import (
    from_matrix,
    pack_columns,
    to_matrix,
    unpack_columns,
)
from wardlens.functions.runs import from_blobs, group_by_key, to_blobs
from wardlens.models import trees
from wardlens.models.splits import (
    SPLIT_DTYPE,
    HISTOGRAM_DTYPE,
    FeatureLayout,
    find_best_splits,
    compact_histograms,
    merged,
    build_histogram,
)
from wardlens.models.trees import NODE_SCHEMA, NONE, ForestSettings
from wardlens.operators.bounded import TooManyRowsError, collect_at_most
from wardlens.operators.joins import lookup_join
from wardlens.operators.summaries import union_all
from wardlens.session import choose_iteration_partitions
from wardlens.sources.storage import stage

MAX_BROADCAST_NODES = 1_000_000
MAX_BLOCKS = 1_000_000
ROWS_PER_BLOCK = 250_000
VISITS_PER_TASK = 2_000_000
MERGE_FAN_IN = 512

# Tree batches are sized to allow this many top-tree nodes per full subtree.
_NODES_PER_SUBTREE = 32
# Top-tree node IDs are multiples of this step. IDs within a subtree increment from the ID of its root.
_TOP_TREE_ID_STEP = 1 << 32
# Votes are fixed-point integers with this scale, so their sum is independent of summation order.
_VOTE_SCALE = 1 << 40
_PAYLOAD_SCHEMA = "receiver int, sender long, parcel binary"
_NODE_ASSIGNMENT_SCHEMA = (
    "tree int, bud long, block int, size long, places binary, cells binary"
)


class NoTrainingRowsError(ValueError):
    """Raised when the training set is empty."""


def train_forest(
    train_df: DataFrame,
    layout: FeatureLayout,
    settings: ForestSettings = ForestSettings(),
) -> "Forest":
    """Train a forest on rows with a ``key``, finite feature values in ``cells`` and a ``label`` of 0 or 1.

    Each tree uses a bootstrap sample the size of the training set. The result is deterministic, regardless of
    row order or cluster configuration.
    """
    n_rows = train_df.count()
    if not n_rows:
        raise NoTrainingRowsError("There are no rows with a known outcome to train on.")
    n_blocks = _get_block_count(n_rows)
    bucketed = train_df.withColumn(
        "block", F.pmod(F.xxhash64("key"), F.lit(n_blocks)).cast("int")
    )
    grouped = bucketed.repartitionById(n_blocks, "block").groupBy("block")
    blocks = stage(
        grouped.applyInArrow(_pack_block, "block int, size long, rows binary"),
        "forest-blocks",
    )
    block_sizes = np.zeros(n_blocks, np.int64)
    for block, size in collect_at_most(
        blocks.select("block", "size").coalesce(1), MAX_BLOCKS, "blocks of rows"
    ):
        block_sizes[block] = size

    trainer = _ForestTrainer(layout, settings, block_sizes)
    tree_batches = (
        trainer.grove(blocks, tree_ids)
        for tree_ids in _plan_tree_batches(settings, n_rows)
    )
    return Forest(stage(union_all(tree_batches), "forest"), layout, settings)


def _get_block_count(rows: int) -> int:
    return max(choose_iteration_partitions(rows), math.ceil(rows / ROWS_PER_BLOCK))


def _plan_tree_batches(settings: ForestSettings, rows: int) -> list[np.ndarray]:
    """Split the tree IDs into batches whose top trees are small enough to broadcast together."""
    batch_size = max(
        1,
        MAX_BROADCAST_NODES
        // (_NODES_PER_SUBTREE * math.ceil(rows / settings.subtree_draws)),
    )
    return np.split(
        np.arange(settings.trees) + 1, range(batch_size, settings.trees, batch_size)
    )


def _pack_block(block: pa.Table) -> pa.Table:
    rows = np.column_stack([block["label"].to_numpy(), to_matrix(block["cells"])]) + 0.0
    rows = rows[np.lexsort((*rows.T, block["key"].to_numpy()))]
    return pa.table(
        {"block": block["block"][:1], "size": [len(rows)], "rows": [rows.tobytes()]}
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    return (row for batch in batches for row in zip(*batch.columns))


def _build_payload_batch(
    receivers: np.ndarray,
    sender: int,
    records: np.ndarray,
    serialize: Callable = to_blobs,
) -> pa.RecordBatch:
    unique_receivers, order, bounds = group_by_key(receivers)
    routing_columns = {
        "receiver": unique_receivers.astype(np.int32),
        "sender": np.full(len(unique_receivers), sender),
    }
    return pa.record_batch(
        routing_columns | {"parcel": serialize(records[order], bounds)}
    )


def _pack_matrix_slices(matrix: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return [pack_columns(matrix[start:end]) for start, end in pairwise(bounds)]


def _assign_subtree_tasks(draws: np.ndarray, max_samples: int) -> np.ndarray:
    """Return a task ID for each subtree. A task only exceeds ``max_samples`` if it holds a single subtree."""
    task_ids = np.zeros(len(draws), np.int64)
    task_samples = draws[0]
    for i in range(1, len(draws)):
        is_full = task_samples + draws[i] > max_samples
        task_ids[i], task_samples = task_ids[i - 1] + is_full, draws[i] + (
            0 if is_full else task_samples
        )
    return task_ids


def _broadcast_nodes(df: DataFrame, nodes: np.ndarray):
    """Broadcast the nodes, their child indices, and the root indices sorted by tree."""
    if len(nodes) > MAX_BROADCAST_NODES:
        raise TooManyRowsError(
            f"The crowns have over {MAX_BROADCAST_NODES:,} nodes; allow larger subtrees."
        )
    roots = np.flatnonzero(nodes["node_id"] == 0)
    roots = roots[np.argsort(nodes["tree"][roots])]
    return df.sparkSession.sparkContext.broadcast(
        (nodes, trees.find_child_indices(nodes), roots)
    )


@dataclass(frozen=True)
class _ForestTrainer:
    layout: FeatureLayout
    settings: ForestSettings
    block_sizes: np.ndarray

    def grove(self, blocks: DataFrame, tree_ids: np.ndarray) -> DataFrame:
        """Train a batch of trees and return all of their nodes."""
        seeds = hash64(self.settings.seed, tree_ids)
        last_ids = np.zeros(tree_ids[-1] + 1, np.int64)
        level = trees.create_leaves(
            len(tree_ids), tree=tree_ids, draws=self.block_sizes.sum(), seed=seeds
        )
        top_nodes, subtree_roots = level[:0], level[:0]
        while True:
            is_subtree_root = level["draws"] <= self.settings.subtree_draws
            subtree_roots = np.append(subtree_roots, level[is_subtree_root])
            level = level[~is_subtree_root]
            if not len(level):
                break
            splits = self._split_level(
                blocks, level, np.append(top_nodes, subtree_roots)
            )
            children = trees.apply_splits(
                level,
                splits,
                level["tree"],
                last_ids,
                _TOP_TREE_ID_STEP,
                self.settings.shrinkage,
            )
            top_nodes = np.append(top_nodes, level)
            level = children
        node_dfs = (
            [self._grow_buds(blocks, subtree_roots, top_nodes)]
            if len(subtree_roots)
            else []
        )
        if len(top_nodes):
            node_dfs.append(
                blocks.sparkSession.createDataFrame(
                    trees.to_table(top_nodes), NODE_SCHEMA
                )
            )
        return union_all(node_dfs)

    def _send(
        self,
        blocks: DataFrame,
        target_nodes: np.ndarray,
        other_nodes: np.ndarray,
        build_payloads: Callable,
    ) -> DataFrame:
        """Build payloads, per block and tree, from the bootstrap samples that reach a target node.

        ``build_payloads`` receives the block ID, node indices, rows and sample counts.
        """
        nodes_bc = _broadcast_nodes(blocks, np.append(target_nodes, other_nodes))
        n_rows = self.block_sizes.sum()
        n_targets = len(target_nodes)

        def route_samples(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            nodes, children, roots = nodes_bc.value
            for block_row in _iter_rows(batches):
                block, size, row_bytes = (field.as_py() for field in block_row)
                rows = np.frombuffer(row_bytes).reshape(size, -1)
                for root in roots:
                    # Every block computes the same per-block sample sizes, then samples its own rows.
                    seed = int(nodes["seed"][root])
                    sample_size = np.random.default_rng(seed).multinomial(
                        n_rows, self.block_sizes / n_rows
                    )[block]
                    counts = np.bincount(
                        np.random.default_rng([seed, block, 1]).integers(
                            size, size=sample_size
                        )
                    )
                    sampled = np.flatnonzero(counts)
                    node_indices = trees.descend(
                        nodes, children, root, rows[:, 1:], sampled, self.layout
                    )
                    if len(sampled := sampled[node_indices < n_targets]):
                        yield build_payloads(
                            block,
                            node_indices[node_indices < n_targets],
                            rows[sampled],
                            counts[sampled],
                        )

        return blocks.mapInArrow(route_samples, _PAYLOAD_SCHEMA)

    def _split_level(
        self, blocks: DataFrame, level: np.ndarray, other_nodes: np.ndarray
    ) -> np.ndarray:
        """Update the positive counts of ``level`` in place and return the best split for each splittable node."""
        layout = self.layout
        settings = self.settings
        n_senders = len(self.block_sizes)
        level_bc = blocks.sparkSession.sparkContext.broadcast(level.copy())

        def build_histogram_payloads(
            block: int, nodes: np.ndarray, rows: np.ndarray, draws: np.ndarray
        ) -> pa.RecordBatch:
            encoded_columns = enumerate(
                np.unique(column, return_inverse=True) for column in rows.T[1:]
            )
            histograms = [
                build_histogram(k, nodes, codes, values, draws, draws * rows[:, 0])
                for k, (values, codes) in encoded_columns
            ]
            entries = compact_histograms(histograms, layout, settings.max_bins)
            return _build_payload_batch(entries["node"], block, entries)

        def merge_payloads(group_key: tuple, payloads: pa.Table) -> pa.Table:
            entries = compact_histograms(
                merged(from_blobs(payloads["parcel"], HISTOGRAM_DTYPE), layout.columns),
                layout,
                settings.max_bins,
            )
            return pa.Table.from_batches(
                [_build_payload_batch(entries["node"], group_key[1].as_py(), entries)]
            )

        def select_split(group_key: tuple, payloads: pa.Table) -> pa.Table:
            entries = from_blobs(payloads["parcel"], HISTOGRAM_DTYPE).copy()
            node_index = group_key[0].as_py()
            node = level_bc.value[[node_index]]
            node["positives"], entries["node"] = (
                entries["positives"][entries["column"] == 0].sum(),
                0,
            )
            split = find_best_splits(
                merged(entries, layout.columns), node["seed"], layout, settings.max_bins
            )
            split["node"] = node_index
            split_bytes = split.tobytes() if settings.may_split(node)[0] else b""
            return pa.table(
                {
                    "node": [node_index],
                    "positives": node["positives"].copy(),
                    "split": [split_bytes],
                }
            )

        payloads = self._send(blocks, level, other_nodes, build_histogram_payloads)
        while n_senders > MERGE_FAN_IN:
            payloads = payloads.groupBy(
                "receiver", F.floor(F.col("sender") / MERGE_FAN_IN)
            ).applyInArrow(merge_payloads, _PAYLOAD_SCHEMA)
            n_senders = math.ceil(n_senders / MERGE_FAN_IN)
        best_splits = payloads.groupBy("receiver").applyInArrow(
            select_split, "node long, positives long, split binary"
        )
        best_splits = best_splits.toArrow().sort_by("node")
        level["positives"] = best_splits["positives"]
        return from_blobs(best_splits["split"], SPLIT_DTYPE)

    def _grow_buds(
        self, blocks: DataFrame, subtree_roots: np.ndarray, top_nodes: np.ndarray
    ) -> DataFrame:
        """Grow the subtrees in tasks of up to ``subtree_draws`` samples, or fewer if that improves parallelism."""
        sc = blocks.sparkSession.sparkContext
        layout = self.layout
        settings = self.settings
        samples_per_task = min(
            settings.subtree_draws,
            math.ceil(subtree_roots["draws"].sum() / sc.defaultParallelism),
        )
        task_ids = _assign_subtree_tasks(subtree_roots["draws"], samples_per_task)
        subtree_tasks_bc = sc.broadcast((subtree_roots, task_ids))

        def build_sample_payloads(
            block: int, nodes: np.ndarray, rows: np.ndarray, draws: np.ndarray
        ) -> pa.RecordBatch:
            return _build_payload_batch(
                subtree_tasks_bc.value[1][nodes],
                block,
                np.column_stack([nodes, draws, rows]),
                _pack_matrix_slices,
            )

        def train_subtrees(payloads: pa.Table) -> pa.Table:
            samples = np.concatenate(
                [
                    unpack_columns(payload, 3 + layout.columns)
                    for payload in payloads["parcel"]
                ]
            )
            root_indices, nodes = np.unique(
                samples[:, 0].astype(np.int32), return_inverse=True
            )
            draws = samples[:, 1]
            labels = samples[:, 2]
            cells = samples[:, 3:]
            subtree_nodes = trees.grow_subtrees(
                subtree_tasks_bc.value[0][root_indices],
                nodes,
                cells,
                draws,
                draws * labels,
                layout,
                settings,
            )
            return trees.to_table(subtree_nodes)

        payloads = self._send(
            blocks, subtree_roots, top_nodes, build_sample_payloads
        ).repartitionById(int(task_ids[-1]) + 1, "receiver")
        return payloads.groupBy("receiver").applyInArrow(train_subtrees, NODE_SCHEMA)


@dataclass(frozen=True)
class Forest:
    """A trained forest whose ``nodes`` follow ``NODE_SCHEMA``.

    Tree IDs start at 1, each root has node ID 0, and values at or below a threshold go to the left child.
    """

    nodes: DataFrame
    layout: FeatureLayout
    settings: ForestSettings

    def decreases(self) -> DataFrame:
        """Return the total sample-weighted impurity ``decrease`` for each ``feature`` used in a split."""
        return (
            self.nodes.filter(F.col("feature") != NONE)
            .groupBy("feature")
            .agg(F.sum("decrease").alias("decrease"))
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a ``probability`` column: the mean leaf estimate across all trees for each row's ``cells``.

        A small forest is broadcast. Otherwise the rows are shuffled to its subtrees, with identical results.
        """
        if self.nodes.count() <= MAX_BROADCAST_NODES:
            with_votes = rows.withColumn("votes", self._votes_of_trees())
        else:
            with_votes = lookup_join(
                rows,
                self._votes_of_subtrees(rows.select("cells").distinct()),
                ["cells"],
            )
        return with_votes.select(
            *rows.columns,
            (F.col("votes") / (self.settings.trees * _VOTE_SCALE)).alias("probability"),
        )

    def _votes_of_trees(self) -> Column:
        nodes_bc = _broadcast_node_table(self.nodes)
        layout = self.layout

        @F.arrow_udf("long")
        def sum_tree_votes(column: pa.Array) -> pa.Array:
            (nodes, children, roots), cells = nodes_bc.value, to_matrix(column)
            find_leaves = partial(
                trees.descend,
                nodes,
                children,
                cells=cells,
                rows=np.arange(len(cells)),
                layout=layout,
            )
            return pa.array(
                _compute_votes(nodes)[
                    np.column_stack([find_leaves(root) for root in roots])
                ].sum(axis=1)
            )

        return sum_tree_votes("cells")

    def _votes_of_subtrees(self, distinct_rows: DataFrame) -> DataFrame:
        """Compute the total votes for each row by shuffling rows to their subtrees.

        Each block sends one packed payload per subtree and receives only the votes and their row indices.
        """
        layout = self.layout
        node_id = F.col("node_id")
        distinct_rows = stage(distinct_rows, "scored-cells")
        n_rows = distinct_rows.count()
        n_blocks = _get_block_count(n_rows)

        def pack_features(block: pa.Table) -> pa.Table:
            # Sorting makes equal category levels adjacent, so they compress well in the shuffle.
            cells = to_matrix(block["cells"])
            return pa.table(
                {
                    "block": block["block"][:1],
                    "cells": [pack_columns(cells[np.lexsort(cells.T)])],
                }
            )

        def score_subtree(assignments: pa.Table, subtree: pa.Table) -> pa.Table:
            if not assignments.num_rows:
                return pa.table({})
            nodes = trees.from_table(subtree)
            find_leaves = partial(
                trees.descend,
                nodes,
                trees.find_child_indices(nodes),
                nodes["node_id"].argmin(),
                layout=layout,
            )
            votes = _compute_votes(nodes)
            feature_matrices = (
                unpack_columns(payload, layout.columns)
                for payload in assignments["cells"]
            )
            packed_votes = [
                votes[find_leaves(cells, np.arange(len(cells)))].tobytes()
                for cells in feature_matrices
            ]
            return pa.table(
                {
                    "home": assignments["block"],
                    "places": assignments["places"],
                    "votes": packed_votes,
                }
            )

        def sum_subtree_votes(block: pa.Table, subtree_votes: pa.Table) -> pa.Table:
            cells = unpack_columns(block["cells"][0], layout.columns)
            totals = np.zeros(len(cells), np.int64)
            for index_deltas, votes in zip(
                subtree_votes["places"], subtree_votes["votes"]
            ):
                totals[
                    np.cumsum(unpack_columns(index_deltas, 1), dtype=np.int64)
                ] += from_blobs([votes], np.int64)
            return pa.table({"cells": from_matrix(cells), "votes": totals})

        bucketed = distinct_rows.withColumn(
            "block", F.pmod(F.xxhash64("cells"), F.lit(n_blocks)).cast("int")
        )
        grouped = bucketed.repartitionById(n_blocks, "block").groupBy("block")
        blocks = stage(
            grouped.applyInArrow(pack_features, "block int, cells binary"),
            "scored-blocks",
        )
        tree_batches = _plan_tree_batches(
            self.settings, self.nodes.filter(node_id == 0).first().draws
        )
        top_trees = self.nodes.filter(node_id % _TOP_TREE_ID_STEP == 0)
        top_trees = [
            _broadcast_node_table(
                top_trees.filter(F.col("tree").isin(tree_ids.tolist()))
            )
            for tree_ids in tree_batches
        ]

        def assign_to_subtrees(with_rows: bool) -> DataFrame:
            return union_all(
                blocks.mapInArrow(
                    partial(_assign_rows_to_nodes, nodes_bc, layout, with_rows),
                    _NODE_ASSIGNMENT_SCHEMA,
                )
                for nodes_bc in top_trees
            )

        # To handle skew, replicate subtrees that receive many rows across several tasks.
        n_replicas = F.ceil(F.sum("size") / VISITS_PER_TASK).alias("copies")
        replica_counts = stage(
            assign_to_subtrees(with_rows=False).groupBy("tree", "bud").agg(n_replicas),
            "visited-buds",
        )
        assignments = lookup_join(
            assign_to_subtrees(with_rows=True),
            replica_counts,
            ["tree", "bud"],
            skewed_like=assign_to_subtrees(with_rows=False),
        )
        assignments = assignments.withColumn("copy", F.col("block") % F.col("copies"))
        # Zero out values that scoring does not need to reduce the shuffle size.
        shrunk_by = F.when(F.col("feature") == NONE, F.col("shrunk_by")).otherwise(0.0)
        scoring_columns = {
            "bud": node_id - node_id % _TOP_TREE_ID_STEP,
            "depth": F.lit(0),
            "decrease": F.lit(0.0),
        }
        subtrees = self.nodes.withColumns(
            scoring_columns | {"shrunk_by": shrunk_by}
        ).join(replica_counts, ["tree", "bud"])
        subtrees = subtrees.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        )
        n_tasks = math.ceil(
            (n_rows * self.settings.trees + self.nodes.count()) / VISITS_PER_TASK
        )
        n_tasks, keys = max(
            n_tasks, blocks.sparkSession.sparkContext.defaultParallelism
        ), ["tree", "bud", "copy"]
        assignments, subtrees = (
            df.drop("copies").repartition(n_tasks, *keys)
            for df in (assignments, subtrees)
        )
        cogrouped = assignments.groupBy(*keys).cogroup(subtrees.groupBy(*keys))
        subtree_votes = cogrouped.applyInArrow(
            score_subtree, "home int, places binary, votes binary"
        ).repartition(n_blocks, "home")
        blocks_with_votes = blocks.groupBy("block").cogroup(
            subtree_votes.groupBy("home")
        )
        return stage(
            blocks_with_votes.applyInArrow(
                sum_subtree_votes, "cells array<double>, votes long"
            ),
            "votes",
        )


def _broadcast_node_table(nodes: DataFrame) -> Broadcast:
    return _broadcast_nodes(
        nodes, trees.from_table(nodes.limit(MAX_BROADCAST_NODES + 1).toArrow())
    )


def _assign_rows_to_nodes(
    crowns: Broadcast,
    layout: FeatureLayout,
    with_rows: bool,
    blocks: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route each block through the top trees (``crowns``) and yield its row count per subtree root.

    If ``with_rows`` is set, also include the delta-encoded row indices and the feature values.
    """
    nodes, children, roots = crowns.value
    for block, packed in _iter_rows(blocks):
        cells = unpack_columns(packed, layout.columns)
        for root in roots:
            subtree_roots, order, bounds = group_by_key(
                trees.descend(
                    nodes, children, root, cells, np.arange(len(cells)), layout
                )
            )
            index_deltas = payloads = [b""] * len(subtree_roots)
            if with_rows:
                index_deltas = [
                    pack_columns(np.diff(row_indices, prepend=0)[:, None])
                    for row_indices in np.split(order, bounds[1:-1])
                ]
                payloads = _pack_matrix_slices(cells[order], bounds)
            routing_columns = {
                "tree": nodes["tree"][subtree_roots],
                "bud": nodes["node_id"][subtree_roots],
                "block": pa.repeat(block, len(subtree_roots)),
            }
            yield pa.record_batch(
                routing_columns
                | {"size": np.diff(bounds), "places": index_deltas, "cells": payloads}
            )


def _compute_votes(nodes: np.ndarray) -> np.ndarray:
    return np.rint(trees.estimate_probabilities(nodes) * _VOTE_SCALE).astype(np.int64)
