"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Before each iteration, every task contracts the components within its partition, which avoids most iterations.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import lookup_join
from wardlens.sources.storage import stage


def connected_components(
    edges: DataFrame, expected_edges: int, edges_per_partition: int = 1_000_000
) -> DataFrame:
    """Reduce (``node``, ``root``) edges to one edge per node, pointing to the smallest node in its component.

    The smallest node of each component has no output row. The number of iterations is logarithmic in the
    longest path, the edge count never increases, and high-degree nodes are salted. ``expected_edges``
    is only used to choose the number of partitions.
    """
    num_partitions = max(1, math.ceil(expected_edges / edges_per_partition))
    while True:
        contracted = stage(
            edges.repartition(num_partitions).mapInArrow(
                _contract_partition, "node long, root long"
            ),
            "components",
        )
        if num_partitions == 1 or _is_star_forest(contracted):
            return contracted
        edges = _small_star(_large_star(contracted), contracted)


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node 0 to ``num_nodes - 1`` of an in-memory graph."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def to_edge_batch(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build a batch of edges from ``nodes[i]`` to ``nodes[roots[i]]``, omitting self-loops."""
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
    )


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        nodes, endpoints = np.unique(
            [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
        )
        yield to_edge_batch(
            nodes, local_connected_components(len(nodes), *endpoints.reshape(2, -1))
        )


def _min_neighbor(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its smallest neighbor."""
    joined = lookup_join(edges, _min_neighbor(edges, "root"), ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, skewed_like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    joined = lookup_join(
        edges, _min_neighbor(edges, "node"), ["node"], skewed_like=skewed_like
    )
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("downwards", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("downwards").alias("downwards"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("downwards") == 1) & (F.col("links") > 1)).isEmpty()
