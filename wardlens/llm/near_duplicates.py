"""Near-duplicate clustering with banded LSH over DartMinHash signatures, verifying every edge exactly.

1. Exact duplicates collapse into one node, and nodes share a bucket if their signatures match in a band.
2. Each node is compared with the pivot (first node) of its buckets, and connected components form the
   clusters. This resolves nearly everything, in linear time even for a very large group of near duplicates.
3. Boilerplate or a shared template can put dissimilar texts in one bucket. Nodes in such oversized buckets
   get a pruning level based on their exclusive shingles, which bound the similarity of any pair.
4. In a bucket that still contains several clusters, nodes outside the largest cluster are compared with
   all others that their pruning level does not rule out, so no match within a bucket is missed.

Comparisons run in tiles of bounded size, and a tile returns only edges that merge two clusters. Buckets, clusters
and duplicates are summarised by partial aggregation, and adaptive query execution handles skew when joining back.
"""

import math
import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.runs import expand_counts
from wardlens.llm.components import (
    to_edge_batch,
    connected_components,
    local_connected_components,
)
from wardlens.llm.darts import (
    WeightedSets,
    band_keys,
    shingle_counts,
    compute_signatures,
)
from wardlens.llm.expressions import or_empty, index_range
from wardlens.llm.frames import PassthroughFrame
from wardlens.llm.private_shingles import exclusive_shingle_fractions
from wardlens.llm.thrift import materialize
from wardlens.llm.words import split_batches_by_size
from wardlens.sources.storage import stage

_TEXT_BYTES_PER_BATCH = 256 << 10
_TEXTS_PER_TILE = 512
_SHINGLES_PER_PRODUCT = 4096
_TILES_PER_SHARD = 4
_PIVOT_CELLS_PER_TILE = 8
_PRUNING_LEVELS = 8
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match if their shingles' weighted Jaccard similarity is at least ``threshold``.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_size) ** bands``. With
    the defaults, that is 5e-5 at 0.8 and 2e-10 at 0.9. A lower threshold needs smaller or more bands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    shingles_per_tile: int = 500_000


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the lowest ``doc_id`` in each row's connected component, and ``class_size``, its row count.

    Identical texts always share a cluster, and a null text is treated as empty. A text shorter than a shingle
    counts as one shingle, and a text with no words matches only its exact duplicates. Texts are never truncated.
    Every row is returned, including duplicates. Ids only label the clusters: a null id is chosen last, and an id
    shared by dissimilar texts can label two clusters. Empty input produces empty output.
    """
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    rows = _with_digest(passthrough.rows)
    nodes = _get_clustered_nodes(rows, similarity)
    assignments = _join_aggregate(
        nodes, _select_representatives(nodes).filter(F.col("rows") > 1), "root"
    ).select("digest", "leader", "rows")
    output_columns = {
        "class_id": F.coalesce("leader.doc_id", "doc_id"),
        "class_size": F.coalesce("rows", F.lit(1)),
    }
    return passthrough.restore(
        rows.join(assignments, "digest", "left").withColumns(output_columns),
        *output_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster (see ``cluster_near_duplicates``), choosing one with the lowest id."""
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    rows = _with_digest(passthrough.rows)
    representatives = _select_representatives(_get_clustered_nodes(rows, similarity))
    retained = rows.withColumn("leader", _row_key()).join(
        representatives, "leader", "semi"
    )
    return passthrough.restore(retained.dropDuplicates(["leader"]))


def _with_digest(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "digest", F.unhex(F.substring(F.sha2(or_empty("text"), 256), 1, 32))
    )


def _row_key() -> Column:
    """Build a key that identifies rows by id and text digest, and sorts them by id with nulls last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")


def _select_representatives(nodes: DataFrame) -> DataFrame:
    """Return each cluster's lowest row key as ``leader`` and its row count as ``rows``."""
    return nodes.groupBy("root").agg(
        F.min(_row_key()).alias("leader"), F.sum("copies").alias("rows")
    )


def _get_clustered_nodes(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one node per distinct text, with the ``root`` of its cluster."""
    return materialize(
        rows.sparkSession,
        lambda: _compute_clusters(rows, similarity).drop("buckets"),
        "classes",
    )


def _compute_clusters(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    nodes = _build_signature_nodes(rows, similarity)
    members = _bucket_members(nodes, similarity)

    candidate_keys = nodes.join(members.select("node"), "node", "semi").select(
        "node", _row_key().alias("identity")
    )
    candidate_rows = rows.select(_row_key().alias("identity"), "text").join(
        candidate_keys, "identity"
    )
    texts = stage(
        candidate_rows.dropDuplicates(["identity"]).select("node", "text"),
        "candidate-texts",
    )

    n_memberships, oversized_load = members.agg(
        F.count("*"), F.sum(F.when(F.col("tiles") > 1, F.col("load")))
    ).first()
    clusters = connected_components(
        _compare(_build_pivot_cells(members, similarity), texts, similarity),
        n_memberships,
    )
    members_with_level = (
        _with_pruning_level(members, texts, oversized_load, similarity)
        if oversized_load
        else members.withColumn("grade", F.lit(0))
    )
    cross_cluster_edges = _compare(
        _build_cross_cluster_cells(members_with_level, clusters, similarity),
        texts,
        similarity,
    )
    return _with_roots(
        nodes,
        connected_components(clusters.unionByName(cross_cluster_edges), n_memberships),
    )


def _join_aggregate(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join rows to their aggregate on ``key``.

    Spark splits a skewed key only if both sides are shuffled for the join itself. Wrapping the join key
    in an array prevents it from reusing the aggregate's shuffle.
    """
    return rows.join(
        summary.withColumnRenamed(key, "summed"), F.array(key) == F.array("summed")
    )


def _with_roots(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    return nodes.join(clusters, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _build_signature_nodes(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with a ``node`` id, its ``size`` in shingles and its LSH ``buckets``."""
    id_type = rows.schema["doc_id"].dataType.simpleString()
    signatures = rows.select(
        "doc_id", "digest", F.col("text").cast("string")
    ).mapInArrow(
        lambda batches: _compute_lsh_buckets(batches, similarity),
        f"doc_id {id_type}, digest binary, size long, buckets array<long>",
    )
    deduplicated = signatures.groupBy("digest", "size", "buckets").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    return stage(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "signatures"
    )


def _compute_lsh_buckets(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _TEXT_BYTES_PER_BATCH):
        shingle_sets = shingle_counts(batch["text"], similarity.shingle_words)
        keys = band_keys(
            compute_signatures(shingle_sets, similarity.bands * similarity.band_size),
            similarity.bands,
        )
        sizes = shingle_sets.sizes.astype(np.int64)
        offsets = (
            np.cumulative_sum(sizes > 0, dtype=np.int32, include_initial=True)
            * similarity.bands
        )
        buckets = pa.ListArray.from_arrays(offsets, keys[sizes > 0].ravel())
        id_columns = {name: batch[name] for name in ("doc_id", "digest")}
        yield pa.record_batch(id_columns | {"size": sizes, "buckets": buckets})


def _bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members of each bucket with at least two nodes, with its ``pivot`` and number of ``tiles``.

    A node's ``load`` is its size plus a fixed overhead. Buckets with identical members are deduplicated.
    """
    load = F.col("size") + similarity.shingles_per_tile // _TEXTS_PER_TILE
    n_tiles = _tile_count(F.sum("load"), similarity).alias("tiles")
    members = nodes.select(
        "node", load.alias("load"), F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(
            F.min("node").alias("pivot"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
            n_tiles,
        )
        .filter(F.col("roster") != F.xxhash64("pivot"))
        .groupBy("pivot", "roster")
        .agg(F.min("bucket").alias("bucket"), F.max("tiles").alias("tiles"))
    )
    return stage(
        members.join(shared_buckets.drop("roster"), "bucket"), "bucket-members"
    )


def _tile_count(load: Column, similarity: SimilarityConfig) -> Column:
    return F.ceil(load / similarity.shingles_per_tile).cast("int")


def _build_pivot_cells(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build cells that each compare a pivot with one tile of the nodes from all its buckets.

    Tiles are smaller here because a single probe does not need large ones.
    """
    non_pivots = (
        members.filter(F.col("node") != F.col("pivot"))
        .select("pivot", "node", "load")
        .distinct()
    )
    tile_counts = non_pivots.groupBy("pivot").agg(
        _tile_count(F.sum("load") * _PIVOT_CELLS_PER_TILE, similarity).alias("tiles")
    )
    cell_key = F.struct("pivot", F.pmod(F.hash("node"), "tiles")).alias("cell")
    node = F.col("col")
    endpoints = _join_aggregate(non_pivots, tile_counts, "pivot").select(
        cell_key, F.posexplode(F.array("pivot", "node"))
    )
    return endpoints.select(
        "cell",
        node.alias("node"),
        node.alias("root"),
        (F.col("pos") == 0).alias("probe"),
    ).distinct()


def _with_pruning_level(
    members: DataFrame,
    texts: DataFrame,
    oversized_load: int,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Add each member's pruning level as ``grade``.

    Two nodes in a bucket cannot match if their levels sum to ``_PRUNING_LEVELS`` or more. Texts with ``x`` and
    ``y`` exclusive shingles per shared shingle have a similarity of at most ``1 / (1 + x + y)``. The threshold
    therefore sets a budget for ``x + y``, and the level measures how much of it a text uses. The level is 0
    outside oversized buckets (those with more than one tile), whose total load is ``oversized_load``.
    """
    is_oversized = F.col("tiles") > 1
    max_distance = 1 - similarity.threshold
    n_shards = math.ceil(
        oversized_load / similarity.shingles_per_tile / _TILES_PER_SHARD
    )
    exclusive_fractions = exclusive_shingle_fractions(
        texts.join(members.filter(is_oversized), "node", "semi"),
        similarity.shingle_words,
        n_shards,
    )
    cutoffs = (
        level
        * max_distance
        / (level * max_distance + _PRUNING_LEVELS * similarity.threshold)
        for level in range(1, _PRUNING_LEVELS + 1)
    )
    cutoffs_exceeded = (
        F.when(
            is_oversized & (F.col("share") > cutoff + _ROUNDING_TOLERANCE), 1
        ).otherwise(0)
        for cutoff in cutoffs
    )
    return members.join(exclusive_fractions, "node", "left").withColumn(
        "grade", sum(cutoffs_exceeded)
    )


def _build_cross_cluster_cells(
    members: DataFrame, clusters: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build cells that compare a tile of nodes outside a bucket's largest cluster with a tile of all its nodes.

    Both sides are ordered by pruning level before tiling, so a node is compared only with the leading tiles of
    the other side. Each ``line`` array holds load offsets: the cumulative load before each level, then the total.
    """
    level = F.col("grade")
    levels = range(_PRUNING_LEVELS + 1)
    offsets = F.col("line")
    probe_offsets = F.col("probe_line")
    node_offsets = F.col("node_line")
    candidates = _with_roots(
        members.filter((F.col("node") != F.col("pivot")) & (level < _PRUNING_LEVELS)),
        clusters,
    )
    cumulative_loads = (
        F.sum(F.when(level < next_level, F.col("load")).otherwise(0))
        for next_level in levels
    )
    unresolved_buckets = (
        candidates.groupBy("bucket", "root")
        .agg(F.array(*cumulative_loads).alias("line"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct(offsets[_PRUNING_LEVELS], "root", offsets)).alias("largest"),
            F.array(*(F.sum(offsets[index]) for index in levels)).alias("node_line"),
        )
        .withColumn(
            "probe_line", F.zip_with(node_offsets, "largest.line", operator.sub)
        )
        .filter(probe_offsets[_PRUNING_LEVELS] > 0)
    )

    def assign_tile(side_offsets: Column) -> Column:
        offset_in_level = F.pmod(
            F.xxhash64("node"),
            F.greatest(side_offsets[level + 1] - side_offsets[level], F.lit(1)),
        )
        return F.floor(
            (side_offsets[level] + offset_in_level) / similarity.shingles_per_tile
        ).cast("int")

    def get_candidate_tiles(side_offsets: Column) -> Column:
        return index_range(
            _tile_count(side_offsets[_PRUNING_LEVELS - level], similarity)
        )

    is_probe = F.col("root") != F.col("largest.root")
    probe_tile = assign_tile(probe_offsets)
    node_tile = assign_tile(node_offsets)
    tile_pairs = F.array_union(
        F.transform(
            get_candidate_tiles(probe_offsets), lambda tile: F.array(tile, node_tile)
        ),
        F.transform(
            get_candidate_tiles(F.when(is_probe, node_offsets)),
            lambda tile: F.array(probe_tile, tile),
        ),
    )
    assignments = _join_aggregate(candidates, unresolved_buckets, "bucket").withColumn(
        "pair", F.explode(tile_pairs)
    )
    is_cell_probe = is_probe & (F.col("pair")[0] == probe_tile)
    return assignments.select(
        F.struct("bucket", "pair").alias("cell"),
        "node",
        "root",
        is_cell_probe.alias("probe"),
    )


def _compare(
    cells: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each cell's probes with all its nodes, and return edges between the roots of matching nodes."""
    grouped = cells.join(texts, "node").drop("node").groupBy("cell")
    return grouped.applyInArrow(
        lambda cell: _find_merge_edges(cell, similarity), "node long, root long"
    )


def _find_merge_edges(cell: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return at most one edge per root in the cell, pointing to the smallest root in its connected component."""
    roots, labels = np.unique(cell["root"].to_numpy(), return_inverse=True)
    probes = np.flatnonzero(cell["probe"].to_numpy())
    shingle_sets = shingle_counts(cell["text"], similarity.shingle_words)
    intersections = _weighted_intersections(shingle_sets, probes)
    sizes = shingle_sets.sizes
    matched_probes, matched_nodes = np.nonzero(
        intersections / (sizes[probes, None] + sizes - intersections)
        >= similarity.threshold
    )
    components = local_connected_components(
        len(roots), labels[probes[matched_probes]], labels[matched_nodes]
    )
    return pa.Table.from_batches([to_edge_batch(roots, components)])


def _weighted_intersections(
    shingle_sets: WeightedSets, probes: np.ndarray
) -> np.ndarray:
    """Compute the weighted intersection (sum of minimum weights) of each probe with every other set.

    Uses binary matrix products: an element of weight ``w`` expands to ``w`` columns, and columns that appear
    in only one set are dropped.
    """
    element_indices, copy_indices = expand_counts(shingle_sets.weights)
    features = shingle_sets.elements[element_indices] + copy_indices.view(np.uint64)
    order = np.argsort(features)
    same_as_next = np.append(np.diff(features[order]) == 0, False)
    same_as_previous = np.roll(same_as_next, 1)
    is_shared = same_as_next | same_as_previous
    set_indices = shingle_sets.owners[element_indices[order[is_shared]]]
    column_indices = np.cumsum(~same_as_previous[is_shared]) - 1

    intersections = np.zeros((len(probes), shingle_sets.count))
    n_columns = column_indices[-1] + 1 if len(column_indices) else 0
    for block_start in range(0, n_columns, _SHINGLES_PER_PRODUCT):
        start, end = np.searchsorted(
            column_indices, [block_start, block_start + _SHINGLES_PER_PRODUCT]
        )
        incidence = np.zeros(
            (shingle_sets.count, min(n_columns - block_start, _SHINGLES_PER_PRODUCT)),
            np.float32,
        )
        incidence[set_indices[start:end], column_indices[start:end] - block_start] = 1
        intersections += incidence[probes] @ incidence.T
    return intersections
