"""Best-fit packing of documents into training sequences (Ding et al., 2024), using a tree merge.

Each task tokenizes its documents and packs them best-fit. Nearly full bins are final, and their tokens
are never shuffled. Underfull bins are merged up a tree using only their sizes, with each level packing them
as items. Best-fit leaves at most one bin half empty and only those can move, so each level is cheap.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.runs import expand_counts
from wardlens.llm.frames import PassthroughFrame
from wardlens.llm.thrift import kept_while_busy, materialize
from wardlens.llm.tokenization import TOKEN_ID_DTYPE, TextEncoder
from wardlens.llm.words import split_batches_by_size
from wardlens.sources.storage import stage

_TEXT_BYTES_PER_BATCH = 1 << 20
# A bin id stores its partition id above this many low bits.
_BIN_BITS = 36
_PIECE_SCHEMA = "piece int, start long, length long, ids binary, bin long, offset long, underfull boolean, fill long"
_MERGE_SCHEMA = "node long, bin long, host long, shift long, fill long"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity and merge tree settings.

    A task packs about ``tokens_per_leaf`` tokens at a time, and each tree node merges ``fan_in`` children. A bin
    is final once its fill ratio reaches ``nearly_full``. Otherwise it stays open for merging, up to the root.
    """

    capacity: int = 4096
    nearly_full: float = 0.995
    tokens_per_leaf: int = 4_000_000
    fan_in: int = 32

    def __post_init__(self):
        if self.capacity < 1 or self.fan_in < 2:
            raise ValueError(
                "A sequence holds one token or more, and a node merges two or more."
            )

    @property
    def final_fill(self) -> float:
        """The number of tokens below which a bin is underfull."""
        return self.nearly_full * self.capacity


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin that can fit it.

    Returns each item's bin and offset, and each bin's total size.
    """
    bins, offsets = np.zeros((2, len(sizes)), np.int64)
    open_bins: list[tuple[int, int]] = []
    num_bins = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        best_index = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(best_index)
            if best_index < len(open_bins)
            else (capacity, num_bins)
        )
        num_bins = max(num_bins, bin_id + 1)
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins, offsets, np.bincount(bins, sizes).astype(np.int64)


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, into sequences using best-fit.

    Only documents longer than a sequence are split, into full pieces and a remainder. Returns one row per piece:
    ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids``
    (little-endian uint32), ``sequence_id`` and ``offset`` (contiguous from 0). Which pieces share a
    sequence depends on the input partitioning.

    Null or empty text yields only ``end_id``. Every row is packed, including rows with null or duplicate ids, so
    an upsampled document is packed once per copy. Other columns are ignored. Empty input yields empty output.
    """
    texts = PassthroughFrame(docs, "doc_id", "text").rows.select(
        "doc_id", F.col("text").cast("string")
    )
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(encoder)}
    )

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with kept_while_busy(encoder_broadcast.value) as local_encoder:
            yield from _pack_partition(batches, local_encoder, end_id, config)

    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_PIECE_SCHEMA}"
    pieces = materialize(
        docs.sparkSession,
        lambda: texts.mapInArrow(pack_batches, schema),
        "packed-pieces",
        ["underfull"],
    )
    encoder_broadcast.unpersist()

    underfull_df = pieces.filter("underfull")
    moves = _tree_merge_bins(underfull_df.filter(F.col("offset") == 0), config)
    piece_cols = ["doc_id", "piece", "start", "length", "ids"]
    finalized_df = pieces.filter(~F.col("underfull")).select(
        *piece_cols, F.col("bin").alias("sequence_id"), "offset"
    )
    placement_cols = {
        "sequence_id": F.coalesce("host", "bin"),
        "offset": F.col("offset") + F.zeroifnull("shift"),
    }
    return finalized_df.unionByName(
        underfull_df.join(moves, "bin", "left")
        .withColumns(placement_cols)
        .select(*finalized_df.columns)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into concatenated ``ids``, with their ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    batch: pa.RecordBatch, encoder: TextEncoder, end_id: int, capacity: int
) -> pa.RecordBatch:
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    itemsize = TOKEN_ID_DTYPE.itemsize
    encoded_docs = [ids + end_bytes for ids in encoder.encode(batch["text"])]
    lengths = np.array([len(ids) // itemsize for ids in encoded_docs])
    doc_indices, piece_indices = expand_counts(-(-lengths // capacity))
    starts = piece_indices * capacity
    ids = [
        encoded_docs[i][start * itemsize : (start + capacity) * itemsize]
        for i, start in zip(doc_indices, starts)
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": np.minimum(lengths[doc_indices] - starts, capacity),
            "ids": pa.array(ids, pa.binary()),
        }
    )


def _iter_leaf_tables(
    pieces: Iterable[pa.RecordBatch], tokens_per_leaf: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in pieces:
        buffer.append(batch)
        if (
            sum(buffered.nbytes for buffered in buffer)
            >= tokens_per_leaf * TOKEN_ID_DTYPE.itemsize
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_partition(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    config: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    sub_batches = split_batches_by_size(batches, _TEXT_BYTES_PER_BATCH)
    pieces = (
        _tokenize_and_split(batch, encoder, end_id, config.capacity)
        for batch in sub_batches
    )
    next_bin_id = TaskContext.get().partitionId() << _BIN_BITS
    for leaf in _iter_leaf_tables(pieces, config.tokens_per_leaf):
        bins, offsets, fills = best_fit_decreasing(
            leaf["length"].to_numpy(), config.capacity
        )
        placement_cols = {
            "bin": next_bin_id + bins,
            "offset": offsets,
            "underfull": fills[bins] < config.final_fill,
            "fill": fills[bins],
        }
        next_bin_id += len(fills)
        yield from pa.table(
            dict(zip(leaf.column_names, leaf.columns)) | placement_cols
        ).to_batches()


def _tree_merge_bins(underfull_df: DataFrame, config: PackingConfig) -> DataFrame:
    """Merge underfull bins, returning each moved ``bin`` with its destination (``host``) and offset (``shift``)."""
    level_df = underfull_df.select(
        F.shiftright("bin", _BIN_BITS).alias("node"), "bin", "fill"
    )
    max_node = level_df.agg(F.max("node")).first()[0] or 0
    moves = None
    is_host = F.col("bin") == F.col("host")
    while True:
        level_df = level_df.withColumn("node", F.floor(F.col("node") / config.fan_in))
        by_node = _select_merge_candidates(level_df, config.capacity).groupBy("node")
        merged_df = stage(
            by_node.applyInArrow(
                lambda node_bins: _merge_node(node_bins, config.capacity), _MERGE_SCHEMA
            ),
            "merged-bins",
        )
        level_moves = merged_df.filter(~is_host).select("bin", "host", "shift")
        moves = (
            level_moves
            if moves is None
            else stage(_compose_moves(moves, level_moves), "moved-bins")
        )
        max_node //= config.fan_in
        if max_node == 0:
            return moves
        open_bins = merged_df.filter(is_host & (F.col("fill") < config.final_fill))
        level_df = level_df.join(merged_df, "bin", "anti").unionByName(
            open_bins.select(*level_df.columns)
        )


def _select_merge_candidates(level_df: DataFrame, capacity: int) -> DataFrame:
    """Prune each node to the few bins that best-fit could merge, without changing the packing result.

    Two bins over half full never merge, so such a bin changes only by absorbing a small bin (at most half full).
    Best-fit breaks ties by taking the first bin, so ``n`` small bins can reach only the first ``n`` bins per fill.
    """
    is_small = F.col("fill") * 2 <= capacity
    small_bins = level_df.filter(is_small)
    max_small_bins = (
        small_bins.groupBy("node").count().agg(F.max("count")).first()[0] or 0
    )
    rank = F.row_number().over(Window.partitionBy("node", "fill").orderBy("bin"))
    candidate_hosts = (
        level_df.filter(~is_small)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= max_small_bins)
    )
    return small_bins.unionByName(candidate_hosts.drop("rank"))


def _merge_node(node_bins: pa.Table, capacity: int) -> pa.Table:
    """Pack a node's bins as items. Returns only the merged bins, with the ``fill`` of their ``host``."""
    node_bins = node_bins.sort_by("bin")
    source_ids = node_bins["bin"].to_numpy()
    bins, offsets, fills = best_fit_decreasing(node_bins["fill"].to_numpy(), capacity)
    host_ids = np.zeros(len(fills), np.int64)
    host_ids[bins[offsets == 0]] = source_ids[offsets == 0]
    merged = pa.table(
        {
            "node": node_bins["node"],
            "bin": source_ids,
            "host": host_ids[bins],
            "shift": offsets,
            "fill": fills[bins],
        }
    )
    return merged.filter(np.bincount(bins)[bins] > 1)


def _compose_moves(prev_moves: DataFrame, next_moves: DataFrame) -> DataFrame:
    """Compose the moves of two levels, so that moving a host also moves the bins already merged into it."""
    updated_cols = {
        "host": F.coalesce("next_host", "host"),
        "shift": F.col("shift") + F.zeroifnull("next_shift"),
    }
    joined_df = prev_moves.join(
        next_moves.toDF("host", "next_host", "next_shift"), "host", "left"
    )
    return (
        joined_df.withColumns(updated_cols)
        .select(*next_moves.columns)
        .unionByName(next_moves)
    )
