"""Compute the fraction of shingles exclusive to each text, which bounds its similarity to any other input text."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.darts import shingle_counts
from wardlens.llm.words import split_batches_by_size

_TEXT_BYTES_PER_BATCH = 4 << 20
_ENTRY_SCHEMA = (
    "shard long, shingles array<long>, nodes array<long>, shares array<double>"
)


def exclusive_shingle_fractions(
    texts: DataFrame, shingle_words: int, shards: int
) -> DataFrame:
    """Return the fraction (``share``) of each ``node``'s shingles that occur in no other ``text``, if it has any."""
    entries = texts.mapInArrow(
        lambda batches: _shard_shingles(batches, shingle_words, shards), _ENTRY_SCHEMA
    )
    partial_sums = entries.groupBy("shard").applyInArrow(
        _sum_exclusive_fractions, "node long, share double"
    )
    return partial_sums.groupBy("node").agg(F.sum("share").alias("share"))


def _shard_shingles(
    batches: Iterable[pa.RecordBatch], shingle_words: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate and shard each batch's shingles. Those found in several texts of the batch get a share of 0."""
    for batch in split_batches_by_size(batches, _TEXT_BYTES_PER_BATCH):
        shingle_sets = shingle_counts(batch["text"], shingle_words)
        shingles, first_indices, doc_freqs = np.unique(
            shingle_sets.elements, return_index=True, return_counts=True
        )
        doc_indices = shingle_sets.owners[first_indices]
        entries = {
            "shingles": shingles.view(np.int64),
            "nodes": batch["node"].to_numpy()[doc_indices],
            "shares": (doc_freqs == 1)
            * shingle_sets.weights[first_indices]
            / shingle_sets.sizes[doc_indices],
        }
        shard_ids = (
            (shingles >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        ).view(np.int64)
        shard_ids, starts = np.unique(shard_ids, return_index=True)
        offsets = np.append(starts, len(shingles)).astype(np.int32)
        list_arrays = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in entries.items()
        }
        yield pa.record_batch({"shard": shard_ids} | list_arrays)


def _sum_exclusive_fractions(shard: pa.Table) -> pa.Table:
    shingles, nodes, fractions = (
        shard[name].combine_chunks().flatten().to_numpy()
        for name in ("shingles", "nodes", "shares")
    )
    _, first_indices, batch_counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    exclusive_indices = first_indices[batch_counts == 1]
    node_ids, node_indices = np.unique(nodes[exclusive_indices], return_inverse=True)
    return pa.table(
        {
            "node": node_ids,
            "share": np.bincount(node_indices, fractions[exclusive_indices]).astype(
                np.float64
            ),
        }
    )
