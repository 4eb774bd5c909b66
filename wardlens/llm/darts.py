"""DartMinHash (Christiani, 2020): weighted MinHash signatures in time linear in the text length.

Each element's hash seeds a unit-rate Poisson process of points ("darts") on a weight-by-rank plane.
A dart hits a weighted set if it falls below its element's weight. Each dart is assigned to one signature
coordinate, and the signature stores the minimum rank per coordinate. The probability that two sets match
in a coordinate equals their weighted Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardlens.functions.hashing import splitmix64_mix
from wardlens.functions.runs import expand_counts
from wardlens.llm.words import split_words

EMPTY_RANK = np.uint64((1 << 64) - 1)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LEVEL_BITS = 6


@dataclass(frozen=True)
class WeightedSets:
    """A batch of ``count`` weighted sets, where set ``owners[i]`` contains ``elements[i]`` with weight ``weights[i]``."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The total weight of each set."""
        return np.bincount(self.owners, self.weights, self.count)


def shingle_counts(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> WeightedSets:
    """Return each text's ``shingle_size``-word shingles, weighted by frequency. A shorter text is a single shingle."""
    words = split_words(texts)
    word_counts = words.counts
    text_ids, offsets = expand_counts(
        np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    )
    starts = words.first[text_ids] + offsets
    (shingles,) = words.sequence_hashes(
        starts, starts + np.minimum(word_counts, shingle_size)[text_ids]
    )

    # Pack the text index into the high bits of the sort key, so that a single sort groups each text's shingles.
    text_id_bits = np.uint64(len(texts).bit_length())
    order = np.argsort(
        (text_ids.view(np.uint64) << (np.uint64(64) - text_id_bits))
        | (shingles >> text_id_bits)
    )
    shingles = shingles[order]
    run_starts = np.flatnonzero(
        (np.diff(text_ids, prepend=-1) > 0) | (shingles != np.roll(shingles, 1))
    )
    return WeightedSets(
        len(texts),
        text_ids[run_starts],
        shingles[run_starts],
        np.diff(run_starts, append=len(order)),
    )


def _poisson_table() -> np.ndarray:
    """Build a lookup table that maps each 16-bit integer to a Poisson(1) sample."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.repeat(
        np.arange(12, dtype=np.int8),
        np.diff(np.rint(cdf * 2**16).astype(int), prepend=0),
    )


def _random_at_index(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the value at ``indices[i]`` in the pseudorandom sequence seeded by ``seeds[i]``."""
    return splitmix64_mix(seeds + (indices + 1).view(np.uint64) * _GOLDEN_GAMMA)


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return one signature row per set, holding the minimum dart rank per coordinate (``EMPTY_RANK`` for empty sets).

    The weight and rank axes are divided into intervals that double in length. Darts are generated one rank
    interval at a time, and only for sets that still have an empty coordinate.
    """
    min_ranks = np.full((sets.count, num_hashes), EMPTY_RANK)
    poisson_table = _poisson_table()
    element_indices, weight_levels = expand_counts(
        np.ceil(np.log2(sets.weights + 1.0)).astype(np.int64)
    )
    set_ids, seeds = sets.owners[element_indices], _random_at_index(
        sets.elements[element_indices], weight_levels
    )
    coverage = (sets.weights[element_indices] + 1.0) / (1 << weight_levels) - 1

    rank_level = 0
    while len(set_ids):
        regions, offsets = expand_counts(1 << (weight_levels + rank_level))
        cell_seeds = _random_at_index(
            seeds[regions], (offsets << _LEVEL_BITS) | rank_level
        )
        cell_indices, offsets = expand_counts(
            poisson_table[(cell_seeds >> np.uint64(48)).view(np.int64)]
        )
        darts = _random_at_index(cell_seeds[cell_indices], offsets)
        regions = regions[cell_indices]

        is_hit = darts.astype(np.uint32) < coverage[regions] * 2.0**32
        darts, regions = darts[is_hit], regions[is_hit]
        coordinates = (
            (darts >> np.uint64(32)) * np.uint64(num_hashes) >> np.uint64(32)
        ).view(np.int64)
        ranks = np.uint64(rank_level << (64 - _LEVEL_BITS)) | (
            splitmix64_mix(darts) >> np.uint64(_LEVEL_BITS)
        )
        np.minimum.at(
            min_ranks.reshape(-1), set_ids[regions] * num_hashes + coordinates, ranks
        )

        is_incomplete = (min_ranks == EMPTY_RANK).any(axis=1)[set_ids]
        set_ids, seeds, weight_levels, coverage = (
            values[is_incomplete]
            for values in (set_ids, seeds, weight_levels, coverage)
        )
        rank_level += 1
    return min_ranks


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per signature and band. Signatures that match across a whole band share its key."""
    return (
        splitmix64_mix(signatures)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2, dtype=np.uint64)
        .view(np.int64)
    )
