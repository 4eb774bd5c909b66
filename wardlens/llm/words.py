"""Task-local, vectorized word splitting and word-sequence hashing for batches of texts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardlens.functions.hashing import splitmix64_mix

# One odd base for each 64-bit half of the 128-bit polynomial hash.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4B)
_BYTES_PER_ROW = 256
# Words longer than this are rare and are hashed individually.
_MAX_VECTORIZED_BYTES = 64


def find_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's minimum hash, comparing the high 32 bits. Ties go to the first."""
    index_mask = np.uint64((1 << 32) - 1)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & index_mask).view(np.int64)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of text, not counting each slice's first row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff(np.cumsum(sizes + _BYTES_PER_ROW) // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Text ``t`` is ``data[text_starts[t]:text_starts[t + 1] - 1]`` and contains the words from
    ``first[t]`` to ``first[t + 1]`` (exclusive). Word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def spell(self, indices: np.ndarray) -> Iterator[str]:
        """Yield the words at the given indices as decoded strings."""
        data = self.data.tobytes()
        for start, end in zip(
            self.starts[indices].tolist(), self.ends[indices].tolist()
        ):
            yield data[start:end].decode(errors="replace")

    def sequence_hashes(
        self, begin: np.ndarray, end: np.ndarray, halves: int = 1
    ) -> list[np.ndarray]:
        """Compute one or two independent 64-bit hashes for each word range ``[begin, end)``."""
        hashes = []
        for base, word_hashes in zip(_HASH_BASES, self.hashes(halves)):
            powers, inverse_powers = (
                np.cumprod(np.full(len(word_hashes), factor, np.uint64))
                for factor in (base, pow(base, -1, 1 << 64))
            )
            prefix_sums = np.cumulative_sum(word_hashes * powers, include_initial=True)
            hashes.append(
                splitmix64_mix(
                    (prefix_sums[end] - prefix_sums[begin]) * inverse_powers[begin]
                )
            )
        return hashes

    def hashes(self, halves: int = 1) -> list[np.ndarray]:
        """Compute one or two 64-bit hashes per word, mixing in its length and then eight bytes at a time."""
        seeds = _HASH_BASES[:halves]
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        masks = np.array(
            [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
        )
        lengths = self.ends - self.starts

        first_bytes = uint64_view[self.starts] & masks[np.minimum(lengths, 8)]
        hashes = [
            splitmix64_mix(lengths.view(np.uint64) * np.uint64(seed) + first_bytes)
            for seed in seeds
        ]
        offset, pending = 8, np.flatnonzero(lengths > 8)
        while len(pending) and offset < _MAX_VECTORIZED_BYTES:
            remaining_bytes = lengths[pending] - offset
            next_bytes = (
                uint64_view[self.starts[pending] + offset]
                & masks[np.minimum(remaining_bytes, 8)]
            )
            for word_hashes in hashes:
                word_hashes[pending] = splitmix64_mix(word_hashes[pending] + next_bytes)
            offset = offset + 8
            pending = pending[remaining_bytes > 8]
        for index in pending:
            for seed, word_hashes in zip(seeds, hashes):
                word_hashes[index] = xxhash.xxh3_64_intdigest(
                    self.data[self.starts[index] : self.ends[index]], seed
                )
        return hashes


def concat_text_bytes(
    texts: pa.Array | pa.ChunkedArray, terminator: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each followed by ``terminator``, and return the bytes and offsets. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    empty, separator = (
        pa.scalar(value, pa.large_binary()) for value in (b"", terminator)
    )
    _, offsets_buffer, data_buffer = pc.binary_join_element_wise(
        texts, empty, separator
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return np.frombuffer(data_buffer or b"", np.uint8, offsets[-1]), offsets


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split a batch of texts into words on ASCII whitespace. A null text has no words."""
    data, text_starts = concat_text_bytes(texts, b" ")
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(data, text_starts, np.searchsorted(starts, text_starts), starts, ends)
