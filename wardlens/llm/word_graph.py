"""Task-local phrase (n-gram) counting with a weighted de Bruijn graph over words.

An edge is a maximum-length phrase, weighted by its count. It connects its prefix node (all words but the last)
to its suffix node (all words but the first). Every occurrence of a node either continues along an edge or ends
a clause, so a node's count is its outgoing edge weight plus its clause-end count. Counts of shorter phrases are
derived in the same way from the phrases one word longer, and are never counted directly in the text.

Every node is prefixed with a label, such as a language, so each label has a separate graph.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from wardlens.functions.runs import (
    is_run_start,
    position_in_run,
    expand_counts,
    to_blobs,
)
from wardlens.llm.words import split_batches_by_size, concat_text_bytes, split_words

# Clause delimiters end both a clause and a word; word delimiters end only a word.
CLAUSE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"

GRAPH_SCHEMA = "words binary, paths binary, path_words binary, ends binary"
PHRASE_COUNT_SCHEMA = "label string, phrase string, length int, count long"

_TEXT_BYTES_PER_GRAPH = 4 << 20
# ID of the empty word, used to pad phrases that are shorter than an edge.
_EMPTY_WORD_ID = 0
_PATH_DTYPE = np.dtype([("label", np.int32), ("edges", np.int32), ("weight", np.int32)])


def _dictionary_encode(*words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary, with the empty word first, and the ID of each input word."""
    encoded = pa.concat_arrays([pa.array([b""]), *words]).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[1:]


def _serialize_words(words: pa.Array) -> bytes:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b" ")[
        0
    ].as_py()


def _deserialize_words(blobs: list[bytes]) -> pa.Array:
    return pc.split_pattern(pa.array(blobs, pa.binary()), b" ").flatten()


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes, in order of first occurrence."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _find_first_occurrences(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each code assigned by ``_factorize``."""
    return np.flatnonzero(is_run_start(np.maximum.accumulate(codes)))


def _factorize_rows(rows: np.ndarray, base: int) -> np.ndarray:
    """Like ``_factorize``, but for rows of non-negative integers less than ``base``."""
    keys = np.zeros(len(rows), np.int64)
    upper_bound = 1
    for column in rows.T:
        if upper_bound * base >= 1 << 63:
            keys, upper_bound = _factorize(keys), len(rows)
        keys = keys * base + column
        upper_bound = upper_bound * base
    return _factorize(keys)


def _sum_by_group(group_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    sums = np.zeros(group_ids.max() + 1, np.int64)
    np.add.at(sums, group_ids, weights.astype(np.int64))
    return sums


def build_graphs(
    texts: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield a compacted graph with ``order``-word edges for every few megabytes of ``label`` and ``text`` rows.

    Weights are additive, so the corpus graph is the sum of these graphs. Each label must be a single word.
    """
    for batch in split_batches_by_size(texts, _TEXT_BYTES_PER_GRAPH):
        vocab, labels, word_ids, remaining = _tokenize_clauses(batch)
        if len(word_ids):
            fields = {
                "words": _serialize_words(vocab),
                **_compact_paths(labels, word_ids, remaining, order, len(vocab)),
            }
            yield pa.record_batch(
                {
                    name: [zstandard.compress(bytes(value), 1)]
                    for name, value in fields.items()
                }
            )


def _tokenize_clauses(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and, per word, its label ID, word ID and words remaining in its clause (inclusive)."""
    data, text_offsets = concat_text_bytes(
        pc.ascii_lower(batch["text"]), CLAUSE_DELIMITERS[:1]
    )
    char_classes = np.zeros(256, np.uint8)
    char_classes[list(WORD_DELIMITERS)], char_classes[list(CLAUSE_DELIMITERS)] = 1, 2
    char_classes = char_classes[data]
    in_word = char_classes == 0
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    words = to_blobs(
        data[in_word], np.cumulative_sum(ends - starts, include_initial=True)
    )
    vocab, ids = _dictionary_encode(batch["label"].cast(pa.binary()), words)
    labels = np.repeat(
        ids[: len(batch)], np.diff(np.searchsorted(starts, text_offsets))
    )
    clause_ids = np.searchsorted(np.flatnonzero(char_classes == 2), starts)
    return (
        vocab,
        labels,
        ids[len(batch) :],
        position_in_run(is_run_start(clause_ids[::-1]))[::-1] + 1,
    )


def _compact_paths(
    labels: np.ndarray,
    word_ids: np.ndarray,
    remaining: np.ndarray,
    order: int,
    base: int,
) -> dict:
    """Return the non-branching ``paths``, their words, and the clause-ending nodes, each followed by its count.

    A path passes through nodes that have one incoming and one outgoing edge and neither start nor end a clause.
    Its edges therefore always occur together, so its words can be read from the text at the first occurrence of
    its first edge. A clause shorter than a node becomes an isolated node.
    """
    positions = np.flatnonzero((remaining >= order - 1) | np.roll(remaining == 1, 1))
    words_left = remaining[positions]
    padded = np.pad(word_ids, (0, order))
    nodes = np.column_stack(
        [
            labels[positions],
            *(padded[positions + k] * (k < words_left) for k in range(order - 1)),
        ]
    )
    node_ids = _factorize_rows(nodes, base)

    outgoing = np.flatnonzero(words_left >= order)
    terminal = np.flatnonzero(words_left < order)
    edge_ids = _factorize(node_ids[outgoing] * len(node_ids) + node_ids[outgoing + 1])
    sources = outgoing[_find_first_occurrences(edge_ids)]
    weights = np.bincount(edge_ids)
    is_non_branching = np.bincount(node_ids)[node_ids[sources]] == weights
    first_edges = np.flatnonzero(
        is_run_start(sources - np.arange(len(sources)), weights) | ~is_non_branching
    )
    starts = positions[sources[first_edges]]
    lengths = np.diff(first_edges, append=len(sources))
    path_ids, offsets = expand_counts(lengths + order - 1)

    end_ids = _factorize(node_ids[terminal])
    return {
        "paths": np.rec.fromarrays(
            [labels[starts], lengths, weights[first_edges]], _PATH_DTYPE
        ),
        "path_words": word_ids[starts[path_ids] + offsets],
        "ends": np.column_stack(
            [nodes[terminal[_find_first_occurrences(end_ids)]], np.bincount(end_ids)]
        ).astype(np.int32),
    }


@dataclass(frozen=True)
class Edges:
    """Weighted edges and clause ends. Each row of ``ids`` holds a label and words as indices into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    weights: np.ndarray

    @classmethod
    def load(cls, order: int, graphs: Iterable[pa.RecordBatch]) -> Iterator[Self]:
        """Expand serialized graphs into edges. Every suffix of a clause-ending node also counts as a clause end."""
        for graph in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in graphs
            for row in range(len(batch))
        ):
            fields = {
                name: zstandard.decompress(value) for name, value in graph.items()
            }
            vocab = _deserialize_words([fields["words"]])
            paths = np.frombuffer(fields["paths"], _PATH_DTYPE)
            word_ids, (path_ids, _) = np.frombuffer(
                fields["path_words"], np.int32
            ), expand_counts(paths["edges"])
            starts = np.arange(len(path_ids)) + path_ids * (order - 1)
            ids = [
                np.column_stack(
                    [
                        paths["label"][path_ids],
                        *(word_ids[starts + k] for k in range(order)),
                    ]
                )
            ]
            weights = [paths["weight"][path_ids]]

            clause_ends = np.frombuffer(fields["ends"], np.int32).reshape(-1, order + 1)
            for num_dropped in range(order - 1):
                longer_ends = clause_ends[
                    clause_ends[:, num_dropped + 1] != _EMPTY_WORD_ID
                ]
                suffixes = np.delete(
                    longer_ends[:, :-1], slice(1, num_dropped + 1), axis=1
                )
                if len(suffix_ids := _factorize_rows(suffixes, len(vocab))):
                    ids.append(
                        np.pad(
                            suffixes[_find_first_occurrences(suffix_ids)],
                            ((0, 0), (0, num_dropped + 1)),
                        )
                    )
                    weights.append(_sum_by_group(suffix_ids, longer_ends[:, -1]))
            yield cls(vocab, np.concatenate(ids), np.concatenate(weights))

    @classmethod
    def merge(cls, payloads: list[tuple[bytes, np.ndarray]]) -> Self:
        """Deserialize payloads produced by ``parcel`` and concatenate their edges under a shared vocabulary."""
        blobs, weights = zip(*payloads)
        vocab, ids = _dictionary_encode(_deserialize_words(blobs))
        return cls(
            vocab, ids.reshape(sum(map(len, weights)), -1), np.concatenate(weights)
        )

    def parcel(self, indices: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Serialize the selected edges as words and weights, so hash collisions cannot affect the counts."""
        weights = self.weights[indices]
        blob = _serialize_words(self.vocabulary.take(self.ids[indices].ravel()))
        return blob, weights.astype(np.min_scalar_type(weights.max()))

    def keys(self) -> np.ndarray:
        """Return sort keys made of concatenated word hashes, so edges with a common prefix sort together."""
        return self._hashes[self.ids].view(np.uint8)

    @cached_property
    def _hashes(self) -> np.ndarray:
        (hashes,) = split_words(self.vocabulary).hashes()
        return np.insert(hashes.astype(np.uint32), _EMPTY_WORD_ID, 0)

    def flows(self, boundaries: np.ndarray, min_count: int) -> pa.Table:
        """Count the phrases in one range partition of edges, returning a table with ``PHRASE_COUNT_SCHEMA``.

        Includes phrases that reach ``min_count``, plus partial counts of all phrases that may span a partition
        boundary. The count of the empty phrase is the label's total word count.
        """
        levels = []
        phrase_ids = np.zeros(len(self.ids), np.int64)
        for word_ids in self.ids.T:
            prefix_ids = phrase_ids
            phrase_ids = _factorize(phrase_ids * len(self.vocabulary) + word_ids)
            rows = _find_first_occurrences(phrase_ids)
            levels.append((rows, prefix_ids[rows]))

        keys = self._hashes[self.ids]
        on_boundary = np.zeros(self.ids.shape, bool)
        for boundary in boundaries:
            on_boundary |= np.logical_and.accumulate(
                keys == boundary.view(np.uint32), axis=1
            )

        tables = []
        counts = _sum_by_group(phrase_ids, self.weights)
        for length, (rows, prefix_ids) in reversed(list(enumerate(levels))):
            # Padded rows are not emitted: they only contribute clause-end counts to their prefix.
            mask = (self.ids[rows, length] != _EMPTY_WORD_ID) & (
                (counts >= min_count) | on_boundary[rows, length]
            )
            tables.append(
                self._phrases(rows[mask], length).append_column(
                    "count", pa.array(counts[mask])
                )
            )
            counts = _sum_by_group(prefix_ids, counts)
        return pa.concat_tables(tables)

    def _phrases(self, rows: np.ndarray, length: int) -> pa.Table:
        vocab = self.vocabulary.view(pa.string())
        words = vocab.take(self.ids[rows, 1 : length + 1].ravel())
        phrases = pc.binary_join(
            pa.ListArray.from_arrays(np.arange(len(rows) + 1) * length, words), " "
        )
        lengths = np.full(len(rows), length, np.int32)
        return pa.table(
            {
                "label": vocab.take(self.ids[rows, 0]),
                "phrase": phrases,
                "length": lengths,
            }
        )
