"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) for detecting duplicate keys.

The sketch width scales with the corpus, so the full sketch does not fit in one task. Each block touches few
counters and stores them sparsely. The per-block sketches are summed with a butterfly allreduce (Zhao and Canny,
2014): at each hop, a node splits its sketch into a bounded number of slices and merges the slices it receives,
until each node holds one range of the merged sketch. The merged counters are then sent back along the same
routes to the blocks that contributed to them.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from wardlens.functions.hashing import hash64
from wardlens.functions.runs import is_run_start

SKETCH_DEPTH = 2
_MESSAGE_SCHEMA = "receiver int, sender int, data binary"


@dataclass(frozen=True)
class Sketch:
    """A sparse sketch: ``cells`` holds the sorted indices of nonzero counters, and ``repeated`` flags those above 1."""

    cells: np.ndarray
    repeated: np.ndarray

    @staticmethod
    def cells_of(keys: np.ndarray, width: int) -> np.ndarray:
        """Return each key's cell index in each of the ``SKETCH_DEPTH`` interleaved rows of ``width`` counters."""
        return np.stack(
            [
                (hash64(row, keys) % np.uint64(width)).view(np.int64) * SKETCH_DEPTH
                + row
                for row in range(SKETCH_DEPTH)
            ]
        )

    @classmethod
    def of(cls, keys: np.ndarray, width: int) -> Self:
        """Build a sketch that counts the given keys."""
        return cls._summed(2 * cls.cells_of(keys, width).ravel())

    @classmethod
    def merge(cls, sketches: Iterable[Self]) -> Self:
        """Merge sketches by summing their counters."""
        return cls._summed(
            np.concatenate([2 * sketch.cells + sketch.repeated for sketch in sketches])
        )

    @classmethod
    def _summed(cls, counters: np.ndarray) -> Self:
        counters.sort()
        run_starts = np.flatnonzero(is_run_start(counters >> 1))
        return cls(
            counters[run_starts] >> 1,
            (counters[run_starts] % 2 == 1)
            | (np.diff(run_starts, append=len(counters)) > 1),
        )

    def pack(self, start: int, end: int) -> bytes:
        """Serialize a slice of the counters with delta encoding. Deltas are small, so their high bytes compress well."""
        deltas = np.diff(
            2 * self.cells[start:end] + self.repeated[start:end], prepend=0
        )
        return zstandard.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)

    @classmethod
    def unpack(cls, data: bytes) -> Self:
        """Deserialize a sketch from the output of ``pack``."""
        counters = (
            np.frombuffer(zstandard.decompress(data), np.uint8)
            .reshape(8, -1)
            .T.copy()
            .view(np.int64)
            .cumsum()
        )
        return cls(counters >> 1, counters % 2 == 1)


@dataclass(frozen=True)
class ButterflyNetwork:
    """Merges sketches of ``width`` counters per row across ``fan ** hops`` nodes. Node ``n`` starts with block ``n``."""

    hops: int
    fan: int
    width: int

    @property
    def nodes(self) -> int:
        """The number of nodes, which is also the number of blocks and of ranges in the merged sketch."""
        return self.fan**self.hops

    def by_node(self, rows: DataFrame, node_col: str) -> GroupedData:
        """Group rows by node, using as many partitions as nodes so that parallelism scales with the corpus."""
        return rows.repartition(self.nodes, node_col).groupBy(node_col)

    def merged_counters(
        self, blocks: GroupedData, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> GroupedData:
        """Build and merge the per-block sketches, and return the replies that each block passes to ``estimate``."""

        def sketch_block(group_key: tuple, block: pa.Table) -> pa.Table:
            return self._scatter(
                group_key[0].as_py(), Sketch.of(extract_keys(block), self.width), 0
            )

        def make_relay(hop: int) -> Callable:
            return lambda group_key, inbox: self._scatter(
                group_key[0].as_py(), Sketch.merge(_unpack_sketches(inbox)), hop
            )

        def build_last_hop_replies(inbox: pa.Table) -> pa.Table:
            return _build_replies(inbox, None)

        inboxes = [
            self.by_node(blocks.applyInArrow(sketch_block, _MESSAGE_SCHEMA), "receiver")
        ]
        for hop in range(1, self.hops):
            inboxes.append(
                self.by_node(
                    inboxes[-1].applyInArrow(make_relay(hop), _MESSAGE_SCHEMA),
                    "receiver",
                )
            )
        answers = self.by_node(
            inboxes.pop().applyInArrow(build_last_hop_replies, _MESSAGE_SCHEMA),
            "receiver",
        )
        for inbox in reversed(inboxes):
            answers = self.by_node(
                inbox.cogroup(answers).applyInArrow(_build_replies, _MESSAGE_SCHEMA),
                "receiver",
            )
        return answers

    def estimate(self, keys: np.ndarray, answers: pa.Table) -> np.ndarray:
        """Flag the keys in a block that may be duplicates. False positives are possible; false negatives are not."""
        _, inverse_indices = np.unique(
            Sketch.cells_of(keys, self.width), return_inverse=True
        )
        return _gather_duplicate_flags(answers)[inverse_indices].all(axis=0)

    def _scatter(self, node: int, sketch: Sketch, hop: int) -> pa.Table:
        """Split a node's sketch into ``fan`` slices and build a message for each.

        The leading base-``fan`` digits of a node ID identify the counter range it holds. Each slice's receiver
        is that ID with the next digit replaced by the slice index.
        """
        stride = self.fan ** (self.hops - hop - 1)
        cells_per_node = -(-SKETCH_DEPTH * self.width // self.nodes)
        node_bounds = (
            node - node % (stride * self.fan) + stride * np.arange(self.fan + 1)
        )
        slices = [
            sketch.pack(*bounds)
            for bounds in pairwise(
                np.searchsorted(sketch.cells, node_bounds * cells_per_node)
            )
        ]
        routing = {
            "receiver": node_bounds[:-1] + node % stride,
            "sender": np.full(self.fan, node),
        }
        return pa.table(
            {name: node_ids.astype(np.int32) for name, node_ids in routing.items()}
            | {"data": slices}
        )


def _unpack_sketches(inbox: pa.Table) -> list[Sketch]:
    return [Sketch.unpack(data.as_buffer()) for data in inbox["data"]]


def _gather_duplicate_flags(answers: pa.Table) -> np.ndarray:
    """Return whether the merged count is at least 2 for each counter that a node sent, in order."""
    chunks = (
        zstandard.decompress(data.as_buffer())
        for data in answers.sort_by("sender")["data"]
    )
    return np.frombuffer(b"".join(chunks), bool)


def _build_replies(inbox: pa.Table, answers: pa.Table | None) -> pa.Table:
    """Reply to each slice with duplicate flags, taken from ``answers`` or, at the last hop, from the merged slices."""
    slices = _unpack_sketches(inbox)
    merged = Sketch.merge(slices)
    duplicate_cells = np.append(
        merged.cells[
            merged.repeated if answers is None else _gather_duplicate_flags(answers)
        ],
        -1,
    )
    flags = (
        duplicate_cells[np.searchsorted(duplicate_cells[:-1], sketch.cells)]
        == sketch.cells
        for sketch in slices
    )
    data = [zstandard.compress(slice_flags.tobytes(), 1) for slice_flags in flags]
    return pa.table(
        {"receiver": inbox["sender"], "sender": inbox["receiver"], "data": data}
    )
