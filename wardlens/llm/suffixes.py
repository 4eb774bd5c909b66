"""Sparse suffix array records and repeat detection within a sorted bucket.

A window is any substring of the length being deduplicated. Its anchor is its minimizer: the position of the
byte n-gram with the lowest hash (Roberts et al., 2004). The anchor depends only on the window's content, so equal
windows have anchors at the same offset, and dozens of consecutive windows share an anchor. Only suffixes that start
at anchors are sorted. Each represents all the windows of its anchor and stores only the bytes they cover.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wardlens.functions.hashing import splitmix64_mix
from wardlens.functions.runs import is_run_start, to_blobs
from wardlens.llm.multikey import common_prefix_length, multikey_argsort
from wardlens.llm.words import split_batches_by_size, concat_text_bytes, find_minimizers

FINDINGS_SCHEMA = "ordinal long, start long, end long, window binary"

_TEXT_BYTES_PER_BATCH = 64 << 10
_SUFFIX_BYTES_PER_LOAD = 16 << 20
_SIGN_BIT = np.uint64(1 << 63)


def _get_anchor_length(length: int) -> int:
    return min(16, (length + 1) // 2)


def _build_record_dtype(length: int) -> np.dtype:
    """Build a dtype that sorts bytewise by the bytes from the anchor on, the reversed bytes before it, then position."""
    after_fields = [("after", np.uint8, (length,)), ("n_after", ">u2")]
    before_fields = [
        ("before", np.uint8, (length - _get_anchor_length(length),)),
        ("n_before", ">u2"),
    ]
    return np.dtype(
        [*after_fields, *before_fields, ("ordinal", ">u8"), ("anchor", ">u4")]
    )


@dataclass(frozen=True)
class Suffixes:
    """Anchored suffixes for windows of ``length`` bytes, one per row of the byte matrix ``raw``."""

    length: int
    raw: np.ndarray

    @classmethod
    def load(cls, length: int, segments: Iterable[pa.RecordBatch]) -> Iterator[Self]:
        """Yield batches of suffixes extracted from text segments.

        Each ``text`` must contain at least one window, and starts at ``offset`` in document ``ordinal``.
        """
        buffer, buffered_bytes = [], 0
        for batch in split_batches_by_size(segments, _TEXT_BYTES_PER_BATCH):
            buffer.append(_extract_suffixes(batch, length))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= _SUFFIX_BYTES_PER_LOAD:
                yield cls.merge(length, buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield cls.merge(length, buffer)

    @classmethod
    def merge(cls, length: int, chunks: list[np.ndarray]) -> Self:
        """Concatenate chunks of raw records into one instance."""
        return cls(length, np.concatenate(chunks))

    def keys(self) -> np.ndarray:
        """Return whole records as sort keys. The trailing position lets equal suffixes be split across buckets."""
        return self.raw

    def parcel(self, selection: np.ndarray) -> np.ndarray:
        """Return the selected raw records as a shuffle payload."""
        return self.raw[selection]

    def take(self, selection: np.ndarray) -> Self:
        """Return the suffixes selected by a mask or index array, in selection order."""
        return Suffixes(self.length, self.raw[selection])

    def __len__(self) -> int:
        return len(self.raw)

    def __getitem__(self, field: str) -> np.ndarray:
        values = self.raw.view(_build_record_dtype(self.length))[:, 0][field]
        if field == "ordinal":
            return (values ^ _SIGN_BIT).view(np.int64)
        return values if values.ndim > 1 else values.astype(np.int64)

    def between(self, start_field: str, end_field: str) -> np.ndarray:
        """Return the raw bytes from ``start_field`` up to but excluding ``end_field``."""
        fields = _build_record_dtype(self.length).fields
        return self.raw[:, fields[start_field][1] : fields[end_field][1]]

    def shared_with_previous(self, side: str) -> np.ndarray:
        """Return the longest common prefix (LCP) array of the bytes ``after`` or ``before`` the anchors."""
        text, sizes = self[side], self[f"n_{side}"]
        lcp = np.minimum(
            common_prefix_length(text[1:], text[:-1]), np.minimum(sizes[1:], sizes[:-1])
        )
        return np.append(0, lcp)[: len(self)]

    def shared_with_any(self, others: Self) -> np.ndarray:
        """Return each suffix's maximum LCP length with any suffix in ``others``, which should be small."""
        max_lcp = np.zeros(len(self), np.int64)
        for text, size in zip(others["after"], others["n_after"]):
            max_lcp = np.maximum(
                max_lcp, np.minimum(common_prefix_length(self["after"], text), size)
            )
        return np.minimum(max_lcp, self["n_after"])


def find_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor position of the window starting at each offset."""
    anchor_length = _get_anchor_length(length)
    n_ngrams = len(data) - anchor_length + 1
    ngrams_per_window = length - anchor_length + 1
    uint64_view = np.ndarray(
        n_ngrams + 8, "<u8", np.append(data, np.zeros(16, np.uint8)), strides=(1,)
    )
    first_mask, second_mask = (
        np.uint64((1 << 8 * n_bytes) - 1)
        for n_bytes in (min(anchor_length, 8), max(anchor_length - 8, 0))
    )
    return find_minimizers(
        splitmix64_mix(
            (uint64_view[:-8] & first_mask)
            + splitmix64_mix(uint64_view[8:] & second_mask)
        ),
        ngrams_per_window,
    )


def _extract_suffixes(segments: pa.RecordBatch, length: int) -> np.ndarray:
    data, bounds = concat_text_bytes(segments["text"], b"")
    window_anchors = find_anchors(data, length)
    run_bounds = np.union1d(
        np.flatnonzero(is_run_start(window_anchors)),
        np.append(bounds[:-1], bounds[1:] - length + 1),
    )
    segment_indices = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
    in_segment = run_bounds[:-1] + length <= bounds[segment_indices + 1]
    segment_indices = segment_indices[in_segment]
    first_starts = run_bounds[:-1][in_segment]
    last_starts = run_bounds[1:][in_segment] - 1
    anchors = window_anchors[first_starts]

    records = np.empty(len(anchors), _build_record_dtype(length))
    padded = np.pad(data, length)
    sides = (
        ("after", padded, anchors + length, last_starts + length - anchors),
        (
            "before",
            padded[::-1].copy(),
            len(data) + length - anchors,
            anchors - first_starts,
        ),
    )
    for side, source, starts, sizes in sides:
        width = records[side].shape[1]
        is_covered = (
            np.arange(width, dtype=np.uint16) < sizes.astype(np.uint16)[:, None]
        )
        records[side], records[f"n_{side}"] = (
            sliding_window_view(source, width)[starts] * is_covered,
            sizes,
        )
    records["ordinal"] = (
        segments["ordinal"].to_numpy()[segment_indices].view(np.uint64) ^ _SIGN_BIT
    )
    records["anchor"] = (
        segments["offset"].to_numpy()[segment_indices]
        + anchors
        - bounds[segment_indices]
    )
    return records.view(np.uint8).reshape(len(records), -1)


def find_repeats(bucket: Suffixes, splitters: np.ndarray) -> pa.Table:
    """Sort a bucket and return the spans of windows that also occur earlier in it, in ``FINDINGS_SCHEMA``.

    A window can only have a match in another bucket if its bytes from the anchor on are a prefix of one of the
    ``splitters`` bounding this bucket. The bucket's first occurrence of each such window is also returned, with
    its bytes in the ``window`` column.
    """
    length = bucket.length
    sorted_suffixes = bucket.take(multikey_argsort(bucket.raw))
    content = sorted_suffixes.between("after", "ordinal")
    is_duplicate = np.append(
        False, common_prefix_length(content[1:], content[:-1]) == content.shape[1]
    )
    duplicates = sorted_suffixes.take(is_duplicate)
    distinct = sorted_suffixes.take(~is_duplicate)
    full_matches = _build_span_table(
        duplicates["ordinal"],
        duplicates["anchor"] - duplicates["n_before"],
        duplicates["anchor"] + duplicates["n_after"],
    )

    lcp = distinct.shared_with_previous("after")
    splitter_lcp = distinct.shared_with_any(
        Suffixes(length, splitters.reshape(-1, bucket.raw.shape[1]))
    )
    max_lcp = np.maximum.reduce([lcp, np.roll(lcp, -1), splitter_lcp])
    may_repeat = max_lcp + distinct["n_before"] >= length
    partial_matches = _compare_windows(
        distinct.take(may_repeat), max_lcp[may_repeat], splitter_lcp[may_repeat]
    )
    return pa.concat_tables([full_matches, *partial_matches]).combine_chunks()


def _compare_windows(
    suffixes: Suffixes, max_lcp: np.ndarray, splitter_lcp: np.ndarray
) -> Iterator[pa.Table]:
    """Yield the windows that need a cross-bucket comparison, then the spans of repeated windows.

    Two windows are equal if they share an LCP interval in both the forward and the backward sort order.
    """
    length, count = suffixes.length, len(suffixes)
    ordinals = suffixes["ordinal"]
    anchors = suffixes["anchor"]
    n_before = suffixes["n_before"]
    backward_order = multikey_argsort(suffixes.between("before", "ordinal"))
    forward_lcp = suffixes.shared_with_previous("after")
    backward_lcp = suffixes.take(backward_order).shared_with_previous("before")
    backward_rank = np.argsort(backward_order)
    corpus_order = np.lexsort((anchors, ordinals))

    # The offset is the anchor's position within a window, i.e. the number of bytes before it.
    n_offsets = suffixes["before"].shape[1] + 1
    min_offset = (length - max_lcp)[corpus_order]
    max_offset = n_before[corpus_order]
    is_repeated = np.zeros((count, n_offsets), bool)
    for offset in range(n_offsets):
        candidates = corpus_order[(min_offset <= offset) & (offset <= max_offset)]
        forward_intervals = np.cumsum(forward_lcp < length - offset)
        backward_intervals = np.cumsum(backward_lcp < offset)
        group_keys = (
            forward_intervals[candidates] * (count + 1)
            + backward_intervals[backward_rank[candidates]]
        )
        first_indices = candidates[np.unique(group_keys, return_index=True)[1]]
        is_repeated[candidates, offset] = True
        is_repeated[first_indices, offset] = False
        if len(
            unresolved := first_indices[splitter_lcp[first_indices] >= length - offset]
        ):
            text = np.hstack(
                [
                    suffixes["before"][unresolved, :offset][:, ::-1],
                    suffixes["after"][unresolved, : length - offset],
                ]
            )
            starts = anchors[unresolved] - offset
            windows = to_blobs(text, np.arange(len(unresolved) + 1))
            yield pa.table(
                {
                    "ordinal": ordinals[unresolved],
                    "start": starts,
                    "end": starts + length,
                    "window": windows,
                }
            )

    suffix_indices, run_bounds = np.nonzero(
        np.diff(is_repeated, axis=1, prepend=False, append=False)
    )
    suffix_indices = suffix_indices[::2]
    yield _build_span_table(
        ordinals[suffix_indices],
        anchors[suffix_indices] - run_bounds[1::2] + 1,
        anchors[suffix_indices] - run_bounds[::2] + length,
    )


def _build_span_table(
    ordinals: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "ordinal": ordinals,
            "start": starts,
            "end": ends,
            "window": pa.nulls(len(ends), pa.binary()),
        }
    )
