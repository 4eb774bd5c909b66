"""Generate fill-in-the-middle (FIM) training examples (Bavarian et al., 2022) using in-place byte rotation.

Inserting sentinels at the split points produces three blocks: prefix, middle and suffix, each starting with its
sentinel. A single rotation, implemented as three reversals, then produces either the PSM or the SPM format, and
the inverse rotation undoes it. No shuffle is required.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.expressions import or_empty, with_computed_columns
from wardlens.llm.frames import PassthroughFrame

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
_BYTES_PER_STEP = 64 << 10


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``percent`` of documents are transformed, and ``suffix_first_percent`` of those use SPM format."""

    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    prefix_sentinel: str = "<P>"
    middle_sentinel: str = "<M>"
    suffix_sentinel: str = "<S>"

    def __post_init__(self):
        has_nested = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if has_nested or any(
            right.startswith(left[offset:])
            for left, right in pairs
            for offset in range(1, len(left))
        ):
            raise ValueError(
                "Sentinels that contain or overlap each other could not be found again."
            )

    @property
    def sentinels(self) -> list[bytes]:
        """The prefix, middle and suffix sentinels, encoded as UTF-8."""
        return [
            self.prefix_sentinel.encode(),
            self.middle_sentinel.encode(),
            self.suffix_sentinel.encode(),
        ]


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Split each text at two random code point offsets and move the middle segment to the end. Adds:

    - ``form``: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``;
    - ``output``: the three segments in that order, each preceded by its sentinel, or the original text if plain;
    - ``prefix_chars`` and ``middle_chars``: segment lengths in code points, or null if plain.

    Random values are the first four 32-bit words of the SHA-256 of ``<seed>:<doc_id>``, so results are
    reproducible on any cluster; change the seed to generate examples for another epoch. Texts that contain a
    sentinel stay plain, as do empty and null texts, whose output is empty. The split points may coincide, leaving
    a segment empty. Texts are never truncated. A null ID is hashed as an empty string, and duplicate rows get
    identical results. Other columns are preserved unless an output column has the same name. Empty input
    produces empty output.
    """
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    text, form = or_empty("text"), F.col("form")
    split_rand_a, split_rand_b, sample_rand, form_rand = (
        F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")
        for k in range(4)
    )
    split_points = split_rand_a % F.col("n_cuts"), split_rand_b % F.col("n_cuts")
    is_ineligible = reduce(
        operator.or_,
        (text.contains(sentinel.decode()) for sentinel in config.sentinels),
        text == "",
    )
    with_splits = with_computed_columns(
        passthrough.rows,
        digest=F.sha2(
            F.concat(
                F.lit(f"{config.seed}:"), or_empty(F.col("doc_id").cast("string"))
            ),
            256,
        ),
        n_cuts=F.length(text).cast("long") + 1,
        form=F.when(is_ineligible | (sample_rand % 100 >= config.percent), PLAIN)
        .when(form_rand % 100 < config.suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST),
        prefix_chars=F.when(form != PLAIN, F.least(*split_points)),
        middle_chars=F.greatest(*split_points) - F.col("prefix_chars"),
    )
    output = _in_place(
        rearrange, config, text, form, F.col("prefix_chars"), F.col("middle_chars")
    )
    return passthrough.restore(
        with_splits.withColumn("output", output),
        "form",
        "prefix_chars",
        "middle_chars",
        "output",
    )


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Recover the exact original text from the ``output`` and ``form`` produced by ``fill_in_middle``."""
    return _in_place(restore, config, or_empty(output), form)


def _in_place(
    transform: Callable, config: InfillingConfig, text: Column, *arg_cols: Column
) -> Column:
    @F.arrow_udf("binary")
    def transform_batch(*columns: pa.Array) -> pa.Array:
        buffers = [bytearray(content) for content in columns[0].to_pylist()]
        sentinels = config.sentinels
        for buffer, *values in zip(
            buffers, *(column.to_pylist() for column in columns[1:])
        ):
            transform(buffer, sentinels, *values)
        return pa.array(buffers, pa.binary())

    return transform_batch(text.cast("binary"), *arg_cols).cast("string")


def rearrange(
    text: bytearray,
    sentinels: list[bytes],
    form: str,
    prefix_chars: int,
    middle_chars: int,
) -> None:
    """Convert UTF-8 text to the given FIM format in place."""
    if form == PLAIN:
        return
    middle_start = _skip_characters(text, 0, prefix_chars)
    suffix_start = _skip_characters(text, middle_start, middle_chars)
    for offset, sentinel in zip((suffix_start, middle_start, 0), reversed(sentinels)):
        text[offset:offset] = sentinel
    middle_start = middle_start + len(sentinels[0])
    suffix_start = suffix_start + len(sentinels[0]) + len(sentinels[1])
    rotate(text, middle_start if form == PREFIX_FIRST else 0, suffix_start, len(text))


def restore(output: bytearray, sentinels: list[bytes], form: str) -> None:
    """Convert FIM output back to the original text in place."""
    if form not in (PREFIX_FIRST, SUFFIX_FIRST):
        return
    prefix_start, middle_start, suffix_start = map(output.index, sentinels)
    rotate(
        output,
        suffix_start,
        middle_start if form == PREFIX_FIRST else prefix_start,
        len(output),
    )
    for sentinel in reversed(sentinels):
        offset = output.index(sentinel)
        del output[offset : offset + len(sentinel)]


def rotate(buffer: bytearray, start: int, pivot: int, end: int) -> None:
    """Swap ``buffer[start:pivot]`` and ``buffer[pivot:end]`` in place."""
    _reverse(buffer, start, pivot)
    _reverse(buffer, pivot, end)
    _reverse(buffer, start, end)


def _reverse(buffer: bytearray, start: int, end: int) -> None:
    """Reverse ``buffer[start:end]`` in place by swapping chunks of bounded size from both ends."""
    while size := min((end - start) // 2, _BYTES_PER_STEP):
        head = slice(start, start + size)
        tail = slice(end - size, end)
        buffer[head], buffer[tail] = buffer[tail][::-1], buffer[head][::-1]
        start, end = start + size, end - size


def _skip_characters(text: bytearray, start: int, count: int) -> int:
    """Return the byte offset ``count`` code points after ``start``."""
    for offset in range(start, len(text), _BYTES_PER_STEP):
        chunk = np.frombuffer(text[offset : offset + _BYTES_PER_STEP], np.uint8)
        char_starts = np.flatnonzero((chunk & 0xC0) != 0x80)
        if count < len(char_starts):
            return offset + int(char_starts[count])
        count -= len(char_starts)
    return len(text)
