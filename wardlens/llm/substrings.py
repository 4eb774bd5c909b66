"""Substring deduplication with a count-min sketch prefilter.

1. Documents are hash-partitioned into blocks of a fixed target size. Each block counts its windows in a sketch,
   and the sketches are merged. The sketch width scales with the corpus to keep the error rate constant. The
   sketch never underestimates.
2. Only candidate repeats are grouped by their exact words, which identifies the false positives. Consecutive
   windows are shuffled as a single run of words, with content-defined boundaries so that equal texts split the
   same way. A duplicate run confirms all its windows at once, so only the rest are exploded into windows.
3. The words covered by the confirmed repeats are removed.

A very frequent passage costs each block only a few counters, and is grouped by partial aggregation.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.runs import is_run_start, expand_counts
from wardlens.llm.count_min import ButterflyNetwork
from wardlens.llm.expressions import let, index_range
from wardlens.llm.frames import PassthroughFrame, with_ordinal
from wardlens.llm.ranges import plan_hops
from wardlens.llm.thrift import materialize
from wardlens.llm.words import (
    Words,
    split_batches_by_size,
    find_minimizers,
    split_words,
)

_BYTES_PER_ROW, _BYTES_PER_WORD = 64, 6
_TEXT_BYTES_PER_BATCH = 1 << 20
_ANCHOR_WORDS = 3

_WINDOW_RUN_SCHEMA = "ordinal long, first long, windows long, anchor long, words binary"
_RESULT_SCHEMA = "clean_text string, removed array<struct<start: long, end: long>>, n_words long, n_removed long"


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 50,
    counters_per_window: float = 32,
    block_bytes: int = 6 << 20,
    fan_out: int = 256,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including those within a single document, and repeats are detected on the
    original input. Adds ``clean_text`` (words are removed with their trailing whitespace), ``removed``
    (zero-based, half-open ranges of word indices), ``n_words`` and ``n_removed``. Hash collisions cannot affect
    the result, and the other parameters only affect performance; ``fan_out`` limits the messages per task.

    Null text has no words and stays null, and text shorter than the window is unchanged. Text is never
    truncated. Every row is treated as a document, even with a null or duplicate id, so duplicate rows count as
    repeats of each other. Other columns are preserved unless an output column has the same name. Empty input
    returns an empty DataFrame.
    """
    if window < 1 or fan_out < 2:
        raise ValueError(
            "A window has one word or more, and a task sends two messages or more."
        )
    spark = docs.sparkSession
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    rows = with_ordinal(passthrough.rows)
    total_bytes = (
        rows.agg(
            F.sum(F.zeroifnull(F.octet_length("text")).cast("long") + _BYTES_PER_ROW)
        ).first()[0]
        or 1
    )
    sketch_width = math.ceil(counters_per_window * total_bytes / _BYTES_PER_WORD)
    network = ButterflyNetwork(
        *plan_hops(math.ceil(total_bytes / block_bytes), fan_out), sketch_width
    )

    def build_marks() -> DataFrame:
        runs_df = materialize(
            spark,
            lambda: _find_candidate_repeats(rows, window, network),
            "estimated-repeats",
        )
        false_positives_df = _find_false_positives(runs_df, window).withColumns(
            {"windows": F.lit(1), "sign": F.lit(-1)}
        )
        marks_df = (
            runs_df.withColumn("sign", F.lit(1))
            .select(false_positives_df.columns)
            .unionByName(false_positives_df)
        )
        return marks_df.groupBy("ordinal").agg(
            F.collect_list(F.struct("first", "windows", "sign")).alias("marks")
        )

    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    marked_df = rows.join(
        materialize(spark, build_marks, "repeated-windows"), "ordinal", "left"
    ).select(*rows.columns, "marks")
    cleaned_df = marked_df.mapInArrow(
        lambda batches: _remove_marked_windows(batches, window),
        StructType([*rows.schema, *result_schema]),
    )
    return passthrough.restore(cleaned_df, *result_schema.names)


def _find_candidate_repeats(
    rows: DataFrame, window: int, network: ButterflyNetwork
) -> DataFrame:
    """Return runs of windows that the merged sketch flags as repeated, in ``_WINDOW_RUN_SCHEMA``.

    Both passes reuse the same shuffle.
    """
    block_id = (
        F.pmod(F.xxhash64("ordinal"), F.lit(network.nodes)).cast("int").alias("block")
    )
    blocks = network.by_node(rows.select(block_id, "ordinal", "text"), "block")

    def hash_windows(texts: pa.Table) -> np.ndarray:
        words = split_words(texts["text"])
        return _hashes(words, _get_window_starts(words, window), window)

    def select_candidates(texts: pa.Table, counters: pa.Table) -> pa.Table:
        words = split_words(texts["text"])
        begins = _get_window_starts(words, window)
        begins = begins[network.estimate(_hashes(words, begins, window), counters)]
        return _build_window_runs(texts["ordinal"].to_numpy(), words, begins, window)

    return blocks.cogroup(network.merged_counters(blocks, hash_windows)).applyInArrow(
        select_candidates, _WINDOW_RUN_SCHEMA
    )


def _get_window_starts(words: Words, window: int) -> np.ndarray:
    doc_indices, offsets = expand_counts(np.maximum(words.counts - window + 1, 0))
    return words.first[doc_indices] + offsets


def _hashes(words: Words, begins: np.ndarray, length: int) -> np.ndarray:
    return words.sequence_hashes(begins, begins + length)[0]


def _build_window_runs(
    ordinals: np.ndarray, words: Words, begins: np.ndarray, window: int
) -> pa.Table:
    """Group consecutive windows into runs that share an ``anchor``, their minimizer (lowest n-gram hash)."""
    ngram_size = min(_ANCHOR_WORDS, window)
    hashes = _hashes(words, np.arange(len(words.starts) - ngram_size + 1), ngram_size)
    anchors = find_minimizers(hashes, window - ngram_size + 1)[begins]
    run_offsets = np.flatnonzero(is_run_start(anchors, begins - np.arange(len(begins))))
    run_starts = begins[run_offsets]
    counts = np.diff(run_offsets, append=len(begins))
    doc_indices = np.searchsorted(words.first, run_starts, side="right") - 1
    data = words.data.tobytes()
    spans = zip(words.starts[run_starts], words.ends[run_starts + counts + window - 2])
    run_texts = pa.array(
        [b" ".join(data[start:end].split()) for start, end in spans], pa.binary()
    )
    position_cols = {
        "ordinal": ordinals[doc_indices],
        "first": run_starts - words.first[doc_indices],
        "windows": counts,
    }
    return pa.table(
        position_cols
        | {"anchor": hashes[anchors[run_offsets]].view(np.int64), "words": run_texts}
    )


def _find_false_positives(runs_df: DataFrame, window: int) -> DataFrame:
    """Return ``ordinal`` and ``first`` for candidate windows that occur only once.

    Equal windows share an anchor, so only anchors that have a unique run need to be checked.
    """

    def count_occurrences(rows: DataFrame, *keys: str) -> DataFrame:
        # The position is only used for groups with a single occurrence.
        position_aggs = (F.min(name).alias(name) for name in ("ordinal", "first"))
        return rows.groupBy(*keys).agg(F.sum("copies").alias("copies"), *position_aggs)

    def build_window_texts(words: Column) -> Column:
        starts = index_range(F.size(words) - window + 1)
        return F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(words, start + 1, window))
        )

    is_unique = F.col("copies") == 1
    occurrences_df = runs_df.withColumn("copies", F.lit(1))
    distinct_df = materialize(
        runs_df.sparkSession,
        lambda: count_occurrences(occurrences_df, "anchor", "words"),
        "distinct-stretches",
    )
    unresolved_df = distinct_df.join(
        distinct_df.filter(is_unique).select("anchor").distinct(), "anchor", "semi"
    )
    exploded = F.posexplode(
        let(F.split(F.col("words").cast("string"), " "), build_window_texts)
    ).alias("offset", "text")
    windows_df = unresolved_df.select(
        "copies", "ordinal", "first", exploded
    ).withColumn("first", F.col("first") + F.col("offset"))
    return (
        count_occurrences(windows_df, "text")
        .filter(is_unique)
        .select("ordinal", "first")
    )


def _remove_marked_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _TEXT_BYTES_PER_BATCH):
        words = split_words(batch["text"])
        run_starts, counts, signs = (
            field.to_numpy() for field in batch["marks"].flatten().flatten()
        )
        run_starts = run_starts + np.repeat(
            words.first[:-1], batch["marks"].value_lengths().fill_null(0).to_numpy()
        )
        deltas = np.bincount(
            np.append(run_starts, run_starts + counts), np.append(signs, -signs)
        )
        result_cols = _build_cleaned_columns(
            words, np.flatnonzero(deltas.cumsum()), window, batch["text"].is_valid()
        )
        yield pa.record_batch(
            dict(zip(batch.column_names[:-1], batch.columns)) | result_cols
        )


def _build_cleaned_columns(
    words: Words, begins: np.ndarray, window: int, has_text: pa.Array
) -> dict[str, pa.Array]:
    doc_indices = np.searchsorted(words.first, begins, side="right") - 1
    is_span_start = is_run_start(doc_indices) | (np.diff(begins, prepend=0) > window)
    doc_indices = doc_indices[is_span_start]
    starts = begins[is_span_start]
    ends = begins[np.roll(is_span_start, -1)] + window

    text_ends = words.text_starts[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[doc_indices]
    )
    byte_spans = np.column_stack([byte_starts, byte_ends])
    span_offsets = np.searchsorted(doc_indices, np.arange(len(has_text) + 1))

    def build_clean_text(row: int) -> bytes:
        bounds = [
            words.text_starts[row],
            *byte_spans[span_offsets[row] : span_offsets[row + 1]].ravel(),
            text_ends[row],
        ]
        return b"".join(
            words.data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    texts = [
        build_clean_text(row) if is_valid else None
        for row, is_valid in enumerate(has_text.to_pylist())
    ]
    doc_starts = words.first[doc_indices]
    word_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return {
        "clean_text": pa.array(texts, pa.binary()).view(pa.string()),
        "removed": pa.ListArray.from_arrays(
            pa.array(span_offsets, pa.int32()), word_spans
        ),
        "n_words": words.counts,
        "n_removed": np.bincount(doc_indices, ends - starts, len(has_text)).astype(
            np.int64
        ),
    }
