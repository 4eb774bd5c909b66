"""Exact byte-level substring deduplication with a distributed suffix array (Lee et al., 2022).

1. Suffixes are range-partitioned into buckets by their leading bytes, using sampled splitters (``ranges``).
2. Each bucket is sorted with multikey quicksort, and common prefixes identify the repeats in it (``suffixes``).
3. Substrings that may have matches across a bucket boundary are compared with those of the other buckets.

All comparisons use the raw bytes. A very frequent passage is spread over as many buckets as needed, and each
bucket emits it only once for the cross-bucket comparison.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.expressions import merge_spans, or_empty, total, with_computed_columns
from wardlens.llm.frames import PassthroughFrame, with_ordinal
from wardlens.llm.ranges import RangePartitioner, apply_in_ranges
from wardlens.llm.suffixes import FINDINGS_SCHEMA, Suffixes, find_repeats
from wardlens.llm.thrift import materialize

MAX_LENGTH = (1 << 16) - 1
DEFAULT_PARTITIONER = RangePartitioner(records=120_000)
_WINDOWS_PER_SEGMENT = 64 << 10


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    partitioner: RangePartitioner = DEFAULT_PARTITIONER,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    An earlier occurrence is in a document with a lower id, or at a lower offset in the same document, and may
    overlap. Substrings never span documents, and repeats are detected on the original input. ``partitioner``
    only affects performance. Adds:

    - ``removed``, the maximal spans of removed bytes, with zero-based ``start`` and exclusive ``end``;
    - ``n_bytes`` and ``n_removed``;
    - ``kept_bytes``, the remaining bytes, and ``clean_text``, the same without partial UTF-8 characters.

    Null text has no bytes and a null ``clean_text``; text shorter than ``length`` is unchanged. Text is never
    truncated. Every row is treated as a document: null ids sort last, duplicate ids are ordered by the SHA-256
    of their text, and among identical rows one counts as the first. Other columns are preserved unless an
    output column has the same name. Empty input returns an empty DataFrame.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"A string has from 1 to {MAX_LENGTH:,} bytes.")
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    rows = with_ordinal(passthrough.rows)
    span = F.struct("start", "end")
    spans_df = (
        _find_repeated_spans(rows, length, partitioner)
        .groupBy("ordinal")
        .agg(F.collect_list(span).alias("spans"))
    )

    text_bytes = or_empty("text").cast("binary")
    removed_spans = F.col("removed")
    marked_df = with_computed_columns(
        rows.join(spans_df, "ordinal", "left"), removed=merge_spans(F.col("spans"))
    )
    retained_slices = _extract_retained_slices(text_bytes, removed_spans)
    clean_text = F.concat_ws(
        "",
        F.transform(
            retained_slices, lambda part: F.btrim(F.make_valid_utf8(part), F.lit("�"))
        ),
    )
    result_cols = {
        "removed": removed_spans,
        "n_bytes": F.length(text_bytes).cast("long"),
        "n_removed": total(
            F.transform(removed_spans, lambda run: run["end"] - run["start"])
        ),
        "kept_bytes": F.concat_ws("", retained_slices).cast("binary"),
        "clean_text": F.when(F.size(removed_spans) > 0, clean_text).otherwise(
            F.col("text")
        ),
    }
    return passthrough.restore(marked_df.withColumns(result_cols), *result_cols)


def _find_repeated_spans(
    rows: DataFrame, length: int, partitioner: RangePartitioner
) -> DataFrame:
    """Return ``ordinal``, ``start`` and ``end`` for runs of consecutive windows that also occur earlier."""
    load = partial(Suffixes.load, length)
    merge = partial(Suffixes.merge, length)
    build_findings = partial(
        apply_in_ranges,
        _split_into_segments(rows, length),
        load,
        merge,
        find_repeats,
        FINDINGS_SCHEMA,
        partitioner,
    )
    findings_df = materialize(rows.sparkSession, build_findings, "suffix-findings")

    position = F.struct("ordinal", "start")
    boundary_df = findings_df.filter(F.isnotnull("window"))
    earliest_df = boundary_df.groupBy("window").agg(
        F.min(position).alias("earliest"), F.count("*").alias("buckets")
    )
    duplicates_df = boundary_df.join(
        earliest_df.filter(F.col("buckets") > 1), "window"
    ).filter(position != F.col("earliest"))
    return (
        findings_df.filter(F.isnull("window"))
        .drop("window")
        .unionByName(duplicates_df.select("ordinal", "start", "end"))
    )


def _split_into_segments(rows: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping segments of bounded size, so that each window is contained in exactly one."""
    text_bytes = F.col("text").cast("binary")

    def build_segment(offset: Column) -> Column:
        segment = F.substring(
            text_bytes, offset + 1, F.lit(_WINDOWS_PER_SEGMENT + length - 1)
        )
        return F.struct(offset.alias("offset"), segment.alias("text"))

    offsets = F.sequence(
        F.lit(0), F.length(text_bytes) - length, F.lit(_WINDOWS_PER_SEGMENT)
    )
    return rows.select(
        "ordinal",
        F.inline(
            F.when(F.length(text_bytes) >= length, F.transform(offsets, build_segment))
        ),
    )


def _extract_retained_slices(text_bytes: Column, removed_spans: Column) -> Column:
    starts = F.array_prepend(removed_spans["end"], 0)
    ends = F.array_append(removed_spans["start"], F.length(text_bytes))

    def extract_slice(start: Column, end: Column) -> Column:
        return F.substring(
            text_bytes, start.cast("int") + 1, (end - start).cast("int")
        ).cast("string")

    return F.zip_with(starts, ends, extract_slice)
