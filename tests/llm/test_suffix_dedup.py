"""Tests for suffix-array deduplication against a set-based Python reference."""

import hashlib
import random
import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_sorted_by_id,
    create_documents_df,
    generate_prose,
    load_sample_texts,
)
from tests.support import assert_rows, collect_rows
from wardlens.llm import queries
from wardlens.llm.multikey import multikey_argsort
from wardlens.llm.ranges import RangePartitioner, apply_in_ranges
from wardlens.llm.suffix_dedup import remove_repeated_bytes
from wardlens.llm.suffixes import Suffixes, find_repeats


def reference_suffix_dedup(texts, min_length):
    """Yield the removed spans and remaining bytes for each text."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def generate_overlapping_texts(seed, num_texts, fragment_size):
    """Generate texts from overlapping fragments of a few source strings, including periodic ones."""
    rng = random.Random(seed)
    sources = [
        generate_prose(seed, fragment_size),
        "ab\0" * fragment_size,
        "\0" * 2 * fragment_size,
        ("-" * 40 + "\n") * fragment_size,
    ]

    def sample_fragment():
        source = rng.choice(sources)
        start = rng.randrange(fragment_size)
        return source[start : start + rng.randrange(2 * fragment_size)] + rng.choice(
            ["", "x", "é", "è"]
        )

    return [
        "".join(sample_fragment() for _ in range(rng.randrange(5)))
        for _ in range(num_texts)
    ]


@settings(database=None, deadline=None)
@given(st.integers(1, 30), st.integers(0, 300), st.integers(0, 99))
def test_multikey_argsort_orders_rows_lexicographically(width, count, seed):
    rows = np.random.default_rng(seed).choice(
        np.array([0, 1, 255], np.uint8), (count, width), p=[0.9, 0.05, 0.05]
    )
    order = multikey_argsort(rows)
    assert sorted(order) == list(range(count))
    assert rows[order].tolist() == sorted(rows.tolist())


@settings(database=None, deadline=None, max_examples=150)
@given(st.sampled_from([1, 2, 7, 17, 33, 100]), st.integers(0, 10**6))
def test_single_bucket_duplicates_match_reference(length, seed):
    texts = [
        text + "." * length for text in generate_overlapping_texts(seed, 12, length + 3)
    ]
    batch = pa.record_batch(
        {"ordinal": np.arange(12) - 5, "offset": np.zeros(12, int), "text": texts}
    )
    (bucket,) = Suffixes.load(length, [batch])
    spans = find_repeats(bucket, np.zeros((0, 0), np.uint8)).to_pylist()
    actual = {
        (span["ordinal"] + 5, pos)
        for span in spans
        for pos in range(span["start"], span["end"])
    }
    expected = enumerate(reference_suffix_dedup(texts, length))
    assert actual == {
        (doc_id, pos)
        for doc_id, (expected_spans, _) in expected
        for span in expected_spans
        for pos in range(*span)
    }


@pytest.mark.parametrize(
    ("length", "buckets"),
    [(100, RangePartitioner(150)), (12, RangePartitioner(70, fan_out=3))],
)
def test_finds_duplicates_across_bucket_boundaries(spark, length, buckets):
    texts = generate_overlapping_texts(length, 150, length + 10)
    cleaned_df = remove_repeated_bytes(
        create_documents_df(spark, texts), length, buckets
    )
    expected = [
        (doc_id, *result)
        for doc_id, result in enumerate(reference_suffix_dedup(texts, length))
    ]
    assert_rows(cleaned_df.select("doc_id", "removed", "kept_bytes"), expected)


@pytest.mark.parametrize(
    "buckets", [RangePartitioner(400), RangePartitioner(400, fan_out=3)]
)
def test_skewed_input_yields_balanced_buckets_with_one_task_each(spark, buckets):
    texts = [
        generate_prose(doc_id if doc_id % 3 == 0 else "copy", 18)
        for doc_id in range(3_000)
    ]
    segments_df = create_documents_df(spark, texts).select(
        F.col("doc_id").alias("ordinal"), F.lit(0).alias("offset"), "text"
    )
    load = partial(Suffixes.load, 100)
    merge = partial(Suffixes.merge, 100)
    bucket_sizes_df = apply_in_ranges(
        segments_df,
        load,
        merge,
        lambda bucket, _: pa.table({"n": [len(bucket)]}),
        "n long",
        buckets,
    )
    sizes, partition_ids = zip(
        *collect_rows(bucket_sizes_df.withColumn("task", F.spark_partition_id()))
    )
    assert sum(sizes) >= 3_000 and max(sizes) < 500
    assert len(set(partition_ids)) == len(sizes) > 8


def test_drops_partial_utf8_character_from_clean_text(spark):
    shared = generate_prose("shared", 30)
    rows = collect_sorted_by_id(
        remove_repeated_bytes(
            create_documents_df(spark, [f"{shared}é one", f"own {shared}è two"])
        )
    )
    assert (rows[1]["kept_bytes"], rows[1]["clean_text"]) == (
        b"own \xa8 two",
        "own  two",
    )
    assert (rows[0]["n_removed"], rows[1]["n_removed"]) == (0, len(shared.encode()) + 1)


def test_handles_edge_case_rows_and_empty_input(odd_docs, odd_rows, no_docs):
    cleaned_df = remove_repeated_bytes(odd_docs.withColumn("ordinal", F.lit("own")))
    reference_results = reference_suffix_dedup([text for _, text, _ in odd_rows], 100)
    expected = [
        (doc_id, text and kept_bytes.decode(), spans, "own")
        for (doc_id, text, _), (spans, kept_bytes) in zip(odd_rows, reference_results)
    ]
    assert Counter(
        collect_rows(cleaned_df.select("doc_id", "clean_text", "removed", "ordinal"))
    ) == Counter(expected)
    assert collect_rows(remove_repeated_bytes(no_docs)) == []


def test_query_matches_sequential_reference(spark, tiny_folder):
    texts = load_sample_texts(tiny_folder)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), reference_suffix_dedup(texts.values(), 100)
        )
    ]
    assert_rows(queries.suffix_array_dedup(spark, tiny_folder), expected)
    assert sum(row[3] > 0 for row in expected) > 10
