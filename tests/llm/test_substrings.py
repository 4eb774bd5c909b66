"""Tests for substring deduplication against exact n-gram counts computed in pure Python."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SCHEMA,
    answer,
    collect_sorted_by_id,
    create_documents_df,
    generate_prose,
    words_of,
)
from tests.support import assert_rows, create_df, collect_rows
from wardlens.llm import queries, queries_sql, substrings
from wardlens.llm.count_min import Sketch
from wardlens.llm.substrings import remove_repeated_windows
from wardlens.llm.words import split_words


def find_duplicate_positions(texts, window_size):
    words_by_doc = [words_of(text) for text in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window_size)
        }
        for ngrams in ngrams_by_doc
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0ab🙂")))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = list(words.spell(np.arange(len(words.starts))))
    assert actual == [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]


def test_word_hashes_match_only_for_identical_bytes():
    vocabulary = [
        "a" * prefix_len + marker + "a" * suffix_len
        for prefix_len in range(80)
        for marker in "\0b"
        for suffix_len in (0, 9)
    ]
    words = split_words(pa.array([" ".join(vocabulary), "\n".join(vocabulary)]))
    indices = np.arange(2 * len(vocabulary))
    for hashes in words.sequence_hashes(indices, indices + 1, halves=2):
        first_hashes, second_hashes = np.split(hashes, 2)
        assert (first_hashes == second_hashes).all() and len(set(first_hashes)) == len(
            vocabulary
        )


def test_merged_sketches_never_underestimate_and_rarely_overestimate():
    keys, width = np.arange(30_000), 8 * 30_000
    left = Sketch.of(np.append(keys, keys[1_000:2_000]), width)
    right = Sketch.of(keys[:1_000], width)
    merged = Sketch.merge(
        Sketch.unpack(sketch.pack(0, len(sketch.cells))) for sketch in (left, right)
    )
    maybe_duplicate = merged.repeated[
        np.searchsorted(merged.cells, Sketch.cells_of(keys, width))
    ].all(axis=0)
    assert maybe_duplicate[:2_000].all() and maybe_duplicate[2_000:].mean() < 0.02


@pytest.mark.parametrize(
    ("window", "counters_per_window", "block_bytes", "colliding"),
    [(6, 4, 3_000, False), (7, 0.01, 10**6, True)],
)
def test_deduplication_is_exact_despite_sketch_error_and_hash_collisions(
    spark, monkeypatch, window, counters_per_window, block_bytes, colliding
):
    if colliding:
        original_hashes = substrings._hashes
        monkeypatch.setattr(
            substrings, "_hashes", lambda *args: original_hashes(*args) << np.uint64(62)
        )
    rng = random.Random(window)
    texts = [
        "".join(
            rng.choice("abcé") + rng.choice([" ", "\n", " \t"])
            for _ in range(rng.randrange(70))
        )
        for _ in range(120)
    ]
    rows = collect_sorted_by_id(
        remove_repeated_windows(
            create_documents_df(spark, texts),
            window,
            counters_per_window,
            block_bytes,
            fan_out=2,
        )
    )
    expected = find_duplicate_positions(texts, window)
    assert 0.2 < sum(map(len, expected)) / sum(row["n_words"] for row in rows) < 0.98
    for row, text, duplicate_positions in zip(rows, texts, expected, strict=True):
        assert words_of(row["clean_text"]) == [
            word
            for pos, word in enumerate(words_of(text))
            if pos not in duplicate_positions
        ]
        assert [
            pos for span in row["removed"] for pos in range(span["start"], span["end"])
        ] == sorted(duplicate_positions)
        assert (row["n_words"], row["n_removed"]) == (
            len(words_of(text)),
            len(duplicate_positions),
        )


def test_removes_frequent_passage_and_preserves_remaining_formatting(spark):
    passage = generate_prose("shared", 50)
    texts = [f" before{n}\n\n{passage}\tafter{n} " for n in range(200)] + [
        passage.rpartition(" ")[0]
    ]
    rows = collect_sorted_by_id(
        remove_repeated_windows(create_documents_df(spark, texts), block_bytes=10_000)
    )
    assert [row["clean_text"] for row in rows] == [
        f" before{n}\n\nafter{n} " for n in range(200)
    ] + texts[-1:]


def test_distributes_identical_rows_across_blocks(spark, as_if_large):
    docs_df = create_df(
        spark,
        SCHEMA,
        [(1, generate_prose("copy", 50))] * 100 + [(2, generate_prose("own", 50))],
    )
    cleaned_df = remove_repeated_windows(docs_df, block_bytes=2_000)
    rows = collect_rows(
        cleaned_df.select("doc_id", "n_removed", F.spark_partition_id())
    )
    assert Counter(row[:2] for row in rows) == {(1, 50): 100, (2, 0): 1}
    assert max(Counter(row[2] for row in rows).values()) < 50


def test_handles_edge_case_rows_and_empty_input(odd_docs, odd_rows, no_docs):
    cleaned_df = remove_repeated_windows(odd_docs, 35).select(
        "doc_id", "clean_text", "block", "tags"
    )
    expected = [
        (doc_id, "" if doc_id == 5 else text, "own", (("key", 1),))
        for doc_id, text, _ in odd_rows
    ]
    assert Counter(collect_rows(cleaned_df)) == Counter(expected)
    assert remove_repeated_windows(no_docs).count() == 0


def test_corpus_without_words_is_unchanged(spark):
    assert_rows(
        remove_repeated_windows(create_documents_df(spark, [None, " "])).select(
            "clean_text"
        ),
        [(None,), (" ",)],
    )


def test_query_matches_reference_sql(spark, sample_folder):
    expected = answer(sample_folder, queries_sql.SUBSTRING_DEDUP)
    assert_rows(queries.substring_dedup(spark, sample_folder), expected)
