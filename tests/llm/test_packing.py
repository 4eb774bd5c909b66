"""Tests for best-fit sequence packing, using per-document tokenization as the reference."""

import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, generate_prose, load_sample_texts
from tests.support import collect_rows
from wardlens.llm import queries
from wardlens.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from wardlens.llm.tokenization import TextEncoder, WordCache

FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0 ́'sΣİé🙂.,!-<|1aB",
    "'ll",
    "<|endoftext|>",
    "<|StartOfText|>",
    "word",
]


@pytest.fixture(scope="module")
def encoder():
    return queries.default_encoder()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def split_into_pieces(doc_id, token_ids, capacity):
    return [
        (
            doc_id,
            start // capacity,
            start,
            ids_to_bytes(token_ids[start : start + capacity]),
        )
        for start in range(0, len(token_ids), capacity)
    ]


def validated_sequence_lengths(placements, capacity):
    """Assert that pieces are contiguous and within capacity, then return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return sorted(sequence_lengths.values())


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, ids_of, texts):
    assert encoder.encode(pa.array(texts, pa.string())) == [
        ids_to_bytes(ids_of(text)) for text in texts
    ]


def test_latin_character_encoding_matches_tokenizer(encoder, ids_of):
    text = " ".join(
        f"{chr(codepoint)} a{chr(codepoint)}{chr(codepoint)}Z"
        for codepoint in range(0x21, 0x260)
    )
    assert encoder.encode(pa.array([text])) == [ids_to_bytes(ids_of(text))]


@pytest.mark.parametrize("slots", [1, 64])
def test_undersized_word_cache_preserves_token_ids(ids_of, slots):
    cache = WordCache(
        Tokenizer.from_file(
            str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
        ),
        slots,
    )
    for text in [generate_prose(seed % 5, 12) for seed in range(15)]:
        assert cache.encode(pa.array([text])) == [ids_to_bytes(ids_of(text))]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(path, by_word=True)
    assert len(set(TextEncoder(path).encode(pa.array(["a b", "a  b"])))) == 2


def test_bin_assignment_uses_best_fit_not_first_fit():
    bin_ids, offsets, bin_loads = best_fit_decreasing(np.array([1, 7, 5, 4]), 10)
    assert (bin_ids.tolist(), offsets.tolist(), bin_loads.tolist()) == (
        [1, 0, 1, 1],
        [9, 0, 0, 5],
        [7, 10],
    )


def test_merges_underfilled_bins_across_partitions(spark, encoder):
    docs_df = spark.range(8, numPartitions=8).selectExpr(
        "id AS doc_id", "'a b c' AS text"
    )
    pieces_df = pack_documents(
        docs_df, encoder, 1, PackingConfig(capacity=16, fan_in=2)
    )
    assert validated_sequence_lengths(
        collect_rows(pieces_df.select("sequence_id", "offset", "length")), 16
    ) == [16, 16]


def reference_best_fit(sizes, capacity):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + size <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + size)
    return bin_loads


@pytest.mark.parametrize(
    "partitions",
    [
        [[17] * 299 + [29], [32] * 299 + [3]],
        [[20, 20, 20, 20], [32, 32, 32, 12], [32, 32, 32, 12], [32, 32, 32, 12]],
        [[1], [2], [3], [4], [5], [1], [1], [9], [2], [3]],
        np.random.default_rng(0).integers(1, 33, (11, 5)).tolist(),
    ],
    ids=["one tight bin among many", "equal hosts", "hosts that move on", "random"],
)
def test_tree_merge_matches_repacking_all_bins_at_each_node(spark, encoder, partitions):
    size_col = F.lit([size for sizes in partitions for size in sizes])[F.col("id")]
    ids_df = spark.range(sum(map(len, partitions)), numPartitions=len(partitions))
    docs_df = ids_df.select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("a "), size_col - 1).alias("text")
    )
    nodes = [reference_best_fit(sizes, 32) for sizes in partitions]
    while len(nodes) > 1:
        nodes = [
            reference_best_fit(chain(*children), 32) for children in batched(nodes, 3)
        ]
    pieces_df = pack_documents(
        docs_df, encoder, 1, PackingConfig(capacity=32, fan_in=3)
    )
    assert validated_sequence_lengths(
        collect_rows(pieces_df.select("sequence_id", "offset", "length")), 32
    ) == sorted(nodes[0])


def test_sequences_preserve_pieces_after_multiple_merges(spark, encoder, ids_of):
    texts = ["word " * (doc_id * 7 % 45) for doc_id in range(80)]
    config = PackingConfig(capacity=32, tokens_per_leaf=1, fan_in=3)
    pieces_df = pack_documents(
        create_documents_df(spark, texts).repartition(5), encoder, 1, config
    )
    actual = Counter(
        (doc_id, token_bytes[4 * start : 4 * end])
        for _, token_bytes, doc_ids, offsets in collect_rows(
            assemble_sequences(pieces_df)
        )
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 32])
    )
    expected = (
        piece
        for doc_id, text in enumerate(texts)
        for piece in split_into_pieces(doc_id, [*ids_of(text), 1], 32)
    )
    assert actual == Counter(
        (doc_id, token_bytes) for doc_id, _, _, token_bytes in expected
    )


def test_handles_edge_case_rows_and_empty_input(
    odd_docs, odd_rows, no_docs, encoder, ids_of
):
    pieces_df = pack_documents(odd_docs, encoder, 1)
    expected = [
        piece
        for doc_id, text, _ in odd_rows
        for piece in split_into_pieces(doc_id, [*ids_of(text), 1], 4096)
    ]
    assert Counter(
        collect_rows(pieces_df.select("doc_id", "piece", "start", "ids"))
    ) == Counter(expected)
    validated_sequence_lengths(
        collect_rows(pieces_df.select("sequence_id", "offset", "length")), 4096
    )
    assert pack_documents(no_docs, encoder, 1).count() == 0


def test_query_packs_corpus_with_near_minimal_padding(spark, sample_folder, ids_of):
    result_df = queries.sequence_packing(spark, sample_folder)
    expected = [
        (*piece[:3], zlib.crc32(piece[3]))
        for doc_id, text in load_sample_texts(sample_folder).items()
        for piece in split_into_pieces(doc_id, [*ids_of(text), 1], 4096)
    ]
    assert (
        sorted(collect_rows(result_df.select("doc_id", "piece", "start", "ids_crc32")))
        == expected
    )
    sequence_lengths = validated_sequence_lengths(
        collect_rows(result_df.select("sequence_id", "offset", "length")), 4096
    )
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1
