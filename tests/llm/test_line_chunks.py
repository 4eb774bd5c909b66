"""Tests for line deduplication using content-defined chunking."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpus import (
    collect_sorted_by_id,
    create_documents_df,
    collect_and_assert_balanced,
    generate_lines,
    create_skewed_documents,
    load_sample_texts,
    words_of,
)
from tests.support import collect_rows, settings
from wardlens.llm import queries
from wardlens.llm.line_chunks import line_chunks, remove_repeated_chunks
from wardlens.sources import storage


def collect_chunks(spark, texts):
    return [
        row["chunks"]
        for row in collect_sorted_by_id(
            create_documents_df(spark, texts).withColumn(
                "chunks", line_chunks(F.col("text"))
            )
        )
    ]


def test_chunks_cover_text_and_are_shift_resistant(spark):
    block = generate_lines("block", 300)
    texts = ["\n".join(generate_lines(shift, shift) + block) for shift in range(6)]
    chunks_by_doc = collect_chunks(spark, texts)
    for text, chunks in zip(texts, chunks_by_doc):
        assert "\n".join(line for chunk in chunks for line in chunk) == text
        assert min(map(len, chunks)) >= 2
        assert chunks[2 - len(chunks_by_doc[0]) :] == chunks_by_doc[0][2:]
    assert 85 < len(chunks_by_doc[0]) < 115


@pytest.mark.parametrize(("window", "keep_first"), [(2, True), (2, False), (3, True)])
def test_dedup_matches_pairwise_reference(spark, as_if_large, window, keep_first):
    rng = random.Random(3)
    blocks = [generate_lines(seed, rng.randrange(1, 15)) for seed in range(8)] + [
        ["", " "],
        [""],
        ["Again."] * 7,
    ]
    texts = [
        "\n".join(
            line
            for block in [
                blocks[0],
                generate_lines(f"own{doc_id}", 1),
                *rng.choices(blocks, k=3),
            ]
            for line in block
        )
        for doc_id in range(60)
    ]
    rows = collect_sorted_by_id(
        remove_repeated_chunks(create_documents_df(spark, texts), window, keep_first)
    )
    assert [row["clean_text"] for row in rows] == plain.remove_duplicate_chunks(
        texts, window, keep_first
    )
    assert (
        sum(row["n_removed_lines"] for row in rows)
        > sum(row["n_lines"] for row in rows) / 2
    )


def test_removes_entire_duplicate_block_and_keeps_surrounding_lines(spark):
    contexts = [
        (
            generate_lines(f"before{doc_id}", doc_id % 5),
            generate_lines(f"after{doc_id}", 1 + doc_id % 3),
        )
        for doc_id in range(800)
    ]
    texts = [
        "\n".join(before + generate_lines(doc_id // 2, 10) + after)
        for doc_id, (before, after) in enumerate(contexts)
    ]
    cleaned = [
        row["clean_text"]
        for row in collect_sorted_by_id(
            remove_repeated_chunks(create_documents_df(spark, texts))
        )
    ]
    texts_without_block = ["\n".join(before + after) for before, after in contexts]
    assert cleaned[::2] == texts[::2]
    assert all(
        text in allowed for text, *allowed in zip(cleaned, texts, texts_without_block)
    )
    assert (
        sum(text == expected for text, expected in zip(cleaned, texts_without_block))
        >= 0.9 * 400
    )


def test_keeps_distinct_chunks_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0).cast("long"))
    texts = ["\n".join(generate_lines(doc_id, 8)) for doc_id in range(10)]
    rows = collect_sorted_by_id(
        remove_repeated_chunks(create_documents_df(spark, [*texts, texts[3]]))
    )
    assert [row["clean_text"] for row in rows] == [*texts, ""]


def test_keeps_single_line_shared_across_documents(spark):
    texts = [
        "\n".join(
            [*generate_lines(doc_id, 2), "Thank you.", *generate_lines(-doc_id - 1, 2)]
        )
        for doc_id in range(30)
    ] + ["Yes.\n\n"] * 2
    assert [
        row["clean_text"]
        for row in collect_sorted_by_id(
            remove_repeated_chunks(create_documents_df(spark, texts))
        )
    ] == texts


def test_removes_most_consecutive_duplicate_lines(spark):
    text = "\n".join(["Before.", *["The same again."] * 1_000, "After."])
    (row,) = collect_sorted_by_id(
        remove_repeated_chunks(create_documents_df(spark, [text]))
    )
    assert row["n_removed_lines"] >= 990
    assert set(row["clean_text"].split("\n")) == set(text.split("\n"))


def test_handles_edge_case_rows(odd_docs, odd_rows, no_docs):
    for keep_first in (True, False):
        cleaned_df = remove_repeated_chunks(odd_docs, keep_first=keep_first).select(
            "doc_id", "clean_text", "chunks"
        )
        expected = [
            (doc_id, "" if doc_id == 5 else text, "own") for doc_id, text, _ in odd_rows
        ]
        if keep_first:
            expected[5] = (5, odd_rows[5][1], "own")
        assert Counter(collect_rows(cleaned_df)) == Counter(expected)
    assert remove_repeated_chunks(no_docs).count() == 0


def test_query_deduplicates_full_corpus_without_python_udfs(
    spark, sample_folder, capsys, monkeypatch
):
    original_stage = storage.stage
    monkeypatch.setattr(
        storage, "stage", lambda df, *args: df.explain() or original_stage(df, *args)
    )
    result = queries.line_dedup(spark, sample_folder)
    expected = plain.remove_duplicate_chunks(load_sample_texts(sample_folder).values())
    assert [row["clean_text"] for row in collect_sorted_by_id(result)] == expected
    result.explain()
    plan = capsys.readouterr().out
    assert plan.count("== Physical Plan ==") == 2
    assert "Python" not in plan and "Arrow" not in plan


def test_dedup_balances_skewed_input_across_partitions(spark, as_if_large):
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with settings(spark, small_partition_conf):
        rows = collect_and_assert_balanced(
            remove_repeated_chunks(create_skewed_documents(spark), keep_first=False)
        )
    assert [row["n_removed_lines"] for row in rows] == [2] * 20_000 + [0] * 10_000
