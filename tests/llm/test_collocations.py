"""Tests for collocation mining, checked against brute-force phrase counts in Python."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import answer
from tests.support import assert_rows, create_df, collect_rows
from wardlens.llm import queries, queries_sql
from wardlens.llm.collocations import (
    count_phrases,
    mine_collocations,
    score_collocations,
)
from wardlens.llm.ranges import RangePartitioner
from wardlens.llm.word_graph import Edges, build_graphs

TEXTS = st.lists(
    st.sampled_from(["a ", "A ", "b ", "b\t", "É", " ", ".", "\n"]), max_size=40
).map("".join)


def count_all_phrases(rows, max_words=5):
    counts = Counter()
    for lang, text in rows:
        lang, lowercased = "und" if lang is None else lang, (
            text or ""
        ).encode().lower().decode()
        for words in (
            re.findall(r"[^ \t]+", segment)
            for segment in re.split(r"[.,;:!?\x0a-\x0d]", lowercased)
        ):
            spans = (
                (pos, pos + size)
                for pos in range(len(words))
                for size in range(max_words + 1)
            )
            counts.update(
                (lang, *words[start:end]) for start, end in spans if end <= len(words)
            )
    return counts


def reference_rank_collocations(rows, top_k, min_count, absorbed_percent):
    counts, scored = count_all_phrases(rows), []
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    for (lang, *words), count in candidates.items():
        phrase, total = " ".join(words), counts[(lang,)]
        longer_phrases = (
            key for key in candidates if key[0] == lang and len(key) > len(words) + 1
        )
        containing_phrases = (
            key for key in longer_phrases if f" {phrase} " in f" {' '.join(key[1:])} "
        )
        if not any(
            100 * counts[key] >= absorbed_percent * count for key in containing_phrases
        ):
            split_counts = [
                (counts[lang, *words[:split]], counts[lang, *words[split:]])
                for split in range(1, len(words))
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 1000 * count * total // (pair[0] * pair[1]),
            )
            scored.append(
                (
                    lang,
                    phrase,
                    count,
                    left,
                    right,
                    total,
                    1000 * count * total // (left * right),
                )
            )
    ranks = Counter()
    for lang, *fields in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= top_k:
            yield lang, ranks[lang], *fields


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.tuples(st.sampled_from("ax"), TEXTS), min_size=1), st.integers(2, 6))
def test_edge_flows_recover_all_lower_order_ngram_counts(rows, order):
    batch = pa.record_batch(dict(zip(["label", "text"], map(list, zip(*rows)))))
    actual = Counter()
    for edges in Edges.load(order, build_graphs([batch], order)):
        merged_edges = Edges.merge([edges.parcel(np.arange(len(edges.weights)))])
        for row in merged_edges.flows(np.zeros((0, 0), np.uint8), 1).to_pylist():
            actual[row["label"], *row["phrase"].split()] = row["count"]
    assert actual == count_all_phrases(rows, order)


def test_unary_path_is_stored_once_and_ends_at_branch():
    def count_stored_words(texts):
        (graph,) = build_graphs(
            [pa.record_batch({"label": ["x"] * len(texts), "text": texts})], 5
        )
        return len(zstandard.decompress(graph["path_words"][0].as_py())) // 4

    passage = " ".join(f"w{i}" for i in range(40))
    assert count_stored_words([passage] * 50) == 40
    assert (
        count_stored_words([f"{passage} left", f"{passage} right"] * 25) == 40 + 5 + 5
    )


@pytest.mark.parametrize(
    ("absorbed_percent", "ranges"),
    [(100, RangePartitioner(500, fan_out=3)), (60, RangePartitioner(10**6))],
)
def test_ranking_matches_reference(spark, as_if_large, absorbed_percent, ranges):
    rng = random.Random(absorbed_percent)
    phrases = [
        "of the",
        "Of The",
        "the",
        "a",
        "new york city",
        "É é",
        "ho ho ho",
        "as a matter of fact",
        "🙂",
        "￮",
    ]
    rows = [
        (
            lang,
            "".join(
                rng.choice(phrases) + rng.choice([" ", " ", " \t", ", ", "\r"])
                for _ in range(30)
            ),
        )
        for lang in ["en", "en", "", "pt BR", None, "und"] * 25
    ]
    collocations_df = mine_collocations(
        create_df(spark, "lang string, text string", rows),
        30,
        5,
        6,
        absorbed_percent,
        ranges,
    )
    expected = list(reference_rank_collocations(rows, 30, 6, absorbed_percent))
    assert len(expected) == 4 * 30
    assert_rows(collocations_df, expected)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    total = 9 * 10**15 + 1
    count = 10**14 + 3
    word_count = 3 * 10**15 + 7
    phrase_counts = {
        "": total,
        "x": word_count,
        "y": word_count,
        "z": word_count + 1,
        "x y": 2 * count,
        "y z": 2 * count,
        "x y z": count,
    }
    rows = [
        ("en", phrase, len(phrase.split()), frequency)
        for phrase, frequency in phrase_counts.items()
    ]
    scored_df = score_collocations(
        create_df(spark, "lang string, phrase string, length int, count long", rows)
    )
    assert (
        "en",
        "x y z",
        count,
        word_count,
        2 * count,
        total,
        1000 * count * total // (word_count * 2 * count),
    ) in collect_rows(scored_df)


def test_handles_edge_case_rows(odd_docs, odd_rows, no_docs):
    docs = odd_docs.withColumns(
        {"lang": F.col("source"), "label": F.lit("own"), "count": F.lit("own")}
    )
    counts = count_all_phrases([(source, text) for _, text, source in odd_rows])
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, *words), count in counts.items()
        if count > 1
    ]
    assert Counter(collect_rows(count_phrases(docs, min_count=2))) == Counter(expected)
    assert (
        collect_rows(mine_collocations(no_docs.withColumn("lang", F.lit("en")))) == []
    )


def test_query_matches_reference_sql(spark, sample_folder):
    expected = answer(sample_folder, queries_sql.PHRASE_COLLOCATIONS)
    assert len(expected) > 10
    assert_rows(queries.phrase_collocations(spark, sample_folder), expected)
