"""Tests for mixing sources according to target weights."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm import plain
from tests.llm.corpus import (
    collect_sorted_by_id,
    collect_and_assert_balanced,
    create_skewed_documents,
    load_sample_texts,
    words_of,
)
from tests.support import LARGE_DATA_CONF, create_df, collect_rows, settings
from wardlens.llm import queries
from wardlens.llm.mixing import (
    mix_sources,
    plan_mix,
    cyclic_weights,
    compute_source_targets,
)
from wardlens.llm.prefix_sums import with_prefix_sum


def test_redistributes_excess_until_no_source_exceeds_cap():
    # Of the 1,500-word budget, a's share of 937.5 is capped at 200; b's new share of 866.7 is then capped at 600.
    targets = compute_source_targets(
        {"a": 100, "b": 300, "c": 600}, {"a": 5, "b": 2, "c": 1}, 1.5, 2
    )
    assert targets == {"a": 200, "b": 600, "c": 700}


def test_sources_without_words_or_weight_have_zero_target():
    targets = compute_source_targets(
        {"empty": 0, "unlisted": 50, None: 10}, {"empty": 9, None: 1}, 1, 3
    )
    assert targets == {"empty": 0, "unlisted": 0, None: 30}
    with pytest.raises(ValueError, match="negative"):
        compute_source_targets({"a": 1}, {"a": -1}, 1, 1)


def test_prefix_sums_accumulate_across_ranges(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", None]), pos // 50, pos // 7, pos, rng.randrange(9))
        for pos in range(300)
    ]
    input_df = create_df(
        spark, "owner string, coarse int, fine int, place int, value long", rows
    )
    prefix_sums_df = with_prefix_sum(
        input_df, "value", ["owner", "coarse", "fine"], ["place"], "before"
    )
    totals, expected = Counter(), {}
    for group_key, _, _, pos, value in rows:
        expected[pos] = totals[group_key]
        totals[group_key] += value
    assert dict(collect_rows(prefix_sums_df.select("place", "before"))) == expected


def test_each_source_meets_target_regardless_of_partitioning(spark):
    rng = random.Random(2)
    sources = ["hot"] * 6 + ["B", "a", "é", None]
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), rng.choice(sources))
        for doc_id in range(3_000)
    ]
    docs = create_df(spark, "doc_id long, text string, source string", rows)
    plan_rows = collect_sorted_by_id(
        plan_mix(docs, cyclic_weights(5, 2, 1), volume=1.2)
    )

    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(len(words_of(row["text"])) for row in group)
        for source, group in rows_by_source.items()
    }
    targets = compute_source_targets(
        sizes, {"B": 5, "a": 2, "hot": 1, "é": 5, None: 2}, 1.2, 2
    )
    for source, group in rows_by_source.items():
        rate = targets[source] / sizes[source]
        assert {(row["source_size"], row["target"]) for row in group} == {
            (sizes[source], targets[source])
        }
        assert {row["copies"] for row in group} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row["copies"] for row in group) - rate * len(group)) < 1
        sampled_words = sum(row["copies"] * row["size"] for row in group)
        assert abs(sampled_words - targets[source]) <= max(row["size"] for row in group)

    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_by_id(
                plan_mix(docs.repartition(5), cyclic_weights(5, 2, 1), volume=1.2)
            )
            == plan_rows
        )


@pytest.mark.parametrize("seed", [0, 7])
def test_copy_counts_match_systematic_sampling_reference(spark, as_if_large, seed):
    rng = random.Random(seed)
    rows = [
        (doc_id, "w " * rng.randrange(60), rng.choice(["hot", "hot", "a", None]))
        for doc_id in range(900)
    ]
    rows += [(900, None, "a"), (901, "", "wordless")]
    docs = create_df(spark, "doc_id long, text string, source string", rows)
    plan_rows = collect_sorted_by_id(
        plan_mix(
            docs,
            {"hot": 1, "a": 4, None: 2, "wordless": 1},
            1.1,
            max_epochs=3,
            seed=seed,
        )
    )
    expected = plain.systematic_sample_counts(
        rows, {row["source"]: row["target"] for row in plan_rows}, seed
    )
    assert {row["doc_id"]: row["copies"] for row in plan_rows} == expected
    assert set(expected.values()) == {0, 1, 2, 3}


def test_sampling_balances_skewed_input_across_partitions(spark, as_if_large):
    rows = collect_and_assert_balanced(
        plan_mix(create_skewed_documents(spark), {"web": 1}, volume=1.25)
    )
    assert Counter(row["copies"] for row in rows) == {1: 22_500, 2: 7_500}
    assert sum(row["copies"] for row in rows if row["doc_id"] == 0) == 25_000


def test_mixing_preserves_edge_case_rows(odd_docs, odd_rows, no_docs):
    mixed_df = mix_sources(odd_docs, cyclic_weights(1), volume=2)
    assert mixed_df.columns == odd_docs.columns
    rows = collect_rows(mixed_df)
    assert Counter(row[:3] for row in rows) == Counter(odd_rows * 2)
    assert {value for row in rows for value in row[4:]} == {"own"}
    assert plan_mix(no_docs, cyclic_weights(1)).count() == 0


def test_query_upsamples_corpus_to_150_percent(spark, sample_folder):
    rows = collect_sorted_by_id(queries.source_mix(spark, sample_folder))
    texts = load_sample_texts(sample_folder)
    assert [row["size"] for row in rows] == [
        len(words_of(text)) for text in texts.values()
    ]
    assert all(row["taken"] <= 2 * row["size"] for row in rows)
    target_words = 1.5 * sum(row["size"] for row in rows)
    assert sum(
        {row["source"]: row["target"] for row in rows}.values()
    ) == pytest.approx(target_words)
    assert sum(row["taken"] for row in rows) == pytest.approx(target_words, rel=0.02)
