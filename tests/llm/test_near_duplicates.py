"""Tests for DartMinHash and near-duplicate clustering against a brute-force Python reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_sorted_by_id,
    create_documents_df,
    generate_prose,
    load_sample_texts,
    words_of,
)
from tests.support import create_df, collect_rows
from wardlens.llm import near_duplicates, queries
from wardlens.llm.components import connected_components
from wardlens.llm.darts import (
    EMPTY_RANK,
    WeightedSets,
    shingle_counts,
    compute_signatures,
)
from wardlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from wardlens.llm.private_shingles import exclusive_shingle_fractions


def shingles_of(text):
    words = words_of(text)
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_clusters(texts):
    shingle_bags, cluster_ids = list(map(shingles_of, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = sum(
            min(shingle_bags[i][shingle], shingle_bags[j][shingle])
            for shingle in shingle_bags[i].keys() & shingle_bags[j].keys()
        )
        if overlap and 5 * overlap >= 4 * (
            shingle_bags[i].total() + shingle_bags[j].total() - overlap
        ):
            min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("elements", "heaviest"), [(1, 9), (6, 300), (2_000, 2), (40, 0.2)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, heaviest):
    rng = np.random.default_rng(elements)
    weights = rng.uniform(0, heaviest, (2, elements))
    element_ids = np.tile(rng.integers(0, 2**64, elements, np.uint64), 2)
    left, right, empty = compute_signatures(
        WeightedSets(3, np.repeat([0, 1], elements), element_ids, weights.ravel()),
        4_000,
    )
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert EMPTY_RANK not in left and (empty == EMPTY_RANK).all()


def test_signatures_are_independent_of_batching():
    texts = [None, "a b", "a b", "a a a a a a a b", generate_prose(1, 900), ""]
    batch = shingle_counts(pa.array(texts), 5)
    counts = [
        sorted(batch.weights[batch.owners == text_index])
        for text_index in range(len(texts))
    ]
    assert counts == [sorted(shingles_of(text).values()) for text in texts]
    unbatched_signatures = [
        compute_signatures(shingle_counts(pa.array([text], pa.string()), 5), 64)[0]
        for text in texts
    ]
    assert (compute_signatures(batch, 64) == unbatched_signatures).all()


@pytest.mark.parametrize("links_per_task", [10, 100])
def test_connected_components_resolves_long_chains(spark, links_per_task):
    chain = random.Random(4).sample(range(10, 100), 25)
    edges = [*zip(chain, chain[1:]), (3, 2), (2, 3), (3, 1), (7, 7)]
    components_df = connected_components(
        create_df(spark, "node long, root long", edges), len(edges), links_per_task
    )
    roots = dict(collect_rows(components_df))
    assert roots == {node: min(chain) for node in chain if node != min(chain)} | {
        2: 1,
        3: 1,
    }


def test_exclusive_fractions_count_shingles_unique_to_each_document(spark):
    passage = generate_prose("passage", 30)
    texts = [
        passage,
        *(f"{passage} {generate_prose(i % 7, 5 * i)}" for i in range(10)),
        "a b c d e " * 3,
    ]
    shingle_bags = list(map(shingles_of, texts))
    doc_frequencies = Counter(shingle for bag in shingle_bags for shingle in bag)
    expected = [
        sum(count for shingle, count in bag.items() if doc_frequencies[shingle] == 1)
        / bag.total()
        for bag in shingle_bags
    ]
    actual = dict(
        collect_rows(
            exclusive_shingle_fractions(
                create_documents_df(spark, texts).toDF("node", "text").repartition(3),
                5,
                shards=4,
            )
        )
    )
    assert [actual.get(node, 0) for node in range(len(texts))] == pytest.approx(
        expected
    )


def test_clusters_match_brute_force_with_tiled_hot_buckets(spark, as_if_large):
    rng = random.Random(5)
    passage = generate_prose("passage", 100)
    near_threshold_texts = [
        apply_random_edits(passage, rng, rng.choice([1, 2, 3])) for _ in range(70)
    ]
    chain = [generate_prose("chain", 150)]
    for _ in range(8):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    base_words = generate_prose("edge", 104).split()
    boundary_texts = [
        " ".join(base_words),
        " ".join(base_words[:84]),
        " ".join(base_words[21:]),
    ]
    shared_prefix_texts = [f"{passage} {generate_prose(i, 10 + i)}" for i in range(30)]
    texts = [
        *near_threshold_texts,
        *chain,
        *boundary_texts,
        *shared_prefix_texts,
        *[chain[3]] * 50,
        "a  b",
        "a b",
        "a c",
    ]
    rng.shuffle(texts)

    rows = collect_sorted_by_id(
        cluster_near_duplicates(
            create_documents_df(spark, texts), SimilarityConfig(shingles_per_tile=1_500)
        )
    )
    expected = brute_force_clusters(texts)
    assert [row["class_id"] for row in rows] == expected
    assert [row["class_size"] for row in rows] == [
        expected.count(cluster_id) for cluster_id in expected
    ]


def test_avoids_all_pairs_comparison_for_documents_just_below_threshold(
    spark, monkeypatch
):
    # Two texts sharing a 100-shingle template match with up to 25 unique shingles in total: 12 + 13, but not 13 + 13.
    template = generate_prose("form", 104)
    original_compare = near_duplicates._compare
    compared_counts = []
    texts = [
        f"{template} {generate_prose(seed, num_unique)}"
        for seed, num_unique in enumerate([*[14, 17, 22] * 40, 13, 13, 12])
    ]

    def spy_compare(cells_df, *args):
        compared_counts.append(cells_df.count())
        return original_compare(cells_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", spy_compare)
    config = SimilarityConfig(shingles_per_tile=600)
    rows = collect_sorted_by_id(
        cluster_near_duplicates(create_documents_df(spark, texts), config)
    )
    assert (
        [row["class_id"] for row in rows]
        == brute_force_clusters(texts)
        == [*range(120), 120, 120, 120]
    )
    assert sum(compared_counts) < config.bands * len(texts)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = collect_rows(
        cluster_near_duplicates(odd_docs).select(
            "doc_id", "class_id", "class_size", "digest"
        )
    )
    singletons = [(doc_id, doc_id, 1) for doc_id in (2, 3, 4, 6, 6, None)]
    expected = [(0, 0, 3), (1, 0, 3), (None, 0, 3), (5, 5, 2), (5, 5, 2), *singletons]
    assert Counter(rows) == Counter((*row, "own") for row in expected)
    assert cluster_near_duplicates(no_docs).count() == 0


def test_keeps_exactly_one_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(row[0] for row in collect_rows(deduplicated_df)) == Counter(
        [0, 2, 3, 4, 5, 6, 6, None]
    )


def test_query_matches_brute_force_clusters(spark, tiny_folder):
    texts = load_sample_texts(tiny_folder)
    expected = [
        list(texts)[index] for index in brute_force_clusters(list(texts.values()))
    ]
    assert [
        row["class_id"]
        for row in collect_sorted_by_id(queries.near_dedup(spark, tiny_folder))
    ] == expected
    assert len(set(expected)) < len(set(texts.values()))
