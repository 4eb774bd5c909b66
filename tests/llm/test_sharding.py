"""Tests for sharding with weighted rendezvous hashing."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpus import (
    collect_sorted_by_id,
    create_documents_df,
    collect_and_assert_balanced,
    create_skewed_documents,
    load_sample_texts,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    create_df,
    collect_rows,
    settings,
)
from wardlens.llm import queries
from wardlens.llm.sharding import assign_shards, rendezvous_shard, write_shards


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_follow_weights_and_resharding_minimizes_movement(spark):
    layouts = [[1, 2, 1, 4], [1, 2, 1, 4, 2], [1, 0, 1, 4]]
    shard_cols = (
        rendezvous_shard(F.col("id"), weights).alias(f"layout_{n}")
        for n, weights in enumerate(layouts)
    )
    rows = collect_rows(spark.range(20_000).select(*shard_cols))
    for layout_index, weights in enumerate(layouts):
        counts = Counter(row[layout_index] for row in rows)
        fractions = [counts[shard] / len(rows) for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.015
        )
    assert all(after_add in (original, 4) for original, after_add, _ in rows)
    assert all(
        (after_remove == original) == (original != 1)
        for original, _, after_remove in rows
    )


def test_assigns_records_to_highest_scoring_shard_with_sequential_slots(
    spark, as_if_large
):
    rows = [
        (doc_id, f"text {doc_id}") for doc_id in [*range(-50, 600), 2**62, None]
    ] + [(7, None), (7, "text 7")]
    weights = [1, 0.5, 0, 4, 2]
    shard_sizes = Counter()
    expected = []
    for doc_id, text in sorted(rows, key=lambda row: plain.hash_to_uniform(*row)):
        shard = plain.weighted_rendezvous_shard(doc_id, weights)
        expected.append((doc_id, text, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    assert_rows(
        assign_shards(create_df(spark, "doc_id long, text string", rows), weights),
        expected,
    )


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(F.lit(1), weights)


def test_slots_are_independent_of_partitioning_and_files_are_sorted_by_slot(
    spark, tmp_path
):
    docs_df = create_documents_df(spark, map(str, range(500)))
    sharded_df = assign_shards(docs_df, [1, 1, 8])
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_rows = collect_sorted_by_id(
            assign_shards(docs_df.repartition(5), [1, 1, 8])
        )
    assert (
        collect_sorted_by_id(
            write_shards(sharded_df, str(tmp_path), "shards").select(
                *sharded_df.columns
            )
        )
        == repartitioned_rows
    )
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_slot_assignment_balances_duplicate_rows_across_tasks(spark, as_if_large):
    rows = collect_and_assert_balanced(
        assign_shards(create_skewed_documents(spark), [1] * 3)
    )
    assert len(rows) == 30_000
    assert_contiguous_slots((row["shard"], row["slot"]) for row in rows)
    slots = [row["slot"] for row in rows if row["doc_id"] == 0]
    assert max(slots) - min(slots) + 1 == len(slots)


def test_handles_edge_case_rows_and_empty_input(odd_docs, odd_rows, no_docs):
    rows = collect_rows(
        assign_shards(odd_docs, [1] * 3).select("doc_id", "shard", "slot", "draw")
    )
    assert len(rows) == len(odd_rows)
    assert len({row[:2] for row in rows}) == len({row[0] for row in odd_rows})
    assert_contiguous_slots(row[1:3] for row in rows)
    assert {row[3] for row in rows} == {"own"}
    assert assign_shards(no_docs, [1]).count() == 0


def test_query_assigns_every_document_to_a_shard(spark, sample_folder):
    rows = collect_sorted_by_id(queries.rendezvous_sharding(spark, sample_folder))
    encoded_texts = [
        text.encode() for text in load_sample_texts(sample_folder).values()
    ]
    assert [(row["size"], row["text_crc32"]) for row in rows] == [
        (len(data) + 8, zlib.crc32(data)) for data in encoded_texts
    ]
    assert {row["shard"] for row in rows} == set(range(24))
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {24}
    assert_contiguous_slots((row["shard"], row["slot"]) for row in rows)
