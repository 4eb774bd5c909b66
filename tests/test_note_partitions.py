"""Tests that note partition size stays constant as the corpus grows."""

import pytest
from pyspark.sql import functions as F

from tests.support import table
from wardlens.notes import corpus
from wardlens.notes.entities import extract_rule_entities
from wardlens.notes.negation import detect_negation
from wardlens.session import estimate_size_bytes, get_shuffle_partitions


def test_partition_count_uses_source_size_not_join_estimate(
    spark, tmp_path, monkeypatch
):
    source_df = spark.range(500).select(
        F.col("id").alias("note_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("text"),
    )
    source_df.write.parquet(f"{tmp_path}/notes")
    notes = spark.read.parquet(f"{tmp_path}/notes")
    expected = 3 * get_shuffle_partitions(spark)
    monkeypatch.setattr(
        corpus, "BYTES_PER_SORTED_PARTITION", estimate_size_bytes(notes) // expected
    )
    joined = notes.join(notes.select("note_id"), "note_id")
    assert [
        corpus.partition_by_note(df).rdd.getNumPartitions() for df in (notes, joined)
    ] == [expected, expected]


@pytest.fixture
def notes_for_twelve_tasks(spark, tmp_path, monkeypatch):
    # The notes and lexicon are synthetic.
    spark.range(100).selectExpr(
        "id AS note_id", "'No chest pain' AS text"
    ).write.parquet(f"{tmp_path}/notes")
    notes = spark.read.parquet(f"{tmp_path}/notes")
    monkeypatch.setattr(
        corpus, "BYTES_PER_SORTED_PARTITION", estimate_size_bytes(notes) // 12
    )
    entries = [
        (1, "rule_phrase", "chest pain", "A"),
        (2, "rule_pattern", "pain", "B"),
        (3, "negator", "no", None),
    ]
    return notes, table(spark, "lexicon", "entry_id kind phrase label", entries)


def test_overlap_resolution_partition_count_scales_with_text_size(
    notes_for_twelve_tasks,
):
    result_df = extract_rule_entities(*notes_for_twelve_tasks)
    assert [row.text for row in result_df.collect()] == ["chest pain"] * 100
    assert result_df.rdd.getNumPartitions() == 12


def test_negation_detection_partition_count_scales_with_text_size(
    notes_for_twelve_tasks,
):
    result_df = detect_negation(*notes_for_twelve_tasks)
    assert [(row.text, row.cue) for row in result_df.collect()] == [
        ("chest pain", "no")
    ] * 100
    assert result_df.rdd.getNumPartitions() == 12
