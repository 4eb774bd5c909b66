"""Per-stage and end-to-end tests for the corpus pipeline. The low-quality text is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import collect_sorted_by_id, generate_lines, generate_prose
from tests.support import create_df, collect_rows
from wardlens.sources.storage import glob_paths, get_shared_folder, stage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EXPECTED_EDGE_CASE_IDS = {
    "quality_rules": {3, 5, 6, None},
    "line_dedup": {0, 1, 2, 3, 4, 5, 6, None},
    "near_dedup": {0, 2, 3, 4, 5, 6, None},
    "source_mix": {0, 1, 2, 3, 4, 5, 6, None},
    "sequence_packing": {0, 1, 2, 3, 4, 5, 6, None},
}


def test_each_stage_processes_previous_stage_output(spark):
    article = "\n".join(generate_lines("article", 12))
    essay = generate_prose("essay", 200)
    texts = [
        f"Home | News | Shop\n{article}",
        article,
        essay,
        "Changed " + essay.partition(" ")[2],
        "BUY!! NOW!! " * 30,
        generate_prose("clean", 100),
    ]
    rows = [
        (doc_id, text, "en", "b" if doc_id == 5 else "a", len(text))
        for doc_id, text in enumerate(texts)
    ]
    docs_df = create_df(spark, SCHEMA, rows)
    results = {}
    input_dtypes = docs_df.dtypes
    for name, step in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(step(spark, docs_df, "unused"), name)
        results[name] = collect_sorted_by_id(docs_df)

    ids_by_stage = {
        name: [row["doc_id"] for row in rows] for name, rows in results.items()
    }
    assert ids_by_stage["quality_rules"] == [0, 1, 2, 3, 5]
    assert (
        results["quality_rules"][0]["text"],
        results["quality_rules"][0]["n_chars"],
    ) == (article, len(article))
    assert ids_by_stage["line_dedup"] == [0, 2, 3, 5]
    assert ids_by_stage["near_dedup"] == [0, 2, 5]
    assert (
        set(ids_by_stage["source_mix"]) == {0, 2, 5}
        and len(ids_by_stage["source_mix"]) > 3
    )
    assert ids_by_stage["sequence_packing"] == ids_by_stage["source_mix"]


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, no_docs, name, step
):
    result_df = step(spark, odd_docs, "unused")
    rows = collect_rows(result_df)
    assert {row[0] for row in rows} == EXPECTED_EDGE_CASE_IDS[name]
    if name != "sequence_packing":
        assert result_df.dtypes == odd_docs.dtypes
        assert {value for row in rows for value in row[4:]} == {"own"}
    assert step(spark, no_docs, "unused").count() == 0


def test_pipeline_packs_most_documents_once_or_twice(spark, tiny_folder):
    pieces_df = corpus_pipeline.run(spark, tiny_folder)
    copy_counts = Counter(
        doc_id
        for (doc_id,) in collect_rows(pieces_df.filter("piece = 0").select("doc_id"))
    )
    num_docs = spark.read.parquet(f"{tiny_folder}/documents.parquet").count()
    assert set(copy_counts.values()) == {1, 2}
    assert num_docs / 2 < len(copy_counts) < num_docs


def test_empty_input_yields_empty_result_and_no_intermediate_outputs(spark, tmp_path):
    create_df(spark, SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    markers_before = glob_paths(spark, f"{get_shared_folder(spark)}/*/_SUCCESS")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert (
        len(glob_paths(spark, f"{get_shared_folder(spark)}/*/_SUCCESS"))
        == len(markers_before) + 1
    )
