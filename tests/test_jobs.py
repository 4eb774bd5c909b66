"""Tests for jobs that write output: input validation, resuming, overwriting and sort order."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_rows, collect_rows, table
from wardlens import cli
from wardlens.jobs import cohort_reports
from wardlens.jobs.chart_tables import refresh_chart_tables
from wardlens.jobs.cohort_extract import extract_cohort
from wardlens.jobs.note_annotation import annotate_notes
from wardlens.jobs.resume import process_incrementally
from wardlens.jobs.sorted_export import export_sorted
from wardlens.plans.runs_sql import COHORT_REPORT_RUN
from wardlens.sources import storage
from wardlens.sources.hospital import MissingInputError


def get_part_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def test_reports_validate_all_inputs_before_any_write(spark, tiny_folder, tmp_path):
    patients = pq.read_table(f"{tiny_folder}/patients.parquet")
    pq.write_table(patients.drop_columns("dod"), tmp_path / "patients.parquet")
    with pytest.raises(MissingInputError, match="patients.dod, admissions, icustays"):
        cohort_reports.run_cohort_reports(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_interrupted_run_recomputes_only_incomplete_reports(
    spark, tiny_folder, tmp_path, monkeypatch
):
    def write_or_interrupt(df, folder, name):
        if name != "top_lab_tests":
            return storage.write_table(df, folder, name)
        Path(folder, name).mkdir(parents=True)
        Path(folder, name, "part-half.parquet").write_text("made-up remains of a write")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cohort_reports, "write_table", write_or_interrupt)
        cohort_reports.run_cohort_reports(spark, tiny_folder, str(tmp_path))
    completed = {
        path: mtime
        for path, mtime in get_part_file_mtimes(tmp_path).items()
        if path.stem != "part-half"
    }
    assert len({path.parent for path in completed}) == 9

    reports = cohort_reports.run_cohort_reports(spark, tiny_folder, str(tmp_path))
    assert completed.items() < get_part_file_mtimes(tmp_path).items()
    assert_matches_sql(
        cohort_reports.reports_to_long_format(reports), tiny_folder, COHORT_REPORT_RUN
    )


def test_incremental_processing_resumes_with_only_unprocessed_rows(spark, tmp_path):
    keys_per_batch = []

    def double_ids(batch_df):
        keys_per_batch.append({key for (key,) in collect_rows(batch_df)})
        if len(keys_per_batch) == 2:
            batch_df.write.parquet(f"{tmp_path}/part=1")
            (tmp_path / "part=1" / storage.SUCCESS_MARKER).unlink()
            raise InterruptedError
        return batch_df.withColumn("twice", F.col("id") * 2)

    with pytest.raises(InterruptedError):
        process_incrementally(
            spark.range(30), ["id"], double_ids, str(tmp_path), rows_per_part=10
        )
    result_df = process_incrementally(
        spark.range(30), ["id"], double_ids, str(tmp_path), rows_per_part=30
    )
    assert keys_per_batch[2] == set(range(30)) - keys_per_batch[0]
    assert_rows(result_df, [(key, 2 * key) for key in range(30)])


def test_annotation_rerun_keeps_existing_notes_and_appends_new_ones(spark, tmp_path):
    def annotate(texts, label):
        notes = table(spark, "noteevents", "note_id text", enumerate(texts))
        lexicon = table(
            spark,
            "lexicon",
            "entry_id kind phrase label",
            [(1, "term", "fever", label)],
        )
        return annotate_notes(notes, lexicon, str(tmp_path)).select(
            "note_id", "terms.label"
        )

    annotate(["Fever", None], "FIRST RUN")
    result_df = annotate(["Fever", None, "Fever"], "SECOND RUN")
    assert_rows(result_df, [(0, ["FIRST RUN"]), (1, []), (2, ["SECOND RUN"])])


def test_extract_overwrites_only_its_own_code_partition(spark, tiny_folder, tmp_path):
    def extract_and_count(code):
        return extract_cohort(spark, tiny_folder, str(tmp_path), code)[
            "labevents"
        ].count()

    initial_count = extract_and_count("99591")
    assert extract_and_count("../99591") == 0
    other_mtimes = get_part_file_mtimes(tmp_path / "code=..%2F99591")
    assert extract_and_count("99591") == initial_count > 0
    assert get_part_file_mtimes(tmp_path / "code=..%2F99591") == other_mtimes != {}


def test_refresh_chart_tables_is_idempotent(spark, tiny_folder, tmp_path):
    def refresh():
        return refresh_chart_tables(spark, tiny_folder, str(tmp_path), "2213-01-01")

    first_run = {name: collect_rows(df) for name, df in refresh().items()}
    for name, df in refresh().items():
        assert_rows(df, first_run[name])


def test_export_is_sorted_in_filename_order_and_splits_skewed_keys(spark, tmp_path):
    key = F.when(F.col("id") % 2 == 0, 500).when(
        F.col("id") % 9 > 0, F.col("id") * 7 % 1_000
    )
    result_df = export_sorted(
        spark.range(0, 4_000, 1, 8).select(key.alias("k")), str(tmp_path), "t", ["k"]
    )
    keys_per_file = [
        pq.read_table(path)["k"].to_pylist()
        for path in sorted(get_part_file_mtimes(tmp_path))
    ]
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert keys == sorted(keys, key=lambda key: (key is None, key))
    assert max(map(len, keys_per_file)) < 1_000
    assert_rows(result_df, enumerate(keys, start=1))


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    for name in ("exports/patients.csv", "patients.parquet"):
        (tmp_path / name).write_text("precious")
        with pytest.raises(FileExistsError):
            storage.write_table(spark.range(1), str(tmp_path), name.split("/")[0])
        assert (tmp_path / name).read_text() == "precious"


def test_json_records_keep_null_fields(spark, tmp_path):
    df = spark.range(1, numPartitions=1).withColumn("share", F.lit(None).cast("double"))
    assert_rows(storage.write_json_records(df, str(tmp_path), "records"), [(0, None)])
    assert [
        json.loads(path.read_text()) for path in get_part_file_mtimes(tmp_path)
    ] == [{"id": 0, "share": None}]


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={storage.CHECKPOINT_SETTING: "hdfs:///shared"}, sparkContext=context
    )
    assert storage.get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_cli_runs_queries_and_sql(spark, tiny_folder, tmp_path, capsys):
    cli.main(["query", "overview.top_diagnoses", tiny_folder])
    assert "SEPSIS" in capsys.readouterr().out

    (tmp_path / "size.sql").write_text("SELECT count(*) AS n FROM ADMISSIONS;")
    cli.main(["sql", f"{tmp_path}/size.sql", tiny_folder, "--output", str(tmp_path)])
    num_admissions = pq.read_metadata(f"{tiny_folder}/admissions.parquet").num_rows
    assert pq.read_table(tmp_path / "size").to_pylist() == [{"n": num_admissions}]
