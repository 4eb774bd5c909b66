"""Test that streaming results match batch results regardless of micro-batch boundaries or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, at, create_df, collect_rows, table
from wardlens.measurements.readings import TIME_KEY, filter_valid_events
from wardlens.notes import signals
from wardlens.reports.cohort import top_lab_tests
from wardlens.reports.overview import build_event_timeline
from wardlens.sources.hospital import Hospital
from wardlens.sources.storage import SUCCESS_MARKER
from wardlens.streaming import lab_counts, measurements, note_signals, timeline
from wardlens.streaming.runner import Destination, read_table_stream
from wardlens.streaming.segments import SegmentLog


@pytest.fixture
def rough(spark, rough_folder):
    return Hospital(spark, rough_folder)


@pytest.fixture
def destination(tmp_path):
    return Destination(f"{tmp_path}/stream")


@pytest.fixture
def run_with_a_stop(spark, rough, destination, tmp_path):
    """Return a function that runs a stream with a simulated crash and restart.

    It processes an empty batch and half the rows, deletes the last checkpoint commit,
    then restarts with the remaining rows.
    """

    def write_source_files(table_names, filename, row_slice):
        for table_name in table_names:
            (tmp_path / table_name).mkdir(exist_ok=True)
            pq.write_table(
                pq.read_table(rough.path(table_name))[row_slice],
                tmp_path / table_name / filename,
            )

    def run(table_names, start_query, inject_fault=lambda: None):
        def run_query():
            streams = (
                read_table_stream(spark, str(tmp_path), table_name)
                for table_name in table_names
            )
            start_query(*streams).awaitTermination()

        write_source_files(table_names, "none.parquet", slice(0))
        run_query()
        write_source_files(table_names, "even.parquet", slice(0, None, 2))
        run_query()
        for commit_file in Path(destination.folder, "progress", "commits").glob("*1*"):
            commit_file.unlink()
        inject_fault()
        write_source_files(table_names, "odd.parquet", slice(1, None, 2))
        run_query()

    return run


def test_means_deduplicate_rows_and_recover_from_partial_write(
    spark, rough, destination, run_with_a_stop
):
    def corrupt_segment():
        segment_dir = Path(destination.table, "batch=1")
        (segment_dir / SUCCESS_MARKER).unlink()
        assert measurements.read_measurement_means(spark, destination).count() == 0
        next(segment_dir.glob("part-*")).unlink()

    run_with_a_stop(
        ["chartevents"],
        lambda df: measurements.start_measurement_means_stream(df, destination, "year"),
        corrupt_segment,
    )
    grouped_readings = (
        filter_valid_events(rough.chartevents).distinct().groupBy(*TIME_KEY, "itemid")
    )
    expected_df = grouped_readings.agg(F.count("*"), F.avg("valuenum"))
    assert_rows(
        measurements.read_measurement_means(spark, destination),
        collect_rows(expected_df),
    )


def test_lab_ranking_aggregates_counts_across_micro_batches(
    spark, rough, destination, run_with_a_stop
):
    run_with_a_stop(
        ["labevents"],
        lambda df: lab_counts.start_lab_counts_stream(
            df, rough.d_codes, rough.admissions, destination
        ),
    )
    expected_counts = collect_rows(
        top_lab_tests(rough.labevents, rough.d_codes, rough.admissions, k=1_000)
    )
    expected_ranking = [
        (*row, rank) for rank, row in enumerate(expected_counts, start=1)
    ]
    assert_rows(lab_counts.read_lab_ranking(spark, destination), expected_ranking)


def test_timeline_contains_each_event_exactly_once(
    spark, rough, destination, run_with_a_stop
):
    table_names = ["admissions", "icustays", "procedureevents"]
    run_with_a_stop(
        table_names,
        lambda *streams: timeline.start_event_timeline_stream(*streams, destination),
    )
    expected_df = build_event_timeline(*map(rough.table, table_names))
    assert_rows(
        timeline.read_event_timeline(spark, destination), collect_rows(expected_df)
    )


def test_each_note_is_scored_exactly_once(spark, rough, destination, run_with_a_stop):
    run_with_a_stop(
        ["noteevents"],
        lambda df: note_signals.start_note_signals_stream(
            df, rough.lexicon, destination
        ),
    )
    expected_df = signals.compute_note_signals(rough.noteevents, rough.lexicon)
    assert_rows(
        note_signals.read_note_signals(spark, destination), collect_rows(expected_df)
    )


def test_late_arriving_row_is_appended_without_rewriting_files(
    spark, destination, tmp_path
):
    def ingest_batch(row_ids):
        rows = [(row_id, 1, 1, at(row_id % 50), 1, float(row_id)) for row_id in row_ids]
        batch_df = table(
            spark,
            "chartevents",
            "row_id subject_id hadm_id charttime itemid valuenum",
            rows,
        )
        batch_df.coalesce(1).write.parquet(f"{tmp_path}/chartevents", mode="append")
        stream_df = read_table_stream(spark, str(tmp_path), "chartevents")
        measurements.start_measurement_means_stream(
            stream_df, destination
        ).awaitTermination()
        return set(Path(destination.folder).rglob("part-*"))

    files_before = ingest_batch(range(50))
    files_after = ingest_batch([3, 50])
    assert files_before < files_after
    assert [pq.read_metadata(path).num_rows for path in files_after - files_before] == [
        1,
        1,
    ]
    updated_df = measurements.read_measurement_means(spark, destination).filter(
        "readings > 1"
    )
    assert collect_rows(updated_df) == [(1, 1, at(0), 1, 2, 25.0)]


def test_segment_compaction_reduces_files_read(spark, tmp_path):
    log = SegmentLog(
        spark,
        str(tmp_path),
        "row_id bigint, period int",
        partition_by=["period"],
        fan_in=2,
    )
    assert log.read().count() == 0
    for batch_id in range(7):
        log.append(create_df(spark, log.schema, [(batch_id, batch_id % 2)]), batch_id)
    log.append(create_df(spark, log.schema, [(99, 1)]), 6)

    assert_rows(log.read(), [(batch_id, batch_id % 2) for batch_id in range(7)])
    assert sorted({Path(file).parts[-3] for file in log.read().inputFiles()}) == [
        "batch=3",
        "batch=5",
        "batch=6",
    ]
    assert [Path(path).name for path in log.superseded()] == [
        "batch=0",
        "batch=1",
        "batch=2",
        "batch=4",
    ]
