"""End-to-end workflow tests, from exports to models and curves, and query invariants not expressible in SQL."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, collect_rows
from tests.variants import write_variant
from wardlens.jobs.record_audit import CHECKS, FINDINGS, audit_records
from wardlens.plans import cohort, measurements, preparation, survival


def read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet")


def test_logrank_expected_event_totals_equal_observed(spark, sample_folder):
    comparisons = (
        survival.logrank_test(spark, sample_folder)
        .toArrow()
        .to_pandas()
        .groupby("comparison")
    )
    assert comparisons.degrees_of_freedom.max().to_dict() == {
        "age_band": 2,
        "gender": 1,
    }
    assert comparisons.expected.sum().tolist() == pytest.approx(
        comparisons["observed"].sum().tolist()
    )


def test_measurement_columns_match_matrix(spark, tiny_folder):
    matrix = collect_rows(measurements.measurement_matrix(spark, tiny_folder))
    assert_rows(
        measurements.measurement_columns(spark, tiny_folder),
        [(*row[:3], *row[4:], *row[3]) for row in matrix],
    )


def test_predefined_one_hot_split_and_sample_queries(spark, tiny_folder):
    admissions = read(tiny_folder, "admissions").to_pandas()
    totals = (
        preparation.one_hot(spark, tiny_folder)
        .drop("hadm_id")
        .toArrow()
        .to_pandas()
        .sum()
        .to_dict()
    )
    assert totals == {
        f"{column}_{level}": count
        for column in ("admission_type", "insurance")
        for level, count in sorted(admissions[column].value_counts().items())[1:]
    }
    split_counts = Counter(
        split
        for _, split in collect_rows(preparation.train_test_split(spark, tiny_folder))
    )
    assert (len(admissions), split_counts) == (
        100,
        {"test": 20, "validation": 16, "train": 64},
    )

    conditions = cohort.condition_cohort(spark, tiny_folder)
    sampled_rows = set(
        collect_rows(
            cohort.cohort_sample(spark, tiny_folder).select(conditions.columns)
        )
    )
    assert len(sampled_rows) == 5 and sampled_rows <= set(collect_rows(conditions))


def test_audit_summarizes_findings_and_overwrites_previous_output(
    spark, tiny_folder, empty_folder, tmp_path
):
    folder = write_variant(
        tiny_folder,
        tmp_path,
        lambda name, rows: rows[5:] if name == "patients" else rows,
    )
    result = audit_records(spark, folder, f"{tmp_path}/audit")
    counts = Counter(
        (name, finding)
        for name, _, _, findings in collect_rows(result["findings"])
        for finding in findings
    )
    assert {finding for _, finding in counts} == set(FINDINGS)
    totals = {name: len(read(folder, name)[0].unique()) for name in CHECKS}
    assert_rows(
        result["summary"],
        [
            (name, totals[name], *(counts[name, finding] for finding in FINDINGS))
            for name in CHECKS
        ],
    )

    result = audit_records(spark, empty_folder, f"{tmp_path}/audit")
    assert result["findings"].count() == 0
    assert_rows(result["summary"], [(name, *[0] * 7) for name in CHECKS])
