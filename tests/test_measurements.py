"""Tests for the measurement matrix, windows and features against hand-computed examples."""

import re
from dataclasses import replace
from math import nan, sqrt

import pytest

from tests.support import assert_rows, at, settings, table
from wardlens.measurements.matrix import (
    build_item_matrix,
    build_listed_item_matrix,
    with_item_columns,
)
from wardlens.measurements.readings import Readings

COLUMNS = "subject_id hadm_id charttime itemid valuenum"


@pytest.fixture(scope="module")
def readings(spark):
    chart_rows = [
        (0, 10, 8.0),
        (0, 10, 12.0),
        (24, 10, 20.0),
        (73, 9, 99.0),
        (1, 3, nan),
    ]
    return Readings(
        table(
            spark,
            "chartevents",
            COLUMNS,
            [(1, 1, at(hour), *rest) for hour, *rest in chart_rows],
        ),
        table(spark, "labevents", COLUMNS, [(1, 1, at(24), 9, 4.0)]),
    )


@pytest.fixture(scope="module")
def admissions(spark):
    return table(spark, "admissions", "subject_id hadm_id admittime", [(1, 1, at(0))])


def test_chart_and_lab_items_get_separate_columns(readings):
    matrix = with_item_columns(
        build_item_matrix(readings, fill="none"), readings.item_names
    )
    assert matrix.columns[3:] == ["chart_9", "chart_10", "lab_9"]
    assert_rows(
        matrix.drop("subject_id", "hadm_id"),
        [
            (at(0), None, 10.0, None),
            (at(24), None, 20.0, 4.0),
            (at(73), 99.0, None, None),
        ],
    )


def test_forward_fill_spans_blocks_and_batches_but_not_admissions(spark, as_if_large):
    hourly_rows = [
        (1, hadm_id, at(hour), 1, float(hour))
        for hadm_id in (1, 2)
        for hour in range(100)
    ]
    sparse_rows = [
        (1, 1, at(3), 2, 7.0),
        (1, 1, at(90), 2, 0.0),
        (1, 1, at(99), 2, 5.0),
    ]
    readings = Readings(
        table(spark, "chartevents", COLUMNS, hourly_rows),
        table(spark, "labevents", COLUMNS, sparse_rows),
    )
    filled_values = [0.0] * 3 + [7.0] * 87 + [0.0] * 9 + [5.0] + [0.0] * 100
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows(
            build_item_matrix(readings, fill="forward"),
            [
                (*row[:3], [row[4], value])
                for row, value in zip(hourly_rows, filled_values)
            ],
        )
