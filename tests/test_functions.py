"""Tests for column expressions on typical values and edge cases."""

from datetime import datetime
from math import inf, nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import at, create_df, collect_rows, settings
from wardlens.functions import arrays, numeric, temporal, text


def evaluate(spark, data_type, values, expression):
    df = create_df(spark, f"v {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(expression))]


def test_non_finite_values_become_null(spark):
    values = [1.5, 0.0, nan, inf, -inf, None]
    assert (
        evaluate(spark, "double", values, numeric.finite_or_null("v"))
        == [1.5, 0.0] + [None] * 4
    )


def test_format_one_decimal_rounds_half_up_without_scientific_notation(spark):
    expected = {
        28.05: "28.1",
        0.25: "0.3",
        28.0: "28.0",
        1e9: "1000000000.0",
        -0.04: "0.0",
        inf: None,
    }
    assert evaluate(spark, "double", expected, numeric.format_one_decimal("v")) == list(
        expected.values()
    )


def test_format_percentage_rounds_half_up(spark):
    labels = evaluate(
        spark, "bigint", [140, 3, 29, 2000], numeric.format_percentage("v", F.lit(2000))
    )
    assert labels == ["7.0%", "0.2%", "1.5%", "100.0%"]


def test_bins_are_left_closed(spark):
    bins = evaluate(
        spark,
        "int",
        [17, 18, 40, 79, 80, None],
        numeric.bin_values("v", [18, 40, 60, 80]),
    )
    assert bins == [None, "18-40", "40-60", "60-80", None, None]


def test_recode_defaults_passes_through_or_raises_on_unmapped_values(spark):
    values, mapping = ["a", "z", None], {"a": "A"}
    assert evaluate(spark, "string", values, numeric.recode("v", mapping, "?")) == [
        "A",
        "?",
        None,
    ]
    assert (
        evaluate(spark, "string", values, numeric.recode("v", mapping, F.col("v")))[1]
        == "z"
    )
    with pytest.raises(PySparkException, match="Unlisted value: z"):
        create_df(spark, "v string", [("z",)]).select(
            numeric.recode("v", mapping, strict=True)
        ).collect()


def test_whole_days_are_floored(spark):
    start = F.lit("2201-01-01 23:00:00").cast("timestamp_ntz")
    ends = [at(11), at(25), at(47), at(46.999), None]
    days = evaluate(spark, "timestamp_ntz", ends, temporal.whole_days(start, "v"))
    assert days == [-1, 0, 1, 0, None]


def test_temporal_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2021, 3, 14, 2, 30, 0, 999_999)
    midnight = F.lit("2021-03-14").cast("timestamp_ntz")
    expression = F.struct(
        temporal.format_timestamp("v"), temporal.elapsed_micros(midnight, "v")
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        results = evaluate(spark, "timestamp_ntz", [dst_gap_time], expression)
    assert results == [("2021-03-14 02:30:00", 9_000_999_999)]


def test_parse_timestamp_accepts_only_three_formats(spark):
    valid = {
        "2201-02-03": datetime(2201, 2, 3),
        " 2201-02-03 04:05:06 ": datetime(2201, 2, 3, 4, 5, 6),
        "0001-01-01T23:59:59": datetime(1, 1, 1, 23, 59, 59),
    }
    missing = [None, "", "  "]
    malformed = [
        "2201-02-29",
        "0000-01-01",
        "2201-2-3",
        "2201-02-03 24:00:00",
        "2201-02-03\n",
    ]
    malformed += [
        "2201-02-03 04:05",
        "2201-02-03 04:05:06Z",
        "2201-02-03 23:59:60",
        "now",
    ]
    parsed = temporal.parse_timestamp("v")
    expression = F.struct(parsed, temporal.is_malformed("v", parsed))
    assert evaluate(spark, "string", [*valid, *missing, *malformed], expression) == (
        [(timestamp, False) for timestamp in valid.values()]
        + [(None, False)] * len(missing)
        + [(None, True)] * len(malformed)
    )


def test_strict_parsing_fails_on_malformed_but_not_on_missing_text(spark):
    strict = temporal.parse_timestamp("v", strict=True)
    assert evaluate(spark, "string", ["", None, "2201-01-01"], strict) == [
        None,
        None,
        at(0),
    ]
    with pytest.raises(PySparkException, match="Malformed timestamp: ongoing"):
        create_df(spark, "v string", [("ongoing",)]).select(strict).collect()


def test_tokenize(spark):
    expected = {
        "Gave 2.5mg, X-ray.": ("gave", "2.5mg", "x", "ray"),
        "pt's a_b 1.2.3. a.1 1.a 1..2": (
            "pt",
            "s",
            "a",
            "b",
            "1.2.3",
            "a",
            "1",
            "1",
            "a",
            "1",
            "2",
        ),
        "ÖDEM\xa0Боль🙂痛み ٣.٤": ("ödem", "боль", "痛み", "٣.٤"),
        "a1" * 50_000: ("a1" * 50_000,),
        " ?! ": (),
        None: None,
    }
    assert evaluate(spark, "string", expected, text.tokenize("v")) == list(
        expected.values()
    )


def test_contains_ignoring_case_matches_literally(spark):
    has_term = text.contains_ignoring_case("v", "type 2.")
    assert evaluate(spark, "string", ["PreTYPE 2.", "type 21", None], has_term) == [
        True,
        False,
        None,
    ]


def test_one_hot_encode_returns_zeros_for_unseen_values(spark):
    encoded = evaluate(
        spark,
        "string",
        ["a", "c", "x", None],
        arrays.one_hot_encode("v", ["a", "b", "c"]),
    )
    assert encoded == [(1, 0, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0)]


def test_densify_fills_missing_slots_with_zeros(spark):
    data_type = "array<struct<slot: int, values: array<double>>>"
    entries = [[(0, [1.0, 2.0]), (2, [3.0, 4.0])], [(1, [5.0, 6.0])]]
    dense = evaluate(spark, data_type, entries, arrays.densify("v", slots=3, width=2))
    assert dense == [(1, 2, 0, 0, 3, 4), (0, 0, 5, 6, 0, 0)]
