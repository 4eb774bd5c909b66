"""Test the number of shuffles needed to deduplicate a micro-batch of readings."""

from pyspark.sql import functions as F

from tests.support import assert_rows, at, create_df
from wardlens.streaming import measurements


def test_drops_duplicate_and_already_processed_readings_with_one_shuffle_per_side(
    spark, as_if_large
):
    readings_df = create_df(
        spark,
        "row_id bigint, charttime timestamp_ntz",
        [(row_id, at(1)) for row_id in (1, 2, 2, 3)],
    )
    processed_df = create_df(spark, "row_id bigint, period date", [(3, at(1).date())])
    deduplicated_df = measurements._deduplicate_readings(
        readings_df, F.col("charttime").cast("date"), processed_df
    )
    expected_shuffles = 2
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == expected_shuffles
    )
    assert_rows(deduplicated_df.select("row_id"), [(1,), (2,)])
