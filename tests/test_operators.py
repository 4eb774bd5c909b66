"""Test generic operators against naive implementations on skewed and edge-case multi-block input."""

import random
from collections import Counter
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows, create_df, collect_rows, settings
from wardlens.operators import (
    encoding,
    imputation,
    ordering,
    sampling,
    scaling,
    summaries,
)
from wardlens.operators.bounded import TooManyRowsError, collect_at_most
from wardlens.operators.joins import lookup_join, with_accurate_size_stats
from wardlens.operators.named_sql import run_sql
from wardlens.operators.quantiles import exact_quantiles

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "b", None]
    return [(key, rng.choice(groups), float(rng.randrange(60))) for key in range(400)]


@pytest.fixture(scope="module")
def skewed(spark, skewed_rows):
    return create_df(spark, "id bigint, g string, v double", skewed_rows)


@pytest.fixture(params=[ordering.MAX_BROADCAST_BLOCKS, 2])
def few_or_many_blocks(request, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_BROADCAST_BLOCKS", request.param)


def test_skewed_group_spans_blocks_and_running_aggregates_match_window_functions(
    skewed, few_or_many_blocks
):
    blocks = ordering.sorted_blocks(skewed, ["id"], by=["g"])
    assert (
        blocks.rows.groupBy(ordering.BLOCK).count().agg(F.max("count")).first()[0] < 100
    )

    value = F.nullif("v", F.lit(7.0))
    factor = 1 - F.col("v") / 1000
    running_aggs = {
        "up_to": ordering.running_sum(value),
        "onward": ordering.running_sum(value, reverse=True),
        "product": ordering.running_product(factor),
    }
    asc_window, desc_window = (
        Window.partitionBy("g").orderBy(key) for key in ("id", F.desc("id"))
    )
    expected_df = skewed.select(
        "id",
        F.sum(value).over(asc_window),
        F.sum(value).over(desc_window),
        F.product(factor).over(asc_window),
    )
    assert_rows(
        blocks.with_running(running_aggs).rows.select("id", *running_aggs),
        expected_df.collect(),
    )


def test_rows_are_numbered_across_blocks(skewed, skewed_rows, few_or_many_blocks):
    numbered_df, row_count = ordering.number_rows(skewed, [F.desc("v"), "id"])
    sorted_rows = sorted(skewed_rows, key=lambda row: (-row[2], row[0]))
    assert row_count == len(skewed_rows)
    assert_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)],
    )


def test_block_summaries_are_not_broadcast_above_threshold(skewed, monkeypatch, capsys):
    monkeypatch.setattr(ordering, "MAX_BROADCAST_BLOCKS", 2)
    ordering.number_rows(skewed, ["id"])[0].explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "buckets", [[], [1, 2, 3], [1, 1, 2, 2, 3, 3, 4, 4], [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]]
)
def test_ntile_puts_the_larger_buckets_first(spark, buckets):
    assert_rows(
        ordering.ntile(spark.range(len(buckets)), ["id"], 4, "q"), enumerate(buckets)
    )


def test_exact_quantiles_match_numpy(skewed, skewed_rows):
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "high": 1.0}
    expected = []
    for group in ("hot", "a", "b", None):
        values = [value for _, key, value in skewed_rows if key == group]
        expected.append(
            (
                group,
                len(values),
                np.mean(values),
                *np.quantile(values, [*probabilities.values()]),
            )
        )
    assert_rows(exact_quantiles(skewed, "v", probabilities, ["g"]), expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 50 > 0, F.col("id") % 100
    )
    fact_df = spark.range(0, 9_000, 1, 8).withColumn("key", join_key)
    lookup_df = create_df(
        spark, "key bigint, name string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    )
    salted_counts = Counter(collect_rows(lookup_join(fact_df, lookup_df, ["key"], how)))
    assert salted_counts == Counter(collect_rows(fact_df.join(lookup_df, ["key"], how)))


def test_salted_lookup_join_spreads_identical_hot_key_rows_across_partitions(spark):
    fact_df = spark.range(0, 32_000, 1, 16).select((F.col("id") * 0).alias("key"))
    joined_df = lookup_join(fact_df, spark.range(10).toDF("key"), ["key"])
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 12_000
    )


def test_small_aggregate_of_large_table_is_broadcast_with_accurate_size_stats(
    spark, capsys
):
    fact_df = spark.range(1_000_000).select((F.col("id") % 3).alias("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        lookup_join(
            fact_df, with_accurate_size_stats(fact_df.groupBy("key").count()), ["key"]
        ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_splits_have_exact_sizes_and_ignore_row_order_and_partitioning(spark):
    def assign_splits(df, seed=42):
        return dict(
            sampling.split_exactly(
                df, "id", sampling.TEST_AND_VALIDATION, seed
            ).collect()
        )

    small_df = spark.range(11)
    baseline_splits = assign_splits(spark.range(15))
    assert Counter(assign_splits(small_df).values()) == {
        "test": 3,
        "validation": 2,
        "train": 6,
    }
    assert Counter(baseline_splits.values()) == {"test": 3, "validation": 3, "train": 9}
    assert (
        assign_splits(spark.range(14, -1, -1, 3))
        == baseline_splits
        != assign_splits(spark.range(15), seed=1)
    )


def test_split_sizes_stay_exact_with_hash_prefix_collisions(spark):
    split_df = sampling.split_exactly(
        spark.range(1_000_003), "id", sampling.TEST_AND_VALIDATION
    )
    expected_sizes = [("test", 200_001), ("validation", 160_001), ("train", 640_001)]
    assert_rows(split_df.groupBy("split").count(), expected_sizes)


def test_samples_have_exact_size_and_are_deterministic(spark):
    sampled_rows = collect_rows(sampling.sample_exactly(spark.range(1_000), "id", 5))
    assert [rank for rank, _ in sampled_rows] == [1, 2, 3, 4, 5]
    assert len({key for _, key in sampled_rows}) == 5
    assert (
        collect_rows(sampling.sample_exactly(spark.range(999, -1, -1, 3), "id", 5))
        == sampled_rows
    )
    assert sampling.sample_exactly(spark.range(3), "id", 5).count() == 3


def test_impute_median_fills_per_group_including_null_group(spark):
    rows = [
        (1, 1.0),
        (1, 2.0),
        (1, 3.0),
        (1, 4.0),
        (1, nan),
        (None, 9.0),
        (None, None),
        (2, inf),
    ]
    df = create_df(spark, "g int, v double", rows)
    imputed_df = imputation.impute_median(df, "v", ["g"])
    assert_rows(
        imputed_df.filter("was_missing"),
        [(1, 2.5, True), (None, 9.0, True), (2, None, True)],
    )
    assert_rows(
        imputation.impute_median(df, "v").filter("was_missing").select("v"),
        [(3.0,)] * 3,
    )


def test_impute_mode_breaks_ties_by_smallest_value(spark):
    df = create_df(
        spark, "a string, b string", [("b", None), ("a", None), (None, None)]
    )
    assert_rows(
        imputation.impute_mode(df, ["a", "b"]), [("b", None), ("a", None), ("a", None)]
    )


def test_one_hot_can_drop_the_first_category(spark):
    df = create_df(spark, "id int, sex string", [(1, "M"), (2, "F"), (3, None)])
    encoded_df = encoding.one_hot(df, ["sex"])
    assert encoded_df.columns == ["id", "sex_F", "sex_M"]
    assert_rows(encoded_df, [(1, 0, 1), (2, 1, 0), (3, 0, 0)])
    assert encoding.one_hot(df, ["sex"], drop_first=True).columns == ["id", "sex_M"]


def test_one_hot_resolves_case_insensitive_column_name_collisions(spark):
    df = create_df(
        spark,
        "payer string, payer_self int",
        [("Medicare", 7), ("MEDICARE", 8), ("Self", 9)],
    )
    encoded_df = encoding.one_hot(df, ["payer"])
    assert encoded_df.columns == [
        "payer_self",
        "payer_MEDICARE",
        "payer_Medicare_2",
        "payer_Self_2",
    ]
    assert_rows(encoded_df, [(7, 0, 1, 0), (8, 1, 0, 0), (9, 0, 0, 1)])


def test_fitted_encoder_transforms_unseen_data(spark):
    schema = "x double, c string, never string"
    train_df = create_df(
        spark, schema, [(1.0, "b", None), (4.0, "B", None), (nan, None, None)]
    )
    encoder = encoding.TableEncoder.fit(train_df, ["x"], ["c", "never"])
    encoded_df = encoder.transform(
        create_df(spark, schema, [(None, None, "z"), (7.0, "new", None)])
    )
    assert encoded_df.schema["features"].metadata["names"] == ["x", "c_B", "c_b"]
    assert_rows(
        encoded_df.select("levels", "features"),
        [(["c_B"], [2.5, 1, 0]), (["c_new"], [7.0, 0, 0])],
    )


def test_standardize_scales_numeric_columns_and_maps_constants_to_zero(spark):
    rows = [
        (1, 1.0, 0.1, "a", None),
        (2, 3.0, 0.1, "b", None),
        (3, inf, 0.1, "c", None),
    ]
    df = create_df(spark, "id int, x double, same double, s string, never int", rows)
    expected = [
        (1, -1.0, 0.0, "a", None),
        (2, 1.0, 0.0, "b", None),
        (3, None, 0.0, "c", None),
    ]
    assert_rows(scaling.standardize(df, exclude=["id"]), expected)


def test_array_scaler_recovers_overall_statistics_from_group_statistics(spark):
    groups = [np.array([1.0, 2.0, 6.0]), np.array([10.0]), np.array([0.0, 4.0])]
    group_stats = [(len(values), [values.mean()], [values.var()]) for values in groups]
    df = create_df(
        spark, "n int, mean array<double>, variance array<double>", group_stats
    )
    scaler = scaling.ArrayScaler.fit(df, "mean", "n", "variance")
    all_values = np.concatenate(groups)
    assert [*scaler.means, *scaler.deviations] == pytest.approx(
        [all_values.mean(), all_values.std()]
    )


def test_top_counts_rank_null_first_on_ties(spark):
    df = create_df(spark, "name string", [("b",), (None,), ("a",), ("c",), ("c",)])
    assert collect_rows(summaries.top_counts(df, "name", 3)) == [
        ("c", 2),
        (None, 1),
        ("a", 1),
    ]


def test_profile_counts_nan_as_missing_and_handles_empty_tables(spark):
    df = create_df(spark, "x double, s string", [(nan, ""), (inf, None)])
    expected_full = [("full", "x", "double", 2, 2, 1), ("full", "s", "string", 2, 2, 1)]
    profile_df = summaries.profile({"full": df, "empty": df.select("s").limit(0)})
    assert_rows(profile_df, [*expected_full, ("empty", "s", "string", 0, 1, 0)])


def test_run_sql_uses_last_table_for_duplicate_name_and_does_not_leak_views(spark):
    sql = "WITH big AS (SELECT * FROM numbers WHERE id > 0) SELECT count(*), '{x}' FROM big -- end\n;"
    result_df = run_sql(
        spark, sql, [("NUMBERS", spark.range(10)), ("Numbers", spark.range(3))]
    )
    assert collect_rows(result_df) == [(2, "{x}")]
    assert not spark.catalog.tableExists("numbers")


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(TooManyRowsError):
        collect_at_most(spark.range(4), 3, "numbers")
