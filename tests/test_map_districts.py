"""Partitioning a map by district changes the data shuffled between blocks, but not the resulting positions."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from wardlens.sources.storage import stage_bucketed


def test_cogroup_does_not_shuffle_bucketed_side(spark, as_if_large):
    graph = stage_bucketed(
        spark.range(60).selectExpr("id % 3 AS district"), "graph", 5, "district"
    )
    grouped_messages = spark.range(3).repartition(5, "id").groupBy("id")
    cogrouped = graph.groupBy("district").cogroup(grouped_messages)
    sizes = cogrouped.applyInArrow(
        lambda left, right: pa.table({"rows": [len(left) + len(right)]}), "rows long"
    )
    assert sizes._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [row.rows for row in sizes.collect()] == [21] * 3
