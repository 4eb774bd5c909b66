"""Tests for forest task sizes and shuffle volume as the row count grows."""

import numpy as np
import pyarrow as pa

from wardlens.functions.matrices import from_matrix, pack_columns, unpack_columns
from wardlens.models import forest
from wardlens.models.splits import FeatureLayout
from wardlens.models.trees import ForestSettings


def test_samples_per_task_do_not_exceed_subtree_limit():
    sample_counts = np.array([499, 499, 200, 300, 1, 500, 250, 251])
    assert np.bincount(
        forest._assign_subtree_tasks(sample_counts, 500), sample_counts
    ).tolist() == [499, 499, 500, 1, 500, 250, 251]


def test_pack_columns_downcasts_losslessly():
    matrix = np.array(
        [[-1, 128, 40_000, 2.0**31, 0.1, np.nan], [127, 0, 0, 0, 1, np.inf]]
    )
    packed = pack_columns(matrix)
    assert len(packed) == 6 + 2 * (1 + 2 + 4 + 8 + 8 + 8)
    assert np.array_equal(unpack_columns(pa.scalar(packed), 6), matrix, equal_nan=True)


def test_large_forest_matches_broadcast_scores_without_staging_rows_per_tree(
    spark, as_if_large, monkeypatch
):
    rng = np.random.default_rng(0)
    staged_dfs = []
    original_stage = forest.stage
    cells = np.column_stack([rng.normal(size=400), rng.integers(3, size=400)])
    examples = pa.table(
        {
            "key": np.arange(400),
            "cells": from_matrix(cells),
            "label": rng.integers(2, size=400),
        }
    )
    model = forest.train_forest(
        spark.createDataFrame(examples), FeatureLayout(1, (3,)), ForestSettings(trees=5)
    )
    df = spark.createDataFrame(
        pa.table({"cells": from_matrix(np.vstack([cells, cells[:9], [[0.5, -1]]]))})
    )
    broadcast_scores = sorted(model.score(df).collect())

    monkeypatch.setattr(forest, "MAX_BROADCAST_NODES", 100)
    monkeypatch.setattr(forest, "VISITS_PER_TASK", 300)
    monkeypatch.setattr(
        forest,
        "stage",
        lambda *args: staged_dfs.append(original_stage(*args)) or staged_dfs[-1],
    )
    assert sorted(model.score(df).collect()) == broadcast_scores
    assert max(staged_df.count() for staged_df in staged_dfs) == 401
    assert model.score(df.limit(0)).collect() == []
