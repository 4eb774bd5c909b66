"""Tests for the outcome models: numerical correctness, held-out accuracy, reproducibility and data leakage."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.quality import area_under_roc
from tests.support import assert_rows, create_df, collect_rows
from wardlens.cohorts import join_stays_to_admissions
from wardlens.jobs.mortality_scoring import score_mortality, train_mortality_model
from wardlens.measurements.readings import Readings
from wardlens.models.mortality import LABEL, MortalityModel


def test_saved_forest_scores_match_trained_forest(spark, hospital, tmp_path):
    model = train_mortality_model(
        spark, hospital.folder, f"{tmp_path}/model", before="2209-01-01"
    )
    scores = score_mortality(spark, hospital.folder, f"{tmp_path}/model", str(tmp_path))
    expected = (
        model.score(join_stays_to_admissions(hospital.icustays, hospital.admissions))
        .toArrow()
        .to_pandas()
    )
    expected["used"] = (expected.admittime < "2209-01-01") & expected[LABEL].notna()
    columns = ["icustay_id", "used", "probability", "prediction"]
    assert_rows(scores, expected[columns].itertuples(index=False), tolerance=0)

    holdout = expected[~expected.used].dropna(subset=LABEL)
    assert "discharge_location" not in model.encoder.levels
    assert area_under_roc(holdout[LABEL], holdout.probability) > 0.6


def test_forest_max_depth_is_configurable(spark, tiny_folder, tmp_path):
    model = train_mortality_model(
        spark, tiny_folder, str(tmp_path), before="2209-01-01", max_depth=2
    )
    assert collect_rows(model.forest.nodes.agg(F.max("depth"))) == [(2,)]


def test_forest_trained_without_positive_labels_predicts_zero(spark):
    schema = f"icustay_id bigint, los double, insurance string, {LABEL} int"
    stays = create_df(spark, schema, [(1, None, None, 0), (2, None, None, None)])
    scored = MortalityModel.fit(stays, ["insurance"], trees=3).score(stays)
    assert_rows(scored.select("probability", "prediction"), [(0.0, 0)] * 2)
