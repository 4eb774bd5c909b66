"""Tests for ROC curves and AUC metrics against brute-force per-threshold and pairwise references."""

import random
from math import inf, nan

import numpy as np
import pytest

from tests.support import assert_rows, create_df
from wardlens.models.discrimination import compute_discrimination_metrics, roc_curve

SCHEMA = "ward string, label int, score double"


def reference_pairwise_metrics(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    concordance = (np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
    variance = sum(
        placements.var(ddof=1) / len(placements)
        for placements in (concordance.mean(axis=0), concordance.mean(axis=1))
    )
    average_precision = np.mean(
        [labels[scores >= score].mean() for score in scores[labels == 1]]
    )
    return *concordance.shape, concordance.mean(), variance**0.5, average_precision


def reference_threshold_metrics(labels, scores):
    is_positive = np.asarray(labels) == 1
    scores = np.asarray(scores)
    for threshold in np.unique(scores):
        score_masks = scores == threshold, scores >= threshold, scores < threshold
        counts = [
            int((score_mask & class_mask).sum())
            for score_mask in score_masks
            for class_mask in (is_positive, ~is_positive)
        ]
        predicted_positive = score_masks[1]
        yield threshold, *counts, predicted_positive[
            is_positive
        ].mean(), predicted_positive[~is_positive].mean(), is_positive[
            predicted_positive
        ].mean()


def test_roc_and_auc_are_exact_with_ties_and_group_spanning_blocks(spark, as_if_large):
    rng, data_by_ward = random.Random(2), {}
    for ward, size in {"large": 600, "small": 30, None: 40}.items():
        labels = [int(rng.random() < 0.3) for _ in range(size)]
        data_by_ward[ward] = labels, [
            rng.choice([0.0, -0.0, *[round(rng.gauss(label), 1)] * 4])
            for label in labels
        ]
    invalid_rows = [
        ("large", None, 1.0),
        ("large", 2, 1.0),
        ("large", 1, None),
        ("small", 0, nan),
        ("other", 1, inf),
    ]
    valid_rows = [
        (ward, *row) for ward, columns in data_by_ward.items() for row in zip(*columns)
    ]

    curve_df = roc_curve(
        create_df(spark, SCHEMA, valid_rows + invalid_rows), "label", "score", ["ward"]
    )
    assert_rows(
        curve_df,
        [
            (ward, *point)
            for ward, columns in data_by_ward.items()
            for point in reference_threshold_metrics(*columns)
        ],
    )
    assert_rows(
        compute_discrimination_metrics(curve_df, ["ward"]),
        [
            (ward, *reference_pairwise_metrics(*columns))
            for ward, columns in data_by_ward.items()
        ],
    )


def test_metrics_are_null_when_a_class_has_too_few_samples(spark):
    rows = [
        ("alive", 0, 1.0),
        ("alive", 0, 2.0),
        ("dead", 1, 1.0),
        ("pair", 0, 1.0),
        ("pair", 1, 1.0),
    ]
    rows += [("apart", label, label + i / 10) for label in (0, 1) for i in range(3)]
    curve_df = roc_curve(create_df(spark, SCHEMA, rows), "label", "score", ["ward"])
    assert_rows(
        compute_discrimination_metrics(curve_df, ["ward"]),
        [
            ("alive", 0, 2, None, None, None),
            ("dead", 1, 0, None, None, 1.0),
            ("pair", 1, 1, 0.5, None, 0.5),
            ("apart", 3, 3, 1.0, 0.0, 1.0),
        ],
    )
    assert_rows(
        compute_discrimination_metrics(
            roc_curve(create_df(spark, SCHEMA, []), "label", "score")
        ),
        [(0, 0, None, None, None)],
    )
