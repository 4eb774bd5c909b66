"""Test survival analysis against worked examples and brute-force reference implementations."""

import math
import random
from functools import partial
from itertools import permutations

import numpy as np
import pytest

from tests.support import assert_rows, at, create_df, collect_rows, table
from wardlens.cohorts import get_stays_with_demographics
from wardlens.operators import block_tree, ordering
from wardlens.plans import survival
from wardlens.session import cached
from wardlens.survival import cox
from wardlens.survival.concordance import concordance_index
from wardlens.survival.discharge import forecast_discharge
from wardlens.survival.kaplan_meier import kaplan_meier, median_survival_time
from wardlens.survival.likelihood import PartialLikelihood, tied_factor_sums
from wardlens.survival.logrank import logrank_test
from wardlens.survival.subjects import time_to_death

pytestmark = pytest.mark.usefixtures("as_if_large")

SUBJECTS = "t bigint, event boolean, x double, y double"


@pytest.fixture
def tied_subjects(monkeypatch):
    """Generate subjects with a third tied at one time, so that the tie spans several blocks."""
    monkeypatch.setattr(ordering, "IN_MEMORY_ROWS", 15)
    rng, rows = random.Random(3), []
    for _ in range(240):
        x = float(rng.randrange(12))
        y = float(rng.randrange(2))
        time = (
            4
            if rng.random() < 1 / 3
            else int(rng.expovariate(0.03 * math.exp(0.2 * x))) - 1
        )
        rows.append((time, rng.random() < 0.8, x, y))
    return rows


def efron_log_likelihood(rows, beta):
    times, events, *covariates = map(np.array, zip(*rows))
    hazards = np.exp(beta @ np.array(covariates))
    total = 0.0
    for time in set(times[events]):
        event_hazards = hazards[events & (times == time)]
        tie_correction = (
            np.arange(len(event_hazards)) / len(event_hazards) * event_hazards.sum()
        )
        total += (
            np.log(event_hazards).sum()
            - np.log(hazards[times >= time].sum() - tie_correction).sum()
        )
    return total


def reference_concordance(rows):
    signs = [
        np.sign(first[2] - second[2])
        for first, second in permutations(rows, 2)
        if first[1]
        and (second[0] > first[0] or second[0] == first[0] and not second[1])
    ]
    concordant, discordant, tied = (signs.count(sign) for sign in (1, -1, 0))
    return (
        len(signs),
        concordant,
        discordant,
        tied,
        (concordant + tied / 2) / len(signs),
    )


def test_kaplan_meier_curve_confidence_interval_and_median(spark):
    subjects = create_df(
        spark, "t int, e int", [(1, 1), (2, 1), (2, 0), (3, 1), (4, 0), (None, 1)]
    )
    curve = kaplan_meier(subjects, "t", "e")
    rows = sorted(collect_rows(curve))
    expected_counts = [
        (0, 5, 0, 0),
        (1, 5, 1, 0),
        (2, 4, 1, 1),
        (3, 2, 1, 0),
        (4, 1, 0, 1),
    ]
    assert [row[:4] for row in rows] == expected_counts
    assert [row[4] for row in rows] == pytest.approx([1, 0.8, 0.6, 0.3, 0.3])
    assert rows[0][5:] == (1, 1)
    assert rows[1][5:] == pytest.approx((0.203809, 0.969180), abs=1e-6)
    assert collect_rows(median_survival_time(curve, "t")) == [(5, 3)]


def test_strata_are_independent_and_keep_negative_times(spark):
    subjects = create_df(
        spark, "g string, t int, e int", [("a", -2, 1), (None, 0, 1), (None, 5, 0)]
    )
    assert_rows(
        kaplan_meier(subjects, "t", "e", ["g"]).select("g", "t", "at_risk", "survival"),
        [("a", -2, 1, 0.0), ("a", 0, 0, 0.0), (None, 0, 2, 0.5), (None, 5, 1, 0.5)],
    )


def test_time_to_death_censors_survivors_and_excludes_undated_deaths(spark):
    admission_rows = [(key, key, at(12)) for key in range(4)]
    admissions = table(
        spark, "admissions", "hadm_id subject_id admittime", admission_rows
    )
    patient_rows = [(0, at(0), 1), (1, None, 0), (2, None, 1), (3, at(60), None)]
    patients = table(spark, "patients", "subject_id dod expire_flag", patient_rows)
    subjects = time_to_death(admissions, patients, "2201-01-11").select(
        "hadm_id", "days", "event"
    )
    assert_rows(subjects, [(0, -1, True), (1, 9, False), (3, 2, False)])


def test_concordance_matches_pairwise_reference(spark, tied_subjects):
    subjects = create_df(spark, SUBJECTS, [*tied_subjects, (1, True, None, 0.0)])
    assert_rows(
        concordance_index(subjects, "t", "event", "x"),
        [reference_concordance(tied_subjects)],
    )


@pytest.mark.parametrize(
    ("times", "expected"),
    [([1, 2, 3], -math.log(2) / 2), ([1, 1, 2], -math.log(6) / 2)],
)
def test_cox_coefficients_match_closed_form(spark, times, expected):
    subjects = create_df(spark, "t int, x int, e int", zip(times, [1, 0, 1], [1, 1, 1]))
    assert cox.fit_cox(subjects, "t", "e", ["x"]).coefficients == pytest.approx(
        [expected]
    )


def test_cox_fit_maximizes_reference_likelihood(spark, tied_subjects):
    subjects = create_df(
        spark,
        SUBJECTS,
        [*tied_subjects, (1, True, None, 0.0), (1, True, math.inf, 0.0)],
    )
    model = cox.fit_cox(subjects, "t", "event", ["x", "y"])
    beta = np.array(model.coefficients)
    steps = np.eye(2) * 1e-4
    log_likelihood = partial(efron_log_likelihood, tied_subjects)

    def gradient(point):
        return (
            np.array(
                [
                    log_likelihood(point + step) - log_likelihood(point - step)
                    for step in steps
                ]
            )
            / 2e-4
        )

    information = (
        np.array([gradient(beta - step) - gradient(beta + step) for step in steps])
        / 2e-4
    )
    assert gradient(beta) == pytest.approx([0, 0], abs=1e-4)
    assert model.std_errors == pytest.approx(
        np.sqrt(np.diag(np.linalg.inv(information))), rel=1e-5
    )

    fit_ll = log_likelihood(beta)
    null_ll = log_likelihood(beta * 0)
    scored = [(time, event, beta @ [x, y]) for time, event, x, y in tied_subjects]
    events = sum(row[1] for row in tied_subjects)
    chi2 = 2 * (fit_ll - null_ll)
    assert_rows(
        cox.summarize_fit(model, subjects, "t", "event"),
        [
            (
                240,
                events,
                fit_ll,
                null_ll,
                4 - 2 * fit_ll,
                chi2,
                math.exp(-chi2 / 2),
                reference_concordance(scored)[-1],
            )
        ],
    )
    coef, std_error = beta[1], model.std_errors[1]
    bounds = (coef - 1.959964 * std_error, coef + 1.959964 * std_error)
    p = math.erfc(abs(coef / std_error) / 2**0.5)
    assert_rows(
        cox.build_coefficient_table(spark, model).where("covariate = 'y'"),
        [("y", coef, math.exp(coef), std_error, *bounds, coef / std_error, p)],
    )


@pytest.mark.parametrize(
    ("rows", "covariates", "reason"),
    [
        ([], ["x"], "no events"),
        ([(t, True, 0.1, 0.0) for t in range(4)], ["x"], "constant or collinear"),
        (
            [(t, True, t % 3, 2 * (t % 3)) for t in range(7)],
            ["x", "y"],
            "constant or collinear",
        ),
        ([(t, True, float(t > 2), 0.0) for t in range(6)], ["x"], "without bound"),
    ],
)
def test_cox_fit_reports_failure_without_unique_finite_maximum(
    spark, caplog, rows, covariates, reason
):
    subjects = create_df(spark, SUBJECTS, rows)
    model = cox.fit_cox(subjects, "t", "event", covariates)
    assert reason in model.failure
    assert reason in caplog.text
    assert collect_rows(cox.build_coefficient_table(spark, model))[0] == (
        "x",
        *[None] * 7,
    )
    summary = cox.summarize_fit(model, subjects, "t", "event")
    assert collect_rows(summary) == [(len(rows), len(rows), *[None] * 6)]


def test_chi_squared_tail_at_five_percent_critical_values():
    critical_values = [3.841459, 5.991465, 7.814728, 9.487729, 11.070498]
    p_values = [
        cox.chi_squared_tail(value, dof)
        for dof, value in enumerate(critical_values, start=1)
    ]
    assert p_values == pytest.approx([0.05] * 5, abs=1e-7)


def test_logrank_matches_published_leukaemia_trial(spark):
    # Weeks of remission under treatment and placebo (Freireich et al., 1963).
    relapsed = [6, 6, 6, 7, 10, 13, 16, 22, 23]
    censored = [6, 9, 10, 11, 17, 19, 20, 25, 32, 32, 34, 35]
    placebo = [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23]
    groups = [
        ("treated", 1, relapsed),
        ("treated", 0, censored),
        ("placebo", 1, placebo),
        (None, 1, [3]),
    ]
    subjects = create_df(
        spark,
        "g string, e int, t int",
        [(g, e, t) for g, e, times in groups for t in times],
    )
    assert_rows(
        logrank_test(subjects, "t", "e", "g"),
        [
            ("placebo", 21, 10.7495, 1, 16.7929, 4.17e-5),
            ("treated", 9, 19.2505, 1, 16.7929, 4.17e-5),
        ],
        tolerance=1e-5,
    )


def test_logrank_statistic_is_null_when_strata_are_never_at_risk_together(spark):
    subjects = create_df(
        spark,
        "g string, e int, t int",
        [("a", 0, 1), ("b", 1, 2), ("b", 1, 3), ("c", 1, 3)],
    )
    assert_rows(
        logrank_test(subjects, "t", "e", "g"),
        [
            ("a", 0, 0.0, 2, None, None),
            ("b", 2, 5 / 3, 2, None, None),
            ("c", 1, 4 / 3, 2, None, None),
        ],
    )


def test_tied_factor_sums_match_direct_summation():
    events = np.array([1.0, 256, 257, 5_000, 10**6, 10**6])
    sizes = events * [1, 1.5, 1, 1e6, 1, 3]
    factors = [size / (size - np.arange(count)) for count, size in zip(events, sizes)]
    expected = [[np.log(terms).sum(), terms.sum(), terms @ terms] for terms in factors]
    assert tied_factor_sums(events, sizes).T == pytest.approx(
        np.array(expected), rel=1e-10, abs=1e-9
    )


def test_aggregating_identical_subjects_preserves_counts_and_likelihood(spark):
    subjects = spark.range(30_000).selectExpr(
        "id % 7 % 3 AS t", "id % 5 > 0 AS event", "id % 7 + id % 2 AS x"
    )
    likelihood = PartialLikelihood(subjects, "t", "event", ["x"])
    assert (likelihood.subjects, likelihood.events, likelihood.blocks.count()) == (
        30_000,
        24_000,
        28,
    )

    times, events, x = np.array(collect_rows(subjects)).T
    hazards, expected = np.exp(0.3 * x), 0
    for time in range(3):
        tied_hazards = hazards[(times == time) & (events == 1)]
        denominators = (
            hazards[times >= time].sum()
            - np.arange(len(tied_hazards)) * tied_hazards.mean()
        )
        expected += np.log(tied_hazards / denominators).sum()
    assert likelihood.at(0.3 * likelihood.scales).value == pytest.approx(
        expected, rel=1e-11
    )


def test_tree_reduction_matches_flat_likelihood_without_shuffling_subjects(
    spark, tied_subjects, monkeypatch
):
    subjects = create_df(spark, SUBJECTS, tied_subjects)
    beta = np.array([0.2, -0.4])
    plans = []
    flat = PartialLikelihood(subjects, "t", "event", ["x", "y"])
    expected = flat.at(beta * flat.scales)

    def reduce_blocks_spy(terms, *args):
        plans.append(terms._jdf.queryExecution().executedPlan().toString())
        return block_tree.reduce_blocks(terms, *args)

    monkeypatch.setattr(block_tree, "FAN_IN", 3)
    monkeypatch.setattr("wardlens.survival.likelihood.reduce_blocks", reduce_blocks_spy)
    tree = PartialLikelihood(subjects, "t", "event", ["x", "y"])
    with cached(tree.blocks):
        actual = tree.at(beta * tree.scales)
    assert flat.broadcasts and not tree.broadcasts and tree.block_count > 9
    assert actual.value == pytest.approx(
        efron_log_likelihood(tied_subjects, beta), rel=1e-11
    )
    assert actual.score == pytest.approx(expected.score, rel=1e-9)
    assert actual.information == pytest.approx(expected.information, rel=1e-9)
    plan_above_scan, scan, _ = plans[0].partition("InMemoryTableScan")
    assert scan and "Exchange" not in plan_above_scan


def test_discharge_forecast_matches_breslow_baseline(spark, hospital):
    stays = (
        get_stays_with_demographics(
            hospital.icustays, hospital.admissions, hospital.patients
        )
        .toArrow()
        .to_pandas()
    )
    stays = stays.assign(male=stays.gender.map({"M": 1, "F": 0})).dropna(
        subset=["age", "male"]
    )
    days = ((stays.dischtime - stays.admittime) / np.timedelta64(1, "D")).to_numpy()
    coefficients = dict(
        collect_rows(
            survival.cox_fit(spark, hospital.folder).select("covariate", "coef")
        )
    )
    x = stays[list(coefficients)].to_numpy()
    discharged = ~np.isnan(days)
    hazards = np.exp((x - x[discharged].mean(axis=0)) @ list(coefficients.values()))
    times = np.unique(days[discharged])
    baseline = np.cumsum(
        [np.sum(days == time) / hazards[days >= time].sum() for time in times]
    )
    curves = np.exp(-hazards[:, None] * baseline)
    medians = [next(iter(times[curve <= 0.5].tolist()), None) for curve in curves]
    expected = zip(
        stays.icustay_id,
        hazards.tolist(),
        curves[:, times <= 7][:, -1].tolist(),
        medians,
    )
    assert not discharged.all()
    assert_rows(survival.cox_discharge_forecast(spark, hospital.folder), expected)


def test_discharge_forecast_is_null_when_fit_fails(spark):
    schema = "icustay_id long, admittime timestamp_ntz, dischtime timestamp_ntz, age int, gender string"
    rows = [
        (1, at(0), at(5), 50, "F"),
        (2, at(0), None, 60, "F"),
        (3, at(0), at(9), None, "M"),
    ]
    assert_rows(
        forecast_discharge(create_df(spark, schema, rows)),
        [(key, None, None, None) for key in (1, 2)],
    )
