"""Test reports against hand-computed examples and check the error bounds of approximate aggregates."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, at, collect_rows, table
from wardlens.cohorts import Search, search_records
from wardlens.measurements.readings import approx_item_quartiles
from wardlens.reports import by_diagnosis, cohort, overview


@pytest.fixture(scope="module")
def admissions(spark):
    rows = [(1, 1, "SEPSIS"), (2, 1, "SEPSIS"), (3, 2, "UROSEPSIS"), (4, 3, "SEPSIS")]
    return table(spark, "admissions", "hadm_id subject_id diagnosis", rows)


def test_demographics_use_calendar_years_and_are_sorted(spark, admissions):
    dob = datetime(2000, 12, 31)
    patient_rows = [
        (1, "F", dob, datetime(2060, 1, 1)),
        (2, "F", dob, datetime(2090, 1, 1)),
    ]
    patient_rows += [(3, None, dob, None)]
    patients = table(spark, "patients", "subject_id gender dob dod", patient_rows)
    assert collect_rows(cohort.demographics(patients, admissions)) == [
        (None, None, 100.0, None),
        (None, "F", 200 / 3, 70.0),
    ]


def test_stay_distribution_weights_admissions_by_stay_count(spark, admissions):
    stay_rows = [(1, 1, 1.0), (2, 1, 5.0), (3, 2, 2.0), (4, 3, 9.0)]
    icustays = table(spark, "icustays", "icustay_id hadm_id los", stay_rows)
    assert_rows(cohort.stay_distribution(icustays, admissions), [(1, 5, 2.8, 3, 2, 3)])
    quartiles_df = by_diagnosis.compute_stay_quartiles(icustays, admissions).where(
        "diagnosis = 'SEPSIS'"
    )
    assert_rows(quartiles_df.select("q1_los", "median_los", "q3_los"), [(1.5, 2, 3.5)])


@pytest.mark.parametrize(
    ("lengths", "reported", "exact"),
    [([1.0, 2.0, 3.0], 0.948683, 0.981981), ([0.1] * 3, None, None)],
)
def test_cohort_correlation_differs_from_pearson_correlation(
    spark, admissions, lengths, reported, exact
):
    icustays = table(spark, "icustays", "hadm_id los", zip([1, 2, 4], lengths))
    prescription_rows = [(hadm_id, "drug") for hadm_id in (1, 2, 2, 4, 4, 4, 4)] + [
        (1, None)
    ]
    tables = (
        icustays,
        admissions,
        table(spark, "prescriptions", "hadm_id drug_name_generic", prescription_rows),
    )
    assert_rows(cohort.stay_medication_correlation(*tables), [(reported,)], 1e-6)
    assert_rows(
        by_diagnosis.compute_stay_medication_correlation(*tables),
        [("SEPSIS", 3, exact)],
        1e-6,
    )


def test_duplicate_lookup_codes_do_not_fan_out_procedure_rows(spark, admissions):
    code_rows = [
        ("procedure", "0331", "Mech VENTILATION"),
        ("procedure", "0331", "ventilation"),
    ]
    d_codes = table(spark, "d_codes", "kind icd9_code label", code_rows)
    procedures = table(
        spark,
        "procedures_icd",
        "hadm_id icd9_code",
        [(1, "0331"), (1, "331"), (3, "0331")],
    )
    assert_rows(cohort.procedure_rate(admissions, procedures, d_codes), [(4, 1, 25.0)])


def test_insurance_mix_matches_diagnosis_exactly_and_keeps_null_group(spark):
    rows = [
        ("SEPSIS", "Private"),
        ("SEPSIS", "Private"),
        ("SEPSIS", None),
        ("sepsis", "Private"),
    ]
    insurance_mix_df = cohort.insurance_mix(
        table(spark, "admissions", "diagnosis insurance", rows)
    )
    assert_rows(insurance_mix_df, [("Private", 2), (None, 1)])


def test_comorbidity_readmission_and_scorecard_count_distinct_patients(
    spark, admissions
):
    patients = table(spark, "patients", "subject_id", [(1,), (2,), (3,)])
    diagnoses = table(
        spark,
        "diagnoses_icd",
        "subject_id icd9_code",
        [(1, "4019"), (1, "2724"), (2, "4019"), (3, "401.9")],
    )
    assert collect_rows(cohort.comorbid_patients(patients, admissions, diagnoses)) == [
        (1,)
    ]
    assert collect_rows(cohort.readmission_rate(patients, admissions)) == [(50.0,)]

    d_codes = table(
        spark, "d_codes", "kind icd9_code label", [("procedure", "1", "Ventilation")]
    )
    procedures = table(
        spark, "procedures_icd", "hadm_id icd9_code", [(1, "1"), (1, "1"), (3, "2")]
    )
    assert_rows(
        by_diagnosis.build_scorecard(
            patients, admissions, diagnoses, procedures, d_codes
        ),
        [("SEPSIS", 3, 2, 50.0, 1, 1, 100 / 3), ("UROSEPSIS", 1, 1, 0.0, 1, 0, 0.0)],
    )


def test_rankings_group_codes_by_label(spark, admissions):
    labels = {1: "b", 2: "b", 3: "a", 4: "c"}
    code_rows = [
        (kind, code, str(code), label)
        for kind in ("lab", "procedure")
        for code, label in labels.items()
    ]
    d_codes = table(
        spark,
        "d_codes",
        "kind itemid icd9_code label",
        [*code_rows, ("chart", 9, "9", "z")],
    )
    rows = [(1, 1), (2, 2), (4, 4), (4, 3), (1, 9), (1, 9), (3, 4), (3, 4), (None, 4)]
    labevents = table(spark, "labevents", "hadm_id itemid", rows)
    procedures = table(
        spark,
        "procedures_icd",
        "hadm_id icd9_code",
        [(hadm_id, str(code)) for hadm_id, code in rows],
    )
    assert collect_rows(cohort.top_lab_tests(labevents, d_codes, admissions, k=2)) == [
        ("b", 2),
        ("a", 1),
    ]
    assert collect_rows(
        cohort.top_procedures(procedures, d_codes, admissions, k=2)
    ) == [("b", 2), ("a", 1)]


def test_patient_flow_counts_stays_and_keeps_one_link_per_raw_value(spark):
    rows = [
        (1, 1, "EMERGENCY", "HOME"),
        (2, 1, "NEWBORN", "REHAB"),
        (3, 1, None, "DEAD/EXPIRED"),
    ]
    rows.append((4, 2, "URGENT", None))
    admissions = table(
        spark,
        "admissions",
        "hadm_id subject_id admission_type discharge_location",
        rows,
    )
    icustays = table(
        spark,
        "icustays",
        "hadm_id subject_id",
        [(1, 1), (1, 1), (2, 1), (3, 1), (4, 2), (1, 9)],
    )
    flow_df = overview.compute_patient_flow(
        admissions, icustays, table(spark, "patients", "subject_id", [(1,), (9,)])
    )
    assert_rows(
        flow_df,
        [
            (0, 3, "Emergency Admission", "ICU Stay", "EMERGENCY", 2),
            (7, 3, "Other", "ICU Stay", "NEWBORN", 1),
            (3, 4, "ICU Stay", "Discharge Home", "HOME", 2),
            (3, 4, "ICU Stay", "Discharge Home", "REHAB", 1),
            (3, 6, "ICU Stay", "Death", "DEAD/EXPIRED", 1),
        ],
    )


def test_timeline_drops_null_timestamps_and_keeps_duplicates(spark):
    timeline_df = overview.build_event_timeline(
        table(spark, "admissions", "hadm_id admittime deathtime", [(1, at(0), at(9))]),
        table(spark, "icustays", "hadm_id intime outtime", [(1, at(1), at(8))]),
        table(spark, "procedureevents", "hadm_id endtime", [(1, at(3))] * 2),
    )
    event_hours = [
        ("Admission", 0),
        ("Death", 9),
        ("ICU Admission", 1),
        ("ICU Discharge", 8),
        *[("Procedure End", 3)] * 2,
    ]
    assert_rows(
        timeline_df, [(None, 1, event, at(hour)) for event, hour in event_hours]
    )


def test_cohort_search_supports_regex_and_wildcards(spark):
    titles = [
        "Mech\nVENT",
        "mechanical vent.",
        "vent mech",
        "a.c",
        "abc",
        "Prediabetic",
        None,
    ]
    code_rows = [
        (entry_id, "procedure", str(max(entry_id, 1)), title)
        for entry_id, title in enumerate(titles)
    ]
    d_codes = table(
        spark,
        "d_codes",
        "entry_id kind icd9_code label",
        [*code_rows, (9, "diagnosis", "2", "DIABETES")],
    )
    records_df = table(
        spark,
        "procedures_icd",
        "row_id icd9_code",
        [(row_id, str(row_id)) for row_id in range(7)],
    )
    searches = [
        Search("machine", "procedure", "label", "%mech%vent%", "wildcard"),
        Search("dot", "procedure", "label", "_.C", "wildcard"),
        Search("sugar", "diagnosis", "label", "diabetes|diabetic", "regex"),
    ]
    assert_rows(
        search_records(records_df, records_df, d_codes, searches).select(
            "search_name", "row_id", "title"
        ),
        [("machine", 1, "Mech\nVENT"), ("dot", 3, "a.c"), ("sugar", 2, "DIABETES")],
    )


def test_workload_is_truncated_toward_zero_but_its_share_is_not(spark, admissions):
    d_codes = table(
        spark,
        "d_codes",
        "kind cgid label",
        [("caregiver", 1, "RN"), ("caregiver", 2, "MD")],
    )
    procedure_rows = [
        (1, 1, 1, at(0), at(84)),
        (1, 1, 1, at(0), None),
        (1, 1, 2, at(36), at(0)),
    ]
    procedure_rows += [(9, 1, 1, at(0), at(5))]
    procedures = table(
        spark,
        "procedureevents",
        "subject_id hadm_id cgid starttime endtime",
        procedure_rows,
    )
    assert_rows(
        overview.compute_caregiver_workload(procedures, d_codes, admissions),
        [("RN", "SEPSIS", 3, 1.75), ("MD", "SEPSIS", -1, -0.75)],
    )


def test_approx_patient_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    code = F.length(F.col("id").cast("string")).cast("string").alias("icd9_code")
    diagnoses = spark.range(100_000).select(code, F.col("id").alias("subject_id"))
    baseline_rows = sorted(
        collect_rows(by_diagnosis.approx_patients_per_code(diagnoses))
    )
    assert [estimate for *_, estimate in baseline_rows] == pytest.approx(
        [10, 90, 900, 9_000, 90_000], rel=0.03
    )
    duplicated_df = (
        diagnoses.union(diagnoses)
        .coalesce(1)
        .sortWithinPartitions(F.desc("subject_id"))
    )
    assert_rows(
        by_diagnosis.approx_patients_per_code(duplicated_df),
        [(code, 2 * count, estimate) for code, count, estimate in baseline_rows],
    )


def test_approx_quartiles_are_observed_values_within_rank_error_bound(large_hospital):
    sources = {"chart": large_hospital.chartevents, "lab": large_hospital.labevents}
    readings_by_source = {
        name: events.select("itemid", "valuenum")
        .toArrow()
        .to_pandas()
        .dropna()
        .groupby("itemid")
        for name, events in sources.items()
    }
    estimates = collect_rows(approx_item_quartiles(*sources.values()))
    assert len(estimates) == sum(map(len, readings_by_source.values()))
    for source, itemid, count, *quartiles in estimates:
        values = readings_by_source[source].get_group(itemid).valuenum.to_numpy()
        assert count == len(values)
        for probability, estimate in zip([0.25, 0.5, 0.75], quartiles):
            assert estimate in values
            assert np.sum(values < estimate) <= (probability + 0.001) * count + 1
            assert np.sum(values <= estimate) >= (probability - 0.001) * count - 1
