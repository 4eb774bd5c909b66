"""Ten reports on a cohort, defined as the admissions with a given admitting diagnosis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.cohorts import (
    COMORBIDITY_CODES,
    SEPSIS,
    filter_by_admitting_diagnosis,
    filter_by_codes,
    filter_by_admissions,
)
from wardlens.functions.numeric import finite_or_null, percentage
from wardlens.functions.temporal import year_difference
from wardlens.functions.text import contains_ignoring_case
from wardlens.operators.joins import lookup_join
from wardlens.operators.ordering import ntile
from wardlens.operators.summaries import top_counts, top_k
from wardlens.sources.hospital import filter_by_kind

VENTILATION = "ventilation"


def demographics(
    patients: DataFrame, admissions: DataFrame, diagnosis: str = SEPSIS
) -> DataFrame:
    """Compute the cohort's share of admissions and the mean age at death by ethnicity and gender.

    Age is averaged over all admissions in the group, regardless of diagnosis.
    """
    patient_attributes = patients.select(
        "subject_id", "gender", year_difference("dob", "dod").alias("age")
    )
    cohort_count = F.count_if(F.col("diagnosis") == diagnosis)
    return (
        lookup_join(admissions, patient_attributes, ["subject_id"])
        .groupBy("ethnicity", "gender")
        .agg(
            percentage(cohort_count, F.count("*")).alias("sepsis_percentage"),
            F.avg("age").alias("average_age_at_death"),
        )
        .orderBy(F.asc_nulls_first("ethnicity"), F.asc_nulls_first("gender"))
    )


def insurance_mix(admissions: DataFrame, diagnosis: str = SEPSIS) -> DataFrame:
    """Count cohort admissions per insurer."""
    cohort = filter_by_admitting_diagnosis(admissions, diagnosis)
    return cohort.groupBy("insurance").agg(F.count("*").alias("insurance_count"))


def comorbid_patients(
    patients: DataFrame,
    admissions: DataFrame,
    diagnoses: DataFrame,
    diagnosis: str = SEPSIS,
    codes: Sequence[str] = COMORBIDITY_CODES,
) -> DataFrame:
    """Count cohort patients who have any of ``codes`` on any of their admissions."""
    cohort_ids = (
        filter_by_admitting_diagnosis(admissions, diagnosis)
        .select("subject_id")
        .distinct()
    )
    comorbid_ids = filter_by_codes(diagnoses, codes).select("subject_id").distinct()
    matched_ids = cohort_ids.join(comorbid_ids, "subject_id", "semi").join(
        patients, "subject_id", "semi"
    )
    return matched_ids.agg(F.count("*").alias("patients_with_preexisting_conditions"))


def top_medications(
    prescriptions: DataFrame, admissions: DataFrame, diagnosis: str = SEPSIS, k: int = 5
) -> DataFrame:
    """Return the cohort's ``k`` most prescribed generic drugs. Null names are ranked too."""
    orders = filter_by_admissions(
        prescriptions, filter_by_admitting_diagnosis(admissions, diagnosis)
    )
    return top_counts(orders, "drug_name_generic", k, "prescription_count")


def assign_stay_quartiles(icustays: DataFrame) -> DataFrame:
    """Assign each ICU stay to one of four equal-sized buckets by length of stay, nulls first."""
    stays = icustays.select("icustay_id", "hadm_id", finite_or_null("los").alias("los"))
    return ntile(stays, ["los", "hadm_id", "icustay_id"], 4, "quartile")


def stay_distribution(
    icustays: DataFrame, admissions: DataFrame, diagnosis: str = SEPSIS
) -> DataFrame:
    """Compute the cohort's ICU length-of-stay range, mean and mean per hospital-wide quartile bucket.

    Each stay counts once in the bucket of every stay in the same admission. To avoid a self-join,
    each admission's totals are weighted by its stay count per bucket. The bucket means are not
    percentiles; use ``by_diagnosis.compute_stay_quartiles`` for those.
    """
    buckets = {"q1_los": 1, "median_los": 2, "q3_los": 3}
    per_admission = (
        assign_stay_quartiles(icustays)
        .groupBy("hadm_id")
        .agg(
            F.min("los").alias("shortest"),
            F.max("los").alias("longest"),
            F.sum("los").alias("days"),
            F.count("los").cast("double").alias("known"),
            F.count("*").alias("stays"),
            *(
                F.count_if(F.col("quartile") == q).alias(f"stays_{q}")
                for q in buckets.values()
            ),
        )
        .join(
            filter_by_admitting_diagnosis(admissions, diagnosis).select("hadm_id"),
            "hadm_id",
        )
    )

    def compute_weighted_mean(weight_col: str) -> Column:
        weight = F.col(weight_col)
        return F.try_divide(
            F.sum(weight * F.col("days")), F.sum(weight * F.col("known"))
        )

    return per_admission.agg(
        F.min("shortest").alias("min_los"),
        F.max("longest").alias("max_los"),
        compute_weighted_mean("stays").alias("average_los"),
        *(
            compute_weighted_mean(f"stays_{q}").alias(name)
            for name, q in buckets.items()
        ),
    )


def readmission_rate(
    patients: DataFrame, admissions: DataFrame, diagnosis: str = SEPSIS
) -> DataFrame:
    """Compute the percentage of cohort patients with multiple cohort admissions, at any interval."""
    per_patient = (
        filter_by_admitting_diagnosis(admissions, diagnosis)
        .groupBy("subject_id")
        .count()
    )
    rate = percentage(F.count_if(F.col("count") > 1), F.count("*"))
    return per_patient.join(patients, "subject_id").agg(
        rate.alias("readmission_percentage")
    )


def count_by_label(
    df: DataFrame, lookup: DataFrame, join_key: str, count_col: str
) -> DataFrame:
    """Count records per lookup label, pre-aggregating so that only one row per key is joined."""
    per_key = (
        df.groupBy(join_key).count().join(lookup.select(join_key, "label"), join_key)
    )
    return per_key.groupBy("label").agg(F.sum("count").alias(count_col))


def top_lab_tests(
    labevents: DataFrame,
    d_codes: DataFrame,
    admissions: DataFrame,
    diagnosis: str = SEPSIS,
    k: int = 5,
) -> DataFrame:
    """Return the cohort's ``k`` most frequent lab tests, grouping items by label."""
    lab_results = filter_by_admissions(
        labevents, filter_by_admitting_diagnosis(admissions, diagnosis)
    )
    counts = count_by_label(
        lab_results, filter_by_kind(d_codes, "lab"), "itemid", "lab_test_count"
    )
    return top_k(counts, "lab_test_count", "label", k)


def find_procedures_by_title(d_codes: DataFrame, term: str) -> DataFrame:
    """Return the distinct procedure codes whose title contains ``term`` (ASCII case-insensitive)."""
    matches = filter_by_kind(d_codes, "procedure").filter(
        contains_ignoring_case("label", term, ascii_only=True)
    )
    return matches.select("icd9_code").distinct()


def procedure_rate(
    admissions: DataFrame,
    procedures: DataFrame,
    d_codes: DataFrame,
    diagnosis: str = SEPSIS,
    term: str = VENTILATION,
) -> DataFrame:
    """Compute the percentage of the cohort's procedure rows whose title contains ``term``.

    An admission contributes one row per procedure, or one non-matching row if it has none.
    ``by_diagnosis.build_scorecard`` counts each admission once instead.
    """
    matching_codes = find_procedures_by_title(d_codes, term).withColumn(
        "matches", F.lit(True)
    )
    per_admission = (
        lookup_join(procedures, matching_codes, ["icd9_code"], "left")
        .groupBy("hadm_id")
        .agg(F.count("*").alias("lines"), F.count_if("matches").alias("matches"))
    )
    cohort = filter_by_admitting_diagnosis(admissions, diagnosis).join(
        per_admission, "hadm_id", "left"
    )
    row_count = F.coalesce(F.sum(F.coalesce("lines", F.lit(1))), F.lit(0))
    match_count = F.coalesce(F.sum("matches"), F.lit(0))
    return cohort.agg(
        row_count.alias("sepsis_patients"),
        match_count.alias("ventilated_sepsis_patients"),
        percentage(match_count, row_count).alias("ventilation_percentage"),
    )


def top_procedures(
    procedures: DataFrame,
    d_codes: DataFrame,
    admissions: DataFrame,
    diagnosis: str = SEPSIS,
    k: int = 5,
) -> DataFrame:
    """Return the cohort's ``k`` most frequent procedures, grouping codes by title."""
    cohort_procedures = filter_by_admissions(
        procedures, filter_by_admitting_diagnosis(admissions, diagnosis)
    )
    counts = count_by_label(
        cohort_procedures,
        filter_by_kind(d_codes, "procedure"),
        "icd9_code",
        "procedure_count",
    )
    return top_k(counts, "procedure_count", "label", k).withColumnRenamed(
        "label", "short_title"
    )


def count_medications_per_stay(
    icustays: DataFrame, admissions: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """Return ``diagnosis``, ``los`` and ``medications`` per ICU stay, for admissions with prescriptions.

    ``medications`` counts the admission's prescriptions with a non-null generic drug name.
    """
    counts = prescriptions.groupBy("hadm_id").agg(
        F.count("drug_name_generic").alias("medications")
    )
    stays = lookup_join(
        icustays, admissions.select("hadm_id", "diagnosis"), ["hadm_id"]
    )
    return lookup_join(stays, counts, ["hadm_id"], skewed_like=icustays).select(
        "diagnosis", finite_or_null("los").alias("los"), "medications"
    )


def stay_medication_correlation(
    icustays: DataFrame,
    admissions: DataFrame,
    prescriptions: DataFrame,
    diagnosis: str = SEPSIS,
) -> DataFrame:
    """Compute the report's correlation between ICU length of stay and medication count.

    It differs from Pearson's coefficient in two ways: an unknown length counts as 0 days, and
    the squared medication total is divided by the stay count using integer division.
    Use ``by_diagnosis.compute_stay_medication_correlation`` for the standard coefficient.
    """
    cohort = filter_by_admitting_diagnosis(admissions, diagnosis)
    orders = filter_by_admissions(prescriptions, cohort)
    pairs = count_medications_per_stay(icustays, cohort, orders).fillna({"los": 0.0})
    n = F.count("*")
    medication_count = F.col("medications").cast("decimal(18,0)")
    squared_sum = F.sum(medication_count) * F.sum(medication_count)
    correction_term = F.try_divide(squared_sum - F.try_mod(squared_sum, n), n)
    centered_sum_squares = F.sum(medication_count * medication_count) - correction_term
    denominator = F.sqrt(n * F.var_pop("los") * centered_sum_squares)
    correlation = F.try_divide(n * F.covar_pop("los", "medications"), denominator)
    is_defined = (F.min("los") < F.max("los")) & (centered_sum_squares > 0)
    return pairs.agg(F.when(is_defined, correlation).alias("los_medication_corr"))
