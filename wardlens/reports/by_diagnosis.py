"""Cohort metrics grouped by admitting diagnosis. Null diagnoses are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.cohorts import COMORBIDITY_CODES, filter_by_codes
from wardlens.functions.numeric import percentage
from wardlens.operators.joins import lookup_join
from wardlens.operators.quantiles import exact_quantiles
from wardlens.operators.summaries import top_counts_per_group
from wardlens.reports.cohort import (
    VENTILATION,
    find_procedures_by_title,
    count_medications_per_stay,
)

NEGLIGIBLE_CORRELATION = 1e-9


def _join_diagnosis(df: DataFrame, admissions: DataFrame) -> DataFrame:
    return lookup_join(
        df, admissions.select("hadm_id", "diagnosis").dropna(), ["hadm_id"]
    )


def compute_stay_quartiles(icustays: DataFrame, admissions: DataFrame) -> DataFrame:
    """Compute the count, range, mean and exact quartiles of known ICU lengths of stay."""
    quantiles = {
        "min_los": 0.0,
        "q1_los": 0.25,
        "median_los": 0.5,
        "q3_los": 0.75,
        "max_los": 1.0,
    }
    summary = exact_quantiles(
        _join_diagnosis(icustays, admissions), "los", quantiles, ["diagnosis"]
    )
    return summary.withColumnsRenamed({"count": "stays", "mean": "average_los"}).select(
        "diagnosis",
        "stays",
        "min_los",
        "max_los",
        "average_los",
        "q1_los",
        "median_los",
        "q3_los",
    )


def compute_stay_medication_correlation(
    icustays: DataFrame, admissions: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """Compute Pearson's r for ICU length of stay and medication count; null if either is constant."""
    pairs = count_medications_per_stay(icustays, admissions, prescriptions).dropna()
    stddev_product = F.stddev_pop("los") * F.stddev_pop("medications")
    raw_correlation = F.try_divide(F.covar_pop("los", "medications"), stddev_product)
    correlation = (
        F.when(
            (F.min("los") == F.max("los"))
            | (F.min("medications") == F.max("medications")),
            None,
        )
        .when(F.abs(raw_correlation) < NEGLIGIBLE_CORRELATION, 0.0)
        .when(F.abs(raw_correlation) > 1, F.signum(raw_correlation))
        .otherwise(raw_correlation)
    )
    return pairs.groupBy("diagnosis").agg(
        F.count("*").alias("pairs"), correlation.alias("correlation")
    )


def get_top_medications(
    prescriptions: DataFrame, admissions: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` most prescribed generic drugs per diagnosis. Null names are ranked too."""
    orders = _join_diagnosis(prescriptions, admissions)
    return top_counts_per_group(
        orders, "diagnosis", "drug_name_generic", k, "prescription_count"
    )


def build_scorecard(
    patients: DataFrame,
    admissions: DataFrame,
    diagnoses: DataFrame,
    procedures: DataFrame,
    d_codes: DataFrame,
    codes: Sequence[str] = COMORBIDITY_CODES,
) -> DataFrame:
    """Compute readmission, comorbidity and ventilation metrics, counting each admission once."""
    ventilated = (
        lookup_join(
            procedures,
            find_procedures_by_title(d_codes, VENTILATION),
            ["icd9_code"],
            "semi",
        )
        .select("hadm_id", F.lit(True).alias("ventilated"))
        .distinct()
    )
    comorbid = filter_by_codes(diagnoses, codes).select(
        "subject_id", F.lit(True).alias("comorbid")
    )
    per_patient = (
        admissions.dropna(subset="diagnosis")
        .join(ventilated, "hadm_id", "left")
        .groupBy("diagnosis", "subject_id")
        .agg(
            F.count("*").alias("admissions"), F.count("ventilated").alias("ventilated")
        )
    )
    join_keys = ["subject_id"]
    matched = lookup_join(
        per_patient, patients.select(join_keys), join_keys, skewed_like=admissions
    )
    flagged = lookup_join(
        matched, comorbid.distinct(), join_keys, "left", skewed_like=admissions
    )
    readmitted_count = F.count_if(F.col("admissions") > 1)
    return flagged.groupBy("diagnosis").agg(
        F.sum("admissions").alias("admission_count"),
        F.count("*").alias("patient_count"),
        percentage(readmitted_count, F.count("*")).alias("readmission_percentage"),
        F.count("comorbid").alias("comorbid_patients"),
        F.sum("ventilated").alias("ventilated_admissions"),
        percentage(F.sum("ventilated"), F.sum("admissions")).alias(
            "ventilation_percentage"
        ),
    )


def approx_patients_per_code(
    diagnoses: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Count records and estimate distinct patients per diagnosis code, for cohort sizing.

    The HyperLogLog sketch has about 1% relative error, and is small and nearly exact for rare codes.
    """
    sketch = F.hll_sketch_agg("subject_id", precision_bits)
    # A self-union forces a register-only estimate, which is independent of row order.
    patient_count = F.hll_sketch_estimate(F.hll_union(sketch, sketch))
    return (
        diagnoses.dropna(subset="icd9_code")
        .groupBy("icd9_code")
        .agg(F.count("*").alias("record_count"), patient_count.alias("patients"))
    )
