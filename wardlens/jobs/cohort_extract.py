"""Extract the cohort for one diagnosis code as input for the modelling and text jobs."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cohorts import (
    SEPSIS_CODE,
    filter_by_codes,
    get_stays_with_demographics,
    filter_by_admissions,
)
from wardlens.operators.joins import lookup_join
from wardlens.operators.summaries import union_all
from wardlens.sources.hospital import Hospital
from wardlens.sources.storage import build_partition_path, stage, write_tables

# Event tables to extract, mapped to their row count columns in the summary.
EVENT_EXTRACTS = {
    "chartevents": "chart_rows",
    "labevents": "lab_rows",
    "prescriptions": "prescription_rows",
    "noteevents": "note_rows",
}


def extract_cohort(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    code: str = SEPSIS_CODE,
    event_tables: Collection[str] = tuple(EVENT_EXTRACTS),
) -> dict[str, DataFrame]:
    """Write the stays and ``event_tables`` rows for admissions with ``code`` under ``code=<code>``.

    A rerun overwrites only this code's partition.
    """
    hospital = Hospital(spark, input_folder)
    admission_ids = (
        filter_by_codes(hospital.diagnoses_icd, [code]).select("hadm_id").distinct()
    )
    admissions = hospital.admissions.join(admission_ids, "hadm_id", "semi").hint(
        "rebalance"
    )
    # Stage the cohort once so all joins reuse it and pick a join strategy from accurate size statistics.
    cohort = stage(admissions, "cohort")
    extracts = {
        name: filter_by_admissions(hospital.table(name), cohort)
        for name in event_tables
    }
    extracts["stays"] = get_stays_with_demographics(
        hospital.icustays, cohort, hospital.patients
    )
    return write_tables(
        extracts, build_partition_path(output_folder, "code", code), ".parquet"
    )


def load_extracts(
    spark: SparkSession, folder: str, code: str, event_tables: Collection[str] = ()
) -> Hospital:
    """Load the extracts for ``code``, validating that ``stays`` and the requested ``event_tables`` exist."""
    extracts = Hospital(spark, build_partition_path(folder, "code", code))
    extracts.require(dict.fromkeys(["stays", *event_tables], ["hadm_id"]))
    return extracts


def summarize_extracts(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each stay with its admission's row count in every event extract."""
    tagged_events = union_all(
        extracts[name].select("hadm_id", F.lit(name).alias("extract"))
        for name in EVENT_EXTRACTS
    )
    counts = tagged_events.groupBy("hadm_id").agg(
        *(
            F.count_if(F.col("extract") == name).alias(count_col)
            for name, count_col in EVENT_EXTRACTS.items()
        )
    )
    return lookup_join(extracts["stays"], counts, ["hadm_id"], "left").select(
        "icustay_id",
        "subject_id",
        "hadm_id",
        "admittime",
        "dischtime",
        "los",
        "hospital_expire_flag",
        "gender",
        "age",
        *(
            F.coalesce(count_col, F.lit(0)).alias(count_col)
            for count_col in EVENT_EXTRACTS.values()
        ),
    )
