"""Time-to-event datasets for the two study endpoints: discharge and death."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.temporal import elapsed_micros, whole_days
from wardlens.operators.joins import lookup_join


def time_to_discharge(stays: DataFrame) -> DataFrame:
    """Add ``duration_micros`` and ``event``, dropping stays whose admission is still open."""
    with_duration = stays.withColumns(
        {
            "duration_micros": elapsed_micros("admittime", "dischtime"),
            "event": F.lit(True),
        }
    )
    return with_duration.filter(F.isnotnull("duration_micros"))


def time_to_death(
    admissions: DataFrame, patients: DataFrame, censor_at: str
) -> DataFrame:
    """Return one row per admission with whole ``days`` to death, the ``event`` flag and ``age_days``.

    Living patients are censored at ``censor_at``, the end of mortality follow-up; dropping them
    instead would bias every curve downward. Deceased patients with no date of death are dropped.
    """
    patient_lookup = patients.select("subject_id", "dob", "dod", "expire_flag")
    died = F.col("expire_flag").eqNullSafe(1)
    end_time = F.coalesce("dod", F.when(~died, F.lit(censor_at).cast("timestamp_ntz")))
    subjects = lookup_join(admissions, patient_lookup, ["subject_id"]).select(
        "hadm_id",
        whole_days("admittime", end_time).alias("days"),
        died.alias("event"),
        whole_days("dob", "admittime").alias("age_days"),
    )
    return subjects.filter(F.isnotnull("days"))
