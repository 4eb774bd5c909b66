"""Source tables for the hospital overview charts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.cohorts import join_stays_to_admissions
from wardlens.functions.numeric import format_percentage, recode
from wardlens.functions.temporal import MICROS_PER_DAY, elapsed_micros, format_timestamp
from wardlens.operators.joins import lookup_join
from wardlens.operators.summaries import grand_total, top_counts, union_all
from wardlens.sources.hospital import filter_by_kind
from wardlens.sources.schemas import ADMISSION_KEY

# Flow diagram node labels, and the node ID for each admission type and discharge location.
FLOW_NODES = {
    0: "Emergency Admission",
    1: "Elective Admission",
    2: "Urgent Admission",
    3: "ICU Stay",
    4: "Discharge Home",
    5: "Discharge SNF",
    6: "Death",
    7: "Other",
}
ENTRY_NODES = {"EMERGENCY": 0, "ELECTIVE": 1, "URGENT": 2}
EXIT_NODES = {"HOME": 4, "SNF": 5, "DEAD/EXPIRED": 6, "DEAD/EXPIRED AT HOME": 6}
ICU_NODE = 3
DEFAULT_EXIT_NODE = 4
DEFAULT_ENTRY_NODE = 7

# Map each timestamp column to its timeline event type.
ADMISSION_EVENTS = {
    "admittime": "Admission",
    "dischtime": "Discharge",
    "deathtime": "Death",
}
ICU_EVENTS = {"intime": "ICU Admission", "outtime": "ICU Discharge"}
PROCEDURE_EVENTS = {"starttime": "Procedure Start", "endtime": "Procedure End"}


def compute_drug_type_shares(prescriptions: DataFrame) -> DataFrame:
    """Compute the prescription count, fraction and percentage label for each non-null drug type."""
    counts = prescriptions.filter(F.isnotnull("drug_type")).groupBy("drug_type").count()
    return counts.withColumn("total", grand_total(counts, "count")).select(
        "drug_type",
        "count",
        (F.col("count") / F.col("total")).alias("percent"),
        format_percentage("count", "total").alias("percent_label"),
    )


def compute_patient_flow(
    admissions: DataFrame,
    icustays: DataFrame,
    patients: DataFrame,
    entry_nodes: Mapping[str, int] = ENTRY_NODES,
    exit_nodes: Mapping[str, int] = EXIT_NODES,
) -> DataFrame:
    """Count ICU stays per flow diagram link: admission type to ICU, and ICU to outcome.

    Each raw admission type and discharge location gets its own link, even if two share the same nodes.
    """
    stays = lookup_join(
        join_stays_to_admissions(icustays, admissions),
        patients.select("subject_id"),
        ["subject_id"],
        skewed_like=icustays,
    )
    inbound = F.struct(
        recode("admission_type", entry_nodes, DEFAULT_ENTRY_NODE).alias("source"),
        F.lit(ICU_NODE).alias("target"),
        F.col("admission_type").alias("raw_value"),
    )
    outbound = F.struct(
        F.lit(ICU_NODE).alias("source"),
        recode("discharge_location", exit_nodes, DEFAULT_EXIT_NODE).alias("target"),
        F.col("discharge_location").alias("raw_value"),
    )
    transitions = stays.select(F.inline(F.array(inbound, outbound))).dropna(
        subset="raw_value"
    )
    links = transitions.groupBy("source", "target", "raw_value").agg(
        F.count("*").alias("value")
    )
    return links.select(
        "source",
        "target",
        recode("source", FLOW_NODES).alias("source_label"),
        recode("target", FLOW_NODES).alias("target_label"),
        "raw_value",
        "value",
    )


def compute_caregiver_workload(
    procedureevents: DataFrame, d_codes: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Sum procedure durations by caregiver role and admitting diagnosis.

    ``workload`` is in days, truncated toward zero; ``percentage`` is the untruncated duration as a fraction
    of the grand total. Overlapping procedures count in full, and a null start or end time contributes 0.
    """
    roles = filter_by_kind(d_codes, "caregiver").select("cgid", "label").dropna()
    diagnoses = admissions.select(*ADMISSION_KEY, "diagnosis").dropna()
    events_with_roles = lookup_join(procedureevents, roles, ["cgid"])
    # Cast to decimal because a hospital-wide sum of microseconds can overflow 64 bits.
    duration_micros = F.coalesce(elapsed_micros("starttime", "endtime"), F.lit(0)).cast(
        "decimal(19,0)"
    )
    group_totals = (
        lookup_join(
            events_with_roles, diagnoses, ADMISSION_KEY, skewed_like=procedureevents
        )
        .groupBy("label", "diagnosis")
        .agg(F.sum(duration_micros).alias("micros"))
    )
    total_micros = grand_total(group_totals, "micros").cast("double")
    return group_totals.select(
        "label",
        "diagnosis",
        F.call_function("div", F.col("micros"), F.lit(MICROS_PER_DAY)).alias(
            "workload"
        ),
        F.try_divide(F.col("micros").cast("double"), total_micros).alias("percentage"),
    )


def build_event_timeline(
    admissions: DataFrame, icustays: DataFrame, procedureevents: DataFrame
) -> DataFrame:
    """Return one row per non-null admission, ICU stay or procedure timestamp. Supports streaming."""

    def unpivot_events(df: DataFrame, event_types: Mapping[str, str]) -> DataFrame:
        timestamp_cols = [
            F.col(column).alias(event_type)
            for column, event_type in event_types.items()
        ]
        return df.unpivot(ADMISSION_KEY, timestamp_cols, "event_type", "event_time")

    event_dfs = [
        unpivot_events(admissions, ADMISSION_EVENTS),
        unpivot_events(icustays, ICU_EVENTS),
        unpivot_events(procedureevents, PROCEDURE_EVENTS),
    ]
    return union_all(event_dfs).filter(F.isnotnull("event_time"))


def build_labelled_timeline(
    admissions: DataFrame, icustays: DataFrame, procedureevents: DataFrame
) -> DataFrame:
    """Extend ``build_event_timeline`` with formatted timestamps for the chart's axis and tooltips."""
    events = build_event_timeline(admissions, icustays, procedureevents)
    return events.withColumn("event_time_text", format_timestamp("event_time"))


def top_diagnoses(admissions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` admitting diagnoses by admission count."""
    return top_counts(admissions.filter(F.isnotnull("diagnosis")), "diagnosis", k)
