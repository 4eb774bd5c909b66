"""Audit hospital records for data quality issues that the reports silently drop or include."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.temporal import parse_timestamp
from wardlens.operators.bounded import create_literal_df
from wardlens.operators.joins import lookup_join, with_accurate_size_stats
from wardlens.operators.summaries import union_all
from wardlens.session import run_concurrently
from wardlens.sources.hospital import Hospital, filter_by_kind
from wardlens.sources.storage import stage, write_tables

FINDINGS = (
    "unknown_patient",
    "no_admission",
    "other_patient",
    "unknown_code",
    "reversed_time",
    "repeated",
)


@dataclass(frozen=True)
class TableChecks:
    """Optional checks for a table: a ``code`` column with its ``dictionary``, and ``period`` start and end columns."""

    code: str | None = None
    dictionary: str | None = None
    period: tuple[str, str] | None = None
    read_time: Callable[[str], Column] = F.col


CHECKS = {
    "admissions": TableChecks(period=("admittime", "dischtime")),
    "icustays": TableChecks(period=("intime", "outtime")),
    "chartevents": TableChecks("itemid", "chart"),
    "labevents": TableChecks("itemid", "lab"),
    "prescriptions": TableChecks(
        period=("startdate", "enddate"), read_time=parse_timestamp
    ),
    "diagnoses_icd": TableChecks("icd9_code", "diagnosis"),
    "procedures_icd": TableChecks("icd9_code", "procedure"),
    "procedureevents": TableChecks("cgid", "caregiver", ("starttime", "endtime")),
    "noteevents": TableChecks(),
}


def audit_records(
    spark: SparkSession, input_folder: str, output_folder: str
) -> dict[str, DataFrame]:
    """Write ``findings`` for every invalid record and a per-table ``summary``, overwriting earlier output.

    A record is the set of rows sharing a value in a table's first column. Findings are listed in this order:

    - ``unknown_patient``: its patient does not exist;
    - ``no_admission``: its admission id is null or does not exist;
    - ``other_patient``: its admission belongs to a different patient;
    - ``unknown_code``: its item, code or caregiver is null or not in the corresponding dictionary;
    - ``reversed_time``: it ends before it starts;
    - ``repeated``: its id is duplicated, with the row count in ``copies``.
    """
    hospital = Hospital(spark, input_folder)
    patients = _build_key_lookup(hospital.patients, "subject_id", "known_patient")
    owners = with_accurate_size_stats(
        hospital.admissions.groupBy("hadm_id").agg(F.min("subject_id").alias("owner"))
    )
    table_results = run_concurrently(
        spark, lambda name: _check_table(hospital, name, patients, owners), CHECKS
    )
    results = stage(union_all(table_results), "audit")

    findings = F.array_compact(
        F.array(*(F.when(F.col(finding), finding) for finding in FINDINGS))
    ).alias("findings")
    invalid_records = results.select(
        "table_name", "record_id", "copies", findings
    ).filter(F.size("findings") > 0)
    table_names = create_literal_df(
        spark, [{"table_name": name} for name in CHECKS], "table_name string"
    )
    conditions = {"records_checked": F.lit(True)} | {
        finding: F.col(finding) for finding in FINDINGS
    }
    summary = (
        results.unionByName(table_names, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            *(
                F.zeroifnull(F.sum(F.when(cond, F.col("records")))).alias(name)
                for name, cond in conditions.items()
            )
        )
    )
    return write_tables(
        {"findings": invalid_records, "summary": summary}, output_folder
    )


def _build_key_lookup(rows: DataFrame, key: str, flag_col: str) -> DataFrame:
    return with_accurate_size_stats(
        rows.select(key, F.lit(True).alias(flag_col)).distinct()
    )


def _check_table(
    hospital: Hospital, name: str, patients: DataFrame, owners: DataFrame
) -> DataFrame:
    """Return one row of flags per invalid record, plus one row counting the valid ``records``."""
    table, checks = hospital.table(name), CHECKS[name]
    lookups = {"subject_id": patients, "hadm_id": owners}
    flags = dict.fromkeys(FINDINGS[:-1], F.lit(False)) | {
        "unknown_patient": F.isnull("known_patient"),
        "no_admission": F.isnull("owner"),
        "other_patient": F.col("owner") != F.col("subject_id"),
    }
    if checks.code:
        lookups[checks.code] = _build_key_lookup(
            filter_by_kind(hospital.d_codes, checks.dictionary),
            checks.code,
            "known_code",
        )
        flags["unknown_code"] = F.isnull("known_code")
    if checks.period:
        start, end = map(checks.read_time, checks.period)
        flags["reversed_time"] = end < start

    joined = table
    for join_key, lookup in lookups.items():
        joined = lookup_join(joined, lookup, [join_key], "left", skewed_like=table)
    records = joined.groupBy(F.col(table.columns[0]).alias("record_id")).agg(
        F.count("*").alias("copies"),
        *(
            F.bool_or(flag.eqNullSafe(True)).alias(finding)
            for finding, flag in flags.items()
        ),
        (F.count("*") > 1).alias("repeated"),
    )
    invalid_record_id = F.when(F.greatest(*FINDINGS), F.col("record_id")).alias(
        "record_id"
    )
    grouped = records.groupBy(invalid_record_id, "copies", *FINDINGS)
    return grouped.agg(F.count("*").alias("records")).withColumn(
        "table_name", F.lit(name)
    )
