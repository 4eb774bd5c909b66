"""Select admission and patient cohorts, and join their tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.temporal import elapsed_days, year_difference
from wardlens.functions.text import contains_ignoring_case, fits_wildcards, holds_regex
from wardlens.operators.joins import lookup_join, with_accurate_size_stats
from wardlens.operators.summaries import union_all
from wardlens.sources.hospital import deduplicate_entries, filter_by_kind
from wardlens.sources.schemas import ADMISSION_KEY

SEPSIS = "SEPSIS"

# ICD-9 codes for sepsis and subarachnoid haemorrhage.
SEPSIS_CODE = "99591"
HAEMORRHAGE_CODE = "430"

# ICD-9 codes for diabetes, hypertension, hyperlipidaemia and coronary artery disease.
COMORBIDITY_CODES = ("25000", "4019", "2724", "41401")

PATTERN_TYPES = {
    "literal": contains_ignoring_case,
    "regex": holds_regex,
    "wildcard": fits_wildcards,
}


@dataclass(frozen=True)
class Search:
    """A named search for a pattern in one text ``column`` of a ``dictionary``."""

    name: str
    dictionary: Literal["diagnosis", "procedure"]
    column: Literal["label", "description"]
    pattern: str
    pattern_type: Literal["literal", "regex", "wildcard"]


def filter_by_admitting_diagnosis(
    admissions: DataFrame, diagnosis: str = SEPSIS
) -> DataFrame:
    """Filter admissions by exact admitting diagnosis (case- and whitespace-sensitive)."""
    return admissions.filter(F.col("diagnosis") == diagnosis)


def filter_by_codes(diagnoses: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Filter diagnosis records to the given ICD-9 codes, using exact string matching."""
    return diagnoses.filter(F.col("icd9_code").isin(*codes))


def filter_by_admissions(records: DataFrame, admissions: DataFrame) -> DataFrame:
    """Semi-join records to admissions on ``hadm_id``, preserving their columns and duplicates."""
    matched = lookup_join(
        records,
        with_accurate_size_stats(admissions.select("hadm_id")),
        ["hadm_id"],
        "semi",
    )
    return matched.select(*records.columns)


def build_condition_cohort(
    diagnoses: DataFrame,
    d_codes: DataFrame,
    patients: DataFrame,
    term: str = "diabetes",
) -> DataFrame:
    """Return diagnosis records whose description contains ``term``, joined to patient demographics."""
    matching_codes = filter_by_kind(d_codes, "diagnosis").filter(
        contains_ignoring_case("description", term)
    )
    conditions = lookup_join(
        diagnoses,
        deduplicate_entries(matching_codes, "icd9_code", "description"),
        ["icd9_code"],
    )
    demographics = patients.select("subject_id", "gender", "dob")
    return lookup_join(conditions, demographics, ["subject_id"]).select(
        "row_id", "subject_id", "description", "gender", "dob"
    )


def search_records(
    diagnoses: DataFrame,
    procedures: DataFrame,
    d_codes: DataFrame,
    searches: Sequence[Search],
) -> DataFrame:
    """Return one row per search and matching coded record, with the matched dictionary ``title``.

    Patterns are evaluated only against the dictionary, and each record table is read once for all searches.
    """

    def find_codes(search: Search) -> DataFrame:
        entries = filter_by_kind(d_codes, search.dictionary).withColumn(
            "title", F.col(search.column)
        )
        matching = entries.filter(
            PATTERN_TYPES[search.pattern_type]("title", search.pattern)
        )
        return deduplicate_entries(matching, "icd9_code", "title").withColumn(
            "search_name", F.lit(search.name)
        )

    def find_records(dictionary: str) -> DataFrame:
        matching_codes = union_all(
            find_codes(search) for search in searches if search.dictionary == dictionary
        )
        return lookup_join(
            {"diagnosis": diagnoses, "procedure": procedures}[dictionary],
            matching_codes,
            ["icd9_code"],
        )

    matches = union_all(
        map(find_records, sorted({search.dictionary for search in searches}))
    )
    return matches.select(
        "search_name", "row_id", "subject_id", "hadm_id", "icd9_code", "title"
    )


def join_stays_to_admissions(icustays: DataFrame, admissions: DataFrame) -> DataFrame:
    """Join ICU stays to admissions on ``subject_id`` and ``hadm_id``."""
    return lookup_join(icustays, admissions, ADMISSION_KEY)


def with_age_and_gender(
    df: DataFrame, patients: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Add the patient's ``gender`` and ``age`` in calendar years at ``admittime``, if known."""
    demographics = patients.select("subject_id", "gender", "dob")
    return lookup_join(df, demographics, ["subject_id"], "left", skewed_like).select(
        *df.columns, "gender", year_difference("dob", "admittime").alias("age")
    )


def get_stays_with_demographics(
    icustays: DataFrame, admissions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Join ICU stays to admissions and add the patient's gender and age."""
    return with_age_and_gender(
        join_stays_to_admissions(icustays, admissions), patients, skewed_like=icustays
    )


def length_of_stay() -> Column:
    """Return fractional days from ``admittime`` to ``dischtime``; the result can be negative."""
    return elapsed_days("admittime", "dischtime").alias("length_of_stay")
