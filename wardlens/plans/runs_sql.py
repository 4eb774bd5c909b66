"""DuckDB reference SQL used to test the queries in ``plans.runs``."""

from wardlens.plans import (
    cohort_sql,
    notes_sql,
    overview_sql,
    preparation_sql,
    survival_sql,
)


def _unpivot_report_sql(report: str, sql: str, *group_columns: str) -> str:
    group_1, group_2 = [*group_columns, "NULL", "NULL"][:2]
    measure_columns = (
        f"COLUMNS(* EXCLUDE ({', '.join(group_columns)}))"
        if group_columns
        else "COLUMNS(*)"
    )
    return f"""
    SELECT '{report}' AS report, group_1, group_2, measure, amount
    FROM (
        SELECT {group_1}::VARCHAR AS group_1, {group_2}::VARCHAR AS group_2, {measure_columns}::DOUBLE
        FROM ({sql})
    )
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (group_1, group_2))))
    """


def _control_total_sql(table: str, sql: str, total_expr: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, coalesce({total_expr}, 0)::BIGINT AS total
    FROM ({sql})
    """


def _count_by_key_sql(key: str, source: str) -> str:
    return f"(SELECT count(*) FROM {source} counted WHERE counted.{key} = owner.{key})"


SEPSIS_COHORT_EXTRACT = f"""
SELECT icustay_id, subject_id, hadm_id, admittime, dischtime, los, hospital_expire_flag, gender,
       (year(admittime) - year(dob))::INT AS age,
       {_count_by_key_sql("hadm_id", "chartevents")} AS chart_rows,
       {_count_by_key_sql("hadm_id", "labevents")} AS lab_rows,
       {_count_by_key_sql("hadm_id", "prescriptions")} AS prescription_rows,
       {_count_by_key_sql("hadm_id", "noteevents")} AS note_rows
FROM icustays owner JOIN admissions USING (subject_id, hadm_id) LEFT JOIN patients USING (subject_id)
WHERE hadm_id IN (SELECT hadm_id FROM diagnoses_icd WHERE icd9_code = '99591')
"""

COHORT_REPORT_RUN = " UNION ALL ".join(
    [
        _unpivot_report_sql(
            "demographics", cohort_sql.DEMOGRAPHICS, "ethnicity", "gender"
        ),
        _unpivot_report_sql("insurance_mix", cohort_sql.INSURANCE_MIX, "insurance"),
        _unpivot_report_sql("comorbid_patients", cohort_sql.COMORBID_PATIENTS),
        _unpivot_report_sql(
            "top_medications", cohort_sql.TOP_MEDICATIONS, "drug_name_generic"
        ),
        _unpivot_report_sql("stay_distribution", cohort_sql.STAY_DISTRIBUTION),
        _unpivot_report_sql("readmission_rate", cohort_sql.READMISSION_RATE),
        _unpivot_report_sql("top_lab_tests", cohort_sql.TOP_LAB_TESTS, "label"),
        _unpivot_report_sql("procedure_rate", cohort_sql.PROCEDURE_RATE),
        _unpivot_report_sql("top_procedures", cohort_sql.TOP_PROCEDURES, "short_title"),
        _unpivot_report_sql(
            "stay_medication_correlation", cohort_sql.STAY_MEDICATION_CORRELATION
        ),
    ]
)

CHART_TABLES_RUN = " UNION ALL ".join(
    [
        _control_total_sql(
            "drug_type_shares", overview_sql.DRUG_TYPE_SHARES, 'sum("count")'
        ),
        _control_total_sql("patient_flow", overview_sql.PATIENT_FLOW, "sum(value)"),
        _control_total_sql(
            "survival_after_admission",
            survival_sql.SURVIVAL_AFTER_ADMISSION,
            "sum(events)",
        ),
        _control_total_sql(
            "caregiver_workload", overview_sql.CAREGIVER_WORKLOAD, "sum(workload)"
        ),
        _control_total_sql(
            "event_timeline", overview_sql.EVENT_TIMELINE, "count(DISTINCT subject_id)"
        ),
        _control_total_sql("top_diagnoses", overview_sql.TOP_DIAGNOSES, 'sum("count")'),
    ]
)

NOTE_ANNOTATION_RUN = f"""
SELECT note_id, token_count,
       {_count_by_key_sql("note_id", f"({notes_sql.GENERAL_ENTITIES})")}::INT AS general_count,
       {_count_by_key_sql("note_id", f"({notes_sql.TERM_ENTITIES})")}::INT AS term_count,
       {_count_by_key_sql("note_id", f"({notes_sql.RULE_ENTITIES})")}::INT AS rule_count,
       hypotension_mentions
FROM ({notes_sql.TOKENIZE}) owner JOIN ({notes_sql.COUNT_MENTIONS}) USING (note_id)
"""

SORTED_MEASUREMENT_EXPORT = """
SELECT row_number() OVER (ORDER BY subject_id, hadm_id NULLS LAST, charttime NULLS LAST, row_id)
       AS "position", row_id, subject_id, hadm_id, charttime
FROM chartevents
"""


def _audit_sql(
    table: str,
    key: str = "row_id",
    code: tuple[str, str] | None = None,
    backwards: str = "false",
) -> str:
    is_known_code = (
        "EXISTS (FROM d_codes d WHERE d.{0} = own.{0} AND kind = '{1}')".format(*code)
        if code
        else "true"
    )
    return f"""
    SELECT '{table}' AS table_name, own.{key} AS record_id, copies, [finding FOR finding IN [
        if(own.subject_id NOT IN (SELECT subject_id FROM patients), 'unknown_patient', NULL),
        if(admitted.hadm_id IS NULL, 'no_admission', NULL),
        if(admitted.subject_id <> own.subject_id, 'other_patient', NULL),
        if({is_known_code}, NULL, 'unknown_code'),
        if({backwards}, 'reversed_time', NULL),
        if(copies > 1, 'repeated', NULL)] IF finding IS NOT NULL] AS findings
    FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL) own
    LEFT JOIN admissions admitted ON admitted.hadm_id = own.hadm_id
    """


_ORDERS_WITH_REVERSED_DATES = f"SELECT row_id FROM ({preparation_sql.PARSE_TIMESTAMPS}) WHERE end_time < start_time"
_AUDIT_QUERIES = [
    _audit_sql("admissions", "hadm_id", backwards="own.dischtime < own.admittime"),
    _audit_sql("icustays", "icustay_id", backwards="outtime < intime"),
    _audit_sql("chartevents", code=("itemid", "chart")),
    _audit_sql("labevents", code=("itemid", "lab")),
    _audit_sql(
        "prescriptions", backwards=f"own.row_id IN ({_ORDERS_WITH_REVERSED_DATES})"
    ),
    _audit_sql("diagnoses_icd", code=("icd9_code", "diagnosis")),
    _audit_sql("procedures_icd", code=("icd9_code", "procedure")),
    _audit_sql(
        "procedureevents", code=("cgid", "caregiver"), backwards="endtime < starttime"
    ),
    _audit_sql("noteevents", "note_id"),
]

HOSPITAL_RECORD_AUDIT = (
    f"SELECT * FROM ({' UNION ALL '.join(_AUDIT_QUERIES)}) WHERE len(findings) > 0"
)
