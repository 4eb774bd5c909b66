"""Schemas of the hospital tables.

Medical codes are always strings, so that ``0331`` and ``331`` remain distinct.
"""

SCHEMAS = {
    "patients": """
        subject_id bigint, gender string, dob timestamp_ntz, dod timestamp_ntz, expire_flag int
    """,
    "admissions": """
        hadm_id bigint, subject_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz,
        deathtime timestamp_ntz, admission_type string, admission_location string,
        discharge_location string, insurance string, language string, religion string,
        marital_status string, ethnicity string, diagnosis string, hospital_expire_flag int
    """,
    "icustays": """
        icustay_id bigint, subject_id bigint, hadm_id bigint, first_careunit string,
        intime timestamp_ntz, outtime timestamp_ntz, los double
    """,
    "chartevents": """
        row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, itemid bigint,
        charttime timestamp_ntz, storetime timestamp_ntz, valuenum double, valueuom string
    """,
    "labevents": """
        row_id bigint, subject_id bigint, hadm_id bigint, itemid bigint, charttime timestamp_ntz,
        valuenum double, valueuom string
    """,
    "prescriptions": """
        row_id bigint, subject_id bigint, hadm_id bigint, startdate string, enddate string,
        drug_type string, drug string, drug_name_generic string
    """,
    "diagnoses_icd": """
        row_id bigint, subject_id bigint, hadm_id bigint, seq_num int, icd9_code string
    """,
    "procedures_icd": """
        row_id bigint, subject_id bigint, hadm_id bigint, seq_num int, icd9_code string
    """,
    "procedureevents": """
        row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, cgid bigint,
        category string, starttime timestamp_ntz, endtime timestamp_ntz, storetime timestamp_ntz
    """,
    "noteevents": """
        note_id bigint, subject_id bigint, hadm_id bigint, charttime timestamp_ntz,
        storetime timestamp_ntz, category string, text string
    """,
    "d_codes": """
        entry_id bigint, kind string, itemid bigint, cgid bigint, icd9_code string, label string,
        description string
    """,
    "lexicon": """
        entry_id bigint, kind string, phrase string, label string, weight double,
        vector array<float>
    """,
}

# Schemas of the dictionary exports that make up ``d_codes``, keyed by kind.
DICTIONARY_SCHEMAS = {
    "chart": "itemid bigint, label string, description string",
    "lab": "itemid bigint, label string, description string",
    "caregiver": "cgid bigint, label string, description string",
    "diagnosis": "icd9_code string, short_title string, long_title string",
    "procedure": "icd9_code string, short_title string, long_title string",
}

ADMISSION_KEY = ["subject_id", "hadm_id"]
