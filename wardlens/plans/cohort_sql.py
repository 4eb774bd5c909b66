"""DuckDB reference SQL for testing the queries in ``plans.cohort``."""

_COHORT_CTE = "cohort AS (SELECT * FROM admissions WHERE diagnosis = 'SEPSIS')"
_CHRONIC_PATIENTS_CTE = """
chronic AS (
    SELECT DISTINCT subject_id FROM diagnoses_icd
    WHERE icd9_code IN ('25000', '4019', '2724', '41401')
)"""
_PROCEDURE_TITLES_CTE = (
    "titles AS (SELECT icd9_code, label FROM d_codes WHERE kind = 'procedure')"
)
_MEDICATION_COUNTS_CTE = "named AS (SELECT hadm_id, count(drug_name_generic) AS m FROM prescriptions GROUP BY ALL)"

DEMOGRAPHICS = """
SELECT ethnicity, gender,
       100 * avg((diagnosis IS NOT DISTINCT FROM 'SEPSIS')::INT) AS sepsis_percentage,
       avg(year(dod) - year(dob)) AS average_age_at_death
FROM admissions JOIN patients USING (subject_id)
GROUP BY ALL
ORDER BY ethnicity NULLS FIRST, gender NULLS FIRST
"""

INSURANCE_MIX = f"""
WITH {_COHORT_CTE} SELECT insurance, count(*) AS insurance_count FROM cohort GROUP BY ALL
"""

COMORBID_PATIENTS = f"""
WITH {_COHORT_CTE}, {_CHRONIC_PATIENTS_CTE}
SELECT count(*) AS patients_with_preexisting_conditions
FROM patients SEMI JOIN cohort USING (subject_id) SEMI JOIN chronic USING (subject_id)
"""

TOP_MEDICATIONS = f"""
WITH {_COHORT_CTE}
SELECT drug_name_generic, count(*) AS prescription_count
FROM prescriptions SEMI JOIN cohort USING (hadm_id)
GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 5
"""

STAY_BUCKETS = """
SELECT *, ntile(4) OVER (ORDER BY los NULLS FIRST, hadm_id, icustay_id)::INT AS quartile
FROM (SELECT icustay_id, hadm_id, CASE WHEN isfinite(los) THEN los END AS los FROM icustays)
"""

STAY_DISTRIBUTION = f"""
WITH {_COHORT_CTE}, buckets AS ({STAY_BUCKETS}),
pairs AS (
    SELECT own.los, other.quartile
    FROM buckets own JOIN buckets other USING (hadm_id) JOIN cohort USING (hadm_id)
)
SELECT min(los) AS min_los, max(los) AS max_los, avg(los) AS average_los,
       avg(los) FILTER (quartile = 1) AS q1_los,
       avg(los) FILTER (quartile = 2) AS median_los,
       avg(los) FILTER (quartile = 3) AS q3_los
FROM pairs
"""

READMISSION_RATE = f"""
WITH {_COHORT_CTE}
SELECT 100 * avg(returned::INT) AS readmission_percentage
FROM (
    SELECT count(*) > 1 AS returned FROM cohort JOIN patients USING (subject_id) GROUP BY subject_id
)
"""

COHORT_LAB_COUNTS = f"""
WITH {_COHORT_CTE}
SELECT label, count(*) AS lab_test_count
FROM labevents JOIN cohort USING (hadm_id) JOIN d_codes USING (itemid)
WHERE kind = 'lab' GROUP BY ALL
"""

TOP_LAB_TESTS = f"{COHORT_LAB_COUNTS} ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 5"

PROCEDURE_RATE = f"""
WITH {_COHORT_CTE}, {_PROCEDURE_TITLES_CTE}
SELECT count(*) AS sepsis_patients,
       count(*) FILTER (label ILIKE '%ventilation%') AS ventilated_sepsis_patients,
       100 * ventilated_sepsis_patients / nullif(sepsis_patients, 0) AS ventilation_percentage
FROM cohort LEFT JOIN procedures_icd USING (hadm_id) LEFT JOIN titles USING (icd9_code)
"""

TOP_PROCEDURES = f"""
WITH {_COHORT_CTE}, {_PROCEDURE_TITLES_CTE}
SELECT label AS short_title, count(*) AS procedure_count
FROM procedures_icd JOIN cohort USING (hadm_id) JOIN titles USING (icd9_code)
GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 5
"""

STAY_MEDICATION_CORRELATION = f"""
WITH {_COHORT_CTE}, {_MEDICATION_COUNTS_CTE},
pairs AS (
    SELECT CASE WHEN isfinite(los) THEN los ELSE 0 END AS x, m
    FROM icustays JOIN cohort USING (hadm_id) JOIN named USING (hadm_id)
),
spreads AS (
    SELECT count(*) * covar_pop(x, m) AS shared, count(*) * var_pop(x) AS of_stays,
           sum(m * m) - sum(m) * sum(m) // count(*) AS of_orders
    FROM pairs
)
SELECT CASE WHEN of_stays > 0 AND of_orders > 0 THEN shared / sqrt(of_stays * of_orders) END
       AS los_medication_corr
FROM spreads
"""

STAY_QUARTILES = """
SELECT diagnosis, count(*) AS stays,
       min(los) AS min_los, max(los) AS max_los, avg(los) AS average_los,
       quantile_cont(los, 0.25) AS q1_los, quantile_cont(los, 0.5) AS median_los,
       quantile_cont(los, 0.75) AS q3_los
FROM icustays JOIN admissions USING (hadm_id)
WHERE isfinite(los) AND diagnosis IS NOT NULL GROUP BY diagnosis
"""

STAY_MEDICATION_PEARSON = f"""
WITH {_MEDICATION_COUNTS_CTE}
SELECT diagnosis, count(*) AS pairs,
       CASE WHEN min(los) = max(los) OR min(m) = max(m) THEN NULL
            WHEN abs(corr(los, m)) < 1e-9 THEN 0 ELSE corr(los, m) END AS correlation
FROM icustays JOIN admissions USING (hadm_id) JOIN named USING (hadm_id)
WHERE isfinite(los) AND diagnosis IS NOT NULL GROUP BY diagnosis
"""

TOP_MEDICATIONS_BY_DIAGNOSIS = """
SELECT diagnosis,
       row_number() OVER (
           PARTITION BY diagnosis ORDER BY count(*) DESC, drug_name_generic NULLS FIRST
       )::INT AS rank,
       drug_name_generic, count(*) AS prescription_count
FROM prescriptions JOIN admissions USING (hadm_id)
WHERE diagnosis IS NOT NULL GROUP BY diagnosis, drug_name_generic QUALIFY rank <= 5
"""

DIAGNOSIS_SCORECARD = f"""
WITH {_CHRONIC_PATIENTS_CTE}, {_PROCEDURE_TITLES_CTE},
ventilation AS (
    SELECT hadm_id FROM procedures_icd JOIN titles USING (icd9_code)
    WHERE label ILIKE '%ventilation%'
),
flagged AS (
    SELECT diagnosis, subject_id,
           count(*) OVER (PARTITION BY diagnosis, subject_id) > 1 AS returned,
           subject_id IN (FROM chronic) AS comorbid, hadm_id IN (FROM ventilation) AS ventilated
    FROM admissions JOIN patients USING (subject_id) WHERE diagnosis IS NOT NULL
)
SELECT diagnosis, count(*) AS admission_count, count(DISTINCT subject_id) AS patient_count,
       100 * count(DISTINCT subject_id) FILTER (returned) / patient_count AS readmission_percentage,
       count(DISTINCT subject_id) FILTER (comorbid) AS comorbid_patients,
       count(*) FILTER (ventilated) AS ventilated_admissions,
       100 * ventilated_admissions / admission_count AS ventilation_percentage
FROM flagged GROUP BY diagnosis
"""

CODE_COHORT = "SELECT subject_id FROM diagnoses_icd WHERE icd9_code = '430'"

CONDITION_COHORT = """
SELECT row_id, subject_id, description, gender, dob
FROM diagnoses_icd JOIN d_codes USING (icd9_code) JOIN patients USING (subject_id)
WHERE kind = 'diagnosis' AND description ILIKE '%diabetes%'
"""

COHORT_SEARCH = """
WITH matching AS (
    SELECT 'diabetes' AS search_name, kind, icd9_code, entry_id, description AS title FROM d_codes
    WHERE kind = 'diagnosis' AND regexp_matches(description, '(?i)diabetes|diabetic')
    UNION ALL
    SELECT 'mechanical', kind, icd9_code, entry_id, label FROM d_codes
    WHERE kind = 'procedure' AND label ILIKE '%mech%vent%'
    UNION ALL
    SELECT 'ventilation', kind, icd9_code, entry_id, label FROM d_codes
    WHERE kind = 'procedure' AND label ILIKE 'VENTILAT_ON%'
),
records AS (
    SELECT 'diagnosis' AS kind, * FROM diagnoses_icd UNION ALL SELECT 'procedure', * FROM procedures_icd
)
SELECT search_name, row_id, subject_id, hadm_id, icd9_code, arg_min(title, entry_id) AS title
FROM records JOIN matching USING (kind, icd9_code) GROUP BY ALL
"""
