"""DuckDB reference SQL used to test the queries in ``plans.prompts``."""

from wardlens.plans.cohort_sql import CONDITION_COHORT


def _latest_value_join_sql(alias: str, kind: str, label: str) -> str:
    """Build a join that adds each patient's latest item value as ``<alias>`` and as text in ``<alias>_text``."""
    return f"""
    LEFT JOIN (
        SELECT subject_id, valuenum AS {alias},
               round(valuenum::VARCHAR::DECIMAL(38, 18), 1)::VARCHAR AS {alias}_text
        FROM {kind}events JOIN d_codes USING (itemid)
        WHERE kind = '{kind}' AND label = '{label}' AND charttime IS NOT NULL AND isfinite(valuenum)
        QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY charttime DESC, row_id DESC) = 1
    ) USING (subject_id)
    """


RISK_CASES = f"""
SELECT subject_id, (2212 - year(dob))::INT AS age, bmi, a1c, family_history,
       concat('Age: ', coalesce(age::VARCHAR, 'N/A'), ', BMI: ', coalesce(bmi_text, 'N/A'),
              ', A1C: ', coalesce(a1c_text || '%', 'N/A'),
              ', Family History: ', if(family_history, 'Yes', 'No')) AS case_line
FROM (
    SELECT *, subject_id IN (SELECT subject_id FROM diagnoses_icd WHERE icd9_code = 'V180')
              AS family_history
    FROM patients
)
{_latest_value_join_sql("bmi", "chart", "BMI")} {_latest_value_join_sql("a1c", "lab", "A1C")}
"""

DESCRIBE_PATIENTS = f"""
SELECT subject_id,
       concat('Age: ', coalesce((2212 - year(dob))::VARCHAR, 'N/A'),
              ', Gender: ', coalesce(gender, 'N/A'), ', Condition: Diabetes',
              ', Weight: ', coalesce(weight_text, 'N/A'), ', BMI: ', coalesce(bmi_text, 'N/A')) AS line
FROM patients {_latest_value_join_sql("weight", "chart", "Weight")} {_latest_value_join_sql("bmi", "chart", "BMI")}
WHERE subject_id IN (SELECT subject_id FROM ({CONDITION_COHORT}))
"""
