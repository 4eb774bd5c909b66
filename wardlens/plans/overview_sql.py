"""DuckDB reference SQL used to test the queries in ``plans.overview``."""

DRUG_TYPE_SHARES = """
WITH counts AS (
    SELECT drug_type, count(*) AS n, sum(count(*)) OVER () AS total
    FROM prescriptions WHERE drug_type IS NOT NULL GROUP BY drug_type
),
shares AS (SELECT *, (2000 * n + total) // (2 * total) AS tenths FROM counts)
SELECT drug_type, n AS "count", n / total AS "percent",
       concat(tenths // 10, '.', tenths % 10, '%') AS percent_label
FROM shares
"""

PATIENT_FLOW = """
WITH stays AS (
    FROM icustays JOIN admissions USING (subject_id, hadm_id) JOIN patients USING (subject_id)
),
moves AS (
    SELECT coalesce(list_position(['EMERGENCY', 'ELECTIVE', 'URGENT'], admission_type) - 1, 7)
           AS source, 3 AS target, admission_type AS raw_value
    FROM stays
    UNION ALL
    SELECT 3,
           CASE WHEN discharge_location IN ('DEAD/EXPIRED', 'DEAD/EXPIRED AT HOME') THEN 6
                WHEN discharge_location = 'SNF' THEN 5 ELSE 4 END,
           discharge_location
    FROM stays
),
links AS (
    SELECT *, count(*) AS value,
           ['Emergency Admission', 'Elective Admission', 'Urgent Admission', 'ICU Stay',
            'Discharge Home', 'Discharge SNF', 'Death', 'Other'] AS nodes
    FROM moves WHERE raw_value IS NOT NULL GROUP BY source, target, raw_value
)
SELECT source::INT AS source, target::INT AS target,
       nodes[source + 1] AS source_label, nodes[target + 1] AS target_label, raw_value, value
FROM links
"""

CAREGIVER_WORKLOAD = """
WITH totals AS (
    SELECT label, diagnosis, sum(coalesce(epoch_us(endtime) - epoch_us(starttime), 0)) AS micros
    FROM procedureevents JOIN d_codes USING (cgid) JOIN admissions USING (subject_id, hadm_id)
    WHERE kind = 'caregiver' AND label IS NOT NULL AND diagnosis IS NOT NULL GROUP BY ALL
)
SELECT label, diagnosis, trunc(micros / 86400e6)::BIGINT AS workload,
       micros / nullif(sum(micros) OVER (), 0) AS percentage
FROM totals
"""

EVENT_TIMELINE = """
WITH log(subject_id, hadm_id, event_type, event_time) AS (
    SELECT subject_id, hadm_id, 'Admission', admittime FROM admissions
    UNION ALL SELECT subject_id, hadm_id, 'Discharge', dischtime FROM admissions
    UNION ALL SELECT subject_id, hadm_id, 'Death', deathtime FROM admissions
    UNION ALL SELECT subject_id, hadm_id, 'ICU Admission', intime FROM icustays
    UNION ALL SELECT subject_id, hadm_id, 'ICU Discharge', outtime FROM icustays
    UNION ALL SELECT subject_id, hadm_id, 'Procedure Start', starttime FROM procedureevents
    UNION ALL SELECT subject_id, hadm_id, 'Procedure End', endtime FROM procedureevents
)
SELECT *, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time_text
FROM log WHERE event_time IS NOT NULL
"""

TOP_DIAGNOSES = """
SELECT diagnosis, count(*) AS "count" FROM admissions WHERE diagnosis IS NOT NULL
GROUP BY diagnosis ORDER BY 2 DESC, 1 LIMIT 10
"""
