"""DuckDB reference SQL used to test the queries in ``plans.survival``."""

_DEATHS = """
FROM (
    SELECT '' AS stratum, expire_flag IS NOT DISTINCT FROM 1 AS event, dod,
           floor((epoch_us(coalesce(dod, TIMESTAMP '2213-01-01')) - epoch_us(admittime)) / 86400e6)
               ::BIGINT AS duration,
           floor((epoch_us(admittime) - epoch_us(dob)) / 86400e6) AS risk
    FROM admissions JOIN patients USING (subject_id)
)
WHERE duration IS NOT NULL AND NOT (event AND dod IS NULL)
"""

_DISCHARGES = """
FROM (
    SELECT {stratum} AS stratum, true AS event, epoch_us(dischtime) - epoch_us(admittime) AS duration
    FROM icustays JOIN admissions USING (subject_id, hadm_id) LEFT JOIN patients USING (subject_id)
)
WHERE duration IS NOT NULL AND stratum IS NOT NULL
"""

_CURVE = """
WITH subjects AS ({subjects}),
steps AS (
    SELECT stratum, duration, count(*) FILTER (event) AS events,
           count(*) FILTER (NOT event) AS censored
    FROM (
        SELECT stratum, duration, event FROM subjects
        UNION ALL SELECT DISTINCT stratum, 0, NULL FROM subjects
    )
    GROUP BY ALL
),
risks AS (
    SELECT *, sum(events + censored) OVER (PARTITION BY stratum ORDER BY duration DESC)::BIGINT
              AS at_risk
    FROM steps
),
curve AS (
    SELECT *, product(1 - events / greatest(at_risk, 1)) OVER so_far AS survival,
           sum(events / nullif(at_risk * (at_risk - events), 0)) OVER so_far AS v
    FROM risks WINDOW so_far AS (PARTITION BY stratum ORDER BY duration)
)
SELECT *, duration AS duration_micros, duration / 86400e6 AS "time",
       if(survival IN (0, 1), 0, -1.959964 * sqrt(v) / ln(survival)) AS c,
       pow(survival, exp(c)) AS lower_95, pow(survival, exp(-c)) AS upper_95
FROM curve
"""

_GENDER = "CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END"
_AGE_BAND = """
CASE WHEN year(admittime) - year(dob) BETWEEN 18 AND 39 THEN '18-40'
     WHEN year(admittime) - year(dob) BETWEEN 40 AND 59 THEN '40-60'
     WHEN year(admittime) - year(dob) BETWEEN 60 AND 79 THEN '60-80' END
"""
_DISCHARGE_CURVE = _CURVE.format(subjects=_DISCHARGES)
_STRATIFIED = f"""
SELECT stratum, duration_micros, "time", at_risk, events, survival, lower_95, upper_95
FROM ({_DISCHARGE_CURVE})
"""

KAPLAN_MEIER = f"""
SELECT duration_micros, "time", at_risk, events, censored, survival
FROM ({_DISCHARGE_CURVE.format(stratum="''")})
"""

SURVIVAL_BANDS = f"""
SELECT duration_micros, "time", survival, lower_95, upper_95
FROM ({_DISCHARGE_CURVE.format(stratum="''")})
"""

SURVIVAL_BY_GENDER = _STRATIFIED.format(stratum=_GENDER)

SURVIVAL_BY_AGE_BAND = _STRATIFIED.format(stratum=_AGE_BAND)

SURVIVAL_AFTER_ADMISSION = f"""
SELECT duration AS "days", duration / 365.25 AS "time", at_risk, events, censored, survival
FROM ({_CURVE.format(subjects=_DEATHS)})
"""

_MEDIAN = """
coalesce(max(at_risk), 0) AS subjects, min("time") FILTER (round(survival, 12) <= 0.5) AS median_time
"""

MEDIAN_SURVIVAL = f"""
SELECT 'discharge' AS curve, {_MEDIAN} FROM ({KAPLAN_MEIER})
UNION ALL SELECT 'death', {_MEDIAN} FROM ({SURVIVAL_AFTER_ADMISSION})
"""

CONCORDANCE_INDEX = f"""
WITH subjects AS ({_DEATHS} AND risk IS NOT NULL)
SELECT count(*) AS comparable_pairs,
       count(*) FILTER (a.risk > b.risk) AS concordant_pairs,
       count(*) FILTER (a.risk < b.risk) AS discordant_pairs,
       count(*) FILTER (a.risk = b.risk) AS tied_pairs,
       (concordant_pairs + tied_pairs / 2) / nullif(comparable_pairs, 0) AS concordance
FROM subjects a JOIN subjects b ON 2 * a.duration < 2 * b.duration + (NOT b.event)::INT
WHERE a.event
"""
