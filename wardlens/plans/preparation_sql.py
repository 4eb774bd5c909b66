"""DuckDB reference SQL used to test the queries in ``plans.preparation``."""

from wardlens.models.mortality import CATEGORICAL_COLUMNS
from wardlens.plans.cohort_sql import STAY_BUCKETS
from wardlens.plans.preparation import MODEL_INPUTS


def _profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
           (SELECT count(*) FROM {table}) AS row_count, (count(*) OVER ())::INT AS column_count,
           count(cell) FILTER (cell NOT LIKE '%nan' OR column_type <> 'DOUBLE') AS non_null_count
    FROM (DESCRIBE {table})
    LEFT JOIN (
        UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*)
        INTO NAME column_name VALUE cell
    ) USING (column_name)
    GROUP BY column_name, column_type
    """


def _parse_timestamp_sql(column: str) -> str:
    return rf"""
    CASE WHEN regexp_full_match(trim({column}, ' '), '\d{{4}}-\d\d-\d\d([ T]\d\d:[0-5]\d:[0-5]\d)?')
          AND trim({column})[1:4] <> '0000' AND trim({column})[12:13] < '24'
         THEN try_cast(trim({column}) AS TIMESTAMP) END
    """


def _filled(column: str) -> str:
    return f"""
    coalesce({column}, (
        SELECT {column} FROM admissions WHERE {column} IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, {column} LIMIT 1
    )) AS {column}
    """


TABLE_PROFILE = " UNION ALL ".join(map(_profile_sql, MODEL_INPUTS))

PARSE_TIMESTAMPS = f"""
SELECT row_id, {_parse_timestamp_sql("startdate")} AS start_time, {_parse_timestamp_sql("enddate")} AS end_time,
       (coalesce(trim(startdate, ' '), '') <> '' AND start_time IS NULL)
       OR (coalesce(trim(enddate, ' '), '') <> '' AND end_time IS NULL) AS malformed
FROM prescriptions
"""

IMPUTE_MODE = (
    f"SELECT hadm_id, {', '.join(map(_filled, CATEGORICAL_COLUMNS))} FROM admissions"
)

GLOBAL_NTILE = STAY_BUCKETS

STANDARDIZE = """
WITH stays AS (
    SELECT icustay_id, CASE WHEN isfinite(los) THEN los END AS x, year(admittime) - year(dob) AS y
    FROM icustays JOIN admissions USING (subject_id, hadm_id) LEFT JOIN patients USING (subject_id)
)
SELECT icustay_id,
       (x - avg(x) OVER ()) * coalesce(1 / nullif(stddev_pop(x) OVER (), 0), 0) AS los,
       (y - avg(y) OVER ()) * coalesce(1 / nullif(stddev_pop(y) OVER (), 0), 0) AS age
FROM stays
"""

SQL_OVER_TABLES = """
SELECT admission_type, first_careunit, count(*) AS stay_count,
       count(DISTINCT admissions.subject_id) AS patient_count
FROM icustays JOIN admissions USING (hadm_id) WHERE diagnosis = 'SEPSIS' GROUP BY ALL
"""
