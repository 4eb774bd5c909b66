"""DuckDB reference SQL for testing the queries in ``plans.measurements``."""

_READINGS_CTE = """
readings AS (
    FROM (
        SELECT 'chart' AS source, subject_id, hadm_id, charttime, itemid, valuenum FROM chartevents
        UNION ALL SELECT 'lab', subject_id, hadm_id, charttime, itemid, valuenum FROM labevents
    )
    WHERE hadm_id IS NOT NULL AND charttime IS NOT NULL AND itemid IS NOT NULL
      AND isfinite(valuenum)
)"""

# One row per admission, timestamp and item, with a null value where the item was not measured.
_CELLS_CTE = f"""{_READINGS_CTE},
cells AS (
    FROM (SELECT DISTINCT subject_id, hadm_id, charttime FROM readings)
    JOIN (SELECT DISTINCT source, itemid FROM readings) ON true
    LEFT JOIN (SELECT * EXCLUDE (valuenum), avg(valuenum) AS measured FROM readings GROUP BY ALL)
         USING (subject_id, hadm_id, charttime, source, itemid)
)"""

_STAYS_CTE = """
stays AS (
    SELECT subject_id, hadm_id, admittime, dischtime,
           (epoch_us(dischtime) - epoch_us(admittime)) / 86400e6 AS length_of_stay
    FROM admissions
)"""

_DAY_WINDOWS_CTE = "days AS (SELECT *, unnest([0, 24, 48]) AS window_start FROM stays)"
_IN_WINDOW = """
charttime BETWEEN admittime + to_hours(window_start) AND admittime + to_hours(window_start + 24)
"""

MEASUREMENT_MATRIX = f"""
WITH {_CELLS_CTE}, {_STAYS_CTE},
matrix AS (
    SELECT subject_id, hadm_id, charttime,
           list(coalesce(measured, 0) ORDER BY source, itemid) AS item_values
    FROM cells GROUP BY ALL
)
FROM matrix LEFT JOIN stays USING (subject_id, hadm_id)
"""

FORWARD_FILL = f"""
WITH {_CELLS_CTE},
filled AS (
    SELECT *, last_value(measured IGNORE NULLS) OVER (
        PARTITION BY subject_id, hadm_id, source, itemid ORDER BY charttime
    ) AS carried
    FROM cells
)
SELECT subject_id, hadm_id, charttime,
       list(coalesce(carried, 0) ORDER BY source, itemid) AS item_values
FROM filled GROUP BY ALL
"""

ANCHORED_WINDOW_STATS = f"""
WITH {_READINGS_CTE}, {_STAYS_CTE}, {_DAY_WINDOWS_CTE}
SELECT hadm_id, window_start, source, itemid, count(*) AS readings,
       avg(valuenum) AS mean_value, min(valuenum) AS min_value, max(valuenum) AS max_value,
       stddev_samp(valuenum) * (min_value < max_value)::INT AS std_value
FROM readings JOIN days USING (subject_id, hadm_id) WHERE {_IN_WINDOW}
GROUP BY hadm_id, window_start, source, itemid
"""

ADMISSION_FEATURES = f"""
WITH {_CELLS_CTE}, {_STAYS_CTE},
scored AS (
    SELECT *, coalesce((x - avg(x) OVER item) / nullif(stddev_pop(x) OVER item, 0), 0) AS z
    FROM (SELECT *, coalesce(measured, 0) AS x FROM cells)
    WINDOW item AS (PARTITION BY source, itemid)
),
means AS (
    SELECT subject_id, hadm_id, source, itemid, count(*) AS time_count, avg(z) AS z
    FROM scored GROUP BY ALL
)
SELECT subject_id, hadm_id, time_count, list(z ORDER BY source, itemid) AS features, length_of_stay
FROM means LEFT JOIN stays USING (subject_id, hadm_id) GROUP BY ALL
"""

WINDOWED_FEATURES = f"""
WITH {_CELLS_CTE}, {_STAYS_CTE}, {_DAY_WINDOWS_CTE},
stats AS (
    SELECT subject_id, hadm_id, window_start, source, itemid, count(x) AS times,
           [avg(x), min(x), max(x), stddev_samp(x) * (min(x) < max(x))::INT] AS four
    FROM (
        SELECT *, CASE WHEN {_IN_WINDOW} THEN coalesce(measured, 0) END AS x
        FROM cells JOIN days USING (subject_id, hadm_id)
    )
    GROUP BY subject_id, hadm_id, window_start, source, itemid
),
kept AS (FROM stays WHERE hadm_id IN (SELECT hadm_id FROM stats WHERE times > 0)),
raw AS (
    SELECT hadm_id, window_start, source, itemid, unnest([1, 2, 3, 4]) AS statistic,
           unnest(four) AS x
    FROM stats SEMI JOIN kept USING (hadm_id)
    UNION ALL
    SELECT hadm_id, 72, 'age', 0, 0, year(admittime) - year(dob)
    FROM kept LEFT JOIN patients USING (subject_id)
),
scored AS (
    SELECT *, coalesce((x - avg(x) OVER feature) / nullif(stddev_pop(x) OVER feature, 0), 0) AS z
    FROM (SELECT * REPLACE (coalesce(x, 0) AS x) FROM raw)
    WINDOW feature AS (PARTITION BY window_start, source, itemid, statistic)
)
SELECT subject_id, hadm_id,
       list(z ORDER BY window_start, source, itemid, statistic) AS features, length_of_stay
FROM scored JOIN kept USING (hadm_id) GROUP BY ALL
"""

IMPUTE_MEDIAN = """
SELECT row_id, itemid, known IS NULL AS was_missing,
       coalesce(known, median(known) OVER (PARTITION BY itemid)) AS valuenum
FROM (SELECT row_id, itemid, CASE WHEN isfinite(valuenum) THEN valuenum END AS known FROM chartevents)
"""

LISTED_ITEM_MATRIX = """
WITH listed AS (
    SELECT kind, itemid, min(entry_id) AS place FROM d_codes
    WHERE kind IN ('chart', 'lab') AND itemid IS NOT NULL GROUP BY ALL
),
events AS (
    SELECT 'chart' AS kind, subject_id, hadm_id, charttime, itemid, valuenum FROM chartevents
    UNION ALL SELECT 'lab', subject_id, hadm_id, charttime, itemid, valuenum FROM labevents
),
cells AS (
    SELECT subject_id, hadm_id, charttime, place, avg(valuenum) AS mean, count(*) AS readings
    FROM events LEFT JOIN listed USING (kind, itemid)
    WHERE hadm_id IS NOT NULL AND charttime IS NOT NULL AND itemid IS NOT NULL AND isfinite(valuenum)
    GROUP BY ALL
),
times AS (
    SELECT subject_id, hadm_id, charttime, sum(if(place IS NULL, readings, 0))::BIGINT AS unlisted_readings
    FROM cells GROUP BY ALL
)
SELECT subject_id, hadm_id, charttime, list(coalesce(mean, 0) ORDER BY place) AS item_values, unlisted_readings
FROM (SELECT *, unnest((SELECT list(place) FROM listed)) AS place FROM times)
LEFT JOIN cells USING (subject_id, hadm_id, charttime, place)
GROUP BY ALL
"""

STORED_MEASUREMENT_MATRIX = MEASUREMENT_MATRIX
STORED_ADMISSION_FEATURES = ADMISSION_FEATURES
STORED_WINDOWED_FEATURES = WINDOWED_FEATURES
