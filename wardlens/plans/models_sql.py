"""DuckDB reference SQL used to test the queries in ``plans.models``."""

MORTALITY_FEATURES = """
WITH stays AS (FROM icustays JOIN admissions USING (subject_id, hadm_id)),
answers AS (
    SELECT icustay_id, unnest(range(8)) AS place,
           unnest(['admission_type', 'admission_location', 'discharge_location', 'insurance',
                   'language', 'religion', 'marital_status', 'ethnicity']) AS category,
           unnest([admission_type, admission_location, discharge_location, insurance,
                   language, religion, marital_status, ethnicity]) AS given
    FROM stays
),
choices AS (
    SELECT place, given AS choice,
           first(given) OVER (PARTITION BY place ORDER BY count(*) DESC, given) AS commonest
    FROM answers WHERE given IS NOT NULL GROUP BY place, given
),
encoded AS (
    SELECT icustay_id,
           list(category || '_' || choice ORDER BY place) FILTER (chosen) AS levels,
           list(chosen::DOUBLE ORDER BY place, choice) AS flags
    FROM (
        SELECT *, choice = coalesce(given, commonest) AS chosen
        FROM answers JOIN choices USING (place)
    )
    GROUP BY icustay_id
),
filled AS (
    SELECT icustay_id, hospital_expire_flag, coalesce(known, median(known) OVER (), 0) AS los
    FROM (SELECT *, CASE WHEN isfinite(los) THEN los END AS known FROM stays)
)
SELECT filled.*, coalesce(levels, []) AS levels, list_concat([los], flags) AS features
FROM filled LEFT JOIN encoded USING (icustay_id)
"""

ITEM_DISCRIMINATION = """
WITH readings AS (
    SELECT 'chart' AS source, subject_id, hadm_id, charttime, itemid, valuenum FROM chartevents
    UNION ALL SELECT 'lab', subject_id, hadm_id, charttime, itemid, valuenum FROM labevents
),
extremes AS (
    SELECT source, itemid, hospital_expire_flag = 1 AS died,
           unnest(['lowest', 'highest']) AS statistic, unnest([min(valuenum), max(valuenum)]) AS score
    FROM readings JOIN admissions USING (subject_id, hadm_id)
    WHERE hospital_expire_flag IN (0, 1) AND itemid IS NOT NULL AND isfinite(valuenum)
      AND charttime BETWEEN admittime AND admittime + to_hours(24)
    GROUP BY source, itemid, hadm_id, hospital_expire_flag
),
placed AS (
    SELECT *,
           (rank() OVER everyone + count(*) OVER everyone - rank() OVER own_class - count(*) OVER own_class) / 2
           / nullif(count(*) OVER screened - count(*) OVER (PARTITION BY source, itemid, statistic, died), 0)
               AS outscored,
           avg(died::INT) OVER (PARTITION BY source, itemid, statistic ORDER BY score DESC) AS died_from_here
    FROM extremes
    WINDOW screened AS (PARTITION BY source, itemid, statistic),
           everyone AS (PARTITION BY source, itemid, statistic ORDER BY score),
           own_class AS (PARTITION BY source, itemid, statistic, died ORDER BY score)
)
SELECT source, itemid, statistic,
       count(*) FILTER (died) AS positives, count(*) FILTER (NOT died) AS negatives,
       avg(outscored) FILTER (died) AS auc,
       sqrt(var_samp(outscored) FILTER (died) / positives + var_samp(outscored) FILTER (NOT died) / negatives)
           AS auc_error,
       avg(died_from_here) FILTER (died) AS average_precision
FROM placed GROUP BY source, itemid, statistic
"""
