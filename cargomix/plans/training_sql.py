"""DuckDB reference queries for ``cargomix.plans.training`` results that need no model fitting."""

from cargomix.columns import LABEL, MODEL_FEATURES
from cargomix.plans.features_sql import FEATURE_PANEL, MODEL_INPUT_TABLE
from cargomix.plans.inputs_sql import FEATURE_LIST

FEATURE_CORRELATIONS = f"""
WITH names AS (SELECT unnest({[LABEL, *MODEL_FEATURES]}) AS name, unnest(range(1, 28)) AS place),
pairs AS (
    SELECT a.name AS feature_a, b.name AS feature_b, x[a.place] AS x_a, x[b.place] AS x_b
    FROM names a JOIN names b ON a.name < b.name
    LEFT JOIN (
        SELECT [weight_share, {FEATURE_LIST}] AS x FROM ({MODEL_INPUT_TABLE}) WHERE split = 'train'
    ) ON true)
SELECT feature_a, feature_b,
    if(min(x_a) < max(x_a) AND min(x_b) < max(x_b), round(corr(x_a, x_b), 6), NULL) AS correlation,
    count(x_a) AS samples
FROM pairs GROUP BY ALL"""

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT date, date <= DATE '2024-11-30' AS trained, is_latest,
        unnest({list(MODEL_FEATURES)}) AS feature, round(unnest([{FEATURE_LIST}]), 9) AS x
    FROM (SELECT *, date = max(date) OVER () AS is_latest FROM ({FEATURE_PANEL}))),
placed AS (
    SELECT *,
        x NOT BETWEEN min(x) FILTER (trained) OVER whole AND max(x) FILTER (trained) OVER whole
            AS is_outside,
        count(*) FILTER (trained) OVER up_to / count(*) FILTER (trained) OVER whole
            - count(*) FILTER (is_latest) OVER up_to / count(*) FILTER (is_latest) OVER whole AS gap
    FROM cells WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)),
measured AS (
    SELECT feature, max(date) AS date, count(*) FILTER (trained) AS train_rows,
        count(*) FILTER (is_latest) AS latest_rows, avg(x) FILTER (trained) AS train_mean,
        avg(x) FILTER (is_latest) AS latest_mean, max(abs(gap)) AS ks_distance,
        avg(CAST(is_outside AS INTEGER)) FILTER (is_latest) AS outside_fraction
    FROM placed GROUP BY feature)
SELECT * REPLACE (if(abs(train_mean) < 1e-9, 0, train_mean) AS train_mean,
        if(abs(latest_mean) < 1e-9, 0, latest_mean) AS latest_mean),
    round(ks_distance, 9) > 2e-1 AND feature NOT IN ('month', 'quarter', 't') AS is_drifted
FROM measured WHERE train_rows > 0"""
