"""DuckDB reference SQL for the queries in ``cargomix.plans.features``."""

from cargomix.plans.inputs_sql import (
    FEATURE_LIST,
    KEY,
    LOG_SCALED_COLUMNS,
    MARKET,
    NUMERIC_COLUMNS,
    ROUTE,
    domain_scaled,
    features,
    future,
    month_after,
    range_scaled,
    shares,
    split_of,
    with_next_month,
)

FEATURE_PANEL = features()

REVENUE_SHARES = f"""
SELECT {KEY}, weight_share, benchmark_revenue, total_revenue, share_revenue FROM ({shares()})"""

SEASONALITY_FEATURES = f"""
SELECT {KEY}, month, quarter, t, ma3_share_wt, ma3_share_rev, ma3_revenue FROM ({FEATURE_PANEL})"""

LAG_FEATURES = f"""
SELECT {KEY}, lag1_actual_wt, lag1_chargeable_wt, lag1_revenue, lag1_share FROM ({FEATURE_PANEL})"""

YIELD_FEATURES = f"""
SELECT {KEY}, weighted_revenue, revenue_per_kg, revenue_per_chargeable_kg, chargeability_ratio
FROM ({FEATURE_PANEL})"""

COMPETITION_FEATURES = f"""
SELECT {KEY}, market_concentration, product_rank, top3_concentration, is_market_leader
FROM ({FEATURE_PANEL})"""

ROUTE_FEATURES = f"""
SELECT {KEY}, route_total_volume, route_diversity, route_maturity, route_growth_trend
FROM ({FEATURE_PANEL})"""

PEER_FEATURES = f"""
SELECT {KEY}, product_avg_share, route_size_quartile, similar_routes_performance, share_vs_peers
FROM ({FEATURE_PANEL})"""

ROUTE_GROWTH_SIX_MONTHS = f"""
WITH volumes AS (SELECT DISTINCT {MARKET}, total_weight FROM ({shares()})),
shifted AS (
    SELECT {ROUTE}, {month_after("date", 6)} AS date, total_weight AS earlier_volume FROM volumes)
SELECT {MARKET}, total_weight AS route_total_volume, earlier_volume,
    coalesce(total_weight / earlier_volume - 1, 0) AS growth
FROM volumes LEFT JOIN shifted USING ({MARKET})"""

FUTURE_FRAME = future(FEATURE_PANEL)

_RANGE_SCALED = ", ".join(
    f"{range_scaled(name)} AS {name}"
    for name in NUMERIC_COLUMNS
    if name != "route_size_quartile"
)

SIMPLE_SCALED_PANEL = f"SELECT * REPLACE ({_RANGE_SCALED}) FROM ({FEATURE_PANEL})"

DOMAIN_SCALED_PANEL = domain_scaled()

SCALER_STATISTICS = f"""
WITH cells AS (
    SELECT unnest({NUMERIC_COLUMNS}) AS feature,
        unnest(CAST([{", ".join(NUMERIC_COLUMNS)}] AS DOUBLE[])) AS raw
    FROM ({FEATURE_PANEL})),
seen AS (
    SELECT feature, list_contains({LOG_SCALED_COLUMNS}, feature) AS is_logged,
        if(is_logged, ln(1 + greatest(raw, 0)), raw) AS x
    FROM cells)
SELECT feature, is_logged, min(x) AS min_value, max(x) AS max_value,
    quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
FROM seen GROUP BY ALL"""

SCALE_HOLDOUT_WITH_TRAINING_FIT = f"""
SELECT {KEY}, weight_share, {FEATURE_LIST} FROM ({domain_scaled("date <= DATE '2024-11-30'")})
WHERE date > DATE '2024-11-30' AND t IS NOT NULL"""

TEMPORAL_SPLIT_REPORT = f"""
SELECT {split_of("date")} AS split, count(*) AS row_count, count(DISTINCT ({ROUTE})) AS routes,
    min(date) AS first_month, max(date) AS last_month
FROM ({shares()}) GROUP BY ALL"""

MODEL_INPUT_TABLE = f"""
SELECT {KEY}, {split_of("date")} AS split, weight_share, {FEATURE_LIST}
FROM ({DOMAIN_SCALED_PANEL})"""

NEXT_MONTH_TRAINING_TABLE = f"""
SELECT {KEY}, label_date, {split_of("label_date")} AS split,
    coalesce(next_weight_share, 0) AS next_share, weight_share, {FEATURE_LIST}
FROM ({with_next_month(DOMAIN_SCALED_PANEL)})"""

EXPLANATION_SAMPLE = f"""
SELECT {KEY}, weight_share FROM ({shares()}) WHERE date = DATE '2024-12-01'
ORDER BY md5(concat_ws('|', 42, {KEY})) LIMIT 2000"""
