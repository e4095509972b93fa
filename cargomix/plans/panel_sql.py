"""DuckDB reference SQL for the queries in ``cargomix.plans.panel``."""

from cargomix.plans.inputs_sql import (
    IS_VALID,
    KEY,
    CLEAN_ACTUAL_WEIGHT,
    MARKET,
    MONTH,
    ROUTE,
    MARKET_COLUMN_LIST,
    cleaned,
    rollup,
    shares,
    trends,
    with_trends,
)

CLEAN_SHIPMENTS = f"SELECT shipment_id, {MARKET_COLUMN_LIST} FROM ({cleaned()})"

MONTHLY_ROLLUP = f"SELECT {MARKET_COLUMN_LIST}, shipment_rows FROM ({rollup()})"

WEIGHT_SHARES = f"""
SELECT {KEY}, benchmark_actual_weight, total_weight, weight_share FROM ({shares()})"""

SHARE_TREND_PANEL = trends()

_ORDER_SHIPMENTS = """
SELECT p_type AS product, 'RG' || home.n_regionkey AS origin_city,
    'RG' || away.n_regionkey AS destination_city, CAST(l_shipdate AS DATE) AS date,
    l_quantity AS benchmark_actual_weight,
    greatest(if(isnan(l_quantity), NULL, l_quantity), p_size) AS benchmark_chargeable_weight,
    if(isnan(l_extendedprice + l_discount), NULL, l_extendedprice * (1 - l_discount))
        AS benchmark_revenue
FROM lineitem JOIN part ON p_partkey = l_partkey
    JOIN supplier ON s_suppkey = l_suppkey JOIN nation home ON home.n_nationkey = s_nationkey
    JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey
    JOIN nation away ON away.n_nationkey = c_nationkey"""

ORDER_LANE_SHARE_TRENDS = trends(_ORDER_SHIPMENTS, market_size=50)

_FILLED_PANEL = f"""
WITH panel AS ({shares()}),
starts AS (SELECT product, {ROUTE}, min(date) AS first_month FROM panel GROUP BY ALL),
grid AS (
    SELECT {KEY} FROM starts JOIN (SELECT DISTINCT {MARKET} FROM panel) USING ({ROUTE})
    WHERE date >= first_month)
SELECT {KEY}, weight_share IS NULL AS is_filled, coalesce(weight_share, 0) AS weight_share
FROM grid LEFT JOIN panel USING ({KEY})"""

CALENDAR_FILLED_TRENDS = (
    f"SELECT * EXCLUDE (active_count_ma3) FROM ({with_trends(_FILLED_PANEL)})"
)

CLEANING_AUDIT = f"""
WITH outcomes AS (
    SELECT coalesce(strftime(date, '%Y-%m'), 'unknown') AS period, {CLEAN_ACTUAL_WEIGHT} AS kilos,
        benchmark_revenue,
        CASE WHEN product IS NULL OR origin_city IS NULL OR destination_city IS NULL
                OR date IS NULL THEN 'missing_key'
            WHEN NOT ({IS_VALID}) THEN 'long_code'
            WHEN sum({CLEAN_ACTUAL_WEIGHT}) FILTER ({IS_VALID}) OVER (PARTITION BY {ROUTE}, {MONTH}) > 25000
                THEN 'kept'
            ELSE 'small_market' END AS outcome
    FROM shipments)
SELECT period, outcome, count(*) AS row_count, count(*) - count(kilos) AS unweighed_rows,
    coalesce(sum(kilos), 0) AS actual_weight,
    CAST(coalesce(sum(benchmark_revenue), 0) AS DOUBLE) AS revenue
FROM outcomes GROUP BY ALL"""

REPEATED_SHIPMENTS = f"""
WITH once AS (
    SELECT *, sum(benchmark_actual_weight) OVER (PARTITION BY {MARKET}) AS remaining
    FROM ({rollup(f"SELECT DISTINCT shipment_id, {MARKET_COLUMN_LIST} FROM shipments")}))
SELECT {KEY}, panel.shipment_rows - once.shipment_rows AS surplus_rows,
    panel.benchmark_actual_weight - once.benchmark_actual_weight AS surplus_weight, weight_share,
    if(remaining > 25000, once.benchmark_actual_weight / remaining, NULL) AS share_without_repeats
FROM ({shares()}) panel JOIN once USING ({KEY})
WHERE panel.shipment_rows > once.shipment_rows"""

PRODUCT_NAME_VARIANTS = rf"""
SELECT product, count(*) AS panel_rows, sum(benchmark_actual_weight) AS actual_weight,
    max(weight_share) AS largest_share,
    first_value(product) OVER (
        PARTITION BY lower(nfc_normalize(trim(regexp_replace(product, '[\s\pZ]+', ' ', 'g'))))
        ORDER BY sum(benchmark_actual_weight) DESC, product) AS usual_name
FROM ({shares()}) GROUP BY product QUALIFY product <> usual_name"""

_USABLE_RUNS = """
SELECT run_name, market_size, trend_threshold FROM run_settings
WHERE market_size >= 0 AND trend_threshold >= 0 AND NOT isnan(market_size + trend_threshold)"""

_PANEL_PER_RUN = f"""
SELECT * FROM ({shares(market_size=0)}) JOIN ({_USABLE_RUNS}) ON total_weight > market_size"""

THRESHOLD_SENSITIVITY = f"""
SELECT run_name, count(DISTINCT ({MARKET})) FILTER (date IS NOT NULL) AS route_months,
    count(date) AS panel_rows, coalesce(sum(benchmark_actual_weight), 0) AS actual_weight,
    count(*) FILTER (product_trend = 'new') AS new_rows,
    count(*) FILTER (product_trend = 'not_present') AS not_present_rows,
    count(*) FILTER (product_trend = 'disappeared') AS disappeared_rows,
    count(*) FILTER (product_trend = 'stable') AS stable_rows,
    count(*) FILTER (product_trend = 'growth') AS growth_rows,
    count(*) FILTER (product_trend = 'decline') AS decline_rows
FROM ({_USABLE_RUNS})
LEFT JOIN ({with_trends(_PANEL_PER_RUN, "trend_threshold", f"run_name, product, {ROUTE}")})
    USING (run_name)
GROUP BY run_name"""

_SCREENED = f"""
SELECT *, coalesce(count(revenue_per_kg) OVER series >= 5
    AND round(revenue_per_kg / median(revenue_per_kg) OVER series, 9) NOT BETWEEN 2e-1 AND 5, false)
    AS is_suspect, median(revenue_per_kg) OVER series AS median_yield
FROM (
    SELECT *, if(benchmark_actual_weight > 0 AND benchmark_revenue > 0,
        CAST(benchmark_revenue AS DOUBLE) / benchmark_actual_weight, NULL) AS revenue_per_kg
    FROM ({cleaned()}))
WINDOW series AS (PARTITION BY product, {ROUTE})"""

SCREEN_IMPLAUSIBLE_SHIPMENTS = f"""
WITH screened AS ({_SCREENED})
SELECT shipment_id, {KEY}, screened.benchmark_actual_weight, revenue_per_kg, median_yield,
    whole.weight_share, kept.weight_share AS screened_share
FROM screened
LEFT JOIN ({shares()}) whole USING ({KEY})
LEFT JOIN ({shares("SELECT * FROM screened WHERE NOT is_suspect")}) kept USING ({KEY})
WHERE is_suspect"""
