"""DuckDB batch reference queries for the final outputs of ``cargomix.plans.streams``."""

from cargomix.plans.files_sql import READ_MARKET_FILES
from cargomix.plans.inputs_sql import (
    CLEAN_CHARGEABLE_WEIGHT,
    IS_VALID,
    KEY,
    CLEAN_ACTUAL_WEIGHT,
    MARKET,
    ROUTE,
    MARKET_COLUMN_LIST,
    WITH_NEXT_DELIVERY,
    cleaned,
    features,
    future,
    month_after,
    rollup,
    shares,
    trends,
)
from cargomix.plans.stored_models_sql import LEADER_ORDER_BY, scored

STREAM_MARKET_FILES = f"""
SELECT {KEY}, benchmark_actual_weight, total_weight, weight_share, files
FROM ({shares(READ_MARKET_FILES)})
JOIN (SELECT {KEY}, count(DISTINCT file_id) AS files FROM ({cleaned(READ_MARKET_FILES)})
    GROUP BY ALL) USING ({KEY})"""

STREAM_MONTHLY_ROLLUP = f"""
SELECT {MARKET_COLUMN_LIST}, shipment_rows, last_received_at FROM ({rollup()})
JOIN (SELECT {KEY}, max(received_at) AS last_received_at FROM ({cleaned()}) GROUP BY ALL)
    USING ({KEY})"""

STREAM_SHARE_TRENDS = f"""
SELECT *, CAST(rank() OVER (PARTITION BY {MARKET} ORDER BY weight_share DESC) = 1 AS INTEGER)
    AS is_market_leader
FROM ({trends(WITH_NEXT_DELIVERY)})"""

STREAM_DISTINCT_SHIPMENTS = f"""
SELECT DISTINCT shipment_id, {KEY}, {CLEAN_ACTUAL_WEIGHT} AS benchmark_actual_weight,
    {CLEAN_CHARGEABLE_WEIGHT} AS benchmark_chargeable_weight, benchmark_revenue
FROM ({WITH_NEXT_DELIVERY}) WHERE {IS_VALID}"""

STREAM_MONTH_CLOSE = f"""
WITH timed AS (
    SELECT {MARKET}, coalesce(benchmark_actual_weight, 0) AS kilos,
        received_at >= date + INTERVAL 1 MONTH + INTERVAL 10 DAY AS is_late
    FROM ({cleaned()}))
SELECT {MARKET}, count(*) FILTER (NOT is_late) AS on_time_rows,
    count(*) FILTER (is_late) AS late_rows, sum(if(is_late, 0, kilos)) AS on_time_weight,
    sum(if(is_late, kilos, 0)) AS late_weight, on_time_weight > 25000 AS in_panel_at_close,
    sum(kilos) > 25000 AS in_panel_now
FROM timed GROUP BY {MARKET}"""

STREAM_MARKET_SIZE_ALERTS = f"""
WITH running AS (
    SELECT {MARKET}, received_at AS qualified_at,
        sum(benchmark_actual_weight) OVER so_far AS weight_then, count(*) OVER so_far AS rows_then
    FROM ({cleaned()}) WINDOW so_far AS (PARTITION BY {MARKET} ORDER BY received_at))
SELECT * FROM running WHERE weight_then > 25000
QUALIFY row_number() OVER (PARTITION BY {MARKET} ORDER BY qualified_at) = 1"""

STREAM_FORECAST_REFRESH = f"""
SELECT {ROUTE}, product, date, weight_share, pred_share
FROM ({scored(future(features(WITH_NEXT_DELIVERY), month_after("date")))})
WHERE model = 'boosted_trees'
QUALIFY row_number() OVER (PARTITION BY {ROUTE} ORDER BY {LEADER_ORDER_BY}) = 1"""
