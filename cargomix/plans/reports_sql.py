"""DuckDB reference queries for ``cargomix.plans.reports``."""

from cargomix.plans.features_sql import FEATURE_PANEL, ROUTE_GROWTH_SIX_MONTHS
from cargomix.plans.inputs_sql import (
    MARKET,
    ROUTE,
    latest,
    month_after,
    rollup,
    shares,
    trends,
    with_next_month,
)

STRONG_ROUTES_BY_PRODUCT = f"""
SELECT product, CAST(row_number() OVER (
        PARTITION BY product ORDER BY round(share_vs_peers, 9) DESC, {ROUTE}) AS INTEGER)
        AS route_rank,
    {ROUTE}, weight_share, route_size_quartile, similar_routes_performance, share_vs_peers,
    product_trend
FROM ({latest(FEATURE_PANEL)}) WHERE round(share_vs_peers, 9) > 0 QUALIFY route_rank <= 10"""

SERVICE_GAPS = f"""
WITH today AS ({latest(FEATURE_PANEL)}),
carried AS (SELECT * FROM today WHERE weight_share > 0),
routes AS (
    SELECT *, count(*) OVER (PARTITION BY route_size_quartile) AS peers
    FROM (SELECT DISTINCT {ROUTE}, route_size_quartile, total_weight FROM today)),
demand AS (
    SELECT route_size_quartile, product, count(*) AS peer_routes, sum(weight_share) AS held
    FROM carried GROUP BY ALL)
SELECT {ROUTE}, CAST(row_number() OVER (
        PARTITION BY {ROUTE} ORDER BY round(held / peers, 9) DESC, product) AS INTEGER) AS gap_rank,
    product, peer_routes, held / peers AS peer_share,
    held / peers * total_weight AS potential_weight
FROM routes JOIN demand USING (route_size_quartile) ANTI JOIN carried USING (product, {ROUTE})
QUALIFY gap_rank <= 3"""


def _slope(column: str) -> str:
    slope = f"regr_slope({column}, 12 * year(date) + month(date))"
    return f"CASE WHEN count(*) > 1 THEN if(abs({slope}) < 1e-9, 0, {slope}) END"


RISING_DEMAND = f"""
WITH panel AS ({trends()}),
slopes AS (
    SELECT product, {ROUTE}, count(*) AS months, {_slope("weight_share")} AS share_per_month,
        {_slope("benchmark_actual_weight")} AS weight_per_month
    FROM panel GROUP BY ALL)
SELECT product, {ROUTE}, product_trend, weight_share, weight_share - weight_share_ma3 AS share_gain,
    months, share_per_month, weight_per_month
FROM ({latest("FROM panel")}) JOIN slopes USING (product, {ROUTE})
WHERE product_trend IN ('growth', 'new')"""

ROUTE_CONCENTRATION_RANKING = f"""
WITH months AS (
    SELECT {MARKET}, sum(weight_share ** 2) AS concentration, max(weight_share) AS top_share,
        count(*) FILTER (weight_share > 1e-2) AS diversity
    FROM ({shares()}) GROUP BY ALL)
SELECT {ROUTE}, count(*) AS months, avg(concentration) AS mean_concentration,
    avg(top_share) AS mean_top_share, avg(diversity) AS mean_diversity,
    rank() OVER (ORDER BY round(avg(concentration), 9) DESC) AS concentration_rank
FROM months GROUP BY {ROUTE}"""

PORTFOLIO_RISK_FLAGS = f"""
WITH routes AS (
    SELECT {MARKET}, market_concentration, total_revenue,
        sum(if(product_trend = 'decline', benchmark_revenue, 0)) AS declining_revenue
    FROM ({latest(FEATURE_PANEL)}) GROUP BY ALL)
SELECT {ROUTE}, market_concentration, route_total_volume / earlier_volume - 1 AS growth,
    round(market_concentration, 9) > 0.5 AS is_concentrated, volumes.growth < 0 AS is_shrinking,
    total_revenue, declining_revenue
FROM routes JOIN ({ROUTE_GROWTH_SIX_MONTHS}) volumes USING ({MARKET})
WHERE is_concentrated OR is_shrinking"""

ROUTES_WITHOUT_FORECAST = f"""
WITH volumes AS (
    SELECT {MARKET}, sum(benchmark_actual_weight) AS kilos FROM ({rollup()}) GROUP BY ALL),
routes AS (
    SELECT {ROUTE}, max(date) AS last_month, arg_max(kilos, date) AS last_volume,
        max(max(date)) OVER () AS date
    FROM volumes WHERE kilos > 25000 GROUP BY {ROUTE})
SELECT {ROUTE}, last_month, last_volume,
    CAST(date_diff('month', last_month, date) AS INTEGER) AS months_absent, kilos AS latest_weight,
    if(kilos IS NULL, 'no_shipments', 'small_market') AS reason
FROM routes LEFT JOIN volumes USING ({MARKET}) WHERE last_month < date"""

TREND_SUMMARY = f"""
SELECT product, date, product_trend, count(*) AS routes,
    sum(benchmark_actual_weight) AS actual_weight, sum(benchmark_revenue) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY product, date) AS route_fraction
FROM ({trends()}) GROUP BY product, date, product_trend"""

TREND_TRANSITIONS = f"""
SELECT product, product_trend AS from_trend, coalesce(next_trend, 'absent') AS to_trend,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY product, product_trend) AS fraction
FROM ({with_next_month(trends())}) GROUP BY product, product_trend, next_trend"""

LEADER_SPELLS = f"""
WITH led AS (
    SELECT * FROM ({shares()})
    QUALIFY weight_share = max(weight_share) OVER (PARTITION BY {MARKET})),
steps AS (
    SELECT *, date_diff('month', lag(date) OVER (PARTITION BY product, {ROUTE} ORDER BY date), date)
        AS step
    FROM led),
spells AS (
    SELECT *, sum(if(step = 1, 0, 1)) OVER (PARTITION BY product, {ROUTE} ORDER BY date) AS spell
    FROM steps)
SELECT product, {ROUTE}, min(date) AS first_month, max(date) AS last_month, count(*) AS months,
    avg(weight_share) AS mean_share, max(date) = max(max(date)) OVER () AS is_current
FROM spells GROUP BY product, {ROUTE}, spell"""

PRODUCT_YIELD_POSITIONING = f"""
WITH products AS (
    SELECT product, date, count(*) AS routes, sum(benchmark_actual_weight) AS kilos,
        sum(benchmark_chargeable_weight) AS billed, CAST(sum(exact_revenue) AS DOUBLE) AS earned,
        sum(weight_share * total_revenue) AS expected,
        sum(sum(benchmark_actual_weight)) OVER (PARTITION BY date) AS all_kilos,
        CAST(sum(sum(exact_revenue)) OVER (PARTITION BY date) AS DOUBLE) AS all_earned
    FROM ({shares()}) GROUP BY product, date)
SELECT product, date, routes, if(all_kilos > 0, kilos / all_kilos, 0) AS network_weight_share,
    if(all_earned > 0, earned / all_earned, 0) AS network_revenue_share,
    if(kilos > 0, earned / kilos, 0) AS revenue_per_kg,
    if(kilos > 0, billed / kilos, 0) AS chargeability_ratio,
    if(expected > 0, earned / expected, 0) AS premium_index
FROM products"""

CORRIDOR_PRODUCT_SHARES = f"""
WITH corridors AS (
    SELECT coalesce(home.region_name, 'unknown') AS origin_region,
        coalesce(away.region_name, 'unknown') AS destination_region, date, product,
        count(*) AS routes, sum(benchmark_actual_weight) AS actual_weight,
        CAST(sum(exact_revenue) AS DOUBLE) AS revenue
    FROM ({shares()}) LEFT JOIN cities home ON home.city_code = origin_city
        LEFT JOIN cities away ON away.city_code = destination_city
    GROUP BY ALL)
SELECT *, actual_weight / sum(actual_weight) OVER (
    PARTITION BY origin_region, destination_region, date) AS corridor_share
FROM corridors"""

NETWORK_SHARE_SHIFT = f"""
WITH panel AS ({shares()}),
routes AS (
    SELECT {MARKET}, total_weight / sum(total_weight) OVER (PARTITION BY date) AS w1
    FROM (SELECT DISTINCT {MARKET}, total_weight FROM panel)),
pairs AS (
    SELECT product, date, coalesce(s0, 0) AS s0, coalesce(weight_share, 0) AS s1, w0, w1
    FROM panel
    FULL JOIN (
        SELECT product, {ROUTE}, {month_after("date")} AS date, weight_share AS s0 FROM panel)
        USING (product, {MARKET})
    LEFT JOIN routes USING ({MARKET})
    LEFT JOIN (SELECT {ROUTE}, {month_after("date")} AS date, w1 AS w0 FROM routes)
        USING ({MARKET})),
sums AS (
    SELECT product, date, sum(w0 * s0) AS previous_share, sum(w1 * s1) AS network_share,
        sum((s1 - s0) * (w0 + w1) / 2) AS within_effect,
        sum((w1 - w0) * (s0 + s1) / 2) AS mix_effect,
        sum(w1 * s1) FILTER (w0 IS NULL) AS entry_effect,
        -sum(w0 * s0) FILTER (w1 IS NULL) AS exit_effect
    FROM pairs
    WHERE date IN (SELECT date FROM panel) AND date IN (SELECT {month_after("date")} FROM panel)
    GROUP BY ALL)
SELECT product, date,
    if(abs(COLUMNS('_(share|effect)')) >= 1e-12, COLUMNS('_(share|effect)'), 0)
FROM sums"""

ROUTE_VOLUME_FORECAST = f"""
WITH RECURSIVE totals AS (
    SELECT {MARKET}, sum(benchmark_actual_weight) AS weight FROM ({rollup()}) GROUP BY ALL),
steps AS (
    SELECT {ROUTE}, min(date) AS date, CAST(1 AS BIGINT) AS months, tenths / 10 AS alpha,
        arg_min(weight, date) AS weight, arg_min(weight, date) AS level, 0e0 AS squares
    FROM totals, range(1, 11) rates(tenths)
    GROUP BY {ROUTE}, tenths HAVING max(totals.weight) > 25000
    UNION ALL
    SELECT {ROUTE}, date, months + 1, alpha, coalesce(totals.weight, 0) AS next_weight,
        level + alpha * (next_weight - level), squares + (next_weight - level) ** 2
    FROM (SELECT * REPLACE ({month_after("date")} AS date) FROM steps)
    LEFT JOIN totals USING ({MARKET}) WHERE date <= (SELECT max(date) FROM totals)),
fits AS (
    SELECT *, sqrt(squares / nullif(months - 1, 0)) AS rmse,
        squares <= min(squares) OVER (PARTITION BY {ROUTE}) * (1 + 1e-9) AS ties
    FROM steps WHERE date = (SELECT max(date) FROM totals))
SELECT {ROUTE}, {month_after("date")} AS date, months, weight AS latest_weight,
    max(alpha) FILTER (ties) AS alpha, arg_max(level, alpha) FILTER (ties) AS pred_weight,
    arg_max(rmse, alpha) FILTER (ties) AS rmse, arg_max(rmse, alpha) AS last_value_rmse
FROM fits GROUP BY ALL"""

BACKHAUL_IMBALANCE = f"""
WITH markets AS (
    SELECT {MARKET}, sum(benchmark_actual_weight) AS total_weight,
        if(total_weight > 0, sum(exact_revenue) / total_weight, 0) AS revenue_per_kg
    FROM ({rollup()}) GROUP BY {MARKET}),
returns(destination_city, origin_city, date, weight, price) AS (SELECT * FROM markets)
SELECT {MARKET}, total_weight, coalesce(weight, 0) AS return_weight, revenue_per_kg,
    coalesce(price, 0) AS return_revenue_per_kg,
    1 - greatest(return_weight, 0) / total_weight AS imbalance
FROM markets LEFT JOIN returns USING ({MARKET})
WHERE total_weight > 25000 AND (total_weight, destination_city) > (return_weight, origin_city)"""

PRODUCT_SUBSTITUTION = f"""
WITH panel AS (SELECT product, {MARKET}, benchmark_actual_weight AS kilos FROM ({shares()})),
earlier AS (SELECT product, {ROUTE}, {month_after("date")} AS date, kilos AS had FROM panel),
changes AS (
    SELECT product, {MARKET}, coalesce(kilos, 0) - coalesce(had, 0) AS change
    FROM panel FULL JOIN earlier USING (product, {MARKET})),
markets AS (
    SELECT {MARKET}, first(product ORDER BY change DESC, product) FILTER (change > 0) AS successor,
        greatest(max(change), 0) AS best_gain, sum(change) AS net,
        -sum(least(change, 0)) AS losses
    FROM changes
    JOIN (SELECT {MARKET} FROM panel INTERSECT SELECT {MARKET} FROM earlier) USING ({MARKET})
    GROUP BY ALL)
SELECT product, successor, count(*) AS route_months, -sum(change) AS lost_weight,
    -sum(change * least(best_gain, losses) / losses) AS taken_over_weight,
    sum(change * least(net, 0) / losses) AS left_route_weight
FROM changes JOIN markets USING ({MARKET}) WHERE change < 0 GROUP BY ALL"""
