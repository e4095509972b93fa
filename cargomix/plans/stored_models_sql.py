"""DuckDB reference queries for ``cargomix.plans.stored_models``."""

from cargomix.columns import MODEL_FEATURES
from cargomix.plans.features_sql import FEATURE_PANEL, FUTURE_FRAME
from cargomix.plans.inputs_sql import (
    FEATURE_LIST,
    KEY,
    ROUTE,
    WITH_NEXT_DELIVERY,
    shares,
    split_of,
    with_next_month,
)

_FEATURE_NAMES = list(MODEL_FEATURES)
LEADER_ORDER_BY = "round(pred_share, 9) DESC, product"


def scored(rows: str) -> str:
    """Build SQL scoring ``rows`` with each stored model, adding ``model`` and ``pred_share``."""
    return f"""
    WITH RECURSIVE unscored AS MATERIALIZED ({rows}),
    walk AS (
        SELECT {KEY}, CAST([{FEATURE_LIST}] AS DOUBLE[]) AS x, tree_nodes.*
        FROM unscored, tree_nodes WHERE node_no = 1
        UNION ALL
        SELECT {KEY}, x, child.* FROM walk JOIN tree_nodes child
            ON child.model = walk.model AND child.tree_no = walk.tree_no
            AND child.node_no = 2 * walk.node_no
                + if(x[list_position({_FEATURE_NAMES}, walk.feature)] <= walk.threshold, 0, 1)),
    predictions AS (
        SELECT model, {KEY}, sum(leaf_value) AS pred_share FROM walk WHERE is_leaf GROUP BY ALL
        UNION ALL
        SELECT 'linear_regression', {KEY},
            sum(coefficient * coalesce([{FEATURE_LIST}][list_position({_FEATURE_NAMES}, term)], 1))
        FROM unscored, linear_terms GROUP BY ALL)
    SELECT * FROM unscored JOIN predictions USING ({KEY})"""


_BOOSTED_FORECAST = (
    f"SELECT * FROM ({scored(FUTURE_FRAME)}) WHERE model = 'boosted_trees'"
)

SCORE_STORED_MODELS = f"SELECT model, {KEY}, pred_share FROM ({scored(FUTURE_FRAME)})"

STORED_MODEL_METRICS = f"""
WITH errors AS (
    SELECT model, {split_of("date")} AS split, weight_share AS y, weight_share - pred_share AS e
    FROM ({scored(FEATURE_PANEL)})),
metrics AS (
    SELECT model, split, count(*) AS samples, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
        CASE WHEN count(*) < 2 THEN NULL WHEN min(y) = max(y) THEN if(max(abs(e)) = 0, 1, 0)
            ELSE 1 - avg(e * e) / var_pop(y) END AS r2,
        100 * avg(abs(e) / greatest(y, 1e-8)) AS mape
    FROM errors GROUP BY ALL)
SELECT *, model = first_value(model) OVER (
    ORDER BY list_position(['validation', 'test', 'train'], split), rmse,
        list_position(['boosted_trees', 'random_forest', 'linear_regression'], model)) AS is_best
FROM metrics"""

PREDICTED_LEADER_CHANGES = f"""
WITH routes AS (
    SELECT {ROUTE}, first(product ORDER BY weight_share DESC, product) AS current_leader,
        max(weight_share) AS top_share,
        list(struct_pack(product, pred_share, weight_share) ORDER BY {LEADER_ORDER_BY}) AS ranking
    FROM ({_BOOSTED_FORECAST}) GROUP BY ALL)
SELECT {ROUTE}, current_leader, ranking[1].product AS predicted_leader,
    ranking[1].pred_share AS pred_share, ranking[2].product AS runner_up,
    round(ranking[1].pred_share - ranking[2].pred_share, 9) AS margin,
    ranking[1].weight_share < top_share AS leader_changes
FROM routes"""

CAPACITY_PLAN = f"""
WITH planned AS (
    SELECT *, total_weight * if(max(pred_share) OVER route > 0,
        greatest(pred_share, 0) / sum(greatest(pred_share, 0)) OVER route,
        1 / count(*) OVER route) AS kilos
    FROM ({_BOOSTED_FORECAST}) WINDOW route AS (PARTITION BY {ROUTE}))
SELECT origin_city, product, count(*) AS routes, sum(benchmark_actual_weight) AS latest_weight,
    sum(kilos) AS planned_weight, sum(kilos * chargeability_ratio) AS planned_chargeable_weight,
    sum(kilos * revenue_per_kg) AS planned_revenue
FROM planned GROUP BY ALL"""

STORED_LINEAR_SHAPLEY_IMPORTANCE = f"""
WITH cells AS (
    SELECT unnest({_FEATURE_NAMES}) AS feature, unnest([{FEATURE_LIST}]) AS x
    FROM ({FEATURE_PANEL}) WHERE date = DATE '2024-12-01'),
centred AS (SELECT feature, x - avg(x) OVER (PARTITION BY feature) AS deviation FROM cells),
means AS (
    SELECT feature, coalesce(coefficient, 0) AS coefficient,
        coalesce(avg(abs(coefficient * deviation)), 0) AS importance
    FROM centred LEFT JOIN linear_terms ON term = feature GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY round(importance, 12) DESC, feature) AS INTEGER)
    AS importance_rank
FROM means"""

FORECAST_VS_ACTUALS = f"""
WITH forecasts AS (
    SELECT model, product, {ROUTE}, pred_share FROM ({SCORE_STORED_MODELS})
    UNION ALL SELECT 'last_share', product, {ROUTE}, weight_share FROM ({FUTURE_FRAME})),
actuals AS (SELECT * FROM ({shares(WITH_NEXT_DELIVERY)}) WHERE date = DATE '2025-02-01'),
tops AS (SELECT {ROUTE}, max(weight_share) AS top_share FROM actuals GROUP BY ALL),
compared AS (
    SELECT model, pred_share - coalesce(weight_share, 0) AS e,
        coalesce(weight_share = top_share, false) AS led,
        row_number() OVER (PARTITION BY model, {ROUTE} ORDER BY {LEADER_ORDER_BY}) = 1 AS was_picked
    FROM forecasts JOIN tops USING ({ROUTE}) LEFT JOIN actuals USING (product, {ROUTE}))
SELECT model, count(*) FILTER (was_picked) AS routes, count(*) AS samples,
    sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
    avg(CAST(led AS INTEGER)) FILTER (was_picked) AS leader_hit_rate
FROM compared GROUP BY model"""

NAIVE_BASELINE_METRICS = f"""
WITH errors AS (
    SELECT label_date, next_total,
        unnest(['last_share', 'moving_average', 'product_average', 'peer_average']) AS method,
        unnest([weight_share, ma3_share_wt, product_avg_share, similar_routes_performance])
            - coalesce(next_weight_share, 0) AS e
    FROM ({with_next_month(FEATURE_PANEL)}))
SELECT method, label_date, count(*) AS samples, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
    sum(abs(e) * next_total) / sum(next_total) AS weighted_mae
FROM errors GROUP BY ALL"""
