"""DuckDB reference SQL for the same-month forecasts in ``cargomix.plans.forecasts``.

Two features sum to the label (target leakage), so the best model reproduces the scaled label.
This requires two training months: with only the first, the moving average also equals the label.
"""

from cargomix.plans.files_sql import READ_MARKET_FILES
from cargomix.plans.inputs_sql import (
    KEY,
    ROUTE,
    WITH_NEXT_DELIVERY,
    features,
    future,
    range_scaled,
    shares,
    with_trends,
)


def _predictions_sql(
    panel: str, share_expr: str = "100 * weight_share", target: str = "2025-02-01"
) -> str:
    """Build the predictions query for the target month.

    The two months before the target are held out, so the result is empty unless there is an
    earlier month to train on.
    """
    predictions = f"""
    SELECT *, 'linear_regression' AS model, {share_expr} AS pred_share FROM ({panel})
    QUALIFY min(date) OVER () < DATE '{target}' - INTERVAL 2 MONTH"""
    return future(predictions, f"DATE '{target}'")


def _leaders_sql(predictions: str, partition_by: str = ROUTE) -> str:
    return f"""
    SELECT * FROM (
        SELECT * FROM ({predictions})
        QUALIFY max(pred_share) OVER (PARTITION BY {partition_by}) - pred_share <= 1e-4)
    QUALIFY product = min(product) OVER (PARTITION BY {partition_by})"""


FORECAST_ROUTE_LEADERS = f"""
SELECT {ROUTE}, * EXCLUDE ({ROUTE}, model) REPLACE (strftime(date, '%Y-%m') AS date)
FROM ({_leaders_sql(_predictions_sql(features(READ_MARKET_FILES)))})"""

FORECAST_ROUTE_LEADERS_SIMPLE = f"""
SELECT {ROUTE}, product, date, weight_share, product_trend, model, pred_share
FROM ({_leaders_sql(_predictions_sql(features(), range_scaled("weight_share")))})"""

FORECAST_PRODUCT_SHARES = f"""
SELECT {KEY}, weight_share, lag1_share, product_trend, model, pred_share
FROM ({_predictions_sql(features())})"""

FORECAST_MONTHLY_RERUN = f"""
SELECT {ROUTE}, product, strftime(date, '%Y-%m') AS date, t, weight_share, lag1_share,
    product_trend, model, pred_share
FROM ({_leaders_sql(_predictions_sql(features(WITH_NEXT_DELIVERY), target="2025-03-01"))})"""

_PANEL_PER_RUN = f"""
SELECT * FROM ({shares(READ_MARKET_FILES, market_size=0)})
JOIN run_settings ON total_weight > market_size
WHERE lower(coalesce(data_source, 'gcs')) IN ('local', 'gcs')
    AND market_size >= 0 AND trend_threshold >= 0 AND NOT isnan(trend_threshold)
    AND regexp_full_match(prediction_date, '[0-9]{{4}}-(0[1-9]|1[0-2])')"""

_PREDICTED_PER_RUN = f"""
SELECT run_name, {ROUTE}, product, product_trend, prediction_date AS date,
    CAST(12 * (CAST(prediction_date[:4] AS INTEGER) - year(first_month))
        + CAST(prediction_date[6:] AS INTEGER) AS INTEGER) AS t,
    if(scaling_method = 'domain', 'domain', 'simple') AS scaling,
    100 * if(scaling = 'domain', weight_share, (weight_share - low) / if(high = low, 1, high - low))
        AS pred_share
FROM (
    SELECT *, min(date) OVER run AS first_month,
        min(weight_share) OVER run AS low, max(weight_share) OVER run AS high
    FROM ({with_trends(_PANEL_PER_RUN, "trend_threshold", f"run_name, product, {ROUTE}")})
    WINDOW run AS (PARTITION BY run_name)
    QUALIFY date = max(date) OVER run AND first_month <= DATE '2024-11-30')"""

FORECAST_FROM_SETTINGS = _leaders_sql(_PREDICTED_PER_RUN, f"run_name, {ROUTE}")
