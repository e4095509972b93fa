"""Planning reports built from predicted shares, and forecast accuracy metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lead,
    lit,
    min_by,
    row_number,
    sqrt,
    struct,
    try_divide,
)

from cargomix.columns import ACTUAL_WEIGHT, ROUTE_KEY, SERIES_KEY
from cargomix.functions.numbers import (
    round_for_comparison,
    mean_absolute,
    coalesce_zero,
    root_mean_square,
)
from cargomix.functions.windows import (
    next_month_value,
    route_value_at,
    route_window,
    whole,
)
from cargomix.operators.training_tables import with_next_month

# Maps each naive baseline to the feature column it uses as its prediction.
NAIVE_METHODS = {
    "last_share": "weight_share",
    "moving_average": "ma3_share_wt",
    "product_average": "product_avg_share",
    "peer_average": "similar_routes_performance",
}


def leader_changes(predictions: DataFrame) -> DataFrame:
    """Return each route's leader by ``pred_share``, its margin, and whether the leader changes."""
    prediction_window = route_window().orderBy(
        round_for_comparison("pred_share").desc(), "product"
    )
    full_window = whole(prediction_window)
    share = col("weight_share")
    margin = col("pred_share") - lead("pred_share").over(prediction_window)
    return (
        predictions.select(
            *ROUTE_KEY,
            min_by("product", struct(-share, "product"))
            .over(full_window)
            .alias("current_leader"),
            col("product").alias("predicted_leader"),
            "pred_share",
            lead("product").over(prediction_window).alias("runner_up"),
            round_for_comparison(margin).alias("margin"),
            (share < F.max(share).over(full_window)).alias("leader_changes"),
            row_number().over(prediction_window).alias("place"),
        )
        .filter("place = 1")
        .drop("place")
    )


def compute_capacity_plan(predictions: DataFrame) -> DataFrame:
    """Allocate each route's latest weight by ``pred_share`` and aggregate by origin and product.

    Negative predictions are clipped to 0. Routes with no positive prediction are split evenly.
    """
    demand = greatest("pred_share", lit(0.0))
    window = route_window()
    fraction = coalesce(
        try_divide(demand, F.sum(demand).over(window)), 1 / count("*").over(window)
    )
    planned_weight = col("planned")
    return (
        predictions.withColumn("planned", fraction * col("total_weight"))
        .groupBy("origin_city", "product")
        .agg(
            count("*").alias("routes"),
            F.sum(ACTUAL_WEIGHT).alias("latest_weight"),
            F.sum(planned_weight).alias("planned_weight"),
            F.sum(planned_weight * col("chargeability_ratio")).alias(
                "planned_chargeable_weight"
            ),
            F.sum(planned_weight * col("revenue_per_kg")).alias("planned_revenue"),
        )
    )


def compute_forecast_accuracy(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and leader hit rate per ``model`` for routes with forecasts and actuals.

    ``actuals`` is the target month's share panel. It is read twice, so it should be materialized.
    A forecast product that is missing from ``actuals`` gets an actual share of 0.
    """
    actual_shares = actuals.select(*SERIES_KEY, col("weight_share").alias("actual"))
    top_shares = actual_shares.groupBy(*ROUTE_KEY).agg(
        F.max("actual").alias("top_actual")
    )
    actual = coalesce_zero("actual")
    error = col("pred_share") - actual
    leader_sort_key = struct(-round_for_comparison("pred_share"), "product")
    route_metrics = (
        forecasts.join(actual_shares, list(SERIES_KEY), "left")
        .groupBy("model", *ROUTE_KEY)
        .agg(
            count("*").alias("rows"),
            F.sum(error * error).alias("squared"),
            F.sum(F.abs(error)).alias("absolute"),
            min_by(actual, leader_sort_key).alias("leader_actual"),
        )
        .join(top_shares, list(ROUTE_KEY))
    )
    return route_metrics.groupBy("model").agg(
        count("*").alias("routes"),
        F.sum("rows").alias("samples"),
        sqrt(F.sum("squared") / F.sum("rows")).alias("rmse"),
        (F.sum("absolute") / F.sum("rows")).alias("mae"),
        avg(expr("int(leader_actual = top_actual)")).alias("leader_hit_rate"),
    )


def compute_naive_baseline_errors(features: DataFrame) -> DataFrame:
    """Compute monthly errors for each of ``NAIVE_METHODS`` against the next month's share."""
    labelled = with_next_month(
        features,
        next_total=route_value_at("total_weight", 1),
        actual=coalesce_zero(next_month_value("weight_share")),
    )
    baseline_cols = [
        col(feature).alias(method) for method, feature in NAIVE_METHODS.items()
    ]
    error = col("guess") - col("actual")
    return (
        labelled.unpivot(
            ["label_date", "next_total", "actual"], baseline_cols, "method", "guess"
        )
        .groupBy("method", "label_date")
        .agg(
            count("*").alias("samples"),
            root_mean_square(error).alias("rmse"),
            mean_absolute(error).alias("mae"),
            (F.sum(F.abs(error) * col("next_total")) / F.sum("next_total")).alias(
                "weighted_mae"
            ),
        )
    )
