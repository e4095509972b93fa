"""Queries on pretrained models, which take unscaled features and predict on a 0-1 scale."""

from pyspark.sql import DataFrame, SparkSession

from cargomix.columns import LABEL, PANEL_KEY, ROUTE_KEY, SERIES_KEY
from cargomix.functions.numbers import round_for_comparison
from cargomix.models import explanation
from cargomix.models.base import BOOSTED_TREES, LINEAR_REGRESSION, ShareModel
from cargomix.models.comparison import LAST_SHARE
from cargomix.models.ensemble import TreeEnsemble
from cargomix.models.evaluation import (
    select_best_model,
    evaluate,
    build_metrics_table,
    score_models,
)
from cargomix.models.storage import load_linear_model, load_tree_models
from cargomix.operators import forecast_reports
from cargomix.operators.cleaning import filter_by_month
from cargomix.operators.ranking import leaders
from cargomix.operators.shares import build_share_panel
from cargomix.operators.vintages import Vintages
from cargomix.plans import inputs
from cargomix.plans.inputs import MONTHLY_RUN
from cargomix.small_tables import create_small_df
from cargomix.sources.tables import read_table
from cargomix.workspace import materialize


def _trees(spark: SparkSession, data_dir: str) -> dict[str, TreeEnsemble]:
    return load_tree_models(read_table(spark, data_dir, "tree_nodes"))


def _load_models(spark: SparkSession, data_dir: str) -> dict[str, ShareModel]:
    linear_model = load_linear_model(read_table(spark, data_dir, "linear_terms"))
    return {**_trees(spark, data_dir), LINEAR_REGRESSION: linear_model}


def _boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _trees(spark, data_dir)[BOOSTED_TREES]
    return model.score(inputs.future(spark, data_dir), "pred_share")


def _validation_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.features(spark, data_dir).month(
        MONTHLY_RUN.split.validation_end.replace(day=1)
    )


def score_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every product and route in the target month with each stored model."""
    scored = score_models(
        inputs.future(spark, data_dir),
        _load_models(spark, data_dir),
        PANEL_KEY,
        "pred_share",
    )
    return scored.select("model", *PANEL_KEY, "pred_share")


def stored_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored models on the full history and flag the best one."""
    models = _load_models(spark, data_dir)
    history = inputs.features(spark, data_dir).rows.select(
        "*", MONTHLY_RUN.split.name_of()
    )
    metrics = evaluate(history, LABEL, models)
    return build_metrics_table(spark, metrics, select_best_model(metrics, list(models)))


def predicted_leader_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's leader in the boosted-tree forecast, its margin and a change flag."""
    return forecast_reports.leader_changes(_boosted_forecast(spark, data_dir))


def capacity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weight (kg) and revenue per origin and product from the predicted shares."""
    return forecast_reports.compute_capacity_plan(_boosted_forecast(spark, data_dir))


def forecast_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three feature contributions for each route's predicted leader."""
    model = _trees(spark, data_dir)[BOOSTED_TREES]
    scored = model.score(inputs.future(spark, data_dir), "pred_share")
    reasons = explanation.top_reasons(
        model, leaders(scored, round_for_comparison("pred_share")), SERIES_KEY
    )
    return reasons.select(
        *ROUTE_KEY, "reason_rank", "product", "feature", "feature_value", "contribution"
    )


def stored_tree_shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each tree model's features by mean absolute Shapley value over all validation rows."""
    validation_df = _validation_month(spark, data_dir)
    importance_by_model = {
        name: explanation.shapley_importance(model, validation_df)
        for name, model in _trees(spark, data_dir).items()
    }
    return explanation.ranking_table(spark, "model", importance_by_model)


def stored_linear_shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the linear model's features by mean absolute Shapley value over all validation rows."""
    model = load_linear_model(read_table(spark, data_dir, "linear_terms"))
    importance = explanation.shapley_importance(
        model, _validation_month(spark, data_dir)
    )
    ranking = explanation.ranked(importance, explanation.CONTRIBUTION_DECIMALS)
    rows = [
        (name, model.coefficients.get(name, 0.0), value, rank)
        for name, value, rank in ranking
    ]
    schema = (
        "feature string, coefficient double, importance double, importance_rank int"
    )
    return create_small_df(spark, rows, schema)


def forecast_vs_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored models and the last-share baseline against the target month's actuals."""
    models = {**_load_models(spark, data_dir), **LAST_SHARE}
    forecasts = score_models(
        inputs.future(spark, data_dir), models, SERIES_KEY, "pred_share"
    )
    shipments = filter_by_month(
        inputs.all_shipments(spark, data_dir), MONTHLY_RUN.target_month
    )
    actuals = materialize(
        build_share_panel(shipments).select(*SERIES_KEY, LABEL), "actuals"
    )
    return forecast_reports.compute_forecast_accuracy(forecasts, actuals)


def point_in_time_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted-tree forecasts as of each month's close, with the actual outcomes."""
    vintages = Vintages(inputs.shipments(spark, data_dir))
    scored = _trees(spark, data_dir)[BOOSTED_TREES].score(
        vintages.future_rows(), "pred_share"
    )
    forecasts = scored.select(*PANEL_KEY, LABEL, "pred_share")
    return vintages.with_outcomes(forecasts.withColumnRenamed(LABEL, "known_share"))


def naive_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly error metrics for four naive baselines used to benchmark the models."""
    return forecast_reports.compute_naive_baseline_errors(
        inputs.features(spark, data_dir).rows
    )
