"""One-month-ahead forecasting: predict next month's share from this month's features."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, lit

from cargomix.columns import LABEL, PANEL_KEY, SERIES_KEY
from cargomix.jobs.forecast import build_features
from cargomix.models.base import TrainingSet
from cargomix.models.comparison import LAST_SHARE, compare
from cargomix.models.intervals import COVERAGE, add_intervals
from cargomix.models.least_squares import fit_least_squares
from cargomix.models.storage import Forecaster
from cargomix.operators.feature_panel import FeaturePanel
from cargomix.operators.ranking import mark_leaders
from cargomix.operators.scaling import SCALERS, FittedScaler
from cargomix.operators.training_tables import (
    NEXT_MONTH_LABEL,
    build_model_input,
    build_next_month_input,
)
from cargomix.settings import ForecastSettings
from cargomix.small_tables import create_empty_like
from cargomix.sources.outputs import format_month_column, write_csv
from cargomix.workspace import materialize

log = logging.getLogger(__name__)


def _prepare_training_data(
    panel: FeaturePanel, settings: ForecastSettings
) -> tuple[FittedScaler, TrainingSet]:
    scaler = SCALERS[settings.scaling]().fit(panel.rows)
    labeled_df = build_next_month_input(
        build_model_input(scaler.transform(panel.rows)), settings.split
    )
    return scaler, TrainingSet(labeled_df, NEXT_MONTH_LABEL)


def _predict(panel: FeaturePanel, forecaster: Forecaster | None) -> DataFrame:
    """Score the latest rows with unchanged features, then advance the output date by one month."""
    if forecaster is None:
        scored_df = create_empty_like(panel.latest(), pred_share="double")
    else:
        scored_df = forecaster.model.score(
            forecaster.scaler.transform(panel.latest()), "pred_share"
        )
    next_month_df = scored_df.withColumn("date", add_months("date", 1))
    return next_month_df.select(*PANEL_KEY, LABEL, "pred_share")


def _publish(forecast_df: DataFrame, output_path: str | None) -> DataFrame:
    forecast_df = materialize(forecast_df, "forecast")
    if forecast_df.isEmpty():
        log.warning("there is no forecast, so nothing is written")
    elif output_path:
        write_csv(format_month_column(forecast_df), output_path, order_by=SERIES_KEY)
    return forecast_df


def forecast_next_month(
    rollup_df: DataFrame, settings: ForecastSettings, output_path: str | None = None
) -> DataFrame:
    """Compare the three models and use the best to predict every product's next-month share.

    ``weight_share`` and ``pred_share`` are in scaled units, and ``is_leader`` marks one
    product per route.
    """
    panel = build_features(rollup_df, settings)
    scaler, dataset = _prepare_training_data(panel, settings)
    comparison = compare(dataset, settings.models, LAST_SHARE)
    predictions_df = _predict(
        panel, Forecaster(scaler, comparison.best) if comparison.models else None
    )
    result_df = predictions_df.select(
        *PANEL_KEY, LABEL, comparison.winner(), "pred_share"
    )
    return _publish(mark_leaders(result_df, "pred_share"), output_path)


def forecast_with_intervals(
    rollup_df: DataFrame, settings: ForecastSettings, coverage: float = COVERAGE
) -> DataFrame:
    """Return the best next-month model's predictions with intervals targeting ``coverage``.

    Rows are dated by the predicted month. ``split`` distinguishes the ``forecast`` rows, the
    validation rows that calibrate the intervals and the test rows that evaluate them.
    """
    panel = build_features(rollup_df, settings)
    scaler, dataset = _prepare_training_data(panel, settings)
    comparison = compare(dataset, settings.models, LAST_SHARE)
    holdout_df = dataset.rows("validation", "test").withColumn(
        "date", col("label_date")
    )
    if comparison.models:
        forecast_df = _predict(panel, Forecaster(scaler, comparison.best))
        scored_df = comparison.best.score(holdout_df, "pred_share").unionByName(
            forecast_df.withColumn("split", lit("forecast")), allowMissingColumns=True
        )
    else:
        scored_df = create_empty_like(holdout_df, pred_share="double")
    result_df = scored_df.select(
        *PANEL_KEY, "split", comparison.winner(), NEXT_MONTH_LABEL, "pred_share"
    )
    return add_intervals(result_df, NEXT_MONTH_LABEL, coverage)


def train_forecaster(
    rollup_df: DataFrame, settings: ForecastSettings
) -> Forecaster | None:
    """Fit the scaler, then least squares on all labeled rows. Return ``None`` if there are none."""
    scaler, dataset = _prepare_training_data(
        build_features(rollup_df, settings), settings
    )
    if not any(dataset.sizes.values()):
        return None
    model = fit_least_squares(
        dataset.table, dataset.label, dataset.features, settings.models.fit_intercept
    )
    return Forecaster(scaler, model)


def apply_forecaster(
    rollup_df: DataFrame,
    forecaster: Forecaster,
    settings: ForecastSettings,
    output_path: str | None = None,
) -> DataFrame:
    """Predict the month after the latest input month using a previously fitted scaler and model."""
    return _publish(
        _predict(build_features(rollup_df, settings), forecaster), output_path
    )
