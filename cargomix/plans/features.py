"""Queries for the feature table, its feature groups, scaled variants and model training tables."""

from pyspark.sql import DataFrame, SparkSession

from cargomix.columns import LABEL, MODEL_FEATURES, PANEL_KEY, REVENUE
from cargomix.functions.months import calendar_features
from cargomix.operators import features
from cargomix.operators.peers import add_peer_features
from cargomix.operators.scaling import DomainScaler, SimpleScaler, column_statistics
from cargomix.operators.shares import materialize_panel
from cargomix.operators.training_tables import (
    filter_by_split,
    build_next_month_input,
    deterministic_sample,
    split_report,
)
from cargomix.plans import inputs


def _with_split(panel: DataFrame) -> DataFrame:
    return panel.select("*", inputs.MONTHLY_RUN.split.name_of())


def revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's share of monthly route revenue alongside its weight share."""
    panel_df = features.add_revenue_shares(inputs.shares(spark, data_dir))
    return panel_df.select(
        *PANEL_KEY, "weight_share", REVENUE, "total_revenue", "share_revenue"
    )


def seasonality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month, quarter, time index and three-row moving averages."""
    moving_avg_cols = ("ma3_share_wt", "ma3_share_rev", "ma3_revenue")
    panel_df = features.add_moving_averages(
        features.add_revenue_shares(inputs.shares(spark, data_dir))
    )
    materialized_df, span = materialize_panel(
        panel_df.select(*PANEL_KEY, *moving_avg_cols)
    )
    calendar_exprs = calendar_features(span.first_year)
    return materialized_df.withColumns(calendar_exprs).select(
        *PANEL_KEY, *calendar_exprs, *moving_avg_cols
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights, revenue and share from each product's previous row on the route."""
    return features.add_lags(inputs.shares(spark, data_dir)).select(
        *PANEL_KEY, "lag1_actual_wt", "lag1_chargeable_wt", "lag1_revenue", "lag1_share"
    )


def yield_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per kg and the chargeable-to-actual weight ratio from monthly totals."""
    return features.add_yields(inputs.shares(spark, data_dir)).select(
        *PANEL_KEY,
        "weighted_revenue",
        "revenue_per_kg",
        "revenue_per_chargeable_kg",
        "chargeability_ratio",
    )


def competition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market concentration and product rank for each route-month."""
    return features.add_competition(inputs.shares(spark, data_dir)).select(
        *PANEL_KEY,
        "market_concentration",
        "product_rank",
        "top3_concentration",
        "is_market_leader",
    )


def route_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route volume, diversity, maturity and growth for each product row."""
    return features.add_route_features(inputs.shares(spark, data_dir)).select(
        *PANEL_KEY,
        "route_total_volume",
        "route_diversity",
        "route_maturity",
        "route_growth_trend",
    )


def peer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each share with the product's mean across all routes and in its size quartile."""
    panel_df = inputs.shares(spark, data_dir).select(
        *PANEL_KEY, "total_weight", "weight_share"
    )
    materialized_df, span = materialize_panel(panel_df)
    return add_peer_features(materialized_df, span.rows).select(
        *PANEL_KEY,
        "product_avg_share",
        "route_size_quartile",
        "similar_routes_performance",
        "share_vs_peers",
    )


def route_growth_six_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route-month's volume with the volume six calendar months earlier."""
    return features.compute_calendar_growth(inputs.shares(spark, data_dir))


def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full 40-column feature table."""
    return inputs.features(spark, data_dir).rows


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast scoring rows: the latest month's features, dated to the target month."""
    return inputs.future(spark, data_dir)


def simple_scaled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table with every measure min-max scaled to 0-100."""
    return SimpleScaler().fit_transform(feature_panel(spark, data_dir))


def domain_scaled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the feature table: log-scaled revenue, shares as percentages, the rest to 0-100."""
    return DomainScaler().fit_transform(feature_panel(spark, data_dir))


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's range, median and IQR, to show how outliers affect scaling."""
    return column_statistics(feature_panel(spark, data_dir))


def scale_holdout_with_training_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the holdout months with a scaler fitted on the training months only."""
    panel = inputs.features(spark, data_dir)
    split_df = _with_split(panel.rows).select(
        *PANEL_KEY, "split", LABEL, *MODEL_FEATURES
    )
    scaler = DomainScaler().fit(filter_by_split(split_df, "train"))
    scaled_df = scaler.transform(filter_by_split(split_df, "validation", "test")).drop(
        "split"
    )
    has_train_rows = (
        not panel.is_empty and panel.span.first <= inputs.MONTHLY_RUN.split.train_end
    )
    return scaled_df if has_train_rows else scaled_df.limit(0)


def temporal_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, route count and month range of the train, validation and test sets."""
    return split_report(_with_split(inputs.shares(spark, data_dir)))


def model_input_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split, scaled label and 26 scaled features for every panel row."""
    return inputs.model_table(spark, data_dir)


def next_month_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input with the following month's share as the label."""
    return build_next_month_input(inputs.model_table(spark, data_dir))


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 2000 validation rows for explaining the best model."""
    validation_df = filter_by_split(
        _with_split(inputs.shares(spark, data_dir)), "validation"
    )
    return deterministic_sample(validation_df.select(*PANEL_KEY, LABEL))
