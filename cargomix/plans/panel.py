"""Queries that aggregate shipments into monthly shares and trends, plus data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from cargomix.columns import (
    ACTUAL_WEIGHT,
    MARKET_COLUMNS,
    PANEL_KEY,
    WEIGHT_SHARE_COLUMNS,
)
from cargomix.jobs.configured_runs import settings_rows
from cargomix.operators import audits, screening
from cargomix.operators.cleaning import clean, roll_up
from cargomix.operators.shares import (
    add_trends,
    zero_fill_missing_products,
    build_trend_panel,
)
from cargomix.plans import inputs
from cargomix.settings import is_valid_threshold
from cargomix.sources.order_warehouse import read_order_shipments
from cargomix.sources.outputs import write_parquet
from cargomix.sources.tables import read_table

# Order lines are measured in units, so their market totals are far smaller than those in kg.
ORDER_MARKET_SIZE = 50.0


def clean_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments with a complete key and valid city codes, with dates truncated to month."""
    return clean(inputs.shipments(spark, data_dir)).select(
        "shipment_id", *MARKET_COLUMNS
    )


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weight, revenue and row count by product, route and month, for all market sizes."""
    return roll_up(inputs.shipments(spark, data_dir))


def weight_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's share of monthly route weight in markets above the size threshold."""
    return inputs.shares(spark, data_dir).select(*WEIGHT_SHARE_COLUMNS)


def share_trend_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core table of monthly shares, their trailing averages and trend classes."""
    return inputs.trends(spark, data_dir)


def order_lane_share_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shares and trends of part types between regions from an order warehouse."""
    return build_trend_panel(read_order_shipments(spark, data_dir), ORDER_MARKET_SIZE)


def calendar_filled_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trends on zero-filled shares, so products that stop shipping are ``disappeared``."""
    filled_df = zero_fill_missing_products(inputs.shares(spark, data_dir))
    return add_trends(filled_df).drop("active_count_ma3")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize input rows by cleaning outcome, to reconcile the panel with the source feed."""
    return audits.summarize_cleaning_outcomes(inputs.shipments(spark, data_dir))


def repeated_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares that include duplicate shipments, before and after deduplication."""
    return audits.measure_duplicate_impact(inputs.shipments(spark, data_dir))


def screen_implausible_shipments(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Quarantine shipments with outlier revenue per kg and report their impact on shares."""
    output_path = output_path or inputs.default_output(
        spark, data_dir, "implausible_shipments"
    )
    flagged_df = screening.flag_yield_outliers(inputs.shipments(spark, data_dir))
    outliers_df = write_parquet(
        flagged_df.filter("is_suspect").drop("is_suspect"), output_path
    )
    metric_cols = (
        ACTUAL_WEIGHT,
        "revenue_per_kg",
        "median_yield",
        "weight_share",
        "screened_share",
    )
    return screening.add_outlier_share_impact(outliers_df, flagged_df).select(
        "shipment_id", *PANEL_KEY, *metric_cols
    )


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product name spelling variants that split a product's share, with their total weight."""
    return audits.find_spelling_variants(inputs.shares(spark, data_dir))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data retained and trend class counts under each configured run's thresholds."""
    run_thresholds = [
        (run.run_name, run.market_size, run.trend_threshold)
        for run in settings_rows(read_table(spark, data_dir, "run_settings"))
        if is_valid_threshold(run.market_size)
        and is_valid_threshold(run.trend_threshold)
    ]
    return audits.measure_threshold_sensitivity(
        monthly_rollup(spark, data_dir), run_thresholds
    )
