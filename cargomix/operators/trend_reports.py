"""Share trend reports. Each takes the panel of shares and trend classes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    regr_slope,
    row_number,
    when,
)

from cargomix.columns import ACTUAL_WEIGHT, REVENUE, ROUTE_KEY
from cargomix.functions.months import date_literal, month_number
from cargomix.functions.numbers import sum_money
from cargomix.functions.windows import next_month_value, series_window, whole
from cargomix.operators.features import add_leader_flag
from cargomix.operators.shares import filter_by_month, materialize_panel
from cargomix.operators.training_tables import with_next_month

FLAT_SLOPE_TOLERANCE = 1e-9


def _fraction(count_col: str, *partition_cols: str) -> Column:
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition_cols))


def compute_trend_totals(trends: DataFrame) -> DataFrame:
    """Aggregate route count, weight and revenue by product, month and trend class."""
    return (
        trends.groupBy("product", "date", "product_trend")
        .agg(
            count("*").alias("routes"),
            F.sum(ACTUAL_WEIGHT).alias("actual_weight"),
            sum_money(REVENUE).alias("revenue"),
        )
        .withColumn("route_fraction", _fraction("routes", "product", "date"))
    )


def transitions(trends: DataFrame) -> DataFrame:
    """Count month-to-month trend class transitions, using ``absent`` for a missing product row."""
    next_trend = coalesce(next_month_value("product_trend"), lit("absent"))
    return (
        with_next_month(trends, to_trend=next_trend)
        .groupBy("product", col("product_trend").alias("from_trend"), "to_trend")
        .agg(count("*").alias("transitions"))
        .withColumn("fraction", _fraction("transitions", "product", "from_trend"))
    )


def find_rising_products(trends: DataFrame) -> DataFrame:
    """Return products that are new or growing in the latest month, with their long-term slopes."""
    full_series_window = whole(series_window())

    def regression_slope(col_name: str) -> Column:
        slope = regr_slope(col_name, month_number()).over(full_series_window)
        return when(F.abs(slope) < FLAT_SLOPE_TOLERANCE, 0.0).otherwise(slope)

    latest_df = trends.select(
        "product",
        *ROUTE_KEY,
        "date",
        "product_trend",
        "weight_share",
        (col("weight_share") - col("weight_share_ma3")).alias("share_gain"),
        count("*").over(full_series_window).alias("months"),
        regression_slope("weight_share").alias("share_per_month"),
        regression_slope(ACTUAL_WEIGHT).alias("weight_per_month"),
        (col("date") == F.max("date").over(full_series_window)).alias("is_last"),
    ).filter("is_last")
    materialized_df, span = materialize_panel(latest_df)
    is_rising = col("product_trend").isin("growth", "new")
    return (
        filter_by_month(materialized_df, span.latest)
        .filter(is_rising)
        .drop("date", "is_last")
    )


def find_leader_streaks(panel: DataFrame) -> DataFrame:
    """Find streaks of consecutive months in which a product led a route, including ties."""
    # Gaps and islands: month number minus row number is constant within a streak.
    streak_id = month_number() - row_number().over(series_window())
    streaks_df, span = materialize_panel(
        add_leader_flag(panel)
        .filter("is_market_leader = 1")
        .withColumn("run", streak_id)
        .groupBy("product", *ROUTE_KEY, "run")
        .agg(
            F.min("date").alias("first_month"),
            F.max("date").alias("date"),
            count("*").alias("months"),
            avg("weight_share").alias("mean_share"),
        )
        .drop("run")
    )
    is_current = col("date") == date_literal(span.latest)
    return streaks_df.withColumn("is_current", is_current).withColumnRenamed(
        "date", "last_month"
    )
