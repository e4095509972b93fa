"""Feature drift detection between the training period and the latest month."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from cargomix.columns import MODEL_FEATURES
from cargomix.functions.months import date_literal
from cargomix.functions.numbers import round_for_comparison, coalesce_zero, zero_below
from cargomix.operators.distributions import compute_cumulative_counts
from cargomix.operators.feature_panel import FeaturePanel
from cargomix.operators.training_tables import feature_values

DRIFT_THRESHOLD = 0.2
# Calendar features change over time by design, so they are never flagged as drifted.
CALENDAR_FEATURES = ("month", "quarter", "t")


def measure_drift(
    panel: FeaturePanel,
    train_end: dt.date,
    drift_threshold: float = DRIFT_THRESHOLD,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Compare each feature's distribution in the latest month with all months up to ``train_end``.

    ``ks_distance`` is the exact Kolmogorov-Smirnov distance, and ``is_drifted`` flags non-calendar
    features where it exceeds ``drift_threshold``. ``outside_fraction`` is the fraction of the
    latest values outside the training range, where trees cannot extrapolate. The result is empty
    if there are no training rows.
    """
    latest = date_literal(panel.span.latest)
    periods = {
        "train": col("date") <= date_literal(train_end),
        "latest": col("date") == latest,
    }
    long_df = (
        panel.rows.filter(periods["train"] | periods["latest"])
        .select("date", *feature_values(features))
        .unpivot("date", list(features), "feature", "value")
        .withColumn("value", round_for_comparison("value"))
    )
    aggs = {period: count_if(condition) for period, condition in periods.items()}
    counts_df = compute_cumulative_counts(long_df, ["feature"], "value", **aggs).filter(
        "train_total > 0"
    )

    def mean_expr(period: str) -> Column:
        raw_mean = expr(f"sum(value * {period}) / max({period}_total)")
        return zero_below(raw_mean, 1e-9).alias(f"{period}_mean")

    out_of_range = expr(
        "sum(latest) FILTER (WHERE train = 0 AND train_up_to IN (0, train_total))"
    )
    metrics_df = counts_df.groupBy("feature").agg(
        latest.alias("date"),
        *(F.max(f"{period}_total").alias(f"{period}_rows") for period in periods),
        *map(mean_expr, periods),
        expr(
            "max(abs(train_up_to / train_total - latest_up_to / latest_total)) AS ks_distance"
        ),
        (coalesce_zero(out_of_range) / F.max("latest_total")).alias("outside_fraction"),
    )
    exceeds_threshold = round_for_comparison("ks_distance") > drift_threshold
    return metrics_df.withColumn(
        "is_drifted", exceeds_threshold & ~col("feature").isin(*CALENDAR_FEATURES)
    )
