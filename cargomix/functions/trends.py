"""Trend classification based on a share and its recent history."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

TREND_CLASSES = ("new", "not_present", "disappeared", "stable", "growth", "decline")


def classify_trend(
    share: Column, baseline: Column, threshold: Column | float
) -> Column:
    """Classify ``share`` against ``baseline``, the mean of its recent positive values, if any.

    ``threshold`` is the largest absolute difference that still counts as stable.
    """
    change = share - baseline
    return (
        when(baseline.isNull(), when(share > 0, "new").otherwise("not_present"))
        .when(share == 0, "disappeared")
        .when(F.abs(change) <= threshold, "stable")
        .when(change > 0, "growth")
        .otherwise("decline")
    )
