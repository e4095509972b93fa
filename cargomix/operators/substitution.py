"""Product substitution: whether lost weight moves to another product or leaves the route."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from cargomix.columns import ACTUAL_WEIGHT, PANEL_KEY, SERIES_KEY
from cargomix.functions.numbers import round_for_comparison
from cargomix.functions.windows import market_window, route_value_at


def compute_substitutions(panel: DataFrame) -> DataFrame:
    """Aggregate month-over-month weight losses by ``product`` and ``successor``.

    The successor is the product with the largest gain in that route-month, with ties broken by
    name, or null if none gained. ``taken_over_weight`` is the part of ``lost_weight`` offset by the
    successor's gain, and ``left_route_weight`` is the part not offset by any gain; the rest went
    to products with smaller gains. Gains are allocated in proportion to each product's loss.
    """
    change, window = col("change"), market_window()
    gain = greatest(change, lit(0.0))
    loss = greatest(-change, lit(0.0))
    top_gainer = F.min(when(change > 0, struct(-change, "product"))).over(window)
    product_losses = (
        _monthly_changes(panel)
        .select(
            "product",
            top_gainer["product"].alias("successor"),
            loss.alias("loss"),
            F.sum(loss).over(window).alias("losses"),
            F.sum(gain).over(window).alias("gains"),
            F.max(gain).over(window).alias("best_gain"),
        )
        .filter("loss > 0")
    )

    def allocate_gain(gain_col: str) -> Column:
        return col("loss") * least(col(gain_col) / col("losses"), lit(1.0))

    return product_losses.groupBy("product", "successor").agg(
        count("*").alias("route_months"),
        F.sum("loss").alias("lost_weight"),
        F.sum(allocate_gain("best_gain")).alias("taken_over_weight"),
        F.sum(col("loss") - allocate_gain("gains")).alias("left_route_weight"),
    )


def _monthly_changes(panel: DataFrame) -> DataFrame:
    """Compute each product's ``change`` in kg, for routes also present in the previous month.

    Each row's weight is added to its own month and subtracted from the next. This treats a product
    missing from either month as 0 and preserves the panel's partitioning by route.
    """
    weight = col(ACTUAL_WEIGHT)
    signed_weights = panel.withColumns(
        {
            "added": when(route_value_at("total_weight", -1).isNotNull(), weight),
            "taken": when(route_value_at("total_weight", 1).isNotNull(), -weight),
        }
    )
    contributions = posexplode(array("added", "taken")).alias("ahead", "part")
    return (
        signed_weights.select(*SERIES_KEY, "date", contributions)
        .dropna(subset="part")
        .withColumn("date", add_months("date", "ahead"))
        .groupBy(*PANEL_KEY)
        .agg(round_for_comparison(F.sum("part")).alias("change"))
    )
