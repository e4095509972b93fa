"""Cargo imbalance between the headhaul and backhaul directions of a city pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, greatest, lead, least, lit, row_number

from cargomix.columns import ACTUAL_WEIGHT, MARKET_KEY, REVENUE, ROUTE_KEY
from cargomix.functions.numbers import divide_if_positive
from cargomix.operators.cleaning import measure_sum_exprs
from cargomix.operators.shares import MARKET_SIZE


def compute_imbalances(
    rollup: DataFrame, market_size: float = MARKET_SIZE
) -> DataFrame:
    """Return the headhaul (heavier direction) per month and city pair, if above ``market_size``.

    ``imbalance`` is the fraction of headhaul weight not matched by the backhaul. Aircraft fly both
    ways, so this is capacity available to sell. The backhaul has no minimum size, and a negative
    backhaul weight counts as zero because credit notes free no capacity. Ties are broken by origin
    city in code-point order.
    """
    market_totals = (
        rollup.filter("origin_city != destination_city")
        .groupBy(*MARKET_KEY)
        .agg(*measure_sum_exprs())
    )
    pair_window = Window.partitionBy(least(*ROUTE_KEY), greatest(*ROUTE_KEY), "date")
    rank_window = pair_window.orderBy(desc(ACTUAL_WEIGHT), "origin_city")
    revenue_per_kg = divide_if_positive(REVENUE, ACTUAL_WEIGHT)
    ranked_df = market_totals.select(
        *MARKET_KEY,
        col(ACTUAL_WEIGHT).alias("total_weight"),
        lead(ACTUAL_WEIGHT, 1, 0.0).over(rank_window).alias("return_weight"),
        revenue_per_kg.alias("revenue_per_kg"),
        lead(revenue_per_kg, 1, 0.0).over(rank_window).alias("return_revenue_per_kg"),
        row_number().over(rank_window).alias("place"),
    )
    backhaul_ratio = divide_if_positive(
        greatest("return_weight", lit(0.0)), "total_weight"
    )
    headhaul_df = ranked_df.filter(
        (col("place") == 1) & (col("total_weight") > market_size)
    )
    return headhaul_df.withColumn("imbalance", 1 - backhaul_ratio).drop("place")
