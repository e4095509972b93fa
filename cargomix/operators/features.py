"""Features computed within each route. All are lazy and share one shuffle by route."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    dense_rank,
    desc,
    lag,
    nth_value,
)

from cargomix.columns import ACTUAL_WEIGHT, CHARGEABLE_WEIGHT, MARKET_KEY, REVENUE
from cargomix.functions.numbers import (
    growth,
    sum_money,
    coalesce_zero,
    divide_if_positive,
    safe_divide,
)
from cargomix.functions.windows import (
    market_window,
    route_value_at,
    route_window,
    series_window,
    whole,
)

MOVING_AVERAGE_ROWS = 3
TOP_PRODUCTS = 3
DIVERSITY_MIN_SHARE = 0.01
GROWTH_OFFSET = 6
DAYS_PER_MONTH = 30

GROWTH_BASES = ("rows", "months")


def add_revenue_shares(panel: DataFrame) -> DataFrame:
    """Add ``total_revenue`` per route-month and each product's share of it, ``share_revenue``."""
    return panel.withColumn(
        "total_revenue", sum_money(REVENUE, market_window())
    ).withColumn("share_revenue", safe_divide(REVENUE, "total_revenue"))


def add_moving_averages(panel: DataFrame, rows: int = MOVING_AVERAGE_ROWS) -> DataFrame:
    """Add moving averages over the last ``rows`` rows per product and route.

    The window includes the current row. Requires the output of ``add_revenue_shares``.
    """
    trailing_window = series_window().rowsBetween(1 - rows, 0)
    return panel.withColumns(
        {
            "ma3_share_wt": avg("weight_share").over(trailing_window),
            "ma3_share_rev": avg("share_revenue").over(trailing_window),
            "ma3_revenue": avg(REVENUE).over(trailing_window),
        }
    )


def add_lags(panel: DataFrame, offset: int = 1) -> DataFrame:
    """Add features lagged by ``offset`` rows per product and route, defaulting to 0."""
    window = series_window()
    source_cols = {
        "lag1_actual_wt": ACTUAL_WEIGHT,
        "lag1_chargeable_wt": CHARGEABLE_WEIGHT,
        "lag1_revenue": REVENUE,
        "lag1_share": "weight_share",
    }
    return panel.withColumns(
        {
            name: lag(source, offset, 0.0).over(window)
            for name, source in source_cols.items()
        }
    )


def add_yields(panel: DataFrame) -> DataFrame:
    """Add share-weighted revenue, revenue per kg and the chargeable-to-actual weight ratio."""
    return panel.withColumns(
        {
            "weighted_revenue": col("weight_share") * col(REVENUE),
            "revenue_per_kg": divide_if_positive(REVENUE, ACTUAL_WEIGHT),
            "revenue_per_chargeable_kg": divide_if_positive(REVENUE, CHARGEABLE_WEIGHT),
            "chargeability_ratio": divide_if_positive(CHARGEABLE_WEIGHT, ACTUAL_WEIGHT),
        }
    )


def herfindahl_index() -> Column:
    """Return an aggregate for a route-month's Herfindahl-Hirschman index, on a scale of 0 to 1."""
    return F.sum(col("weight_share") * col("weight_share"))


def count_products_above_share(threshold: float = DIVERSITY_MIN_SHARE) -> Column:
    """Return an aggregate counting a route-month's products with a share above ``threshold``."""
    return count_if(col("weight_share") > threshold)


def add_leader_flag(panel: DataFrame) -> DataFrame:
    """Add ``is_market_leader``: 1 for the highest share in the route-month, including ties."""
    is_leader = col("weight_share") == F.max("weight_share").over(market_window())
    return panel.withColumn("is_market_leader", is_leader.cast("int"))


def add_competition(panel: DataFrame, top_products: int = TOP_PRODUCTS) -> DataFrame:
    """Add concentration, dense product rank, the top products' share and the leader flag."""
    rank_window = Window.partitionBy(*MARKET_KEY).orderBy(desc("weight_share"))
    full_window = whole(rank_window)
    positions = range(1, top_products + 1)
    top_shares = [
        coalesce_zero(nth_value("weight_share", n).over(full_window)) for n in positions
    ]
    return panel.withColumns(
        {
            "market_concentration": herfindahl_index().over(full_window),
            "product_rank": dense_rank().over(rank_window),
            "top3_concentration": sum(top_shares),
        }
    ).withColumn("is_market_leader", (col("product_rank") == 1).cast("int"))


def add_route_features(
    panel: DataFrame,
    growth_basis: str = "rows",
    growth_offset: int = GROWTH_OFFSET,
    diversity_floor: float = DIVERSITY_MIN_SHARE,
) -> DataFrame:
    """Add the route's volume, product diversity, maturity and growth.

    With ``growth_basis="rows"``, growth uses a lag of ``growth_offset`` rows within the route,
    ordered by month and product; saved models depend on this. With ``"months"``, the lag is in
    calendar months. Maturity spans the route's full history and is constant across its rows.
    """
    if growth_basis not in GROWTH_BASES:
        raise ValueError(
            f"growth_basis must be one of {GROWTH_BASES}, not {growth_basis!r}"
        )
    window = route_window().orderBy("date", "product")
    if growth_basis == "rows":
        lagged_weight = lag("total_weight", growth_offset).over(window)
    else:
        lagged_weight = route_value_at("total_weight", -growth_offset)
    age_days = datediff(
        F.max("date").over(whole(window)), F.min("date").over(whole(window))
    )
    return panel.withColumns(
        {
            "route_total_volume": col("total_weight"),
            "route_diversity": count_products_above_share(diversity_floor).over(
                market_window()
            ),
            "route_maturity": age_days / DAYS_PER_MONTH,
            "route_growth_trend": coalesce_zero(growth("total_weight", lagged_weight)),
        }
    )


def compute_calendar_growth(panel: DataFrame, months: int = GROWTH_OFFSET) -> DataFrame:
    """Compute each route-month's volume growth relative to ``months`` calendar months earlier."""
    return (
        panel.groupBy(*MARKET_KEY)
        .agg(F.max("total_weight").alias("route_total_volume"))
        .withColumn("earlier_volume", route_value_at("route_total_volume", -months))
        .withColumn(
            "growth", coalesce_zero(growth("route_total_volume", "earlier_volume"))
        )
    )
