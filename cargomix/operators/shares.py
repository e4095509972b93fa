"""The share panel: each product's share of a route's monthly weight, and its trend."""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lead,
    lit,
    row_number,
    when,
)

from cargomix.columns import (
    ACTUAL_WEIGHT,
    PANEL_KEY,
    ROUTE_KEY,
    SERIES_KEY,
    TREND_PANEL_COLUMNS,
)
from cargomix.functions.months import date_literal
from cargomix.functions.numbers import safe_divide
from cargomix.functions.trends import classify_trend
from cargomix.functions.windows import market_window, route_window, series_window
from cargomix.operators.cleaning import roll_up
from cargomix.workspace import materialize_with_metrics

# The total weight a route-month must exceed, and the largest share change classified as stable.
MARKET_SIZE = 25000.0
TREND_THRESHOLD = 0.02

HISTORY_ROWS = 3


class PanelSpan(NamedTuple):
    """A panel's row count and month range. Both months are ``None`` for an empty panel."""

    rows: int
    first: dt.date | None
    latest: dt.date | None

    @property
    def first_year(self) -> int:
        return self.first.year if self.first else dt.MINYEAR


def materialize_panel(panel: DataFrame) -> tuple[DataFrame, PanelSpan]:
    """Materialize a monthly table and compute its ``PanelSpan`` in the same pass."""
    materialized, metrics = materialize_with_metrics(
        panel, "panel", rows=count("*"), first=F.min("date"), latest=F.max("date")
    )
    return materialized, PanelSpan(**metrics)


def get_latest_month_per_route(panel: DataFrame) -> DataFrame:
    """Return the rows from each route's latest month, with the route's ``first_month``."""
    window = route_window()
    month_bounds = {
        "first_month": F.min("date").over(window),
        "last_month": F.max("date").over(window),
    }
    return (
        panel.withColumns(month_bounds).filter("date = last_month").drop("last_month")
    )


def materialize_latest_month(panel: DataFrame) -> tuple[DataFrame, PanelSpan]:
    """Materialize the panel's latest month and return it with the panel's span.

    The latest month is known only after the pass, so each route's last month is written (roughly
    one month of rows in total) and only the latest month's files are read back. The span's
    ``rows`` is therefore an upper bound on the returned row count.
    """
    materialized, metrics = materialize_with_metrics(
        get_latest_month_per_route(panel),
        "last-months",
        by_month=True,
        rows=count("*"),
        first=F.min("first_month"),
        latest=F.max("date"),
    )
    return filter_by_month(materialized, metrics["latest"]).drop(
        "first_month"
    ), PanelSpan(**metrics)


def filter_by_month(panel: DataFrame, month: dt.date | None) -> DataFrame:
    return panel.filter(col("date") == date_literal(month))


def add_market_totals(rollup: DataFrame) -> DataFrame:
    """Repartition by route and add ``total_weight``. Downstream windows reuse this partitioning."""
    return rollup.repartition(*ROUTE_KEY).withColumn(
        "total_weight", F.sum(ACTUAL_WEIGHT).over(market_window())
    )


def filter_large_markets(
    totals: DataFrame, market_size: Column | float = MARKET_SIZE
) -> DataFrame:
    """Keep the route-months strictly above ``market_size`` and add ``weight_share``."""
    return totals.filter(col("total_weight") > market_size).withColumn(
        "weight_share", safe_divide(ACTUAL_WEIGHT, "total_weight")
    )


def add_weight_shares(rollup: DataFrame, market_size: float = MARKET_SIZE) -> DataFrame:
    """Convert a monthly rollup to the share panel, keeping or dropping entire route-months."""
    return filter_large_markets(add_market_totals(rollup), market_size)


def add_trends(
    panel: DataFrame,
    trend_threshold: Column | float = TREND_THRESHOLD,
    per: tuple[str, ...] = (),
    history_rows: int = HISTORY_ROWS,
) -> DataFrame:
    """Classify each share's trend against the previous ``history_rows`` rows of its series.

    ``weight_share_ma3`` is the mean of the positive shares in that window. ``active_count_ma3`` is
    their count, and is null until the series has ``history_rows`` rows. ``per`` lists additional
    partition columns for a table that contains multiple panels.
    """
    window = series_window().partitionBy(*SERIES_KEY, *per)
    trailing_window = window.rowsBetween(-history_rows, -1)
    share = col("weight_share")
    positive_share = when(share > 0, share)
    has_history = row_number().over(window) >= history_rows
    return panel.withColumns(
        {
            "weight_share_ma3": avg(positive_share).over(trailing_window),
            "active_count_ma3": when(
                has_history, count(positive_share).over(trailing_window)
            ),
        }
    ).withColumn(
        "product_trend", classify_trend(share, col("weight_share_ma3"), trend_threshold)
    )


def build_share_panel(
    shipments: DataFrame, market_size: float = MARKET_SIZE
) -> DataFrame:
    """Aggregate raw shipments by month and add ``total_weight`` and ``weight_share``."""
    return add_weight_shares(roll_up(shipments).drop("shipment_rows"), market_size)


def build_trend_panel(
    shipments: DataFrame,
    market_size: float = MARKET_SIZE,
    trend_threshold: float = TREND_THRESHOLD,
) -> DataFrame:
    """Build the 12-column panel of shares and trend classes from raw shipments in two shuffles."""
    panel = build_share_panel(shipments, market_size)
    return add_trends(panel, trend_threshold).select(*TREND_PANEL_COLUMNS)


def zero_fill_missing_products(panel: DataFrame) -> DataFrame:
    """Add zero-share rows for route-months where a product is missing after its first appearance.

    Each row is exploded over the route's months up to the product's next row, which avoids a cross
    join of products and months. ``is_filled`` flags the added rows.
    """
    with_next_date = panel.withColumns(
        {
            "route_months": collect_set("date").over(route_window()),
            "next_row": lead("date").over(series_window()),
        }
    )

    def is_in_fill_range(month: Column) -> Column:
        return (month >= col("date")) & coalesce(month < col("next_row"), lit(True))

    is_filled = col("covered") != col("date")
    return (
        with_next_date.withColumn(
            "covered", explode(F.filter("route_months", is_in_fill_range))
        )
        .withColumns(
            {
                "date": col("covered"),
                "is_filled": is_filled,
                "weight_share": when(is_filled, 0.0).otherwise(col("weight_share")),
            }
        )
        .select(*PANEL_KEY, "is_filled", "weight_share")
    )
