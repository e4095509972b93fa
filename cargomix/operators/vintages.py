"""Point-in-time features as of each month's close, for backtesting without look-ahead bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    collect_set,
    concat,
    date_sub,
    explode,
    expr,
    greatest,
    map_from_entries,
    struct,
    try_element_at,
    when,
    year,
)

from cargomix.columns import (
    FEATURE_PANEL_COLUMNS,
    MARKET_KEY,
    MEASURES,
    PANEL_KEY,
    ROUTE_KEY,
)
from cargomix.functions.months import (
    DAYS_UNTIL_CLOSE,
    calendar_features,
    date_literal,
    month_start,
)
from cargomix.functions.numbers import coalesce_zero
from cargomix.operators.cleaning import measure_sum_exprs, roll_up
from cargomix.operators.feature_panel import FeaturePanel
from cargomix.operators.lookups import join_by_month
from cargomix.operators.peers import add_peer_features
from cargomix.operators.shares import (
    MARKET_SIZE,
    add_weight_shares,
    get_latest_month_per_route,
    materialize_panel,
)
from cargomix.workspace import materialize_with_metrics


class Vintages:
    """Point-in-time snapshots (vintages) of all data up to each month, as received by its close.

    Shipments are read once and aggregated by the first vintage that includes them. All vintages
    are then built together by prefixing the route key with the vintage.
    """

    def __init__(
        self,
        shipments: DataFrame,
        market_size: float = MARKET_SIZE,
        days_until_close: int = DAYS_UNTIL_CLOSE,
    ):
        self.market_size = market_size
        open_month = month_start(
            date_sub(col("received_at").cast("date"), days_until_close)
        )
        tagged_df = shipments.withColumn(
            "known_from", greatest(month_start(), open_month)
        )
        self._sums, metrics = materialize_with_metrics(
            roll_up(tagged_df, per=("known_from",)),
            "arrivals",
            months=collect_set("date"),
        )
        self._months = array(*map(date_literal, metrics["months"])).cast("array<date>")

    def future_rows(self) -> DataFrame:
        """Return each month's features from its own vintage, dated to the following month."""
        vintage_months = F.filter(
            self._months, lambda month: month >= col("known_from")
        )
        rollups_df = (
            self._sums.select(
                *PANEL_KEY, *MEASURES, explode(vintage_months).alias("vintage")
            )
            .withColumn("origin_city", concat("vintage", "origin_city"))
            .groupBy(*PANEL_KEY)
            .agg(*measure_sum_exprs())
        )
        features_df = FeaturePanel.from_rollup(
            rollups_df, self.market_size
        ).route_features
        split_key_exprs = {
            "vintage": expr("date(left(origin_city, length('YYYY-MM-DD')))"),
            "origin_city": expr("substr(origin_city, length('YYYY-MM-DD') + 1)"),
        }
        latest_df, span = materialize_panel(
            get_latest_month_per_route(features_df).withColumns(split_key_exprs)
        )
        first_years_df = latest_df.groupBy("vintage").agg(
            year(F.min("first_month")).alias("year")
        )
        current_df = add_peer_features(latest_df.filter("date = vintage"), span.rows)
        return (
            join_by_month(current_df, first_years_df, "vintage")
            .withColumn("date", add_months("date", 1))
            .withColumns(calendar_features(col("year")))
            .select(*FEATURE_PANEL_COLUMNS)
        )

    def with_outcomes(self, forecasts: DataFrame) -> DataFrame:
        """Add ``restated_share`` for the month before ``date`` and ``actual_share`` for ``date``.

        Both use all data received so far. Each is 0 if the market exists but lacks the product,
        and null if the market itself is missing.
        """
        rollup_df = self._sums.groupBy(*PANEL_KEY).agg(*measure_sum_exprs())
        share_map = map_from_entries(collect_list(struct("product", "weight_share")))
        markets_df = (
            add_weight_shares(rollup_df, self.market_size)
            .groupBy(*MARKET_KEY)
            .agg(share_map)
        )
        markets_df = markets_df.toDF(*ROUTE_KEY, "looked_up", "shares")
        share = when(
            col("shares").isNotNull(),
            coalesce_zero(try_element_at("shares", "product")),
        )
        for col_name, month_offset in (("restated_share", -1), ("actual_share", 0)):
            keyed_df = forecasts.withColumn(
                "looked_up", add_months("date", month_offset)
            )
            joined_df = keyed_df.join(markets_df, [*ROUTE_KEY, "looked_up"], "left")
            forecasts = joined_df.select(*forecasts.columns, share.alias(col_name))
        return forecasts
