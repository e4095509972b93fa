"""The 40-column feature table and the input rows for forecast scoring."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, quarter

from cargomix.columns import (
    FEATURE_PANEL_COLUMNS,
    MARKET_COLUMNS,
    PANEL_KEY,
    ROUTE_KEY,
    TREND_PANEL_COLUMNS,
    require_columns,
)
from cargomix.functions.months import (
    calendar_features,
    date_literal,
    month_number,
    month_start,
)
from cargomix.operators import features
from cargomix.operators.cleaning import roll_up
from cargomix.operators.peers import add_peer_features
from cargomix.operators.shares import (
    MARKET_SIZE,
    TREND_THRESHOLD,
    PanelSpan,
    add_trends,
    add_weight_shares,
    filter_by_month,
    materialize_latest_month,
    materialize_panel,
)


def _add_market_features(panel: DataFrame, growth_basis: str) -> DataFrame:
    return (
        panel.transform(features.add_revenue_shares)
        .transform(features.add_route_features, growth_basis)
        .transform(features.add_competition)
    )


class FeaturePanel:
    """Builds the full feature set for a share panel.

    Window features are computed in one pass over the routes and materialized. Global statistics
    (first year, size quartiles, peer means) are aggregated from a few columns of that table and
    added without shuffling it again. If only the latest month is requested, other months are not
    materialized.
    """

    def __init__(self, market_features_df: DataFrame):
        self.route_features = (
            market_features_df.transform(features.add_lags)
            .transform(features.add_moving_averages)
            .transform(features.add_yields)
            .fillna(0, ["weight_share_ma3", "active_count_ma3"])
        )

    @classmethod
    def from_rollup(
        cls,
        rollup: DataFrame,
        market_size: float = MARKET_SIZE,
        trend_threshold: float = TREND_THRESHOLD,
        growth_basis: str = "rows",
    ) -> FeaturePanel:
        """Build the features from monthly aggregates."""
        panel = add_weight_shares(rollup.select(*MARKET_COLUMNS), market_size)
        # Add trends last so that they share a sort with the lags and moving averages.
        return cls(
            add_trends(_add_market_features(panel, growth_basis), trend_threshold)
        )

    @classmethod
    def from_shipments(cls, shipments: DataFrame, **options) -> FeaturePanel:
        """Build the features from one scan of raw shipments. Accepts ``from_rollup``'s options."""
        return cls.from_rollup(roll_up(shipments), **options)

    @classmethod
    def from_trend_panel(
        cls, panel: DataFrame, growth_basis: str = "rows"
    ) -> FeaturePanel:
        """Build the features from a precomputed 12-column panel, which must have unique keys."""
        require_columns(panel, TREND_PANEL_COLUMNS, "the share panel")
        monthly_df = panel.select(*TREND_PANEL_COLUMNS).withColumn(
            "date", month_start()
        )
        result = cls(
            _add_market_features(monthly_df.repartition(*ROUTE_KEY), growth_basis)
        )
        duplicate = (
            result._all_months[0]
            .groupBy(*PANEL_KEY)
            .count()
            .filter("count > 1")
            .first()
        )
        if duplicate:
            raise ValueError(
                f"the share panel repeats a product, route and month: {duplicate}"
            )
        return result

    @property
    def span(self) -> PanelSpan:
        return self._all_months[1]

    @property
    def is_empty(self) -> bool:
        return self.span.latest is None

    @cached_property
    def rows(self) -> DataFrame:
        """The feature table for all months. Contains no nulls."""
        return _add_global_features(*self._all_months)

    def month(self, month: dt.date | None) -> DataFrame:
        """Return one month's rows, reusing ``rows`` if cached or else materializing one month."""
        if "rows" in vars(self):
            return filter_by_month(self.rows, month)
        history_df = self.route_features.filter(col("date") <= date_literal(month))
        latest_df, span = materialize_latest_month(history_df)
        return _add_global_features(filter_by_month(latest_df, month), span)

    def latest(self) -> DataFrame:
        """Return the rows for the latest month across all routes."""
        return (
            self.month(self.span.latest) if "rows" in vars(self) else self._latest_month
        )

    def future(self, target_month: dt.date | None = None) -> DataFrame:
        """Return the latest rows shifted to ``target_month``, which defaults to the next month.

        Only the date and calendar features are updated; lags and averages are carried forward.
        """
        target = (
            month_start(date_literal(target_month))
            if target_month
            else add_months("date", 1)
        )
        time_index = col("t") + month_number(target) - month_number()
        calendar_cols = {
            "date": target,
            "month": F.month(target),
            "quarter": quarter(target),
        }
        return self.latest().withColumns({**calendar_cols, "t": time_index})

    @cached_property
    def _all_months(self) -> tuple[DataFrame, PanelSpan]:
        return materialize_panel(self.route_features)

    @cached_property
    def _latest_month(self) -> DataFrame:
        return _add_global_features(*materialize_latest_month(self.route_features))


def _add_global_features(materialized_df: DataFrame, span: PanelSpan) -> DataFrame:
    return (
        add_peer_features(materialized_df, span.rows)
        .withColumns(calendar_features(span.first_year))
        .select(*FEATURE_PANEL_COLUMNS)
    )
