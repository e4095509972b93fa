"""Incremental, per-delivery updates of the stored roll-up and trend tables."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lead,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from cargomix.columns import (
    ACTUAL_WEIGHT,
    MARKET_KEY,
    MARKET_COLUMNS,
    PANEL_KEY,
    ROUTE_KEY,
    SERIES_KEY,
    TREND_PANEL_COLUMNS,
    build_schema_ddl,
)
from cargomix.functions.months import date_literal
from cargomix.functions.windows import series_window
from cargomix.operators.cleaning import measure_sum_exprs, roll_up
from cargomix.operators.features import add_leader_flag
from cargomix.operators.shares import (
    HISTORY_ROWS,
    MARKET_SIZE,
    TREND_THRESHOLD,
    add_trends,
    add_weight_shares,
)
from cargomix.sources.folders import Folder
from cargomix.sources.keyed_table import KeyedTable
from cargomix.workspace import materialize, materialize_with_metrics, scratch_scope

# Date of the sentinel row appended to each series. It cannot collide with a month start.
_MAX_DATE = dt.date.max
_PANEL_COLUMNS = (*TREND_PANEL_COLUMNS, "is_market_leader")


class RollupStore(KeyedTable):
    """The monthly roll-up of all merged deliveries, with no market size filter."""

    def __init__(self, folder: Folder):
        super().__init__(
            folder, build_schema_ddl(*MARKET_COLUMNS, "shipment_rows"), PANEL_KEY
        )

    def merge(self, delivery_id: str, shipments_df: DataFrame) -> None:
        """Merge a delivery, including late-arriving shipments, unless its ID was already merged.

        Reads only the affected months and writes only the aggregates that change.
        """
        if self.has(delivery_id):
            return
        if self.is_new():
            self.replace(delivery_id, roll_up(shipments_df))
            return
        with scratch_scope():
            delta_df, metrics = materialize_with_metrics(
                roll_up(shipments_df), "delivery", months=collect_set("date")
            )
            combined_df = self.read(
                delta_df.select(*PANEL_KEY), metrics["months"]
            ).unionByName(delta_df)
            row_count = F.sum("shipment_rows").alias("shipment_rows")
            self.upsert(
                delivery_id,
                combined_df.groupBy(*PANEL_KEY).agg(*measure_sum_exprs(), row_count),
            )

    def with_changes(self, delivery_id: str) -> DataFrame:
        """Return all rows with their ``change`` in a delivery: inserted, updated or unchanged."""
        changed_keys_df = self.changed_by(delivery_id).select(*PANEL_KEY)
        existing_df = self.read(
            changed_keys_df, self.months(delivery_id), before=delivery_id
        )
        change_type = when(col("shipment_rows").isNull(), "inserted").otherwise(
            "updated"
        )
        changes_df = changed_keys_df.join(existing_df, self.key, "left").select(
            *PANEL_KEY, change_type.alias("change")
        )
        return (
            self.read()
            .join(changes_df, self.key, "left")
            .fillna({"change": "unchanged"})
        )


class TrendStore:
    """Storage for the share and trend table, including leader flags, and its source roll-up.

    The roll-up retains small markets, since late-arriving rows can qualify them for the panel.

    A trend depends on the series' previous rows, which may be any number of months old. Each row
    therefore stores their shares in ``earlier_shares``, as does a sentinel row appended to each
    series. An update then never needs to read months before the earliest affected one.
    """

    def __init__(
        self,
        folder: Folder,
        market_size: float = MARKET_SIZE,
        trend_threshold: float = TREND_THRESHOLD,
    ):
        self.folder = folder
        self.market_size = market_size
        self.trend_threshold = trend_threshold
        self.rollup = RollupStore(folder / "rollup")
        schema = f"{build_schema_ddl(*_PANEL_COLUMNS)}, earlier_shares array<double>"
        self._panel = KeyedTable(folder / "panel", schema, PANEL_KEY)

    def read(self) -> DataFrame:
        """Return the current shares, trend classes and leader flags."""
        return self._panel.read(months=self._panel.months() - {_MAX_DATE}).select(
            *_PANEL_COLUMNS
        )

    def apply(self, delivery_id: str, shipments_df: DataFrame) -> None:
        """Apply a delivery to both tables. If interrupted, retry with the same ``delivery_id``."""
        self.rollup.merge(delivery_id, shipments_df)
        self.restate(delivery_id)

    def restate(self, update_id: str) -> None:
        """Recompute the markets affected by a roll-up update and write the changed rows.

        Shares and trends never depend on other routes or later months, so unaffected routes and
        each route's earlier months are left unchanged.
        """
        if self._panel.has(update_id):
            return
        if self._panel.is_new():
            self._panel.replace(
                update_id, self._with_trends(self._shares(self.rollup.read()))
            )
            return
        months = self.rollup.months(update_id)
        first_month = min(months, default=_MAX_DATE)
        markets_df = self.rollup.changed_by(update_id).select(*MARKET_KEY).distinct()
        routes_df = markets_df.groupBy(*ROUTE_KEY).agg(
            collect_set("date").alias("touched")
        )
        stored_df = self._panel.read(
            months={month for month in self._panel.months() if month >= first_month}
        )
        with scratch_scope():
            affected_df = stored_df.join(routes_df, list(ROUTE_KEY)).filter(
                "date >= array_min(touched)"
            )
            old_df = materialize(affected_df, "restated")
            shares_df = self._shares(self.rollup.read(markets_df, months))
            unchanged_shares_df = old_df.filter(
                "weight_share IS NOT NULL AND NOT array_contains(touched, date)"
            )
            for context_df in (unchanged_shares_df, _build_lookback_rows(old_df)):
                shares_df = shares_df.unionByName(context_df, allowMissingColumns=True)
            self._panel.replace(update_id, self._with_trends(shares_df), old_df)

    def change_log(self, update_id: str) -> DataFrame:
        """Return rows that an update inserted, deleted, or changed in weight, total or trend."""

        def select_for_diff(df: DataFrame, prefix: str) -> DataFrame:
            tracked_values = struct(ACTUAL_WEIGHT, "total_weight", "product_trend")
            return df.select(
                *PANEL_KEY,
                tracked_values.alias(prefix),
                col("weight_share").alias(f"{prefix}_share"),
                col("product_trend").alias(f"{prefix}_trend"),
            )

        def is_missing(prefix: str) -> Column:
            return col(f"{prefix}_trend").isNull()

        new_df = self._panel.changed_by(update_id).filter(
            col("date") < date_literal(_MAX_DATE)
        )
        months = self._panel.months(update_id) - {_MAX_DATE}
        old_df = self._panel.read(new_df.select(*PANEL_KEY), months, before=update_id)
        change_type = (
            when(is_missing("old"), "inserted")
            .when(is_missing("new"), "deleted")
            .when(col("old") != col("new"), "updated")
        )
        return (
            select_for_diff(new_df, "new")
            .join(select_for_diff(old_df, "old"), list(PANEL_KEY), "left")
            .withColumn("change", change_type)
            .filter("change IS NOT NULL")
            .select(
                *PANEL_KEY, "change", "old_share", "new_share", "old_trend", "new_trend"
            )
        )

    def _shares(self, rollup_df: DataFrame) -> DataFrame:
        return add_leader_flag(add_weight_shares(rollup_df, self.market_size))

    def _with_trends(self, shares_df: DataFrame) -> DataFrame:
        """Add trends, drop the lookback rows and append a sentinel row to each series."""
        window = series_window()

        def collect_recent_shares(end_offset: int) -> Column:
            frame = window.rowsBetween(end_offset - HISTORY_ROWS + 1, end_offset)
            return collect_list("weight_share").over(frame)

        trends_df = add_trends(shares_df, self.trend_threshold).withColumns(
            {
                "before": collect_recent_shares(-1),
                "so_far": collect_recent_shares(0),
                "next": lead("date").over(window),
            }
        )
        value_columns = [name for name in _PANEL_COLUMNS if name not in PANEL_KEY]
        data_row = struct("date", *value_columns, col("before").alias("earlier_shares"))
        sentinel_row = struct(
            date_literal(_MAX_DATE).alias("date"),
            *(lit(None).alias(name) for name in value_columns),
            col("so_far").alias("earlier_shares"),
        )
        is_data_row = col("total_weight").isNotNull()
        is_last = col("next").isNull()
        output_rows = array(when(is_data_row, data_row), when(is_last, sentinel_row))
        return trends_df.select(*SERIES_KEY, inline(output_rows)).dropna(subset="date")


def _build_lookback_rows(stored_df: DataFrame) -> DataFrame:
    """Explode each series' first ``earlier_shares`` into rows dated before any real month."""
    history_df = stored_df.groupBy(*SERIES_KEY).agg(
        min_by("earlier_shares", "date").alias("shares")
    )
    exploded_df = history_df.select(
        *SERIES_KEY, posexplode("shares").alias("place", "weight_share")
    )
    return exploded_df.withColumn("date", expr("date_add(DATE '0000-01-01', place)"))
