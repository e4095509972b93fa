"""Streaming aggregations that maintain monthly totals.

There is no watermark, since late shipments must always be counted. State is one row per group,
and partial aggregation before the shuffle keeps high-volume routes from causing skew.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count_if, date_add, when
from pyspark.sql.streaming import StreamingQuery

from cargomix.columns import (
    ACTUAL_WEIGHT,
    MARKET_KEY,
    MARKET_COLUMNS,
    PANEL_KEY,
    ROUTE_KEY,
    build_schema_ddl,
)
from cargomix.functions.months import DAYS_UNTIL_CLOSE, month_start
from cargomix.functions.numbers import total
from cargomix.operators.cleaning import roll_up, filter_valid_shipments
from cargomix.operators.shares import MARKET_SIZE
from cargomix.sources.folders import Folder
from cargomix.sources.keyed_table import KeyedTable
from cargomix.streaming.runner import start_stream, upsert_batch


class RollupStream:
    """Maintains the monthly roll-up, including the latest ``received_at`` for each group."""

    def __init__(self, folder: Folder):
        self.folder = folder
        schema = f"{build_schema_ddl(*MARKET_COLUMNS, 'shipment_rows')}, last_received_at timestamp_ntz"
        self._table = KeyedTable(folder / "rollup", schema, PANEL_KEY)

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        totals = roll_up(feed, F.max("received_at").alias("last_received_at"))
        upsert = partial(upsert_batch, self._table)
        return start_stream(totals, self.folder / "checkpoint", upsert, every)

    def read(self) -> DataFrame:
        return self._table.read()


class MonthCloseStream:
    """Tracks the row count and weight each route-month received before and after month close."""

    def __init__(self, folder: Folder, days_until_close: int = DAYS_UNTIL_CLOSE):
        self.folder = folder
        self.days_until_close = days_until_close
        totals_ddl = "on_time_rows bigint, late_rows bigint, on_time_weight double, late_weight double"
        self._table = KeyedTable(
            folder / "months",
            f"{build_schema_ddl(*MARKET_KEY)}, {totals_ddl}",
            MARKET_KEY,
        )

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        close_date = date_add(add_months(month_start(), 1), self.days_until_close)
        is_on_time = col("on_time")
        weight = col(ACTUAL_WEIGHT)
        totals = (
            filter_valid_shipments(feed)
            .withColumn("on_time", col("received_at").cast("date") < close_date)
            .groupBy(*ROUTE_KEY, month_start().alias("date"))
            .agg(
                count_if(is_on_time).alias("on_time_rows"),
                count_if(~is_on_time).alias("late_rows"),
                total(when(is_on_time, weight)).alias("on_time_weight"),
                total(when(~is_on_time, weight)).alias("late_weight"),
            )
        )
        upsert = partial(upsert_batch, self._table)
        return start_stream(totals, self.folder / "checkpoint", upsert, every)

    def read(self, market_size: float = MARKET_SIZE) -> DataFrame:
        """Return route-month totals, flagging weight above ``market_size`` at close and now."""
        on_time_weight = col("on_time_weight")
        return self._table.read().withColumns(
            {
                "in_panel_at_close": on_time_weight > market_size,
                "in_panel_now": on_time_weight + col("late_weight") > market_size,
            }
        )
