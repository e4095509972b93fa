"""Alerts for when a route-month first exceeds the market size threshold for analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, expr, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from cargomix.columns import ACTUAL_WEIGHT, MARKET_KEY, build_schema_ddl
from cargomix.functions.numbers import coalesce_zero, total
from cargomix.operators.cleaning import clean
from cargomix.operators.ranking import top_n_per_group
from cargomix.operators.shares import MARKET_SIZE
from cargomix.sources.folders import Folder
from cargomix.sources.keyed_table import KeyedTable
from cargomix.streaming.runner import (
    append_batch,
    read_batches,
    start_stream,
    batch_update_name,
)
from cargomix.workspace import materialize, materialize_with_metrics

_ALERT_SCHEMA = f"{build_schema_ddl(*MARKET_KEY)}, qualified_at timestamp_ntz, weight_then double, rows_then bigint"
_RUNNING_SCHEMA = (
    f"{build_schema_ddl(*MARKET_KEY)}, weight double, rows bigint, is_alerted boolean"
)


def find_first_threshold_crossings(
    arrivals: DataFrame, prior_totals: DataFrame, market_size: float
) -> DataFrame:
    """Find the first ``received_at`` at which each route-month's weight exceeds ``market_size``.

    ``arrivals`` has ``weight`` and ``rows`` per route-month and timestamp. ``prior_totals`` has the
    earlier totals per route-month, plus ``is_alerted``. The running sum is computed by minute
    first, then by arrival only within the minutes that could contain the crossing. This avoids
    the skew of sending all arrivals for a high-volume route to one task.
    """
    epoch_minute = expr(
        "unix_date(date(received_at)) * 1440L + hour(received_at) * 60 + minute(received_at)"
    )
    arrivals_with_minute = arrivals.withColumn("minute", epoch_minute)
    minute_totals = arrivals_with_minute.groupBy(*MARKET_KEY, "minute").agg(
        F.sum("weight").alias("minute_weight"),
        F.sum("rows").alias("minute_rows"),
        F.sum(greatest("weight", lit(0.0))).alias("largest_gain"),
    )
    market_window = Window.partitionBy(*MARKET_KEY).orderBy("minute")

    def opening_total(col_name: str) -> Column:
        preceding_window = market_window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce_zero(col_name) + coalesce_zero(
            F.sum(f"minute_{col_name}").over(preceding_window)
        )

    candidate_minutes = (
        minute_totals.join(prior_totals, list(MARKET_KEY), "left")
        .filter("is_alerted IS NOT TRUE")
        .withColumns(
            {
                "opening_weight": opening_total("weight"),
                "opening_rows": opening_total("rows"),
            }
        )
        .withColumn("highest_opening", F.max("opening_weight").over(market_window))
        .filter(col("highest_opening") <= market_size)
        .filter(col("opening_weight") + col("largest_gain") > market_size)
        .select(*MARKET_KEY, "minute", "opening_weight", "opening_rows")
    )

    minute_window = Window.partitionBy(*MARKET_KEY, "minute").orderBy("received_at")
    running_totals = arrivals_with_minute.join(
        candidate_minutes, [*MARKET_KEY, "minute"]
    ).select(
        *MARKET_KEY,
        col("received_at").alias("qualified_at"),
        (col("opening_weight") + F.sum("weight").over(minute_window)).alias(
            "weight_then"
        ),
        (col("opening_rows") + F.sum("rows").over(minute_window)).alias("rows_then"),
    )
    above_threshold = running_totals.filter(col("weight_then") > market_size)
    return top_n_per_group(
        above_threshold, MARKET_KEY, ["qualified_at"], 1, "place"
    ).drop("place")


class MarketSizeAlertStream:
    """Appends one alert per route-month, never retracted even if credit notes lower the weight.

    Batches must arrive in ``received_at`` order, with equal timestamps in the same batch, so read
    the feed with ``batch_bytes=None``.
    """

    def __init__(self, folder: Folder, market_size: float = MARKET_SIZE):
        self.folder = folder
        self.market_size = market_size
        self._running = KeyedTable(folder / "running", _RUNNING_SCHEMA, MARKET_KEY)

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        weights = clean(feed).select(*MARKET_KEY, "received_at", ACTUAL_WEIGHT)
        return start_stream(weights, self.folder / "checkpoint", self._on_batch, every)

    def read(self) -> DataFrame:
        return read_batches(self.folder / "alerts", _ALERT_SCHEMA)

    def _on_batch(self, batch: DataFrame, batch_no: int) -> None:
        # Running totals are written last, so if they are committed, the batch's alerts are too.
        if self._running.has(batch_update_name(batch_no)):
            return
        arrivals, metrics = materialize_with_metrics(
            batch.groupBy(*MARKET_KEY, "received_at").agg(
                total(ACTUAL_WEIGHT).alias("weight"), count("*").alias("rows")
            ),
            "arrivals",
            months=collect_set("date"),
        )
        affected_markets = arrivals.select(*MARKET_KEY).distinct()
        prior_totals = materialize(
            self._running.read(affected_markets, metrics["months"]), "running"
        )
        crossings = find_first_threshold_crossings(
            arrivals, prior_totals, self.market_size
        )
        alerts = append_batch(self.folder / "alerts", crossings, batch_no)

        combined_df = prior_totals
        for df in (arrivals, alerts.select(*MARKET_KEY, lit(True).alias("is_alerted"))):
            combined_df = combined_df.unionByName(df, allowMissingColumns=True)
        totals = combined_df.groupBy(*MARKET_KEY).agg(
            F.sum("weight").alias("weight"),
            F.sum("rows").alias("rows"),
            (count_if("is_alerted") > 0).alias("is_alerted"),
        )
        self._running.upsert(batch_update_name(batch_no), totals)
