"""Backfills: each query replays stored history through a streaming job and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from cargomix.models.base import BOOSTED_TREES
from cargomix.models.storage import load_tree_models
from cargomix.plans import inputs
from cargomix.sources.line_archive import archived_file_id
from cargomix.sources.tables import read_table
from cargomix.streaming.alerts import MarketSizeAlertStream
from cargomix.streaming.extracts import ExtractStream
from cargomix.streaming.landing import LandingStream
from cargomix.streaming.panels import ForecastStream, TrendStream
from cargomix.streaming.replay import replay_extracts, replay_shipments
from cargomix.streaming.totals import MonthCloseStream, RollupStream
from cargomix.workspace import create_unique_folder


def stream_market_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all extract files and return the resulting weight shares."""
    job = ExtractStream(
        create_unique_folder(spark, "extract-stream"), file_id=archived_file_id()
    )
    replay_extracts(read_table(spark, data_dir, "market_lines"), job.start)
    return job.read()


def stream_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the shipment stream into the monthly roll-up."""
    job = RollupStream(create_unique_folder(spark, "rollup-stream"))
    replay_shipments(inputs.shipments(spark, data_dir), job.start)
    return job.read()


def stream_share_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shares, trends and leaders after replaying the history and the next delivery."""
    job = TrendStream(create_unique_folder(spark, "trend-stream"))
    replay_shipments(inputs.all_shipments(spark, data_dir), job.start)
    return job.read()


def stream_distinct_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's valid shipments, deduplicated."""
    job = LandingStream(create_unique_folder(spark, "landing-stream"))
    replay_shipments(
        inputs.all_shipments(spark, data_dir), job.start, job.start_quarantine
    )
    return job.read()


def stream_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each route-month's completeness at close and the impact of late-arriving rows."""
    job = MonthCloseStream(create_unique_folder(spark, "close-stream"))
    replay_shipments(inputs.shipments(spark, data_dir), job.start)
    return job.read()


def stream_market_size_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each route-month first exceeded the market size threshold."""
    job = MarketSizeAlertStream(create_unique_folder(spark, "alert-stream"))
    replay_shipments(inputs.shipments(spark, data_dir), job.start, batch_bytes=None)
    return job.read()


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaders predicted by the stored boosted-tree model after the final micro-batch."""
    model = load_tree_models(read_table(spark, data_dir, "tree_nodes"))[BOOSTED_TREES]
    job = ForecastStream(create_unique_folder(spark, "forecast-stream"), model)
    replay_shipments(inputs.all_shipments(spark, data_dir), job.start)
    return job.read()
