"""Trend job: read market files and write shares and trend classes as CSV."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cargomix.columns import TREND_PANEL_COLUMNS
from cargomix.jobs.intake import FileInput
from cargomix.operators.shares import (
    MARKET_SIZE,
    TREND_THRESHOLD,
    add_trends,
    add_weight_shares,
    materialize_panel,
)
from cargomix.sources.outputs import read_csv, format_month_column, write_csv

log = logging.getLogger(__name__)


def publish_trends(
    spark: SparkSession,
    files: FileInput,
    output_path: str,
    market_size: float = MARKET_SIZE,
    trend_threshold: float = TREND_THRESHOLD,
) -> DataFrame:
    """Write the share and trend table and return the written rows.

    An empty table is not written, which preserves the output of the last successful run.
    """
    trends_df = add_trends(
        add_weight_shares(files.roll_up(spark), market_size), trend_threshold
    )
    panel_df, date_range = materialize_panel(trends_df.select(*TREND_PANEL_COLUMNS))
    output_df = format_month_column(panel_df)
    if date_range.latest is None:
        log.warning(
            "%s holds no market that is large enough; nothing is written", files.path
        )
        return output_df
    write_csv(output_df, output_path)
    return read_csv(spark, output_path, output_df.schema)
