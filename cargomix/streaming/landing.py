"""Exactly-once ingestion of a feed with at-least-once delivery."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from cargomix.columns import MARKET_COLUMNS
from cargomix.operators.cleaning import (
    nan_to_null,
    rejection_reason,
    filter_valid_shipments,
)
from cargomix.sources.folders import Folder
from cargomix.streaming.runner import (
    FEED_SCHEMA,
    SHIPMENT_FIELDS,
    append_batch,
    read_batches,
    start_stream,
)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row only in the batch where it first appears. Requires update mode.

    ``dropDuplicates`` would send every duplicate of a row to the same task. Aggregating combines
    duplicates before the shuffle; a row is new if its first and latest batch times are equal.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class LandingStream:
    """Ingests deduplicated valid shipments and quarantines invalid rows, in separate streams.

    Duplicates match on ``shipment_id`` and the market columns, however far apart they arrive.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        shipments = nan_to_null(filter_valid_shipments(feed)).select(
            "shipment_id", *MARKET_COLUMNS
        )
        return self._append(deduplicate_stream(shipments), "shipments", every)

    def start_quarantine(
        self, feed: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        invalid_df = feed.withColumn("reason", rejection_reason()).filter(
            "reason IS NOT NULL"
        )
        return self._append(invalid_df, "quarantine", every)

    def read(self) -> DataFrame:
        return read_batches(self.folder / "shipments", SHIPMENT_FIELDS)

    def read_quarantine(self) -> DataFrame:
        return read_batches(self.folder / "quarantine", f"{FEED_SCHEMA}, reason string")

    def _append(
        self, rows: DataFrame, table_name: str, every: str | None
    ) -> StreamingQuery:
        append = partial(append_batch, self.folder / table_name)
        return start_stream(
            rows, self.folder / f"checkpoint-{table_name}", append, every
        )
