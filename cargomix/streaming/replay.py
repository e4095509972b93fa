"""Backfill streaming jobs by replaying historical data one delivery at a time."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cargomix.sources.folders import Folder
from cargomix.sources.line_archive import restore_files
from cargomix.streaming.runner import BATCH_BYTES, FEED_SCHEMA, read_feed
from cargomix.workspace import create_scratch_folder, scratch_scope

DELIVERIES = 3


def replay_shipments(
    shipments: DataFrame,
    *jobs: Callable[[DataFrame], StreamingQuery],
    num_deliveries: int = DELIVERIES,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Replay ``shipments`` to ``jobs`` in arrival order, split into equal ranges of whole days."""
    spark = shipments.sparkSession
    epoch_day = unix_date(col("received_at").cast("date"))
    min_day, max_day = shipments.agg(F.min(epoch_day), F.max(epoch_day)).first()
    if min_day is None:
        return
    delivery_no = floor(
        (epoch_day - min_day) * num_deliveries / (max_day - min_day + 1)
    )
    with scratch_scope():
        staging_dir = create_scratch_folder(spark, "deliveries")
        feed = shipments.to(StructType.fromDDL(FEED_SCHEMA)).withColumn(
            "delivery", delivery_no
        )
        feed.write.mode("append").partitionBy("delivery").parquet(staging_dir.path)
        _replay_deliveries(
            staging_dir,
            lambda path: [job(read_feed(spark, path, batch_bytes)) for job in jobs],
        )


def replay_extracts(
    archive: DataFrame,
    job: Callable[[str], StreamingQuery],
    num_deliveries: int = DELIVERIES,
) -> None:
    """Replay archived extracts in groups through a landing folder, passing its path to ``job``."""
    with scratch_scope():
        deliveries_df = archive.withColumn(
            "delivery", pmod("file_id", lit(num_deliveries))
        )
        _replay_deliveries(
            restore_files(deliveries_df, group_by=("delivery",)),
            lambda path: [job(path)],
        )


def _replay_deliveries(
    staging_dir: Folder, start_queries: Callable[[str], list[StreamingQuery]]
) -> None:
    """Move deliveries to the landing folder in order, resuming and draining streams after each."""
    landing_dir = create_scratch_folder(staging_dir.spark, "landing")
    prefix = "delivery="
    partition_names = [name for name in staging_dir.names() if name.startswith(prefix)]
    for name in sorted(
        partition_names, key=lambda name: int(name.removeprefix(prefix))
    ):
        (staging_dir / name).move_to(landing_dir / name)
        queries = start_queries(landing_dir.path)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
