"""Shared helpers for reading shipment feeds and starting streaming queries."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cargomix.small_tables import create_small_df
from cargomix.sources.folders import Folder
from cargomix.sources.keyed_table import KeyedTable
from cargomix.sources.outputs import write_parquet
from cargomix.workspace import is_local, scratch_scope

SHIPMENT_FIELDS = (
    "shipment_id bigint, product string, origin_city string, destination_city string, date date, "
    "benchmark_actual_weight double, benchmark_chargeable_weight double, "
    "benchmark_revenue decimal(14,2)"
)
FEED_SCHEMA = f"{SHIPMENT_FIELDS}, received_at timestamp_ntz"

# Files beyond this byte limit are deferred to the next batch, to bound reprocessing on restart.
BATCH_BYTES = 256 << 30

# Late rows are never dropped, so state is never evicted and belongs on disk, not on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# These defaults are set on the session only during query startup, so starts must be serialized.
_START_LOCK = threading.Lock()


def landing_reader(spark: SparkSession) -> DataStreamReader:
    """Return a recursive file stream reader that accepts files of any modification time.

    By default Spark silently skips files more than a week older than the newest, which would drop
    backfilled files.
    """
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="3650000d")


def read_feed(
    spark: SparkSession, path: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Read the shipment Parquet files arriving under ``path`` as a stream.

    With ``batch_bytes=None``, files that arrive together are processed in the same batch.
    """
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return landing_reader(spark).options(**rate_limit).schema(FEED_SCHEMA).parquet(path)


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so a new query inherits them."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # Each partition's state store commits on every batch, so 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_stream(
    stream: DataFrame,
    checkpoint: Folder,
    on_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each batch of new or changed rows and its number to ``on_batch``.

    With a ``trigger_interval``, such as ``"5 minutes"``, the query keeps running; otherwise it
    processes the available data and stops. On restart, Spark replays the last batch under the same
    number, so ``on_batch`` must be idempotent. Batch numbers are scoped to their checkpoint, so a
    query whose checkpoint was lost or replaced fails before it modifies its tables.
    """

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        _require_same_stream(checkpoint)
        with scratch_scope():
            on_batch(batch, batch_no)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _START_LOCK, _state_defaults(stream.sparkSession):
        return writer.option("checkpointLocation", checkpoint.path).start()


def _require_same_stream(checkpoint: Folder) -> None:
    """Record the query ID next to the checkpoint on the first batch, and raise if it changes."""
    query_id = checkpoint.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    marker_dir = checkpoint.hidden_sibling("stream")
    if set(marker_dir.names()) - {query_id}:
        raise RuntimeError(
            f"the tables beside {checkpoint.path} were written from another checkpoint; "
            "restore that one, or start the stream in a new folder"
        )
    (marker_dir / query_id).create()


def batch_update_name(batch_no: int) -> str:
    return f"batch-{batch_no}"


def upsert_batch(table: KeyedTable, batch: DataFrame, batch_no: int) -> None:
    """Upsert the changed groups of a streaming aggregate."""
    if table.has(batch_update_name(batch_no)):
        # Already committed, but Spark's state only advances if the batch is computed.
        batch.write.format("noop").mode("append").save()
    else:
        table.upsert(batch_update_name(batch_no), batch)


def append_batch(folder: Folder, rows: DataFrame, batch_no: int) -> DataFrame:
    """Write a batch to an append-only table and read it back. A retry overwrites its partition."""
    return write_parquet(rows, (folder / f"batch={batch_no}").path)


def read_batches(folder: Folder, schema: str, before: int | None = None) -> DataFrame:
    """Read all batches written by ``append_batch``, or only those numbered below ``before``."""
    if not folder.names():
        return create_small_df(folder.spark, [], schema)
    rows = folder.spark.read.schema(schema).parquet(folder.path)
    return (rows if before is None else rows.filter(f"batch < {before}")).drop("batch")
