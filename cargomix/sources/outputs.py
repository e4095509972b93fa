"""Publish outputs as folders of CSV or Parquet files that each run replaces.

Each output is written to a sibling staging folder and moved into place only when complete, so a
failed run leaves the last successful output readable. The previous version is kept in
``.<folder>.replaced`` for rollback until a retention policy removes it.
"""

import datetime as dt
import logging
import threading
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cargomix.functions.months import format_month
from cargomix.sources.folders import Folder

log = logging.getLogger(__name__)

# RFC 4180 quoting, with whitespace preserved.
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Part file names include the library name to distinguish previous outputs from unrelated data.
_PART_NAME = "part-cargomix"
_COMMIT_FILES = ("_SUCCESS", "_temporary", ".spark-staging")
# Moving a folder onto an existing one nests it, so swaps must be serialized across threads.
_SWAP_LOCK = threading.Lock()


def _publish(
    spark: SparkSession, writers: Mapping[str, DataFrameWriter], file_format: str
) -> None:
    """Stage all outputs first, then swap each one into its target path."""
    version = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    targets = [Folder(spark, path) for path in writers]
    for target in targets:
        _require_managed_output(target, f".{file_format}")
    staging_dirs = [target.hidden_sibling(version) for target in targets]
    try:
        for staging_dir, writer in zip(staging_dirs, writers.values(), strict=True):
            writer.option("mapreduce.output.basename", _PART_NAME).save(
                staging_dir.path, file_format
            )
        with _SWAP_LOCK:
            for staging_dir, target in zip(staging_dirs, targets, strict=True):
                _replace_output(staging_dir, target, version)
                log.info("published %s", target.path)
    finally:
        for fs, hadoop_path in (staging_dir.resolve() for staging_dir in staging_dirs):
            fs.delete(hadoop_path, True)


def _require_managed_output(folder: Folder, suffix: str) -> None:
    """Raise if the folder contains anything but this library's complete or partial output."""
    for name in folder.names():
        is_managed_part = name.startswith(_PART_NAME) and name.endswith(suffix)
        if not (is_managed_part or name.startswith(_COMMIT_FILES)):
            raise FileExistsError(
                f"{folder.path} holds {name!r}, which is no earlier output"
            )


def _replace_output(staging_dir: Folder, target: Folder, version: str) -> None:
    if not target.exists():
        staging_dir.move_to(target)
        return
    backup_dir = target.hidden_sibling("replaced").create() / version
    target.move_to(backup_dir)
    try:
        staging_dir.move_to(target)
    except Exception:
        backup_dir.move_to(target)
        raise


def format_month_column(df: DataFrame) -> DataFrame:
    """Format ``date`` as ``YYYY-MM``, the month format used in published outputs."""
    return df.withColumn("date", format_month())


def write_csv(df: DataFrame, path: str, order_by: tuple[str, ...] = ()) -> None:
    """Write CSV part files with a header; ``_SUCCESS`` marks a complete output.

    The format is lossless: null is an empty field, an empty string is ``""`` and doubles keep full
    precision. With ``order_by``, rows are sorted across the part files in file name order.
    """
    write_csv_tables({path: df.orderBy(*order_by) if order_by else df})


def write_csv_tables(tables: Mapping[str, DataFrame]) -> None:
    """Write tables keyed by path, as in ``write_csv``. If any write fails, none is replaced."""
    writers = {path: df.write.options(**_CSV_FORMAT) for path, df in tables.items()}
    _publish(next(iter(tables.values())).sparkSession, writers, "csv")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an output written by ``write_csv``."""
    # Use a null sentinel that never occurs, or Spark also reads quoted empty strings as null.
    reader = spark.read.options(
        **_CSV_FORMAT, nullValue="\0null\0", multiLine=True, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write or replace a Parquet table and return a DataFrame that reads from it."""
    _publish(df.sparkSession, {path: df.write}, "parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)
