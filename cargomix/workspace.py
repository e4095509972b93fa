"""Materialize intermediate DataFrames in the cluster's shared storage.

A result that is read by multiple passes is written once as Parquet under ``spark.checkpoint.dir``.
Unlike a cached DataFrame, it survives executor loss, uses no executor memory afterwards, and
lets downstream reads prune columns and monthly partitions.
"""

import io
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cargomix.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list | None] = ContextVar("scratch_scope", default=None)
_shipped_to = WeakSet()
_shipping = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cargomix-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_unique_folder(spark: SparkSession, label: str) -> Folder:
    """Create a uniquely named folder in shared storage that outlives the application."""
    return (get_shared_folder(spark) / f"cargomix-{label}-{uuid.uuid4().hex}").create()


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a folder that is deleted when the active ``scratch_scope`` or application exits."""
    folder = create_unique_folder(spark, label)
    file_system, hadoop_path = folder.resolve()
    scoped_folders = _scope.get()
    if scoped_folders is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scoped_folders.append((file_system, hadoop_path))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running streams don't accumulate them."""
    scoped_folders = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for file_system, hadoop_path in scoped_folders:
            file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, label: str, by_month: bool = False) -> DataFrame:
    """Write ``df`` to Parquet and read it back, computing it once and truncating its lineage.

    With ``by_month``, the output is partitioned by ``date`` to enable partition pruning.
    """
    folder = create_scratch_folder(df.sparkSession, label)
    df.write.mode("append").parquet(
        folder.path, partitionBy="date" if by_month else None
    )
    stored_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    return stored_df.select(*df.columns) if by_month else stored_df


def materialize_with_metrics(
    df: DataFrame, label: str, by_month: bool = False, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the aggregate expressions in ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df, label, by_month), observation.get


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage for iterative training, preserving partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_folder(df.sparkSession).path)
    return df.checkpoint()


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors so tasks can import it even if it is not installed."""
    pkg_dir = Path(__file__).parent
    with _shipping:
        # If the package is not a directory, it came from an archive that Spark already shipped.
        if spark.sparkContext in _shipped_to or not pkg_dir.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module in pkg_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(pkg_dir.parent).as_posix(), module.read_bytes()
                )
        folder = create_unique_folder(spark, "library")
        file_system, hadoop_path = folder.resolve()
        file_system.deleteOnExit(hadoop_path)
        zip_path = folder / f"{hadoop_path.getName()}.zip"
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.uri())
        _shipped_to.add(spark.sparkContext)
