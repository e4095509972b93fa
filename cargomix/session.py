"""SparkSession builder with defaults tuned for this library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "cargomix",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``.

    The library works with any session; this is only a convenience for scripts.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Panel rows compress well but are costly to window and score: keep small shuffles parallel.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        # One feature run generates more classes than the default codegen cache size of 100.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=dict(config or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()
