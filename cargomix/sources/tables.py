"""Read Parquet tables stored in a common directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder. Multiple tables are unioned."""
    return spark.read.parquet(
        *(f"{str(data_dir).rstrip('/')}/{name}.parquet" for name in names)
    )
