"""Queries on market extracts. Archived lines are restored to text files before being read."""

from pyspark.sql import DataFrame, SparkSession

from cargomix.jobs.trends import publish_trends
from cargomix.plans import inputs
from cargomix.sources.line_archive import open_archive
from cargomix.sources.market_files import MarketFiles
from cargomix.sources.outputs import write_parquet
from cargomix.sources.tables import read_table


def _open_market_files(spark: SparkSession, data_dir: str) -> MarketFiles:
    return open_archive(read_table(spark, data_dir, "market_lines"))


def read_market_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all extracts into typed rows, regardless of column order."""
    return _open_market_files(spark, data_dir).rows()


def quarantine_market_lines(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write malformed lines and their rejection reasons to a quarantine folder and return them."""
    output_path = output_path or inputs.default_output(
        spark, data_dir, "malformed_lines"
    )
    return write_parquet(_open_market_files(spark, data_dir).malformed(), output_path)


def validate_market_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status of each extract, for review before a run."""
    return _open_market_files(spark, data_dir).report()


def share_trends_from_files(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run the trend job and return the published CSV as a DataFrame."""
    output_path = output_path or inputs.default_output(spark, data_dir, "share_trends")
    return publish_trends(
        spark, inputs.extracts(spark, data_dir, output_path), output_path
    )
