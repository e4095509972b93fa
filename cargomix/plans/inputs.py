"""Shared helpers that load and prepare query inputs from a directory of tables."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cargomix.jobs.intake import FileInput
from cargomix.operators.feature_panel import FeaturePanel
from cargomix.operators.scaling import DomainScaler
from cargomix.operators.shares import build_share_panel, build_trend_panel
from cargomix.operators.training_tables import build_model_input
from cargomix.settings import ForecastSettings
from cargomix.sources.folders import Folder
from cargomix.sources.line_archive import restore_files
from cargomix.sources.tables import read_table
from cargomix.workspace import get_shared_folder

# Settings for the regular monthly run. Queries use its split dates and target month.
MONTHLY_RUN = ForecastSettings(scaling="domain")


def shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipments")


def all_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of historical shipments and the next batch."""
    return read_table(spark, data_dir, "shipments", "next_shipments")


def default_output(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a query's default output path, derived deterministically from the input directory."""
    source_uri = Folder(spark, str(data_dir)).uri()
    source_id = f"{source_uri.rpartition('/')[2]}-{hashlib.sha256(source_uri.encode()).hexdigest()[:8]}"
    return (get_shared_folder(spark) / "cargomix-output" / source_id / name).path


def extracts(spark: SparkSession, data_dir: str, output_path: str) -> FileInput:
    """Restore archived extracts to text files, with a quarantine path next to ``output_path``."""
    restored_folder = restore_files(read_table(spark, data_dir, "market_lines"))
    return FileInput(restored_folder.path, f"{output_path.rstrip('/')}-quarantine")


def shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_share_panel(shipments(spark, data_dir))


def trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_trend_panel(shipments(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> FeaturePanel:
    return FeaturePanel.from_shipments(shipments(spark, data_dir))


def future(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(spark, data_dir).future(MONTHLY_RUN.target_month)


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_model_input(
        DomainScaler().fit_transform(features(spark, data_dir).rows)
    )
