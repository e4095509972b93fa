"""Product shares, trends and forecasts for cargo routes."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from importlib import import_module
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cargomix.jobs import configured_runs, next_month
from cargomix.jobs.deliveries import TrendStore
from cargomix.jobs.forecast import run_forecast
from cargomix.jobs.intake import FileInput
from cargomix.jobs.settings_file import FileRunConfig, parse_settings
from cargomix.jobs.trends import publish_trends
from cargomix.models.storage import load_forecaster, save_forecaster
from cargomix.operators.shares import MARKET_SIZE, TREND_THRESHOLD
from cargomix.session import build_session
from cargomix.settings import ForecastSettings, SettingsError
from cargomix.sources.folders import Folder
from cargomix.sources.market_files import MarketFiles
from cargomix.sources.outputs import write_parquet
from cargomix.streaming.panels import TrendStream
from cargomix.streaming.runner import read_feed
from cargomix.workspace import materialize

log = logging.getLogger(__name__)


def load_settings(path: str) -> ForecastSettings:
    """Read forecast settings from a TOML, JSON or YAML file. YAML requires PyYAML."""
    return ForecastSettings.from_mapping(
        parse_settings(Path(path).read_text("utf-8"), path)
    )


def _parse_settings_argument(path: str) -> ForecastSettings:
    try:
        return load_settings(path)
    except (OSError, SettingsError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_query_argument(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"cargomix.plans.{module_name}"), function_name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name!r}") from error


def _build_file_input(args: argparse.Namespace) -> FileInput:
    return FileInput(args.input, args.quarantine, args.strict, args.date_format)


def _validate(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Validate market files, and fail if any is invalid or all are empty."""
    files = MarketFiles.read(spark, args.input, date_format=args.date_format)
    report_df = materialize(files.report(), "report")
    invalid_df = report_df.filter("status != 'ok'")
    invalid_df.orderBy("file_id").show(args.rows, truncate=False)
    return invalid_df.isEmpty() and not report_df.isEmpty()


def _publish_trends(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish the shares and trend classes of market files as CSV."""
    thresholds = args.market_size, args.trend_threshold
    return not publish_trends(
        spark, _build_file_input(args), args.output, *thresholds
    ).isEmpty()


def _run_forecast(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish a forecast and report using the options and paths in a settings file."""
    try:
        run_config = FileRunConfig.load(spark, args.file)
    except SettingsError as error:
        log.error("%s", error)
        return False
    return not run_config.carry_out().is_empty


def _run_forecast_batch(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish a forecast for each run in a settings table, and fail if any is missing or empty."""
    runs = configured_runs.validate_runs(
        spark.read.parquet(args.table), args.learners.models
    )
    files = _build_file_input(args)
    sources = {"local": files, "gcs": replace(files, path=args.input_uri or args.input)}
    forecasts = configured_runs.carry_out(runs, sources, Folder(spark, args.output))
    return all(run in forecasts and not forecasts[run].is_empty for run in runs)


def _forecast(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish each route's predicted leader, or all its products, for the target month as CSV."""
    forecast = run_forecast(
        spark, _build_file_input(args), args.output, args.settings, args.all_products
    )
    if args.report and not forecast.is_empty:
        forecast.publish_report(args.report)
    return not forecast.is_empty


def _forecast_next_month(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Train one-month-ahead models and publish all predicted shares for next month."""
    rollup_df = _build_file_input(args).roll_up(spark)
    return not next_month.forecast_next_month(
        rollup_df, args.settings, args.output
    ).isEmpty()


def _train(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Fit the scaler and the linear next-month model, and save them."""
    forecaster = next_month.train_forecaster(
        _build_file_input(args).roll_up(spark), args.settings
    )
    if forecaster is None:
        log.error("no route has two months in a row, so there is nothing to train on")
        return False
    save_forecaster(spark, forecaster, args.model)
    return True


def _score(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish all predicted shares for next month using a saved model."""
    forecaster = load_forecaster(spark, args.model)
    rollup_df = _build_file_input(args).roll_up(spark)
    return not next_month.apply_forecaster(
        rollup_df, forecaster, args.settings, args.output
    ).isEmpty()


def _merge_delivery(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Idempotently merge a Parquet delivery of shipments into the stored trend table."""
    store = TrendStore(
        Folder(spark, args.store), args.market_size, args.trend_threshold
    )
    store.apply(args.name, spark.read.parquet(args.input))
    store.change_log(args.name).groupBy("change").count().show()
    return True


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Update the stored trend table as Parquet shipment files arrive."""
    job = TrendStream(Folder(spark, args.store), args.market_size, args.trend_threshold)
    job.start(read_feed(spark, args.input), args.every).awaitTermination()
    return True


def _run_query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a predefined query on a folder of Parquet tables."""
    result_df = args.query(spark, args.input)
    if args.save:
        result_df = write_parquet(result_df, args.save)
    result_df.show(args.rows, truncate=False)
    return True


_OPTIONS: dict[str, dict[str, Any]] = {
    "query": {
        "type": _parse_query_argument,
        "help": "module and name, such as reports.service_gaps",
    },
    "file": {"help": "path or URI of a TOML, JSON or YAML settings file"},
    "table": {"help": "Parquet table with one row of settings for each run"},
    "--input-uri": {"help": "where runs with the source gcs read, if not at --input"},
    "--learners": {
        "type": _parse_settings_argument,
        "default": ForecastSettings(),
        "help": "settings file whose model settings all runs share",
    },
    "--all-products": {
        "action": "store_true",
        "help": "publish every product, not only leaders",
    },
    "--input": {"required": True, "help": "path or URI to read"},
    "--output": {
        "required": True,
        "help": "folder for the CSV; an earlier output is replaced",
    },
    "--settings": {
        "required": True,
        "type": _parse_settings_argument,
        "help": "TOML, JSON or YAML file",
    },
    "--report": {
        "help": "folder for the metrics, feature importances and boosting curve"
    },
    "--quarantine": {"help": "folder for malformed lines"},
    "--strict": {"action": "store_true", "help": "fail on a malformed line"},
    "--date-format": {
        "help": "pattern of dates that are not in ISO form, such as dd/MM/yyyy"
    },
    "--market-size": {
        "type": float,
        "default": MARKET_SIZE,
        "help": "weight a market must exceed",
    },
    "--trend-threshold": {
        "type": float,
        "default": TREND_THRESHOLD,
        "help": "largest stable change",
    },
    "--model": {"required": True, "help": "folder of the saved model"},
    "--store": {"required": True, "help": "folder of the stored tables"},
    "--name": {
        "required": True,
        "help": "identifies the delivery, so that a repeat is skipped",
    },
    "--every": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--save": {"help": "folder for the whole result, as Parquet"},
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
}

_FILE_OPTIONS = ("--input", "--quarantine", "--strict", "--date-format")
_THRESHOLD_OPTIONS = ("--market-size", "--trend-threshold")
_COMMANDS = {
    "validate": (_validate, "--input", "--date-format", "--rows"),
    "trends": (_publish_trends, *_FILE_OPTIONS, *_THRESHOLD_OPTIONS, "--output"),
    "run": (_run_forecast, "file"),
    "runs": (
        _run_forecast_batch,
        "table",
        *_FILE_OPTIONS,
        "--input-uri",
        "--learners",
        "--output",
    ),
    "forecast": (
        _forecast,
        *_FILE_OPTIONS,
        "--settings",
        "--output",
        "--all-products",
        "--report",
    ),
    "next-month": (_forecast_next_month, *_FILE_OPTIONS, "--settings", "--output"),
    "train": (_train, *_FILE_OPTIONS, "--settings", "--model"),
    "score": (_score, *_FILE_OPTIONS, "--settings", "--model", "--output"),
    "deliver": (_merge_delivery, "--input", "--name", "--store", *_THRESHOLD_OPTIONS),
    "stream": (_run_stream, "--input", "--store", "--every", *_THRESHOLD_OPTIONS),
    "query": (_run_query, "query", "--input", "--save", "--rows"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if validation fails or there is nothing to publish."""
    parser = argparse.ArgumentParser(prog="cargomix", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cargomix").setLevel(logging.INFO)
    return (
        0
        if args.action(SparkSession.getActiveSession() or build_session(), args)
        else 1
    )
