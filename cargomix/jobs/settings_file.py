"""An end-to-end forecast run configured by one settings file, including input and output paths."""

import json
import logging
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from importlib import import_module
from pathlib import PurePosixPath
from typing import Any, Self

from pyspark.sql import SparkSession

from cargomix.jobs.configured_runs import DEFAULT_SOURCE
from cargomix.jobs.forecast import Forecast, run_forecast
from cargomix.jobs.intake import FileInput
from cargomix.settings import (
    SETTING_NAMES,
    ForecastSettings,
    SettingsError,
    require_choice,
)
from cargomix.sources.folders import Folder
from cargomix.sources.outputs import write_csv_tables

log = logging.getLogger(__name__)

# Each source has its own input path key, so one file can define both and switch between them.
INPUT_SETTINGS = {"local": "input_path", "gcs": "input_uri"}
LEADERS, ALL_PRODUCTS = "leaders", "all_products"


def parse_settings(text: str, path: str) -> dict[str, Any]:
    """Parse TOML, JSON or YAML (requires PyYAML), based on the file extension of ``path``."""
    suffix = PurePosixPath(path).suffix
    if suffix in (".yml", ".yaml"):
        parse = import_module("yaml").safe_load
    else:
        parse = json.loads if suffix == ".json" else tomllib.loads
    try:
        config = dict(parse(text))
    except (TypeError, ValueError) as error:
        raise SettingsError(f"{path} holds no settings: {error}") from error
    if unknown_keys := sorted(set(config) - set(SETTING_NAMES)):
        log.warning(
            "%s has settings that are ignored: %s", path, ", ".join(unknown_keys)
        )
    return config


@dataclass(frozen=True)
class FileRunConfig:
    """Configuration of a run that writes ``forecast`` and ``report`` CSV folders to ``output``."""

    files: FileInput
    output: Folder
    settings: ForecastSettings
    all_products: bool = False

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load and validate the settings file at a path or URI before any market data is read."""
        settings_file = Folder(spark, path)
        if not settings_file.exists():
            raise SettingsError(f"there is no settings file at {path}")
        config = parse_settings(settings_file.read_text(), path)
        source = str(config.get("data_source") or DEFAULT_SOURCE).lower()
        publish_mode = config.get("publish", LEADERS)
        require_choice("data_source", source, INPUT_SETTINGS)
        require_choice("publish", publish_mode, (LEADERS, ALL_PRODUCTS))
        output = Folder(spark, _get_path_setting(config, "output_path"))
        files = FileInput(
            _get_path_setting(config, INPUT_SETTINGS[source]),
            config.get("quarantine_path"),
            config.get("strict", False),
            config.get("date_format"),
        )
        return cls(
            files,
            output,
            ForecastSettings.from_mapping(config),
            publish_mode == ALL_PRODUCTS,
        )

    def carry_out(self) -> Forecast:
        """Run the pipeline. The forecast and report are overwritten together or not at all."""
        forecast = run_forecast(self.output.spark, self.files, settings=self.settings)
        if forecast.is_empty:
            log.warning(
                "there is no forecast, so nothing is written to %s", self.output.path
            )
            return forecast
        tables = {
            "forecast": forecast.published_rows(self.all_products),
            "report": forecast.report(self.all_products),
        }
        write_csv_tables({(self.output / name).path: df for name, df in tables.items()})
        return forecast


def _get_path_setting(config: Mapping[str, Any], key: str) -> str:
    if not (isinstance(value := config.get(key), str) and value.strip()):
        raise SettingsError(f"{key} must be a path or URI, not {value!r}")
    return value
