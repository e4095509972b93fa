"""Forecast run settings and their validation."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from numbers import Real
from typing import Any

from cargomix.operators.features import GROWTH_BASES
from cargomix.operators.scaling import SCALERS
from cargomix.operators.shares import MARKET_SIZE, TREND_THRESHOLD
from cargomix.operators.training_tables import TimeSplit

# Keys allowed in a settings file. The last three are nested tables of model hyperparameters.
SETTING_NAMES = (
    "data_source",
    "input_path",
    "input_uri",
    "output_path",
    "quarantine_path",
    "publish",
    "strict",
    "date_format",
    "market_size",
    "trend_threshold",
    "prediction_date",
    "scaling_method",
    "train_end",
    "validation_end",
    "growth_basis",
    "score_unscaled",
    "training_partitions",
    "boosted_trees",
    "random_forest",
    "linear_regression",
)


class SettingsError(ValueError):
    """Raised when a run's settings are invalid."""


def is_valid_threshold(value: Any) -> bool:
    """Return whether ``value`` is a valid market size or trend threshold: non-negative, not NaN."""
    return isinstance(value, Real) and value >= 0


def require_choice(name: str, value: str, choices: Collection[str]) -> None:
    if value not in choices:
        raise SettingsError(
            f"{name} must be one of {', '.join(choices)}, not {value!r}"
        )


def _require_positive_ints(settings: object, *names: str) -> None:
    for name in names:
        if not (isinstance(value := getattr(settings, name), int) and value >= 1):
            raise SettingsError(
                f"{name} must be a whole number of at least 1, not {value!r}"
            )


def _require_fractions(settings: object, *names: str) -> None:
    for name in names:
        if not (isinstance(value := getattr(settings, name), Real) and 0 < value <= 1):
            raise SettingsError(
                f"{name} must lie above 0 and be at most 1, not {value!r}"
            )


@dataclass(frozen=True, kw_only=True)
class TreeSettings:
    """Hyperparameters shared by gradient boosting and random forests.

    Each tree samples ``row_fraction`` of the rows, and each split samples ``feature_fraction`` of
    the features. ``min_gain`` is the minimum variance reduction required for a split.
    """

    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    min_gain: float = 0.0

    def __post_init__(self):
        _require_positive_ints(self, "trees", "max_depth", "min_leaf_rows", "max_bins")
        _require_fractions(self, "row_fraction", "feature_fraction")
        if not is_valid_threshold(self.min_gain):
            raise SettingsError(
                f"min_gain must be a number of at least 0, not {self.min_gain!r}"
            )


@dataclass(frozen=True)
class BoostingSettings(TreeSettings):
    """Gradient boosting hyperparameters.

    ``eval_metric`` (``rmse`` or ``mae``) is recorded after every round. Setting ``patience``
    enables early stopping after that many rounds without improvement on the validation set.
    """

    trees: int = 200
    learning_rate: float = 0.1
    max_depth: int = 6
    min_leaf_rows: int = 20
    max_bins: int = 255
    seed: int = 42
    eval_metric: str = "rmse"
    patience: int | None = None

    def __post_init__(self):
        super().__post_init__()
        require_choice("eval_metric", self.eval_metric, ("rmse", "mae"))
        _require_fractions(self, "learning_rate")
        if self.patience is not None:
            _require_positive_ints(self, "patience")


@dataclass(frozen=True)
class ForestSettings(TreeSettings):
    trees: int = 100
    max_depth: int = 8
    min_leaf_rows: int = 2
    max_bins: int = 32
    seed: int = 42
    bootstrap: bool = True


@dataclass(frozen=True)
class ModelSettings:
    """Training settings for all models.

    ``training_partitions`` is the partition count for a medium-sized training table. Random
    sampling depends on partitioning, so the count is configured rather than derived from the
    number of cores: the same settings and data produce the same trees on any cluster.
    """

    boosting: BoostingSettings = BoostingSettings()
    forest: ForestSettings = ForestSettings()
    fit_intercept: bool = True
    training_partitions: int = 8

    def __post_init__(self):
        _require_positive_ints(self, "training_partitions")


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for a single forecast run.

    A ``target_month`` of ``None`` means the month after the latest in the data. ``score_unscaled``
    scores unscaled features with a model trained on scaled ones. The output is then not a valid
    share; the setting exists only for reconciliation with legacy forecasts produced that way.
    """

    market_size: float = MARKET_SIZE
    trend_threshold: float = TREND_THRESHOLD
    growth_basis: str = "rows"
    scaling: str = "simple"
    split: TimeSplit = TimeSplit()
    target_month: dt.date | None = dt.date(2025, 2, 1)
    score_unscaled: bool = False
    models: ModelSettings = ModelSettings()

    def __post_init__(self):
        for name in ("market_size", "trend_threshold"):
            if not is_valid_threshold(value := getattr(self, name)):
                raise SettingsError(
                    f"{name} must be a number of at least 0, not {value!r}"
                )
        require_choice("scaling", self.scaling, SCALERS)
        require_choice("growth_basis", self.growth_basis, GROWTH_BASES)

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> ForecastSettings:
        """Parse user-supplied settings loaded from a file or a table row.

        ``market_size``, ``trend_threshold`` and ``prediction_date`` are required. Any
        ``scaling_method`` other than exactly ``domain`` falls back to simple scaling.
        """
        try:
            split_dates = {
                name: dt.date.fromisoformat(str(config[name]))
                for name in ("train_end", "validation_end")
                if config.get(name)
            }
            return cls(
                market_size=config.get("market_size"),
                trend_threshold=config.get("trend_threshold"),
                growth_basis=config.get("growth_basis", cls.growth_basis),
                scaling=(
                    "domain" if config.get("scaling_method") == "domain" else "simple"
                ),
                split=TimeSplit(**split_dates),
                target_month=parse_month(config.get("prediction_date")),
                score_unscaled=config.get("score_unscaled", cls.score_unscaled),
                models=ModelSettings(
                    BoostingSettings(**config.get("boosted_trees", {})),
                    ForestSettings(**config.get("random_forest", {})),
                    **config.get("linear_regression", {}),
                    training_partitions=config.get(
                        "training_partitions", ModelSettings.training_partitions
                    ),
                ),
            )
        except (TypeError, ValueError) as error:
            raise SettingsError(str(error)) from error


def parse_month(text: Any) -> dt.date:
    """Parse a ``YYYY-MM`` string into the first day of that month."""
    if not (
        isinstance(text, str)
        and re.fullmatch(r"(?!0000)[0-9]{4}-(0[1-9]|1[0-2])", text)
    ):
        raise SettingsError(
            f"the target month must be written as YYYY-MM, not {text!r}"
        )
    return dt.date.fromisoformat(f"{text}-01")
