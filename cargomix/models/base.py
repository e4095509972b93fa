"""Base model interface and the shared training dataset."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, struct, when

from cargomix.columns import LABEL, MODEL_FEATURES
from cargomix.operators.training_tables import (
    feature_values,
    filter_by_split,
    get_available_features,
)
from cargomix.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

BOOSTED_TREES = "boosted_trees"
RANDOM_FOREST = "random_forest"
LINEAR_REGRESSION = "linear_regression"
# Ties in model selection are broken in this order.
MODEL_NAMES = (BOOSTED_TREES, RANDOM_FOREST, LINEAR_REGRESSION)

SPLITS = ("train", "validation", "test")


class ShareModel(ABC):
    """A fitted regression model that predicts a share from named feature columns."""

    features: tuple[str, ...]

    @abstractmethod
    def score(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column without a shuffle."""

    @abstractmethod
    def explain(self, rows: DataFrame) -> DataFrame:
        """Add ``base_value`` and ``contributions``, the exact Shapley values in feature order.

        The base value and contributions sum to the row's prediction.
        """

    @abstractmethod
    def importance(self) -> dict[str, float]:
        """Return the model-specific feature importances."""

    def inputs(self) -> Column:
        return array(*feature_values(self.features))


def _summarize_split(split: str) -> tuple[str, Column]:
    month = when(col("split") == split, col("date"))
    return split, struct(count(month), F.min(month), F.max(month))


class TrainingSet:
    """A table with ``date`` and ``split`` columns, materialized for all fits and evaluations."""

    def __init__(
        self,
        table: DataFrame,
        label: str = LABEL,
        features: Sequence[str] = MODEL_FEATURES,
    ):
        self.spark = table.sparkSession
        self.label = label
        self.features = get_available_features(table, features)
        self.table, split_stats = materialize_with_metrics(
            table, "training", **dict(map(_summarize_split, SPLITS))
        )
        self.sizes = {
            name: row_count for name, (row_count, _, _) in split_stats.items()
        }
        self.description = "; ".join(
            "{}: {} rows from {:%Y-%m} to {:%Y-%m}".format(name, *split_stats[name])
            for name in filter(self.sizes.get, SPLITS)
        )
        log.info("%s", self.description)

    @property
    def can_train(self) -> bool:
        return bool(self.sizes["train"])

    def rows(self, *splits: str) -> DataFrame:
        return filter_by_split(self.table, *splits)
