"""Model persistence: load models from tables, or save and load them with their scaler."""

from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from cargomix.columns import MODEL_FEATURES
from cargomix.models.base import ShareModel
from cargomix.models.ensemble import MAX_NODES, Node, TreeEnsemble
from cargomix.models.least_squares import LinearModel
from cargomix.models.trees import FittedTrees
from cargomix.operators.scaling import ColumnScale, FittedScaler
from cargomix.small_tables import collect_at_most, create_small_df
from cargomix.sources.outputs import write_parquet

INTERCEPT = "intercept"

_NODE_FIELDS = (
    "tree_no bigint, node_no bigint, is_leaf boolean, feature string, threshold double, "
    "leaf_value double, train_rows bigint"
)
_FORECASTER_SCHEMA = f"""
    scaling array<struct<column string, is_logged boolean, low double, width double>>,
    features array<string>,
    linear_terms array<struct<term string, coefficient double>>,
    tree_nodes array<struct<{_NODE_FIELDS}>>
"""


def _nodes(model: FittedTrees | TreeEnsemble) -> list[Node]:
    return (model.ensemble() if isinstance(model, FittedTrees) else model).nodes


def build_node_table(
    spark: SparkSession, name: str, model: FittedTrees | TreeEnsemble
) -> DataFrame:
    """Serialize a tree model to the node table format that ``load_tree_models`` reads."""
    rows = [(name, *node) for node in _nodes(model)]
    return create_small_df(spark, rows, f"model string, {_NODE_FIELDS}")


def load_tree_models(
    tree_nodes: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> dict[str, TreeEnsemble]:
    """Load ensembles, keyed by name, from a table with ``model`` and the ``Node`` columns."""
    rows = collect_at_most(
        tree_nodes.select("model", *Node._fields), MAX_NODES, "the node table"
    )
    return {
        name: TreeEnsemble((Node(*row[1:]) for row in nodes), features)
        for name, nodes in groupby(sorted(rows), key=lambda row: row.model)
    }


def load_linear_model(
    linear_terms: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> LinearModel:
    """Load a linear model from ``term`` and ``coefficient`` columns. Missing terms default to 0."""
    terms = linear_terms.select("term", "coefficient")
    return _linear_model_from_terms(
        collect_at_most(terms, 1 + len(features), "the term table"), features
    )


def _linear_model_from_terms(
    terms: Iterable[tuple[str, float]], features: Sequence[str]
) -> LinearModel:
    coefficients = dict(terms)
    intercept = coefficients.pop(INTERCEPT, 0.0)
    if unknown := set(coefficients) - set(features):
        raise ValueError(f"the linear model has unknown terms: {sorted(unknown)}")
    return LinearModel(tuple(features), intercept, coefficients)


class Forecaster(NamedTuple):
    """A model bundled with the fitted scaler that must be applied to its inputs."""

    scaler: FittedScaler
    model: ShareModel

    def score(self, features: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column to unscaled ``features``, preserving their original values."""
        scaled = self.scaler.transform(features.withColumn("_unscaled", struct("*")))
        return self.model.score(scaled, output_col).select("_unscaled.*", output_col)


def save_forecaster(spark: SparkSession, forecaster: Forecaster, path: str) -> None:
    """Save the scaler, feature order and model as a single Parquet row to keep them in sync."""
    scaler, model = forecaster
    if isinstance(model, LinearModel):
        terms = [(INTERCEPT, model.intercept), *model.coefficients.items()]
        nodes = []
    else:
        terms, nodes = [], _nodes(model)
    row = (scaler.scales, model.features, terms, nodes)
    write_parquet(create_small_df(spark, [row], _FORECASTER_SCHEMA), path)


def load_forecaster(spark: SparkSession, path: str) -> Forecaster:
    (saved,) = collect_at_most(
        spark.read.schema(_FORECASTER_SCHEMA).parquet(path), 1, "a saved model"
    )
    if saved.tree_nodes:
        model = TreeEnsemble((Node(*row) for row in saved.tree_nodes), saved.features)
    else:
        model = _linear_model_from_terms(saved.linear_terms, saved.features)
    return Forecaster(FittedScaler([ColumnScale(*row) for row in saved.scaling]), model)
