"""Gradient-boosted trees and random forests, trained by MLlib on all training rows."""

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, xxhash64

from cargomix.concurrency import Key, Result, run_concurrently
from cargomix.models.base import ShareModel, TrainingSet
from cargomix.models.ensemble import MAX_NODES, Node, TreeEnsemble
from cargomix.operators.training_tables import feature_values
from cargomix.settings import BoostingSettings, ForestSettings, ModelSettings
from cargomix.small_tables import collect_at_most
from cargomix.workspace import checkpoint, create_scratch_folder

log = logging.getLogger(__name__)

# Each partition shuffles its own histograms at every tree level, so tiny partitions add more
# overhead than they save. Large partitions must still fit in the executor cache.
MIN_PARTITION_ROWS = 2_500
MAX_PARTITION_ROWS = 500_000
# Up to this many training rows, fit time is dominated by the latency between Spark jobs.
MAX_ROWS_FOR_CONCURRENT_FITS = 2_000_000
# Above this many rows, the speedup from batch scoring outweighs the cost of collecting the nodes.
MAX_ROWS_FOR_ROWWISE_SCORING = 2_000_000
# Histogram memory budget for one random forest pass over the data. At MLlib's default of 256 MB,
# nearly every update is a CPU cache miss, which costs more than the extra passes do.
FOREST_HISTOGRAM_MB = 8
# Residuals are recomputed from all trees fitted since the last checkpoint.
ROUNDS_PER_CHECKPOINT = 5

_COLUMN_PARAMS = {
    "featuresCol": "_inputs",
    "labelCol": "_label",
    "predictionCol": "_prediction",
}


def _assemble_features(features: Sequence[str]) -> Column:
    return array_to_vector(array(*feature_values(features))).alias("_inputs")


class FittedTrees(ShareModel):
    """A fitted MLlib tree model whose predictions are explained using its extracted nodes.

    Scoring runs row by row in the JVM or, with ``in_batches``, in batches using the extracted
    nodes. Batch scoring gives the same predictions at a lower cost per row.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: GBTRegressionModel | RandomForestRegressionModel,
        features: Sequence[str],
        in_batches: bool = False,
    ):
        self.spark = spark
        self.model = model
        self.features = tuple(features)
        self.in_batches = in_batches and model.totalNumNodes <= MAX_NODES

    def score(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        if self.in_batches:
            summed_df = self._weighted(self.model.treeWeights).score(rows, output_col)
            if isinstance(self.model, GBTRegressionModel):
                return summed_df
            # Divide after summing to match MLlib's floating-point rounding of the forest mean.
            return summed_df.withColumn(
                output_col, col(output_col) / self.model.getNumTrees
            )
        scored_df = self.model.transform(
            rows.select("*", _assemble_features(self.features))
        )
        return scored_df.withColumn(output_col, col("_prediction")).drop(
            "_inputs", "_prediction"
        )

    def explain(self, rows: DataFrame) -> DataFrame:
        return self.ensemble().explain(rows)

    def importance(self) -> dict[str, float]:
        """Return each feature's normalised squared error reduction (forest) or split count (GBT)."""
        if isinstance(self.model, GBTRegressionModel):
            return self.ensemble().importance()
        importances = self.model.featureImportances.toArray().tolist()
        return dict(zip(self.features, importances, strict=True))

    def ensemble(
        self, num_trees: int | None = None, max_depth: int | None = None
    ) -> TreeEnsemble:
        """Convert to a node table, optionally truncated to ``num_trees`` and ``max_depth``."""
        weights = self.model.treeWeights[:num_trees]
        if isinstance(self.model, RandomForestRegressionModel):
            weights = [1 / len(weights)] * len(weights)
        return self._weighted(weights, max_depth)

    def _weighted(
        self, weights: Sequence[float], max_depth: int | None = None
    ) -> TreeEnsemble:
        def traverse(
            tree_no: int, node_id: int, node_no: int, weight: float
        ) -> Iterator[Node]:
            node = self._nodes[tree_no, node_id]
            if node.leftChild < 0 or node_no.bit_length() - 1 == max_depth:
                yield Node(
                    tree_no, node_no, True, "", 0.0, weight * node.prediction, node.rows
                )
                return
            feature = self.features[node.featureIndex]
            yield Node(tree_no, node_no, False, feature, node.threshold, 0.0, node.rows)
            yield from traverse(tree_no, node.leftChild, 2 * node_no, weight)
            yield from traverse(tree_no, node.rightChild, 2 * node_no + 1, weight)

        nodes = (
            node
            for tree_no, weight in enumerate(weights)
            for node in traverse(tree_no, 0, 1, weight)
        )
        return TreeEnsemble(nodes, self.features)

    @cached_property
    def _nodes(self) -> dict:
        """Save the model and read its nodes back, since PySpark does not expose them directly."""
        model_dir = create_scratch_folder(self.spark, "trees") / "model"
        self.model.save(model_dir.path)
        raw_df = self.spark.read.parquet((model_dir / "data").path).select(
            "treeID", "nodeData.*"
        )
        nodes = raw_df.selectExpr(
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            "prediction",
            "bigint(impurityStats[0]) AS rows",
            "split.featureIndex",
            "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        )
        return {
            (row.treeID, row.id): row
            for row in collect_at_most(nodes, MAX_NODES, "the model")
        }


class BoostingRound(NamedTuple):
    """Errors after ``round_no`` trees. Training error is only tracked with early stopping."""

    round_no: int
    train_error: float | None
    validation_error: float | None
    is_best: bool


class BoostingResult(NamedTuple):
    model: ShareModel
    curve: list[BoostingRound]


class TreeTrainer:
    """Fits multiple tree models on one checkpointed copy of the training data."""

    def __init__(
        self, data: TrainingSet, num_partitions: int = ModelSettings.training_partitions
    ):
        if not data.can_train:
            raise ValueError("there are no rows to fit")
        self.data = data
        num_rows = data.sizes["train"]
        num_partitions = max(
            min(num_partitions, math.ceil(num_rows / MIN_PARTITION_ROWS)),
            math.ceil(num_rows / MAX_PARTITION_ROWS),
        )
        # Bootstrap sampling depends on row order. Partitioning and sorting with a row hash balances
        # the partitions and makes the samples independent of the input's physical layout.
        row_hash = xxhash64(
            *(name for name in data.table.columns if name not in data.features)
        )
        df = data.rows("train").repartition(num_partitions, row_hash)
        self._train = checkpoint(
            self._labelled(df.sortWithinPartitions(data.label, row_hash))
        )

    def run_fits(self, fits: Mapping[Key, Callable[[], Result]]) -> dict[Key, Result]:
        """Run the fits concurrently, or sequentially if the training set is large.

        Each estimator caches its own copy of the data on the executors that have a free core when
        it starts, and stays on them until it finishes. Large concurrent fits would compete for
        cache memory, and one fit's long initial tasks could confine another to a few executors
        for all of its rounds.
        """
        if self.data.sizes["train"] > MAX_ROWS_FOR_CONCURRENT_FITS:
            return {key: fit() for key, fit in fits.items()}
        return run_concurrently(self.data.spark, fits)

    def random_forest(self, settings: ForestSettings = ForestSettings()) -> FittedTrees:
        """Fit a random forest. By default, every split considers all features."""
        estimator = RandomForestRegressor(
            numTrees=settings.trees,
            bootstrap=settings.bootstrap,
            **_build_tree_params(settings),
        )
        # Feature subsampling depends on split order, which a lower memory budget would change.
        if settings.feature_fraction == 1:
            estimator.setMaxMemoryInMB(FOREST_HISTOGRAM_MB)
        return self._fitted(estimator.fit(self._train))

    def boosted_trees(
        self, settings: BoostingSettings = BoostingSettings()
    ) -> BoostingResult:
        """Fit gradient-boosted trees with squared loss, tracking validation error per round.

        If ``settings.patience`` is set, stop after that many rounds without improvement and
        return the model from the best round.
        """
        if settings.patience:
            return self._boost_until_idle(settings)
        # MLlib starts from one tree without shrinkage instead of the mean, and fits each later tree
        # to twice the residual, so halving the step size gives the configured learning rate.
        estimator = GBTRegressor(
            maxIter=settings.trees,
            stepSize=settings.learning_rate / 2,
            **_build_tree_params(settings),
        )
        model = estimator.fit(self._train)
        errors = [
            (None, error)
            for error in self._validation_errors(model, settings.eval_metric)
        ]
        return BoostingResult(self._fitted(model), _build_learning_curve(errors))

    def _boost_until_idle(self, settings: BoostingSettings) -> BoostingResult:
        """Boost with early stopping, starting from the mean and fitting each tree to the residuals.

        MLlib's boosting supports neither warm starts nor patience, so trees are fitted one at a
        time. A single pass computes the errors of all rounds so far. Validation error is evaluated
        only in rounds where training could stop, and training error once at the end.
        """
        (label_mean,) = self._train.agg(avg("_label")).first()
        residual = col("_label")
        df = centred_df = self._train.withColumn("_label", residual - label_mean)
        step = settings.learning_rate * col("_prediction")

        trees, best_round = [], 1
        for round_no in range(1, settings.trees + 1):
            # Unlike a decision tree, a single-tree forest can subsample rows and features.
            estimator = RandomForestRegressor(
                numTrees=1, bootstrap=False, **_build_tree_params(settings)
            )
            forest = estimator.setSeed(settings.seed + round_no).fit(df)
            trees += forest.trees
            if round_no in (best_round + settings.patience, settings.trees):
                fitted = self._sum_of(trees, settings.learning_rate)
                val_errors = self._validation_errors(
                    fitted.model, settings.eval_metric, label_mean
                )
                best_round, _ = find_early_stopping_rounds(
                    val_errors, settings.patience
                )
                if round_no in (best_round + settings.patience, settings.trees):
                    break
            df = (
                forest.transform(df)
                .withColumn("_label", residual - step)
                .drop("_prediction")
            )
            if round_no % ROUNDS_PER_CHECKPOINT == 0:
                df = checkpoint(df)

        train_errors = _compute_errors_by_round(
            fitted.model, centred_df, settings.eval_metric
        )
        bias_node = Node(
            best_round, 1, True, "", 0.0, label_mean, self.data.sizes["train"]
        )
        model = TreeEnsemble(
            [bias_node, *fitted.ensemble(best_round).nodes], self.data.features
        )
        return BoostingResult(
            model,
            _build_learning_curve(list(zip(train_errors, val_errors, strict=True))),
        )

    def _sum_of(
        self, trees: Sequence[DecisionTreeRegressionModel], weight: float
    ) -> FittedTrees:
        """Combine trees into one MLlib GBT model so that all nodes can be collected at once."""
        spark = self.data.spark
        gateway = self.data.spark.sparkContext._gateway
        regression = gateway.jvm.org.apache.spark.ml.regression
        java_trees = gateway.new_array(
            regression.DecisionTreeRegressionModel, len(trees)
        )
        java_weights = gateway.new_array(gateway.jvm.double, len(trees))
        for i, tree in enumerate(trees):
            java_trees[i], java_weights[i] = tree._java_obj, float(weight)
        java_model = regression.GBTRegressionModel("boosted", java_trees, java_weights)
        for name, column in _COLUMN_PARAMS.items():
            java_model.set(java_model.getParam(name), column)
        return FittedTrees(spark, GBTRegressionModel(java_model), self.data.features)

    def _fitted(
        self, model: GBTRegressionModel | RandomForestRegressionModel
    ) -> FittedTrees:
        in_batches = sum(self.data.sizes.values()) > MAX_ROWS_FOR_ROWWISE_SCORING
        return FittedTrees(self.data.spark, model, self.data.features, in_batches)

    def _labelled(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            _assemble_features(self.data.features), col(self.data.label).alias("_label")
        )

    def _validation_errors(
        self, model: GBTRegressionModel, metric: str, base_score: float = 0.0
    ) -> list[float | None]:
        """Return the validation error after each round of boosting from ``base_score``.

        All errors are ``None`` if the validation set is empty.
        """
        if not self.data.sizes["validation"]:
            return [None] * model.getNumTrees
        df = self._labelled(self.data.rows("validation"))
        return _compute_errors_by_round(
            model, df.withColumn("_label", col("_label") - base_score), metric
        )


def _compute_errors_by_round(
    model: GBTRegressionModel, rows: DataFrame, metric: str
) -> list[float]:
    if metric == "mae":
        return list(model.evaluateEachIteration(rows, "absolute"))
    return [math.sqrt(mse) for mse in model.evaluateEachIteration(rows, "squared")]


def _build_tree_params(settings: BoostingSettings | ForestSettings) -> dict:
    return {
        "maxDepth": settings.max_depth,
        "minInstancesPerNode": settings.min_leaf_rows,
        "maxBins": settings.max_bins,
        "subsamplingRate": settings.row_fraction,
        "featureSubsetStrategy": str(float(settings.feature_fraction)),
        "minInfoGain": settings.min_gain,
        "seed": settings.seed,
        **_COLUMN_PARAMS,
    }


def _build_learning_curve(
    errors: Sequence[tuple[float | None, float | None]],
) -> list[BoostingRound]:
    """Build the learning curve from (train, validation) errors and log each validation error."""
    for round_no, (_, error) in enumerate(errors, start=1):
        log.info("boosting round %d: validation error %s", round_no, error)
    best_round, _ = find_early_stopping_rounds([error for _, error in errors], None)
    return [
        BoostingRound(i, *pair, i == best_round)
        for i, pair in enumerate(errors, start=1)
    ]


def find_early_stopping_rounds(
    errors: Sequence[float | None], patience: int | None
) -> tuple[int, int]:
    """Return the best round (the earliest on ties) and the round at which training stops.

    Training stops after ``patience`` rounds without improvement, or else at the last round. A
    round with no measured error counts as an improvement.
    """
    best_round = 1
    for round_no, error in enumerate(errors, start=1):
        if error is None or error < errors[best_round - 1]:
            best_round = round_no
        elif round_no - best_round == patience:
            return best_round, round_no
    return best_round, len(errors)
