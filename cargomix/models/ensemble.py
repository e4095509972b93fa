"""Scoring and exact Shapley values for tree ensembles defined by a node table."""

from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from cargomix.models.base import ShareModel
from cargomix.models.tree_math import (
    add_contributions,
    add_predictions,
    expected_value,
    flatten,
    build_quadrature_rule,
)

# Maximum model size, in nodes, to load and send to the executors.
MAX_NODES = 2_000_000
# Rows per scoring block, sized to stay in the CPU cache while all trees are evaluated.
BLOCK_ROWS = 2_500


class Node(NamedTuple):
    """A tree node. The root is node 1, and node ``n`` has children ``2n`` (left) and ``2n + 1``.

    A row goes left if its ``feature`` is at most ``threshold``. ``leaf_value`` includes the
    tree's weight. ``train_rows`` counts the training rows that reached the node.
    """

    tree_no: int
    node_no: int
    is_leaf: bool
    feature: str
    threshold: float
    leaf_value: float
    train_rows: int


class TreeEnsemble(ShareModel):
    """An additive tree ensemble whose prediction is the sum of one leaf value per tree.

    Rows are scored within their partitions in Arrow batches. Thousands of nested ``CASE``
    expressions would exceed Spark's code generation limits, and a join per level would shuffle
    every row once for each tree.
    """

    def __init__(self, nodes: Iterable[Node], features: Sequence[str]):
        self.nodes = sorted(nodes)
        self.features = tuple(features)
        unknown = {node.feature for node in self.nodes if not node.is_leaf} - set(
            self.features
        )
        if unknown:
            raise ValueError(f"the trees split on unknown features: {sorted(unknown)}")
        nodes_by_id = {(node.tree_no, node.node_no): node for node in self.nodes}

        def build_subtree(node: Node):
            if node.is_leaf:
                return node.leaf_value
            left, right = (
                nodes_by_id.get((node.tree_no, 2 * node.node_no + side))
                for side in (0, 1)
            )
            if not (left and right):
                raise ValueError(
                    f"node {node.node_no} of tree {node.tree_no} lacks a child"
                )
            left_fraction = left.train_rows / (left.train_rows + right.train_rows)
            feature = self.features.index(node.feature)
            return (
                feature,
                node.threshold,
                left_fraction,
                build_subtree(left),
                build_subtree(right),
            )

        self._trees = [build_subtree(node) for node in self.nodes if node.node_no == 1]

    def score(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        trees = list(map(flatten, self._trees))
        num_features = len(self.features)

        @arrow_udf("double")
        def predict_udf(inputs: pa.Array) -> pa.Array:
            batch = inputs.flatten().to_numpy().reshape(-1, num_features)
            predictions = np.zeros(len(inputs))
            for start in range(0, len(predictions), BLOCK_ROWS):
                block = slice(start, start + BLOCK_ROWS)
                for tree in trees:
                    add_predictions(tree, batch[block], predictions[block])
            return pa.array(predictions)

        return rows.withColumn(output_col, predict_udf(self.inputs()))

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add the base value and path-dependent Shapley values.

        A split on a feature outside the coalition averages its branches, weighted by their
        training row counts.
        """
        trees = self._trees
        num_features = len(self.features)
        rule = build_quadrature_rule(
            max((node.node_no.bit_length() - 1 for node in self.nodes), default=0)
        )

        @arrow_udf("array<double>")
        def shap_udf(inputs: pa.Array) -> pa.Array:
            columns = inputs.flatten().to_numpy().reshape(-1, num_features).T.copy()
            shap_values = np.zeros_like(columns)
            for tree in trees:
                add_contributions(tree, columns, rule, {}, shap_values)
            offsets = np.arange(0, shap_values.size + 1, num_features, dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, shap_values.T.ravel())

        base_value = float(sum(map(expected_value, trees)))
        return rows.withColumns(
            {"base_value": lit(base_value), "contributions": shap_udf(self.inputs())}
        )

    def importance(self) -> dict[str, float]:
        """Return the number of splits on each feature."""
        split_counts = Counter(node.feature for node in self.nodes if not node.is_leaf)
        return {name: float(split_counts[name]) for name in self.features}
