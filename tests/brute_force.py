"""Brute-force reference implementation of Shapley values that enumerates all feature subsets."""

from collections import defaultdict
from itertools import combinations
from math import comb

import numpy as np


def _value(nodes: dict, node_no: int, rows: dict, known_features: frozenset):
    node = nodes[node_no]
    if node.is_leaf:
        return node.leaf_value
    left, right = (
        _value(nodes, 2 * node_no + side, rows, known_features) for side in (0, 1)
    )
    if node.feature in known_features:
        return np.where(rows[node.feature] <= node.threshold, left, right)
    left_rows = nodes[2 * node_no].train_rows
    return (left_rows * left + (node.train_rows - left_rows) * right) / node.train_rows


def _isolate_leaf(nodes: dict, leaf_no: int) -> dict:
    """Return the path to one leaf, with every off-path branch replaced by a zero-valued leaf."""
    path, node_no = {leaf_no: nodes[leaf_no]}, leaf_no
    while node_no > 1:
        path[node_no ^ 1] = nodes[node_no ^ 1]._replace(is_leaf=True, leaf_value=0.0)
        node_no //= 2
        path[node_no] = nodes[node_no]
    return path


def shapley_values(all_nodes, rows, leaf_by_leaf: bool = False) -> dict:
    """Return per-feature Shapley values for ``rows``, which maps features to scalars or arrays.

    A tree is the sum of its leaves, so ``leaf_by_leaf`` can evaluate each leaf separately and
    enumerate far fewer subsets.
    """
    rows = {
        node.feature: np.asarray(rows[node.feature])
        for node in all_nodes
        if not node.is_leaf
    }
    nodes_by_tree = defaultdict(dict)
    for node in all_nodes:
        nodes_by_tree[node.tree_no][node.node_no] = node
    trees = nodes_by_tree.values()
    if leaf_by_leaf:
        trees = [
            _isolate_leaf(tree, i)
            for tree in trees
            for i, node in tree.items()
            if node.is_leaf
        ]

    result = defaultdict(float)
    for tree in trees:
        features = sorted({node.feature for node in tree.values() if not node.is_leaf})
        sizes = range(len(features) + 1)
        subsets = (
            frozenset(subset)
            for size in sizes
            for subset in combinations(features, size)
        )
        predictions = {subset: _value(tree, 1, rows, subset) for subset in subsets}
        for subset in predictions:
            for feature in set(features) - subset:
                weight = 1 / (len(features) * comb(len(features) - 1, len(subset)))
                result[feature] += weight * (
                    predictions[subset | {feature}] - predictions[subset]
                )
    return result
