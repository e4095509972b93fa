"""Vectorized predictions and Shapley values for a single tree. Runs on executors.

A tree is a tuple ``(feature, threshold, left_fraction, left, right)`` and a leaf is a float value.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Tree = tuple | float
FlatTree = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
Quadrature = tuple[np.ndarray, np.ndarray]

# Up to this many rows, deduplicating them by split outcome costs more than it saves.
MAX_ROWS_FOR_ROWWISE_SHAP = 512
# With more conditions than this in a subtree and its path, too few rows match to deduplicate.
MAX_PATTERN_SPLITS = 16


def flatten(tree: Tree) -> FlatTree:
    """Return the tree depth and per-node arrays of feature, threshold, right child and leaf value.

    A left child is stored just before its right sibling. A leaf is its own right child and has a
    NaN threshold, which always compares false, so rows that reach a leaf stay there.
    """
    nodes, node_table = [(tree, 0)], []
    for index, (node, depth) in enumerate(nodes):
        if isinstance(node, tuple):
            feature, threshold, _, left, right = node
            nodes += [(left, depth + 1), (right, depth + 1)]
            node_table.append((feature, threshold, len(nodes) - 1, 0.0))
        else:
            node_table.append((0, np.nan, index, node))
    return depth, *map(np.array, zip(*node_table, strict=True))


def add_predictions(tree: FlatTree, rows: np.ndarray, out: np.ndarray) -> None:
    """Add each row's leaf value to ``out``, traversing one level at a time for all ``rows``."""
    depth, features, thresholds, right_children, leaf_values = tree
    row_offsets = np.arange(0, rows.size, rows.shape[1])
    node_ids = np.zeros(1, dtype=np.intp)
    for _ in range(depth):
        goes_left = rows.take(row_offsets + features.take(node_ids)) <= thresholds.take(
            node_ids
        )
        node_ids = right_children.take(node_ids) - goes_left
    out += leaf_values.take(node_ids)


def expected_value(tree: Tree) -> float:
    """Return the tree's mean leaf value, weighted by the fraction of training rows."""
    if not isinstance(tree, tuple):
        return tree
    _, _, left_fraction, left, right = tree
    return left_fraction * expected_value(left) + (1 - left_fraction) * expected_value(
        right
    )


def build_quadrature_rule(depth: int) -> Quadrature:
    """Return Gauss-Legendre points and weights on [0, 1], exact for degrees below ``depth``."""
    points, weights = np.polynomial.legendre.leggauss(max(1, (depth + 1) // 2))
    return (points + 1) / 2, weights / 2


def add_contributions(
    tree: Tree, columns: np.ndarray, rule: Quadrature, path: dict, out: np.ndarray
) -> None:
    """Add the tree's path-dependent Shapley values to ``out``, of shape (features, rows).

    ``path`` maps each feature split on so far to the fraction of training rows that satisfy its
    conditions and a boolean mask of the input rows that do. Pass an empty dict for the root.
    """
    splits = (
        _collect_splits(tree) if columns.shape[1] > MAX_ROWS_FOR_ROWWISE_SHAP else ()
    )
    if not splits or len(path) + len(splits) > MAX_PATTERN_SPLITS:
        _accumulate_rowwise_shap(tree, columns, rule, path, out)
        return
    # Rows with identical split outcomes have the same Shapley values, so compute once per pattern.
    masks = [mask for _, mask in path.values()]
    masks += [columns[feature] <= threshold for feature, threshold in splits]
    patterns = np.zeros(columns.shape[1], np.min_scalar_type(2 ** len(masks) - 1))
    for mask in masks:
        patterns <<= 1
        patterns |= mask
    _, unique_indices, inverse_indices = np.unique(
        patterns, return_index=True, return_inverse=True
    )
    deduped_path = {
        feature: (fraction, mask[unique_indices])
        for feature, (fraction, mask) in path.items()
    }
    shap_values = np.zeros((len(columns), len(unique_indices)))
    _accumulate_rowwise_shap(
        tree, columns.take(unique_indices, axis=1), rule, deduped_path, shap_values
    )
    for feature in {*path, *(feature for feature, _ in splits)}:
        out[feature] += shap_values[feature].take(inverse_indices)


def _collect_splits(tree: Tree) -> set[tuple[int, float]]:
    """Return the tree's distinct ``(feature, threshold)`` splits."""
    if not isinstance(tree, tuple):
        return set()
    feature, threshold, _, left, right = tree
    return {(feature, threshold)} | _collect_splits(left) | _collect_splits(right)


def _accumulate_rowwise_shap(
    tree: Tree, columns: np.ndarray, rule: Quadrature, path: dict, out: np.ndarray
) -> None:
    if isinstance(tree, tuple):
        feature, threshold, left_fraction, left, right = tree
        fraction, mask = path.get(feature, (1.0, True))
        goes_left = columns[feature] <= threshold
        left_path = {**path, feature: (fraction * left_fraction, mask & goes_left)}
        right_path = {
            **path,
            feature: (fraction * (1 - left_fraction), mask & ~goes_left),
        }
        add_contributions(left, columns, rule, left_path, out)
        add_contributions(right, columns, rule, right_path, out)
    elif path:
        fractions, mask = map(np.array, zip(*path.values(), strict=True))
        bits = np.arange(len(path), dtype=np.uint16)[:, None]
        if 2 ** len(path) < min(mask.shape[1], 2**16):
            # Only the split outcomes matter, and there are fewer outcome patterns than rows.
            patterns = (np.arange(2 ** len(path)) >> bits) & 1
            pattern_indices = (
                (mask << bits).sum(axis=0, dtype=np.uint16).astype(np.intp)
            )
            shap_values = (
                tree * _compute_leaf_shap_values(fractions, patterns, rule)
            ).take(pattern_indices, axis=1)
        else:
            shap_values = tree * _compute_leaf_shap_values(fractions, mask, rule)
        for feature, contribution in zip(path, shap_values, strict=True):
            out[feature] += contribution


def _compute_leaf_shap_values(
    fractions: np.ndarray, masks: np.ndarray, rule: Quadrature
) -> np.ndarray:
    """Compute Shapley values for the probability of reaching a leaf, a product over its features.

    By Owen's multilinear extension (1972), a feature's Shapley value is its marginal gain times
    the integral, over ``t`` in [0, 1], of the product of the other features' factors when each is
    in the coalition with probability ``t``.
    """
    points, weights = rule
    gains = masks - fractions[:, None]
    factors = fractions[:, None, None] + gains[:, :, None] * points
    return gains * ((factors.prod(axis=0) / factors) @ weights)
