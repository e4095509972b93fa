"""Distance computations between two bounded blocks of product mixes. Runs on executors.

Each mix is an Arrow list of ``(product, share)`` structs, where the product is a numeric ID.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _extract_products(mixes: pa.ListArray) -> np.ndarray:
    return mixes.flatten().field("product").to_numpy()


def _build_share_matrix(
    mixes: pa.ListArray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return shares over the sorted ``vocabulary`` and per-mix out-of-vocabulary squared norms."""
    row_indices = np.repeat(np.arange(len(mixes)), mixes.value_lengths().to_numpy())
    products = _extract_products(mixes)
    shares = mixes.flatten().field("share").to_numpy()
    in_vocab = np.isin(products, vocabulary)
    matrix = np.zeros((len(mixes), len(vocabulary)))
    matrix[row_indices[in_vocab], np.searchsorted(vocabulary, products[in_vocab])] = (
        shares[in_vocab]
    )
    return matrix, np.bincount(
        row_indices[~in_vocab], shares[~in_vocab] ** 2, len(mixes)
    )


def _to_dense_vectors(
    left: pa.ListArray, right: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert two blocks of sparse mixes to dense vectors, preserving cross-block distances.

    Products that occur on only one side are collapsed into one dimension per side, so rare
    products do not increase the dimensionality.
    """
    shared = np.intersect1d(_extract_products(left), _extract_products(right))
    (a, a_residual), (b, b_residual) = _build_share_matrix(
        left, shared
    ), _build_share_matrix(right, shared)
    return (
        np.column_stack([a, np.sqrt(a_residual), np.zeros(len(a))]),
        np.column_stack([b, np.zeros(len(b)), np.sqrt(b_residual)]),
    )


def _pairwise_squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    sq_distances = (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)
    return np.maximum(sq_distances, 0, out=sq_distances)


def find_nearest_neighbours(
    queries: pa.ListArray, members: pa.ListArray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of and distances to the ``k`` nearest members for each query."""
    a, b = _to_dense_vectors(queries, members)
    k = min(k, len(b))
    indices = np.argpartition(_pairwise_squared_distances(a, b), k - 1, axis=1)[:, :k]
    return indices, np.linalg.norm(a[:, None, :] - b[indices], axis=2)


def find_nearest_pivot(pivots: pa.ListArray, mixes: pa.ListArray) -> pa.Array:
    return pa.array(
        _pairwise_squared_distances(*_to_dense_vectors(mixes, pivots)).argmin(axis=1)
    )


def find_candidate_cells(
    pivots: pa.ListArray, mixes: pa.ListArray, homes: pa.Array, radii: pa.Array
) -> pa.ListArray:
    """Return, for each mix, the other cells that may contain a neighbour within its radius.

    ``homes`` holds each mix's assigned cell. The distance to another cell is bounded below by the
    distance to the hyperplane that bisects the two cells' pivots.
    """
    home_indices = np.arange(len(mixes)), homes.to_numpy()
    sq_distances = _pairwise_squared_distances(*_to_dense_vectors(mixes, pivots))
    pivot_distances = np.sqrt(
        _pairwise_squared_distances(*_to_dense_vectors(pivots.take(homes), pivots))
    )
    plane_distances = (sq_distances - sq_distances[home_indices][:, None]) / (
        2 * np.maximum(pivot_distances, 1e-6)
    )
    is_candidate = plane_distances < radii.to_numpy()[:, None]
    is_candidate[home_indices] = False
    offsets = np.concatenate([[0], is_candidate.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, is_candidate.nonzero()[1])


def apply_in_chunks(
    function, pivots: pa.ListArray, *columns: pa.Array, rows: int = 512
) -> pa.Array:
    """Apply ``function`` in chunks of ``rows`` to limit the size of its rows-by-pivots matrix."""
    chunks = (
        [column.slice(start, rows) for column in columns]
        for start in range(0, len(columns[0]), rows)
    )
    return pa.concat_arrays([function(pivots, *chunk) for chunk in chunks])
