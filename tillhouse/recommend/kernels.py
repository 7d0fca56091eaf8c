"""Dense linear algebra kernels that run on executors, on blocks Spark has already partitioned to a bounded size."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCORES_PER_STEP = 4_000_000
SCORES_PER_BLOCK = 64


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a NumPy matrix."""
    column = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return column.flatten().to_numpy().reshape(len(column), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def solve_symmetric(triangles: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve one symmetric system per row, given the upper triangle of its matrix and its right-hand side."""
    num_systems, rank = targets.shape
    rows, columns = np.triu_indices(rank)
    systems = np.empty((num_systems, rank, rank))
    systems[:, rows, columns] = systems[:, columns, rows] = triangles
    return np.linalg.solve(systems, targets[:, :, None])[:, :, 0]


def best_in_block(users: pa.Table, products: pa.Table) -> pa.Table:
    """Return each user's top ``wanted`` products within a block, breaking ties by lowest product id."""
    products = products.sort_by("product_id")
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(users) and len(products):
        user_vectors = as_matrix(users["user_vector"])
        product_vectors = as_matrix(products["product_vector"])
        k_per_user = np.minimum(users["wanted"].to_numpy(), len(products))
        batch_size = max(1, SCORES_PER_STEP // len(products))
        for k in np.unique(k_per_user[k_per_user > 0]):
            group_indices = np.flatnonzero(k_per_user == k)
            for batch_indices in np.split(
                group_indices, range(batch_size, len(group_indices), batch_size)
            ):
                scores = user_vectors[batch_indices] @ product_vectors.T
                rows, columns = _blockwise_top_k(scores, k)
                results.append((batch_indices[rows], columns, scores[rows, columns]))
    user_indices, product_indices, top_scores = map(np.concatenate, zip(*results))
    top_k = users.select(["user_id", "wanted"]).take(user_indices)
    return top_k.append_column(
        "product_id", products["product_id"].take(product_indices)
    ).append_column("score", [top_scores])


def _blockwise_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``_top_k_indices`` in one full pass: a row's top ``k`` lie in the ``k`` blocks with the largest maxima."""
    num_rows, num_columns = scores.shape
    block_maxima = np.maximum.reduceat(
        scores, np.arange(0, num_columns, SCORES_PER_BLOCK), axis=1
    )
    if block_maxima.shape[1] < 4 * k or np.isnan(block_maxima).any():
        return _top_k_indices(scores, k)
    _, top_blocks = _top_k_indices(block_maxima, k)
    columns = (
        top_blocks[:, None] * SCORES_PER_BLOCK + np.arange(SCORES_PER_BLOCK)
    ).reshape(num_rows, -1)
    candidate_scores = np.take_along_axis(
        scores, np.minimum(columns, num_columns - 1), axis=1
    )
    rows, positions = _top_k_indices(
        np.where(columns < num_columns, candidate_scores, -np.inf), k
    )
    return rows, columns[rows, positions]


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, breaking ties by lowest column index."""
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    mask = scores >= cutoff
    tied_rows = np.flatnonzero(mask.sum(axis=1) > k)
    above = scores[tied_rows] > cutoff[tied_rows]
    tied = scores[tied_rows] == cutoff[tied_rows]
    mask[tied_rows] = above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
    return np.nonzero(mask)
