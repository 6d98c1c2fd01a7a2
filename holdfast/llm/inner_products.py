"""Top-k inner product search for one group of queries against one block of vectors.

The block is scanned by descending norm. Two Cauchy-Schwarz bounds prune most exact products (Li et
al., 2017): a query stops early once its norm times the next vector's norm is below its k-th score,
and a pair is skipped if its partial sum over the leading rotated coordinates, plus the product of
the two residual norms, is below that score. Scores themselves are exact integers.

The bounds cannot distinguish duplicate vectors, so duplicates that would lose every tie-break are
removed first.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NO_SCORE = np.iinfo(np.int64).min
LEADING_ENERGY = 0.85
# Bounds are relaxed by this fraction of the product of the norms, well above any rounding error.
BOUND_TOLERANCE = 1e-9

QUERY_BATCH_SIZE = 256
VECTOR_BATCH_SIZE = 2_048
COMPONENT_BATCH_SIZE = 1 << 20


class Rotation(NamedTuple):
    """Orthonormal axes, one per column; the first ``leading`` capture most of the energy."""

    axes: np.ndarray
    leading: int


class Vectors(NamedTuple):
    """Integer vectors with their norms and ``sketches`` (leading coordinates and residual norm)."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    sketches: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Vectors:
        """Return the vectors selected by ``rows``."""
        return Vectors(*(field[rows] for field in self))


def to_matrix(list_array: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer lists to a zero-padded matrix with one row per list."""
    matrix = np.zeros((len(list_array), width), np.int64)
    mask = np.arange(width) < pc.list_value_length(list_array).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(list_array).to_numpy()
    return matrix


def fit_rotation(sample: np.ndarray) -> Rotation:
    """Compute the sample's right singular vectors. Any rotation gives the same search results."""
    values = sample.astype(float)
    axes, energy, _ = np.linalg.svd(values.T @ values)
    return Rotation(
        axes, int(np.searchsorted(energy.cumsum(), LEADING_ENERGY * energy.sum())) + 1
    )


def rotate(ids: np.ndarray, values: np.ndarray, rotation: Rotation) -> Vectors:
    """Build sketches whose inner products are upper bounds on those of the original vectors."""
    rotated = values.astype(float) @ rotation.axes
    residual_norms = np.linalg.norm(rotated[:, rotation.leading :], axis=1)
    sketches = np.column_stack([rotated[:, : rotation.leading], residual_norms])
    return Vectors(ids, values, np.linalg.norm(rotated, axis=1), sketches)


def top_k_inner_products(
    queries: Vectors, min_scores: np.ndarray, block: Vectors, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` ids and scores at or above its minimum score.

    Unfilled slots have the score ``NO_SCORE``.
    """
    block = _prune_duplicate_vectors(block, k)
    block = block.take(np.lexsort((block.ids, -block.lengths)))
    ids = np.zeros((len(min_scores), k), np.int64)
    scores = np.full((len(min_scores), k), NO_SCORE)
    for start in range(0, len(min_scores), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        _scan_block(
            queries.take(batch), min_scores[batch], block, ids[batch], scores[batch]
        )
    return ids, scores


def _prune_duplicate_vectors(block: Vectors, k: int) -> Vectors:
    """Keep the ``k + 1`` smallest ids per distinct vector, since one may be the query's own id."""
    ids_by_vector: dict[bytes, set[int]] = defaultdict(set)
    rows = []
    for row in np.argsort(block.ids):
        ids = ids_by_vector[block.values[row].tobytes()]
        if len(ids) <= k:
            ids.add(block.ids[row])
            rows.append(row)
    return block.take(np.array(rows, np.intp))


def _scan_block(
    queries: Vectors,
    min_scores: np.ndarray,
    block: Vectors,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    # Start with small tiles to establish a k-th score before evaluating many pairs.
    start, tile_size = 0, 2 * ids.shape[1]
    while start < len(block.ids):
        tile = block.take(slice(start, start + tile_size))
        start = start + tile_size
        tile_size = min(2 * tile_size, VECTOR_BATCH_SIZE)
        thresholds = np.maximum(min_scores, scores[:, -1])
        upper_bounds = queries.lengths * tile.lengths[0]
        cutoffs = thresholds - BOUND_TOLERANCE * upper_bounds
        active = np.flatnonzero(upper_bounds >= cutoffs)
        if not len(active):
            return
        rows, columns = np.nonzero(
            queries.sketches[active] @ tile.sketches.T >= cutoffs[active, None]
        )
        rows = active[rows]
        products = _exact_products(queries.values, rows, tile.values, columns)
        eligible = (products >= thresholds[rows]) & (
            queries.ids[rows] != tile.ids[columns]
        )
        if eligible.any():
            _merge_top_k(
                ids,
                scores,
                rows[eligible],
                tile.ids[columns[eligible]],
                products[eligible],
            )


def _exact_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows), np.int64)
    batch_size = COMPONENT_BATCH_SIZE // left.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[rows[batch]], right[columns[batch]]
        )
    return products


def _merge_top_k(
    ids: np.ndarray,
    scores: np.ndarray,
    rows: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
) -> None:
    """Merge new candidates into ``ids`` and ``scores`` in place, keeping the top k per row."""
    n, k = ids.shape
    rows = np.concatenate([np.repeat(np.arange(n), k), rows])
    all_ids = np.append(ids, new_ids)
    all_scores = np.append(scores, new_scores)
    order = np.lexsort((all_ids, ~all_scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], np.arange(n))[:, None] + np.arange(k)
    ]
    ids[:], scores[:] = all_ids[top_indices], all_scores[top_indices]
