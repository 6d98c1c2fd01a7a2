"""NumPy kernels over binned training rows: the executor-side part of gradient boosting.

Features whose bins fit into one byte are bit-packed into one code and share a histogram.
A cut is a split (code, mask, limit): rows whose masked code is at most the limit go left.
A route is a binary tree of (cut, left, right) tuples with an integer index at each leaf.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Each cached split mask takes one byte per row in the block.
MAX_CACHED_SPLIT_MASKS = 128

SHARED_BITS = 8

Cut = tuple[int, int, int]
Route = int | tuple[Cut, "Route", "Route"]

# One boosting step: the tree structure and the value each leaf adds to the margin.
Step = tuple[Route, np.ndarray]


class Block(NamedTuple):
    """One task's training rows, with the ID and row count of each source partition."""

    partitions: list[tuple[int, int]]
    codes: np.ndarray
    signs: np.ndarray
    margins: np.ndarray


class NodeStatsRequest(NamedTuple):
    """The nodes a tree needs statistics for next, and the tree's expected boosting step.

    The route maps each row to a node from 1 to ``n_nodes``, or to 0 if the row is not needed.
    """

    tree_no: int
    route: Route
    n_nodes: int
    with_squares: bool
    expected: Step


def encode(
    values: np.ndarray,
    thresholds: Sequence[np.ndarray],
    bit_layout: np.ndarray,
    code_type: np.dtype,
) -> np.ndarray:
    """Bin a (rows, features) matrix and pack each bin index at its (code, shift) position."""
    codes = np.zeros((bit_layout[:, 0].max() + 1, len(values)), code_type)
    for feature, bin_edges, (code, shift) in zip(
        values.T, thresholds, bit_layout, strict=True
    ):
        codes[code] |= (np.searchsorted(bin_edges, feature) << shift).astype(code_type)
    return codes


def gather(
    batches: Iterable[tuple[int, bytes, bytes]], code_type: np.dtype
) -> Iterator[Block]:
    """Concatenate a task's encoded batches (partition, codes, 0/1 labels) into one block."""
    sizes, codes, labels = {}, [], []
    for partition, batch_codes, batch_labels in batches:
        sizes[partition] = sizes.get(partition, 0) + len(batch_labels)
        codes.append(
            np.frombuffer(batch_codes, code_type).reshape(-1, len(batch_labels))
        )
        labels.append(np.frombuffer(batch_labels, np.int8))
    if sizes:
        signs = 2 * np.concatenate(labels) - 1
        yield Block(list(sizes.items()), np.hstack(codes), signs, np.zeros(len(signs)))


def _make_split_evaluator(codes: np.ndarray) -> Callable[[int, int, int], np.ndarray]:
    @lru_cache(maxsize=MAX_CACHED_SPLIT_MASKS)
    def goes_left(code: int, mask: int, limit: int) -> np.ndarray:
        return ((codes[code] & mask) <= limit).view(np.uint8)

    return goes_left


def _route_rows(route: Route, goes_left: Callable, index_dtype: np.dtype) -> np.ndarray:
    """Return the index of the leaf that each row reaches."""
    if isinstance(route, int):
        return index_dtype.type(route)
    left = _route_rows(route[1], goes_left, index_dtype)
    right = _route_rows(route[2], goes_left, index_dtype)
    return right ^ ((left ^ right) * goes_left(*route[0]))


def _add_steps(
    margins: np.ndarray, goes_left: Callable, steps: Sequence[Step]
) -> np.ndarray:
    for route, leaf_values in steps:
        margins += leaf_values.take(
            _route_rows(route, goes_left, np.min_scalar_type(len(leaf_values)))
        )
    return margins


def advance(block: Block, steps: Sequence[Step]) -> Block:
    """Return a copy of the block with the given trees' predictions added to its margins."""
    return block._replace(
        margins=_add_steps(
            block.margins.copy(), _make_split_evaluator(block.codes), steps
        )
    )


def left_sums(
    block: Block,
    sample_masks: np.ndarray,
    splits: np.ndarray,
    steps: Sequence[Step],
    requests: Sequence[NodeStatsRequest],
) -> np.ndarray:
    """Return the left-child count, sum and sum of squares of sampled residuals per node and split.

    Nodes are concatenated in request order. ``steps`` are the trees not yet applied to the block's
    margins. The first tree's residuals are the labels encoded as -1 and 1.
    """
    goes_left = _make_split_evaluator(block.codes)
    margins = block.margins.copy()
    sums = []
    for request in requests:
        if request.n_nodes:
            margins = _add_steps(margins, goes_left, steps)
            steps = []
            masks = sample_masks[request.tree_no :]
            in_sample = np.concatenate(
                [np.unpackbits(masks[i], count=n) for i, n in block.partitions]
            )
            nodes = (
                _route_rows(
                    request.route, goes_left, np.min_scalar_type(request.n_nodes)
                )
                * in_sample
            )
            active_rows = np.flatnonzero(nodes != 0)
            residuals = block.signs.take(active_rows).astype(float)
            if request.tree_no:
                residuals *= 4 / (1 + np.exp(2 * residuals * margins.take(active_rows)))
            codes = (code.take(active_rows) for code in block.codes)
            sums.append(
                _sums_by_cut(
                    request, nodes.take(active_rows) - 1, codes, residuals, splits
                )
            )
        steps = [*steps, request.expected]
    return np.concatenate(sums)


def _sums_by_cut(
    request: NodeStatsRequest,
    nodes: np.ndarray,
    codes: Iterable[np.ndarray],
    residuals: np.ndarray,
    splits: np.ndarray,
) -> np.ndarray:
    shared_codes = np.arange(2**SHARED_BITS)[:, None]
    n_nodes = request.n_nodes
    n_bins = max(len(shared_codes), splits[:, 1].max() + 1)
    node_offsets = nodes.astype(np.intp) * n_bins
    weights = (
        (None, residuals, residuals**2) if request.with_squares else (None, residuals)
    )
    sums = np.zeros((3 * n_nodes, len(splits)))
    for code_index, code in enumerate(codes):
        bin_indices, uses_code = node_offsets + code, splits[:, 0] == code_index
        bin_sums = [
            np.bincount(bin_indices, weight, n_nodes * n_bins) for weight in weights
        ]
        histograms, (masks, limits) = (
            np.reshape(bin_sums, (-1, n_bins)),
            splits[uses_code, 1:].T,
        )
        if (masks < len(shared_codes)).all():
            left = histograms[:, : len(shared_codes)] @ (
                (shared_codes & masks) <= limits
            )
        else:
            left = histograms.cumsum(axis=1)[:, limits]
        sums[: len(left), uses_code] = left
    return sums.reshape(3, n_nodes, -1).swapaxes(0, 1)
