"""NumPy evaluation of trees on one Arrow batch: the part of scoring that runs inside a task.

``values`` holds one row per feature and one column per record, with NaN for missing values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# An answer takes a byte for each record of the batch.
MAX_CACHED_SPLIT_RESULTS = 1_024


class Split(NamedTuple):
    """The question that an inner node asks."""

    feature: int
    threshold: float
    missing_left: bool


class Node(NamedTuple):
    """A node of a tree; a leaf has no split."""

    split: Split | None
    left: int | None
    right: int | None
    leaf_value: float | None
    cover: int | None


Tree = Sequence[Node]


def to_matrix(batch: pa.Array, n_features: int) -> np.ndarray:
    """Turn an Arrow array of equally long lists into ``values``."""
    flat = batch.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(flat.reshape(len(batch), n_features).T)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """The reverse of ``to_matrix``."""
    n_features, n_records = matrix.shape
    offsets = np.arange(n_records + 1, dtype=np.int32) * n_features
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


def _goes_left(split: Split, values: np.ndarray) -> np.ndarray:
    value = values[split.feature]
    return (
        ~(value >= split.threshold) if split.missing_left else value < split.threshold
    )


def _postorder_indices(tree: Tree) -> list[int]:
    """The positions of the nodes, each behind its left and then its right subtree."""
    visited, pending = [], [0]
    while pending:
        visited.append(pending.pop())
        node = tree[visited[-1]]
        if node.split:
            pending += [node.left, node.right]
    return visited[::-1]


def _iter_leaf_values(
    trees: Sequence[Tree], values: np.ndarray
) -> Iterator[np.ndarray]:
    """For each tree in turn, the value of the leaf that each record reaches.

    A question that many trees ask is answered once. Splits choose between leaf positions, which
    mostly fit into a byte, so a tree touches only one double per record.
    """

    @lru_cache(maxsize=MAX_CACHED_SPLIT_RESULTS)
    def goes_left(split: Split) -> np.ndarray:
        return _goes_left(split, values).view(np.uint8)

    for tree in trees:
        narrow = np.min_scalar_type(len(tree)).type
        reached = []
        for position in _postorder_indices(tree):
            if split := tree[position].split:
                right, left = reached.pop(), reached.pop()
                reached.append(right ^ ((left ^ right) * goes_left(split)))
            else:
                reached.append(narrow(position))
        yield np.array([node.leaf_value for node in tree], dtype=float).take(
            reached.pop()
        )


def margins(trees: Sequence[Tree], values: np.ndarray) -> np.ndarray:
    """The sum of the leaf values that each record reaches."""
    return sum(_iter_leaf_values(trees, values), np.zeros(values.shape[1]))


def staged_losses(
    trees: Sequence[Tree], values: np.ndarray, labels: np.ndarray
) -> list[float]:
    """The records' summed log loss under the first tree, the first two, and so on."""
    sign = 1 - 2 * labels
    against_label = np.zeros(len(labels))
    losses = []
    for leaf_values in _iter_leaf_values(trees, values):
        against_label += sign * leaf_values
        loss = np.maximum(against_label, 0) + np.log1p(np.exp(-np.abs(against_label)))
        losses.append(loss.sum())
    return losses


class _PathStep(NamedTuple):
    split: Split
    to_left: bool
    cover_share: float


def _iter_leaf_paths(tree: Tree) -> Iterator[tuple[float, tuple[_PathStep, ...]]]:
    """Each leaf's value with the steps that lead to it."""
    pending: list[tuple[Node, tuple[_PathStep, ...]]] = [(tree[0], ())]
    while pending:
        node, steps = pending.pop()
        if node.split is None:
            yield node.leaf_value, steps
            continue
        for child, to_left in ((tree[node.left], True), (tree[node.right], False)):
            pending.append(
                (
                    child,
                    (*steps, _PathStep(node.split, to_left, child.cover / node.cover)),
                )
            )


def expected_margin(trees: Sequence[Tree]) -> float:
    """The margin when no feature is known: the leaf values weighted by their cover."""
    return sum(
        node.leaf_value * node.cover / tree[0].cover
        for tree in trees
        for node in tree
        if node.split is None
    )


def _quadrature(n_points: int) -> tuple[np.ndarray, np.ndarray]:
    """Gauss-Legendre points and weights on [0, 1], exact below degree ``2 * n_points``."""
    points, weights = np.polynomial.legendre.leggauss(n_points)
    return (points + 1) / 2, weights / 2


def _compute_leaf_shap_weights(
    steps: Sequence[_PathStep], answers: dict[Split, np.ndarray], quadrature: Callable
) -> tuple[list[int], np.ndarray]:
    """The features on a leaf's path, and their Shapley values per unit of the leaf's value.

    The chance of reaching the leaf is a product with one factor per feature: 1 or 0 if the feature
    is known, as the record follows the path or not, and the share of cover if it is unknown. A
    feature's Shapley value is the integral, from 0 to 1, of its marginal effect when every other
    feature is known with probability t (Owen 1972). That is a polynomial in t.
    """
    follows: dict[int, np.ndarray] = {}
    cover: dict[int, float] = {}
    for split, to_left, cover_share in steps:
        follows[split.feature] = follows.get(split.feature, True) & (
            answers[split] == to_left
        )
        cover[split.feature] = cover.get(split.feature, 1.0) * cover_share

    unknown = np.array(list(cover.values()))[:, None]
    effect = np.array(list(follows.values())) - unknown
    others = np.zeros_like(effect)
    for point, weight in zip(*quadrature((len(cover) + 1) // 2), strict=True):
        factors = unknown + point * effect
        others += weight * factors.prod(axis=0) / factors
    return list(cover), effect * others


def _group_by_split_results(
    answers: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Group the records by their answers; return one record per group and each record's group."""
    code = np.int64(0)
    for number, answer in enumerate(answers, start=1):
        code = 2 * code + answer
        if number % 32 == 0:
            code = np.unique(code, return_inverse=True)[1]
    distinct, group = np.unique(code, return_inverse=True)
    examples = np.empty(len(distinct), dtype=np.int64)
    examples[group] = np.arange(len(group))
    return examples, group


def contributions(trees: Sequence[Tree], values: np.ndarray) -> np.ndarray:
    """Exact path-dependent Shapley values of the margin (Lundberg et al. 2018), like ``values``.

    Records that answer all of a tree's splits alike get the same values from it, so each tree is
    solved for one record of each such group.
    """
    quadrature = cache(_quadrature)
    total = np.zeros_like(values)
    for tree in trees:
        answers = {
            node.split: _goes_left(node.split, values) for node in tree if node.split
        }
        if not answers:
            continue
        examples, group = _group_by_split_results(answers.values())
        answers = {split: answer[examples] for split, answer in answers.items()}

        by_feature: dict[int, np.ndarray] = {}
        for leaf_value, steps in _iter_leaf_paths(tree):
            features, shares = _compute_leaf_shap_weights(steps, answers, quadrature)
            for feature, part in zip(features, leaf_value * shares, strict=True):
                by_feature[feature] = by_feature.get(feature, 0.0) + part
        for feature, part in by_feature.items():
            total[feature] += part[group]
    return total
