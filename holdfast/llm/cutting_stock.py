"""Column generation solver for the cutting-stock problem on a histogram of lengths.

A pattern specifies how many pieces of each length go into one sequence. A linear program chooses
how often to use each pattern, and a knapsack subproblem uses its dual prices to find improving
patterns (Gilmore and Gomory, 1961). Runtime depends on the number of distinct lengths, not on the
number of pieces.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

EPSILON = 1e-9
ROUNDING_NOISE = 1e-13
# Stop when the LP relaxation is within this gap of its lower bound, or after PRICING_ROUNDS rounds.
RELATIVE_GAP = 1e-4
PRICING_ROUNDS = 60
COLUMNS_PER_ROUND = 24


class Pattern(NamedTuple):
    """A cutting pattern for ``runs`` sequences, each with ``pieces[length]`` pieces per length."""

    pieces: dict[int, int]
    runs: int


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that cover ``histogram`` exactly, aiming to minimise the sequence count.

    The LP solution is rounded down and the remaining pieces are packed greedily, longest first.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    remaining = np.array([histogram[length] for length in lengths])
    patterns = []

    def add_pattern(column: np.ndarray, max_runs: float) -> None:
        nonzero = np.flatnonzero(column)
        runs = int(min(max_runs, (remaining[nonzero] // column[nonzero]).min()))
        if runs > 0:
            remaining[nonzero] -= runs * column[nonzero]
            patterns.append(
                Pattern({int(lengths[i]): int(column[i]) for i in nonzero}, runs)
            )

    for column, runs in zip(
        *solve_lp_relaxation(lengths, remaining, capacity), strict=True
    ):
        add_pattern(column, runs + EPSILON)
    while remaining.any():
        add_pattern(_greedy_pattern(lengths, remaining, capacity), np.inf)
    return patterns


def solve_lp_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation with the revised simplex method.

    Return the patterns, one per row, and the fractional run counts that meet the demand.
    """
    basis, inverse, runs = _initial_basis(lengths, demand, capacity)
    lower_bound = lengths @ demand / capacity
    for _ in range(PRICING_ROUNDS):
        prices = inverse.sum(axis=0)
        columns = list(_generate_priced_patterns(lengths, prices, capacity))
        lower_bound = max(lower_bound, runs.sum() / max(prices @ columns[0], 1))
        if runs.sum() <= lower_bound * (1 + RELATIVE_GAP):
            break
        for column in columns:
            nonzero = np.flatnonzero(column)
            direction = inverse[:, nonzero] @ column[nonzero]
            if direction.sum() > 1 + EPSILON:
                basis[_pivot(inverse, runs, direction)] = column
    return basis, runs


def _pivot(inverse: np.ndarray, runs: np.ndarray, direction: np.ndarray) -> int:
    """Apply a simplex pivot to ``inverse`` and ``runs`` in place and return the pivot row index."""
    candidates = np.flatnonzero(direction > EPSILON * direction.max())
    leaving = candidates[
        np.argmin((runs[candidates] + EPSILON) / direction[candidates])
    ]
    step = runs[leaving] / direction[leaving]
    np.maximum(runs - step * direction, 0, out=runs)
    runs[leaving] = step
    _update_inverse(inverse, direction, leaving)
    return leaving


def _update_inverse(inverse: np.ndarray, direction: np.ndarray, leaving: int) -> None:
    pivot_row = inverse[leaving] / direction[leaving]
    nonzero = np.flatnonzero(np.abs(direction) > ROUNDING_NOISE)
    inverse[nonzero] -= np.outer(direction[nonzero], pivot_row)
    inverse[leaving] = pivot_row


def _generate_priced_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Yield the highest-priced pattern, then the best patterns containing other lengths."""
    best_value = np.zeros(capacity + 1)
    last_piece = np.full(capacity + 1, -1)
    for piece, (length, price) in enumerate(
        zip(lengths.tolist(), prices.tolist(), strict=True)
    ):
        if price <= best_value[length] + EPSILON:
            continue
        # Binary decomposition: bundles of 1, 2, 4, ... pieces cover every possible count.
        while length <= capacity:
            candidate_value = best_value[:-length] + price
            improved = candidate_value > best_value[length:] + EPSILON
            best_value[length:][improved], last_piece[length:][improved] = (
                candidate_value[improved],
                piece,
            )
            length, price = 2 * length, 2 * price

    pattern_values = prices + best_value[capacity - lengths]
    for piece in np.argsort(-pattern_values, kind="stable")[:COLUMNS_PER_ROUND]:
        column = np.zeros(len(lengths), np.int64)
        remaining_capacity = capacity
        while piece >= 0:
            column[piece] += 1
            remaining_capacity -= lengths[piece]
            piece = last_piece[remaining_capacity]
        yield column


def _initial_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a greedy initial basis, its inverse and its run counts.

    Each pattern exhausts the demand for one length and is stored in that length's row.
    """
    remaining = demand.astype(float)
    max_counts = demand.copy()
    n = len(lengths)
    basis = np.eye(n, dtype=np.int64)
    inverse = np.eye(n)
    runs = np.zeros(n)
    while max_counts.any():
        column = _greedy_pattern(lengths, max_counts, capacity)
        nonzero = np.flatnonzero(column)
        exhausted = nonzero[np.argmin(remaining[nonzero] / column[nonzero])]
        basis[exhausted], runs[exhausted] = (
            column,
            max(remaining[exhausted], 0) / column[exhausted],
        )
        _update_inverse(inverse, inverse[:, nonzero] @ column[nonzero], exhausted)
        remaining -= runs[exhausted] * column
        max_counts[exhausted] = 0
    return basis, inverse, runs


def _greedy_pattern(
    lengths: np.ndarray, max_counts: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a pattern by repeatedly adding the longest piece that fits, up to ``max_counts``."""
    column = np.zeros(len(lengths), np.int64)
    candidates = np.flatnonzero(max_counts)
    end = len(candidates)
    while end := bisect_right(candidates, capacity, hi=end, key=lengths.__getitem__):
        end -= 1
        piece = candidates[end]
        column[piece] = min(max_counts[piece], capacity // lengths[piece])
        capacity -= column[piece] * lengths[piece]
    return column
