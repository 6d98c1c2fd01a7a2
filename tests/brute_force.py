"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import Any

import numpy as np

from holdfast.operators.requests import FIELDS, NUMERIC_FIELDS, OPTIONAL_FIELDS

Nodes = Sequence[Mapping[str, Any]]


def auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Return the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    values = np.asarray(scores)
    is_positive = np.asarray(labels) == 1
    return float(
        (np.sign(values[is_positive, None] - values[~is_positive]).mean() + 1) / 2
    )


def ks_statistic(sample_a: Sequence[float], sample_b: Sequence[float]) -> float:
    """Return the maximum absolute difference between two empirical CDFs."""
    points = np.concatenate([sample_a, sample_b])
    cdf_a, cdf_b = (
        np.searchsorted(np.sort(x), points, side="right") / len(x)
        for x in (sample_a, sample_b)
    )
    return float(np.abs(cdf_a - cdf_b).max())


def expected_tree_value(
    nodes: Nodes,
    record: Mapping[str, Any],
    known_features: Sequence[str],
    node_id: int = 0,
) -> float:
    """Return a tree's expected leaf value given the record's values for ``known_features``."""
    node = nodes[node_id]
    if node.get("feature") is None:
        return node["leaf_value"]
    children = (node["left_child"], node["right_child"])
    if node["feature"] not in known_features:
        weighted_values = (
            nodes[child]["cover"]
            * expected_tree_value(nodes, record, known_features, child)
            for child in children
        )
        return sum(weighted_values) / node["cover"]
    value = record.get(node["feature"], 0)
    is_missing = value is None or math.isnan(value)
    goes_left = node["missing_left"] if is_missing else value < node["threshold"]
    return expected_tree_value(
        nodes, record, known_features, children[0 if goes_left else 1]
    )


def shapley_values(
    trees: Sequence[Nodes], record: Mapping[str, Any]
) -> dict[str, float]:
    """Compute exact Shapley values by enumerating every subset of each tree's features."""
    values: dict[str, float] = {}
    for nodes in trees:
        features = {node.get("feature") for node in nodes} - {None}
        for feature in features:
            for size in range(len(features)):
                weight = 1 / (len(features) * math.comb(len(features) - 1, size))
                for subset in combinations(features - {feature}, size):
                    contribution = expected_tree_value(
                        nodes, record, [*subset, feature]
                    ) - expected_tree_value(nodes, record, subset)
                    values[feature] = values.get(feature, 0.0) + weight * contribution
    return values


def fit_ridge_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit the intercept and coefficients with Newton's method; the intercept is not penalised."""
    design = np.column_stack([np.ones(len(features)), features])
    ridge = np.diag([0] + [2 * penalty] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (p - labels) / len(labels) + ridge @ weights
        hessian = (design.T * p * (1 - p)) @ design / len(labels) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _as_number(value: Any) -> float | None:
    if isinstance(value, int | float):
        return float(value)
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if isinstance(value, str) and re.fullmatch(decimal_pattern, value.strip()):
        return float(value) if math.isfinite(float(value)) else None
    return None


def bad_fields(payload: str) -> list[str]:
    """Return the request fields that fail validation, using the standard library JSON parser."""
    try:
        request = json.loads(payload, parse_constant=_reject_json_constant)
    except ValueError:
        request = None
    if not isinstance(request, dict):
        return ["payload"]

    def is_valid(field: str) -> bool:
        value = request.get(field)
        if field in NUMERIC_FIELDS:
            number = _as_number(value)
            return number is not None and (
                field != "SeniorCitizen" or number.is_integer()
            )
        return isinstance(value, str) or (value is None and field in OPTIONAL_FIELDS)

    return sorted(field for field in FIELDS if not is_valid(field))
