"""Business and model settings, including the job defaults."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from holdfast.errors import ConfigurationError

SPLIT_SEED = 42
SAMPLE_SEED = 46


def _validate_fraction(name: str, value: float) -> None:
    if not 0 <= value <= 1:
        raise ConfigurationError(f"{name} must lie between 0 and 1, not {value}")


def _compute_break_even(cost: float, *value_factors: float) -> float:
    """Compute ``cost / product(value_factors)`` from exact decimal values, rounding only once."""
    value = math.prod(Fraction(str(factor)) for factor in value_factors)
    return float(Fraction(str(cost)) / value) if value > 0 else math.inf


@dataclass(frozen=True)
class Campaign:
    """Economic parameters of a retention campaign that contacts the highest-risk customers first.

    ``margin`` is the value of a retained customer, ``effect`` is the assumed fraction of churners
    retained when contacted, and ``budget`` is the maximum fraction of customers to contact.
    """

    margin: float = 100.0
    contact_cost: float = 5.0
    effect: float = 0.2
    budget: float = 0.3

    def __post_init__(self) -> None:
        _validate_fraction("effect", self.effect)
        _validate_fraction("budget", self.budget)
        if self.margin < 0 or self.contact_cost < 0:
            raise ConfigurationError("margin and contact_cost must not be negative")

    @property
    def value_per_risk(self) -> float:
        """The expected gross value of contacting a customer whose churn probability is 1."""
        return self.margin * self.effect

    @property
    def break_even_risk(self) -> float:
        """The churn probability at which a contact breaks even."""
        return _compute_break_even(self.contact_cost, self.margin, self.effect)

    @property
    def break_even_uplift(self) -> float:
        """The (negative) change in churn probability at which an offer breaks even."""
        return -_compute_break_even(self.contact_cost, self.margin)


@dataclass(frozen=True)
class ContactRule:
    """Contact a customer if risk is at least ``min_risk`` and expected value covers the cost."""

    customer_value: float = 100.0
    contact_cost: float = 5.0
    min_risk: float = 0.0

    def __post_init__(self) -> None:
        _validate_fraction("min_risk", self.min_risk)


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters and sampling settings for a gradient-boosted tree classifier.

    Boosting scans the data once per tree level, so training is capped at ``max_rows`` rows, sampled
    by key and stratified by label. Scoring always covers all rows. Training data is partitioned
    into tasks of ``rows_per_task`` rows regardless of cluster size, so the model is reproducible.
    """

    trees: int
    depth: int
    learning_rate: float
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 20
    bins: int = 64
    seed: int = SPLIT_SEED
    max_rows: int = 2_000_000
    rows_per_task: int = 50_000

    def __post_init__(self) -> None:
        if min(self.max_rows, self.rows_per_task) < 1:
            raise ConfigurationError("max_rows and rows_per_task must be positive")
        _validate_fraction("row_share", self.row_share)
        _validate_fraction("feature_share", self.feature_share)


@dataclass(frozen=True)
class DriftTestConfig:
    """Thresholds and chart settings for feature drift detection.

    A feature has drifted if its p-value is below ``significance`` and its distance meets the
    ``min_distance`` threshold. ``histogram_bins`` (numeric features) and ``charted_categories``
    (top categories by frequency) affect only the plotted distributions. The tests use every value.
    """

    significance: float = 0.05
    min_distance: float = 0.1
    histogram_bins: int = 10
    charted_categories: int = 20

    def __post_init__(self) -> None:
        _validate_fraction("significance", self.significance)


STANDARD_CAMPAIGN = Campaign()
STANDARD_DRIFT_TEST = DriftTestConfig()

EXPECTED_VALUE_RULE = ContactRule()
RISK_THRESHOLD_RULE = ContactRule(
    customer_value=120.0, contact_cost=20.0, min_risk=0.35
)

CHURN_BOOSTING = BoostingConfig(
    trees=400, depth=4, learning_rate=0.05, row_share=0.8, feature_share=0.8
)
UPLIFT_BOOSTING = BoostingConfig(
    trees=400, depth=6, learning_rate=0.05, row_share=0.9, feature_share=0.9
)

# For comparisons and explanations: far fewer passes over the data, with a higher learning rate.
COMPACT_BOOSTING = BoostingConfig(trees=30, depth=3, learning_rate=0.25)
