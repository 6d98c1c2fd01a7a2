"""Aggregate portal sessions into behaviour features.

Features are derived from *totals*, which are additive across loads. A mean is not additive, so the
totals store its sum and count. All aggregations are partially computed before the shuffle, which
prevents a skewed key, such as a kiosk account with many sessions, from overloading one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from holdfast.columns import KEY
from holdfast.functions.numbers import finite_or_null

CUSTOMER_KEYS = ("customer_id",)
MEASURES = (
    "pages_viewed",
    "session_minutes",
    "payment_failure",
    "support_ticket",
    "add_on_click",
)

_SUM_COLUMNS = ("minutes_sum", "pay_fail_sum", "support_sum", "add_on_sum")
_TOTAL_COLUMNS = ("sess_count", "pages_sum", "pages_count", *_SUM_COLUMNS)
SESSION_FEATURES = ("sess_count", "pages_mean", *_SUM_COLUMNS)


def _sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def aggregate_totals(
    sessions: DataFrame,
    by: Sequence[str] = CUSTOMER_KEYS,
    *extra: Column,
    defer: bool = False,
) -> DataFrame:
    """Compute additive totals and ``extra`` aggregates per ``by`` group. Supports streaming input.

    Set ``defer`` to skip the shuffle when ``add_totals`` runs afterwards. The result then has one
    row per session with its contribution to the totals, and ``extra`` are non-aggregate columns.
    """
    valid_sessions = sessions.filter(col("customer_id").isNotNull())
    metrics = {
        "sess_count": col("session_ts").isNotNull().cast("long"),
        "pages_sum": col("pages_viewed"),
        "pages_count": col("pages_viewed").isNotNull().cast("long"),
        "minutes_sum": finite_or_null(col("session_minutes")),
        "pay_fail_sum": col("payment_failure"),
        "support_sum": col("support_ticket"),
        "add_on_sum": col("add_on_click"),
    }
    if defer:
        # Coalescing with a long zero widens integer columns to the type of their sum.
        zero = lit(0).cast("long")
        filled = (
            coalesce(metric, zero).alias(name) for name, metric in metrics.items()
        )
        return valid_sessions.select(*by, *filled, *extra)
    sums = (_sum_or_zero(metric).alias(name) for name, metric in metrics.items())
    return valid_sessions.groupBy(*by).agg(*sums, *extra)


def add_totals(
    parts: DataFrame, by: Sequence[str] = CUSTOMER_KEYS, *extra: Column
) -> DataFrame:
    """Combine totals from several loads into one row per group."""
    return parts.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS), *extra
    )


def features_from_totals(
    totals: DataFrame, by: Sequence[str] = CUSTOMER_KEYS, *extra: str
) -> DataFrame:
    """Return the six session features for each group, followed by the ``extra`` columns."""
    pages_mean = try_divide("pages_sum", "pages_count").alias("pages_mean")
    return totals.select(*by, "sess_count", pages_mean, *_SUM_COLUMNS, *extra)


def features(sessions: DataFrame) -> DataFrame:
    """Compute the six session features for each customer."""
    return features_from_totals(aggregate_totals(sessions))


def join_session_features(customers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Left join session features to customers, filling missing counts and sums with 0."""
    session_features = features(sessions).withColumnRenamed("customer_id", KEY)
    return customers.join(session_features, KEY, "left").fillna(
        0, subset=["sess_count", *_SUM_COLUMNS]
    )
