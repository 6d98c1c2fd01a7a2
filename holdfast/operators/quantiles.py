"""Exact quantiles from sorted value counts.

Spark's ``percentile`` and ``median`` collect all distinct values of a column in one task. Here the
counts stay distributed, and only the two values around each quantile position are selected.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, lit, when

from holdfast.operators.ordering import with_rank
from holdfast.operators.reshape import value_counts


def with_cumulative_counts(counts: DataFrame) -> DataFrame:
    """Rank each column's numeric value counts by value, nulls last, and add running totals.

    The summed columns are ``present``, the non-null count, and ``weighted``, value times count.
    """
    value, n = col("value"), col("n")
    sum_cols = {
        "present": when(value.isNotNull(), n).otherwise(0),
        "weighted": coalesce(value * n, lit(0.0)),
    }
    order = [value.asc_nulls_last()]
    return with_rank(
        counts.withColumns(sum_cols), ["column_name"], order, sums=list(sum_cols)
    )


def quantile(probability: float) -> Column:
    """Build a linearly interpolated quantile aggregate over ``with_cumulative_counts`` output."""
    position = (col("total_present") - 1) * probability
    end = col("running_present")
    start = end - col("present")

    def value_at(index: Column) -> Column:
        return F.max(when((start <= index) & (index < end), col("value")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    weight = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def compute_medians(
    df: DataFrame, numeric_exprs: Mapping[str, Column]
) -> dict[str, float | None]:
    """Return the exact median of each expression, or None if it has no non-null values."""
    cumulative_df = with_cumulative_counts(value_counts(df, numeric_exprs))
    return dict(cumulative_df.groupBy("column_name").agg(quantile(0.5)).collect())
