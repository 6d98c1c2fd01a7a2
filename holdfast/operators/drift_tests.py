"""The full drift report: a statistical test per feature, and histograms for plotting.

On a large sample a significance test flags differences too small to matter, and on a small one a
distance is mostly noise. Both are therefore always reported, and both are required to flag drift.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    format_string,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from holdfast.execution import materialize, run_concurrently
from holdfast.operators import drift
from holdfast.operators.reshape import create_local_dataframe
from holdfast.settings import STANDARD_DRIFT_TEST, DriftTestConfig

OTHER_CATEGORIES = "(all others)"


class DriftTestResult(NamedTuple):
    """The result of one feature's test. ``score`` is its p-value."""

    test_name: str
    score: float | None
    threshold: float
    distance: float | None
    min_distance: float
    drifted: bool


def ks_p_value(statistic: float, n_reference: int, n_current: int) -> float:
    """Return the asymptotic two-sample Kolmogorov-Smirnov p-value with Stephens' correction."""
    sqrt_effective_n = math.sqrt(n_reference * n_current / (n_reference + n_current))
    scaled = (sqrt_effective_n + 0.12 + 0.11 / sqrt_effective_n) * statistic
    if scaled < 0.2:
        return 1.0
    return min(
        1.0,
        2 * sum((-1) ** k * math.exp(-2 * ((k + 1) * scaled) ** 2) for k in range(100)),
    )


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return the chi-square upper-tail p-value, using Wilson-Hilferty for very large ``dof``."""
    if dof < 1 or statistic <= 0:
        return 1.0
    if dof > 10_000:
        variance = 2 / (9 * dof)
        z = (math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance)
        return math.erfc(z / math.sqrt(2)) / 2
    half_stat = statistic / 2
    exponents = (k / 2 for k in range(dof % 2, dof - 1, 2))
    series = sum(
        math.exp(a * math.log(half_stat) - half_stat - math.lgamma(a + 1))
        for a in exponents
    )
    return min(1.0, series + (math.erfc(math.sqrt(half_stat)) if dof % 2 else 0.0))


def run_drift_test(metrics: Row, config: DriftTestConfig) -> DriftTestResult:
    """Run the test for a feature's type on its row of drift metrics.

    Categorical features use the likelihood-ratio test, because Pearson's chi-square test would
    flag a single rare value as drift.
    """
    is_numeric = metrics.kind == drift.NUMERIC
    p_value = None
    drifted = False
    if metrics.n_reference and metrics.n_current:
        if is_numeric:
            p_value = ks_p_value(
                metrics.ks_statistic, metrics.n_reference, metrics.n_current
            )
        else:
            p_value = chi_square_p_value(metrics.g_statistic, metrics.n_distinct - 1)
        drifted = (
            p_value < config.significance and metrics.distance >= config.min_distance
        )
    test_name = "kolmogorov_smirnov" if is_numeric else "likelihood_ratio"
    return DriftTestResult(
        test_name,
        p_value,
        config.significance,
        metrics.distance,
        config.min_distance,
        drifted,
    )


def _bin_numeric_values(aligned_df: DataFrame, n_bins: int) -> DataFrame:
    """Assign values to equal-width bins that span the range of both datasets."""
    non_null_df = aligned_df.filter(col("value").isNotNull())
    ranges_df = non_null_df.groupBy("feature").agg(
        F.min("value").alias("low"),
        ((F.max("value") - F.min("value")) / n_bins).alias("width"),
    )
    offset = coalesce(try_divide(col("value") - col("low"), "width"), lit(0.0))
    bin_index = least(floor(offset), lit(n_bins - 1))
    edges = (col("low") + (bin_index + i) * col("width") for i in (0, 1))
    return non_null_df.join(ranges_df, "feature").withColumns(
        {"place": bin_index, "bin": format_string("%.2f to %.2f", *edges)}
    )


def _bin_categorical_values(aligned_df: DataFrame, top_n: int) -> DataFrame:
    """Assign a bin to each of the ``top_n`` most frequent values and group the rest into one."""
    non_null_df = aligned_df.filter(col("value").isNotNull())
    frequency_window = Window.partitionBy("feature").orderBy(
        desc(col("in_reference") + col("in_current")), "value"
    )
    # Spark applies the row_number limit before the shuffle, so no task gets all of a feature's rows.
    ranked_df = non_null_df.select(
        "feature", "value", row_number().over(frequency_window).alias("place")
    )
    rank = col("place")
    return non_null_df.join(
        ranked_df.filter(rank <= top_n), ["feature", "value"], "left"
    ).withColumns(
        {
            "place": coalesce(rank, lit(top_n + 1)),
            "bin": when(rank.isNull(), OTHER_CATEGORIES).otherwise(col("value")),
        }
    )


def _build_histograms(binned_df: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(side).alias(side) for side in ("in_reference", "in_current")]
    bin_struct = struct("place", "bin", "in_reference", "in_current")

    def to_shares(bin_counts: Column) -> Column:
        return struct(
            bin_counts.bin.alias("bin"),
            try_divide(bin_counts.in_reference, "in_reference").alias(
                "reference_share"
            ),
            try_divide(bin_counts.in_current, "in_current").alias("current_share"),
        )

    return (
        binned_df.groupBy("feature", "place", "bin")
        .agg(*sum_exprs)
        .groupBy("feature")
        .agg(sort_array(collect_list(bin_struct)).alias("bars"), *sum_exprs)
        .select("feature", transform("bars", to_shares).alias("distribution"))
    )


def _run_feature_tests(
    metrics_df: DataFrame, binned_df: DataFrame, config: DriftTestConfig
) -> DataFrame:
    """Test each feature and attach its histograms. ``metrics_df`` has one row per feature."""
    metric_rows = metrics_df.collect()
    results_df = create_local_dataframe(
        metrics_df.sparkSession,
        [
            (
                row.feature,
                row.kind,
                row.n_reference,
                row.n_current,
                *run_drift_test(row, config),
            )
            for row in metric_rows
        ],
        "feature string, kind string, n_reference bigint, n_current bigint, test_name string, "
        "score double, threshold double, distance double, min_distance double, drifted boolean",
    )
    return results_df.join(_build_histograms(binned_df), "feature", "left")


def build_drift_report(
    reference: DataFrame,
    current: DataFrame,
    config: DriftTestConfig = STANDARD_DRIFT_TEST,
) -> DataFrame:
    """Return one row per shared feature: test, p-value, distance, drift flag and histograms."""
    numeric_cols, categorical_cols = drift.get_shared_features(reference, current)

    def run_numeric_tests() -> DataFrame:
        aligned_df = materialize(
            drift.align_numeric_counts(reference, current, numeric_cols)
        )
        return _run_feature_tests(
            drift.compute_numeric_drift(aligned_df),
            _bin_numeric_values(aligned_df, config.histogram_bins),
            config,
        )

    def run_categorical_tests() -> DataFrame:
        aligned_df = materialize(
            drift.align_categorical_counts(reference, current, categorical_cols)
        )
        binned_df = _bin_categorical_values(aligned_df, config.charted_categories)
        return _run_feature_tests(
            drift.compute_categorical_drift(aligned_df), binned_df, config
        )

    jobs = [
        job
        for job, columns in (
            (run_numeric_tests, numeric_cols),
            (run_categorical_tests, categorical_cols),
        )
        if columns
    ]
    return reduce(DataFrame.union, run_concurrently(reference.sparkSession, *jobs))
