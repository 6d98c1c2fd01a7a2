"""Per-feature drift metrics between reference data and current data.

Both datasets are first aggregated to value counts. Every metric is computed exactly from these
counts, which stay distributed regardless of a feature's cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    percentile_approx,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import BooleanType, FractionalType, NumericType

from holdfast.columns import BILLING_COLUMNS, IDENTIFIERS, INDICATORS
from holdfast.errors import SchemaError
from holdfast.execution import materialize
from holdfast.functions.numbers import as_numbers, finite_or_null
from holdfast.functions.text import blank_to_null, column
from holdfast.operators.joins import join_lookup_table
from holdfast.operators.ordering import with_rank
from holdfast.operators.reshape import create_local_dataframe, value_counts

NUMERIC = "numeric"
CATEGORICAL = "categorical"

# Inclusive thresholds: the distance for feature drift, and the drifted share for dataset drift.
DISTANCE_THRESHOLD = 0.1
DRIFTED_SHARE_THRESHOLD = 0.5

# Floors that keep the metrics finite for constant features and values missing from one dataset.
MIN_STDDEV = 0.001
ZERO_SHARE_EPSILON = 0.0001

_RESULT_COLUMNS = ("feature", "kind", "n_reference", "n_current", "distance", "drifted")
_NO_SHARED_FEATURES_MESSAGE = (
    "The reference data and the current data have no feature in common"
)


class FeatureColumns(NamedTuple):
    """The columns to compare, grouped by feature type."""

    numeric: Sequence[str]
    categorical: Sequence[str]


class Periods(NamedTuple):
    """A date column of the current data and its values; each period is compared separately."""

    column: str
    starts: Sequence[date]


def get_shared_features(reference: DataFrame, current: DataFrame) -> FeatureColumns:
    """Return the shared non-identifier columns. Billing and fractional columns are numeric."""
    candidates = set(current.columns) - set(IDENTIFIERS)
    shared_fields = [field for field in reference.schema if field.name in candidates]
    if not shared_fields:
        raise SchemaError(_NO_SHARED_FEATURES_MESSAGE)
    numeric_cols = [
        field.name
        for field in shared_fields
        if field.name in BILLING_COLUMNS or isinstance(field.dataType, FractionalType)
    ]
    return FeatureColumns(
        numeric_cols,
        [field.name for field in shared_fields if field.name not in numeric_cols],
    )


def count_numeric_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the values of numeric features, treating anything but a finite number as null."""
    return value_counts(df, as_numbers(df, columns), by)


def count_categorical_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the values of categorical features as strings. Blanks are null, and 1 equals 1.0."""
    schema = df.schema

    def cast_to_string(name: str) -> Column:
        if isinstance(schema[name].dataType, NumericType):
            return (finite_or_null(column(name).cast("double")) + 0.0).cast("string")
        return column(name).cast("string")

    counts_df = value_counts(df, {name: cast_to_string(name) for name in columns}, by)
    return counts_df.withColumn("value", blank_to_null(col("value")))


def align_value_counts(
    reference_counts: DataFrame,
    current_counts: DataFrame,
    periods: Periods | None = None,
) -> DataFrame:
    """Return ([period,] feature, value, in_reference, in_current) rows; missing values count 0."""
    if periods:
        period_starts = lit(list(periods.starts)).cast("array<date>")
        reference_counts = reference_counts.withColumn(
            periods.column, explode(period_starts)
        )
    combined_df = reference_counts.withColumn("side", lit("in_reference")).unionByName(
        current_counts.withColumn("side", lit("in_current"))
    )

    def sum_counts(side: str) -> Column:
        should_count = (col("side") == side) & col("value").isNotNull()
        return F.sum(when(should_count, col("n")).otherwise(0)).alias(side)

    group_cols = [
        *_get_period_columns(periods),
        col("column_name").alias("feature"),
        "value",
    ]
    return combined_df.groupBy(*group_cols).agg(
        sum_counts("in_reference"), sum_counts("in_current")
    )


def align_numeric_counts(
    reference: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    periods: Periods | None = None,
) -> DataFrame:
    """Count numeric values in both tables and combine them with ``align_value_counts``."""
    current_counts = count_numeric_values(
        current, columns, _get_period_columns(periods)
    )
    return align_value_counts(
        count_numeric_values(reference, columns), current_counts, periods
    )


def align_categorical_counts(
    reference: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    periods: Periods | None = None,
) -> DataFrame:
    """Count categorical values in both tables and combine them with ``align_value_counts``."""
    current_counts = count_categorical_values(
        current, columns, _get_period_columns(periods)
    )
    return align_value_counts(
        count_categorical_values(reference, columns), current_counts, periods
    )


def _get_period_columns(periods: Periods | None) -> list[str]:
    return [periods.column] if periods else []


def _distribution_metric_exprs() -> list[Column]:
    """Build order-independent aggregates. Distances are null if either dataset has no values."""
    in_reference = col("in_reference")
    in_current = col("in_current")
    n_reference = col("total_in_reference")
    n_current = col("total_in_current")
    p = try_divide(in_reference, n_reference)
    q = try_divide(in_current, n_current)

    def js_divergence_term(share: Column) -> Column:
        return when(share == 0, 0.0).otherwise(share * log(2 * share / (p + q)))

    def g_statistic_term(count: Column, share: Column) -> Column:
        pooled_share = (in_reference + in_current) / (n_reference + n_current)
        return when(count == 0, 0.0).otherwise(count * log(share / pooled_share))

    def smooth(share: Column) -> Column:
        return when(share == 0, ZERO_SHARE_EPSILON).otherwise(share)

    js_divergence = F.sum(js_divergence_term(p) + js_divergence_term(q)) / 2
    log_likelihood_ratio = g_statistic_term(in_reference, p) + g_statistic_term(
        in_current, q
    )
    return [
        F.sum(in_reference).alias("n_reference"),
        F.sum(in_current).alias("n_current"),
        F.count("value").alias("n_distinct"),
        count_if((in_reference == 0) & (in_current > 0)).alias("n_new_values"),
        sqrt(F.abs(js_divergence)).alias("js_distance"),
        F.sum((smooth(q) - smooth(p)) * log(smooth(q) / smooth(p))).alias("psi"),
        (2 * F.sum(log_likelihood_ratio)).alias("g_statistic"),
    ]


def _with_drift_flag(
    metrics_df: DataFrame, kind: Column | str, distance: Column
) -> DataFrame:
    drifted = coalesce(distance >= DISTANCE_THRESHOLD, lit(False))
    return metrics_df.withColumns(
        {"kind": lit(kind), "distance": distance, "drifted": drifted}
    )


def compute_categorical_drift(
    aligned_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute Jensen-Shannon distance, PSI and the drift flag from ``align_value_counts``."""
    group_cols = [*by, "feature"]
    totals_df = aligned_df.groupBy(*group_cols).agg(
        *(F.sum(side).alias(f"total_{side}") for side in ("in_reference", "in_current"))
    )
    metrics_df = (
        aligned_df.join(totals_df, group_cols)
        .groupBy(*group_cols)
        .agg(*_distribution_metric_exprs())
    )
    return _with_drift_flag(metrics_df, CATEGORICAL, col("js_distance"))


def compute_numeric_drift(aligned_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the KS statistic, Wasserstein distance and drift flag from ``align_value_counts``."""
    group_cols = [*by, "feature"]
    value = col("value")
    ranked_df = with_rank(
        aligned_df.withColumn("mass", coalesce(value * col("in_reference"), lit(0.0))),
        group_cols,
        [value.asc_nulls_last()],
        sums=["in_reference", "in_current", "mass"],
        look_ahead=["value"],
    )
    cdf_diff = F.abs(
        try_divide("running_in_reference", "total_in_reference")
        - try_divide("running_in_current", "total_in_current")
    )
    wasserstein = F.sum(cdf_diff * coalesce(col("next.value") - value, lit(0.0)))

    mean = try_divide("total_mass", "total_in_reference")
    sum_of_squares = F.sum(
        when(col("in_reference") > 0, col("in_reference") * (value - mean) ** 2)
    )
    stddev = sqrt(try_divide(sum_of_squares, F.sum("in_reference")))
    metrics_df = ranked_df.groupBy(*group_cols).agg(
        *_distribution_metric_exprs(),
        (count_if(~value.isin(0, 1)) == 0).alias("is_flag"),
        F.max(cdf_diff).alias("ks_statistic"),
        wasserstein.alias("wasserstein"),
        (wasserstein / greatest(stddev, lit(MIN_STDDEV))).alias("normed_distance"),
    )
    return _with_drift_flag(metrics_df, NUMERIC, col("normed_distance"))


def feature_drift(
    reference: DataFrame, current: DataFrame, periods: Periods | None = None
) -> DataFrame:
    """Return the type, distance and drift flag of every feature that the two tables share."""
    numeric_cols, categorical_cols = get_shared_features(reference, current)
    by = _get_period_columns(periods)
    results = []
    if numeric_cols:
        results.append(
            compute_numeric_drift(
                align_numeric_counts(reference, current, numeric_cols, periods), by
            )
        )
    if categorical_cols:
        aligned_df = align_categorical_counts(
            reference, current, categorical_cols, periods
        )
        results.append(compute_categorical_drift(aligned_df, by))
    return reduce(DataFrame.union, (df.select(*by, *_RESULT_COLUMNS) for df in results))


def encoded_drift(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Compute ``feature_drift`` for feature tables, treating each indicator as a 0/1 column.

    A feature is categorical if it is a string, or if all its values in both tables are 0 or 1.
    """
    shared_cols = set(reference.columns) & set(current.columns) - {INDICATORS}
    string_cols = sorted(
        shared_cols - (_get_numeric_columns(reference) & _get_numeric_columns(current))
    )
    count_dfs = [
        materialize(_count_encoded_values(df.drop(*string_cols), other_df))
        for df, other_df in ((reference, current), (current, reference))
    ]
    shared_names_df = materialize(
        count_dfs[0].select("column_name").intersect(count_dfs[1].select("column_name"))
    )
    if not string_cols and shared_names_df.isEmpty():
        raise SchemaError(_NO_SHARED_FEATURES_MESSAGE)

    join_keys = {"column_name": col("column_name")}
    metrics_df = compute_numeric_drift(
        align_value_counts(
            *(
                join_lookup_table(df, shared_names_df, join_keys, "inner")
                for df in count_dfs
            )
        )
    )
    is_binary = col("is_flag")
    kind = when(is_binary, CATEGORICAL).otherwise(NUMERIC)
    distance = when(is_binary, col("js_distance")).otherwise(col("normed_distance"))
    results = [_with_drift_flag(metrics_df, kind, distance)]
    if string_cols:
        results.append(
            compute_categorical_drift(
                align_categorical_counts(reference, current, string_cols)
            )
        )
    return reduce(DataFrame.union, (df.select(*_RESULT_COLUMNS) for df in results))


def _get_numeric_columns(df: DataFrame) -> set[str]:
    return {
        field.name
        for field in df.schema
        if field.name in BILLING_COLUMNS
        or isinstance(field.dataType, NumericType | BooleanType)
    }


def _count_encoded_values(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Count the values of the indicators and of numeric columns that ``other_df`` might share."""
    numeric_cols = _get_numeric_columns(df)
    if INDICATORS not in other_df.columns:
        numeric_cols &= set(other_df.columns)
    counts_df = create_local_dataframe(
        df.sparkSession, [], "column_name string, value double, n bigint"
    )
    if numeric_cols:
        counts_df = count_numeric_values(df, sorted(numeric_cols))
    if INDICATORS not in df.columns:
        return counts_df
    indicator_counts = (
        df.select(explode(INDICATORS).alias("name")).groupBy("name").count()
    )
    counts_by_value = create_map(lit(1.0), "count", lit(0.0), df.count() - col("count"))
    return counts_df.union(indicator_counts.select("name", explode(counts_by_value)))


def summarise_dataset_drift(drift_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count and list the drifted features, and flag dataset-level drift."""
    drifted_share = count_if("drifted") / F.count("*")
    drifted_features = sort_array(collect_list(when(col("drifted"), col("feature"))))
    return drift_df.groupBy(*by).agg(
        F.count("*").cast("int").alias("n_features"),
        count_if("drifted").cast("int").alias("n_drifted"),
        drifted_share.alias("share_drifted"),
        (drifted_share >= DRIFTED_SHARE_THRESHOLD).alias("dataset_drift"),
        drifted_features.alias("drifted_features"),
    )


def estimate_ks_statistics(
    df: DataFrame, columns: Sequence[str], period_col: str, tolerance: float = 0.005
) -> DataFrame:
    """Estimate each period's Kolmogorov-Smirnov statistic against rows with a null ``period_col``.

    A single pass reduces every period and feature to evenly spaced quantiles. For each sample, the
    spacing error is at most a fifth of ``tolerance`` and the sketch error a twentieth, so the
    estimate stays within ``tolerance``.
    """
    n_quantiles = round(2.5 / tolerance)
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    sketch_exprs = [
        struct(
            lit(name).alias("feature"),
            F.count(value).alias("n"),
            percentile_approx(value, probabilities, round(20 / tolerance)).alias(
                "points"
            ),
        )
        for name, value in as_numbers(df, columns).items()
    ]
    sketches_df = materialize(
        df.groupBy(period_col)
        .agg(array(*sketch_exprs).alias("all"))
        .select(period_col, inline("all"))
    )
    reference = sketches_df.filter(col(period_col).isNull()).select(
        "feature",
        col("n").alias("n_reference"),
        col("points").alias("reference_points"),
    )
    quantiles_df = (
        sketches_df.filter(col(period_col).isNotNull())
        .join(reference, "feature", "left")
        .select(
            "*",
            posexplode_outer(concat("points", "reference_points")).alias("i", "value"),
        )
    )
    cumulative_window = Window.partitionBy(period_col, "feature").orderBy("value")
    cumulative_diff = F.sum(when(col("i") < n_quantiles, 1).otherwise(-1)).over(
        cumulative_window
    )
    return (
        quantiles_df.withColumn(
            "gap", when(col("value").isNotNull(), F.abs(cumulative_diff) / n_quantiles)
        )
        .groupBy(period_col, "feature")
        .agg(
            coalesce(F.max("n_reference"), lit(0)).alias("n_reference"),
            F.max("n").alias("n_current"),
            F.max("gap").alias("ks_estimate"),
        )
    )
