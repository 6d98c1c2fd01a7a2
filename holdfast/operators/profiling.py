"""Data profiling: schema, summary statistics and cardinalities."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    lit,
    percentile_approx,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from holdfast.functions.numbers import as_numbers
from holdfast.functions.text import blank_to_null, column
from holdfast.operators.quantiles import with_cumulative_counts, quantile
from holdfast.operators.reshape import create_local_dataframe, stack, value_counts

log = logging.getLogger(__name__)

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# 2^14 registers give a standard error of 0.8% and use 16 KB per column.
HLL_LOG_REGISTERS = 14


def _normalise_values(df: DataFrame) -> dict[str, Column]:
    """Return an expression per column that replaces NaN with null and -0.0 with 0.0."""
    return {
        name: (
            when(~isnan(column(name)), column(name) + 0.0)
            if data_type in ("double", "float")
            else column(name)
        )
        for name, data_type in df.dtypes
    }


def _aggregate_per_column(
    df: DataFrame, aggregates: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute each column's aggregates in one pass and return one row per column."""
    summaries = [
        struct(lit(name).alias("column_name"), *agg_exprs)
        for name, agg_exprs in aggregates.items()
    ]
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's type and null/NaN count, plus the table shape. Shuffles no data."""
    dtypes = dict(df.dtypes)
    n_rows = count("*")
    shape = [n_rows.alias("n_rows"), lit(len(dtypes)).alias("n_columns")]
    return _aggregate_per_column(
        df,
        {
            name: [
                lit(dtypes[name]).alias("data_type"),
                *shape,
                (n_rows - count(value)).alias("n_missing"),
            ]
            for name, value in _normalise_values(df).items()
        },
    )


def infer_target_column(distinct_counts: Mapping[str, int]) -> str | None:
    """Infer a raw table's churn column from its column names and cardinalities."""
    exact_matches = [name for name in ("Churn", "churn") if name in distinct_counts]
    binary_cols = [
        name
        for name, n in distinct_counts.items()
        if "churn" in name.lower() and n <= 2
    ]
    indicator_cols = [name for name in binary_cols if "yes" in name.lower()]
    return next(iter(exact_matches + indicator_cols + binary_cols), None)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, missing count, exact cardinality and target flag."""
    counts = value_counts(
        df, {name: v.cast("string") for name, v in _normalise_values(df).items()}
    )
    summaries = counts.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(col("value").isNull(), col("n"))).alias("n_missing"),
        count("value").alias("n_distinct"),
    )
    stats = {summary.column_name: summary for summary in summaries.collect()}
    target = infer_target_column({name: stats[name].n_distinct for name in df.columns})
    if target is None:
        log.warning("No churn target among the columns %s", ", ".join(df.columns))

    report = []
    for position, (name, data_type) in enumerate(df.dtypes, start=1):
        _, n_rows, n_missing, n_distinct = stats[name]
        report.append(
            (
                name,
                position,
                data_type,
                n_rows,
                len(stats),
                n_missing,
                n_distinct,
                name == target,
            )
        )
    return create_local_dataframe(
        df.sparkSession,
        report,
        "column_name string, column_position int, data_type string, n_rows bigint, "
        "n_columns int, n_missing bigint, n_distinct bigint, is_target boolean",
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of numeric values."""
    cumulative_df = with_cumulative_counts(value_counts(df, as_numbers(df, columns)))
    value = col("value")
    n_values = F.max("total_present")
    mean = try_divide("total_weighted", "total_present")
    raw_sum_squares = F.sum(col("n") * F.pow(value - mean, 2))
    sum_squares = when(F.min(value) == F.max(value), 0.0).otherwise(raw_sum_squares)
    return cumulative_df.groupBy("column_name").agg(
        n_values.alias("n_values"),
        F.max(mean).alias("mean_value"),
        when(n_values > 1, sqrt(sum_squares / (n_values - 1))).alias("std_value"),
        F.min(value).alias("min_value"),
        *(quantile(probability).alias(name) for name, probability in QUARTILES.items()),
        F.max(value).alias("max_value"),
    )


def describe_approx(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.001
) -> DataFrame:
    """Compute ``describe`` in one pass without shuffling values; only quartiles are approximate."""
    # Merging sketches increases their rank error, so each gets a quarter of the error tolerance.
    accuracy = round(4 / relative_error)
    summaries = _aggregate_per_column(
        df.withColumns(as_numbers(df, columns)),
        {
            name: [
                count(column(name)).alias("n_values"),
                avg(column(name)).alias("mean_value"),
                stddev_samp(column(name)).alias("std_value"),
                F.min(column(name)).alias("min_value"),
                F.max(column(name)).alias("max_value"),
                percentile_approx(
                    column(name), list(QUARTILES.values()), accuracy
                ).alias("q"),
            ]
            for name in columns
        },
    )
    quartiles = [col("q")[index].alias(name) for index, name in enumerate(QUARTILES)]
    return summaries.select(
        "column_name",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *quartiles,
        "max_value",
    )


def compute_value_proportions(df: DataFrame, column_name: str) -> DataFrame:
    """Return (value, n_rows, proportion) for each non-null value of a column."""
    values = df.select(column(column_name).alias("value")).dropna()
    counts = values.groupBy("value").agg(count("*").alias("n_rows"))
    total = counts.agg(F.sum("n_rows")).scalar()
    return counts.withColumn("proportion", col("n_rows") / total)


def find_binary_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` with exactly two distinct values."""
    if not columns:
        return []
    values = _normalise_values(df.select(*map(column, columns)))
    long_df = stack(df, {name: value.cast("string") for name, value in values.items()})
    distinct_counts = dict(
        long_df.groupBy("column_name").agg(count_distinct("value")).collect()
    )
    return [name for name in columns if distinct_counts.get(name) == 2]


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's non-missing count, HyperLogLog distinct estimate and ``is_binary``.

    Only columns with an estimate near two are counted exactly, so identifiers and free text
    are never shuffled.
    """
    estimates = _aggregate_per_column(
        df,
        {
            name: [
                count(value).alias("n_values"),
                hll_sketch_estimate(
                    hll_sketch_agg(
                        when(value.isNotNull(), xxhash64(value)), HLL_LOG_REGISTERS
                    )
                ).alias("approx_distinct"),
            ]
            for name, value in _normalise_values(df).items()
        },
    ).collect()
    binary_candidates = [
        row.column_name for row in estimates if 1 <= row.approx_distinct <= 3
    ]
    binary_cols = find_binary_columns(df, binary_candidates)
    return create_local_dataframe(
        df.sparkSession,
        [(*row, row.column_name in binary_cols) for row in estimates],
        "column_name string, n_values bigint, approx_distinct bigint, is_binary boolean",
    )


def compute_churn_rate_by_category(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute the customer count and churn rate for each value of the given columns.

    ``label_col`` is the 0/1 churn label. Null and blank values are grouped under the empty string.
    """
    category = coalesce(blank_to_null(col("value")), lit(""))
    return (
        stack(df, {name: column(name) for name in columns}, keep=[label_col])
        .groupBy("column_name", category.alias("category"))
        .agg(count("*").alias("n_customers"), F.sum(label_col).alias("n_churned"))
        .withColumn("churn_rate", col("n_churned") / col("n_customers"))
    )
