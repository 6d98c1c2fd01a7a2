"""Pearson correlations and variances for raw columns and the wide cleaned table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    avg,
    coalesce,
    col,
    concat,
    count,
    covar_pop,
    explode,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    var_samp,
    when,
)

from holdfast.columns import INDICATORS
from holdfast.execution import materialize, get_shuffle_partitions
from holdfast.functions.numbers import as_numbers
from holdfast.functions.text import column
from holdfast.operators.ordering import with_rank
from holdfast.operators.reshape import create_local_dataframe


def pairwise_correlations(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Correlate every ordered pair of columns, using the rows where both have a numeric value."""
    pairs = list(combinations_with_replacement(names, 2))

    def make_point(a: str, b: str) -> Column:
        return struct(
            lit(a).alias("col_a"),
            lit(b).alias("col_b"),
            column(a).alias("x"),
            column(b).alias("y"),
        )

    numeric_df = df.withColumns(as_numbers(df, names))
    complete_pairs = numeric_df.select(
        inline(array(*starmap(make_point, pairs)))
    ).dropna()
    all_pairs = create_local_dataframe(
        df.sparkSession, pairs, "col_a string, col_b string"
    )
    points = complete_pairs.unionByName(all_pairs, allowMissingColumns=True)

    # Spark's corr raises on a constant column in ANSI mode, so guard the division explicitly.
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    on_diagonal = col("col_a") == col("col_b")
    upper_triangle = points.groupBy("col_a", "col_b").agg(
        count("x").alias("n_pairs"),
        when(both_vary, when(on_diagonal, 1.0).otherwise(pearson)).alias("correlation"),
    )
    swapped_pair = struct(col("col_b").alias("col_a"), col("col_a").alias("col_b"))
    symmetric_pairs = array_distinct(array(struct("col_a", "col_b"), swapped_pair))
    return upper_triangle.select(inline(symmetric_pairs), "n_pairs", "correlation")


def wide_correlations(clean_df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Correlate ``numeric_cols`` and all indicators of a cleaned table, once per unordered pair.

    Only nonzero products are summed, so the work per row doesn't grow with the number of
    categories. The sums and the column pairs stay distributed.
    """
    values = array(*(coalesce(column(name), lit(0.0)) for name in numeric_cols))
    df = materialize(
        clean_df.select(values.cast("array<double>").alias("x"), INDICATORS)
    )
    features = [col("x")[i] for i in range(len(numeric_cols))]
    mean_exprs = (
        when(F.min(x) == F.max(x), F.min(x)).otherwise(avg(x)) for x in features
    )
    n_rows, *means = df.agg(count("*"), *mean_exprs).first()
    # After mean centring, each column sums to 0 and a constant column is exactly 0 in every row.
    centred = {
        name: x - (m or 0.0)
        for name, x, m in zip(numeric_cols, features, means, strict=True)
    }
    products = materialize(_sum_cross_products(df, centred))

    # A binary column's sum of squares equals its sum.
    sum_of_squares = col("product")
    total = when(col("col_a").isin(list(numeric_cols)), 0.0).otherwise(sum_of_squares)
    centred_norm = sqrt(sum_of_squares - total * try_divide(total, lit(n_rows)))
    column_stats = products.filter("col_a = col_b").select(
        col("col_a").alias("name"),
        total.alias("total"),
        centred_norm.alias("deviation"),
    )
    pairs = _build_column_pairs(column_stats).join(products, ["col_a", "col_b"], "left")
    mean_correction = col("a.total") * try_divide("b.total", lit(n_rows))
    co_moment = coalesce("product", lit(0.0)) - mean_correction
    pearson = try_divide(co_moment, col("a.deviation") * col("b.deviation"))
    return pairs.select("col_a", "col_b", pearson.alias("correlation"))


def _sum_cross_products(
    df: DataFrame, numeric_exprs: Mapping[str, Column]
) -> DataFrame:
    """Sum products of co-occurring columns into (col_a, col_b, product) with ``col_a <= col_b``."""

    def make_term(a: Column, b: Column, product: Column) -> Column:
        sorted_pair = least(a, b).alias("col_a"), greatest(a, b).alias("col_b")
        return struct(*sorted_pair, product.cast("double").alias("product"))

    terms_type = "array<struct<col_a: string, col_b: string, product: double>>"
    numeric_terms = (
        make_term(lit(a), lit(b), F.sum(numeric_exprs[a] * numeric_exprs[b]))
        for a, b in combinations_with_replacement(numeric_exprs, 2)
    )
    numeric_df = df.agg(array(*numeric_terms).cast(terms_type).alias("terms"))

    # Pre-aggregate customers with the same indicators before generating indicator pairs.
    indicator_groups = df.groupBy(INDICATORS).agg(
        count("*").alias("n"), array(*map(F.sum, numeric_exprs.values())).alias("sums")
    )
    indicator = col("own")
    mixed_terms = (
        make_term(indicator, lit(name), col("sums")[i])
        for i, name in enumerate(numeric_exprs)
    )
    co_occurring = F.filter(INDICATORS, lambda other: other >= indicator)
    indicator_terms = transform(
        co_occurring, lambda other: make_term(indicator, other, col("n"))
    )
    indicator_df = indicator_groups.withColumn("own", explode(INDICATORS)).select(
        concat(array(*mixed_terms).cast(terms_type), indicator_terms).alias("terms")
    )
    all_terms = (
        numeric_df.union(indicator_df).select(inline_outer("terms")).dropna(how="all")
    )
    return all_terms.groupBy("col_a", "col_b").agg(F.sum("product").alias("product"))


def _build_column_pairs(column_stats: DataFrame) -> DataFrame:
    """Self-join to pair each row (``a``) with every row (``b``) that sorts after it by ``name``."""
    ranked = with_rank(column_stats, [], [asc("name")])
    row = struct(*column_stats.columns)
    later_ranks = explode(sequence(col("rank") + 1, "n_rows")).alias("rank")
    repartitioned = ranked.repartition(
        get_shuffle_partitions(column_stats.sparkSession), "rank"
    )
    left_df = repartitioned.filter("rank < n_rows").select(row.alias("a"), later_ranks)
    pairs = left_df.join(ranked.select(row.alias("b"), "rank"), "rank")
    return pairs.withColumns({"col_a": col("a.name"), "col_b": col("b.name")})


def compute_variances(clean_df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Compute the sample variance of ``numeric_cols`` and all indicators, where it is defined."""
    df = materialize(clean_df.select(*map(column, numeric_cols), INDICATORS))
    n_rows, *variances = df.agg(
        count("*"), *map(var_samp, map(column, numeric_cols))
    ).first()
    numeric_variances = create_local_dataframe(
        clean_df.sparkSession,
        zip(numeric_cols, variances, strict=True),
        "column_name string, sample_variance double",
    )
    # Derive a binary column's variance from its count of ones so that equal variances tie exactly.
    n_ones = count("*").cast("double")
    variance = try_divide(n_ones * (n_rows - n_ones), lit(float(n_rows * (n_rows - 1))))
    indicator_variances = (
        df.select(explode(INDICATORS).alias("column_name"))
        .groupBy("column_name")
        .agg(variance.alias("sample_variance"))
    )
    return numeric_variances.unionByName(indicator_variances).dropna()
