"""Jobs for data profiling and exploratory analysis before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from holdfast.columns import CATEGORY_COLUMNS, LABEL, leaks_label
from holdfast.functions.text import churn_flag
from holdfast.operators import cleaning, correlation, profiling, sessions
from holdfast.operators.features import number_names
from holdfast.sources.tables import read_table
from holdfast.steps.prepare import numeric_columns, read_extract


def structure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each extract column's type, missing values and cardinality, and flag the target."""
    return profiling.profile_columns(read_table(spark, data_dir, "subscribers"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the extract's numeric columns, with exact quartiles."""
    extract = read_extract(spark, data_dir)
    return profiling.describe(extract, numeric_columns(extract))


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the extract's numeric columns, excluding nulls pairwise."""
    extract = read_extract(spark, data_dir)
    return correlation.pairwise_correlations(extract, numeric_columns(extract))


def corr_no_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the cleaned numeric and indicator columns, excluding those that leak the label."""
    clean_df = _clean_without_leakage(spark, data_dir)
    return correlation.wide_correlations(clean_df, number_names(clean_df))


def top_variance_columns(
    spark: SparkSession, data_dir: str, limit: int = 60
) -> DataFrame:
    """Return the top ``limit`` cleaned numeric and indicator columns by variance, for plotting."""
    clean_df = _clean_without_leakage(spark, data_dir)
    variances = correlation.compute_variances(clean_df, number_names(clean_df))
    return variances.orderBy(desc("sample_variance"), "column_name").limit(limit)


def target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the raw churn labels without normalising them."""
    extract = read_table(spark, data_dir, "subscribers", required=["churn"])
    return profiling.compute_value_proportions(extract, "churn").withColumnRenamed(
        "value", "churn_value"
    )


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate per category value, grouping missing values under the empty string."""
    extract = read_table(
        spark, data_dir, "subscribers", required=[*CATEGORY_COLUMNS, "churn"]
    )
    labelled = extract.withColumn(LABEL, churn_flag(col("churn")))
    customers = cleaning.deduplicate_rows(labelled, LABEL, *CATEGORY_COLUMNS)
    return profiling.compute_churn_rate_by_category(customers, CATEGORY_COLUMNS, LABEL)


def describe_sessions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the session measures in a single pass, with approximate quartiles."""
    telemetry = read_table(spark, data_dir, "telemetry_sessions")
    return profiling.describe_approx(telemetry, sessions.MEASURES)


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each snapshot column's cardinality to distinguish flags, categories and IDs."""
    return profiling.estimate_cardinalities(
        read_table(spark, data_dir, "subscriber_snapshots")
    )


def _clean_without_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    extract = read_extract(spark, data_dir)
    clean_df, _ = cleaning.clean_extract(
        extract.drop(*filter(leaks_label, extract.columns))
    )
    return clean_df
