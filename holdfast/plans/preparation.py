"""Jobs that build clean tables, feature tables, splits and samples from the raw extract."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit, to_json

from holdfast.columns import (
    BILLING_COLUMNS,
    IDENTIFIERS,
    INDICATORS,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
)
from holdfast.execution import materialize
from holdfast.functions.text import churn_flag, column
from holdfast.operators import cleaning, features, sampling, sessions, uploads
from holdfast.operators.cleaning import CleaningRules
from holdfast.sources.tables import read_csv_table, read_table
from holdfast.sources.workspace import Workspace
from holdfast.steps import intake, prepare

log = logging.getLogger(__name__)


def _fit_cleaning_rules(spark: SparkSession, data_dir: str) -> CleaningRules:
    return CleaningRules.learn(prepare.read_extract(spark, data_dir))


def clean_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the raw extract, then deduplicate, impute, encode categories and write the result."""
    extract = prepare.read_extract(spark, data_dir)
    clean_df = prepare.profile_and_clean(extract, Workspace(spark, output_dir))
    standard_cols = (
        KEY,
        "customerid",
        *NUMERIC_COLUMNS,
        "churn",
        "churn_reason",
        INDICATORS,
    )
    ordered_cols = dict.fromkeys([*standard_cols, *clean_df.columns])
    return clean_df.select(
        *(column(name) for name in ordered_cols if name in clean_df.columns)
    )


def imputation_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each column's imputation value (median or mode) and missing value count."""
    rules = _fit_cleaning_rules(spark, data_dir)
    return Workspace(spark, output_dir).write(
        prepare.FILL_VALUES, rules.fill_values.drop("role")
    )


def category_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each category's code, indicator name and customer count."""
    rules = _fit_cleaning_rules(spark, data_dir)
    return Workspace(spark, output_dir).write(prepare.VOCABULARY, rules.vocabulary)


def clean_new_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean later snapshots with the training extract's saved rules, without refitting on them."""
    keys = [KEY, "exported_at"]
    snapshots = read_table(spark, data_dir, "subscriber_snapshots", required=keys)
    rules_dir = Workspace(spark, output_dir).new_version("cleaning")
    prepare.save_rules(_fit_cleaning_rules(spark, data_dir), rules_dir)
    clean_df = prepare.load_rules(spark, rules_dir).apply(
        cleaning.deduplicate_rows(snapshots)
    )
    return clean_df.select(
        *keys, *BILLING_COLUMNS, "seniorcitizen", INDICATORS, "n_unseen"
    )


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean table and the labelled training feature table derived from it."""
    workspace = Workspace(spark, output_dir)
    clean_df = prepare.write_clean_table(
        prepare.read_extract(spark, data_dir), workspace
    )
    return prepare.write_feature_table(clean_df, workspace)


def features_from_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the uploaded customer records and build features from the available columns.

    The stored feature table has one column per numeric feature. The returned DataFrame uses
    arrays of names and values instead, so its schema doesn't depend on the uploads.
    """
    workspace = Workspace(spark, output_dir)
    latest_records = uploads.get_latest_records(
        uploads.with_lines_and_header(intake.read_uploads(spark, data_dir))
    )
    clean_df = prepare.write_clean_table(
        uploads.to_full_extract(latest_records), workspace
    )
    features_df = prepare.write_feature_table(clean_df, workspace, keys=IDENTIFIERS)
    names = sorted(features.number_names(features_df))
    values = array(*map(column, names)).alias("number_values")
    return features_df.select(
        "customerid", lit(names).alias("number_names"), values, INDICATORS, LABEL
    )


def features_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customers_path: str | None = None,
    sessions_path: str | None = None,
) -> DataFrame:
    """Build billing and session features from CSV files and write them as CSV.

    Each path is a file or a directory; the defaults are ``subscribers.csv`` and
    ``telemetry_sessions.csv`` in ``data_dir``. Indicators are written as a JSON array.
    """
    customers_path = customers_path or f"{data_dir}/subscribers.csv"
    sessions_path = sessions_path or f"{data_dir}/telemetry_sessions.csv"
    extract = prepare.validate_extract(
        read_csv_table(spark, customers_path, "subscribers")
    )
    required_cols = [*sessions.CUSTOMER_KEYS, "session_ts", *sessions.MEASURES]
    telemetry = read_csv_table(
        spark, sessions_path, "telemetry_sessions", required_cols
    )

    clean_df, _ = cleaning.clean_extract(extract)
    features_df = materialize(
        sessions.join_session_features(features.feature_table(clean_df), telemetry)
    )
    csv_df = features_df.withColumn(INDICATORS, to_json(INDICATORS))
    Workspace(spark, output_dir).write_csv("features_csv", csv_df)
    log.info("Wrote features for %d customers", features_df.count())
    return features_df


def raw_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write features built directly from the raw extract, one row per input row."""
    features_df = features.build_raw_feature_table(
        read_table(spark, data_dir, "subscribers")
    )
    return Workspace(spark, output_dir).write("raw_features", features_df)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers 60/20/20 into train, validation and test sets, stratified by label."""
    extract = read_table(spark, data_dir, "subscribers", required=[KEY, "churn"])
    customers = cleaning.deduplicate_rows(
        extract.select(KEY, churn_flag(col("churn")).alias(LABEL))
    )
    return sampling.stratified_split(customers, sampling.THREE_WAY_SPLIT)


def assign_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign a retention offer to about 30% of the customers in the snapshots."""
    snapshots = read_table(spark, data_dir, "subscriber_snapshots", required=[KEY])
    return sampling.with_treatment(snapshots.select(KEY).distinct())


def uplift_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and churn rate of the treatment and control groups in each uplift split.

    Use this to check that there is enough data before spending hours on training.
    """
    extract = read_table(spark, data_dir, "subscribers", required=[KEY, "churn"])
    input_cols = [
        name
        for name in (KEY, "tenure", "treatment", "churn")
        if name in extract.columns
    ]
    clean_df, _ = cleaning.clean_extract(extract.select(*input_cols))
    customers = sampling.with_treatment(
        clean_df.withColumn(LABEL, churn_flag(col("churn")))
    )
    return (
        sampling.stratified_split(customers, sampling.TWO_WAY_SPLIT)
        .groupBy(sampling.SPLIT, "treatment")
        .agg(count("*").alias("n_customers"), avg(LABEL).alias("churn_rate"))
    )


def seed_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = 0.2,
) -> DataFrame:
    """Write a deterministic sample of customers as CSV, stratified by label if there is one."""
    extract = read_table(spark, data_dir, "subscribers", required=[KEY, "customerid"])
    has_label = "churn" in extract.columns
    label = churn_flag(col("churn")) if has_label else lit(None).cast("int")
    sample_df = sampling.sample(extract.withColumn(LABEL, label), share)
    Workspace(spark, output_dir).write_csv(
        "seed_sample", sample_df.select(*extract.columns).distinct()
    )
    return cleaning.deduplicate_rows(sample_df, "customerid", LABEL)
