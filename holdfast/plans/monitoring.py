"""Jobs that monitor new data for drift from the training data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from holdfast.columns import IDENTIFIERS, INDICATORS
from holdfast.execution import materialize, run_concurrently
from holdfast.functions.periods import month_start, utc_date, week_start
from holdfast.operators import cleaning, drift, drift_tests, requests
from holdfast.operators.features import feature_table
from holdfast.operators.reshape import create_local_dataframe
from holdfast.settings import STANDARD_DRIFT_TEST, DriftTestConfig
from holdfast.sources.tables import read_dataset, read_table
from holdfast.sources.workspace import Workspace
from holdfast.steps.prepare import read_extract

FIRST_MONITORED_DAY = date(2025, 2, 1)


def _read_path_or_table(
    spark: SparkSession, path: str | None, data_dir: str, usual_table: str
) -> DataFrame:
    return (
        read_dataset(spark, path) if path else read_table(spark, data_dir, usual_table)
    )


def _read_extract_and_exports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "subscribers"),
        read_table(spark, data_dir, "subscriber_snapshots"),
    )


def _row_counts(reference: DataFrame, current: DataFrame) -> list[Column]:
    return [
        lit(reference.count()).cast("long").alias("reference_rows"),
        lit(current.count()).cast("long").alias("current_rows"),
    ]


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reference_path: str | None = None,
    current_path: str | None = None,
) -> DataFrame:
    """Write a drift summary and per-feature distances between the extract and the snapshots.

    ``reference_path`` and ``current_path`` override these inputs with Parquet or CSV datasets.
    """
    reference = _read_path_or_table(
        spark, reference_path, data_dir, "subscribers"
    ).drop(*IDENTIFIERS)
    current = _read_path_or_table(spark, current_path, data_dir, "subscriber_snapshots")
    is_encoded = INDICATORS in reference.columns + current.columns
    compute_drift = drift.encoded_drift if is_encoded else drift.feature_drift
    workspace = Workspace(spark, output_dir)
    metrics, row_count_cols = run_concurrently(
        spark,
        lambda: workspace.write("drift_by_feature", compute_drift(reference, current)),
        lambda: _row_counts(reference, current),
    )
    summary = drift.summarise_dataset_drift(metrics).select(*row_count_cols, "*")
    return workspace.write_json("drift_summary", summary)


def drift_feature_tables(
    spark: SparkSession,
    data_dir: str,
    reference_path: str | None = None,
    current_path: str | None = None,
) -> DataFrame:
    """Compute drift between two feature tables for every shared column or indicator.

    Paths may be Parquet or CSV. The defaults are the training features and the records to score.
    """
    current = _read_path_or_table(spark, current_path, data_dir, "feature_records")
    if reference_path:
        reference = read_dataset(spark, reference_path)
    else:
        clean_df, _ = cleaning.clean_extract(read_extract(spark, data_dir))
        reference = materialize(feature_table(clean_df))
    metrics = materialize(drift.encoded_drift(reference, current))
    summary = drift.summarise_dataset_drift(metrics).first()
    summary_cols = (
        lit(summary[name]).alias(name) for name in ("share_drifted", "dataset_drift")
    )
    return metrics.select("*", *_row_counts(reference, current), *summary_cols)


def drift_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance and drift flag for each feature in both the extract and the snapshots."""
    return drift.feature_drift(*_read_extract_and_exports(spark, data_dir))


def drift_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift between the extract and the snapshots for each numeric feature."""
    reference, current = _read_extract_and_exports(spark, data_dir)
    feature_names = drift.get_shared_features(reference, current).numeric
    metrics = drift.compute_numeric_drift(
        drift.align_numeric_counts(reference, current, feature_names)
    )
    metric_cols = ("ks_statistic", "wasserstein", "normed_distance")
    return metrics.select(
        "feature", "n_reference", "n_current", *metric_cols, "drifted"
    )


def drift_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift between the extract and the snapshots for each categorical feature."""
    reference, current = _read_extract_and_exports(spark, data_dir)
    feature_names = drift.get_shared_features(reference, current).categorical
    metrics = drift.compute_categorical_drift(
        drift.align_categorical_counts(reference, current, feature_names)
    )
    metric_cols = ("n_new_values", "js_distance", "psi")
    return metrics.select(
        "feature", "n_reference", "n_current", *metric_cols, "drifted"
    )


def drift_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift between the extract and the raw fields of valid scoring requests."""
    extract = read_table(spark, data_dir, "subscribers")
    validated = requests.validate_and_deduplicate(
        read_table(spark, data_dir, "score_requests")
    )
    return drift.feature_drift(
        extract, materialize(requests.filter_accepted(validated))
    )


def drift_test_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test: DriftTestConfig = STANDARD_DRIFT_TEST,
) -> DataFrame:
    """Run the appropriate statistical test for each feature and write the results and histograms."""
    report = drift_tests.build_drift_report(
        *_read_extract_and_exports(spark, data_dir), test
    )
    return Workspace(spark, output_dir).write_json("drift_tests", report)


def drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise dataset drift separately for each month of snapshots."""
    reference, snapshots = _read_extract_and_exports(spark, data_dir)
    month_col = "month_start"
    current = snapshots.withColumn(month_col, month_start(col("exported_at")))
    row_counts = dict(current.groupBy(month_col).count().collect())

    metrics = drift.feature_drift(
        reference, current, drift.Periods(month_col, list(row_counts))
    )
    summary = drift.summarise_dataset_drift(metrics, [month_col]).drop("n_features")
    months = create_local_dataframe(
        spark, row_counts.items(), f"{month_col} date, current_rows bigint"
    )
    return months.join(summary, month_col)


def session_drift_approx(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_MONITORED_DAY
) -> DataFrame:
    """Estimate weekly session drift, using sessions before ``first_day`` as the reference."""
    session_ts = col("session_ts")
    telemetry = read_table(spark, data_dir, "telemetry_sessions").filter(
        session_ts.isNotNull()
    )
    week = when(utc_date(session_ts) >= first_day, week_start(session_ts))
    measures = ["pages_viewed", "session_minutes"]
    return drift.estimate_ks_statistics(
        telemetry.withColumn("week_start", week), measures, "week_start"
    )
