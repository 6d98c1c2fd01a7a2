"""Incremental runs of the streaming jobs over the input tables.

Each job processes the available data and stops. Rerunning with the same ``output_dir`` resumes
from its checkpoint. To run continuously, call ``start`` on its class in ``holdfast.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.drift import get_shared_features
from holdfast.settings import EXPECTED_VALUE_RULE, ContactRule
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace
from holdfast.steps.modelling import load_deployed_churn_model
from holdfast.streaming.arrivals import stream_table
from holdfast.streaming.drift import CategoryDrift
from holdfast.streaming.requests import LatestRisk, Recommendations, RequestQuality
from holdfast.streaming.sessions import SessionFeatures, WeeklySessionFeatures
from holdfast.streaming.uploads import UploadLanding


def session_features_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each customer's session features from new sessions."""
    workspace = Workspace(spark, output_dir)
    stream_df = stream_table(workspace, data_dir, "telemetry_sessions")
    return SessionFeatures(workspace).catch_up(stream_df)


def session_weekly_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update session features by event-time week, dropping duplicates and including late sessions."""
    workspace = Workspace(spark, output_dir)
    stream_df = stream_table(workspace, data_dir, "telemetry_sessions")
    return WeeklySessionFeatures(workspace).catch_up(stream_df)


def ingest_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest newly uploaded CSV files that have all required columns."""
    workspace = Workspace(spark, output_dir)
    return UploadLanding(workspace).catch_up(
        stream_table(workspace, data_dir, "extract_files")
    )


def recommend_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: ContactRule = EXPECTED_VALUE_RULE,
) -> DataFrame:
    """Generate recommendations for new scoring requests, processing each request once."""
    workspace = Workspace(spark, output_dir)
    job = Recommendations(workspace, load_deployed_churn_model(spark, data_dir), rule)
    return job.catch_up(stream_table(workspace, data_dir, "score_requests"))


def latest_risk_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each customer's latest churn risk, handling out-of-order requests."""
    workspace = Workspace(spark, output_dir)
    job = LatestRisk(workspace, load_deployed_churn_model(spark, data_dir))
    return job.catch_up(stream_table(workspace, data_dir, "score_requests"))


def request_quality_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the hourly counts of received, rejected and malformed scoring requests."""
    workspace = Workspace(spark, output_dir)
    stream_df = stream_table(workspace, data_dir, "score_requests")
    return RequestQuality(workspace).catch_up(stream_df)


def drift_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly categorical drift from new snapshots, using the extract as the reference."""
    workspace = Workspace(spark, output_dir)
    extract = read_table(spark, data_dir, "subscribers")
    stream_df = stream_table(workspace, data_dir, "subscriber_snapshots")
    job = CategoryDrift(
        workspace, extract, get_shared_features(extract, stream_df).categorical
    )
    return job.catch_up(stream_df)
