"""Ingest uploads and requests, storing valid and invalid records separately."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from holdfast.execution import run_concurrently
from holdfast.operators import requests, uploads
from holdfast.sources import csv_files, files
from holdfast.sources.tables import has_table, read_table
from holdfast.sources.workspace import Workspace

UPLOAD_FILES = "upload_files"
UPLOAD_RECORDS = "upload_records"
REQUESTS = "requests"


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``extract_files`` table, falling back to ``uploads/*.csv`` files of any size."""
    uploads_dir = f"{data_dir}/uploads"
    if has_table(spark, data_dir, "extract_files") or not files.exists(
        spark, uploads_dir
    ):
        return read_table(spark, data_dir, "extract_files")
    uploads_df = uploads.from_lines(csv_files.read_lines(spark, uploads_dir, "*.csv"))
    return uploads_df.withColumn("file_id", xxhash64("file_name"))


def ingest_uploads(
    uploads_df: DataFrame, workspace: Workspace, strict: bool
) -> tuple[DataFrame, DataFrame]:
    """Write and return the per-file validation results and the records of accepted files.

    Rejected files and quarantined records go to separate partitions, with the failure reason.
    """
    parsed_df = uploads.with_lines_and_header(uploads_df)
    validation_df = uploads.validate_files(parsed_df, strict)
    records_df = uploads.extract_records(parsed_df, strict)
    stored_validation_df, stored_records_df = run_concurrently(
        workspace.spark,
        lambda: workspace.write(UPLOAD_FILES, validation_df, ["accepted"]),
        lambda: workspace.write(UPLOAD_RECORDS, records_df, ["status"]),
    )
    return stored_validation_df.filter("skipped = 0"), stored_records_df


def validate_and_store_requests(
    requests_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Validate and deduplicate requests, then write them partitioned by ``accepted``."""
    return workspace.write(
        REQUESTS, requests.validate_and_deduplicate(requests_df), ["accepted"]
    )
