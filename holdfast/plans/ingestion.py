"""Jobs that ingest customer CSV files and export the customer table as CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode

from holdfast.operators import upload_columns, uploads
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace
from holdfast.steps.intake import ingest_uploads, read_uploads

log = logging.getLogger(__name__)


def _read_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.with_lines_and_header(read_uploads(spark, data_dir))


def ingest_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest uploads that have all required columns and return each file's status and row counts."""
    raw_uploads = read_uploads(spark, data_dir)
    validation_results, records = ingest_uploads(
        raw_uploads, Workspace(spark, output_dir), strict=True
    )
    counts = records.groupBy("file_id").agg(
        count_if(col("status") == uploads.LANDED).alias("rows_landed"),
        count_if(col("status") == uploads.QUARANTINED).alias("rows_quarantined"),
    )
    files = validation_results.select("file_id", "accepted", "missing_columns")
    return files.join(counts, "file_id", "left").fillna(0)


def ingest_lenient(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest records from all uploads; missing required columns only log a warning."""
    raw_uploads = read_uploads(spark, data_dir)
    validation_results, records = ingest_uploads(
        raw_uploads, Workspace(spark, output_dir), strict=False
    )
    missing_by_header = validation_results.select(
        explode("missing_columns").alias("header")
    ).groupBy("header")
    for header, n_files in missing_by_header.count().collect():
        log.warning("%d files lack the required column %s", n_files, header)

    landed = uploads.select_landed_records(records, "header_complete")
    log.info("Landed %d records", landed.count())
    return landed


def extract_from_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a customer extract for cleaning and training from the accepted uploads.

    Keeps the latest record per customer ID and assigns each customer a stable key.
    The ``extract`` directory under ``output_dir`` can then be used as ``data_dir`` for other jobs.
    """
    extract = uploads.to_standard_extract(
        uploads.get_latest_records(_read_upload_files(spark, data_dir))
    )
    return Workspace(spark, output_dir).write("extract/subscribers.parquet", extract)


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of each upload to detect unexpected schemas before ingestion."""
    return upload_columns.profile_columns(_read_upload_files(spark, data_dir))


def infer_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's churn column and return its raw header name."""
    return upload_columns.infer_raw_target_columns(_read_upload_files(spark, data_dir))


def extract_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive a 0/1 churn label for each uploaded record from its file's inferred label column."""
    files = _read_upload_files(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    targets = workspace.write(
        "label_targets", upload_columns.infer_label_columns(files)
    )
    n_missing_target = targets.filter(col(upload_columns.TARGET).isNull()).count()
    if n_missing_target:
        log.warning(
            "%d files have no target; see %s",
            n_missing_target,
            workspace.path("label_targets"),
        )
    return upload_columns.labels(files, targets)


def csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the customer table as CSV and return the data read back from the export."""
    extract = read_table(spark, data_dir, "subscribers")
    return Workspace(spark, output_dir).write_csv("subscribers_csv", extract)
