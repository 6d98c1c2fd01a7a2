"""Streaming ingestion of uploaded customer CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.operators import uploads
from holdfast.sources import files
from holdfast.sources.workspace import Workspace
from holdfast.steps.intake import UPLOAD_RECORDS, ingest_uploads
from holdfast.streaming.job import StreamJob


class UploadLanding(StreamJob):
    """Ingest each batch in strict mode into its own landing directory, overwritten on replay."""

    name = "upload_stream"

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        ingest_uploads(batch_df, self._landing(f"{batch_id:08d}"), strict=True)
        return True

    def result(self) -> DataFrame:
        spark = self.workspace.spark
        batch_workspaces = map(self._landing, files.children(spark, self._batches()))
        partition_paths = [
            f"{batch_workspace.path(UPLOAD_RECORDS)}/status={uploads.LANDED}"
            for batch_workspace in batch_workspaces
            if batch_workspace.is_complete(UPLOAD_RECORDS)
        ]
        existing_paths = [path for path in partition_paths if files.exists(spark, path)]
        return spark.read.schema(uploads.LANDED_SCHEMA).parquet(*existing_paths)

    def _batches(self) -> str:
        return self.workspace.folder(f"{self.name}/batches")

    def _landing(self, batch_name: str) -> Workspace:
        return Workspace(self.workspace.spark, f"{self._batches()}/{batch_name}")
