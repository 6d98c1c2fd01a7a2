"""Read a stored table as a stream to backfill a streaming job from historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.errors import ChangedInputError
from holdfast.sources import files
from holdfast.sources.tables import is_csv, read_table, table_path
from holdfast.sources.workspace import Workspace

MIN_BATCHES = 3

# Caps the work and shuffle size per micro-batch, regardless of the backlog size.
MAX_FILES_PER_BATCH = 10_000


def stream_table(workspace: Workspace, data_dir: str, name: str) -> DataFrame:
    """Stream an input table with its schema, in several micro-batches of whole files.

    A Parquet directory is streamed in place, so later runs pick up newly added files. A CSV or
    single-file table is repartitioned into a staging directory in the workspace, and later runs
    append any new rows there.
    """
    source_df = read_table(workspace.spark, data_dir, name)
    path = table_path(workspace.spark, data_dir, name)
    if is_csv(workspace.spark, path) or not files.is_directory(workspace.spark, path):
        path = _append_new_rows_to_inbox(workspace, f"inbox/{name}", source_df)

    n_files = len(
        workspace.spark.read.schema(source_df.schema).parquet(path).inputFiles()
    )
    files_per_batch = min(max(n_files // MIN_BATCHES, 1), MAX_FILES_PER_BATCH)
    reader = workspace.spark.readStream.schema(source_df.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _append_new_rows_to_inbox(
    workspace: Workspace, inbox: str, source_df: DataFrame
) -> str:
    """Append source rows that are not yet staged in the inbox, and return the inbox path."""
    fingerprint = files.compute_fingerprint(source_df)
    if not workspace.is_complete(inbox):
        workspace.write(
            inbox, source_df.repartition(MIN_BATCHES * source_df.rdd.getNumPartitions())
        )
    elif not files.has_source_fingerprint(
        workspace.spark, workspace.path(inbox), fingerprint
    ):
        staged_df = workspace.read(inbox)
        if staged_df.exceptAll(source_df).take(1):
            raise ChangedInputError(
                f"Rows of {inbox} were streamed and have since left the input. "
                "Deliver new rows as new files in a folder, or start anew in another output folder"
            )
        workspace.append(inbox, source_df.exceptAll(staged_df))
    files.write_source_fingerprint(workspace.spark, workspace.path(inbox), fingerprint)
    return workspace.path(inbox)
