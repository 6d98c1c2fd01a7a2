"""Versioned storage for a job's tables, reports and models."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import MissingInputError
from holdfast.execution import ensure_checkpoint_dir
from holdfast.sources import csv_files, files

log = logging.getLogger(__name__)

_VERSION_DIGITS = 6
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS


def current_version(spark: SparkSession, directory: str) -> str | None:
    """Return the path of an output's latest committed version, or None if it has none."""
    versions = files.list_committed_children(spark, directory, _VERSION_GLOB)
    return f"{directory}/{versions[-1]}" if versions else None


class Workspace:
    """Versioned outputs under one root, each stored as ``<name>/v000001``, ``v000002`` and so on.

    Reads use the latest committed version. Rewriting an output therefore replaces it atomically,
    a failed write leaves the previous version current, and no file is ever deleted.

    ``root`` defaults to a new directory under the cluster's shared checkpoint directory. Reuse the
    same root across runs to replace, resume or append to earlier outputs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root)
            if root
            else f"{ensure_checkpoint_dir(spark)}/holdfast-{uuid.uuid4().hex}"
        )

    def folder(self, name: str) -> str:
        """Return the base directory of the named output."""
        return f"{self.root}/{name}"

    def is_complete(self, name: str) -> bool:
        """Return whether the output has a committed version."""
        return current_version(self.spark, self.folder(name)) is not None

    def path(self, name: str) -> str:
        """Return the path of the latest committed version, or raise ``MissingInputError``."""
        path = current_version(self.spark, self.folder(name))
        if path is None:
            raise MissingInputError(f"No complete {name} in {self.root}")
        return path

    def new_version(self, name: str) -> str:
        """Return the path for the next version. It is committed once Spark writes ``_SUCCESS``."""
        existing_versions = files.children(self.spark, self.folder(name), _VERSION_GLOB)
        next_version = (
            int(existing_versions[-1].removeprefix("v")) + 1 if existing_versions else 1
        )
        path = f"{self.folder(name)}/v{next_version:0{_VERSION_DIGITS}d}"
        log.info("Writing %s", path)
        return path

    def read(self, name: str) -> DataFrame:
        """Read a stored Parquet table."""
        return self.spark.read.parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and read it back to avoid recomputation."""
        path = self.new_version(name)
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a Parquet table, creating it if needed, and return the full table."""
        path = current_version(self.spark, self.folder(name)) or self.new_version(name)
        df.write.mode("append").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV and read it back. Empty strings are read as null."""
        path = self.new_version(name)
        csv_files.write_csv(df, path)
        return csv_files.read_csv(self.spark, path, df.schema)

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as JSON Lines, including null fields, and read it back."""
        path = self.new_version(name)
        df.write.json(path, ignoreNullFields=False)
        return self.spark.read.schema(df.schema).json(path)
