"""File utilities built on the Hadoop FileSystem API to support any storage Spark can read."""

from __future__ import annotations

from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, since the catalog resolves relative paths differently."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def _glob_paths(spark: SparkSession, pattern: str) -> list[Any]:
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath() for status in fs.globStatus(hadoop_path) or []]


def children(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return sorted child names matching a glob, or an empty list if the directory is missing."""
    return sorted(
        path.getName() for path in _glob_paths(spark, f"{directory}/{pattern}")
    )


def list_committed_children(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> list[str]:
    """Return the ``children`` that have a ``_SUCCESS`` marker, which excludes incomplete writes."""
    markers = _glob_paths(spark, f"{directory}/{pattern}/_SUCCESS")
    return sorted(marker.getParent().getName() for marker in markers)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or the total size of a directory's contents."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _resolve_path(spark, new_path)[1]
    ):
        raise OSError(f"Could not rename {path} to {new_path}")


def compute_fingerprint(df: DataFrame) -> str:
    """Return a short hash that changes whenever an input file is added, removed or rewritten."""
    paths = [unquote(path) for path in df.inputFiles()]
    digest = None
    if paths:
        files_df = df.sparkSession.read.load(paths, format="binaryFile")
        [digest] = files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    return f"{(digest or 0) % 2**64:016x}"


def write_source_fingerprint(
    spark: SparkSession, directory: str, fingerprint: str
) -> None:
    """Record the source's ``compute_fingerprint`` hash as a marker file in a table directory."""
    fs, hadoop_path = _resolve_path(spark, f"{directory}/_source-{fingerprint}")
    fs.createNewFile(hadoop_path)


def has_source_fingerprint(
    spark: SparkSession, directory: str, fingerprint: str
) -> bool:
    """Return whether ``write_source_fingerprint`` recorded this fingerprint in the directory."""
    return exists(spark, f"{directory}/_source-{fingerprint}")
