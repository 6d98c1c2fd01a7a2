"""Spark execution helpers: checkpointing, size-checked broadcasts and concurrent actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    count,
    inline_outer,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from holdfast.errors import ConfigurationError
from holdfast.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
FIELD_BYTES = 8

# Minimum compressed input that justifies a task, and the size at which Spark splits files itself.
MIN_BYTES_PER_TASK = 128 * 1024
FILE_SPLIT_BYTES = 128 * 1024 * 1024

# The JVM does not JIT-compile methods over 8000 bytes. Whole-stage codegen exceeds that for our
# wide projections and runs five times slower than Spark's non-fused fallback.
SESSION_DEFAULTS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def session_builder() -> SparkSession.Builder:
    """Return a session builder with call-site tracking disabled to speed up plan construction."""
    return SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply any settings not already configured on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Configure the shared checkpoint directory if needed and return its path.

    Local mode falls back to a temporary directory. On a cluster the directory must be configured
    explicitly, because a temporary directory would not be shared between executors.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="holdfast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns through a generator so that each is evaluated only once per row.

    With a plain projection, the optimiser inlines the expression at every reference in downstream
    filters.
    """
    values = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", inline_outer(array(values)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _size_in_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, ArrayType | MapType | StructType):
        value = to_json(value)
    elif not isinstance(kind, StringType | BinaryType):
        return lit(FIELD_BYTES)
    return FIELD_BYTES + coalesce(octet_length(value).cast("long"), lit(0))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast row and byte limits, measured on the executors."""
    sizes = (_size_in_bytes(df[i], field.dataType) for i, field in enumerate(df.schema))
    n_rows, n_bytes = df.agg(count("*"), F.sum(sum(sizes))).first()
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and, if it is small, add a broadcast hint to avoid a shuffle join."""
    checkpointed_df = materialize(df)
    return (
        broadcast(checkpointed_df)
        if is_broadcastable(checkpointed_df)
        else checkpointed_df
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition input that has too few files to parallelise expensive per-row work.

    Large tables already have many files and are returned unchanged, avoiding the shuffle.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    paths = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(paths) < parallelism // 2:
        return df
    n_bytes = sum(files.size_in_bytes(spark, unquote(path)) for path in paths)
    n_partitions = min(parallelism, n_bytes // MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions)
        if n_partitions > max(len(paths), n_bytes / FILE_SPLIT_BYTES)
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
