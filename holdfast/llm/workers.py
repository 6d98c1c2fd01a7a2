"""Run Python kernels on executors over size-limited Arrow batches."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import holdfast
from holdfast.execution import apply_defaults

# Limit batches by bytes, since kernels need several times their input size in working memory.
BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package so executors don't need it installed."""
    apply_defaults(spark, BATCH_DEFAULTS)
    package_dir = Path(holdfast.__file__).parent
    # Spark serves the archive to executors directly from the SparkFiles root directory.
    zip_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}.zip"
    )
    if zip_path.exists() or not package_dir.is_dir():
        return
    zip_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(zip_path, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(str(zip_path))


def map_batches(
    kernel: Callable[..., pa.Array], return_type: str, *inputs: Column
) -> Column:
    """Apply ``kernel`` as an Arrow UDF that receives one array per input column."""
    prepare_workers(SparkSession.active())

    def run_kernel(*arrays: pa.Array) -> pa.Array:
        return kernel(*arrays)

    return arrow_udf(run_kernel, return_type)(*inputs)


def map_partitions(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``kernel`` to the Arrow batches of each partition."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(kernel, schema)
