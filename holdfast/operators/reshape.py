"""DataFrame reshaping helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, max_by
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.text import column


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def stack(
    rows: DataFrame, values: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one (*keep, column_name, value) row per input row and entry of ``values``.

    In long format, a single scan and aggregation can handle any number of columns.
    """
    wide_df = rows.select(*keep, *(value.alias(name) for name, value in values.items()))
    return wide_df.unpivot(list(keep), None, "column_name", "value")


def value_counts(
    rows: DataFrame, values: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each value, including null, as (*by, column_name, value, n) rows.

    Without ``by``, every column gets a row for null, so it appears even if the input is empty.
    """
    long_df = stack(rows, values, by).withColumn("n", lit(1))
    if not by:
        placeholder_df = rows.sparkSession.range(1, numPartitions=1).select(
            explode(lit(list(values))).alias("column_name"), lit(0).alias("n")
        )
        long_df = long_df.unionByName(placeholder_df, allowMissingColumns=True)
    return long_df.groupBy(*by, "column_name", "value").agg(F.sum("n").alias("n"))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order``, treating nulls as oldest.

    Unlike a window, this uses partial aggregation to reduce hot keys before the shuffle.
    """
    non_key_cols = F.struct(
        *(column(name) for name in rows.columns if name not in keys)
    )
    latest_df = rows.groupBy(*keys).agg(
        max_by(non_key_cols, F.struct(*order)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*")
