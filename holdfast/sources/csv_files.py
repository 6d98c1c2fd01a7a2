"""Read and write RFC 4180 CSV files, preserving values exactly."""

from __future__ import annotations

import csv
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    min_by,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from holdfast.errors import MissingInputError

# Spark's defaults trim values, escape quotes with a backslash and rewrite line breaks in fields.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so keep them small to allow parallel reads.
MAX_RECORDS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header."""
    writer = df.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=MAX_RECORDS_PER_FILE
    )
    writer.csv(path, lineSep="\n")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a mismatch. Empty fields become null."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path, lineSep="\n")


def read_lines(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read non-empty lines as ``value``, with ``file`` metadata and a ``place`` sort key."""
    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("line")
    )
    file_metadata = struct(
        *(f"_metadata.file_{field}" for field in ("path", "name", "modification_time"))
    )
    lines_df = spark.read.text(path, pathGlobFilter=pattern).filter(col("value") != "")
    return lines_df.select(
        "value", file_metadata.alias("file"), sort_key.alias("place")
    )


def read_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as string columns named by each file's header.

    Expects one record per line, so large files can be split across tasks. Files may differ in
    columns, column order and line endings. Empty and missing fields become null. If a header has
    duplicate column names, the first occurrence is used.
    """
    first_block_df = read_lines(spark, path).filter("place.file_block_start = 0")
    headers_df = first_block_df.groupBy("file.file_path").agg(
        min_by("value", "place.line").alias("header")
    )
    header_groups = (
        headers_df.groupBy("header").agg(collect_list("file_path")).collect()
    )
    if not header_groups:
        raise MissingInputError(f"No CSV file with a header at {path}")

    def read_group(header: str, paths: list[str]) -> DataFrame:
        [columns] = csv.reader([header])
        schema = ", ".join(
            f"field_{position} string" for position in range(len(columns))
        )
        df = (
            spark.read.options(**_CSV_OPTIONS)
            .schema(schema)
            .csv(sorted(map(unquote, paths)))
        )
        return df.select(
            *(df[columns.index(name)].alias(name) for name in dict.fromkeys(columns))
        )

    group_dfs = (read_group(*group) for group in sorted(header_groups))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), group_dfs)
