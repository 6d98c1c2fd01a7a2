"""Read input tables stored as ``<name>.parquet`` or ``<name>.csv`` files or directories."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, from_json, lit, when
from pyspark.sql.types import DataType, StructType, TimestampType

from holdfast.columns import CATEGORY_COLUMNS, INDICATORS, NUMERIC_COLUMNS
from holdfast.errors import MissingInputError, SchemaError
from holdfast.execution import SESSION_DEFAULTS, apply_defaults
from holdfast.sources import csv_files, files
from holdfast.sources.schemas import infer_numeric_types, normalise_columns
from holdfast.sources.workspace import current_version

# System-generated logs have a fixed schema. Customer extracts and feature records are omitted
# because their schemas vary between deliveries, and the jobs adapt to the available columns.
DECLARED_SCHEMAS = {
    "telemetry_sessions": (
        "customer_id bigint, session_ts timestamp, pages_viewed int, session_minutes double, "
        "payment_failure int, support_ticket int, add_on_click int, load_date date"
    ),
    "score_requests": "request_id bigint, received_at timestamp, payload string",
    "extract_files": "file_id bigint, file_name string, uploaded_at timestamp, csv_text string",
    "risk_scores": "cust_key bigint, model_name string, score double, y int",
    "uplift_evals": "cust_key bigint, model_name string, uplift double, treatment int, y int",
    "metric_files": "run_id bigint, finished_at timestamp, metrics_json string",
    "model_trees": (
        "tree_id bigint, model_name string, nodes array<struct<feature: string, "
        "threshold: double, missing_left: boolean, left_child: int, right_child: int, "
        "leaf_value: double, cover: bigint>>"
    ),
}

# Standard columns in customer CSV files have fixed types and skip type inference.
_CUSTOMER_STRING_COLUMNS = (
    "customerid",
    "totalcharges",
    "churn",
    "churn_reason",
    *CATEGORY_COLUMNS,
)
_CUSTOMER_SCHEMA = ", ".join(
    [
        "cust_key bigint",
        "exported_at timestamp",
        *(f"{name} string" for name in _CUSTOMER_STRING_COLUMNS),
    ]
)
_CSV_SCHEMAS = DECLARED_SCHEMAS | {
    "subscribers": _CUSTOMER_SCHEMA,
    "subscriber_snapshots": _CUSTOMER_SCHEMA,
    "feature_records": "record_id bigint",
}
_CSV_COLUMN_ALIASES = {"telemetry_sessions": {"timestamp": "session_ts"}}
_TIMEZONE_SUFFIX_PATTERN = r":.*(Z|UTC|[+-][0-9:]+)\s*$"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, resolving job outputs to their current version."""
    path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if not files.exists(spark, path) and files.exists(spark, csv_path):
        path = csv_path
    return current_version(spark, path) or path


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a CSV file or a directory of CSV files."""
    if path.endswith((".parquet", ".csv", ".csv.gz")):
        return not path.endswith(".parquet")
    return bool(files.children(spark, path, "*.{csv,csv.gz}"))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return files.exists(spark, table_path(spark, data_dir, name))


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read an input table, raising an error if it is missing or lacks a ``required`` column."""
    path = _resolve_input_path(
        spark, table_path(spark, data_dir, name), f"Input table {name}"
    )
    if is_csv(spark, path):
        return read_csv_table(spark, path, name, required)
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[name])
        if name in DECLARED_SCHEMAS
        else spark.read
    )
    return require_columns(reader.parquet(path), required, name)


def read_csv_table(
    spark: SparkSession, path: str, name: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read CSV files as the input table ``name``, matching columns by their normalised headers.

    Known columns are cast to their declared types, and invalid values become null. Timestamps
    without a time zone are parsed as UTC. Other columns become numeric if all their values are.
    """
    raw_df = csv_files.read_by_header(
        spark, _resolve_input_path(spark, path, f"Input table {name}")
    )
    df = normalise_columns(raw_df).withColumnsRenamed(_CSV_COLUMN_ALIASES.get(name, {}))
    require_columns(df, required, name)
    typed_columns = {
        field.name: _parse_column(F.col(field.name), field.dataType)
        for field in StructType.fromDDL(_CSV_SCHEMAS.get(name, "struct<>"))
        if field.name in df.columns
    }
    untyped_columns = [column for column in df.columns if column not in typed_columns]
    return infer_numeric_types(df, untyped_columns, NUMERIC_COLUMNS).withColumns(
        typed_columns
    )


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet or CSV dataset or job output, preserving its column names."""
    path = _resolve_input_path(spark, path, "Data set")
    if not is_csv(spark, path):
        return spark.read.parquet(path)
    df = csv_files.read_by_header(spark, path)
    df = infer_numeric_types(df, [name for name in df.columns if name != INDICATORS])
    if INDICATORS in df.columns:
        df = df.withColumn(INDICATORS, from_json(INDICATORS, "array<string>"))
    return df


def _resolve_input_path(spark: SparkSession, path: str, description: str) -> str:
    """Resolve the input path. Also apply ``SESSION_DEFAULTS``, since every job calls this first."""
    apply_defaults(spark, SESSION_DEFAULTS)
    if not files.exists(spark, path):
        raise MissingInputError(f"{description} not found at {path}")
    return current_version(spark, path) or path


def _parse_column(col: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        utc_string = concat(col.try_cast("timestamp_ntz").cast("string"), lit("Z"))
        col = when(col.rlike(_TIMEZONE_SUFFIX_PATTERN), col).otherwise(utc_string)
    return col.try_cast(data_type)


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise ``SchemaError`` listing the missing required columns."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")
    return df
