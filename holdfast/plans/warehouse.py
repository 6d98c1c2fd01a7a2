"""Build the warehouse source table, staging view and churn mart, and run data quality checks.

The layers are published to the session catalog in the schemas ``<prefix>_raw``,
``<prefix>_staging`` and ``<prefix>_marts``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from holdfast.columns import KEY
from holdfast.execution import run_concurrently
from holdfast.operators import marts, quality, sessions
from holdfast.operators.reshape import latest_per_key
from holdfast.sources import files
from holdfast.sources.catalog import Warehouse
from holdfast.sources.merged_table import MergedTable
from holdfast.sources.tables import is_csv, read_table, table_path
from holdfast.sources.workspace import Workspace

log = logging.getLogger(__name__)

DEFAULT_PREFIX = "holdfast"


def _publish_staging(
    warehouse: Warehouse, data_dir: str, view_name: str, sql_model: str
) -> str:
    extract_df = read_table(warehouse.spark, data_dir, "subscribers")
    path = table_path(warehouse.spark, data_dir, "subscribers")
    if is_csv(warehouse.spark, path):
        source_table = warehouse.publish_table("raw", "subscribers", extract_df)
    else:
        source_table = warehouse.register("raw", "subscribers", path, extract_df.schema)
    return warehouse.publish_view(
        "staging", view_name, marts.query(sql_model, source_table)
    )


def _run_layer_checks(staging_df: DataFrame, mart_df: DataFrame) -> DataFrame:
    return quality.run_quality_checks(staging_df, "staging").union(
        quality.run_quality_checks(mart_df, "mart")
    )


def staging_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Publish the staging view, which casts and renames columns and flags failed amount casts."""
    warehouse = Warehouse(Workspace(spark, output_dir), prefix)
    return spark.table(
        _publish_staging(warehouse, data_dir, "customers", marts.STAGING_SQL)
    )


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Publish the raw, staging and mart layers and report failed checks without dropping rows."""
    workspace = Workspace(spark, output_dir)
    warehouse = Warehouse(workspace, prefix)
    staging_view = _publish_staging(warehouse, data_dir, "customers", marts.STAGING_SQL)
    features_df = spark.sql(marts.query(marts.MART_SQL, staging_view))
    mart_df = spark.table(
        warehouse.publish_table("marts", "churn_features", features_df)
    )

    staging_df = spark.table(staging_view)
    check_results, n_cast_failures = run_concurrently(
        spark,
        lambda: workspace.write(
            "warehouse_tests", _run_layer_checks(staging_df, mart_df)
        ).collect(),
        lambda: staging_df.filter("cast_failed").count(),
    )
    for check in check_results:
        if not check.passed:
            log.warning(
                "%s fails %s in %d rows",
                check.layer,
                check.test_name,
                check.failing_rows,
            )
    if n_cast_failures:
        log.warning(
            "%d rows have an amount that could not be converted", n_cast_failures
        )
    return mart_df


def warehouse_build_lenient(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Publish the narrow staging view and mart, with a 0/1 label and ordinal service codes."""
    warehouse = Warehouse(Workspace(spark, output_dir), prefix)
    staging_view = _publish_staging(
        warehouse, data_dir, "customers_narrow", marts.LENIENT_STAGING_SQL
    )
    features_df = spark.sql(marts.query(marts.LENIENT_MART_SQL, staging_view))
    return spark.table(
        warehouse.publish_table("marts", "churn_features_narrow", features_df)
    )


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run not-null and uniqueness checks on the staging and mart layers without publishing them."""
    staging_df = marts.apply(
        marts.STAGING_SQL, read_table(spark, data_dir, "subscribers")
    )
    return _run_layer_checks(staging_df, marts.apply(marts.MART_SQL, staging_df))


def mart_with_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join portal session features to the mart and write one row per customer."""
    mart_df = marts.build_mart_from_extract(
        read_table(spark, data_dir, "subscribers")
    ).dropDuplicates([KEY])
    joined_df = sessions.join_session_features(
        mart_df, read_table(spark, data_dir, "telemetry_sessions")
    )
    return Workspace(spark, output_dir).write("mart_with_sessions", joined_df)


def mart_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally upsert exports into the stored mart, keeping the latest record per customer.

    Load IDs include a fingerprint of the source files, so a rerun merges only changed inputs.
    Timestamp ties, which include all extract rows, are resolved in favour of the latest load.
    """
    extract_df = read_table(spark, data_dir, "subscribers")
    exports_df = read_table(spark, data_dir, "subscriber_snapshots")
    deduplicate = partial(latest_per_key, keys=[KEY], order=["exported_at", "load_no"])
    table = MergedTable(
        spark, Workspace(spark, output_dir).folder("current_mart"), deduplicate
    )

    def upsert_load(load_id: str, df: DataFrame, snapshot: bool = False) -> None:
        updates_df = marts.build_mart_from_extract(df, "exported_at")
        table.merge(
            load_id,
            updates_df.withColumn("load_no", lit(len(table.applied_loads))),
            snapshot,
        )

    initial_load_df = extract_df.withColumn("exported_at", lit(None).cast("timestamp"))
    upsert_load(f"extract-{files.compute_fingerprint(extract_df)}", initial_load_df)
    fingerprint = files.compute_fingerprint(exports_df)
    # Merging an export again is safe, whereas skipping a time range could lose late-arriving data.
    for batch_no, batch_df in enumerate(
        _split_by_time_range(exports_df, "exported_at", loads), start=1
    ):
        upsert_load(
            f"exports-{fingerprint}-{batch_no}of{loads}",
            batch_df,
            snapshot=batch_no == loads,
        )
    return table.read().drop("load_no")


def _split_by_time_range(
    df: DataFrame, time_col: str, count: int
) -> Iterator[DataFrame]:
    """Split rows into ``count`` equal time ranges using filters that support predicate pushdown."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).first()
    if min_micros is None:
        return
    step_micros = (max_micros - min_micros) // count + 1
    for i in range(count):
        start, end = (
            timestamp_micros(lit(min_micros + (i + k) * step_micros)) for k in (0, 1)
        )
        yield df.filter((col(time_col) >= start) & (col(time_col) < end))
