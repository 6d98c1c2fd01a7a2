"""Jobs that build behaviour features from portal sessions."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, trunc, when

from holdfast.operators import sessions
from holdfast.sources.merged_table import MergedTable
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace

log = logging.getLogger(__name__)

LAST_LOAD = "last_load_date"
LOAD_MONTH = "load_month"
OPEN_DAY_TOTALS = "open_day_totals"


def session_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's session count, pages, minutes, failed payments, tickets and clicks."""
    telemetry = read_table(spark, data_dir, "telemetry_sessions")
    features = Workspace(spark, output_dir).write(
        "session_features", sessions.features(telemetry)
    )
    log.info("Wrote session features for %d customers", features.count())
    return features


def session_features_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert sessions into the stored features in monthly loads, skipping days already applied.

    Each load tracks the days it covers, so a later run can add the rest of the month. The latest
    day may be incomplete, so its totals are stored separately and overwritten until a later day
    arrives. If the sessions are partitioned by ``load_date``, applied days' partitions are pruned.
    """
    workspace = Workspace(spark, output_dir)
    table = MergedTable(spark, workspace.folder("session_loads"), _merge_loads)
    applied_days = [
        day for load_id in table.applied_loads for day in _decode_load_days(load_id)
    ]
    telemetry = read_table(
        spark, data_dir, "telemetry_sessions", required=["load_date"]
    )
    pending, closed_days = _get_pending_loads(telemetry, applied_days, workspace)

    for month, days in groupby(closed_days, lambda day: day.replace(day=1)):
        load = pending.filter(col(LOAD_MONTH) == month).drop(LOAD_MONTH)
        table.merge(
            _encode_load_id(month, days),
            load,
            snapshot=month == closed_days[-1].replace(day=1),
        )
        log.info("Applied the sessions loaded in the month of %s", month)

    totals = workspace.write(
        OPEN_DAY_TOTALS, pending.filter(isnull(LOAD_MONTH)).drop(LOAD_MONTH)
    )
    if table.applied_loads:
        totals = _merge_loads(totals.unionByName(table.read()))
    return sessions.features_from_totals(totals, sessions.CUSTOMER_KEYS, LAST_LOAD)


def _get_pending_loads(
    telemetry: DataFrame, applied_days: list[date], workspace: Workspace
) -> tuple[DataFrame, list[date]]:
    """Stage monthly totals for unapplied days and return them with the sorted closed days.

    The latest day is still open, so its totals have a null load month.
    """
    new_sessions = telemetry.filter(~col("load_date").isin(applied_days))
    days = [day for (day,) in new_sessions.select("load_date").distinct().collect()]
    prior_open_totals = None
    if workspace.is_complete(OPEN_DAY_TOTALS):
        prior_open_totals = workspace.read(OPEN_DAY_TOTALS).filter(
            ~col(LAST_LOAD).isin(applied_days + days)
        )
        days += [day for (day,) in prior_open_totals.select(LAST_LOAD).take(1)]

    def with_load_month(df: DataFrame, date_column: str) -> DataFrame:
        is_closed = col(date_column) < max(days, default=date.min)
        return df.withColumn(LOAD_MONTH, when(is_closed, trunc(date_column, "month")))

    group_keys = [LOAD_MONTH, *sessions.CUSTOMER_KEYS]
    last_load = F.max("load_date").alias(LAST_LOAD)
    totals = sessions.aggregate_totals(
        with_load_month(new_sessions, "load_date"), group_keys, last_load
    )
    if prior_open_totals is not None:
        totals = totals.unionByName(with_load_month(prior_open_totals, LAST_LOAD))
    return (
        workspace.write("pending_loads", totals, partition_by=[LOAD_MONTH]),
        sorted(days)[:-1],
    )


def _encode_load_id(month: date, days: Iterable[date]) -> str:
    """Build a load id from the month and a hexadecimal bitmask of the days in the load."""
    return f"{month:%Y-%m}-{sum(1 << day.day for day in days):08x}"


def _decode_load_days(load_id: str) -> list[date]:
    year, month, bitmask = load_id.split("-")
    return [
        date(int(year), int(month), day)
        for day in range(1, 32)
        if int(bitmask, 16) >> day & 1
    ]


def _merge_loads(parts: DataFrame) -> DataFrame:
    return sessions.add_totals(
        parts, sessions.CUSTOMER_KEYS, F.max(LAST_LOAD).alias(LAST_LOAD)
    )
