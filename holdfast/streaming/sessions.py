"""Session features updated incrementally from the stream of portal sessions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.functions.periods import week_start
from holdfast.operators import sessions
from holdfast.sources.workspace import Workspace
from holdfast.streaming.job import StreamJob, deduplicate_stream

CUSTOMER_WEEK_KEYS = (*sessions.CUSTOMER_KEYS, "week_start")


class SessionFeatures(StreamJob):
    """Maintain all-time features per customer by merging batch totals, without streaming state."""

    name = "session_stream"

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self._totals = self.table("totals", sessions.add_totals)

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        return self._totals.merge(batch_id, sessions.aggregate_totals(batch_df))

    def result(self) -> DataFrame:
        return sessions.features_from_totals(self._totals.read())


class WeeklySessionFeatures(StreamJob):
    """Maintain features per customer and week, deduplicating redelivered sessions.

    Every session stays in state. With no watermark, a late session always updates its week.
    Deduplication spreads a customer's week across partitions, so aggregating reshuffles nearly
    every session. Aggregation is deferred to the table, which handles several batches at once.
    """

    name = "weekly_session_stream"

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        merge_totals = partial(sessions.add_totals, by=CUSTOMER_WEEK_KEYS)
        self._totals = self.table("totals", merge_totals, defer=True)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.drop("load_date").dropna(
            subset=["customer_id", "session_ts"]
        )
        return deduplicate_stream(valid_df, valid_df.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        sessions_df = batch_df.withColumn("week_start", week_start(col("session_ts")))
        return self._totals.merge(
            batch_id,
            sessions.aggregate_totals(sessions_df, CUSTOMER_WEEK_KEYS, defer=True),
        )

    def finish(self) -> None:
        self._totals.settle()

    def result(self) -> DataFrame:
        return sessions.features_from_totals(self._totals.read(), CUSTOMER_WEEK_KEYS)
