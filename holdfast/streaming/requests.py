"""Recommendations, latest risk scores and data quality metrics from streamed scoring requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, lit

from holdfast.execution import run_concurrently
from holdfast.functions.periods import hour_start
from holdfast.operators import decisions, requests
from holdfast.operators.reshape import latest_per_key
from holdfast.operators.trees import TreeModel
from holdfast.settings import EXPECTED_VALUE_RULE, ContactRule
from holdfast.sources.workspace import Workspace
from holdfast.streaming.job import StreamJob, deduplicate_stream


def _deduplicate_requests(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["request_id"])


class Recommendations(StreamJob):
    """Write a decision for each valid request and quarantine the rest with their invalid fields.

    Both tables are keyed by request ID, so redeliveries are deduplicated without streaming state.
    That already requires a shuffle across batches, so individual batches are written without one.
    """

    name = "recommendation_stream"

    def __init__(
        self,
        workspace: Workspace,
        model: TreeModel,
        rule: ContactRule = EXPECTED_VALUE_RULE,
    ) -> None:
        super().__init__(workspace)
        self._model = model
        self._rule = rule
        self._decisions = self.table("decisions", _deduplicate_requests, defer=True)
        self._rejected = self.table("rejected", _deduplicate_requests, defer=True)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return requests.validate(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        batch_df.persist()
        try:
            # Populate the cache first, or both writers would validate it on different executors.
            batch_df.count()
            scored_df = requests.score(requests.filter_accepted(batch_df), self._model)
            recommendations_df = decisions.build_recommendations(scored_df, self._rule)
            merge_results = run_concurrently(
                self.workspace.spark,
                lambda: self._decisions.merge(batch_id, recommendations_df),
                lambda: self._rejected.merge(batch_id, requests.rejected(batch_df)),
            )
        finally:
            batch_df.unpersist()
        return any(merge_results)

    def result(self) -> DataFrame:
        return self._decisions.read()

    def rejected(self) -> DataFrame:
        """Return the requests that failed validation, as of the last committed batch."""
        return self._rejected.read()


class LatestRisk(StreamJob):
    """Keep each customer's latest risk score by ``received_at``, even for out-of-order requests."""

    name = "latest_risk_stream"
    _RECENCY = ("received_at", "request_id")

    def __init__(self, workspace: Workspace, model: TreeModel) -> None:
        super().__init__(workspace)
        self._model = model
        keep_latest = partial(latest_per_key, keys=["customer_id"], order=self._RECENCY)
        self._risks = self.table("risks", keep_latest)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return requests.filter_accepted(requests.validate(stream_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        return self._risks.merge(
            batch_id, requests.score(batch_df, self._model).drop("model_version")
        )

    def result(self) -> DataFrame:
        return self._risks.read()


class RequestQuality(StreamJob):
    """Count requests, rejections and malformed payloads per hour, deduplicating redeliveries.

    Every request ID stays in state. With no watermark, a late request always updates its hour.
    """

    name = "request_quality_stream"
    _COUNTS = ("n_requests", "n_rejected", "n_unreadable")

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self._hours = self.table("hours", self._add_up)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        dedup_keys = ["request_id", "received_at"]
        validated_df = requests.validate(stream_df).select(
            *dedup_keys,
            (~col("accepted")).cast("long").alias("n_rejected"),
            array_contains("bad_fields", requests.MALFORMED_PAYLOAD_FIELD)
            .cast("long")
            .alias("n_unreadable"),
        )
        return deduplicate_stream(validated_df, dedup_keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        counts_df = batch_df.withColumns(
            {
                "hour_start": hour_start(col("received_at")),
                "n_requests": lit(1).cast("long"),
            }
        )
        return self._hours.merge(
            batch_id, counts_df.select("hour_start", *self._COUNTS)
        )

    def result(self) -> DataFrame:
        reject_rate = col("n_rejected") / col("n_requests")
        return self._hours.read().withColumn("reject_rate", reject_rate)

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )
