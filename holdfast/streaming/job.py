"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first
from pyspark.sql.streaming import StreamingQuery

from holdfast.execution import apply_defaults
from holdfast.sources.merged_table import MergedTable
from holdfast.sources.workspace import Workspace

# State grows with customers and sessions, so keep it on disk rather than on the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables in the workspace directory ``name``.

    On restart, Spark replays the uncommitted micro-batch with the same rows and batch ID. Each
    table tracks the batch IDs it has committed, so rows are written exactly once.
    """

    name: str

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations, which may be stateful, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Write a prepared micro-batch to the tables; return False if it was already committed."""

    def finish(self) -> None:
        """Finalise the job once, after the last micro-batch of ``catch_up``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last committed batch."""

    def start(self, stream_df: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start or resume the job, passing keyword arguments to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", self.workspace.folder(f"{self.name}/checkpoint")
            )
            .foreachBatch(self._on_batch)
            .trigger(**trigger_options)
        )
        # A query copies the session config on start, so unset these afterwards to isolate others.
        applied_keys = apply_defaults(stream_df.sparkSession, STATE_STORE_DEFAULTS)
        try:
            return writer.start()
        finally:
            for key in applied_keys:
                stream_df.sparkSession.conf.unset(key)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the last run, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        self.finish()
        return self.result()

    def table(
        self, name: str, combine: Callable[[DataFrame], DataFrame], defer: bool = False
    ) -> MergedTable:
        """Open one of the job's tables."""
        path = self.workspace.folder(f"{self.name}/{name}")
        return MergedTable(self.workspace.spark, path, combine, defer)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store(batch_df, batch_id):
            # Force evaluation: Spark commits a batch's state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate to one task, whereas an aggregation combines
    them map-side first. A key is new if all of its rows have the same batch timestamp.
    """
    value_aggs = [
        first(name).alias(name) for name in stream_df.columns if name not in keys
    ]
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(is_new.alias("_is_new"), *value_aggs)
        .filter("_is_new")
        .drop("_is_new")
    )
