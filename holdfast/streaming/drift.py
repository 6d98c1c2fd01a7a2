"""Monthly categorical drift of incoming customer exports against a fixed reference dataset."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from holdfast.execution import materialize
from holdfast.functions.periods import month_start
from holdfast.operators import drift
from holdfast.operators.reshape import latest_per_key
from holdfast.sources.workspace import Workspace
from holdfast.streaming.job import StreamJob

MONTH = "month_start"


class CategoryDrift(StreamJob):
    """Merge each batch into the stored value counts and recompute drift for affected months."""

    name = "drift_stream"

    def __init__(
        self, workspace: Workspace, reference_df: DataFrame, features: Sequence[str]
    ) -> None:
        super().__init__(workspace)
        self._features = features
        self._reference_counts = materialize(
            drift.count_categorical_values(reference_df, features)
        )
        self._counts = self.table("value_counts", _merge_counts)
        keep_latest = partial(
            latest_per_key, keys=[MONTH, "feature"], order=["batch_id"]
        )
        self._distances = self.table("distances", keep_latest)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            month_start(col("exported_at")).alias(MONTH), *self._features
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        self._counts.merge(
            batch_id, drift.count_categorical_values(batch_df, self._features, [MONTH])
        )

        affected_months = [
            month for (month,) in batch_df.select(MONTH).distinct().collect()
        ]
        counts_df = self._counts.read().filter(col(MONTH).isin(affected_months))
        aligned_df = drift.align_value_counts(
            self._reference_counts, counts_df, drift.Periods(MONTH, affected_months)
        )
        distances_df = drift.compute_categorical_drift(aligned_df, [MONTH]).select(
            MONTH, "feature", "n_current", "js_distance", "drifted"
        )
        version = lit(batch_id).cast("long")
        return self._distances.merge(
            batch_id, distances_df.withColumn("batch_id", version)
        )

    def result(self) -> DataFrame:
        return self._distances.read().drop("batch_id")


def _merge_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(MONTH, "column_name", "value").agg(F.sum("n").alias("n"))
