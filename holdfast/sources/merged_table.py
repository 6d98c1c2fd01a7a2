"""A keyed Parquet table that merges incremental loads with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.errors import MissingInputError
from holdfast.sources import files

SNAPSHOT = "snapshot"
CHANGES = "changes"

# In deferred mode, accumulate this many parts before compacting, like state store delta files.
MIN_DEFERRED_PARTS = 10


class _Part(NamedTuple):
    path: str
    kind: str
    load_id: str
    size: int


class MergedTable:
    """A merge-on-read table consisting of the latest full snapshot and subsequent loads.

    Each load is written to a new ``<number>-<snapshot|changes>-<load id>`` directory and committed
    by Spark's ``_SUCCESS`` marker. The marker atomically publishes the rows and records the load,
    so an interrupted write leaves the previous state readable. Committed directories are immutable.

    ``combine_fn`` reduces rows to one per key and must be associative, such as a sum or
    last-write-wins. Changes are compacted into a new snapshot only once they reach the size of the
    previous one, which keeps the amortised cost of a load proportional to its size. Concurrent
    writers are not supported.

    Use ``defer`` for loads that ``combine_fn`` would barely reduce. They are written as is, without
    a shuffle, and combined in bulk during compaction or on read. Their schema must match the
    output of ``combine_fn``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine_fn: Callable[[DataFrame], DataFrame],
        defer: bool = False,
    ) -> None:
        self._spark = spark
        self._path = path
        self._combine = combine_fn
        self._defer = defer
        self._schema: StructType | None = None

        part_names = files.children(spark, path)
        self._next_number = (
            int(part_names[-1].partition("-")[0]) + 1 if part_names else 0
        )
        self.applied_loads: set[str] = set()
        active_part_names: list[str] = []
        for name in files.list_committed_children(spark, path):
            _, kind, load_id = name.split("-", 2)
            self.applied_loads.add(load_id)
            active_part_names = (
                [name] if kind == SNAPSHOT else [*active_part_names, name]
            )
        self._parts = [self._part(name) for name in active_part_names]

    def merge(self, load_id: str | int, df: DataFrame, snapshot: bool = False) -> bool:
        """Merge a load idempotently. Return True if it was new and False if already applied.

        Set ``snapshot`` to force a full snapshot for readers that need a single Parquet directory.
        """
        if str(load_id) in self.applied_loads:
            return False
        defer_compaction = self._defer and len(self._parts) < MIN_DEFERRED_PARTS
        snapshot = snapshot or (
            self._changes_outweigh_snapshot() and not defer_compaction
        )
        if snapshot and self._parts:
            df = df.unionByName(self._stored_rows())
        if snapshot or not self._defer:
            df = self._combine(df)
        self._write(SNAPSHOT if snapshot else CHANGES, str(load_id), df)
        return True

    def settle(self) -> None:
        """Compact the table if changes have reached the snapshot size, regardless of part count."""
        if self._parts and self._changes_outweigh_snapshot():
            self._write(SNAPSHOT, self._parts[-1].load_id, self.read())

    def read(self) -> DataFrame:
        """Return the table as of the last committed load, with one row per key."""
        if not self._parts:
            raise MissingInputError(f"Nothing has been loaded into {self._path}")
        df = self._stored_rows()
        return df if self._parts[-1].kind == SNAPSHOT else self._combine(df)

    def _write(self, kind: str, load_id: str, df: DataFrame) -> None:
        name = f"{self._next_number:08d}-{kind}-{load_id}"
        self._next_number += 1
        df.write.parquet(f"{self._path}/{name}")
        self._schema = df.schema
        self._parts = [*([] if kind == SNAPSHOT else self._parts), self._part(name)]
        self.applied_loads.add(load_id)

    def _part(self, name: str) -> _Part:
        path = f"{self._path}/{name}"
        _, kind, load_id = name.split("-", 2)
        return _Part(path, kind, load_id, files.size_in_bytes(self._spark, path))

    def _changes_outweigh_snapshot(self) -> bool:
        changes_size = sum(part.size for part in self._parts if part.kind == CHANGES)
        return changes_size >= sum(
            part.size for part in self._parts if part.kind == SNAPSHOT
        )

    def _stored_rows(self) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(*(part.path for part in self._parts))
