"""Write pages to WARC archives with payload deduplication.

Each record is a separate gzip member, as WARC tools expect. Spark writes the files, so any
supported file system works and failed tasks leave no partial output.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
)

from holdfast.errors import ConfigurationError
from holdfast.execution import materialize
from holdfast.llm import copies, warc_format
from holdfast.llm.workers import Batches, map_partitions
from holdfast.sources import files

PAGE_ID_FIELD = "Page-ID"
UNKNOWN_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class ArchiveConfig:
    """Maximum segment size, HTTP chunk size and minimum payload size to deduplicate, in bytes."""

    segment_bytes: int = 16_384
    chunk_bytes: int = 4_096
    min_revisit_bytes: int = 100

    def __post_init__(self) -> None:
        if min(self.segment_bytes, self.chunk_bytes) < 1:
            raise ConfigurationError("Segments and chunks must hold at least one byte")


DEFAULT_ARCHIVE_CONFIG = ArchiveConfig()


def write_archives(
    pages: DataFrame, output_dir: str, config: ArchiveConfig = DEFAULT_ARCHIVE_CONFIG
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest
    id becomes a response record, and the rest, including exact duplicate rows, become revisits.
    Ties are broken by URL and null ids sort last. Null html is written as an empty payload and a
    null URL as ``about:blank``. Other columns are ignored. Empty input produces a directory without
    archives.
    """
    spark = pages.sparkSession
    if files.exists(spark, output_dir):
        raise ConfigurationError(f"{output_dir} exists already")
    writer = _RecordWriter(
        uuid.uuid4().hex, f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}", config
    )
    gzip_members = map_partitions(
        _prepare_captures(pages, config), writer.lines, "line binary"
    )

    staging_dir = f"{output_dir.rstrip('/')}.{writer.run}"
    gzip_members.select(col("line").cast("string")).write.text(
        staging_dir, "none", lineSep="\0"
    )
    for name in files.children(spark, staging_dir, "part-*"):
        path = f"{staging_dir}/{name}"
        if files.size_in_bytes(spark, path):
            files.rename(spark, path, path.removesuffix(".txt") + ".warc.gz")
    files.rename(spark, staging_dir, output_dir)


def _prepare_captures(pages: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Return pages with a unique ``serial`` and a ``payload`` or, for revisits, its ``digest``."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        "page_id", make_valid_utf8("url").alias("url"), payload.alias("payload")
    )
    member_key = copies.member_key(
        "page_id", url=col("url"), digest=sha2("payload", 256)
    )
    dedup_candidates = pages.filter(octet_length("payload") >= config.min_revisit_bytes)
    members = materialize(dedup_candidates.select(member_key.alias("member")))
    duplicates = copies.find_duplicates(
        members.withColumn("group", col("member.digest"))
    )

    revisits = duplicates.withColumn(
        "copy", explode(sequence(lit(1), "surplus"))
    ).select(col("member.id").alias("page_id"), "member.url", "member.digest")
    responses = copies.remove_duplicates(pages, member_key, duplicates)
    captures = responses.unionByName(revisits, allowMissingColumns=True)
    return captures.withColumn("serial", monotonically_increasing_id())


@dataclass(frozen=True)
class _RecordWriter:
    run: str
    date: str
    layout: ArchiveConfig

    def lines(self, batches: Batches) -> Batches:
        """Yield batches of gzip members, minus the trailing zero byte that the text writer adds."""
        # A gzip member ends with the high byte of its size. If that is nonzero, pad with an empty
        # member.
        padding = gzip.compress(b"", mtime=0)
        for batch in batches:
            members = (
                member for row in batch.to_pylist() for member in self._members(**row)
            )
            lines = [
                (member + padding if member[-1] else member)[:-1] for member in members
            ]
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    def _members(
        self,
        page_id: int,
        url: str,
        payload: bytes | None,
        digest: str | None,
        serial: int,
    ) -> Iterator[bytes]:
        digest = digest or hashlib.sha256(payload).hexdigest()
        # Derive a revisitable response's id from its payload digest so revisits can compute it too.
        is_revisitable = (
            payload is not None and len(payload) >= self.layout.min_revisit_bytes
        )
        fields = {
            "WARC-Type": "revisit" if payload is None else "response",
            "WARC-Record-ID": self._record_id(digest if is_revisitable else serial),
            "WARC-Date": self.date,
            "WARC-Target-URI": url or UNKNOWN_URL,
            "WARC-Payload-Digest": f"sha256:{digest}",
            PAGE_ID_FIELD: page_id,
            "Content-Type": warc_format.HTTP_RESPONSE,
        }
        block = warc_format.http_response(payload, self.layout.chunk_bytes)
        if payload is None:
            fields |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": self._record_id(digest),
            }
            yield warc_format.write_record(fields, block)
        else:
            yield from warc_format.write_segments(
                fields, block, self.layout.segment_bytes
            )

    def _record_id(self, name: str | int) -> str:
        return warc_format.record_id(f"{self.run}/{name}")
