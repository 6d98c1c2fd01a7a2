"""Read WARC archives and reassemble segmented records.

Unsegmented records are decoded in the task that reads them, without a shuffle. Segments can appear
in any file and in any order, so they are grouped by origin record id, sorted by segment number, and
validated against the total length declared by the last segment. Chunked transfer encoding is
decoded only after reassembly, because segment boundaries need not align with chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    min_by,
    octet_length,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from holdfast.llm import warc_format
from holdfast.llm.warc_format import MAGIC, Record
from holdfast.llm.workers import Batches, map_batches, map_partitions
from holdfast.operators.joins import join_lookup_table

BATCH_BYTES = 4 * 1024 * 1024
BATCH_RECORDS = 2_048
BROKEN_FRAMING = "broken HTTP framing"

_RAW_SCHEMA = "fields map<string, string>, data binary, problem string"
_RAW_ARROW_SCHEMA = pa.schema(
    {
        "fields": pa.map_(pa.string(), pa.string()),
        "data": pa.binary(),
        "problem": pa.string(),
    }
)


def header_field(name: str) -> Column:
    """Return a header field from the output of ``read_archives``, or null if it is missing."""
    return col("fields")[name.lower()]


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's ``*.warc.gz`` and ``*.warc`` files into one row per logical record.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``, all ``fields``, ``payload``,
    ``n_segments`` and ``problem``. Records that are truncated, or have missing or conflicting
    segments, a length mismatch or invalid framing, are returned with ``problem`` set and a null
    payload. Segments are deduplicated, but unsegmented records are not. Revisit records have no
    payload of their own. A directory without archives produces an empty DataFrame.

    Compressed files are streamed and can be any size. Uncompressed files are read into memory and
    are limited to 2 GB.
    """
    chunks = _read_file_chunks(spark, input_dir)
    unsegmented = map_partitions(chunks, partial(_parse, segments=False), _RAW_SCHEMA)
    segments = map_partitions(chunks, partial(_parse, segments=True), _RAW_SCHEMA)
    records = unsegmented.withColumn("n_segments", lit(1)).unionByName(
        _reassemble_segments(segments)
    )
    return records.select(
        header_field("WARC-Record-ID").alias("record_id"),
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Target-URI").alias("url"),
        header_field("WARC-Refers-To").alias("refers_to"),
        "fields",
        col("data").alias("payload"),
        "n_segments",
        "problem",
    )


def with_originals(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that each revisit refers to.

    The struct is null for other record types and when the original is missing. ``records`` is
    scanned more than once, so it should be materialized.
    """
    revisits = records.filter(col("record_type") == "revisit")
    referenced_ids = revisits.select(col("refers_to").alias("record_id"))
    originals = records.join(referenced_ids.distinct(), "record_id").dropDuplicates(
        ["record_id"]
    )
    originals = originals.select("record_id", struct(*columns).alias("original"))
    join_key = when(col("record_type") == "revisit", col("refers_to"))
    return join_lookup_table(records, originals, {"record_id": join_key})


def _read_file_chunks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read files as ordered chunks split at possible record starts. No file spans two tasks."""
    # Spark's text source passes bytes through unchanged and decompresses files as it reads.
    compressed = spark.read.text(
        input_dir, lineSep=MAGIC.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.load(
        input_dir, format="binaryFile", pathGlobFilter="*.warc"
    )
    compressed = compressed.select("_metadata.file_path", col("value").cast("binary"))
    return compressed.union(uncompressed.select("path", "content"))


def _iter_records(batches: Batches) -> Iterator[Record]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for _, file_rows in groupby(rows, itemgetter(0)):
        chunks = (
            MAGIC + chunk if i else chunk for i, (_, chunk) in enumerate(file_rows)
        )
        yield from warc_format.read_records(chunks)


def _parse(batches: Batches, segments: bool) -> Batches:
    """Yield batches of raw segments if ``segments`` is true, else decoded unsegmented records."""
    rows, size = [], 0
    for fields, data, error in _iter_records(batches):
        if ("warc-segment-number" in fields) != segments:
            continue
        if fields.get("warc-type") == "revisit" and not segments:
            data = None
        elif not (segments or error):
            data = warc_format.extract_payload(data, fields.get("content-type"))
            error = BROKEN_FRAMING if data is None else None
        rows.append({"fields": list(fields.items()), "data": data, "problem": error})
        size += len(data or b"")
        if size >= BATCH_BYTES or len(rows) >= BATCH_RECORDS:
            yield pa.RecordBatch.from_pylist(rows, _RAW_ARROW_SCHEMA)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RAW_ARROW_SCHEMA)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    number = header_field("WARC-Segment-Number").try_cast("int")
    # Fall back to a content hash so segments without an id aren't all grouped under a null key.
    fallback_id = xxhash64("data").cast("string")
    origin_id = coalesce(
        header_field("WARC-Segment-Origin-ID"),
        header_field("WARC-Record-ID"),
        fallback_id,
    )
    part = when(isnull("problem"), struct(number.alias("number"), "data"))
    grouped = segments.groupBy(origin_id).agg(
        min_by("fields", coalesce(number, lit(0))).alias("fields"),
        sort_array(array_distinct(collect_list(part))).alias("parts"),
        F.max(header_field("WARC-Segment-Total-Length").try_cast("long")).alias(
            "total"
        ),
    )

    numbers = col("parts.number")
    n_parts = F.size("parts")
    length = aggregate(
        "parts.data", lit(0).cast("long"), lambda acc, x: acc + octet_length(x)
    )
    error = (
        when(F.size(array_distinct(numbers)) < n_parts, "conflicting segments")
        .when(
            isnull("total") | (numbers != sequence(lit(1), n_parts)), "missing segments"
        )
        .when(length != col("total"), "wrong total length")
    )
    valid_parts = when(isnull("problem"), col("parts.data"))
    decoded = grouped.withColumn("problem", error).select(
        "fields",
        "problem",
        n_parts.alias("n_segments"),
        map_batches(
            _join_and_decode, "binary", valid_parts, header_field("Content-Type")
        ).alias("data"),
    )
    framing_error = when(isnull("data"), BROKEN_FRAMING)
    return decoded.withColumn("problem", coalesce("problem", framing_error))


def _join_and_decode(blocks: pa.Array, content_types: pa.Array) -> pa.Array:
    payloads = [
        (
            None
            if parts is None
            else warc_format.extract_payload(b"".join(parts), content_type)
        )
        for parts, content_type in zip(
            blocks.to_pylist(), content_types.to_pylist(), strict=True
        )
    ]
    return pa.array(payloads, pa.binary())
