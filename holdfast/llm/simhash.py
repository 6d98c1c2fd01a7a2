"""Group near-duplicate documents using SimHash (Charikar, 2002).

Fingerprints are deduplicated before comparison and then split into bands. Two fingerprints within
the Hamming radius differ in at most ``radius`` bands, so they share a bucket in at least one of
the tables keyed by all but ``radius`` bands (Manku et al., 2007). Buckets are searched by
bit-sliced comparison, and each task emits only enough edges to keep its components connected.

A skewed bucket is split into parts, which are first searched independently. If near duplicates
cause the skew, this connects most of them, and only the remaining fingerprints are compared with
the whole bucket. A pair is skipped only if it is already known to be connected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from holdfast.errors import ConfigurationError
from holdfast.execution import materialize
from holdfast.llm import bit_planes, copies
from holdfast.llm.bit_planes import BITS
from holdfast.llm.columns import DOC_ID, TEXT, text_of
from holdfast.llm.components import connected_components, union_sets
from holdfast.llm.workers import Batches, map_batches, map_partitions
from holdfast.operators.joins import join_lookup_table

SHINGLE_BATCH_SIZE = 32_768
# Use up to this many tables to reduce the average bucket size to four bit-plane blocks.
MAX_TABLES = 128
TARGET_BUCKET_SIZE = 256

_BUCKET_COLUMNS = ("table", "key")


@dataclass(frozen=True)
class SimHashConfig:
    """Words per shingle, maximum Hamming distance between near duplicates, and hash seed.

    Buckets with more than ``part_rows`` fingerprints are split. This does not affect the results.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    part_rows: int = 2_048

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.part_rows) < 1 or not 0 <= self.radius < BITS:
            raise ConfigurationError(
                "Shingles and parts must not be empty; radius is 0 to 63"
            )


DEFAULT_SIMHASH_CONFIG = SimHashConfig()


def fingerprint(
    text: Column | str, config: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> Column:
    """Compute the SimHash: a long with the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with too few words forms a
    single shingle. Null text and text without words have the fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(_fingerprint(text, config) for text in texts.to_pylist())
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_batches(fingerprint_batch, "long", text_of(text).cast("binary"))


def _fingerprint(text: bytes, config: SimHashConfig) -> bytes:
    words = text.lower().split()
    width = min(config.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False)
    )
    hashes = map(xxh64_intdigest, shingles, repeat(config.seed))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = len(words) - width + 1
    for _ in range(0, n_shingles, SHINGLE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)
        bit_counts += bit_planes.unpack_bits(batch).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes()


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    The component id is the smallest document id in the connected component. Texts without words
    are matched like any others, and duplicate rows are preserved. A row with a null id connects
    its neighbours but is ignored when choosing the component id. Other columns are ignored, and
    empty input returns no rows.
    """
    grouped = materialize(_with_groups(docs, col(DOC_ID), config))
    groups = grouped.groupBy("group").agg(
        F.min("member").alias("first"), count("*").alias("n")
    )
    min_ids = materialize(groups.filter("n > 1").drop("n"))
    return join_lookup_table(grouped, min_ids, {"group": col("group")}).select(
        col("member").alias(DOC_ID),
        "fingerprint",
        coalesce("first", "member").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last, and exact duplicate rows are reduced to a single copy.
    """
    member = copies.member_key(DOC_ID, content=xxhash64(TEXT))
    duplicates = copies.find_duplicates(_with_groups(docs, member, config))
    return copies.remove_duplicates(docs, member, duplicates)


def _with_groups(docs: DataFrame, member: Column, config: SimHashConfig) -> DataFrame:
    """Return each row's ``member`` key, ``fingerprint`` and connected component (``group``)."""
    fingerprint_col = col("fingerprint")
    fingerprints = materialize(
        docs.select(
            member.alias("member"), fingerprint(TEXT, config).alias("fingerprint")
        )
    )
    roots = connected_components(build_spanning_edges(fingerprints, config))
    return join_lookup_table(fingerprints, roots, {"node": fingerprint_col}).select(
        "member", fingerprint_col, coalesce("root", fingerprint_col).alias("group")
    )


def build_spanning_edges(
    df: DataFrame, config: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Build ``fingerprint`` edges (``a``, ``b``) giving the same components as all near pairs."""
    distinct_df = materialize(df.select("fingerprint").distinct())
    masks = table_masks(distinct_df.count(), config.radius)
    entries = _build_bucket_entries(distinct_df, masks)
    n_parts = ceil(count("*") / config.part_rows).alias("parts")
    skewed_buckets = materialize(
        entries.groupBy(*_BUCKET_COLUMNS).agg(n_parts).filter("parts > 1")
    )
    if skewed_buckets.isEmpty():
        return _search(_assign_cells(entries), masks, config.radius).distinct()

    entries = join_lookup_table(entries, skewed_buckets, _bucket_key_columns())
    skewed_entries = materialize(entries.filter(isnotnull("parts")))
    local_edges = _search(
        _assign_cells(skewed_entries, _part("parts")), masks, config.radius
    )
    roots = connected_components(local_edges.distinct())
    skewed_cells = _split_skewed_buckets(skewed_entries, roots, config.part_rows)
    cells = _assign_cells(entries.filter(isnull("parts"))).union(skewed_cells)
    known_edges = roots.filter("node != root").select("root", "node")
    return _search(cells, masks, config.radius).union(known_edges).distinct()


def table_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return the key bitmask of each table. Larger inputs use more tables with longer keys."""
    masks: list[int] = []
    for n_bands in range(radius + 1, BITS + 1):
        bands = [
            sum(1 << bit for bit in range(band, BITS, n_bands))
            for band in range(n_bands)
        ]
        candidate_masks = [sum(key) for key in combinations(bands, n_bands - radius)]
        if len(candidate_masks) > MAX_TABLES:
            break
        masks = candidate_masks
        if (
            n_fingerprints >> min(mask.bit_count() for mask in masks)
            <= TARGET_BUCKET_SIZE
        ):
            break
    return masks


def _build_bucket_entries(distinct_df: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Explode each fingerprint into one row per ``table``, with its bucket ``key``."""
    fingerprint_col = col("fingerprint")
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    keys = array(*(fingerprint_col.bitwiseAND(mask) for mask in signed_masks))
    return distinct_df.select(fingerprint_col, posexplode(keys).alias(*_BUCKET_COLUMNS))


def _bucket_key_columns() -> dict[str, Column]:
    return {name: col(name) for name in _BUCKET_COLUMNS}


def _part(n_parts_col: str) -> Column:
    """Hash a fingerprint to a part, salted by table so that each table compares different pairs."""
    return pmod(xxhash64("table", "fingerprint"), col(n_parts_col))


def _assign_cells(entries: DataFrame, *parts: Column) -> DataFrame:
    """Assign each entry to a comparison ``cell``: either a whole bucket or parts of one."""
    cell = xxhash64(*_BUCKET_COLUMNS, *parts).alias("cell")
    return entries.select(col("table").cast("long"), cell, "fingerprint")


def _split_skewed_buckets(
    skewed_entries: DataFrame, roots: DataFrame, part_rows: int
) -> DataFrame:
    """Build cells covering all pairs in a bucket, except within its largest known component."""
    node = col("fingerprint")
    size = col("count")
    non_core_parts = col("loose_parts")
    members = join_lookup_table(skewed_entries, roots, {"node": node}).withColumn(
        "root", coalesce("root", node)
    )
    members = materialize(members)
    component_sizes = members.groupBy(*_BUCKET_COLUMNS, "root").count()
    buckets = component_sizes.groupBy(*_BUCKET_COLUMNS).agg(
        max_by("root", size).alias("core"),
        ceil(F.max(size) / part_rows).alias("core_parts"),
        ceil((F.sum(size) - F.max(size)) / part_rows).alias("loose_parts"),
    )
    members = join_lookup_table(
        members,
        materialize(buckets.filter(non_core_parts > 0)),
        _bucket_key_columns(),
        "inner",
    )

    # The core is the largest component. Non-core parts are numbered first and paired with every
    # other part, while core parts are paired only with non-core parts.
    in_core = col("root") == col("core")
    part = when(in_core, non_core_parts + _part("core_parts")).otherwise(
        _part("loose_parts")
    )
    n_partners = non_core_parts + when(in_core, 0).otherwise(col("core_parts"))
    # A two-part cell also compares the rows within each part, so no part is paired with itself.
    partners = array_remove(sequence(lit(0), n_partners - 1), part)
    paired = members.withColumn("partner", explode(partners))
    return _assign_cells(paired, least(part, "partner"), greatest(part, "partner"))


def _search(cells: DataFrame, masks: Sequence[int], radius: int) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the near-duplicate fingerprints in each cell."""

    def search_partition(batches: Batches) -> Batches:
        for tables, cell_ids, fingerprints in _rebatch_by_cell(batches):
            for table in np.unique(tables):
                in_table = tables == table
                yield _build_cell_edges(
                    cell_ids[in_table], fingerprints[in_table], masks[table], radius
                )

    sorted_cells = cells.repartition("cell").sortWithinPartitions(
        "table", "cell", "fingerprint"
    )
    return map_partitions(sorted_cells, search_partition, "a long, b long")


def _rebatch_by_cell(batches: Batches) -> Iterator[np.ndarray]:
    """Yield the columns of sorted batches, rebatched so that no cell spans a batch boundary."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = np.hstack(
            [pending, np.stack([column.to_numpy() for column in batch.columns])]
        )
        in_last_cell = (columns[:2] == columns[:2, -1:]).all(axis=0)
        yield columns[:, ~in_last_cell]
        pending = columns[:, in_last_cell]
    yield pending


def _build_cell_edges(
    cells: np.ndarray, fingerprints: np.ndarray, mask: int, radius: int
) -> pa.RecordBatch:
    """Connect each fingerprint to the first one in its connected component within the cell."""
    positions = np.arange(len(cells))
    boundaries = np.append(np.flatnonzero(cells[1:] != cells[:-1]) + 1, len(cells))
    ends = boundaries[np.searchsorted(boundaries, positions, side="right")]
    key_bits_last = sorted(range(BITS), key=lambda bit: mask >> bit & 1)

    roots = positions.copy()
    for a, b in bit_planes.find_near_pairs(
        fingerprints.view(np.uint64), ends, radius, key_bits_last
    ):
        union_sets(roots, a, b)
    non_root = roots != positions
    return pa.record_batch(
        {"a": fingerprints[roots[non_root]], "b": fingerprints[non_root]}
    )
