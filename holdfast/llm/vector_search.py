"""Exact top-k inner product search for query sets and collections of any size.

The collection is sorted by descending norm and split into blocks, and queries are hash-partitioned
into groups. Every query first probes the block with the largest norms, then uses its k-th score as
a threshold to prune the remaining blocks. Each task holds one group and one block at a time, and
only a small rotation matrix is sent to every task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from holdfast.errors import ConfigurationError
from holdfast.execution import broadcast_if_small, materialize, get_shuffle_partitions
from holdfast.llm import inner_products
from holdfast.llm.inner_products import NO_SCORE, Rotation
from holdfast.llm.workers import prepare_workers
from holdfast.operators.ordering import with_rank

MIN_BLOCK_ROWS = 1_024
# The inner product of two vectors with norms below this limit fits in 64 bits.
MAX_NORM = 3e9


@dataclass(frozen=True)
class SearchConfig:
    """The number of hits per query, plus two tuning options that affect only speed and memory.

    ``block_components`` limits the total vector components in a block or query group.
    ``rotation_rows`` limits the size of the sample used to fit the rotation.
    """

    k: int = 5
    block_components: int = 1 << 21
    rotation_rows: int = 2_048

    def __post_init__(self) -> None:
        if min(self.k, self.block_components, self.rotation_rows) < 1:
            raise ConfigurationError("The settings of a search must be positive")


DEFAULT_SEARCH_CONFIG = SearchConfig()


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null or not finite."""

    def quantize_component(x: Column) -> Column:
        return when(F.abs(x) < math.inf, floor(x.cast("double") * scale))

    return transform(embedding, quantize_component)


def top_k(
    queries: DataFrame,
    collection: DataFrame,
    config: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties go
    to the smaller id, and a query never matches its own id. Shorter vectors are zero-padded.
    Queries are deduplicated, but duplicate rows in the collection remain separate candidates.

    Rows with a null id, vector or component are dropped, as are vectors whose norm is large enough
    for inner products to overflow 64 bits. If either input is empty, the result is empty.
    """
    queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("query", monotonically_increasing_id())
    )
    queries = materialize(queries)
    vectors = with_rank(
        _filter_valid_vectors(collection), [], [desc("length"), col("vec_id")]
    )
    (n_queries, query_dim), (n_vectors, dim) = _shape(queries), _shape(vectors)
    dim = max(dim, query_dim)

    stride = n_vectors // config.rotation_rows + 1
    sample = vectors.filter(col("rank") % stride == 0).select("vector").toArrow()
    rotation = inner_products.fit_rotation(
        inner_products.to_matrix(sample["vector"], dim)
    )

    max_rows = max(config.block_components // dim, 1)
    rows_per_partition = math.ceil(
        n_vectors / get_shuffle_partitions(collection.sparkSession)
    )
    block_rows = min(max_rows, max(rows_per_partition, MIN_BLOCK_ROWS))
    vectors = vectors.withColumn("block", floor((col("rank") - 1) / block_rows))
    n_groups = n_queries // max_rows + 1
    queries = queries.withColumn("group", pmod(xxhash64("query"), lit(n_groups)))

    first_probes = queries.withColumns(
        {"block": lit(0).cast("long"), "floor": lit(NO_SCORE)}
    )
    hits = materialize(_probe_blocks(first_probes, vectors, rotation, config.k))
    if n_vectors > block_rows:
        remaining_probes = _plan_remaining_probes(
            queries, hits, vectors, math.ceil(n_vectors / block_rows), config.k
        )
        hits = hits.unionByName(
            _probe_blocks(remaining_probes, vectors, rotation, config.k)
        )

    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= config.k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.withColumn("length", sqrt(squared_norm))
    return df.filter(col("vec_id").isNotNull() & (col("length") < MAX_NORM))


def _shape(df: DataFrame) -> tuple[int, int]:
    n_rows, dim = df.agg(count("*"), F.max(size("vector"))).first()
    return n_rows, dim or 1


def _plan_remaining_probes(
    queries: DataFrame, first_hits: DataFrame, vectors: DataFrame, n_blocks: int, k: int
) -> DataFrame:
    """Pair each query and its score threshold with every remaining block that could meet it."""
    thresholds = first_hits.groupBy("query").agg(
        when(count("*") == k, F.min("score")).alias("kth")
    )
    probes = queries.join(thresholds, "query", "left").select(
        *queries.columns,
        coalesce("kth", lit(NO_SCORE)).alias("floor"),
        explode(sequence(lit(1), lit(n_blocks - 1).cast("long"))).alias("block"),
    )
    max_norms = broadcast_if_small(
        vectors.groupBy("block").agg(F.max("length").alias("longest"))
    )
    upper_bound = col("length") * col("longest") * (1 + inner_products.BOUND_TOLERANCE)
    return probes.join(max_norms, "block").filter(upper_bound >= col("floor"))


def _probe_blocks(
    probes: DataFrame, vectors: DataFrame, rotation: Rotation, k: int
) -> DataFrame:
    """Return the top ``k`` hits for each query in each block it probes."""

    def rotate_vectors(table: pa.Table) -> inner_products.Vectors:
        values = inner_products.to_matrix(table["vector"], len(rotation.axes))
        return inner_products.rotate(table["vec_id"].to_numpy(), values, rotation)

    def search_block(group: pa.Table, block: pa.Table) -> pa.Table:
        thresholds = group["floor"].to_numpy()
        ids, scores = inner_products.top_k_inner_products(
            rotate_vectors(group), thresholds, rotate_vectors(block), k
        )
        hit_indices = np.nonzero(scores != NO_SCORE)
        query_keys = group.select(["query", "vec_id"]).take(hit_indices[0])
        names = ["query", "query_id", "vec_id", "score"]
        return pa.table(
            [*query_keys.columns, ids[hit_indices], scores[hit_indices]], names
        )

    prepare_workers(probes.sparkSession)
    key_columns = ["group", "block"]
    probe_keys = broadcast_if_small(
        probes.select(*key_columns).distinct().toDF("visitors", "block")
    )
    blocks = vectors.join(probe_keys, "block").select(
        col("visitors").alias("group"), "block", "vec_id", "vector"
    )
    groups = probes.select(*key_columns, "query", "vec_id", "vector", "floor")
    cogrouped = groups.groupBy(*key_columns).cogroup(blocks.groupBy(*key_columns))
    return cogrouped.applyInArrow(
        search_block, "query long, query_id long, vec_id long, score long"
    )
