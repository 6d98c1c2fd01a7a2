"""Distributed connected components using randomised contraction (Bögeholz et al., 2020).

Each iteration maps every node to the node with the smallest hash among itself and its neighbours.
This removes a constant fraction of the nodes regardless of topology, so even long chains need few
iterations. Skew from high-degree nodes is handled with partial aggregation and salted joins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from holdfast.execution import materialize
from holdfast.llm.workers import Batches, map_partitions
from holdfast.operators.joins import join_lookup_table

# Contract the graph until the remaining edges fit in a single task (16 MB).
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the long columns ``a`` and ``b`` to the ``root`` of its component.

    The root is one of the component's nodes. Duplicate edges, reversed edges and self-loops are
    allowed.
    """
    a, b, root = col("a"), col("b"), col("root")
    edges_df = materialize(edges_df.select(a, b))
    mappings = []
    while edges_df.count() > links_per_task:
        mapping_df = materialize(_contraction_mapping(edges_df, seed=len(mappings)))
        mappings.append(mapping_df)
        edges_df = join_lookup_table(edges_df, mapping_df, {"node": a}).select(
            root.alias("a"), b
        )
        edges_df = join_lookup_table(edges_df, mapping_df, {"node": b}).filter(
            a != root
        )
        edges_df = edges_df.select(
            least(a, root).alias("a"), greatest(a, root).alias("b")
        )
        edges_df = materialize(edges_df.distinct())

    roots_df = materialize(
        map_partitions(
            edges_df.coalesce(1), _compute_local_components, "node long, root long"
        )
    )
    for mapping_df in reversed(mappings):
        joined_df = join_lookup_table(
            mapping_df.toDF("node", "via"), roots_df, {"node": col("via")}
        )
        roots_df = materialize(
            joined_df.select("node", coalesce(root, "via").alias("root"))
        )
    return roots_df


def _contraction_mapping(edges_df: DataFrame, seed: int) -> DataFrame:
    candidates = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("to"))
        for endpoint in "ab"
    ]
    endpoints_df = edges_df.select(
        explode(array("a", "b")).alias("node"), least(*candidates).alias("offer")
    )
    return endpoints_df.groupBy("node").agg(
        min_by("offer.to", "offer.col1").alias("root")
    )


def _compute_local_components(batches: Batches) -> Batches:
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edges:
        nodes, endpoint_indices = np.unique(
            np.hstack(edges).ravel(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_sets(roots, *endpoint_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets at indices ``a`` and ``b`` in place. Each set's root is its smallest index."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
