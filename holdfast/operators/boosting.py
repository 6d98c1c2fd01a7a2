"""Distributed gradient boosting that aggregates residuals by node, feature and bin.

Produces the same trees as ``GBTClassifier``, except when two splits tie within rounding error.
``GBTClassifier`` scans every feature of every row at every level. This implementation caches rows
as bit-packed columns and uses histogram subtraction: only the smaller of two siblings is
aggregated, and the other is derived by subtracting it from their parent.

Job startup costs more than the aggregation itself, so each job also speculatively grows one level
of draft trees for upcoming iterations from estimated residuals. When a tree's iteration begins, one
job computes exact histograms for all nodes in its draft. Final splits use only exact histograms, so
a mispredicted draft costs extra jobs but never changes the model.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from holdfast.execution import run_concurrently
from holdfast.operators import boosting_kernels, mllib_conventions
from holdfast.operators.boosting_kernels import (
    SHARED_BITS,
    NodeStatsRequest,
    Route,
    Step,
    advance,
    encode,
    gather,
    left_sums,
)
from holdfast.settings import BoostingConfig

# Serialize the kernels with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(boosting_kernels)

# Aggregating a single partition takes less time than launching a task.
PARTITIONS_PER_TASK = 5

# Drafts any further ahead depend on too many estimates to be useful.
DRAFTED_TREES = 2

# With a serialized storage level, every pass would have to decompress the blocks.
_CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Cached margins lag by a few trees. Each pass applies the pending trees to the rows it needs.
TREES_PER_UPDATE = 4
TREES_PER_CHECKPOINT = 10 * TREES_PER_UPDATE

# Gains within this relative tolerance are treated as equal to allow for rounding error.
GAIN_TOLERANCE = 1e-9


class _Splits:
    """All candidate splits, each with a feature, a threshold and a cut on the bit-packed bins.

    Split 0 is a sentinel that sends all rows left, so its sums are the node totals.
    """

    def __init__(self, bin_edges: Sequence[np.ndarray]) -> None:
        self.borders = bin_edges
        self.code_type = np.min_scalar_type(max(map(len, bin_edges)))
        used_bits, positions, cuts = [0], [], [(0, 0, 0)]
        for edges in bin_edges:
            n_bits = len(edges).bit_length()
            free_slots = (
                slot for slot in enumerate(used_bits) if slot[1] + n_bits <= SHARED_BITS
            )
            column, shift = next(free_slots, (len(used_bits), 0))
            if column == len(used_bits):
                used_bits.append(0)
            used_bits[column] += n_bits
            positions.append((column, shift))
            cuts += [
                (column, (2**n_bits - 1) << shift, i << shift)
                for i in range(len(edges))
            ]
        self.places = np.array(positions)
        self.cuts = np.array(cuts)
        self.features = np.array(
            [-1, *(i for i, edges in enumerate(bin_edges) for _ in edges)]
        )
        self.thresholds = np.concatenate([[math.inf], *bin_edges])


@dataclass(eq=False)
class _Node:
    """A tree node with the count, sum and sum of squares of its residuals, and an optional split.

    ``path`` holds the (split, side) pairs leading to the node. Equal paths select the same rows.
    """

    count: float = 0.0
    total: float = 0.0
    squares: float = 0.0
    path: frozenset[tuple[int, int]] = frozenset()
    split: int = 0
    gain: float = -1.0
    children: tuple[_Node, ...] = ()

    @property
    def mean(self) -> float:
        return self.total / max(self.count, 1)

    @property
    def variance(self) -> float:
        return (self.squares - self.total * self.mean) / max(self.count, 1)

    def subtree(self) -> Iterator[_Node]:
        yield self
        for child in self.children:
            yield from child.subtree()

    def mixed_children(self) -> list[_Node]:
        return [
            child
            for child in self.children
            if abs(child.variance) >= sys.float_info.epsilon
        ]

    def route(self, splits: _Splits, leaf_ids: Mapping[_Node, int]) -> Route:
        if not self.children:
            return leaf_ids.get(self, 0)
        left, right = (child.route(splits, leaf_ids) for child in self.children)
        return tuple(splits.cuts[self.split].tolist()), left, right

    def numbered(self) -> dict[_Node, int]:
        return {node: node_id for node_id, node in enumerate(self.subtree())}

    def step(self, splits: _Splits, weight: float) -> Step:
        node_ids = self.numbered()
        return self.route(splits, node_ids), np.array(
            [weight * node.mean for node in node_ids]
        )


class _Tree:
    """A regression tree fitted to the residuals, grown level by level as histograms arrive.

    Given a draft, it first requests histograms covering all of the draft's nodes. Without one, the
    tree is itself a draft.
    """

    def __init__(
        self,
        index: int,
        splits: _Splits,
        config: BoostingConfig,
        draft: _Node | None = None,
    ) -> None:
        self.number = index
        self.splits = splits
        self.settings = config
        self.is_exact = draft is not None
        self.root = draft or _Node()
        self.weight = config.learning_rate if index else 1.0
        self.levels_left = config.depth if self.is_exact else config.depth - 1
        self.feature_draws = mllib_conventions.feature_draws(
            len(splits.borders), config.feature_share, config.seed + index
        )
        self.sums: dict[frozenset, np.ndarray] = {}
        self.parents: list[_Node] = []
        leaves = [node for node in self.root.subtree() if not node.children]
        self.asked = leaves if self.is_exact or self.levels_left > 0 else []

    def question(self) -> NodeStatsRequest:
        leaf_ids = {node: leaf_id for leaf_id, node in enumerate(self.asked, start=1)}
        route = self.root.route(self.splits, leaf_ids)
        step = self.root.step(self.splits, self.weight)
        return NodeStatsRequest(self.number, route, len(leaf_ids), self.is_exact, step)

    def grow(self, histograms: Iterator[np.ndarray]) -> None:
        """Consume the requested nodes' histograms and grow as many levels as they allow."""
        sums = self.sums
        sums |= {node.path: next(histograms) for node in self.asked}
        self.asked = []
        level = self._next_level() if self.parents else self._first_level()
        while level and self.levels_left:
            for node in level:
                features = next(self.feature_draws)
                _split_node(
                    node,
                    sums[node.path],
                    self.splits,
                    features,
                    self.settings.min_leaf_rows,
                )
            self.levels_left -= 1
            self.parents = [
                node for node in level if self.levels_left and node.mixed_children()
            ]
            pending = (
                node for node in self.parents if not self._has_summed_child(node)
            )
            self.asked = [
                min(node.children, key=lambda child: child.count) for node in pending
            ]
            level = [] if self.asked else self._next_level()

    def _has_summed_child(self, node: _Node) -> bool:
        return any(child.path in self.sums for child in node.children)

    def _first_level(self) -> list[_Node]:
        """Aggregate the draft's histograms bottom-up, then restart from a new root."""
        for node in reversed(list(self.root.subtree())):
            if node.children:
                self.sums[node.path] = sum(
                    self.sums[child.path] for child in node.children
                )
        self.root = _Node(*self.sums[self.root.path][:, 0].tolist())
        return [self.root]

    def _next_level(self) -> list[_Node]:
        for parent in self.parents:
            for child, sibling in (parent.children, parent.children[::-1]):
                if child.path not in self.sums:
                    self.sums[child.path] = (
                        self.sums[parent.path] - self.sums[sibling.path]
                    )
        # The most recently created node samples its feature subset first.
        return [child for node in self.parents for child in node.mixed_children()][::-1]


def fit(
    train_df: DataFrame,
    n_features: int,
    config: BoostingConfig,
    estimator: GBTClassifier,
) -> GBTClassificationModel:
    """Fit the model that ``estimator``, built from ``config``, would produce.

    ``train_df`` must be materialized and have ``label`` and ``features`` columns.
    """
    spark = train_df.sparkSession
    partition_sizes = dict(train_df.groupBy(spark_partition_id()).count().collect())
    n_rows = sum(partition_sizes.values())
    n_partitions = max(partition_sizes) + 1
    bin_edges, subsample_masks = run_concurrently(
        spark,
        lambda: mllib_conventions.thresholds(train_df, n_rows, n_features, config),
        lambda: mllib_conventions.build_subsample_masks(
            spark, n_partitions, max(partition_sizes.values()), config
        ),
    )
    splits = _Splits(bin_edges)
    masks_and_cuts = spark.sparkContext.broadcast((subsample_masks, splits.cuts))

    cached_rdds = [_build_blocks(train_df, splits, n_partitions).persist(_CACHE_LEVEL)]
    new_drafts = (
        _Tree(tree_index, splits, config) for tree_index in range(config.trees)
    )
    trees = []
    weights = []
    steps = []
    drafts = list(islice(new_drafts, DRAFTED_TREES))
    try:
        for tree_index in range(config.trees):
            if len(steps) == TREES_PER_UPDATE:
                updated_rdd, steps = (
                    cached_rdds[-1].map(partial(advance, steps=steps)),
                    [],
                )
                cached_rdds.append(updated_rdd.persist(_CACHE_LEVEL))
                if tree_index % TREES_PER_CHECKPOINT == 0:
                    updated_rdd.checkpoint()
            drafts += islice(new_drafts, 1)
            tree = _Tree(tree_index, splits, config, drafts.pop(0).root)
            while tree.asked:
                _grow_trees(cached_rdds[-1], masks_and_cuts, steps, [tree, *drafts])
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()

            node_ids = tree.root.numbered()
            steps.append(tree.root.step(splits, tree.weight))
            trees.append([_to_mllib_node(node, node_ids, splits) for node in node_ids])
            weights.append(tree.weight)
    finally:
        for resource in (*cached_rdds, masks_and_cuts):
            resource.unpersist()
    return mllib_conventions.build_gbt_model(
        spark, estimator, trees, weights, n_features
    )


def _build_blocks(train_df: DataFrame, splits: _Splits, n_partitions: int) -> RDD:
    """Return the binned rows as an RDD to avoid query planning on each of thousands of passes."""
    bin_edges = splits.borders
    positions = splits.places
    code_type = splits.code_type

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            yield pa.record_batch(
                {
                    "part": batch["part"][:1],
                    "codes": [
                        encode(values, bin_edges, positions, code_type).tobytes()
                    ],
                    "labels": [batch["label"].to_numpy().tobytes()],
                }
            )

    df = train_df.select(
        spark_partition_id().alias("part"),
        vector_to_array("features").alias("values"),
        col("label").cast("tinyint"),
    )
    batches = df.mapInArrow(encode_batches, "part int, codes binary, labels binary")
    # Coalescing without a shuffle would make the partition grouping depend on data locality.
    n_tasks = math.ceil(n_partitions / PARTITIONS_PER_TASK)
    sorted_batches = (
        batches.withColumn("position", monotonically_increasing_id())
        .repartitionById(n_tasks, "part")
        .sortWithinPartitions("position")
        .drop("position")
    )
    return sorted_batches.rdd.mapPartitions(partial(gather, code_type=code_type))


def _grow_trees(
    blocks: RDD,
    masks_and_cuts: Broadcast,
    steps: Sequence[Step],
    trees: Sequence[_Tree],
) -> None:
    """Grow consecutive trees by aggregating ``left_sums`` across all blocks in a single job."""
    requests = [tree.question() for tree in trees]
    partial_sums = blocks.map(
        lambda block: left_sums(block, *masks_and_cuts.value, steps, requests)
    )
    histograms = iter(partial_sums.reduce(np.add))
    for tree in trees:
        if tree.asked:
            tree.grow(histograms)


def _split_node(
    node: _Node,
    left: np.ndarray,
    splits: _Splits,
    features: list[int],
    min_leaf_rows: int,
) -> None:
    """Apply the split among ``features`` with the largest positive variance reduction, if any."""
    right = left[:, :1] - left
    is_large_enough = np.minimum(left[0], right[0]) >= min_leaf_rows
    candidates = np.flatnonzero(is_large_enough & np.isin(splits.features, features))
    (n_left, sum_left), (n_right, sum_right) = (
        left[:2, candidates],
        right[:2, candidates],
    )
    gains = (
        n_left * n_right * ((sum_left / n_left - sum_right / n_right) / node.count) ** 2
    )
    if (gain := float(gains.max(initial=0))) > 0:
        best = candidates[gains >= gain * (1 - GAIN_TOLERANCE)]
        node.split, node.gain = (
            min(best, key=lambda i: features.index(splits.features[i])),
            gain,
        )
        node.children = tuple(
            _Node(*sums[:, node.split].tolist(), node.path | {(node.split, side)})
            for side, sums in enumerate((left, right))
        )


def _to_mllib_node(
    node: _Node, node_ids: Mapping[_Node, int], splits: _Splits
) -> tuple:
    """Convert a node to MLlib's storage format."""
    children, split = (-1, -1), (-1, [], -1)
    if node.children:
        children = map(node_ids.get, node.children)
        split = (splits.features[node.split], [splits.thresholds[node.split]], -1)
    statistics = (
        node.mean,
        node.variance,
        [node.count, node.total, node.squares],
        int(node.count),
    )
    return node_ids[node], *statistics, node.gain, *children, split
