"""Reproduce MLlib's seeded split thresholds and random sampling, and its tree persistence format.

Trees fitted with these helpers match those of ``GBTClassifier`` and load as its model class.
"""

from __future__ import annotations

import json
import math
import sys
import time
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, posexplode, rand

from holdfast.operators.reshape import create_local_dataframe
from holdfast.settings import BoostingConfig
from holdfast.sources.workspace import Workspace

MIN_THRESHOLD_ROWS = 10_000

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)
_INT, _LONG = 2**32 - 1, 2**64 - 1


def _to_signed_int32(value: int) -> int:
    return (value ^ 2**31) - 2**31


def _murmur3_hash(value: int, state: int) -> int:
    """Return the 32-bit MurmurHash3 of a big-endian long."""
    data = (value & _LONG).to_bytes(8, "big")
    for block in (data[:4], data[4:]):
        word = int.from_bytes(block, "little") * 0xCC9E2D51 & _INT
        state ^= (word << 15 | word >> 17) * 0x1B873593 & _INT
        state = ((state << 13 | state >> 19) * 5 + 0xE6546B64) & _INT
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & _INT
    state = (state ^ state >> 13) * 0xC2B2AE35 & _INT
    return state ^ state >> 16


def _xorshift(seed: int) -> Iterator[int]:
    """Yield the states of Spark's ``XORShiftRandom``, the generator used by ``rand(seed)``."""
    low_bits = _murmur3_hash(seed, 0x3C074A61)
    state = _murmur3_hash(seed, low_bits) << 32 | low_bits
    while True:
        state ^= state << 21 & _LONG
        state ^= state >> 35
        state ^= state << 4 & _LONG
        yield state


def _java_ints(seed: int) -> Iterator[int]:
    """Yield the same sequence as ``java.util.Random.nextInt``."""
    state = seed ^ 0x5DEECE66D
    while True:
        state = (state * 0x5DEECE66D + 11) % 2**48
        yield _to_signed_int32(state >> 16)


def feature_draws(n_features: int, fraction: float, seed: int) -> Iterator[list[int]]:
    """Yield a reservoir-sampled feature subset for each tree node, in order of preference."""
    seed_rng = _java_ints(seed)
    while True:
        rng = _xorshift((next(seed_rng) << 32) + next(seed_rng))
        reservoir = list(range(math.ceil(fraction * n_features)))
        for feature in range(len(reservoir), n_features):
            uniform = (next(rng) % 2**26 * 2**27 + next(rng) % 2**27) / 2**53
            if (index := int(uniform * (feature + 1))) < len(reservoir):
                reservoir[index] = feature
        yield reservoir


def build_subsample_masks(
    spark: SparkSession, n_partitions: int, partition_size: int, config: BoostingConfig
) -> np.ndarray:
    """Build packed bitmasks; mask ``t + p`` selects the rows of partition ``p`` for tree ``t``."""
    n_masks = config.trees + n_partitions - 1
    n_words = math.ceil(partition_size / 64)
    is_sampled = rand(config.seed + 1) < config.row_share
    words_df = (
        spark.range(0, n_masks * n_words * 64, numPartitions=n_masks)
        .withColumn("drawn", is_sampled.cast("long"))
        .groupBy(expr("id DIV 64").alias("word"))
        .agg(expr("bit_or(shiftleft(drawn, int(63 - id % 64)))").alias("bits"))
    )
    bits = words_df.toArrow().sort_by("word")["bits"].to_numpy()
    return bits.astype(">i8").view(np.uint8).reshape(n_masks, -1)


def thresholds(
    train_df: DataFrame, n_rows: int, n_features: int, config: BoostingConfig
) -> list[np.ndarray]:
    """Compute each feature's split thresholds from a sample, for roughly equal-frequency bins."""
    spark = train_df.sparkSession
    n_bins = min(config.bins, n_rows)
    fraction = min(1.0, max(n_bins**2, MIN_THRESHOLD_ROWS) / n_rows)
    # Sample the Java RDD: DataFrames and Python RDDs select different rows for the same seed.
    seed = _to_signed_int32(next(_xorshift(config.seed)) & _INT)
    sample_rdd = train_df._jdf.javaRDD().sample(False, fraction, seed)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, train_df._jdf.schema()), spark
    )

    nonzero_df = sample_df.select(posexplode(vector_to_array("features"))).filter(
        "col != 0"
    )
    counts_by_feature: list[dict[float, float]] = [{} for _ in range(n_features)]
    for feature, value, count in nonzero_df.groupBy("pos", "col").count().collect():
        counts_by_feature[feature][value] = count
    return [
        _find_split_thresholds(counts, fraction * n_rows, n_bins)
        for counts in counts_by_feature
    ]


def _find_split_thresholds(
    counts: dict[float, float], n_expected: float, n_bins: int
) -> np.ndarray:
    """Find split thresholds from value counts, treating any shortfall from ``n_expected`` as zeros."""
    n_counted = sum(counts.values())
    if n_expected - n_counted > sys.float_info.epsilon * n_counted * 100:
        counts = counts | {0.0: n_expected - n_counted}
    values = sorted(counts)
    splits = []
    running_count = 0.0
    target = n_expected / n_bins
    for value, next_value in zip(values, values[1:], strict=False):
        running_count += counts[value]
        if len(values) <= n_bins or abs(running_count - target) < abs(
            running_count + counts[next_value] - target
        ):
            splits.append((value + next_value) / 2)
            target += n_expected / n_bins
    return np.array(splits)


def build_gbt_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: Sequence[Sequence[tuple]],
    weights: Sequence[float],
    n_features: int,
) -> GBTClassificationModel:
    """Build a model from nodes in MLlib's persistence format. MLlib only loads them from files."""

    def build_metadata_json(
        class_name: str, uid: str, params: dict[str, Any], **extra: int
    ) -> str:
        provenance = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
        }
        instance_metadata = {"uid": uid, "paramMap": params, "defaultParamMap": {}}
        return json.dumps(
            {"class": f"org.apache.spark.ml.{class_name}"}
            | provenance
            | instance_metadata
            | extra
        )

    model_metadata = build_metadata_json(
        "classification.GBTClassificationModel",
        estimator.uid,
        {param.name: value for param, value in estimator.extractParamMap().items()},
        numFeatures=n_features,
        numTrees=len(trees),
    )
    trees_metadata = [
        (
            tree_id,
            build_metadata_json(
                "regression.DecisionTreeRegressionModel", f"dtr_{tree_id}", {}
            ),
            weight,
        )
        for tree_id, weight in enumerate(weights)
    ]
    nodes = [(tree_id, node) for tree_id, tree in enumerate(trees) for node in tree]

    model_path = Workspace(spark).root
    for subdir, file_format, rows, schema in (
        ("metadata", "text", [(model_metadata,)], "value string"),
        (
            "treesMetadata",
            "parquet",
            trees_metadata,
            "treeID int, metadata string, weights double",
        ),
        ("data", "parquet", nodes, _NODE_SCHEMA),
    ):
        create_local_dataframe(spark, rows, schema).coalesce(1).write.save(
            f"{model_path}/{subdir}", file_format
        )
    return GBTClassificationModel.load(model_path)
