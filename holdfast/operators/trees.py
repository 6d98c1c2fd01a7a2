"""Scoring with tree models that are stored as a table, one row per tree.

Trees are evaluated by an Arrow UDF rather than compiled to nested CASE expressions: a model with a
few thousand nodes exceeds the method size limits of Spark's code generator and the JIT.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode

from holdfast.columns import MODEL
from holdfast.errors import MissingInputError, SchemaError, TooLargeError
from holdfast.functions.numbers import sigmoid
from holdfast.operators import tree_kernels
from holdfast.operators.cleaning import CleaningRules
from holdfast.operators.features import get_derivable_features, build_feature_array
from holdfast.operators.tree_kernels import Node, Split, Tree

# Pickle the kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(tree_kernels)

# The default limit allows for twenty models of 400 trees of depth 6.
MAX_NODES_SETTING = "spark.holdfast.maxModelNodes"
MAX_NODES = 1_000_000

CHURN = "churn"
BASELINE = "baseline"
TREATED = "treated"
CONTROL = "control"

# MLlib's GBT margin is half the log odds.
MLLIB_SCALE = 2

_DESCRIBED_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class TreeModel:
    """An additive tree ensemble. ``features`` names its split features, in code point order.

    Models trained by this package also include the cleaning ``rules`` used on their training data.
    """

    features: Sequence[str]
    trees: Sequence[Tree]
    rules: CleaningRules | None = None

    @property
    def base_value(self) -> float:
        """The expected margin when no feature is known."""
        return tree_kernels.expected_margin(self.trees)

    def inputs(self, df: DataFrame) -> Column:
        """Build the model's feature array from ``df`` by name, using 0 for absent features."""
        return build_feature_array(
            df, self.features, get_derivable_features(df) if self.rules else None
        )

    def margin(self, inputs: Column) -> Column:
        """Predict the log odds for a feature array, treating null and NaN as missing."""
        trees, n_features = self.trees, len(self.features)

        @arrow_udf("double")
        def tree_margin(batch: pa.Array) -> pa.Array:
            return pa.array(
                tree_kernels.margins(trees, tree_kernels.to_matrix(batch, n_features))
            )

        return tree_margin(inputs)

    def probability(self, inputs: Column) -> Column:
        """Predict the probability for a feature array."""
        return sigmoid(self.margin(inputs))

    def staged_losses(self, df: DataFrame, inputs: Column, label: Column) -> DataFrame:
        """Return (n_trees, log_loss) rows with the mean loss for a 0/1 label per boosting stage."""
        trees, n_features = self.trees, len(self.features)

        def sum_batch_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = tree_kernels.to_matrix(batch["inputs"], n_features)
                losses = tree_kernels.staged_losses(
                    trees, values, batch["label"].to_numpy()
                )
                row_counts = [len(batch)] * len(trees)
                yield pa.record_batch(
                    {
                        "n_trees": range(1, len(trees) + 1),
                        "loss": losses,
                        "n_rows": row_counts,
                    }
                )

        examples = df.select(
            inputs.alias("inputs"), label.cast("double").alias("label")
        )
        batch_sums = examples.mapInArrow(
            sum_batch_losses, "n_trees long, loss double, n_rows long"
        )
        return batch_sums.groupBy("n_trees").agg(
            (F.sum("loss") / F.sum("n_rows")).alias("log_loss")
        )

    def contributions(self, inputs: Column) -> Column:
        """Compute exact Shapley values per feature. Their sum plus ``base_value`` is the margin."""
        trees, n_features = self.trees, len(self.features)

        @arrow_udf("array<double>")
        def tree_shapley(batch: pa.Array) -> pa.Array:
            values = tree_kernels.to_matrix(batch, n_features)
            return tree_kernels.to_lists(tree_kernels.contributions(trees, values))

        return tree_shapley(inputs)


def load_models(
    model_trees: DataFrame,
    required: Sequence[str] = (),
    optional: Sequence[str] = (),
    rules: CleaningRules | None = None,
) -> dict[str, TreeModel]:
    """Load models by name, failing if a ``required`` one has no trees.

    Every task holds the full models in memory, so their total node count is limited by the session
    config ``spark.holdfast.maxModelNodes``.
    """
    max_nodes = int(
        model_trees.sparkSession.conf.get(MAX_NODES_SETTING, str(MAX_NODES))
    )
    requested = model_trees.filter(col(MODEL).isin(*required, *optional))
    exploded = requested.select(
        MODEL, "tree_id", posexplode("nodes").alias("position", "node")
    )
    nodes = (
        exploded.select(MODEL, "tree_id", "position", "node.*")
        .limit(max_nodes + 1)
        .toArrow()
    )
    if nodes.num_rows > max_nodes:
        raise TooLargeError(
            f"The models have more than {max_nodes} nodes; see {MAX_NODES_SETTING}"
        )

    sorted_nodes = sorted(
        nodes.to_pylist(), key=itemgetter(MODEL, "tree_id", "position")
    )
    by_model = groupby(sorted_nodes, itemgetter(MODEL))
    models = {name: _model(list(rows), rules) for name, rows in by_model}
    missing = [name for name in required if name not in models]
    if missing:
        raise MissingInputError(
            f"No stored model named {', '.join(missing)}; train one first"
        )
    return models


def from_mllib(
    model: GBTClassificationModel, feature_names: Sequence[str]
) -> TreeModel:
    """Convert an MLlib model fitted on the given numeric features to a ``TreeModel``.

    The result supports scoring only, because its nodes have no cover. It is parsed from MLlib's
    debug string, which lists each tree in pre-order with full-precision numbers.
    """
    parsed_nodes = _DESCRIBED_NODE.findall(model.toDebugString)
    if len(parsed_nodes) != model.totalNumNodes:
        raise SchemaError(
            "Only trees that compare numbers with thresholds can be scored"
        )
    features = sorted(
        {feature_names[int(feature)] for feature, _, _ in parsed_nodes if feature}
    )
    feature_index = {name: position for position, name in enumerate(features)}

    def build_subtree(
        entries: Iterator[tuple[str, str, str]], weight: float, root: int
    ) -> list[Node]:
        feature, threshold, prediction = next(entries)
        if prediction:
            return [
                Node(None, None, None, MLLIB_SCALE * weight * float(prediction), None)
            ]
        left = build_subtree(entries, weight, root + 1)
        right = build_subtree(entries, weight, root + 1 + len(left))
        # MLlib thresholds are inclusive: a value equal to the threshold goes left.
        exclusive_threshold = math.nextafter(float(threshold), math.inf)
        split = Split(
            feature_index[feature_names[int(feature)]],
            exclusive_threshold,
            missing_left=False,
        )
        return [Node(split, root + 1, root + 1 + len(left), None, None), *left, *right]

    node_iter = iter(parsed_nodes)
    return TreeModel(
        features, [build_subtree(node_iter, weight, 0) for weight in model.treeWeights]
    )


def _model(nodes: list[dict[str, Any]], rules: CleaningRules | None) -> TreeModel:
    features = sorted({row["feature"] for row in nodes} - {None})
    feature_index = {name: position for position, name in enumerate(features)}

    def build_node(row: dict[str, Any]) -> Node:
        split = None
        if row["feature"] is not None:
            split = Split(
                feature_index[row["feature"]], row["threshold"], row["missing_left"]
            )
        return Node(
            split,
            row["left_child"],
            row["right_child"],
            row["leaf_value"],
            row["cover"],
        )

    trees = [
        list(map(build_node, rows)) for _, rows in groupby(nodes, itemgetter("tree_id"))
    ]
    return TreeModel(features, trees, rules)
