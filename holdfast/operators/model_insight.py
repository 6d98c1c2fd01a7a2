"""Feature importances, staged loss and tree export for fitted classifiers."""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from holdfast.columns import LABEL, MODEL
from holdfast.errors import TrainingDataError
from holdfast.operators.classifiers import (
    MLLIB_FOLDER,
    STANDARDISED,
    Classifier,
    saved_features,
)
from holdfast.operators.reshape import create_local_dataframe
from holdfast.operators.trees import MLLIB_SCALE
from holdfast.sources import files


def compute_feature_importances(
    spark: SparkSession, classifier: Classifier, limit: int
) -> DataFrame:
    """Return a boosted model's top ``limit`` features, ranked by share of total split gain."""
    importances = classifier.stages.stages[-1].featureImportances.toArray().tolist()
    ranked = sorted(
        zip(classifier.features, importances, strict=True), key=lambda e: (-e[1], e[0])
    )
    return create_local_dataframe(
        spark,
        [(rank, *entry) for rank, entry in enumerate(ranked[:limit], start=1)],
        "feature_rank int, feature string, importance double",
    )


def staged_log_loss(classifier: Classifier, df: DataFrame) -> list[float]:
    """Compute the mean log loss after each boosting iteration, in a single pass."""
    losses_df = classifier.tree_model.staged_losses(
        df, classifier.tree_inputs(df), col(LABEL)
    )
    losses = [loss for _, loss in sorted(losses_df.collect())]
    if not losses:
        raise TrainingDataError("There are no rows to measure the loss on")
    return losses


def read_tree_nodes(spark: SparkSession, model_path: str, model_name: str) -> DataFrame:
    """Read a saved boosted model into the ``model_trees`` schema.

    MLlib exposes tree nodes to Python only through the saved model files.
    """
    features = saved_features(spark, model_path)
    stages_dir = f"{model_path}/{MLLIB_FOLDER}/stages"
    last_stage_dir = f"{stages_dir}/{files.children(spark, stages_dir)[-1]}"
    nodes = spark.read.parquet(f"{last_stage_dir}/data").select("treeID", "nodeData.*")
    weights = spark.read.parquet(f"{last_stage_dir}/treesMetadata").toDF(
        "treeID", "settings", "weight"
    )

    is_split = col("leftChild") >= 0
    split_fields = {
        "feature": get(lit(features), col("split.featureIndex")),
        # A value equal to the threshold goes left in MLlib but right in stored trees.
        "threshold": _next_double(get("split.leftCategoriesOrThreshold", 0)),
        "missing_left": lit(False),
        "left_child": col("leftChild"),
        "right_child": col("rightChild"),
    }
    log_odds = MLLIB_SCALE * col("weight") * col("prediction")
    node = struct(
        *(when(is_split, value).alias(field) for field, value in split_fields.items()),
        when(~is_split, log_odds).alias("leaf_value"),
        col("rawCount").alias("cover"),
    )
    sorted_nodes = sort_array(collect_list(struct("id", node.alias("node"))))
    return (
        nodes.join(weights, "treeID")
        .groupBy(xxhash64(lit(model_name), "treeID").alias("tree_id"))
        .agg(lit(model_name).alias(MODEL), sorted_nodes["node"].alias("nodes"))
    )


def _next_double(value: Column) -> Column:
    """Return the smallest double greater than ``value`` by adding just over half a ULP."""
    return value + (F.abs(value) * math.nextafter(2.0**-53, 1) + math.ulp(0.0))


def compute_linear_attribution(classifier: Classifier, df: DataFrame) -> DataFrame:
    """Return each feature's logistic coefficient and mean absolute contribution to the log odds."""
    scaler, regression = classifier.stages.stages
    scaled_df = scaler.transform(classifier.with_vector(df)).select(
        posexplode(vector_to_array(STANDARDISED)).alias("index", "value")
    )
    coefficient = get(lit(regression.coefficients.toArray().tolist()), col("index"))
    moments = zip(scaler.mean.tolist(), scaler.std.tolist(), strict=True)
    scaled_mean = get(
        lit([mean / std if std else 0.0 for mean, std in moments]), col("index")
    )
    return (
        scaled_df.groupBy("index")
        .agg(avg(F.abs(col("value") - scaled_mean)).alias("mean_abs_value"))
        .select(
            get(lit(list(classifier.features)), col("index")).alias("feature"),
            coefficient.alias("coefficient"),
            (F.abs(coefficient) * col("mean_abs_value")).alias("mean_abs_contribution"),
        )
    )
