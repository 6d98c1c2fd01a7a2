"""Global and per-record SHAP explanations of a tree model's scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    element_at,
    get,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
)

from holdfast.execution import broadcast_if_small
from holdfast.operators.ordering import select_top_features
from holdfast.operators.trees import TreeModel


def _feature_names_literal(feature_names: Sequence[str]) -> Column:
    return lit(list(feature_names)).cast("array<string>")


def _explode_contributions(
    shap_df: DataFrame, model: TreeModel, *keys: str
) -> DataFrame:
    # With plain posexplode, Spark would evaluate the array a second time to filter out empty ones.
    explode_expr = posexplode_outer("contributions").alias("index", "shap_value")
    exploded_df = shap_df.select(*keys, explode_expr).filter(col("index").isNotNull())
    feature_name = get(_feature_names_literal(model.features), col("index"))
    return exploded_df.select(*keys, feature_name.alias("feature"), "shap_value")


def rank_features(shap_df: DataFrame, model: TreeModel, limit: int) -> DataFrame:
    """Return the top features by mean absolute SHAP value in the ``contributions`` column."""
    importance_df = (
        _explode_contributions(shap_df, model)
        .groupBy("feature")
        .agg(
            avg(F.abs("shap_value")).alias("mean_abs_shap"),
            count("*").alias("n_records"),
        )
    )
    top_features_df = select_top_features(importance_df, "mean_abs_shap", limit)
    return top_features_df.select(
        "feature", "feature_rank", "mean_abs_shap", "n_records"
    )


def get_top_feature_contributions(
    shap_df: DataFrame, model: TreeModel, key: str, limit: int
) -> DataFrame:
    """Return each row's SHAP values for the features in ``rank_features``. Scans the input twice."""
    top_features_df = rank_features(shap_df, model, limit).select(
        "feature", "feature_rank"
    )
    contributions_df = _explode_contributions(shap_df, model, key).join(
        broadcast_if_small(top_features_df), "feature"
    )
    return contributions_df.select(key, "feature", "feature_rank", "shap_value")


def top_contributions_expr(inputs: Column, model: TreeModel, limit: int) -> Column:
    """Return a record's top (feature, shap_value) pairs by magnitude, breaking ties by name."""
    feature_names = _feature_names_literal(model.features)

    def with_sort_key(value: Column, index: Column) -> Column:
        contribution = struct(
            get(feature_names, index).alias("feature"), value.alias("shap_value")
        )
        return struct((-F.abs(value)).alias("weakness"), contribution.alias("reason"))

    sorted_contributions = sort_array(
        transform(model.contributions(inputs), with_sort_key)
    )
    return F.slice(sorted_contributions, 1, limit)["reason"]


def with_shap_values(
    df: DataFrame, model: TreeModel, feature_names: Sequence[str]
) -> DataFrame:
    """Add the margin, base value, one SHAP value per feature, and the top feature by magnitude.

    ``feature_names`` may include features that the model does not use; those contribute 0.
    """
    inputs = model.inputs(df)
    shap_by_feature = {
        name: col("contributions")[index] for index, name in enumerate(model.features)
    }
    magnitudes = transform("contributions", lambda value: F.abs(value))
    top_position = array_position(magnitudes, array_max(magnitudes)).cast("int")
    return (
        df.withColumns(
            {
                "margin": model.margin(inputs),
                "base_value": lit(model.base_value),
                "contributions": model.contributions(inputs),
            }
        )
        .withColumn(
            "contributions",
            array(*(shap_by_feature.get(name, lit(0.0)) for name in feature_names)),
        )
        .withColumn(
            "top_feature",
            element_at(_feature_names_literal(feature_names), top_position),
        )
    )
