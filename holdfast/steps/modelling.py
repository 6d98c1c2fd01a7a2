"""Load, train and evaluate models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, struct

from holdfast.columns import KEY, LABEL, MODEL
from holdfast.errors import TrainingDataError
from holdfast.execution import materialize, run_concurrently, spread
from holdfast.operators import (
    classification,
    classifiers,
    features,
    model_insight,
    profit,
    sampling,
    trees,
    uplift,
)
from holdfast.operators.classifiers import Classifier
from holdfast.operators.cleaning import CleaningRules
from holdfast.operators.sampling import SPLIT
from holdfast.settings import BoostingConfig, Campaign
from holdfast.sources.tables import read_table, require_columns, table_path
from holdfast.sources.workspace import Workspace
from holdfast.steps import prepare

log = logging.getLogger(__name__)

METRICS = "validation/metrics"
VALIDATION_ROC = "validation/roc_curve"
VALIDATION_PROFIT = "validation/profit_curve"
IMPORTANCES = "feature_importance"
UPLIFT_EVALUATION = "uplift/evaluation"
UPLIFT_QINI = "uplift/qini_curve"
PROFIT_CURVES = "profit_curves"
QINI_CURVES = "qini_curves"
DEPLOYABLE_TREES = "deployable/model_trees.parquet"

TWO_MODEL = "two_model"
TOP_N_FEATURES = 25


def model_folder(name: str) -> str:
    """Return the model's directory relative to the workspace."""
    return f"models/{name}"


def save_model(
    model: Classifier,
    name: str,
    workspace: Workspace,
    rules: CleaningRules | None = None,
) -> None:
    """Save a model and its optional cleaning rules, replacing any previous version."""
    path = workspace.new_version(model_folder(name))
    if rules:
        prepare.save_rules(rules, path)
    model.save(workspace.spark, path)


def load_model(name: str, workspace: Workspace) -> Classifier:
    """Load a model saved by ``save_model``."""
    return Classifier.load(workspace.spark, workspace.path(model_folder(name)))


def export_trees(
    model_names: Sequence[str], rules: CleaningRules, workspace: Workspace
) -> None:
    """Export saved boosted models as a ``model_trees`` table for the serving jobs to deploy.

    The cleaning rules are saved with the table so that serving and training preprocessing match.
    """
    node_dfs = (
        model_insight.read_tree_nodes(
            workspace.spark, workspace.path(model_folder(name)), name
        )
        for name in model_names
    )
    prepare.write_with_rules(
        DEPLOYABLE_TREES, reduce(DataFrame.union, node_dfs), rules, workspace
    )


def load_deployed_models(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = (),
    optional: Sequence[str] = (),
) -> dict[str, trees.TreeModel]:
    """Load models from the ``model_trees`` table, along with any cleaning rules stored there."""
    nodes_df = read_table(spark, data_dir, "model_trees")
    rules = prepare.load_rules(spark, table_path(spark, data_dir, "model_trees"))
    return trees.load_models(nodes_df, required, optional, rules)


def load_deployed_churn_model(spark: SparkSession, data_dir: str) -> trees.TreeModel:
    """Load the churn model used to score requests, raising if it is missing."""
    return load_deployed_models(spark, data_dir, required=[trees.CHURN])[trees.CHURN]


def feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the encoded feature records to score or explain."""
    return spread(
        read_table(spark, data_dir, "feature_records", required=["record_id"])
    )


def to_score_log(scored_df: DataFrame, model_name: str) -> DataFrame:
    """Convert scored customers to the score log schema expected by the metric functions."""
    score = col("churn_probability").alias("score")
    label = col(LABEL).alias("y")
    return scored_df.select(lit(model_name).alias(MODEL), KEY, score, label)


def build_metrics_documents(scores_df: DataFrame, campaign: Campaign) -> DataFrame:
    """Return (model_name, metrics) rows, using the published metric names as struct fields."""
    metric_names = classification.metric_names(campaign.budget)
    metrics_struct = struct(
        *(
            col(name).alias(published_name)
            for name, published_name in metric_names.items()
        )
    )
    return classification.compute_metrics(scores_df, campaign.budget).select(
        MODEL, metrics_struct.alias("metrics")
    )


def fit_churn(
    features_df: DataFrame, boosting: BoostingConfig
) -> tuple[Classifier, DataFrame]:
    """Fit boosted trees on the training set; return the model and the three-way split."""
    require_columns(features_df, [KEY, LABEL], "The feature table")
    split_df, feature_names = run_concurrently(
        features_df.sparkSession,
        lambda: sampling.stratified_split(features_df, sampling.THREE_WAY_SPLIT),
        lambda: features.get_feature_names(features_df),
    )
    return (
        classifiers.fit_boosted(
            sampling.filter_split(split_df, sampling.TRAIN), feature_names, boosting
        ),
        split_df,
    )


def train_churn(
    features_df: DataFrame,
    boosting: BoostingConfig,
    campaign: Campaign,
    workspace: Workspace,
) -> DataFrame:
    """Train and save the churn model, write its validation reports and score every customer."""
    spark = workspace.spark
    model, split_df = fit_churn(features_df, boosting)
    save_model(model, trees.CHURN, workspace)
    scored_df = model.score(split_df, "churn_probability").select(
        KEY, SPLIT, LABEL, "churn_probability"
    )
    scored_df = workspace.write("churn_scores", scored_df)

    validation_df = to_score_log(
        sampling.filter_split(scored_df, sampling.VALIDATION), trees.CHURN
    )
    test_df = to_score_log(sampling.filter_split(scored_df, sampling.TEST), trees.CHURN)

    def write_metrics() -> None:
        workspace.write_json(
            METRICS,
            build_metrics_documents(validation_df, campaign).select("metrics.*"),
        )

    def write_profit_curve() -> None:
        candidates_df = profit.select_candidates(validation_df, campaign.budget)
        workspace.write(
            VALIDATION_PROFIT, profit.compute_profit_curve(candidates_df, campaign)
        )

    def log_test_auc() -> None:
        for row in classification.ranking_quality(test_df).collect():
            log.info("Test AUC of the churn model: %s", row.auc)

    run_concurrently(
        spark,
        write_metrics,
        write_profit_curve,
        log_test_auc,
        lambda: workspace.write(
            VALIDATION_ROC, classification.compute_roc_curve(validation_df)
        ),
    )
    workspace.write(
        IMPORTANCES,
        model_insight.compute_feature_importances(spark, model, TOP_N_FEATURES),
    )
    return scored_df


def split_uplift_data(features_df: DataFrame) -> DataFrame:
    """Add a binary ``treatment`` column and the stratified split shared by both uplift models."""
    require_columns(features_df, [KEY, LABEL], "The feature table")
    has_nulls = greatest(*(col(name).isNull() for name in features_df.columns))
    n_incomplete = features_df.filter(has_nulls).count()
    if n_incomplete:
        raise TrainingDataError(
            f"{n_incomplete} rows lack a feature, the label or the treatment"
        )
    return sampling.stratified_split(
        sampling.with_treatment(features_df), sampling.TWO_WAY_SPLIT
    )


def with_uplift(
    df: DataFrame, treated_model: Classifier, control_model: Classifier
) -> DataFrame:
    """Add both models' churn probabilities, and their difference as ``uplift``."""
    scored_df = control_model.score(treated_model.score(df, "p_treated"), "p_control")
    return scored_df.withColumn("uplift", col("p_treated") - col("p_control"))


def train_uplift(
    features_df: DataFrame, boosting: BoostingConfig, workspace: Workspace
) -> DataFrame:
    """Train and save separate treated and control models, then score every customer with both."""
    split_df = split_uplift_data(features_df)
    feature_names = [
        name for name in features.get_feature_names(features_df) if name != "treatment"
    ]

    def fit_and_save(treatment: int, name: str) -> Classifier:
        train_df = sampling.filter_split(split_df, sampling.TRAIN).filter(
            col("treatment") == treatment
        )
        model = classifiers.fit_boosted(train_df, feature_names, boosting)
        save_model(model, name, workspace)
        return model

    treated_model, control_model = run_concurrently(
        workspace.spark,
        lambda: fit_and_save(1, trees.TREATED),
        lambda: fit_and_save(0, trees.CONTROL),
    )
    estimates_df = with_uplift(split_df, treated_model, control_model).select(
        KEY,
        SPLIT,
        "treatment",
        col(LABEL).alias("y"),
        "p_treated",
        "p_control",
        "uplift",
    )
    stored_df = workspace.write(UPLIFT_EVALUATION, estimates_df)
    ranking_df = uplift.compute_qini_ranking(
        stored_df.withColumn(MODEL, lit(TWO_MODEL))
    )
    workspace.write(UPLIFT_QINI, uplift.compute_qini_curve(ranking_df))
    return stored_df


def write_profit_reports(
    candidates_df: DataFrame, campaign: Campaign, workspace: Workspace
) -> DataFrame:
    """Write curves and a CSV summary from ``profit.select_candidates``; return the summary."""
    workspace.write(PROFIT_CURVES, profit.compute_profit_curve(candidates_df, campaign))
    summary_df = materialize(
        profit.summarise_best_campaign(profit.to_score_levels(candidates_df), campaign)
    )
    workspace.write_csv("profit_summary", summary_df)
    return summary_df


def write_qini_reports(ranking_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Write curves and a CSV summary from ``uplift.compute_qini_ranking``; return the summary."""
    workspace.write(QINI_CURVES, uplift.compute_qini_curve(ranking_df))
    summary_df = materialize(uplift.compute_qini_area(ranking_df))
    workspace.write_csv("uplift_summary", summary_df)
    return summary_df
