"""Train, evaluate and explain churn and uplift models on the customer extract."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, first, lit, when

from holdfast.columns import KEY, LABEL, MODEL
from holdfast.errors import TrainingDataError
from holdfast.execution import broadcast_if_small, materialize, run_concurrently
from holdfast.operators import (
    classifiers,
    cleaning,
    explanations,
    features,
    marts,
    model_insight,
    profit,
    requests,
    sampling,
    sessions,
    trees,
)
from holdfast.operators.classifiers import Classifier
from holdfast.operators.marts import MART_FEATURES
from holdfast.operators.reshape import create_local_dataframe
from holdfast.settings import (
    CHURN_BOOSTING,
    COMPACT_BOOSTING,
    STANDARD_CAMPAIGN,
    UPLIFT_BOOSTING,
    BoostingConfig,
    Campaign,
)
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace
from holdfast.steps import intake, modelling, prepare

log = logging.getLogger(__name__)


def _build_feature_table(workspace: Workspace, data_dir: str) -> DataFrame:
    clean_df, _ = cleaning.clean_extract(
        prepare.read_extract(workspace.spark, data_dir)
    )
    return prepare.write_feature_table(clean_df, workspace)


def _load_mart_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    mart_df = marts.build_mart_from_extract(
        read_table(spark, data_dir, "subscribers")
    ).dropDuplicates([KEY])
    return mart_df.select(KEY, "churn", *MART_FEATURES).fillna(0, subset=MART_FEATURES)


def _fit_baseline(customers_df: DataFrame) -> Classifier | None:
    labelled_df = customers_df.filter(col("churn").isNotNull())
    try:
        return classifiers.fit_logistic(labelled_df, MART_FEATURES, label="churn")
    except TrainingDataError as error:
        log.warning("No baseline model: %s", error)
        return None


def train_churn_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingConfig = CHURN_BOOSTING,
    campaign: Campaign = STANDARD_CAMPAIGN,
) -> DataFrame:
    """Fit the boosted churn model, save it with its validation reports, and score all customers."""
    workspace = Workspace(spark, output_dir)
    features_df = _build_feature_table(workspace, data_dir)
    return modelling.train_churn(features_df, boosting, campaign, workspace)


def train_uplift_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingConfig = UPLIFT_BOOSTING,
) -> DataFrame:
    """Fit treatment and control churn models and estimate uplift as the difference in scores."""
    workspace = Workspace(spark, output_dir)
    return modelling.train_uplift(
        _build_feature_table(workspace, data_dir), boosting, workspace
    )


def boosting_loss_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingConfig = CHURN_BOOSTING,
) -> DataFrame:
    """Compute the churn model's train and validation log loss per round to detect overfitting."""
    features_df = _build_feature_table(Workspace(spark, output_dir), data_dir)
    model, split_df = modelling.fit_churn(features_df, boosting)
    train_losses, val_losses = (
        model_insight.staged_log_loss(model, sampling.filter_split(split_df, name))
        for name in (sampling.TRAIN, sampling.VALIDATION)
    )
    best_index = val_losses.index(min(val_losses))
    return create_local_dataframe(
        spark,
        [
            (i + 1, train_losses[i], val_losses[i], i == best_index)
            for i in range(len(train_losses))
        ],
        "round_no int, train_logloss double, validation_logloss double, is_best boolean",
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingConfig = CHURN_BOOSTING,
    limit: int = modelling.TOP_N_FEATURES,
) -> DataFrame:
    """Fit the churn model and return the top features by split gain."""
    features_df = _build_feature_table(Workspace(spark, output_dir), data_dir)
    model, _ = modelling.fit_churn(features_df, boosting)
    return model_insight.compute_feature_importances(spark, model, limit)


def train_baseline_logit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the logistic baseline on the mart, then score labelled and unlabelled rows."""
    customers_df = materialize(_load_mart_customers(spark, data_dir))
    model = _fit_baseline(customers_df)
    if model is None:
        return customers_df.select(
            KEY, "churn", lit(None).cast("double").alias("churn_probability")
        )
    modelling.save_model(model, trees.BASELINE, Workspace(spark, output_dir))
    return model.score(customers_df, "churn_probability").select(
        KEY, "churn", "churn_probability"
    )


def attribution_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic baseline's coefficient and mean absolute contribution per feature."""
    customers_df = materialize(_load_mart_customers(spark, data_dir))
    model = _fit_baseline(customers_df)
    if model is None:
        return create_local_dataframe(
            spark,
            [(name, None, None) for name in MART_FEATURES],
            "feature string, coefficient double, mean_abs_contribution double",
        )
    return model_insight.compute_linear_attribution(model, customers_df)


def select_best_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingConfig = COMPACT_BOOSTING,
    campaign: Campaign = STANDARD_CAMPAIGN,
) -> DataFrame:
    """Fit logistic and boosted models on the same split and save the best by validation AUC."""
    workspace = Workspace(spark, output_dir)
    features_df = _build_feature_table(workspace, data_dir)
    feature_names = features.get_feature_names(features_df)
    split_df = sampling.stratified_split(features_df, sampling.THREE_WAY_SPLIT)
    train_df, val_df = (
        sampling.filter_split(split_df, name)
        for name in (sampling.TRAIN, sampling.VALIDATION)
    )

    logistic_model, boosted_model = run_concurrently(
        spark,
        lambda: classifiers.fit_logistic(train_df, feature_names, tolerance=1e-6),
        lambda: classifiers.fit_boosted(train_df, feature_names, boosting),
    )
    # Order matters: the simpler model comes first so that it is selected on a tie.
    models = {"baseline": logistic_model, "boosted": boosted_model}
    logistic_scores_df, boosted_scores_df = (
        modelling.to_score_log(model.score(val_df, "churn_probability"), name)
        for name, model in models.items()
    )
    scores_df = workspace.write(
        "validation/scores", logistic_scores_df.union(boosted_scores_df)
    )

    metrics_df = modelling.build_metrics_documents(scores_df, campaign)
    pivoted_df = metrics_df.groupBy().pivot(MODEL, list(models)).agg(first("metrics"))
    metrics = workspace.write_json("validation/metrics_by_model", pivoted_df).first()
    auc_by_model = {
        name: metrics[name].auc if metrics[name] else None for name in models
    }
    best_model_name = max(models, key=lambda name: auc_by_model[name] or 0.0)
    modelling.save_model(models[best_model_name], "best", workspace)

    auc_col = coalesce(
        *(when(col(MODEL) == name, auc) for name, auc in auc_by_model.items())
    )
    return scores_df.select(
        MODEL,
        KEY,
        col("y").alias(LABEL),
        col("score").alias("churn_probability"),
        auc_col.cast("double").alias("auc"),
        (col(MODEL) == best_model_name).alias("is_best"),
    )


def trained_models_profit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingConfig = CHURN_BOOSTING,
    campaign: Campaign = STANDARD_CAMPAIGN,
) -> DataFrame:
    """Fit, save and reload the baseline and boosted models, then compare them by profit."""
    workspace = Workspace(spark, output_dir)
    features_df, mart_df = run_concurrently(
        spark,
        lambda: _build_feature_table(workspace, data_dir),
        lambda: materialize(_load_mart_customers(spark, data_dir)),
    )

    def fit_boosted() -> Classifier | None:
        train_df = sampling.filter_split(
            sampling.stratified_split(features_df, sampling.THREE_WAY_SPLIT),
            sampling.TRAIN,
        )
        if not classifiers.has_both_labels(train_df):
            log.warning("No boosted model: both labels must occur in the training rows")
            return None
        return classifiers.fit_boosted(
            train_df, features.get_feature_names(features_df), boosting
        )

    baseline_model, boosted_model = run_concurrently(
        spark, lambda: _fit_baseline(mart_df), fit_boosted
    )
    scores_df = create_local_dataframe(
        spark, [], f"{MODEL} string, {KEY} bigint, score double, y int"
    )
    for name, model, customers_df in (
        ("baseline", baseline_model, mart_df.join(features_df.select(KEY, LABEL), KEY)),
        ("boosted", boosted_model, features_df),
    ):
        if model:
            modelling.save_model(model, name, workspace)
            scored_df = modelling.load_model(name, workspace).score(
                customers_df, "churn_probability"
            )
            scores_df = scores_df.union(modelling.to_score_log(scored_df, name))

    ranked_df = profit.select_candidates(
        workspace.write("model_scores", scores_df), 1.0, keep=["y"]
    )
    is_within_budget = profit.within_budget(campaign.budget)
    max_profit_df = modelling.write_profit_reports(
        ranked_df.filter(is_within_budget), campaign, workspace
    )
    return ranked_df.join(
        broadcast_if_small(max_profit_df.drop("n_rows")), MODEL, "left"
    ).select(
        MODEL,
        KEY,
        col("y").alias(LABEL),
        col("score").alias("churn_probability"),
        col("rank").alias("risk_rank"),
        when(is_within_budget, profit.cumulative_profit(campaign)).alias("profit"),
        "max_profit",
        "contact_rate_at_max",
    )


def train_and_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingConfig = COMPACT_BOOSTING,
) -> DataFrame:
    """Fit and save a churn model with its cleaning rules, then reload both to score requests.

    Requests and training data share the same preprocessing code to prevent training-serving skew.
    """
    requests_df = read_table(spark, data_dir, "score_requests")
    workspace = Workspace(spark, output_dir)
    clean_df, rules = cleaning.clean_extract(prepare.read_extract(spark, data_dir))

    def fit_and_save_model() -> Classifier:
        features_df = prepare.write_feature_table(clean_df, workspace)
        model = classifiers.fit_boosted(
            features_df, features.get_feature_names(features_df), boosting
        )
        modelling.save_model(model, trees.CHURN, workspace, rules)
        return model

    original_model, validated_df = run_concurrently(
        spark,
        fit_and_save_model,
        lambda: intake.validate_and_store_requests(requests_df, workspace),
    )

    loaded_model = modelling.load_model(trees.CHURN, workspace)
    loaded_rules = prepare.load_rules(
        spark, workspace.path(modelling.model_folder(trees.CHURN))
    )
    inputs_df = requests.build_request_inputs(
        requests.filter_accepted(validated_df), loaded_rules
    )
    score_col = "churn_probability"
    pre_save_score_col = "probability_before_save"
    scored_df = original_model.score(
        loaded_model.score(inputs_df, score_col), pre_save_score_col
    )
    return scored_df.select(
        "kept.request_id", "kept.customer_id", score_col, pre_save_score_col
    )


def explain_trained_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingConfig = COMPACT_BOOSTING,
) -> DataFrame:
    """Fit a churn model and return each customer's score and SHAP values."""
    workspace = Workspace(spark, output_dir)
    features_df = _build_feature_table(workspace, data_dir)
    model = classifiers.fit_boosted(
        features_df, features.get_feature_names(features_df), boosting
    )
    modelling.save_model(model, trees.CHURN, workspace)

    model_path = workspace.path(modelling.model_folder(trees.CHURN))
    tree_nodes_df = model_insight.read_tree_nodes(spark, model_path, trees.CHURN)
    tree_model = trees.load_models(tree_nodes_df, [trees.CHURN])[trees.CHURN]
    scored_df = model.score(features_df, "churn_probability")
    return explanations.with_shap_values(
        scored_df, tree_model, sorted(model.features)
    ).select(
        KEY,
        LABEL,
        "churn_probability",
        "margin",
        "base_value",
        "contributions",
        "top_feature",
    )


def churn_with_sessions(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = COMPACT_BOOSTING
) -> DataFrame:
    """Fit the same model with and without portal session features to measure their impact."""
    labelled_df = _load_mart_customers(spark, data_dir).filter(col("churn").isNotNull())
    telemetry_df = read_table(spark, data_dir, "telemetry_sessions")
    customers_df = materialize(
        sessions.join_session_features(labelled_df, telemetry_df).fillna(0)
    )
    split_df = sampling.stratified_split(
        customers_df, sampling.THREE_WAY_SPLIT, label="churn"
    )
    feature_sets = MART_FEATURES, (*MART_FEATURES, *sessions.SESSION_FEATURES)
    billing_model, combined_model = classifiers.fit_boosted_variants(
        sampling.filter_split(split_df, sampling.TRAIN),
        feature_sets,
        boosting,
        label="churn",
    )
    scored_df = combined_model.score(
        billing_model.score(split_df, "p_billing"), "p_combined"
    )
    return scored_df.select(KEY, sampling.SPLIT, "churn", "p_billing", "p_combined")
