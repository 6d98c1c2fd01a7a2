"""Jobs for end-to-end training from the raw extract and for run logging."""

from __future__ import annotations

import logging
import secrets
from datetime import UTC, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from holdfast.columns import KEY, LABEL, MODEL
from holdfast.errors import HoldfastError, MissingInputError
from holdfast.execution import run_concurrently
from holdfast.operators import profit, run_metrics, sampling, trees, uplift
from holdfast.operators.reshape import create_local_dataframe
from holdfast.plans import warehouse
from holdfast.settings import (
    CHURN_BOOSTING,
    STANDARD_CAMPAIGN,
    UPLIFT_BOOSTING,
    BoostingConfig,
    Campaign,
)
from holdfast.sources.tables import has_table, read_table
from holdfast.sources.workspace import Workspace
from holdfast.steps import modelling, prepare

log = logging.getLogger(__name__)

RUN_METRICS = "run_log/metrics"
RUN_DETAILS = "run_log/runs"
MODEL_TYPE = "gradient_boosted_trees"

MODELS = (trees.CHURN, trees.TREATED, trees.CONTROL)
ARTEFACTS = (
    prepare.CLEAN_TABLE,
    prepare.FEATURE_TABLE,
    *map(modelling.model_folder, MODELS),
    modelling.DEPLOYABLE_TREES,
    modelling.METRICS,
    modelling.VALIDATION_ROC,
    modelling.VALIDATION_PROFIT,
    modelling.IMPORTANCES,
    modelling.UPLIFT_EVALUATION,
    modelling.UPLIFT_QINI,
)


def best_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the variant with the highest AUC from each past run's metrics file."""
    return run_metrics.select_best_variants(read_table(spark, data_dir, "metric_files"))


def run_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the numeric metrics of past runs to the run log, skipping runs already logged."""
    metrics = run_metrics.extract_numeric_metrics(
        read_table(spark, data_dir, "metric_files")
    )
    return _log_metrics(metrics, Workspace(spark, output_dir))


def retrain_and_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    churn_boosting: BoostingConfig = CHURN_BOOSTING,
    uplift_boosting: BoostingConfig = UPLIFT_BOOSTING,
    campaign: Campaign = STANDARD_CAMPAIGN,
) -> DataFrame:
    """Retrain all three models and log the run, using the last clean table if there is no extract."""
    workspace = Workspace(spark, output_dir)
    if has_table(spark, data_dir, "subscribers"):
        prepare.profile_and_clean(prepare.read_extract(spark, data_dir), workspace)
    elif not workspace.is_complete(prepare.CLEAN_TABLE):
        raise MissingInputError(
            f"Neither a raw extract in {data_dir} nor a clean table in {workspace.root}"
        )
    features_df = _train_all(workspace, churn_boosting, uplift_boosting, campaign)
    n_customers = lit(features_df.count()).cast("long").alias("n_customers")
    return _log_run(workspace).select("metric", "metric_value", n_customers)


def bootstrap_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    churn_boosting: BoostingConfig = CHURN_BOOSTING,
    uplift_boosting: BoostingConfig = UPLIFT_BOOSTING,
    campaign: Campaign = STANDARD_CAMPAIGN,
) -> DataFrame:
    """Clean the raw extract, build the warehouse, and train and evaluate the models.

    Cleaning is skipped only if a stored clean table was built from the same files as this extract.
    """
    extract = prepare.read_extract(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    if prepare.is_clean_table_current(extract, workspace):
        log.info("Reusing the clean table at %s", workspace.path(prepare.CLEAN_TABLE))
    else:
        prepare.profile_and_clean(extract, workspace)

    _, features_df = run_concurrently(
        spark,
        lambda: _try_warehouse_build(data_dir, workspace),
        lambda: _train_all(workspace, churn_boosting, uplift_boosting, campaign),
    )
    return _evaluate_saved_models(features_df, campaign, workspace)


def _try_warehouse_build(data_dir: str, workspace: Workspace) -> None:
    try:
        warehouse.warehouse_build(workspace.spark, data_dir, workspace.root)
    except (HoldfastError, PySparkException, Py4JJavaError):
        log.exception(
            "The warehouse build failed; the models don't need it, so the run goes on"
        )


def _train_all(
    workspace: Workspace,
    churn_boosting: BoostingConfig,
    uplift_boosting: BoostingConfig,
    campaign: Campaign,
) -> DataFrame:
    """Build the feature table from the stored clean table and train all three models concurrently."""
    rules = prepare.load_rules(workspace.spark, workspace.path(prepare.CLEAN_TABLE))
    features_df = prepare.write_feature_table(
        workspace.read(prepare.CLEAN_TABLE), workspace
    )
    run_concurrently(
        workspace.spark,
        lambda: modelling.train_churn(features_df, churn_boosting, campaign, workspace),
        lambda: modelling.train_uplift(features_df, uplift_boosting, workspace),
    )
    if rules:
        modelling.export_trees(MODELS, rules, workspace)
    else:
        log.warning(
            "The clean table has no cleaning rules, so its models can't be deployed"
        )
    return features_df


def _evaluate_saved_models(
    features_df: DataFrame, campaign: Campaign, workspace: Workspace
) -> DataFrame:
    """Score customers, write the reports, and return each customer's profit and Qini curve points."""
    loaders = (partial(modelling.load_model, name, workspace) for name in MODELS)
    churn_model, treated_model, control_model = run_concurrently(
        workspace.spark, *loaders
    )
    scored = modelling.with_uplift(
        churn_model.score(features_df, "churn_probability"),
        treated_model,
        control_model,
    )
    customers = workspace.write(
        "customer_scores",
        sampling.with_treatment(scored).select(
            KEY, LABEL, "treatment", "churn_probability", "uplift"
        ),
    )

    is_within_budget = profit.within_budget(campaign.budget)

    def evaluate_profit() -> DataFrame:
        ranking = profit.select_candidates(
            modelling.to_score_log(customers, trees.CHURN), budget=1.0
        )
        modelling.write_profit_reports(
            ranking.filter(is_within_budget), campaign, workspace
        )
        return ranking

    def evaluate_uplift() -> DataFrame:
        estimates = customers.withColumns(
            {MODEL: lit(modelling.TWO_MODEL), "y": col(LABEL)}
        )
        ranking = uplift.compute_qini_ranking(estimates)
        modelling.write_qini_reports(ranking, workspace)
        return ranking

    risk_ranking, uplift_ranking = run_concurrently(
        workspace.spark, evaluate_profit, evaluate_uplift
    )
    profit_points = risk_ranking.select(
        KEY,
        col("rank").alias("risk_rank"),
        when(is_within_budget, profit.cumulative_profit(campaign)).alias("profit"),
    )
    qini_points = uplift_ranking.select(
        KEY,
        "uplift",
        col("rank").alias("uplift_rank"),
        col("running_step").alias("qini"),
    )
    return customers.drop("uplift").join(profit_points, KEY).join(qini_points, KEY)


def _log_metrics(metrics: DataFrame, workspace: Workspace) -> DataFrame:
    """Append metrics for runs that are not yet logged and return the full log."""
    if workspace.is_complete(RUN_METRICS):
        existing_run_ids = workspace.read(RUN_METRICS).select("run_id").distinct()
        metrics = metrics.join(existing_run_ids, "run_id", "anti")
    return workspace.append(RUN_METRICS, metrics)


def _log_run(workspace: Workspace) -> DataFrame:
    """Log the completed run under a new run ID and return its logged metrics."""
    run_id = secrets.randbits(63)
    finished_at = datetime.now(UTC)
    artefacts = [
        workspace.path(name) for name in ARTEFACTS if workspace.is_complete(name)
    ]
    details = create_local_dataframe(
        workspace.spark,
        [(run_id, finished_at, MODEL_TYPE, artefacts)],
        "run_id bigint, finished_at timestamp, model_type string, artefacts array<string>",
    )
    workspace.append(RUN_DETAILS, details)

    raw_metrics = workspace.spark.read.text(workspace.path(modelling.METRICS)).select(
        lit(run_id).cast("long").alias("run_id"),
        lit(finished_at).alias("finished_at"),
        col("value").alias("metrics_json"),
    )
    logged_metrics = _log_metrics(
        run_metrics.extract_numeric_metrics(raw_metrics), workspace
    )
    return logged_metrics.filter(col("run_id") == run_id)
