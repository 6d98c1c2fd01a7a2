"""Jobs that evaluate churn and uplift model scores against observed outcomes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from holdfast.columns import KEY, MODEL
from holdfast.execution import materialize, run_concurrently
from holdfast.operators import classification, marts, profit, trees, uplift
from holdfast.operators.reshape import create_local_dataframe, stack
from holdfast.settings import STANDARD_CAMPAIGN, Campaign
from holdfast.sources.tables import has_table, read_table
from holdfast.sources.workspace import Workspace
from holdfast.steps import modelling

log = logging.getLogger(__name__)

UNKNOWN_CUSTOMER_CODE = -1


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "risk_scores")
    return classification.filter_valid_scores(scores, need_outcome=True)


def _read_labelled_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return uplift.filter_valid_estimates(
        read_table(spark, data_dir, "uplift_evals"), need_outcome=True
    )


def classifier_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    campaign: Campaign = STANDARD_CAMPAIGN,
) -> DataFrame:
    """Write each model's AUC, log loss, precision, recall and F1 as JSON."""
    metrics = classification.compute_metrics(
        _read_labelled_scores(spark, data_dir), campaign.budget
    )
    return Workspace(spark, output_dir).write_json("classifier_metrics", metrics)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve for each model."""
    return classification.compute_roc_curve(_read_labelled_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics at score thresholds in steps of 0.01."""
    return classification.compute_threshold_metrics(
        _read_labelled_scores(spark, data_dir)
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC to within 0.002 without sorting its scores."""
    return classification.auc_estimate(_read_labelled_scores(spark, data_dir))


def segment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC and calibration by contract type."""
    segment_col = "contract_type_code"
    extract = read_table(spark, data_dir, "subscribers", required=[KEY, "contract"])
    segments = extract.select(KEY, expr(marts.CONTRACT_TYPE_CODE).alias(segment_col))
    scores = _read_labelled_scores(spark, data_dir).join(
        segments.dropDuplicates([KEY]), KEY, "left"
    )
    return classification.ranking_quality(
        scores.fillna({segment_col: UNKNOWN_CUSTOMER_CODE}), [MODEL, segment_col]
    )


def qini_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every point of each uplift model's in-house Qini curve."""
    curve = uplift.compute_qini_curve(
        uplift.compute_qini_ranking(_read_labelled_estimates(spark, data_dir))
    )
    return Workspace(spark, output_dir).write(modelling.QINI_CURVES, curve)


def uplift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under each uplift model's in-house Qini curve without building the curve."""
    return uplift.compute_qini_area(
        uplift.compute_qini_ranking(_read_labelled_estimates(spark, data_dir))
    )


def qini_uplift_vs_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare uplift-based and risk-based targeting for every pair of models."""
    scores = classification.filter_valid_scores(
        read_table(spark, data_dir, "risk_scores")
    )
    return uplift.compare_with_risk(_read_labelled_estimates(spark, data_dir), scores)


def incremental_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the incremental customers retained by the offer versus control, by decile."""
    return uplift.compute_incremental_gain(_read_labelled_estimates(spark, data_dir))


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    campaign: Campaign = STANDARD_CAMPAIGN,
) -> DataFrame:
    """Evaluate stored churn models by campaign profit and logged uplift estimates by Qini area."""
    workspace = Workspace(spark, output_dir)
    estimates = _read_labelled_estimates(spark, data_dir)

    def evaluate_profit() -> DataFrame:
        ranking = profit.select_candidates(
            _score_with_stored_models(spark, data_dir), campaign.budget
        )
        return modelling.write_profit_reports(ranking, campaign, workspace).select(
            lit("profit").alias("report"),
            MODEL,
            "n_rows",
            "max_profit",
            "contact_rate_at_max",
        )

    def evaluate_uplift() -> DataFrame:
        summary = modelling.write_qini_reports(
            uplift.compute_qini_ranking(estimates), workspace
        )
        return summary.withColumn("report", lit("uplift"))

    profit_summary, qini_summary = run_concurrently(
        spark, evaluate_profit, evaluate_uplift
    )
    return profit_summary.unionByName(qini_summary, allowMissingColumns=True)


def _score_with_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature record with each stored churn model, skipping missing models."""
    records = modelling.feature_records(spark, data_dir)
    model_names = [trees.BASELINE, trees.CHURN]
    models = {}
    if has_table(spark, data_dir, "model_trees"):
        models = modelling.load_deployed_models(spark, data_dir, optional=model_names)
    for name in model_names:
        if name not in models:
            log.warning("No stored model named %s; skipping it", name)
    if not models:
        return create_local_dataframe(
            spark, [], f"{KEY} bigint, {MODEL} string, score double"
        )

    scores = {
        name: model.probability(model.inputs(records)) for name, model in models.items()
    }
    return materialize(
        stack(records, scores, keep=["record_id"]).toDF(KEY, MODEL, "score")
    )
