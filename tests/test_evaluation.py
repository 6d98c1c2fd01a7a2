"""Tests for evaluation metrics and campaign profit against hand-calculated results."""

import pytest

from holdfast.errors import ConfigurationError
from holdfast.plans import campaigns, evaluation, sql
from holdfast.settings import Campaign
from holdfast.sources.workspace import Workspace
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.samples import make_leaf, make_scores, write_tables

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_profit_curve_and_summary_for_ten_customers(spark, tmp_path):
    scores = [0.9, 0.8, 0.2, 0.1, 0.05, 0.7, 0.6, 0.3, 0.4, 0.05]
    input_dir = write_tables(
        tmp_path, risk_scores=make_scores("m", [(score, None) for score in scores])
    )
    campaign = Campaign(budget=0.5)
    curve_df = campaigns.profit_curve(spark, input_dir, campaign=campaign)
    assert_rows_equal(
        curve_df.select("k", "profit"), enumerate([13, 24, 33, 40, 43], start=1)
    )
    assert_rows_equal(
        campaigns.profit_summary(spark, input_dir, campaign),
        [("m", 10, 5, 0.5, 43, 1.72)],
    )


def test_optimal_campaign_size_excludes_break_even_contacts_and_is_at_least_one(
    spark, tmp_path
):
    score_rows = make_scores("even", [(0.7, 0), (0.3, 0)] + [(0.25, 0)] * 18)
    score_rows += make_scores("loss", [(0.1, 0)] * 9)
    summary_df = campaigns.profit_summary(
        spark, write_tables(tmp_path, risk_scores=score_rows)
    )
    max_profit_df = summary_df.select("model_name", "k_at_max", "max_profit")
    assert_rows_equal(max_profit_df, [("even", 2, 10), ("loss", 1, -3)])


def test_precision_and_recall_from_known_confusion_matrix(spark, tmp_path):
    above_threshold = [(0.9, 1)] * 204 + [(0.9, 0)] * 107
    remaining_top_k = [(0.4, 1)] * 41 + [(0.4, 0)] * 70
    outside_top_k = [(0.1, 1)] * 129 + [(0.1, 0)] * 858
    input_dir = write_tables(
        tmp_path,
        risk_scores=make_scores("m", outside_top_k + remaining_top_k + above_threshold),
    )
    [metrics] = evaluation.classifier_metrics(spark, input_dir).collect()
    assert metrics[4:] == pytest.approx(
        (204 / 311, 204 / 374, 408 / 685, 245 / 422, 245 / 374, 490 / 796)
    )


def test_roc_curve_drops_intermediate_points(spark, tmp_path):
    pairs = [(0.9, 1), (0.8, 1), (0.7, 1), (0.6, 0), (0.5, 0), (0.4, 0), (0.3, 0)]
    curve_df = evaluation.roc_curve(
        spark, write_tables(tmp_path, risk_scores=make_scores("m", pairs))
    )
    assert_rows_equal(
        curve_df.select("point_no", "threshold", "true_positives", "false_positives"),
        [(0, None, 0, 0), (1, 0.9, 1, 0), (2, 0.7, 3, 0), (3, 0.3, 3, 4)],
    )


@pytest.mark.parametrize(
    "job", [evaluation.roc_curve, evaluation.classifier_metrics, evaluation.qini_curve]
)
def test_curves_match_sql_across_partition_boundaries(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), sql.load(job.__name__), data_dir)


@pytest.mark.parametrize(
    ("stored", "report"),
    [("churn", [("profit", "churn", 10, 40, 0.5, None)]), ("other", [])],
)
def test_evaluation_uses_campaign_config_and_skips_missing_models(
    spark, tmp_path, stored, report
):
    input_dir = write_tables(
        tmp_path,
        feature_records=[{"record_id": key} for key in range(10)],
        model_trees=[
            {"tree_id": 1, "model_name": stored, "nodes": [make_leaf(0.0, 1)]}
        ],
        uplift_evals=[],
    )
    campaign = Campaign(margin=40, contact_cost=2, effect=0.5, budget=0.5)
    assert_rows_equal(
        evaluation.evaluate_models(spark, input_dir, str(tmp_path / "out"), campaign),
        report,
    )
    for name in ("profit_curves", "qini_curves", "profit_summary", "uplift_summary"):
        assert Workspace(spark, tmp_path / "out").is_complete(name)


def test_campaign_budget_must_be_a_fraction():
    with pytest.raises(ConfigurationError, match="budget"):
        Campaign(budget=30)
