"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from holdfast.plans import (
    campaigns,
    evaluation,
    inspection,
    monitoring,
    preparation,
    serving,
)
from tests.samples import sample_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain(job):
        job(spark, sample_dir()).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(spark, plan_of, monkeypatch):
    """Return a function that captures the plans of a job's checkpoints and final result."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return plan_of


@pytest.mark.parametrize(
    "job",
    [
        campaigns.profit_summary,
        campaigns.profit_scenarios,
        campaigns.roi_by_budget,
        campaigns.policy_comparison,
        evaluation.classifier_metrics,
        evaluation.roc_curve,
    ],
)
def test_summaries_sort_distinct_scores_once_instead_of_customers(all_plans_of, job):
    [score_partitioning] = re.findall(
        r"rangepartitioning\(.*score#.*REPARTITION", all_plans_of(job)
    )
    assert "cust_key" not in score_partitioning


def test_running_totals_use_one_partition_per_slice(all_plans_of, many_partitions):
    plans = all_plans_of(campaigns.profit_summary)
    assert "direct_shuffle_partition_id(_slice" in plans


def test_cleaning_scans_extract_once(all_plans_of):
    assert all_plans_of(preparation.feature_table).count("subscribers.parquet") == 1


def test_invalid_score_filter_is_pushed_down_to_scan(plan_of):
    plan = plan_of(campaigns.recommend_threshold)
    assert "GreaterThanOrEqual(score,0.0)" in plan
    assert "ReadSchema: struct<cust_key:bigint,model_name:string,score:double>" in plan


@pytest.mark.parametrize(
    "job", [inspection.churn_by_category, monitoring.drift_categorical]
)
def test_unused_free_text_column_is_pruned(plan_of, job):
    plan = plan_of(job)
    assert "churn_reason" not in plan
    assert not re.search("CartesianProduct|NestedLoop", plan)


def test_payload_is_parsed_once_without_python_udf(plan_of):
    plan = plan_of(serving.encode_requests)
    assert plan.count("from_json(") == 1
    assert "EvalPython" not in plan


@pytest.mark.parametrize("job", [serving.explain_ranking, serving.explain_requests])
def test_shapley_values_are_computed_once(plan_of, job):
    assert plan_of(job).count("tree_shapley(") == 1
