"""Tests that tree models use batch inference instead of MLlib's equivalent row-by-row scoring."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from holdfast.operators.reshape import create_local_dataframe
from holdfast.plans import runs, training
from holdfast.settings import BoostingConfig
from tests.samples import make_customer, write_tables

SCHEMA = "cust_key bigint, tenure double, charge double, indicators array<string>, churn_flag int"
FEATURE_NAMES = ["tenure", "charge", "plan_a", "plan_b", "plan_unsold"]
DEEP_BOOSTING = BoostingConfig(trees=3, depth=11, learning_rate=0.3, min_leaf_rows=1)
TINY_BOOSTING = BoostingConfig(trees=2, depth=2, learning_rate=0.3, min_leaf_rows=1)
N_CUSTOMERS = 60


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(1)
    rows = [
        (
            key,
            key % 20,
            rng.normal() * 1e-9,
            [f"plan_{'abc'[key % 3]}"],
            int(rng.integers(2)),
        )
        for key in range(2_000)
    ]
    return create_local_dataframe(spark, rows, SCHEMA)


@pytest.fixture
def extract(tmp_path):
    rows = [
        make_customer(
            key, tenure=key % 30, treatment=key % 2, churn=str(key % 30 < key % 17)
        )
        for key in range(N_CUSTOMERS)
    ]
    return write_tables(tmp_path, subscribers=rows)


@pytest.fixture
def batches_only(monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("The trees were walked row by row")

    for method in ("transform", "evaluateEachIteration"):
        monkeypatch.setattr(GBTClassificationModel, method, fail_if_called)


def test_uplift_models_score_all_customers_in_batches(spark, extract, batches_only):
    assert (
        training.train_uplift_models(spark, extract, None, TINY_BOOSTING)
        .dropna()
        .count()
        == N_CUSTOMERS
    )


def test_loss_curve_uses_batch_scoring(spark, extract, batches_only):
    assert (
        training.boosting_loss_curve(spark, extract, None, TINY_BOOSTING).count()
        == TINY_BOOSTING.trees
    )


def test_retraining_uses_batch_scoring_for_all_three_models(
    spark, extract, batches_only
):
    metric_rows = (
        runs.retrain_and_log(spark, extract, None, TINY_BOOSTING, TINY_BOOSTING)
        .dropna()
        .collect()
    )
    assert [row.n_customers for row in metric_rows] == [N_CUSTOMERS] * 8


def test_churn_model_scores_all_customers_in_batches(spark, extract, batches_only):
    assert (
        training.train_churn_model(spark, extract, None, TINY_BOOSTING).dropna().count()
        == N_CUSTOMERS
    )


def test_profit_comparison_uses_batch_scoring_for_loaded_model(
    spark, extract, batches_only
):
    profit_df = training.trained_models_profit(spark, extract, None, TINY_BOOSTING)
    assert (
        profit_df.filter("model_name = 'boosted' and churn_probability > 0").count()
        == N_CUSTOMERS
    )
