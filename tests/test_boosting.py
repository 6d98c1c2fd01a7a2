"""Tests that multi-partition data uses batched boosting instead of MLlib's equivalent row-by-row fit."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from holdfast.operators.reshape import create_local_dataframe
from holdfast.plans import runs, training
from holdfast.settings import BoostingConfig
from tests.comparison import assert_rows_equal
from tests.samples import make_customer, write_tables

SCHEMA = "cust_key bigint, tenure double, charge double, indicators array<string>, churn_flag int"
FEATURE_NAMES = ["tenure", "charge", "extra_a", "extra_b", "extra_c", "extra_unsold"]
SUBSAMPLED_BOOSTING = BoostingConfig(
    7, 4, 0.3, row_share=0.8, feature_share=0.6, rows_per_task=1_000
)
TINY_BOOSTING = BoostingConfig(
    trees=2, depth=2, learning_rate=0.3, min_leaf_rows=1, rows_per_task=10
)
N_CUSTOMERS = 60


@pytest.fixture(scope="module")
def table(spark):
    rng, rows = np.random.default_rng(1), []
    for key in range(12_000):
        tenure, charge = key % 20, rng.normal()
        indicators = [name for name in FEATURE_NAMES[2:5] if rng.random() < 0.4]
        has_churned = rng.logistic() < charge + len(indicators) - tenure / 8
        rows.append((key, tenure, charge, indicators, int(has_churned)))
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
        raise AssertionError("The trees were fitted row by row")

    monkeypatch.setattr(GBTClassifier, "fit", fail_if_called)


@pytest.fixture
def passes(monkeypatch):
    reduced_rdd_ids, original_reduce = [], RDD.reduce

    def spy_reduce(rdd, reduce_fn):
        reduced_rdd_ids.append(rdd.id())
        return original_reduce(rdd, reduce_fn)

    monkeypatch.setattr(RDD, "reduce", spy_reduce)
    return reduced_rdd_ids


def test_retraining_fits_all_three_models_in_batches(spark, extract, batches_only):
    metric_rows = (
        runs.retrain_and_log(spark, extract, None, TINY_BOOSTING, TINY_BOOSTING)
        .dropna()
        .collect()
    )
    assert [row.n_customers for row in metric_rows] == [N_CUSTOMERS] * 8


def test_profit_comparison_loads_model_fitted_in_batches(spark, extract, batches_only):
    profit_df = training.trained_models_profit(spark, extract, None, TINY_BOOSTING)
    boosted_df = profit_df.where("model_name = 'boosted' and churn_probability > 0")
    assert_rows_equal(
        boosted_df.select("risk_rank"), [(n + 1,) for n in range(N_CUSTOMERS)]
    )


def test_churn_model_is_fitted_in_batches(spark, extract, batches_only):
    scored_pdf = (
        training.train_churn_model(spark, extract, None, TINY_BOOSTING)
        .dropna()
        .toPandas()
    )
    mean_scores = scored_pdf.groupby("churn_flag").churn_probability.mean()
    assert (
        sorted(scored_pdf.cust_key) == list(range(N_CUSTOMERS))
        and mean_scores[1] > mean_scores[0]
    )


def test_feature_importances_from_batched_fit_sum_to_one(spark, extract, batches_only):
    rows = training.feature_importance(spark, extract, None, TINY_BOOSTING).collect()
    assert sum(row.importance for row in rows) == pytest.approx(1)
