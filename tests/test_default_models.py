"""Model quality tests with default hyperparameters. The shared training run takes several minutes."""

import math

import pytest

from holdfast.operators import model_insight
from holdfast.plans import runs
from holdfast.settings import CHURN_BOOSTING
from holdfast.sources.workspace import Workspace
from holdfast.steps import modelling, prepare
from tests import brute_force
from tests.samples import sample_dir


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    workspace = Workspace(spark, tmp_path_factory.mktemp("default_models"))
    runs.retrain_and_log(spark, sample_dir("sf0.01"), workspace.root)
    return workspace


@pytest.fixture(scope="module")
def scored(output):
    return output.read(prepare.FEATURE_TABLE).join(
        output.read("churn_scores").drop("churn_flag"), "cust_key"
    )


def baseline_log_loss(labels):
    base_rate = labels.mean()
    return -base_rate * math.log(base_rate) - (1 - base_rate) * math.log(1 - base_rate)


def tenure_baseline_auc(pdf):
    return brute_force.auc(-pdf.tenure, pdf.churn_flag)


def test_churn_model_beats_tenure_baseline_and_is_calibrated(scored):
    scored_pdf = scored.toPandas()
    for pdf in (scored_pdf, scored_pdf.query("split_name != 'train'")):
        assert (
            brute_force.auc(pdf.churn_probability, pdf.churn_flag)
            > tenure_baseline_auc(pdf) + 0.03
        )
        assert pdf.churn_probability.mean() == pytest.approx(
            pdf.churn_flag.mean(), abs=0.04
        )


def test_logged_metrics_beat_baselines(output, scored):
    scored_pdf = scored.toPandas()
    metrics = dict(output.read(runs.RUN_METRICS)["metric", "metric_value"].collect())
    assert metrics["auc"] > tenure_baseline_auc(scored_pdf)
    assert metrics["logloss"] < baseline_log_loss(scored_pdf.churn_flag)


def test_top_features_include_tenure_or_contract(output):
    top_features = (
        output.read(modelling.IMPORTANCES).where("feature_rank <= 5").collect()
    )
    assert any(row.feature.startswith(("tenure", "contract_")) for row in top_features)


def test_log_loss_decreases_over_boosting_iterations(output, scored):
    model = modelling.load_model("churn", output)
    train_losses, validation_losses = (
        model_insight.staged_log_loss(
            model, scored.where(f"split_name = '{split_name}'")
        )
        for split_name in ("train", "validation")
    )
    assert (
        len(train_losses) == CHURN_BOOSTING.trees and train_losses[-1] < train_losses[0]
    )
    assert min(validation_losses) < 0.9 * baseline_log_loss(
        scored.toPandas().churn_flag
    )


def test_uplift_matches_average_treatment_effect_and_identifies_responders(output):
    def compute_treatment_effect(pdf):
        outcome_rates = pdf.groupby("treatment").y.mean()
        return outcome_rates[1] - outcome_rates[0]

    uplift_pdf = output.read(modelling.UPLIFT_EVALUATION).toPandas()
    assert uplift_pdf.uplift.mean() == pytest.approx(
        compute_treatment_effect(uplift_pdf), abs=0.05
    )
    validation_pdf = uplift_pdf.query("split_name == 'validation'").sort_values(
        "uplift"
    )
    cutoff = len(validation_pdf) * 3 // 10
    assert compute_treatment_effect(validation_pdf[:cutoff]) < compute_treatment_effect(
        validation_pdf[cutoff:]
    )
