"""Tests for model training: holdout metrics, saved artefacts and parity with reference results.

The boosted models are kept small so the suite runs quickly; the code path is the same at any size.
"""

import json
import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from holdfast.errors import MissingInputError, SchemaError, TrainingDataError
from holdfast.operators.marts import MART_FEATURES
from holdfast.operators.reshape import create_local_dataframe
from holdfast.plans import sql, training
from holdfast.settings import CHURN_BOOSTING, BoostingConfig
from holdfast.sources.workspace import Workspace
from holdfast.steps import intake, modelling, prepare
from tests import brute_force
from tests.comparison import assert_rows_equal, run_sql
from tests.samples import (
    make_customer,
    make_payload,
    make_request,
    sample_dir,
    write_tables,
)

SMALL_BOOSTING = replace(CHURN_BOOSTING, trees=8, learning_rate=0.3)
TINY_BOOSTING = BoostingConfig(trees=2, depth=2, learning_rate=0.3, min_leaf_rows=1)


@pytest.fixture(scope="module")
def tables():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def tenure(tables):
    return (
        run_sql(sql.load("feature_table"), tables)
        .to_pandas()
        .set_index("cust_key")
        .tenure
    )


def auc_gain_over_tenure(scored_pdf, score_col, label_col, tenure):
    """Return the AUC gain over a baseline that ranks customers by shortest tenure first."""
    baseline_auc = brute_force.auc(-tenure[scored_pdf.cust_key], scored_pdf[label_col])
    return brute_force.auc(scored_pdf[score_col], scored_pdf[label_col]) - baseline_auc


def read_json_output(output_dir):
    return json.loads(
        "".join(part.read_text() for part in Path(output_dir).glob("*.json"))
    )


def test_churn_model_generalises_and_is_saved_with_reports(
    spark, tables, tenure, tmp_path
):
    workspace = Workspace(spark, tmp_path)
    scored_df = training.train_churn_model(
        spark, tables, workspace.root, SMALL_BOOSTING
    )
    scored_pdf = scored_df.toPandas()
    holdout_pdf = scored_pdf.query("split_name != 'train'")
    assert sorted(scored_pdf.cust_key) == sorted(tenure.index)
    assert (
        auc_gain_over_tenure(holdout_pdf, "churn_probability", "churn_flag", tenure)
        > 0.03
    )
    assert holdout_pdf.churn_probability.mean() == pytest.approx(
        holdout_pdf.churn_flag.mean(), abs=0.04
    )

    validation_pdf = scored_pdf.query("split_name == 'validation'")
    metrics = read_json_output(workspace.path(modelling.METRICS))
    assert len(metrics) == 8
    assert metrics["auc"] == pytest.approx(
        brute_force.auc(validation_pdf.churn_probability, validation_pdf.churn_flag)
    )
    assert (
        workspace.read(modelling.VALIDATION_PROFIT).count()
        == len(validation_pdf) * 3 // 10
    )
    assert workspace.read(modelling.IMPORTANCES).count() == 25
    assert workspace.is_complete(modelling.VALIDATION_ROC)

    loaded_model = modelling.load_model("churn", workspace)
    assert not [
        name
        for name in loaded_model.features
        if "churn" in name or name.startswith("cust")
    ]
    rescored_df = loaded_model.score(workspace.read(prepare.FEATURE_TABLE), "p").select(
        "cust_key", "p"
    )
    assert_rows_equal(
        rescored_df, scored_df.select("cust_key", "churn_probability").collect()
    )


def test_uplift_ranks_customers_by_treatment_effect(spark, tables):
    def compute_treatment_effect(group_pdf):
        rates = group_pdf.groupby("treatment").y.mean()
        return rates[1] - rates[0]

    uplift_pdf = training.train_uplift_models(
        spark, tables, boosting=SMALL_BOOSTING
    ).toPandas()
    assert np.allclose(uplift_pdf.uplift, uplift_pdf.p_treated - uplift_pdf.p_control)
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


def test_loss_curve_decreases_and_flags_best_round(spark, tables):
    curve_pdf = training.boosting_loss_curve(
        spark, tables, boosting=SMALL_BOOSTING
    ).toPandas()
    churn_rate = (
        run_sql(sql.load("feature_table"), tables).to_pandas().churn_flag.mean()
    )
    baseline_log_loss = -churn_rate * math.log(churn_rate) - (
        1 - churn_rate
    ) * math.log(1 - churn_rate)
    assert list(curve_pdf.round_no) == list(range(1, SMALL_BOOSTING.trees + 1))
    assert curve_pdf.train_logloss.iloc[-1] < curve_pdf.train_logloss.iloc[0]
    assert list(curve_pdf.index[curve_pdf.is_best]) == [
        curve_pdf.validation_logloss.idxmin()
    ]
    assert (
        0.7 * baseline_log_loss
        < curve_pdf.validation_logloss.min()
        < 0.9 * baseline_log_loss
    )


def test_feature_importances_are_sorted_normalised_and_deterministic(spark, data_dir):
    first_df, second_df = (
        training.feature_importance(
            spark, data_dir, boosting=replace(SMALL_BOOSTING, trees=3), limit=999
        )
        for _ in range(2)
    )
    importances = [row.importance for row in first_df.collect()]
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)
    assert_rows_equal(second_df, first_df.collect())


def test_trained_models_are_compared_by_max_campaign_profit(spark, data_dir, tmp_path):
    workspace = Workspace(spark, tmp_path)
    profit_pdf = training.trained_models_profit(
        spark, data_dir, workspace.root, TINY_BOOSTING
    ).toPandas()
    assert set(profit_pdf.model_name) == {"baseline", "boosted"}
    for model_name, model_pdf in profit_pdf.groupby("model_name"):
        model_pdf = model_pdf.sort_values(
            ["churn_probability", "cust_key"], ascending=[False, True]
        )
        num_customers = profit_pdf.cust_key.nunique()
        expected_curve = (
            (20 * model_pdf.churn_probability - 5)
            .cumsum()
            .to_numpy()[: num_customers * 3 // 10]
        )
        assert list(model_pdf.risk_rank) == list(range(1, num_customers + 1))
        assert model_pdf.profit.dropna().to_numpy() == pytest.approx(expected_curve)
        assert np.allclose(model_pdf.max_profit, expected_curve.max())
        assert np.allclose(
            model_pdf.contact_rate_at_max, (expected_curve.argmax() + 1) / num_customers
        )
        assert workspace.is_complete(modelling.model_folder(model_name))
    assert workspace.is_complete("profit_summary") and workspace.is_complete(
        "profit_curves"
    )


def test_profit_comparison_is_empty_without_churned_customers(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, subscribers=[make_customer(key) for key in range(5)]
    )
    assert training.trained_models_profit(spark, input_dir).isEmpty()


def test_baseline_outputs_are_null_with_single_class(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, subscribers=[make_customer(1), make_customer(2, churn="yes")]
    )
    assert_rows_equal(
        training.train_baseline_logit(spark, input_dir), [(1, 0, None), (2, None, None)]
    )
    assert_rows_equal(
        training.attribution_linear(spark, input_dir),
        [(name, None, None) for name in MART_FEATURES],
    )


def test_selects_model_with_highest_validation_auc(spark, tables, tenure, tmp_path):
    workspace = Workspace(spark, tmp_path)
    scored_pdf = training.select_best_model(
        spark, tables, workspace.root, SMALL_BOOSTING
    ).toPandas()
    metrics = read_json_output(workspace.path("validation/metrics_by_model"))
    assert list(metrics) == ["baseline", "boosted"]
    for model_name, model_pdf in scored_pdf.groupby("model_name"):
        expected_auc = brute_force.auc(
            model_pdf.churn_probability, model_pdf.churn_flag
        )
        assert np.allclose(model_pdf.auc, expected_auc) and metrics[model_name][
            "auc"
        ] == pytest.approx(expected_auc)
        assert (model_pdf.is_best == (model_pdf.auc == scored_pdf.auc.max())).all()
        assert (
            auc_gain_over_tenure(model_pdf, "churn_probability", "churn_flag", tenure)
            > 0
        )
    assert workspace.is_complete("models/best")


def test_request_score_matches_equivalent_training_row(spark, tmp_path):
    customers = [
        make_customer(key, contract="Month-to-month", churn="Yes") for key in range(4)
    ]
    customers += [make_customer(key, contract="Two year") for key in range(4, 10)]
    contracts = ["Month-to-month", "TWO YEAR", "Two year", " "]
    requests = [
        make_request(i, make_payload(Contract=c, customerID=" "))
        for i, c in enumerate(contracts)
    ]
    input_dir = write_tables(
        tmp_path,
        subscribers=customers,
        score_requests=[*requests, make_request(9, "[]")],
    )
    workspace = Workspace(spark, tmp_path / "out")
    served_df = training.train_and_serve(
        spark, input_dir, workspace.root, TINY_BOOSTING
    )

    model = modelling.load_model("churn", workspace)
    training_scores = dict(
        model.score(workspace.read(prepare.FEATURE_TABLE), "p")[
            "cust_key", "p"
        ].collect()
    )
    monthly_score = training_scores[0]
    two_year_score = training_scores[9]
    assert monthly_score > two_year_score + 0.1
    expected_scores = [monthly_score, monthly_score, two_year_score, two_year_score]
    assert_rows_equal(
        served_df, [(i, " ", score, score) for i, score in enumerate(expected_scores)]
    )
    assert workspace.read(intake.REQUESTS).where("payload = '[]'").count() == 1


def test_shap_values_and_base_value_sum_to_margin(spark, tables, tenure):
    shap_pdf = training.explain_trained_model(
        spark, tables, boosting=SMALL_BOOSTING
    ).toPandas()
    assert shap_pdf.base_value.nunique() == 1
    assert np.allclose(
        shap_pdf.base_value + shap_pdf.contributions.map(sum),
        shap_pdf.margin,
        atol=1e-9,
    )
    assert np.allclose(
        1 / (1 + np.exp(-shap_pdf.margin)), shap_pdf.churn_probability, atol=1e-9
    )
    assert (
        auc_gain_over_tenure(shap_pdf, "churn_probability", "churn_flag", tenure) > 0.03
    )


def test_session_features_improve_auc_over_billing_only(spark):
    tables = sample_dir("sf0.1")
    holdout_pdf = (
        training.churn_with_sessions(spark, tables)
        .where("split_name != 'train'")
        .toPandas()
    )
    assert holdout_pdf.cust_key.is_unique
    billing_auc, combined_auc = (
        brute_force.auc(holdout_pdf[c], holdout_pdf.churn)
        for c in ("p_billing", "p_combined")
    )
    assert 0.75 < billing_auc < combined_auc


def test_invalid_training_input_raises_descriptive_errors(spark, tmp_path):
    df = create_local_dataframe(
        spark, [(1, None, 1)], "cust_key bigint, tenure double, churn_flag int"
    )
    with pytest.raises(SchemaError, match="churn_flag"):
        modelling.fit_churn(df.drop("churn_flag"), TINY_BOOSTING)
    with pytest.raises(TrainingDataError, match="1 rows lack a feature"):
        modelling.split_uplift_data(df)
    with pytest.raises(MissingInputError, match="No complete models/churn"):
        modelling.load_model("churn", Workspace(spark, tmp_path))
