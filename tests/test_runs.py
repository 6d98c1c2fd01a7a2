"""End-to-end tests for pipeline run logging and resuming after an interruption."""

import logging
import threading
from pathlib import Path

import numpy as np
import pytest

from holdfast.errors import MissingInputError
from holdfast.operators.requests import FIELDS
from holdfast.plans import preparation, runs, serving
from holdfast.settings import BoostingConfig
from holdfast.sources.workspace import Workspace
from holdfast.steps import modelling, prepare
from tests.comparison import assert_rows_equal
from tests.samples import NOON, make_customer, make_payload, make_request, write_tables

TINY_BOOSTING = BoostingConfig(trees=2, depth=2, learning_rate=0.3, min_leaf_rows=1)

EXTRACT = [
    make_customer(
        key, tenure=key % 30, treatment=int(key % 7 < 2), churn=str(key % 30 < key % 17)
    )
    for key in range(90)
]


def test_run_log_is_idempotent_and_preserves_earlier_runs(spark, tmp_path):
    for attempt, run_ids in enumerate(([1, 2], [2, 3])):
        documents = [
            {
                "run_id": run_id,
                "finished_at": NOON,
                "metrics_json": f'{{"try {attempt}": 1}}',
            }
            for run_id in run_ids
        ]
        input_dir = write_tables(tmp_path / str(attempt), metric_files=documents)
        log_df = runs.run_log(spark, input_dir, str(tmp_path / "out"))
    assert_rows_equal(
        log_df.select("run_id", "metric"), [(1, "try 0"), (2, "try 0"), (3, "try 1")]
    )


def test_retraining_logs_each_run_and_writes_deployable_models(spark, tmp_path):
    workspace = Workspace(spark, tmp_path / "out")
    missing_dir = str(tmp_path / "nothing")
    with pytest.raises(MissingInputError, match="Neither a raw extract"):
        runs.retrain_and_log(spark, missing_dir, workspace.root)

    input_dir = write_tables(tmp_path / "data", subscribers=EXTRACT * 2)
    first_run = runs.retrain_and_log(
        spark, input_dir, workspace.root, TINY_BOOSTING, TINY_BOOSTING
    ).collect()
    cutoffs = ("0.5", "top30pct")
    cutoff_metrics = {
        f"{metric}@{cutoff}"
        for metric in ("precision", "recall", "f1")
        for cutoff in cutoffs
    }
    assert {row.metric for row in first_run} == {"auc", "logloss"} | cutoff_metrics
    assert {row.n_customers for row in first_run} == {len(EXTRACT)}

    assert_rows_equal(
        runs.retrain_and_log(
            spark, missing_dir, workspace.root, TINY_BOOSTING, TINY_BOOSTING
        ),
        first_run,
    )
    assert workspace.read(runs.RUN_METRICS).count() == 16
    details = workspace.read(runs.RUN_DETAILS).collect()
    assert len({run.run_id for run in details}) == 2
    assert all(Path(path).exists() for run in details for path in run.artefacts)

    deployment = Workspace(spark, workspace.folder("deployable"))
    records_df = workspace.read(prepare.FEATURE_TABLE).withColumnRenamed(
        "cust_key", "record_id"
    )
    deployment.write("feature_records.parquet", records_df)
    expected_df = workspace.read("churn_scores").join(
        workspace.read(modelling.UPLIFT_EVALUATION), "cust_key"
    )
    assert_rows_equal(
        serving.predict_with_uplift(spark, deployment.root),
        expected_df.select("cust_key", "churn_probability", "uplift").collect(),
    )


def test_serving_scores_match_training_scores(spark, tmp_path):
    extract = [
        make_customer(
            key,
            tenure=1 + key % 11,
            totalcharges=str((1 + key % 11) * (50 + key % 2)),
            paperlessbilling=["No", "Yes", "NO"][key % 3],
            churn=str(key % 2 == 1 and key % 3 == 0),
        )
        for key in range(120)
    ]
    workspace = Workspace(spark, tmp_path / "out")
    input_dir = write_tables(
        tmp_path / "data", without=("treatment",), subscribers=extract
    )
    runs.retrain_and_log(spark, input_dir, workspace.root, TINY_BOOSTING, TINY_BOOSTING)

    requests = [
        make_request(c["cust_key"], make_payload(**{f: c[f.lower()] for f in FIELDS}))
        for c in extract
    ]
    deployment_dir = write_tables(
        Path(workspace.folder("deployable")), score_requests=requests
    )
    model_features = modelling.load_deployed_churn_model(spark, deployment_dir).features
    assert {"avg_monthly_value", "paperlessbilling_no"} <= set(model_features)
    assert_rows_equal(
        serving.predict_risk(spark, deployment_dir).select(
            "request_id", "churn_probability"
        ),
        workspace.read("churn_scores")
        .select("cust_key", "churn_probability")
        .collect(),
    )


@pytest.mark.parametrize(
    "clean_table", ["complete", "half written", "of an older extract"]
)
def test_bootstrap_resumes_and_tolerates_warehouse_build_failure(
    spark, tmp_path, caplog, clean_table
):
    caplog.set_level(logging.INFO, "holdfast")
    is_stale = clean_table == "of an older extract"
    missing_cols = ("techsupport", "treatment")
    input_dir = write_tables(
        tmp_path, missing_cols, subscribers=EXTRACT[:40] if is_stale else EXTRACT
    )
    output_dir = tmp_path / "out"
    preparation.clean_customers(spark, input_dir, str(output_dir))
    if is_stale:
        write_tables(tmp_path, missing_cols, subscribers=EXTRACT)
    if clean_table == "half written":
        Path(
            Workspace(spark, output_dir).path(prepare.CLEAN_TABLE), "_SUCCESS"
        ).unlink()

    result_pdf = runs.bootstrap_run(
        spark, input_dir, str(output_dir), TINY_BOOSTING, TINY_BOOSTING
    ).toPandas()
    assert ("Reusing the clean table" in caplog.text) == (clean_table == "complete")
    assert "The warehouse build failed" in caplog.text

    by_risk = result_pdf.sort_values(
        ["churn_probability", "cust_key"], ascending=[False, True]
    )
    by_uplift = result_pdf.sort_values(["uplift", "cust_key"], ascending=[False, True])
    assert list(by_risk.risk_rank) == list(by_uplift.uplift_rank) == list(range(1, 91))
    assert np.allclose(
        by_risk.profit[:27], (20 * by_risk.churn_probability - 5).cumsum()[:27]
    )
    assert by_risk.profit[27:].isna().all()
    assert list(by_uplift.qini) == list(
        -(by_uplift.treatment != by_uplift.churn_flag).cumsum()
    )


def test_bootstrap_runs_training_and_warehouse_build_concurrently(
    spark, tmp_path, monkeypatch
):
    barrier = threading.Barrier(2, timeout=30)

    def wrap_with_barrier(step):
        def wrapper(*args):
            barrier.wait()
            return step(*args)

        return wrapper

    for module, name in ((runs.warehouse, "warehouse_build"), (runs, "_train_all")):
        monkeypatch.setattr(module, name, wrap_with_barrier(getattr(module, name)))
    input_dir = write_tables(tmp_path, subscribers=EXTRACT)
    workspace = Workspace(spark, tmp_path / "out")
    assert runs.bootstrap_run(
        spark, input_dir, workspace.root, TINY_BOOSTING, TINY_BOOSTING
    ).count() == len(EXTRACT)
    assert all(
        map(
            workspace.is_complete,
            ("warehouse_tests", "profit_summary", "uplift_summary"),
        )
    )


def test_bootstrap_requires_raw_extract(spark, tmp_path):
    with pytest.raises(MissingInputError, match="subscribers not found"):
        runs.bootstrap_run(spark, str(tmp_path))
