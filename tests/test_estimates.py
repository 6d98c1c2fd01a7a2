"""Tests that approximate jobs stay within their stated error bounds."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from holdfast.plans import campaigns, evaluation, inspection, monitoring, sql
from tests import brute_force
from tests.comparison import assert_rows_equal, run_sql
from tests.samples import sample_dir, make_scores, make_session, write_tables


@pytest.fixture(params=["odd", "large"])
def tables(request, data_dir):
    """Return a data directory with edge-case rows or enough rows to force sketch compression."""
    return data_dir if request.param == "odd" else sample_dir("sf0.1")


def read(data_dir, table_name):
    return pd.read_parquet(Path(data_dir, f"{table_name}.parquet"))


def finite_values(column):
    return column[np.isfinite(column)].to_numpy()


def test_approx_quartiles_are_within_rank_error_bound(spark, tables):
    sessions_pdf = read(tables, "telemetry_sessions")
    summaries = inspection.describe_sessions_approx(spark, tables).collect()
    assert len(summaries) == 5
    for row in summaries:
        values = finite_values(sessions_pdf[row.column_name])
        exact_stats = (
            len(values),
            values.mean(),
            values.std(ddof=1),
            values.min(),
            values.max(),
        )
        assert (*row[1:5], row.max_value) == pytest.approx(exact_stats)
        for probability, quartile in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (values < quartile).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= quartile).sum() >= (probability - 0.001) * len(values) - 1


def test_cardinalities_are_within_five_percent_and_binary_flag_is_exact(spark, tables):
    snapshots_pdf = read(tables, "subscriber_snapshots")
    estimates = inspection.distinct_counts_approx(spark, tables).collect()
    assert [row.column_name for row in estimates] == list(snapshots_pdf)
    for row in estimates:
        column = snapshots_pdf[row.column_name]
        assert (row.n_values, row.is_binary) == (column.count(), column.nunique() == 2)
        assert row.approx_distinct == pytest.approx(column.nunique(), rel=0.05, abs=1)


def test_approx_auc_is_within_error_bound(spark, tables):
    exact_metrics = run_sql(sql.load("classifier_metrics"), tables).to_pylist()
    estimates = evaluation.roc_auc_approx(spark, tables).collect()
    assert {row.model_name: row.auc_estimate for row in estimates} == pytest.approx(
        {row["model_name"]: row["auc"] for row in exact_metrics}, abs=0.002
    )


def test_approx_auc_is_accurate_when_all_scores_fall_in_one_bin(spark, tmp_path):
    clustered_pairs = [(0.5 + n * 1e-9, int(n % 10 < n / 20)) for n in range(200)]
    score_rows = make_scores("crowded", clustered_pairs) + make_scores(
        "spread", [(0.9, 1), (0.1, 0)]
    )
    estimates_df = evaluation.roc_auc_approx(
        spark, write_tables(tmp_path, risk_scores=score_rows)
    )
    exact_auc = brute_force.auc(*zip(*clustered_pairs, strict=True))
    assert_rows_equal(
        estimates_df.select("model_name", "auc_estimate"),
        [("crowded", exact_auc), ("spread", 1)],
    )


def test_approx_contact_cutoff_matches_budget_within_error_bound(spark, tables):
    scores_pdf = read(tables, "risk_scores").drop_duplicates().query("0 <= score <= 1")
    cutoffs = campaigns.contact_cutoff_approx(spark, tables).collect()
    assert len(cutoffs) == scores_pdf.model_name.nunique()
    for model_name, n_rows, cutoff, n_above, n_at_or_above in cutoffs:
        scores = scores_pdf.score[scores_pdf.model_name == model_name]
        assert (n_rows, n_above, n_at_or_above) == (
            len(scores),
            sum(scores > cutoff),
            sum(scores >= cutoff),
        )
        assert n_above < n_at_or_above
        assert n_above <= 0.301 * n_rows + 1 and n_at_or_above >= 0.299 * n_rows - 1


def test_approx_weekly_drift_is_within_error_bound(spark, tables):
    sessions_pdf = read(tables, "telemetry_sessions").dropna(subset="session_ts")
    session_dates = sessions_pdf.session_ts.dt.date
    is_reference = session_dates < monitoring.FIRST_MONITORED_DAY
    week_starts = session_dates.map(lambda day: day - timedelta(day.weekday()))
    sessions_by_week = dict(list(sessions_pdf[~is_reference].groupby(week_starts)))

    estimates = monitoring.session_drift_approx(spark, tables).collect()
    assert len(estimates) == 2 * len(sessions_by_week)
    for week, feature, n_reference, n_current, estimate in estimates:
        ref_values = finite_values(sessions_pdf[feature][is_reference])
        cur_values = finite_values(sessions_by_week[week][feature])
        assert (n_reference, n_current) == (len(ref_values), len(cur_values))
        assert estimate == pytest.approx(
            brute_force.ks_statistic(ref_values, cur_values), abs=0.005
        )


def test_weekly_drift_is_null_without_reference_data(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, telemetry_sessions=[make_session(1, session_minutes=None)]
    )
    drift_df = monitoring.session_drift_approx(spark, input_dir)
    expected = [("pages_viewed", 0, 1, None), ("session_minutes", 0, 0, None)]
    assert_rows_equal(drift_df.drop("week_start"), expected)
