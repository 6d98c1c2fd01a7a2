"""Tests for the published warehouse layers and incremental upserts."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from holdfast.plans import behaviour, warehouse
from holdfast.sources.merged_table import MergedTable
from tests.comparison import assert_rows_equal
from tests.samples import NOON, make_customer, make_session, write_tables


def test_rebuild_overwrites_layers_and_logs_failed_checks_without_data_loss(
    spark, tmp_path, caplog
):
    output_dir = str(tmp_path / "out")
    first_dir = write_tables(tmp_path / "first", subscribers=[make_customer(1)])
    invalid_customers = [
        make_customer(2, totalcharges=" "),
        make_customer(3, customerid="C-2", churn="maybe"),
    ]
    second_dir = write_tables(tmp_path / "second", subscribers=invalid_customers)
    for input_dir in (first_dir, second_dir):
        warehouse.warehouse_build(spark, input_dir, output_dir, prefix="rebuilt")

    for table_name, table_type in (
        ("staging.customers", "VIEW"),
        ("marts.churn_features", "EXTERNAL"),
    ):
        assert spark.catalog.getTable(f"rebuilt_{table_name}").tableType == table_type
        assert_rows_equal(
            spark.table(f"rebuilt_{table_name}").select("cust_key"), [(2,), (3,)]
        )
    assert (tmp_path / "first" / "subscribers.parquet").exists()
    assert "mart fails unique_customer_id in 2 rows" in caplog.text
    assert "staging fails not_null_churn in 1 rows" in caplog.text
    assert "1 rows have an amount that could not be converted" in caplog.text


def test_amount_cast_uses_decimal_rounding_and_handles_extreme_exponents(
    spark, tmp_path
):
    expected_amounts = {
        "1.005": "1.01",
        "-0.005": "-0.01",
        "1e-99999999": "0",
        "0e99": "0",
        "1e16": None,
    }
    customers = [
        make_customer(key, totalcharges=amount)
        for key, amount in enumerate(expected_amounts)
    ]
    staged_df = warehouse.staging_customers(
        spark, write_tables(tmp_path, subscribers=customers)
    )
    assert_rows_equal(
        staged_df.select("cust_key", "total_charges", "cast_failed"),
        [
            (key, amount and Decimal(amount), amount is None)
            for key, amount in enumerate(expected_amounts.values())
        ],
    )


def test_mart_upsert_keeps_latest_record_over_late_or_replayed_exports(spark, tmp_path):
    customers = [make_customer(1), make_customer(2)]
    latest_snapshot = make_customer(1, tenure=None)
    stale_snapshot = make_customer(1, tenure=11, exported_at=NOON - timedelta(days=30))
    for run, snapshots in enumerate(
        ([latest_snapshot, make_customer(3, tenure=1)], [stale_snapshot])
    ):
        input_dir = write_tables(
            tmp_path / str(run), subscribers=customers, subscriber_snapshots=snapshots
        )
        mart_df = warehouse.mart_upsert(spark, input_dir, str(tmp_path / "out"))
        assert_rows_equal(
            mart_df.select("cust_key", "tenure_months"), [(1, None), (2, 10), (3, 1)]
        )


def test_mart_upsert_merges_changed_extract_and_skips_unchanged_input(spark, tmp_path):
    output_dir = tmp_path / "out"
    input_dir = write_tables(
        tmp_path, subscriber_snapshots=[make_customer(1, tenure=5)]
    )
    for tenure, keys in ((10, [1, 2]), (11, [1, 2, 3])):
        write_tables(
            tmp_path, subscribers=[make_customer(key, tenure=tenure) for key in keys]
        )
        mart_df = warehouse.mart_upsert(spark, input_dir, str(output_dir))
    assert_rows_equal(
        mart_df.select("cust_key", "tenure_months"), [(1, 5), (2, 11), (3, 11)]
    )

    paths_before = set(output_dir.rglob("*"))
    warehouse.mart_upsert(spark, input_dir, str(output_dir))
    assert set(output_dir.rglob("*")) == paths_before


def test_session_upsert_counts_all_sessions_across_partial_day_and_month_loads(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    runs = [
        ([14, 15], 2),
        ([14, 15, 15], 3),
        ([14, 15, 15, 15, 20], 5),
        ([25], 6),
        ([25], 6),
    ]
    for days, expected_count in runs:
        sessions = [make_session(1, load_date=date(2025, 3, day)) for day in days]
        input_dir = write_tables(tmp_path, telemetry_sessions=sessions)
        features_df = behaviour.session_features_upsert(
            spark, input_dir, str(output_dir)
        )
        assert_rows_equal(features_df.select("sess_count"), [(expected_count,)])
    assert len(list((output_dir / "session_loads").iterdir())) == 3


def test_session_upsert_merges_only_new_months_without_full_history(spark, tmp_path):
    march = [make_session(1, pages_viewed=2, load_date=date(2025, 3, 31))] * 3
    april = [make_session(1, pages_viewed=10, load_date=date(2025, 4, 1))]
    may = [make_session(2, pages_viewed=None, load_date=date(2025, 5, 9))]
    for run, sessions in enumerate((march + april, april + may)):
        input_dir = write_tables(tmp_path / str(run), telemetry_sessions=sessions)
        features_df = behaviour.session_features_upsert(
            spark, input_dir, str(tmp_path / "out")
        )
    assert_rows_equal(
        features_df.select("customer_id", "sess_count", "pages_mean", "last_load_date"),
        [(1, 4, 4.0, date(2025, 4, 1)), (2, 1, None, date(2025, 5, 9))],
    )


def test_session_upsert_resumes_from_first_unmerged_month_after_failure(
    spark, tmp_path, monkeypatch
):
    sessions = [
        make_session(1, load_date=date(2025, month, 15)) for month in (1, 2, 3, 4)
    ]
    input_dir = write_tables(tmp_path, telemetry_sessions=sessions)
    original_merge = MergedTable.merge
    attempted_months = []

    def merge_with_one_failure(table, load_id, df, **kwargs):
        attempted_months.append(load_id[:7])
        if len(attempted_months) == 2:
            raise RuntimeError("power cut")
        return original_merge(table, load_id, df, **kwargs)

    monkeypatch.setattr(MergedTable, "merge", merge_with_one_failure)
    with pytest.raises(RuntimeError, match="power cut"):
        behaviour.session_features_upsert(spark, input_dir, str(tmp_path / "out"))
    features_df = behaviour.session_features_upsert(
        spark, input_dir, str(tmp_path / "out")
    )
    assert attempted_months == ["2025-01", "2025-02", "2025-02", "2025-03"]
    assert_rows_equal(features_df.select("customer_id", "sess_count"), [(1, 4)])
