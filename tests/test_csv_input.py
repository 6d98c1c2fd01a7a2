"""Tests for reading input tables from CSV instead of Parquet."""

import csv
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast.errors import MissingInputError, SchemaError
from holdfast.plans import behaviour, preparation, sql
from holdfast.sources.tables import read_dataset, read_table
from holdfast.sources.workspace import Workspace
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.samples import sample_dir

HEADERS = {
    "monthlycharges": "MonthlyCharges",
    "churn": "Churn",
    "session_ts": "timestamp",
}


def write_csv(path, rows, columns, line_terminator):
    def format_field(value):
        text = value.isoformat() if isinstance(value, datetime) else value
        return (
            text.replace("\r", " ").replace("\n", " ")
            if isinstance(text, str)
            else text
        )

    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator=line_terminator)
        writer.writerow(HEADERS.get(name, name) for name in columns)
        writer.writerows([format_field(row[name]) for name in columns] for row in rows)


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    """Write sample sessions to one CSV, and customers to two with different column orders and line endings."""
    input_dir = tmp_path_factory.mktemp("csv")
    customers, sessions = (
        pq.read_table(Path(sample_dir(), f"{name}.parquet")).to_pylist()
        for name in ("subscribers", "telemetry_sessions")
    )
    write_csv(input_dir / "telemetry_sessions.csv", sessions, list(sessions[0]), "\n")
    subscribers_dir = input_dir / "subscribers.csv"
    columns = list(customers[0])
    subscribers_dir.mkdir()
    write_csv(subscribers_dir / "first half.csv", customers[::2], columns, "\n")
    write_csv(
        subscribers_dir / "second half.csv", customers[1::2], columns[::-1], "\r\n"
    )
    return str(input_dir)


def test_features_from_split_csv_files_match_parquet(
    spark, csv_dir, tmp_path, small_splits
):
    assert read_table(spark, csv_dir, "telemetry_sessions").rdd.getNumPartitions() > 4
    features_df = preparation.features_from_csv(spark, csv_dir, str(tmp_path))
    assert_matches_sql(
        features_df.select(features_df.columns[:9]),
        sql.load("feature_table"),
        sample_dir(),
    )
    behavioural_columns = ["cust_key", *features_df.columns[9:]]
    expected_sql = f"SELECT {', '.join(behavioural_columns)} FROM ({sql.load('mart_with_sessions')})"
    assert_matches_sql(
        features_df.select(behavioural_columns), expected_sql, sample_dir()
    )

    saved_df = read_dataset(spark, Workspace(spark, tmp_path).folder("features_csv"))
    assert_rows_equal(saved_df, features_df.collect())


@pytest.mark.parametrize("job", [preparation.feature_table, behaviour.session_features])
def test_other_jobs_accept_csv_input(spark, csv_dir, job):
    assert_matches_sql(job(spark, csv_dir), sql.load(job.__name__), sample_dir())


def test_timestamps_without_time_zone_default_to_utc(spark, tmp_path):
    timestamps = [
        "2025-04-02 12:00:00",
        "2025-04-02T12:00:00Z",
        "2025-04-02T14:00:00+02:00",
        "soon",
    ]
    (tmp_path / "telemetry_sessions.csv").write_text(
        "\n".join(["timestamp", *timestamps])
    )
    sessions = read_table(spark, str(tmp_path), "telemetry_sessions").toArrow()
    assert sessions["session_ts"].to_pylist() == [
        datetime(2025, 4, 2, 12, tzinfo=UTC)
    ] * 3 + [None]


def test_error_identifies_missing_file_or_column(spark, csv_dir, tmp_path):
    sessions_path = tmp_path / "log.csv"
    with pytest.raises(MissingInputError, match="log.csv"):
        preparation.features_from_csv(spark, csv_dir, sessions_path=str(sessions_path))
    sessions_path.write_text("customer_id,timestamp\n")
    with pytest.raises(SchemaError, match="pages_viewed"):
        preparation.features_from_csv(spark, csv_dir, sessions_path=str(sessions_path))
