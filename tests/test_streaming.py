"""Streams that are stopped at the worst moment, restarted, and sent late and repeated rows."""

import math
import re
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from holdfast.errors import ChangedInputError
from holdfast.operators.sessions import MEASURES
from holdfast.plans import sql, streams
from holdfast.sources.merged_table import MergedTable
from holdfast.sources.workspace import Workspace
from holdfast.steps.modelling import load_deployed_churn_model
from holdfast.streaming.arrivals import stream_table
from holdfast.streaming.drift import CategoryDrift
from holdfast.streaming.requests import LatestRisk, Recommendations, RequestQuality
from holdfast.streaming.sessions import SessionFeatures, WeeklySessionFeatures
from holdfast.streaming.uploads import UploadLanding
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.samples import (
    HEADER,
    NOON,
    make_customer,
    append_table_file,
    make_payload,
    make_request,
    sample_dir,
    make_session,
    make_upload,
    write_tables,
)

LONG_AGO = NOON - timedelta(days=400)

SESSIONS = (
    "telemetry_sessions",
    [make_session(1), make_session(1), make_session(2, pages_viewed=None)],
    [
        make_session(1, load_date=date(2025, 5, 1)),
        make_session(1, pages_viewed=9),
        make_session(2, session_ts=LONG_AGO),
    ],
)
REQUESTS = (
    "score_requests",
    [make_request(1, make_payload()), make_request(2, "{")],
    [
        make_request(1, make_payload()),
        make_request(2, "{"),
        make_request(3, make_payload(tenure=60), LONG_AGO),
    ],
)
UPLOADS = (
    "extract_files",
    [make_upload(1, "no,such,columns\n1,2,3")],
    [make_upload(2, f"{HEADER}\nA,1,2,3,No"), make_upload(3, f"{HEADER}\nA,1,2,3,No")],
)
EXPORTS = (
    "subscriber_snapshots",
    [make_customer(1), make_customer(2, exported_at=LONG_AGO)],
    [make_customer(3, contract="One year", exported_at=LONG_AGO)],
)


@pytest.fixture
def inputs(tmp_path):
    models = pq.read_table(Path(sample_dir(), "model_trees.parquet")).to_pylist()
    return Path(
        write_tables(
            tmp_path / "data", model_trees=models, subscribers=[make_customer(1)]
        )
    )


@pytest.fixture
def explained_writes(monkeypatch):
    """Print the plan of everything that is stored as Parquet."""
    parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)


@pytest.mark.parametrize(
    ("job", "stream", "deliveries"),
    [
        (streams.session_features_stream, SessionFeatures, SESSIONS),
        (streams.session_weekly_stream, WeeklySessionFeatures, SESSIONS),
        (streams.recommend_stream, Recommendations, REQUESTS),
        (streams.latest_risk_stream, LatestRisk, REQUESTS),
        (streams.request_quality_stream, RequestQuality, REQUESTS),
        (streams.ingest_stream, UploadLanding, UPLOADS),
        (streams.drift_stream, CategoryDrift, EXPORTS),
    ],
)
def test_a_stop_between_storing_and_committing_loses_and_doubles_nothing(
    spark, inputs, tmp_path, monkeypatch, job, stream, deliveries
):
    table, first, second = deliveries
    output = str(tmp_path / "out")
    store = stream.store

    def store_then_stop(self, batch, batch_id):
        store(self, batch, batch_id)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(stream, "store", store_then_stop)
        job(spark, append_table_file(inputs, table, first), output)

    result = job(spark, append_table_file(inputs, table, second), output)
    assert_matches_sql(result, sql.load(job.__name__), inputs)


def test_a_running_stream_keeps_the_table_current_for_other_readers(
    spark, inputs, tmp_path
):
    output = Workspace(spark, tmp_path / "out")
    data = append_table_file(inputs, "telemetry_sessions", [])
    arrivals = stream_table(output, data, "telemetry_sessions")
    query = SessionFeatures(output).start(arrivals, processingTime="0 seconds")
    try:
        for n_sessions in (1, 2):
            append_table_file(inputs, "telemetry_sessions", [make_session(7)])
            query.processAllAvailable()
            stored = SessionFeatures(output).result()
            assert_rows_equal(
                stored.select("customer_id", "sess_count"), [(7, n_sessions)]
            )
    finally:
        query.stop()


def test_a_catch_up_stores_whole_weeks_after_one_shuffle_of_the_totals(
    spark, inputs, tmp_path, explained_writes, capsys
):
    for pages in range(4):
        append_table_file(
            inputs,
            "telemetry_sessions",
            [make_session(key, pages_viewed=pages) for key in (1, 2)],
        )
    streams.session_weekly_stream(spark, str(inputs), str(tmp_path / "out")).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1

    stored = spark.read.parquet(str(max(tmp_path.glob("out/*/totals/*"))))
    assert_rows_equal(
        stored.select("customer_id", "sess_count", "pages_sum"), [(1, 4, 6), (2, 4, 6)]
    )


def test_weeks_stay_right_through_empty_odd_late_and_resent_deliveries(
    spark, inputs, tmp_path
):
    odd = [
        make_session(None),
        make_session(1, session_ts=None),
        make_session(2, **dict.fromkeys(MEASURES)),
        make_session(3, session_minutes=math.nan, pages_viewed=2**31 - 1),
        make_session(3, session_minutes=math.inf, pages_viewed=2**31 - 1),
        make_session(4, session_ts=LONG_AGO),
    ]
    late = [make_session(2), make_session(4, session_ts=LONG_AGO, pages_viewed=None)]
    for rows in ([], odd * 2, odd + late):
        data = append_table_file(inputs, "telemetry_sessions", rows)
        weeks = streams.session_weekly_stream(spark, data, str(tmp_path / "out"))
        assert_matches_sql(weeks, sql.load("session_weekly_stream"), inputs)


def test_both_request_tables_are_written_from_a_filled_cache(
    spark, inputs, monkeypatch, capsys
):
    merge = MergedTable.merge

    def explain_and_merge(table, load_id, rows):
        rows.explain("cost")
        return merge(table, load_id, rows)

    monkeypatch.setattr(MergedTable, "merge", explain_and_merge)
    table, first, _ = REQUESTS
    streams.recommend_stream(spark, append_table_file(inputs, table, first))
    # Spark knows how many rows a cache has only once it is filled.
    assert re.findall(r"InMemoryRelation.*rowCount=(\d+)", capsys.readouterr().out) == [
        "2",
        "2",
    ]


def test_a_catch_up_shuffles_its_decisions_once(
    spark, inputs, explained_writes, capsys
):
    for key in range(4):
        append_table_file(inputs, "score_requests", [make_request(key, make_payload())])
    streams.recommend_stream(spark, str(inputs)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_copies_of_a_request_count_once_within_a_batch_and_across_runs(
    spark, inputs, tmp_path
):
    output = Workspace(spark, tmp_path / "out")
    model = load_deployed_churn_model(spark, str(inputs))
    sent = [make_request(1, make_payload()), make_request(2, None), make_request(3, "")]
    for rows in (
        sent * 2,
        [],
        [*sent, make_request(4, make_payload(tenure=60), LONG_AGO)],
    ):
        data = append_table_file(inputs, "score_requests", rows)
        advice = streams.recommend_stream(spark, data, output.root)
        assert_matches_sql(advice, sql.load("recommend_stream"), inputs)
        rejected = Recommendations(output, model).rejected()
        assert_rows_equal(
            rejected.select("request_id", "payload"), [(2, None), (3, "")]
        )


def test_rejected_requests_are_kept_once(spark, inputs, tmp_path):
    table, *deliveries = REQUESTS
    for rows in deliveries:
        append_table_file(inputs, table, rows)
    output = Workspace(spark, tmp_path / "out")
    streams.recommend_stream(spark, str(inputs), output.root)
    rejected = Recommendations(
        output, load_deployed_churn_model(spark, str(inputs))
    ).rejected()
    assert_rows_equal(rejected.drop("received_at"), [(2, "{", ["payload"])])


def test_a_single_file_may_grow_between_runs_but_not_lose_rows(spark, tmp_path):
    output = str(tmp_path / "out")
    first = [make_session(1), make_session(2)]
    for rows, counts in (
        (first, [1, 1]),
        ([*first, make_session(1), make_session(3)], [2, 1, 1]),
    ):
        data = write_tables(tmp_path / "data", telemetry_sessions=rows)
        table = streams.session_features_stream(spark, data, output)
        assert_rows_equal(
            table.select("customer_id", "sess_count"), enumerate(counts, start=1)
        )

    write_tables(tmp_path / "data", telemetry_sessions=first)
    with pytest.raises(ChangedInputError, match="have since left the input"):
        streams.session_features_stream(spark, data, output)
