"""Tests for the tables that ingestion and request validation persist, beyond their return values."""

from datetime import timedelta

from pyspark.sql.functions import element_at

from holdfast.operators import uploads
from holdfast.plans import ingestion, preparation, serving, sql
from holdfast.sources.workspace import Workspace
from holdfast.steps import intake
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.samples import (
    HEADER,
    NOON,
    make_payload,
    make_request,
    make_upload,
    write_tables,
)

UPLOADS = [
    make_upload(
        1, f"{HEADER},Note\nA,1,20,20,No,hello\nB,2\nC,3,20,60,No,one,too many\n"
    ),
    make_upload(2, "customerID,Tenure,MonthlyCharges,TotalCharges\nD,4,20,80\n"),
]


def test_strict_ingestion_is_idempotent_and_stores_rejects_with_reasons(
    spark, tmp_path
):
    input_dir = write_tables(tmp_path, extract_files=UPLOADS)
    workspace = Workspace(spark, tmp_path / "out")
    ingestion.ingest_strict(spark, input_dir, workspace.root)
    report_df = ingestion.ingest_strict(spark, input_dir, workspace.root)

    assert_rows_equal(
        report_df, [(1, True, [], 2, 1), (2, False, ["tenure", "Churn"], 0, 0)]
    )
    assert_rows_equal(
        workspace.read(intake.UPLOAD_RECORDS).select(
            "status", element_at("fields", -1), "reason"
        ),
        [
            ("landed", "hello", None),
            ("landed", "2", None),
            ("quarantined", "too many", "7 fields under 6 headers"),
        ],
    )
    assert_rows_equal(
        workspace.read(intake.UPLOAD_FILES)
        .filter("file_id = 2")
        .select("reason", "csv_text"),
        [("missing required columns: tenure, Churn", UPLOADS[1]["csv_text"])],
    )


def test_lenient_ingestion_and_label_extraction_warn_and_continue(
    spark, tmp_path, caplog
):
    input_dir = write_tables(tmp_path, extract_files=UPLOADS)
    assert ingestion.ingest_lenient(spark, input_dir).count() == 3
    assert ingestion.extract_labels(spark, input_dir).count() == 3
    assert "1 files lack the required column Churn" in caplog.text
    assert "1 files have no target" in caplog.text


def test_builds_feature_table_from_csv_directory(spark, tmp_path):
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads" / "north branch.csv").write_text(
        f"{HEADER},Contract\nA,2,20,40,Yes,Two year\nB,0,30, ,No,One year\nB,0,30, ,No,One year\n"
    )
    ingestion.extract_from_uploads(spark, str(tmp_path), str(tmp_path / "out"))
    features_df = preparation.feature_table(spark, str(tmp_path / "out" / "extract"))
    assert_rows_equal(
        features_df.select(
            "totalcharges", "avg_monthly_value", "indicators", "churn_flag"
        ),
        [(40.0, 20.0, ["contract_two_year"], 1), (40.0, 30.0, [], 0)],
    )


def test_large_file_is_ingested_in_blocks_preserving_record_numbers(
    spark, tmp_path, small_splits
):
    n_records = 2 * uploads.LINES_PER_BLOCK + 1
    lines = [f"C{n},{n},20,40,No\r\n\r\n" for n in range(1, n_records + 1)]
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads" / "all.csv").write_text(
        f"\ufeff{HEADER}\n" + "".join(lines), newline=""
    )
    assert intake.read_uploads(spark, str(tmp_path)).count() == 3

    workspace = Workspace(spark, tmp_path / "out")
    report_df = ingestion.ingest_strict(spark, str(tmp_path), workspace.root)
    assert_rows_equal(report_df.drop("file_id"), [(True, [], n_records, 0)])
    landed_df = workspace.read(intake.UPLOAD_RECORDS).select("record_no", "customerid")
    assert_rows_equal(landed_df, [(n, f"C{n}") for n in range(1, n_records + 1)])


def test_extract_keeps_latest_record_and_stable_key_per_customer(spark, tmp_path):
    january = make_upload(7, f"{HEADER}\nB,1,20,20,No\nC,1,20,20,No\n ,9,20,20,No\n")
    february = make_upload(3, f"{HEADER}\nA,1,20,20,No\nB,2,20,40,No\nB,3,20,60,Yes\n")
    february["uploaded_at"] = NOON + timedelta(days=30)
    before_df, after_df = (
        ingestion.extract_from_uploads(
            spark, write_tables(tmp_path, extract_files=files)
        )
        for files in ([january], [january, february])
    )
    assert_rows_equal(
        after_df.select("customerid", "tenure"), [("A", 1), ("B", 3), ("C", 1)]
    )
    keys = [set(df["customerid", "cust_key"].collect()) for df in (before_df, after_df)]
    assert keys[0] < keys[1]


def test_features_from_uploads_supports_arbitrary_headers(spark, tmp_path):
    files = [
        make_upload(
            1,
            f"{HEADER},Data.GB,`x`,,value\nA,1,20,n/a,Yes,1.5,b,,1\nB,2,,40,No, ,a,,x\n",
        ),
        make_upload(
            2,
            f"{HEADER}, data.gb ,Data.GB,Churn Why,indicators\nC,0,9,9,,4,z,moved,yes\n",
        ),
    ]
    input_dir = write_tables(tmp_path, extract_files=files)
    features_df = preparation.features_from_uploads(spark, input_dir)
    assert_matches_sql(features_df, sql.load("features_from_uploads"), input_dir)
    assert {"", "data.gb"} < set(features_df.first().number_names)


def test_requests_are_stored_with_typed_fields_or_validation_errors(spark, tmp_path):
    invalid = make_payload(tenure="twelve", gender=None)
    malformed = make_payload().replace("80.5", "NaN")
    requests = [
        make_request(1, make_payload(tenure="12")),
        make_request(2, invalid),
        make_request(3, malformed),
    ] * 2
    workspace = Workspace(spark, tmp_path / "out")
    serving.validate_requests(
        spark, write_tables(tmp_path, score_requests=requests), workspace.root
    )
    assert_rows_equal(
        workspace.read(intake.REQUESTS).select(
            "request_id", "tenure", "bad_fields", "payload"
        ),
        [
            (1, 12.0, [], None),
            (2, None, ["gender", "tenure"], invalid),
            (3, None, ["payload"], malformed),
        ],
    )
