"""Helpers for building small input tables. All customers, requests and files are synthetic."""

from __future__ import annotations

import json
import os
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.columns import CATEGORY_COLUMNS

Record = dict[str, Any]

NOON = datetime(2025, 4, 2, 12, tzinfo=UTC)
HEADER = "customerID,tenure,MonthlyCharges,TotalCharges,Churn"


def sample_dir(scale_factor: str = "sf0.001") -> str:
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def _make_arrow_table(table_name: str, rows: list[Record]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pq.read_schema(Path(sample_dir(), f"{table_name}.parquet"))
    )


def write_tables(
    data_dir: Path, without: tuple[str, ...] = (), **tables: list[Record]
) -> str:
    """Write Parquet tables using the sample schemas, dropping the columns in ``without``."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            _make_arrow_table(table_name, rows).drop_columns(list(without)),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def append_table_file(data_dir: Path, table_name: str, rows: list[Record]) -> str:
    """Add a Parquet file to a table directory to simulate new data in a streaming source."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    # Streaming queries ignore hidden files, so writing then renaming prevents partial reads.
    pq.write_table(_make_arrow_table(table_name, rows), table_dir / ".incoming")
    (table_dir / ".incoming").rename(file_path)
    return str(data_dir)


def make_customer(key: int, **overrides: Any) -> Record:
    """Build a valid customer row for the subscriber or snapshot table, with optional overrides."""
    return {
        **dict.fromkeys(CATEGORY_COLUMNS, "No"),
        "cust_key": key,
        "exported_at": NOON,
        "customerid": f"C-{key}",
        "tenure": 10,
        "monthlycharges": 50.0,
        "totalcharges": "500.00",
        "seniorcitizen": 0,
        "contract": "Month-to-month",
        "paymentmethod": "Mailed check",
        "gender": "Female",
        "churn": "No",
        "treatment": 0,
        "churn_score": 20,
        **overrides,
    }


def make_payload(**overrides: Any) -> str:
    """Build the JSON payload of a valid scoring request, with optional overrides."""
    defaults = {
        "customerID": "C-1",
        "tenure": 3,
        "MonthlyCharges": 80.5,
        "TotalCharges": 241.5,
        "SeniorCitizen": 0,
        "Contract": "Month-to-month",
        "InternetService": "Fiber optic",
        "PaymentMethod": "Electronic check",
        "PaperlessBilling": "Yes",
        "gender": "Male",
        "Partner": "No",
        "Dependents": "No",
        "PhoneService": "Yes",
    }
    return json.dumps(defaults | overrides)


def make_request(key: int, payload: str | None, received_at: datetime = NOON) -> Record:
    """Build a row for the scoring request log."""
    return {"request_id": key, "received_at": received_at, "payload": payload}


def make_upload(key: int, csv_text: str) -> Record:
    """Build a row for the CSV upload table."""
    return {
        "file_id": key,
        "file_name": "branch.csv",
        "uploaded_at": NOON,
        "csv_text": csv_text,
    }


def make_session(key: int | None, **overrides: Any) -> Record:
    """Build a valid portal session row, with optional overrides."""
    return {
        "customer_id": key,
        "session_ts": NOON,
        "pages_viewed": 4,
        "session_minutes": 10.0,
        "payment_failure": 0,
        "support_ticket": 1,
        "add_on_click": 0,
        "load_date": date(2025, 4, 2),
        **overrides,
    }


def make_scores(
    model_name: str, pairs: list[tuple[float | None, int | None]]
) -> list[Record]:
    """Build a model's score rows from (score, label) pairs, with customer keys starting at 0."""
    return [
        {"cust_key": key, "model_name": model_name, "score": score, "y": y}
        for key, (score, y) in enumerate(pairs)
    ]


def make_leaf(value: float, cover: int) -> Record:
    """Build a leaf node for a serialised decision tree."""
    return {"leaf_value": value, "cover": cover}
