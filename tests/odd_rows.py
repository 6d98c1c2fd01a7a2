"""Synthetic edge-case and malformed rows that are appended to the sample tables."""

from __future__ import annotations

from datetime import UTC, date, datetime
from math import inf, nan

from tests.samples import (
    HEADER,
    NOON,
    make_customer,
    make_leaf,
    make_payload,
    make_request,
    make_scores,
    make_session,
    make_upload,
)

_END_OF_MARCH = datetime(2025, 3, 31, 23, 59, 59, 999_999, tzinfo=UTC)
_END_OF_WEEK = datetime(2025, 3, 30, 23, 59, 59, 999_999, tzinfo=UTC)

_AMOUNTS = [
    "1e3",
    "+.5",
    "7.",
    "\u00a0-2.345\t",
    "1e400",
    "1d",
    "0x1p3",
    "Infinity",
    "١٢",
    "1 2",
]

_CUSTOMERS = [
    {"cust_key": 1, "exported_at": NOON},
    *[make_customer(2, contract="\U0001f4de plan", gender="\u3000")] * 40,
    make_customer(3, contract="￥ plan", churn="\u2003TRUE\u00a0", monthlycharges=inf),
    make_customer(
        4, paymentmethod="a.b`c", customerid="C-3", tenure=0, monthlycharges=1.005
    ),
    make_customer(5, churn_reason='"a",\r\n\\"b\rc\n#d ', exported_at=_END_OF_MARCH),
    *(make_customer(10 + n, totalcharges=amount) for n, amount in enumerate(_AMOUNTS)),
]

_PAYLOADS = [
    make_payload() + " trailing",
    make_payload() + make_payload(),
    make_payload() + "}",
    make_payload() + ',"body":{}',
    make_payload().replace('"', "'"),
    " \n"
    + make_payload(tenure=" 1e1\u00a0", SeniorCitizen=True, TechSupport=None)
    + "\n",
    make_payload(SeniorCitizen=1.0, customerID="", Contract="TWO YEAR", StreamingTV=""),
    make_payload(
        SeniorCitizen="0.5", gender=1, TechSupport=["Yes"], TotalCharges="NaN"
    ),
    make_payload()[:-1] + ', "tenure": null}',
    make_payload()[:-1] + ', "Partner": {"a": 1, "a": 2}}',
    '{"tenure": "soon", ' + make_payload()[1:],
    '""',
    "{}",
]

_FILES = [
    "",
    "\ufeff",
    "\r\n\n",
    HEADER,
    f'\ufeff\n{HEADER},Churn\r\n"a,""b""",1,"",  ,Yes,No\r\n\r\n,\r\n1,2,3,4,5,6,7\r\n \r\n',
    f"{HEADER}\n" + "".join(f"K{n},{n % 72},20.5,{n}e1,No\n" for n in range(2_500)),
    '"Churn A",churn_a, CHURN B ,Churn yes\n2,1,1.0,x\n0,0,,y\n1,1,-0,z\n1,1,7,1,overlong\n',
    "Churn Flag,Was churn yes\n2,a\n 1 ,b\n,\n",
]

_DOCUMENTS = [
    '{"auc": 0.7, "note": 1, "note": "none", "ok": true, "n": " 12 ", "deep": {"a": 1, "a": 2}}',
    '{"b": {"auc": 0.8}, "skip": 3, "a": {"auc": 0.8, "logloss": 1}, "c": {"auc": "0.9"}}',
    '{"AUC": 0.9, "inner": {"auc": 0.9}}',
    '{"auc": true}',
    '{"auc": 0.5} // comment',
    '[{"auc": 0.5}]',
]

EDGE_CASE_ROWS = {
    "subscribers": _CUSTOMERS,
    "subscriber_snapshots": _CUSTOMERS,
    "telemetry_sessions": [
        {"customer_id": 1, "load_date": date(2024, 12, 31)},
        *(
            make_session(2, session_minutes=nan, load_date=date(2025, 4, day))
            for day in range(2, 30)
        ),
        make_session(2, session_ts=_END_OF_WEEK, session_minutes=inf),
        make_session(
            3, session_ts=datetime(1969, 12, 28, 23, 59, 59, 500_000, tzinfo=UTC)
        ),
    ],
    "score_requests": [
        make_request(n, payload) for n, payload in enumerate(_PAYLOADS, start=-100)
    ]
    * 3,
    "feature_records": [
        {"record_id": -1},
        {"record_id": -2, "totalcharges": inf, "tenure": -5},
    ],
    "extract_files": [
        make_upload(n, csv_text) for n, csv_text in enumerate(_FILES, start=-100)
    ],
    "risk_scores": [
        *make_scores("all tied", [(0.25, n % 2) for n in range(40)]),
        *make_scores("tiny", [(0.29, 1), (0.0, 1), (1.0, 1)]),
        *make_scores("all failed", [(nan, 1), (None, 0), (-1.0, 1), (inf, 0)]),
        *make_scores("no outcome", [(0.05 * n, None) for n in range(8)]),
    ],
    "uplift_evals": [
        {"cust_key": 1, "model_name": "single", "uplift": -0.5, "treatment": 1, "y": 0},
        *(
            {
                "cust_key": n,
                "model_name": "tied",
                "uplift": -0.05,
                "treatment": n % 3,
                "y": n % 2,
            }
            for n in range(30)
        ),
    ],
    "metric_files": [
        {"run_id": n, "finished_at": NOON, "metrics_json": metrics_json}
        for n, metrics_json in enumerate(_DOCUMENTS, start=-100)
    ],
    "model_trees": [
        {"tree_id": -1, "model_name": "churn", "nodes": [make_leaf(0.125, 10)]}
    ],
}
