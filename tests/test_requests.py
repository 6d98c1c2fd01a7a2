"""Fuzz request validation with corrupted payloads and compare it with an independent parser."""

import random

from holdfast.operators import requests
from holdfast.operators.reshape import create_local_dataframe
from tests import brute_force
from tests.samples import make_payload

JSON_FRAGMENTS = [
    *"{}[]\",:\\' \n\t0.e-+/é",
    "",
    "null",
    "true",
    "NaN",
    "\\u00e9",
    "\\x",
    "/**/",
]
EDGE_CASE_VALUES = [
    "1e999",
    "-0",
    "1E2",
    "01",
    "1.",
    "9" * 50,
    '"1e999"',
    '"\\u0031"',
    "[[]]",
    "{}",
    "false",
]


def generate_corrupted_payloads():
    rng = random.Random(5)
    valid = make_payload(TechSupport="No", extra={"a": [1, {"b": None}]})
    for _ in range(5_000):
        start = rng.randint(0, len(valid))
        yield valid[:start] + rng.choice(JSON_FRAGMENTS) + valid[
            start + rng.randint(0, 2) :
        ]
    for fragment in JSON_FRAGMENTS:
        yield from (
            fragment,
            fragment + valid,
            valid + fragment,
            f"{valid}{fragment}{valid}",
        )
    for field in ("tenure", "SeniorCitizen", "gender", "TechSupport"):
        yield from (f'{valid[:-1]}, "{field}": {value}}}' for value in EDGE_CASE_VALUES)


def test_validation_matches_standard_library_parser(spark):
    payloads_df = create_local_dataframe(
        spark, [(text,) for text in generate_corrupted_payloads()], "text string"
    )
    validated_df = requests.validate(
        payloads_df.withColumn("payload", payloads_df.text)
    )
    for text, invalid_fields in validated_df.select("text", "bad_fields").collect():
        assert invalid_fields == brute_force.bad_fields(text), text
