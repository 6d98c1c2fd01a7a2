"""Tests for secret span detection and redaction. All credentials here are fake."""

import hashlib
import random
import re
import string

from holdfast.llm import jobs
from tests.comparison import assert_rows_equal
from tests.llm.corpus import make_documents_df, generate_text, load_sample_rows
from tests.samples import write_tables

HEX = "0123456789abcdef" * 2
RANDOM_KEY = "q7Zx2LmV9pRt4KwB8sYd3HnF6gJc"
TEXTS = [
    None,
    "",
    f'😀 é TOKEN" :  \'{HEX}\' and Api_Key=AKIA{"Q7" * 8}',
    "password=short passwd=longer secret=token=abcdef token\t=abcdef paſsword=abcdef",
    f"AKIA{'Q' * 15} AKIAAKIA{'Q' * 12} {HEX[:23]} x{HEX[:24]}x",
    f"{generate_text(50_000, 1)} apikey:abc.def-ghi",
]
NON_SECRETS = [
    "123e4567-e89b-12d3-a456-426614174000",
    HEX.upper(),
    "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
    "01ARZ3NDEKTSV4RRFFQ69G5FAV",
    "AbstractSingletonProxyFactoryBean",
    "MAX_HTTP2_FRAME_SIZE_V3",
    "org/2025/03/14/x86_64/v2",
    "Donaudampfschifffahrtsgesellschaft",
    "-" * 80,
    f"data:image/png;base64,{RANDOM_KEY}",
]


def reference_spans(text):
    assignment_regex = (
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    detectors = [
        ("assign", re.compile(assignment_regex, re.ASCII | re.IGNORECASE), 6),
        ("access", re.compile("(AKIA[A-Z0-9]+)"), 20),
        ("hex", re.compile("([0-9a-f]+)"), 24),
    ]
    return sorted(
        (match.start(), detector_index, kind, match.end())
        for detector_index, (kind, pattern, min_length) in enumerate(detectors)
        for match in pattern.finditer(text or "")
        if len(match[1]) >= min_length
    )


def test_job_matches_reference_spans_without_false_positives_on_prose(spark, tmp_path):
    rows = load_sample_rows("documents") + [
        {"doc_id": None, "text": text} for text in TEXTS * 2
    ]
    expected = []
    for row in rows:
        spans = reference_spans(row["text"])
        counts = [
            sum(span[1] == detector_index for span in spans)
            for detector_index in range(3)
        ]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialized_spans))
    actual = jobs.scan_secrets(spark, write_tables(tmp_path, documents=rows)).collect()
    assert_rows_equal(
        [(*row[:5], re.sub(r"random:\d+:\d+,", "", row.spans)) for row in actual],
        expected,
    )
    assert not any(row.n_random for row in actual if row.doc_id is not None)


def test_empty_input_returns_no_findings(spark, tmp_path):
    assert (
        jobs.scan_secrets(spark, write_tables(tmp_path, documents=[])).collect() == []
    )
