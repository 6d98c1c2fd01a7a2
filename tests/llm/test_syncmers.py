"""Tests for syncmer anchor selection and fingerprint similarity."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from holdfast.llm import jobs, syncmers
from holdfast.llm.syncmers import SyncmerConfig
from holdfast.operators.reshape import create_local_dataframe
from tests.llm.corpus import make_documents_df, generate_text
from tests.samples import write_tables

SHORT_SYNCMERS = SyncmerConfig(k=9, s=3)


def get_anchor_positions_and_hashes(text, config=SHORT_SYNCMERS):
    anchors = syncmers.find_anchors(text, config)
    return list(
        zip(np.cumsum(anchors["gap"]).tolist(), anchors["hash"].tolist(), strict=True)
    )


def hash_smer(smer):
    code_points = np.array([ord(char) for char in smer], np.uint32)
    return syncmers._mix_hashes(
        syncmers._widen_windows(code_points, 1, len(smer), syncmers._combine_hashes)
    )[0]


@settings(max_examples=50, deadline=None, database=None)
@given(st.text("abc é😀", min_size=2 * SHORT_SYNCMERS.k, max_size=80))
def test_anchors_are_closed_syncmers(text):
    expected = []
    for start in range(len(text) - SHORT_SYNCMERS.k + 1):
        kmer = text[start : start + SHORT_SYNCMERS.k]
        smer_hashes = [
            hash_smer(kmer[i : i + SHORT_SYNCMERS.s])
            for i in range(SHORT_SYNCMERS.k - SHORT_SYNCMERS.s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            expected.append((start, get_anchor_positions_and_hashes(kmer)[0][1]))
    assert get_anchor_positions_and_hashes(text) == expected
    assert (
        syncmers.find_anchors(text, SHORT_SYNCMERS)["gap"].max()
        <= SHORT_SYNCMERS.k - SHORT_SYNCMERS.s
    )


def test_anchors_cover_long_text_and_are_independent_of_chunk_size(monkeypatch):
    text = generate_text(120_000, 1)
    config = SyncmerConfig()
    anchors = get_anchor_positions_and_hashes(text, config)
    assert anchors[-1][0] > len(text) - 2 * config.k
    assert len(anchors) == pytest.approx(
        2 * len(text) / (config.k - config.s + 1), rel=0.05
    )
    monkeypatch.setattr(syncmers, "CHARS_AT_ONCE", 1_000)
    assert get_anchor_positions_and_hashes(text, config) == anchors


def test_similarity_reflects_text_overlap(spark):
    first, second, other = (generate_text(400, seed) for seed in range(3))
    cases = [
        (first, first, 1),
        (first, other, 0),
        (first + second, first + other, 0.5),
        (first + second, other + first, 0.5),
        (first + second, second + first, 1),
        ("ab" * 900, "ab" * 300, 0.5),
        (None, "", 1),
        ("short", "short", 1),
        ("short", "other", 0),
        ("", first, 0),
    ]
    pairs_df = create_local_dataframe(
        spark, [case[:2] for case in cases], "a string, b string"
    )
    a_col = syncmers.fingerprint("a")
    b_col = syncmers.fingerprint("b")
    null_similarity_col = syncmers.likeness(a_col, lit(None).cast("string"))
    result_df = pairs_df.select(
        a_col,
        b_col,
        syncmers.likeness(a_col, b_col),
        null_similarity_col,
        syncmers.compare_texts("a", "b"),
    )
    for (
        fingerprint_a,
        fingerprint_b,
        similarity,
        null_similarity,
        comparisons,
    ), case in zip(result_df.collect(), cases, strict=True):
        assert (
            similarity == pytest.approx(case[2], abs=0.06) and null_similarity is None
        )
        assert [tuple(entry) for entry in comparisons] == [
            (fingerprint_a, 1),
            (fingerprint_b, similarity),
        ]


def test_isolated_displaced_anchor_does_not_match():
    def build_index(*hashes):
        return syncmers._AnchorIndex(
            np.array([(digest, 5) for digest in hashes], syncmers.ANCHOR_DTYPE)
        )

    assert build_index(1, 2, 3, 4).likeness(build_index(4, 3, 2, 1)) == 0
    assert build_index(1, 2, 3, 4).likeness(build_index(3, 4, 9, 1)) == 0.5


def test_anchor_table_contains_all_anchors_for_each_row(spark):
    rows = [(1, generate_text(30, 1)), (1, generate_text(30, 1)), (None, None)]
    expected = [
        (doc_id, *anchor)
        for doc_id, text in rows
        for anchor in get_anchor_positions_and_hashes(text or "")
    ]
    actual = syncmers.anchor_table(
        make_documents_df(spark, rows), SHORT_SYNCMERS
    ).collect()
    assert [tuple(row) for row in actual] == expected


def test_empty_input_returns_no_fingerprints(spark, tmp_path):
    assert (
        jobs.fingerprint_documents(
            spark, write_tables(tmp_path, documents=[])
        ).collect()
        == []
    )
