"""Tests for tokenization, cutting-stock planning and the sequence packing round trip."""

import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import cutting_stock, jobs, packing, tokens
from holdfast.llm.packing import PackingConfig
from tests.llm.corpus import (
    make_documents_df,
    reference_token_ids,
    generate_text,
    load_sample_rows,
)
from tests.samples import sample_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "It's  DON'T 'll\u00a0x y\x1cz 1234.5 ΟΔΟΣ İ e\u0301 \u0301 J\u030c 😀 日本語\x00",
    "before<|endoftext|>after <|ENDOFTEXT|>",
    "x" * 3_000,
    "Ärger, STRAßE!? Þÿ.) it's. end.'s a×b ",
]


def unpack_token_ids(packed_ids):
    return list(struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids))


def sequence_sizes(chunks):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    sizes = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == sizes[chunk.sequence_id]
        sizes[chunk.sequence_id] += chunk.length
    assert list(sizes) == list(range(len(sizes)))
    return list(sizes.values())


@pytest.mark.parametrize(
    "vocabulary",
    [tokens.WORD_BPE, tokens.Vocabulary("byte_bpe_50k.json", 50256, by_word=True)],
)
def test_token_ids_and_counts_match_reference_tokenizer(spark, vocabulary):
    tokenized_df = make_documents_df(
        spark, list(enumerate(EDGE_CASE_TEXTS * 2))
    ).select(
        "text",
        tokens.token_chunks("text", 7, vocabulary),
        tokens.token_count("text", vocabulary),
    )
    for text, chunks, count in tokenized_df.collect():
        assert unpack_token_ids(b"".join(chunks)) == reference_token_ids(
            text, vocabulary
        )
        assert count == len(reference_token_ids(text, vocabulary))


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("aZÉßÿ s't.,!$<|1\n\x01\u0301\u00a0İΣ") | st.text())
def test_per_word_tokenization_matches_reference_tokenizer(text):
    encoder = tokens._get_encoder(tokens.vocabulary_path(tokens.WORD_BPE.file), True)
    assert encoder.by_word
    assert (
        unpack_token_ids(encoder.encode(pa.array([text]))[0].as_py())
        == reference_token_ids(text)[:-1]
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 100), st.integers(1, 10**10), max_size=12))
def test_plan_meets_demand_exactly_within_capacity(histogram):
    planned_counts = Counter()
    for chunk_counts, repetitions in cutting_stock.plan_patterns(histogram, 100):
        assert (
            repetitions > 0
            and sum(length * count for length, count in chunk_counts.items()) <= 100
        )
        planned_counts.update(
            {length: count * repetitions for length, count in chunk_counts.items()}
        )
    assert planned_counts == histogram


def test_column_generation_is_optimal_on_first_fit_decreasing_worst_case():
    plan = cutting_stock.plan_patterns({51: 600, 27: 600, 26: 600, 23: 1200}, 100)
    assert sum(pattern.runs for pattern in plan) == 900


def test_lp_relaxation_reaches_known_optimum():
    lengths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, repetitions = cutting_stock.solve_lp_relaxation(lengths, demand, 100)
    assert repetitions.sum() == pytest.approx(452.25)
    assert repetitions @ patterns == pytest.approx(demand)


def test_sequences_contain_every_input_token_exactly_once(spark, many_partitions):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(40))])
    )
    rows += [(None, "no id"), *[(99, "a repeated row")] * 20]
    packed_df = packing.pack(make_documents_df(spark, rows), PackingConfig(length=64))
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 64, pad_id=9).collect()
    }

    actual = Counter()
    for chunk in chunks:
        ids = unpack_token_ids(sequences[chunk.sequence_id].ids)[chunk.offset :][
            : chunk.length
        ]
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, chunk.start)
        )
    expected = [(doc_id, reference_token_ids(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in expected
        for indexed_token in enumerate(ids)
    )
    for sequence_id, size in enumerate(sequence_sizes(chunks)):
        padding = 0 if size.bit_count() == 1 else 64 - size
        assert (
            size <= 64
            and unpack_token_ids(sequences[sequence_id].ids)[size:] == [9] * padding
        )


def test_splits_poorly_fitting_documents_into_smaller_chunks(spark):
    packed_df = packing.pack(
        make_documents_df(spark, [(doc_id, "a " * 34) for doc_id in range(64)]),
        PackingConfig(64),
    )
    assert len(sequence_sizes(packed_df.collect())) <= 36


def test_job_packs_sample_efficiently_without_unnecessary_splits(spark):
    token_ids_by_doc = {
        row["doc_id"]: reference_token_ids(row["text"])
        for row in load_sample_rows("documents")
    }
    chunks = jobs.pack_documents(spark, sample_dir()).collect()
    for chunk in chunks:
        expected_ids = token_ids_by_doc[chunk.doc_id][chunk.start :][:4096]
        assert chunk.ids_crc32 == zlib.crc32(
            struct.pack(f"<{chunk.length}I", *expected_ids)
        )
    sizes = sequence_sizes(chunks)
    assert max(sizes) <= 4096
    assert (
        sum(map(len, token_ids_by_doc.values()))
        == sum(sizes)
        > 0.97 * 4096 * len(sizes)
    )


def test_empty_input_returns_no_chunks(spark):
    assert packing.pack(make_documents_df(spark, [])).isEmpty()
