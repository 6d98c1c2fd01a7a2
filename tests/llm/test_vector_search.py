"""Tests for top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from holdfast.llm import inner_products, jobs, sql, vector_search
from holdfast.llm.vector_search import SearchConfig
from holdfast.operators.reshape import create_local_dataframe
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import load_sample_rows, with_conflicting_columns
from tests.samples import write_tables


def table(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        ranked_ids = [
            vec_id
            for vec_id in np.lexsort((np.arange(len(vectors)), -scores)).tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, int(scores[vec_id]))
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def generate_scaled_vectors(n_rows, n_dims):
    rng = np.random.default_rng(1)
    scales = rng.lognormal(size=(n_rows, 1)) * 0.8 ** np.arange(n_dims)
    return np.floor(20 * scales * rng.normal(size=(n_rows, n_dims))).astype(np.int64)


def test_job_matches_reference_sql_with_invalid_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [None] + [9.0] * 63,
        [math.nan] + [9.0] * 63,
        [-math.inf] * 64,
        [0.0] * 64,
    ]
    rows = [
        {"vec_id": 1_000 + 50 * i, "embedding": vector}
        for i, vector in enumerate(invalid_vectors)
    ]
    data_dir = write_tables(tmp_path, embeddings=load_sample_rows("embeddings") + rows)
    assert_matches_sql(
        jobs.nearest_vectors(spark, data_dir), sql.NEAREST_VECTORS, data_dir
    )


def test_top_k_matches_brute_force_with_ties_across_blocks_and_groups(
    spark, many_partitions
):
    vectors = generate_scaled_vectors(600, 8)
    vectors[::3], vectors[7] = vectors[np.abs(vectors).sum(axis=1).argmax()], 0
    vectors_df = table(spark, enumerate(vectors.tolist()))
    hits_df = vector_search.top_k(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, SearchConfig(4, 8 * 40, 30)
    )
    assert_rows_equal(hits_df, brute_force_top_k(vectors, range(0, 600, 7), 4))


def test_top_k_handles_short_vectors_duplicates_large_values_and_null_ids(spark):
    rows = [
        (1, [2, 3]),
        (1, [2, 3]),
        (2, [5]),
        (2, [5]),
        (3, []),
        (4, [2 * 10**9 + 1, 0, 7]),
    ]
    vectors_df = table(spark, [*rows, (None, [9, 9]), (5, [2**62])])
    assert_rows_equal(
        vector_search.top_k(vectors_df.filter("vec_id = 1"), vectors_df),
        [(1, 1, 4, 4 * 10**9 + 2), (1, 2, 2, 10), (1, 3, 2, 10), (1, 4, 3, 0)],
    )


@pytest.mark.parametrize("queries", [[], [(1, [1])]])
def test_empty_collection_returns_no_hits(spark, queries):
    assert vector_search.top_k(table(spark, queries), table(spark, [])).isEmpty()


@pytest.mark.parametrize("with_copies", [False, True])
def test_bounds_prune_nearly_all_exact_inner_products(monkeypatch, with_copies):
    product_counts = []
    original_exact_products = inner_products._exact_products

    def exact_products_spy(left, rows, right, columns):
        product_counts.append(len(rows))
        return original_exact_products(left, rows, right, columns)

    monkeypatch.setattr(inner_products, "_exact_products", exact_products_spy)
    vectors = generate_scaled_vectors(20_000, 16)
    if with_copies:
        vectors[::3] = vectors[np.abs(vectors).sum(axis=1).argmax()]
    block = inner_products.rotate(
        np.arange(20_000), vectors, inner_products.fit_rotation(vectors)
    )
    score_thresholds = np.full(50, inner_products.NO_SCORE)
    ids, _ = inner_products.top_k_inner_products(
        block.take(slice(50)), score_thresholds, block, 5
    )
    assert ids.ravel().tolist() == [
        hit[2] for hit in brute_force_top_k(vectors, range(50), 5)
    ]
    assert sum(product_counts) < 0.02 * 50 * 20_000
