"""Tests for SimHash fingerprints, bit-sliced distances and grouping against naive implementations."""

import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from holdfast import execution
from holdfast.llm import bit_planes, components, jobs, simhash
from holdfast.llm.simhash import SimHashConfig
from holdfast.operators.reshape import create_local_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.corpus import make_documents_df, generate_text, load_sample_rows
from tests.samples import write_tables


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [sum(digest >> bit & 1 for digest in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def near(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def generate_clustered_fingerprints(n_rows, n_clusters, n_bit_flips):
    rng = np.random.default_rng(3)
    fingerprints = rng.choice(
        rng.integers(2**64, size=n_clusters, dtype=np.uint64), n_rows
    )
    for _ in range(n_bit_flips):
        fingerprints ^= np.uint64(1) << rng.integers(64, size=n_rows, dtype=np.uint64)
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 30])
def test_bit_sliced_hamming_search_matches_brute_force(radius, monkeypatch):
    monkeypatch.setattr(bit_planes, "COMPARISONS_AT_ONCE", 200)
    fingerprints = generate_clustered_fingerprints(300, 4, radius // 2 + 1)
    bucket_ends = np.repeat([1, 64, 70, 300], [1, 63, 6, 230])
    pair_batches = bit_planes.find_near_pairs(fingerprints, bucket_ends, radius)
    actual = [pair for a, b in pair_batches for pair in zip(a, b, strict=True)]
    candidate_pairs = [(i, j) for i in range(300) for j in range(i + 1, bucket_ends[i])]
    expected = [
        (i, j)
        for i, j in candidate_pairs
        if int(fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert actual == expected and expected


@pytest.mark.parametrize(
    ("n_rows", "n_tables"), [(10**6, 5), (10**8, 15), (3 * 10**10, 35)]
)
def test_any_four_bit_flips_leave_at_least_one_table_key_unchanged(n_rows, n_tables):
    masks = simhash.table_masks(n_rows, 4)
    assert len(masks) == n_tables
    for bits in combinations(range(14), 4):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_job_groups_match_all_pairs_comparison(spark, tmp_path):
    long_text = generate_text(40_000, 1)
    edge_cases = [None, "", " \n", "ONE", "one\t", "É a", "é a", "a\u00a0b c"]
    edge_cases += [long_text, long_text + " x"]
    rows = load_sample_rows("documents") + [
        {"doc_id": -i, "text": text} for i, text in enumerate(edge_cases, 1)
    ]
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    groups = reference_connected_components(
        fingerprints.values(), near(set(fingerprints.values()), 4)
    )
    assert_rows_equal(
        jobs.near_duplicates(spark, write_tables(tmp_path, documents=rows)),
        [
            (
                doc_id,
                f"{fingerprints[doc_id]:016x}",
                min(
                    other_id
                    for other_id in fingerprints
                    if fingerprints[other_id] in groups[fingerprints[doc_id]]
                ),
            )
            for doc_id in fingerprints
        ],
    )


def test_splitting_skewed_buckets_preserves_connected_components(
    spark, many_partitions
):
    fingerprints = set(
        generate_clustered_fingerprints(900, 3, 3).view(np.int64).tolist()
    )
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    try:
        edges = simhash.build_spanning_edges(
            fingerprints_df, SimHashConfig(part_rows=40)
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near(fingerprints, 4))


def test_finds_all_edges_in_skewed_bucket_of_mostly_unrelated_fingerprints(
    spark, monkeypatch
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 0)
    key_mask = np.uint64(simhash.table_masks(400, 4)[0])
    unrelated = (
        np.random.default_rng(5).integers(2**64, size=300, dtype=np.uint64) & ~key_mask
    )
    # These pairs differ in all other bands, so they collide only in the skewed bucket.
    fingerprints = set(
        np.append(unrelated, unrelated[:50] ^ np.uint64(0b11110))
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = simhash.build_spanning_edges(
        fingerprints_df, SimHashConfig(part_rows=40)
    ).collect()
    assert len(edges) == 50 and set(map(frozenset, edges)) == set(
        map(frozenset, near(fingerprints, 4))
    )


def test_large_near_duplicate_cluster_avoids_quadratic_work(spark, monkeypatch):
    searched_row_counts = []
    original_search = simhash._search

    def search_spy(cells_df, *args):
        searched_row_counts.append(cells_df.count())
        return original_search(cells_df, *args)

    monkeypatch.setattr(simhash, "_search", search_spy)
    fingerprints = set(
        generate_clustered_fingerprints(8_000, 1, 3).view(np.int64).tolist()
    )
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges_df = simhash.build_spanning_edges(
        fingerprints_df, SimHashConfig(part_rows=64)
    )
    roots = dict(components.connected_components(edges_df).collect())
    assert set(roots) == fingerprints and len(set(roots.values())) == 1
    assert sum(searched_row_counts) < 2 * len(fingerprints) * len(
        simhash.table_masks(len(fingerprints), 4)
    )


def test_connected_components_handles_path_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(150)] + [(500, n) for n in range(400, 500)]
    edges += [(-1, -1), (900, 901), (901, 900)]
    edges_df = create_local_dataframe(spark, edges, "a bigint, b bigint")
    roots = dict(components.connected_components(edges_df, links_per_task=40).collect())
    for node, component in reference_connected_components(
        {node for edge in edges for node in edge}, edges
    ).items():
        assert {roots[member] for member in component} == {roots[node]} <= component


def test_deduplication_keeps_one_row_per_group_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 0)
    text = generate_text(2_000, 1)
    other_text = generate_text(50, 2)
    rows = [
        (5, text),
        (3, text + " more"),
        (None, text),
        *[(7, other_text)] * 3,
        (None, "alone"),
    ]
    docs_df = make_documents_df(spark, [*rows, (8, None), (9, "")])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, text + " more"), (7, other_text), (None, "alone"), (8, None)]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
