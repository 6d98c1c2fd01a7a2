"""Tests for stored tree models, comparing margins and SHAP values with brute-force results."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast.errors import MissingInputError, TooLargeError
from holdfast.operators import explanations, trees
from holdfast.plans import serving
from holdfast.sources.tables import read_table
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.samples import (
    make_leaf,
    make_payload,
    make_request,
    sample_dir,
    write_tables,
)

FEATURES = ["absent", "monthlycharges", "partner", "tenure", "totalcharges"]


def generate_random_tree(rng, depth, nodes=None):
    """Generate the nodes of a random tree that can split on the same feature repeatedly."""
    nodes = [] if nodes is None else nodes
    node = make_leaf(rng.uniform(-1, 1), rng.randint(1, 50))
    nodes.append(node)
    if depth:
        children = []
        for child_depth in (depth - 1, max(0, depth - rng.choice([1, 1, 1, 2]))):
            children.append(len(nodes))
            generate_random_tree(rng, child_depth, nodes)
        node.update(
            feature=rng.choice(FEATURES),
            threshold=float(rng.randint(0, 19)),
            missing_left=rng.random() < 0.5,
            left_child=children[0],
            right_child=children[1],
            leaf_value=None,
            cover=sum(nodes[child]["cover"] for child in children),
        )
    return nodes


def to_model_tree_rows(forest, model_name="churn"):
    return [
        {"tree_id": i, "model_name": model_name, "nodes": nodes}
        for i, nodes in enumerate(forest)
    ]


def test_margins_and_shap_match_brute_force_for_deep_trees_with_missing_values(
    spark, tmp_path
):
    rng = random.Random(4)
    forest = [generate_random_tree(rng, depth) for depth in (0, 1, 3, 8)]
    records = [
        {
            "record_id": key,
            "tenure": rng.choice([None, *range(20)]),
            "partner": rng.choice([None, 0, 1]),
            "monthlycharges": rng.choice([math.nan, -math.inf, 7.0, 12.5]),
            "totalcharges": rng.uniform(0, 20),
        }
        for key in range(40)
    ]
    input_dir = write_tables(
        tmp_path, model_trees=to_model_tree_rows(forest), feature_records=records
    )
    model = trees.load_models(read_table(spark, input_dir, "model_trees"), ["churn"])[
        "churn"
    ]
    features = [*FEATURES, "unused"]
    shap_df = explanations.with_shap_values(
        read_table(spark, input_dir, "feature_records"), model, features
    )

    for row in shap_df.collect():
        record = records[row.record_id]
        expected_shap = brute_force.shapley_values(forest, record)
        assert row.contributions == pytest.approx(
            [expected_shap.get(name, 0) for name in features]
        )
        assert row.margin == pytest.approx(
            sum(brute_force.expected_tree_value(t, record, features) for t in forest)
        )
        assert row.base_value + sum(row.contributions) == pytest.approx(row.margin)
        assert row.top_feature == max(
            expected_shap, key=lambda name: abs(expected_shap[name])
        )


def test_deployed_model_shap_values_match_brute_force(spark, tmp_path):
    all_trees, records = (
        pq.read_table(Path(sample_dir(), f"{name}.parquet")).to_pylist()
        for name in ("model_trees", "feature_records")
    )
    forest = [tree["nodes"] for tree in all_trees if tree["model_name"] == "baseline"]
    records = records[:25]
    input_dir = write_tables(
        tmp_path, model_trees=to_model_tree_rows(forest), feature_records=records
    )

    expected_shap = {
        r["record_id"]: brute_force.shapley_values(forest, r) for r in records
    }
    features = next(iter(expected_shap.values()))
    mean_abs_shap = {
        name: sum(abs(v[name]) for v in expected_shap.values()) / 25
        for name in features
    }
    top_features = list(
        enumerate(
            sorted(mean_abs_shap, key=lambda name: (-mean_abs_shap[name], name))[:5],
            start=1,
        )
    )
    assert_rows_equal(
        serving.explain_ranking(spark, input_dir, limit=5),
        [(name, rank, mean_abs_shap[name], 25) for rank, name in top_features],
    )
    assert_rows_equal(
        serving.explain_values(spark, input_dir, limit=5),
        [
            (key, name, rank, expected_shap[key][name])
            for key in expected_shap
            for rank, name in top_features
        ],
    )


def test_explain_requests_returns_top_contributions_by_magnitude(spark, tmp_path):
    forest = [generate_random_tree(random.Random(seed), 3) for seed in range(4)]
    payload = make_payload(
        tenure=4, MonthlyCharges="12.5", TotalCharges=9, Partner="Yes"
    )
    requests = [
        make_request(1, payload),
        make_request(1, payload),
        make_request(2, None),
    ]
    input_dir = write_tables(
        tmp_path, model_trees=to_model_tree_rows(forest), score_requests=requests
    )

    record = {"tenure": 4, "monthlycharges": 12.5, "totalcharges": 9, "partner": 1}
    expected_shap = brute_force.shapley_values(forest, record)
    top_contributions = sorted(expected_shap.items(), key=lambda item: -abs(item[1]))[
        :3
    ]
    assert_rows_equal(
        serving.explain_requests(spark, input_dir), [(1, "C-1", top_contributions)]
    )


def test_uplift_is_null_when_control_model_is_missing(spark, tmp_path):
    tree_rows = to_model_tree_rows([[make_leaf(0.0, 1)]]) + to_model_tree_rows(
        [[make_leaf(1.0, 1)]], "treated"
    )
    input_dir = write_tables(
        tmp_path, model_trees=tree_rows, feature_records=[{"record_id": 1}]
    )
    assert_rows_equal(serving.predict_with_uplift(spark, input_dir), [(1, 0.5, None)])


def test_serving_raises_when_churn_model_is_missing(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, model_trees=[], score_requests=[make_request(1, make_payload())]
    )
    with pytest.raises(MissingInputError, match="No stored model named churn"):
        serving.predict_risk(spark, input_dir)


def test_rejects_model_exceeding_max_nodes_setting(spark):
    limited_session = spark.newSession()
    limited_session.conf.set(trees.MAX_NODES_SETTING, 100)
    with pytest.raises(TooLargeError, match=trees.MAX_NODES_SETTING):
        trees.load_models(
            read_table(limited_session, sample_dir(), "model_trees"), ["churn"]
        )
