"""Tests for cleaning, target detection and feature tables on synthetic extracts."""

import numpy as np
import pytest

from holdfast import execution
from holdfast.errors import SchemaError
from holdfast.operators import cleaning, correlation, features, profiling
from holdfast.operators.reshape import create_local_dataframe
from holdfast.plans import inspection, preparation
from holdfast.settings import BoostingConfig
from holdfast.sources.schemas import normalise_columns
from holdfast.sources.workspace import Workspace
from holdfast.steps import prepare
from tests.comparison import assert_rows_equal
from tests.samples import make_customer, write_tables

NARROW_SCHEMA = (
    "cust_key bigint, tenure int, totalcharges string, contract string, gender string"
)
STUMP_BOOSTING = BoostingConfig(trees=1, depth=1, learning_rate=1.0, min_leaf_rows=1)


@pytest.mark.parametrize("inline_limit", [cleaning.MAX_INLINE_CATEGORIES, 1])
def test_rules_impute_and_encode_new_rows_inline_or_by_join(
    spark, monkeypatch, inline_limit
):
    monkeypatch.setattr(cleaning, "MAX_INLINE_CATEGORIES", inline_limit)
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", inline_limit)
    train_rows = [(1, 1, None, "c", None)] * 5 + [
        (2, 4, "n/a", "b", " "),
        (3, None, None, "a", ""),
    ]
    train_rows += [(4, None, None, "b", None), (5, None, None, "c", None)]
    rules = cleaning.CleaningRules.learn(
        create_local_dataframe(spark, train_rows, NARROW_SCHEMA)
    )

    new_rows = [
        (6, None, "x", "\t", None),
        (7, 9, "1.5", "B", "Male"),
        (8, 9, None, "a", None),
    ]
    assert_rows_equal(
        rules.apply(create_local_dataframe(spark, new_rows, NARROW_SCHEMA)),
        [
            (6, 2.5, None, ["contract_b"], 0),
            (7, 9.0, 1.5, [], 2),
            (8, 9.0, None, [], 0),
        ],
    )


@pytest.mark.parametrize(
    "n", [cleaning.MAX_MAPPED_CATEGORIES, cleaning.MAX_MAPPED_CATEGORIES + 1]
)
def test_indicator_names_are_built_per_row_only_for_high_cardinality(spark, capsys, n):
    rows = [(key, 1, "1", f"c{key:03}", None) for key in range(n + 1)]
    rules = cleaning.CleaningRules.learn(
        create_local_dataframe(spark, rows[:n], NARROW_SCHEMA)
    )
    clean_df = rules.apply(
        execution.materialize(create_local_dataframe(spark, rows, NARROW_SCHEMA))
    )
    expected = [
        (key, [f"contract_c{key:03}"] * (0 < key < n), key // n) for key in range(n + 1)
    ]
    assert_rows_equal(clean_df.select("cust_key", "indicators", "n_unseen"), expected)
    clean_df.explain("formatted")
    assert ("concat(" in capsys.readouterr().out) == (
        n > cleaning.MAX_MAPPED_CATEGORIES
    )


def test_clean_table_is_stored_with_all_indicators_and_rules(spark, tmp_path):
    contracts = ["Monthly", "Two year", "two year", "v2.1"]
    extract = [
        make_customer(key, contract=contract) for key, contract in enumerate(contracts)
    ]
    workspace = Workspace(spark, tmp_path / "out")
    preparation.clean_customers(
        spark, write_tables(tmp_path, subscribers=extract), workspace.root
    )

    assert_rows_equal(
        workspace.read(prepare.CLEAN_TABLE).select("cust_key", "indicators"),
        [
            (0, []),
            (1, ["contract_Two year"]),
            (2, ["contract_two year"]),
            (3, ["contract_v2.1"]),
        ],
    )
    categories_df = prepare.load_rules(
        spark, workspace.path(prepare.CLEAN_TABLE)
    ).categories
    contracts_df = categories_df.filter("column_name = 'contract'")
    assert_rows_equal(
        contracts_df, [("contract", contract, 1) for contract in contracts]
    )
    for report in ("columns", "summary", "correlations"):
        assert workspace.is_complete(f"inspection/{report}")


@pytest.mark.parametrize(
    ("distinct_counts", "target"),
    [
        ({"churn": 9, "Churn": 9}, "Churn"),
        ({"Churn Value": 2, "Churn_Yes": 2}, "Churn_Yes"),
        (
            {"Churn Score": 80, "Churn yes": 3, "Churn Value": 2, "Churn Label": 2},
            "Churn Value",
        ),
        ({"tenure": 2, "Churn Score": 80}, None),
    ],
)
def test_raw_target_is_inferred_from_name_and_cardinality(distinct_counts, target):
    assert profiling.infer_target_column(distinct_counts) == target


def test_first_binary_churn_column_is_used_as_label(spark):
    schema = "churn_score int, churn_why string, churn_yes string"
    df = create_local_dataframe(spark, [(7, "moved", "1.0"), (0, None, "0")], schema)
    assert features.find_target_column(df) == "churn_yes"
    assert_rows_equal(df.select(features.encode_label("churn_yes")), [(1,), (0,)])


def test_missing_target_warns_in_report_and_raises_in_feature_table(
    spark, tmp_path, caplog
):
    extract = [
        make_customer(key, churn_score=key, churn_reason=f"reason {key}")
        for key in range(3)
    ]
    input_dir = write_tables(tmp_path, without=("churn",), subscribers=extract)
    assert inspection.structure_report(spark, input_dir).filter("is_target").isEmpty()
    assert "No churn target" in caplog.text
    with pytest.raises(SchemaError, match="No churn target"):
        preparation.feature_table(spark, input_dir)


def test_normalise_columns_rejects_name_collisions(spark):
    df = create_local_dataframe(spark, [], "`Monthly Charges` int, monthly_charges int")
    with pytest.raises(SchemaError, match="monthly_charges"):
        normalise_columns(df)


def test_wide_correlations_match_dense_correlation_matrix(spark):
    values = np.random.default_rng(1).random((40, 5))
    values[:, 2:] = values[:, 2:] < values[:, :1]
    rows = [
        (x, y, [n for n, f in zip("cde", flags) if f])
        for x, y, *flags in values.tolist()
    ]
    df = create_local_dataframe(
        spark, rows, "a double, b double, indicators array<string>"
    )
    corr_matrix = np.corrcoef(values.T)
    expected = [
        ("abcde"[i], "abcde"[j], corr_matrix[i, j]) for j in range(5) for i in range(j)
    ]
    assert_rows_equal(correlation.wide_correlations(df, ["a", "b"]), expected)


def test_correlation_is_undefined_for_constant_and_all_null_columns(spark):
    df = create_local_dataframe(
        spark,
        [(1e9 + n, 70.35, None, ["late"] * (n > 0)) for n in range(3)],
        "rising double, flat double, void double, indicators array<string>",
    )
    numeric_cols = ["rising", "flat", "void"]
    pairwise_df = correlation.pairwise_correlations(df, numeric_cols)
    assert pairwise_df.count() == 9
    assert_rows_equal(pairwise_df.dropna(), [("rising", "rising", 3, 1.0)])
    wide_df = correlation.wide_correlations(df, numeric_cols)
    assert wide_df.count() == 6
    assert_rows_equal(wide_df.dropna(), [("late", "rising", 0.75**0.5)])
