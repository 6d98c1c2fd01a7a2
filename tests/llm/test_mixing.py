"""Tests for hierarchical token budget allocation and document sampling."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast import cli
from holdfast.errors import ConfigurationError
from holdfast.llm import jobs, mixing
from holdfast.llm.mixing import MixtureConfig
from holdfast.operators.reshape import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.samples import sample_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, size int"
UNIFORM_RECIPE = MixtureConfig(
    {"lang": {}, "source": {}}, total_tokens=900, max_epochs=2.5
)


def compute_budgets(spark, available_tokens, config):
    rows = [(path.split("/"), n_tokens) for path, n_tokens in available_tokens.items()]
    supply_df = create_local_dataframe(spark, rows, "path array<string>, supply bigint")
    return {
        "/".join(row.path): row.budget
        for row in mixing.allocate_leaf_budgets(supply_df, config).collect()
    }


def run_mix(spark, rows, config, num_partitions=1):
    docs_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA).repartition(num_partitions)
    )
    return mixing.mix(docs_df, col("size"), config).collect()


def test_unused_budget_is_reallocated_to_siblings_before_ancestors(spark):
    available_tokens = {
        "web/en/small": 50,
        "web/en/large": 5_000,
        "web/de/only": 5_000,
        "books/en/first": 10,
        "books/en/second": 20,
        "books/de/only": 5_000,
        "papers/en/only": 40,
        "spam/en/only": 5_000,
    }
    domain_weights = {"web": 2, "books": 1, "papers": 1, "spam": 0}
    config = MixtureConfig(
        {"domain": domain_weights, "lang": {"web/en": 3}, "source": {}},
        total_tokens=1_240,
    )
    assert compute_budgets(spark, available_tokens, config) == {
        "web/en/small": 50,
        "web/en/large": 550,
        "web/de/only": 200,
        "books/en/first": 10,
        "books/en/second": 20,
        "books/de/only": 370,
        "papers/en/only": 40,
    }


@pytest.mark.parametrize(
    ("total", "expected"), [(100, [33, 33, 34]), (10**12, [75, 75, 75])]
)
def test_integer_budgets_sum_to_total_unless_capped_by_max_epochs(
    spark, total, expected
):
    config = MixtureConfig({"source": {}}, total_tokens=total, max_epochs=1.5)
    assert (
        sorted(compute_budgets(spark, dict.fromkeys("abc", 50), config).values())
        == expected
    )


def test_leaves_sample_full_epochs_then_seeded_partial_epoch(spark, many_partitions):
    rows = [(i, f"text {i}", "en", "crowded", 1 + i % 9) for i in range(600)]
    rows += [(600 + i, "same", "de", "scarce", 10) for i in range(12)]
    rows += [(700 + i, None, None, None, 7) for i in range(30)]
    sampled_rows = run_mix(spark, rows, UNIFORM_RECIPE)

    tokens_by_lang = Counter()
    epochs_by_doc = defaultdict(list)
    for row in sampled_rows:
        tokens_by_lang[row.lang] += row.n_tokens
        epochs_by_doc[row.doc_id].append(row.epoch)
    assert {row.leaf_budget for row in sampled_rows} == {300}
    assert (
        300 <= tokens_by_lang["en"] < 309
        and tokens_by_lang["de"] == 300
        and tokens_by_lang[None] == 301
    )
    assert all(
        sorted(epochs) == list(range(len(epochs))) for epochs in epochs_by_doc.values()
    )
    assert Counter(len(epochs_by_doc[600 + i]) for i in range(12)) == {2: 6, 3: 6}
    assert {row.rank for row in sampled_rows} == {"extra"}

    def get_english_ids(result):
        return {row.doc_id for row in result if row.lang == "en"}

    assert get_english_ids(
        run_mix(spark, rows[::-1], replace(UNIFORM_RECIPE, total_tokens=450), 3)
    ) < get_english_ids(sampled_rows)
    assert get_english_ids(
        run_mix(spark, rows, replace(UNIFORM_RECIPE, seed=7))
    ) != get_english_ids(sampled_rows)


@pytest.mark.parametrize("operator", [mixing.mix, mixing.reading_list])
def test_full_epoch_keeps_duplicates_and_rows_with_null_ids_or_counts(spark, operator):
    rows = [(1, "a", "en", "s", 5)] * 2 + [
        (None, "b", "en", "s", 5),
        (2, "", "en", "s", None),
    ]
    docs_df = with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    sampled_rows = operator(
        docs_df, col("size"), MixtureConfig({"source": {}})
    ).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in sampled_rows) == {
        (1, 5): 2,
        (None, 5): 1,
        (2, 0): 1,
    }


def test_cli_mixes_sample_data_with_default_weights(spark, tmp_path):
    output_path = str(tmp_path / "mixture")
    options = ["--recipe-total-tokens", "600000", "--save-as", output_path]
    assert (
        cli.main(
            ["mix_sources", sample_dir("sf0.01"), *options], cli.discover_jobs([jobs])
        )
        == 0
    )

    grouped_by_leaf = spark.read.parquet(output_path).groupBy(
        "domain", "lang", "source", "leaf_budget"
    )
    budget_by_domain = Counter()
    for leaf in grouped_by_leaf.agg(
        F.sum("n_tokens").alias("taken"), F.max("n_tokens")
    ).collect():
        assert leaf.leaf_budget <= leaf.taken < leaf.leaf_budget + leaf[-1]
        budget_by_domain[leaf.domain] += leaf.leaf_budget
    assert budget_by_domain == {"web": 300_000, "books": 180_000, "papers": 120_000}


def test_empty_input_returns_empty_mixture(spark):
    assert run_mix(spark, [], UNIFORM_RECIPE) == []


def test_negative_weight_raises_configuration_error():
    with pytest.raises(ConfigurationError, match="negative"):
        MixtureConfig({"source": {"a": -1}})
