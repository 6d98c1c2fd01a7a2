"""Compare distributed ranks, running totals and quantiles with local reference implementations."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import asc, col, desc

from holdfast import execution
from holdfast.operators import profiling
from holdfast.operators.ordering import with_rank, select_top_features
from holdfast.operators.reshape import create_local_dataframe
from tests.comparison import assert_rows_equal

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "team string, key bigint, score double, amount bigint"


def make_skewed_rows():
    """Return rows skewed towards one team and score, including a null team and a single-row team."""
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot"] * 5 + ["cold", None]),
            key,
            max(0.6, rng.random()),
            key % 7 - 2,
        )
        for key in range(600)
    ]
    return [*rows, ("alone", 600, 0.1, 5)]


def expected_ranking(rows):
    for team in {row[0] for row in rows}:
        team_rows = sorted(
            (row for row in rows if row[0] == team), key=lambda r: (-r[2], r[1])
        )
        running_totals = list(accumulate(row[3] for row in team_rows))
        next_keys = [*((row[1],) for row in team_rows[1:]), None]
        for index, row in enumerate(team_rows):
            yield (
                *row,
                index + 1,
                len(team_rows),
                running_totals[index],
                running_totals[-1],
                next_keys[index],
            )


def rank(spark, rows, **options):
    order_by = [desc("score"), asc("key")]
    return with_rank(
        create_local_dataframe(spark, rows, SCHEMA),
        ["team"],
        order_by,
        ["amount"],
        ["key"],
        **options,
    )


@pytest.mark.parametrize("broadcast_limit", [execution.MAX_BROADCAST_ROWS, 0])
def test_ranking_matches_local_sort(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", broadcast_limit)
    assert_rows_equal(
        rank(spark, make_skewed_rows()), expected_ranking(make_skewed_rows())
    )


def test_single_partition_ranking_matches_local_sort(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranked_df = rank(spark, make_skewed_rows())
    assert ranked_df.rdd.getNumPartitions() == 1
    assert_rows_equal(ranked_df, expected_ranking(make_skewed_rows()))


def test_top_n_filter_preserves_group_totals(spark):
    top_df = rank(spark, make_skewed_rows(), head=col("rank") <= 100).drop("next")
    assert_rows_equal(
        top_df,
        [row[:-1] for row in expected_ranking(make_skewed_rows()) if row[4] <= 100],
    )


def test_group_with_tied_scores_is_distributed_across_partitions(spark):
    ranked_df = rank(spark, [("hot", key, 0.5, 1) for key in range(800)])
    partition_sizes = ranked_df.rdd.glom().map(len).collect()
    assert max(partition_sizes) < 800 / 2


def test_ranking_handles_empty_input(spark):
    assert rank(spark, []).collect() == []


def test_summary_statistics_match_numpy(spark):
    values = np.round(np.random.default_rng(3).exponential(40, 1_002))
    df = create_local_dataframe(
        spark,
        [(value, 0.1, None, 7 if n == 0 else None) for n, value in enumerate(values)],
        "skewed double, constant double, absent double, single int",
    )
    quartiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist()
    assert_rows_equal(
        profiling.describe(df, df.columns),
        [
            ("skewed", 1_002, values.mean(), values.std(ddof=1), *quartiles),
            ("constant", 1_002, 0.1, 0.0, *[0.1] * 5),
            ("absent", 0, *[None] * 7),
            ("single", 1, 7.0, None, *[7.0] * 5),
        ],
    )


def test_top_features_break_ties_by_name(spark):
    rows = [("b", 1.0), ("z", 2.0), ("a", 1.0), ("Z", 1.0)]
    top_df = select_top_features(
        create_local_dataframe(spark, rows, "feature string, gain double"), "gain", 3
    )
    assert_rows_equal(top_df, [(1, "z", 2.0), (2, "Z", 1.0), (3, "a", 1.0)])
