"""Tests for input tables, workspace storage and incrementally loaded tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from holdfast import execution
from holdfast.errors import ConfigurationError, MissingInputError, SchemaError
from holdfast.operators.reshape import create_local_dataframe
from holdfast.sources.merged_table import MIN_DEFERRED_PARTS, MergedTable
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace
from tests.comparison import assert_rows_equal
from tests.samples import sample_dir


def make_amounts_df(spark, *rows):
    return create_local_dataframe(spark, rows, "key string, amount bigint")


def open_totals_table(spark, table_dir, defer=False):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    return MergedTable(spark, str(table_dir), sum_by_key, defer)


def test_read_table_reports_missing_table_or_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="subscribers not found"):
        read_table(spark, str(tmp_path), "subscribers")
    with pytest.raises(SchemaError, match="lacks required columns: region, Churn"):
        read_table(
            spark, sample_dir(), "subscribers", required=["tenure", "region", "Churn"]
        )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        execution.ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_default_workspaces_are_distinct_and_under_checkpoint_dir(spark):
    roots = {Workspace(spark).root for _ in range(2)}
    assert len(roots) == 2
    assert all(
        root.startswith(execution.ensure_checkpoint_dir(spark)) for root in roots
    )


def test_spread_repartitions_only_large_inputs(spark):
    small_df = read_table(spark, sample_dir("sf0.001"), "score_requests")
    large_df = read_table(spark, sample_dir("sf0.1"), "score_requests")
    parallelism = spark.sparkContext.defaultParallelism
    assert execution.spread(small_df) is small_df
    assert parallelism < 4 or execution.spread(large_df).rdd.getNumPartitions() > 1


def test_rewrite_replaces_output_without_deleting_files(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    previous_df = workspace.write("totals", make_amounts_df(spark, ("a", 1)))
    (tmp_path / "totals" / "notes.txt").write_text("not written by a job")
    workspace.write("totals", make_amounts_df(spark, ("b", 2)))

    assert_rows_equal(workspace.read("totals"), [("b", 2)])
    assert_rows_equal(previous_df, [("a", 1)])
    assert (tmp_path / "totals" / "notes.txt").exists()


def test_failed_write_preserves_previous_output(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    df = make_amounts_df(spark, ("a", 1))
    failing_df = workspace.write("totals", df).withColumn(
        "key", raise_error("full").cast("string")
    )
    with pytest.raises(PySparkException, match="full"):
        workspace.write("totals", failing_df)
    assert_rows_equal(workspace.read("totals"), [("a", 1)])
    assert_rows_equal(
        workspace.write("totals", make_amounts_df(spark, ("b", 2))), [("b", 2)]
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [" ", "\t a ", '"', '\\"', "\\", "a\r\nb", "\r", "\n", "#", "a\x00b", "NaN"]
    rows = [(text, n) for n, text in enumerate([*texts, "é" * 10**5, None])] + [
        (None, None)
    ]
    df = create_local_dataframe(spark, rows, "text string, n int")
    assert_rows_equal(Workspace(spark, tmp_path).write_csv("export", df), rows)


def test_merge_is_idempotent_across_snapshots_and_reopening(spark, tmp_path):
    for load_id in range(5):
        df = make_amounts_df(spark, ("all", 1), (f"load {load_id}", load_id))
        assert open_totals_table(spark, tmp_path).merge(load_id, df)
        assert not open_totals_table(spark, tmp_path).merge(0, df)

    part_types = [path.name.split("-")[1] for path in sorted(tmp_path.iterdir())]
    assert {"snapshot", "changes"} == set(part_types[1:])
    expected = [("all", 5), *((f"load {load_id}", load_id) for load_id in range(5))]
    assert_rows_equal(open_totals_table(spark, tmp_path).read(), expected)


def test_uncommitted_load_is_ignored_and_can_be_retried(spark, tmp_path):
    open_totals_table(spark, tmp_path).merge("first", make_amounts_df(spark, ("a", 1)))
    open_totals_table(spark, tmp_path).merge(
        "second", make_amounts_df(spark, ("a", 10)), snapshot=True
    )
    next(Path(tmp_path).glob("*-second/_SUCCESS")).unlink()

    table = open_totals_table(spark, tmp_path)
    assert_rows_equal(table.read(), [("a", 1)])
    assert table.merge("second", make_amounts_df(spark, ("a", 10)))
    assert_rows_equal(table.read(), [("a", 11)])


def test_deferred_loads_are_merged_on_read_and_compacted_into_one_snapshot(
    spark, tmp_path
):
    for load_id in range(MIN_DEFERRED_PARTS + 2):
        df = make_amounts_df(spark, ("a", 1), ("a", 1), (None, 1))
        assert open_totals_table(spark, tmp_path, defer=True).merge(load_id, df)
        assert not open_totals_table(spark, tmp_path, defer=True).merge(0, df)
        assert_rows_equal(
            open_totals_table(spark, tmp_path).read(),
            [("a", 2 * load_id + 2), (None, load_id + 1)],
        )

    part_types = [path.name.split("-")[1] for path in sorted(tmp_path.iterdir())]
    assert part_types == [*["changes"] * MIN_DEFERRED_PARTS, "snapshot", "changes"]


def test_settle_compacts_only_large_changes_and_recovers_from_interruption(
    spark, tmp_path
):
    rows = [(f"key {n}", n) for n in range(5000)]
    table = open_totals_table(spark, tmp_path, defer=True)
    table.settle()
    table.merge("large", make_amounts_df(spark, *rows))
    table.settle()
    next(tmp_path.glob("*-snapshot-*/_SUCCESS")).unlink()

    table = open_totals_table(spark, tmp_path, defer=True)
    table.settle()
    table.merge("small", make_amounts_df(spark, ("key 0", 7)))
    table.settle()
    assert len(list(tmp_path.glob("*-snapshot-*/_SUCCESS"))) == 1
    assert_rows_equal(
        open_totals_table(spark, tmp_path).read(), [("key 0", 7), *rows[1:]]
    )


def test_read_before_first_load_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="Nothing has been loaded"):
        open_totals_table(spark, tmp_path).read()
