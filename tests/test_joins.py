"""Tests for lookup joins, with and without broadcasting."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from holdfast import execution
from holdfast.operators.joins import join_lookup_table
from holdfast.operators.reshape import create_local_dataframe
from tests.comparison import assert_rows_equal


@pytest.fixture
def no_broadcasts(spark, monkeypatch, many_partitions):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_skewed_join_key_is_distributed_across_partitions_without_losing_matches(
    spark, no_broadcasts
):
    df = spark.range(6_000, numPartitions=8).withColumn("name", lit("replaced"))
    lookup_df = create_local_dataframe(
        spark, [(None, "a"), (None, "b"), (3, "c")], "key bigint, name string"
    )
    joined_df = join_lookup_table(
        df, lookup_df, {"key": when(col("id") < 10, col("id"))}
    )
    counts_df = joined_df.groupBy("name").count()
    assert_rows_equal(counts_df, [("a", 5_990), ("b", 5_990), ("c", 1), (None, 9)])
    partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < 6_000


def test_long_strings_exceed_broadcast_size_limit(spark, monkeypatch):
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 1_000)
    schema = "n int, text string, more array<string>"
    assert execution.is_broadcastable(
        create_local_dataframe(spark, [(1, None, None)], schema)
    )
    assert not execution.is_broadcastable(
        create_local_dataframe(spark, [(1, "x" * 600, ["x" * 600])], schema)
    )
