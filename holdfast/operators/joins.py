"""A lookup join that handles skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from holdfast.execution import is_broadcastable, get_shuffle_partitions

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
SALTED_KEYS = 1_000
MIN_SALTED_ROWS = 1_000


def get_unused_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of the DataFrames uses, ignoring case."""
    existing_cols = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_cols:
        name += "_"
    return name


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``lookup_df`` onto ``df``.

    A small lookup table is broadcast. Otherwise both sides are shuffled and hot keys are salted:
    their rows are spread across tasks, and the matching lookup rows are replicated for each salt.

    Args:
        df: The left side. Its columns are replaced by non-key lookup columns of the same name.
        lookup_df: Read more than once, so it should be materialized or cheap to compute.
        keys: Maps each key column of ``lookup_df`` to the expression on ``df`` that must equal it.
            The comparison is null-safe.
        how: ``left`` or ``inner``.
    """
    key_col = get_unused_column_name("_key", df, lookup_df)
    salt_col = get_unused_column_name("_salt", df, lookup_df)
    value_cols = [name for name in lookup_df.columns if name not in keys]
    join_key = struct(*(expr.alias(name) for name, expr in keys.items()))
    df = df.withColumn(key_col, join_key).drop(*value_cols)
    keyed_lookup_df = lookup_df.withColumn(key_col, struct(*keys)).drop(*keys)
    if is_broadcastable(lookup_df):
        return df.join(broadcast(keyed_lookup_df), key_col, how).drop(key_col)

    key_counts = (
        df.groupBy(xxhash64(key_col)).count().filter(col("count") >= MIN_SALTED_ROWS)
    )
    hot_key_hashes = [
        key_hash for key_hash, _ in key_counts.orderBy(desc("count")).take(SALTED_KEYS)
    ]
    n_salts = when(
        xxhash64(key_col).isin(hot_key_hashes), get_shuffle_partitions(df.sparkSession)
    )
    n_salts = n_salts.otherwise(1)
    salted_df = df.withColumn(salt_col, spark_partition_id() % n_salts)
    replicated_df = keyed_lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [key_col, salt_col], how).drop(
        key_col, salt_col
    )
