"""Deduplication that finds duplicates using only key columns to avoid shuffling document text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, struct

from holdfast.execution import materialize
from holdfast.operators.joins import join_lookup_table, get_unused_column_name


def member_key(id_col: str, **tiebreakers: Column) -> Column:
    """Build a struct key that distinguishes rows within a group and sorts by id, nulls last."""
    tiebreaker_cols = (expr.alias(name) for name, expr in tiebreakers.items())
    return struct(
        isnull(id_col).alias("no_id"), col(id_col).alias("id"), *tiebreaker_cols
    )


def find_duplicates(members_df: DataFrame) -> DataFrame:
    """Return the ``member`` keys that have duplicate rows to remove.

    Each ``group`` retains one row with its smallest key, which is flagged by ``stays``.
    ``surplus`` is the number of rows to drop for each key.
    """
    groups_df = members_df.groupBy("group").agg(
        F.min("member").alias("first"), count("*").alias("n")
    )
    canonical_df = materialize(groups_df.filter("n > 1").drop("n"))
    candidates_df = join_lookup_table(
        members_df, canonical_df, {"group": col("group")}, "inner"
    )
    is_canonical = bool_or(col("member") == col("first"))
    keys_df = candidates_df.groupBy("member").agg(
        is_canonical.alias("stays"),
        (count("*") - is_canonical.cast("long")).alias("surplus"),
    )
    return materialize(keys_df.filter("surplus > 0"))


def remove_duplicates(
    df: DataFrame, key_expr: Column, duplicates_df: DataFrame
) -> DataFrame:
    """Drop the duplicate rows identified by ``find_duplicates``."""
    key_col = get_unused_column_name("_member", df)
    keep_col = get_unused_column_name("_stays", df)
    flags_df = duplicates_df.select("member", col("stays").alias(keep_col))
    flagged_df = join_lookup_table(df, flags_df, {"member": key_expr})
    deduped_df = flagged_df.filter(isnull(keep_col))
    if not duplicates_df.filter("stays").isEmpty():
        canonical_df = flagged_df.filter(col(keep_col)).withColumn(key_col, key_expr)
        deduped_df = deduped_df.union(
            canonical_df.dropDuplicates([key_col]).drop(key_col)
        )
    return deduped_df.drop(keep_col)
