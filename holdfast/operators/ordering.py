"""Exact ranks and running totals within groups of any size.

A window over a whole group would process that group in a single task. Instead, rows are range
partitioned, each partition is ranked and summed independently, and a small table of partition
totals supplies the offsets. The ranges cover the full sort key, so the tie-breaker spreads skewed
values (such as a score shared by a third of all rows) across many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from holdfast.execution import broadcast_if_small, materialize

_PARTITION_ID = "_slice"
_POSITION = "_position"
_GLOBAL_GROUP = "_whole_table"


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sums: Sequence[str] = (),
    look_ahead: Sequence[str] = (),
    head: Column | None = None,
    in_slices: bool = False,
) -> DataFrame:
    """Add a 1-based ``rank`` in the given order and ``n_rows``, the size of the row's group.

    Args:
        df: The DataFrame to rank. It is materialized once, when this function is called.
        group_cols: Columns to group by. If empty, rows are ranked globally.
        order: Sort keys. They should break all ties, or tied rows are ranked arbitrarily.
        sums: For each column ``x``, add ``running_x``, its cumulative sum including the current
            row, and ``total_x``, its group total. The columns must not contain nulls.
        look_ahead: Add a struct ``next`` with these columns from the group's next row.
        head: A predicate on ``rank`` and ``n_rows`` that keeps the leading rows of each group.
        in_slices: Whether ``df`` is a filtered result of this function, called with sums and the
            same groups and order. It is then already range partitioned, so the shuffle is skipped.
    """
    if not group_cols:
        single_group_df = df.withColumn(_GLOBAL_GROUP, lit(True))
        global_df = with_rank(
            single_group_df, [_GLOBAL_GROUP], order, sums, look_ahead, head, in_slices
        )
        return global_df.drop(_GLOBAL_GROUP)

    keys = [*group_cols, *order]
    sorted_df = (
        df if in_slices else df.repartitionByRange(*keys)
    ).sortWithinPartitions(*keys)
    # Range bounds are sampled, so materialize to give both consumers the same partitions.
    partitioned_df = materialize(
        sorted_df.withColumns(
            {
                _PARTITION_ID: spark_partition_id(),
                _POSITION: monotonically_increasing_id(),
            }
        )
    )
    n_partitions = partitioned_df.rdd.getNumPartitions()
    if n_partitions > 1:
        context_df = broadcast_if_small(
            _build_partition_context(partitioned_df, group_cols, sums, look_ahead)
        )
        join_condition = [
            col(name).eqNullSafe(col(f"_of{name}"))
            for name in (_PARTITION_ID, *group_cols)
        ]
        enriched_df = partitioned_df.join(context_df, join_condition)
    else:
        enriched_df = partitioned_df.coalesce(1).withColumns(
            _build_single_partition_context(group_cols, sums)
        )
    ranked_df = enriched_df.withColumn("rank", col(_POSITION) + col("_rank_shift"))
    if head is not None:
        ranked_df = ranked_df.filter(head)
    if n_partitions > 1 and (sums or look_ahead):
        # Hashing the partition ID would put several partitions in one task and leave others empty.
        ranked_df = ranked_df.repartitionById(n_partitions, _PARTITION_ID)

    window = Window.partitionBy(_PARTITION_ID, *group_cols).orderBy(_POSITION)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added_cols: list[Column | str] = ["rank", "n_rows"]
    for name in sums:
        running_total = col(f"_before_{name}") + F.sum(name).over(running_window)
        added_cols += [running_total.alias(f"running_{name}"), f"total_{name}"]
    if look_ahead:
        next_row = lead(struct(*look_ahead)).over(window)
        added_cols.append(coalesce(next_row, col("_after_slice")).alias("next"))
    return ranked_df.select(*df.columns, *added_cols)


def _build_partition_context(
    df: DataFrame,
    group_cols: Sequence[str],
    sums: Sequence[str],
    look_ahead: Sequence[str],
) -> DataFrame:
    """Compute offsets, group totals and look-ahead values for each partition and group.

    The result has at most (number of partitions + number of groups) rows.
    """
    aggregates = [count("*").alias("_size"), F.min(_POSITION).alias("_start")]
    aggregates += [F.sum(name).alias(name) for name in sums]

    window = Window.partitionBy(*group_cols).orderBy(_PARTITION_ID)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(name: str) -> Column:
        return coalesce(F.sum(name).over(preceding_window), lit(0))

    context_cols = [
        col(name).alias(f"_of{name}") for name in (_PARTITION_ID, *group_cols)
    ]
    context_cols.append(
        (sum_preceding("_size") - col("_start") + 1).alias("_rank_shift")
    )
    context_cols.append(F.sum("_size").over(group_window).alias("n_rows"))
    for name in sums:
        context_cols.append(sum_preceding(name).alias(f"_before_{name}"))
        context_cols.append(F.sum(name).over(group_window).alias(f"total_{name}"))
    if look_ahead:
        aggregates += [
            min_by(name, _POSITION).alias(f"_first_{name}") for name in look_ahead
        ]
        first_row = struct(*(col(f"_first_{name}").alias(name) for name in look_ahead))
        context_cols.append(lead(first_row).over(window).alias("_after_slice"))
    return df.groupBy(_PARTITION_ID, *group_cols).agg(*aggregates).select(*context_cols)


def _build_single_partition_context(
    group_cols: Sequence[str], sums: Sequence[str]
) -> dict[str, Column]:
    """Build the ``_build_partition_context`` columns for a single partition, without a join."""
    group_window = Window.partitionBy(_PARTITION_ID, *group_cols)
    return {
        "_rank_shift": 1 - F.min(_POSITION).over(group_window),
        "n_rows": count("*").over(group_window),
        **{f"_before_{name}": lit(0) for name in sums},
        **{f"total_{name}": F.sum(name).over(group_window) for name in sums},
        "_after_slice": lit(None),
    }


def select_top_features(df: DataFrame, weight_col: str, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by weight with ``feature_rank``, breaking ties by name."""
    top_df = df.orderBy(desc(weight_col), "feature").limit(limit)
    entry = struct(
        (-col(weight_col)).alias("_descending"), "feature", struct("*").alias("row")
    )
    collected_df = top_df.agg(sort_array(collect_list(entry)).alias("places"))
    return collected_df.select(posexplode("places")).select(
        (col("pos") + 1).alias("feature_rank"), "col.row.*"
    )
