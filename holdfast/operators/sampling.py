"""Random splits, samples and treatment groups.

Randomness comes from a seeded hash of the customer key, never from ``rand``. Results are
deterministic for any row order or file layout, and a retried task selects the same customers.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from holdfast.columns import KEY, LABEL
from holdfast.execution import broadcast_if_small
from holdfast.functions.numbers import decimal_fraction_of
from holdfast.settings import SAMPLE_SEED, SPLIT_SEED

SPLIT = "split_name"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

THREE_WAY_SPLIT = {TEST: 0.2, VALIDATION: 0.2}
TWO_WAY_SPLIT = {VALIDATION: 0.2}
TREATED_SHARE = 0.3

# Hashes are uniform, so their leading bits define buckets of roughly equal size.
BUCKET_BITS = 12


def _customer_hash(salt: str, seed: int) -> Column:
    """Return a uniform 64-bit hash per customer. ``salt`` keeps same-seed hashes independent."""
    return xxhash64(lit(f"{salt}:{seed}"), KEY)


def stratified_split(
    customers: DataFrame,
    fractions: Mapping[str, float],
    label: str = LABEL,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add ``split_name``, giving each holdout split its exact fraction of every label.

    The remaining customers go to train. Duplicate rows for a customer count once and stay in the
    same split. Hashes are counted per bucket, and only the buckets containing a split boundary
    are sorted to find the cutoffs. The full rows are then assigned by comparison with these
    cutoffs, without a shuffle.
    """
    key_hash = _customer_hash("split", seed).alias("draw")
    sort_key = struct(key_hash, KEY)
    bucket = shiftright(key_hash, 64 - BUCKET_BITS).alias("band")
    keys_df = customers.select(col(label).alias("_stratum"), KEY)
    sizes = (
        F.round(decimal_fraction_of(col("n_rows"), fraction)).cast("long")
        for fraction in fractions.values()
    )
    end_ranks = dict(zip(fractions, accumulate(sizes), strict=True))

    bucket_counts = (
        keys_df.distinct().groupBy(col("_stratum").alias("_of"), bucket).count()
    )
    boundary_buckets = broadcast_if_small(
        _find_boundary_buckets(bucket_counts, end_ranks.values())
    )
    join_condition = [col("_stratum").eqNullSafe(col("_of")), bucket == col("band")]
    rank_in_bucket = row_number().over(
        Window.partitionBy("_stratum", "band").orderBy(sort_key)
    )
    boundary_keys_df = keys_df.join(boundary_buckets, join_condition).distinct()
    ranked_df = boundary_keys_df.withColumn("rank", col("before") + rank_in_bucket)
    cutoffs = (
        F.max(when(col("rank") <= end, sort_key)).alias(name)
        for name, end in end_ranks.items()
    )
    cutoffs_df = ranked_df.groupBy("_stratum").agg(struct(*cutoffs).alias("_last"))

    split_exprs = (when(sort_key <= col("_last")[name], name) for name in fractions)
    joined_df = customers.join(
        broadcast_if_small(cutoffs_df), col(label).eqNullSafe(col("_stratum"))
    )
    return joined_df.withColumn(SPLIT, coalesce(*split_exprs, lit(TRAIN))).drop(
        "_stratum", "_last"
    )


def _find_boundary_buckets(
    bucket_counts: DataFrame, ranks: Iterable[Column]
) -> DataFrame:
    """Return each stratum's first bucket and the buckets containing the given ranks.

    Adds ``n_rows``, the stratum size, and ``before``, the customer count in preceding buckets.
    """
    window = Window.partitionBy("_of")
    count = col("count")
    offset = col("before")
    running_count = F.sum(count).over(window.orderBy("band"))
    offsets_df = bucket_counts.withColumns(
        {"before": running_count - count, "n_rows": F.sum(count).over(window)}
    )
    contains_rank = (
        least(rank, "n_rows").between(offset + 1, offset + count) for rank in ranks
    )
    return offsets_df.filter(array_contains(array(offset == 0, *contains_rank), True))


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows assigned to the given split."""
    return df.filter(col(SPLIT) == split_name)


def sample(
    customers: DataFrame, fraction: float, label: str = LABEL, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Take a stratified sample, rounding the size per label. Null labels form one stratum."""
    return filter_split(
        stratified_split(customers, {"sample": fraction}, label, seed), "sample"
    ).drop(SPLIT)


def with_treatment(
    customers: DataFrame, fraction: float = TREATED_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Normalise ``treatment`` to 0/1 if the column exists; otherwise assign it at random."""
    if "treatment" in customers.columns:
        is_treated = col("treatment") == 1
    else:
        is_treated = _customer_hash("treatment", seed) / 2.0**64 + 0.5 < fraction
    return customers.withColumn("treatment", when(is_treated, 1).otherwise(0))
