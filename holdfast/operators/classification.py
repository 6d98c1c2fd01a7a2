"""Binary classification metrics for churn scores.

``scores`` has one row per group and customer, with ``cust_key``, a ``score`` between 0 and 1 and
an outcome ``y`` of 0 or 1. The groups are usually the models.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from holdfast.columns import KEY, MODEL
from holdfast.execution import broadcast_if_small, materialize
from holdfast.functions.numbers import ratio_or_zero, floor_fraction_of
from holdfast.operators.ordering import with_rank

# Clip scores this far from 0 and 1 so that a confident wrong prediction has a finite log loss.
LOG_LOSS_CLIP = sys.float_info.epsilon

AUC_BINS = 4096


def filter_valid_scores(score_log: DataFrame, need_outcome: bool = False) -> DataFrame:
    """Drop invalid and duplicate scores, and optionally rows without a known outcome."""
    valid_scores = score_log.filter(col("score").between(0, 1))
    if need_outcome:
        valid_scores = valid_scores.filter(col("y").isin(0, 1))
    # Duplicates share a score. Including it lets later score filters push down below the shuffle.
    return valid_scores.dropDuplicates([MODEL, KEY, "score"])


def descending_risk_order() -> list[Column]:
    """Return the contact order: highest score first, with the key as a deterministic tiebreaker."""
    return [desc("score"), asc(KEY)]


def score_levels(scores: DataFrame, outcomes: bool = False) -> DataFrame:
    """Rank each model's distinct scores (levels), highest first, with their row count as ``size``.

    Adds ``running_size`` and ``total_size``, and the same for ``positives`` if ``outcomes`` is set.
    Only the aggregated levels are sorted, not the customer rows.
    """
    counts = {"size": count("*")} | ({"positives": F.sum("y")} if outcomes else {})
    levels = scores.groupBy(MODEL, "score").agg(
        *(n.alias(name) for name, n in counts.items())
    )
    return with_rank(materialize(levels), [MODEL], [desc("score")], sums=list(counts))


def count_in_top_k(k: Column) -> Column:
    """Count the customers at a score level who rank in the model's top ``k``."""
    n_above = col("running_size") - col("size")
    return greatest(least(k - n_above, col("size")), lit(0))


def count_in_top_fraction(fraction: float) -> Column:
    """Count the customers at a score level who rank in the model's top ``fraction``."""
    return count_in_top_k(floor_fraction_of(col("total_size"), fraction))


def score_levels_with_top_counts(scores: DataFrame, fraction: float) -> DataFrame:
    """Return ``score_levels`` with ``top_size`` and ``top_positives`` for the top ``fraction``.

    Only customers in the level that straddles the cutoff are ranked, with ties broken by key. Its
    ``top_positives`` are in an extra row whose other counts are 0, so rows can be summed by model.
    """
    size, top_size = col("size"), col("top_size")
    levels = score_levels(scores, outcomes=True).withColumn(
        "top_size", count_in_top_fraction(fraction)
    )
    levels = materialize(levels)
    cutoff_levels = levels.filter(top_size.between(1, size - 1)).select(
        MODEL, "score", top_size
    )
    cutoff_levels = broadcast_if_small(cutoff_levels)

    level_keys = [MODEL, "score"]
    tied = scores.join(cutoff_levels, level_keys, "semi").join(
        cutoff_levels, level_keys
    )
    selected = with_rank(tied, [MODEL], [asc(KEY)], head=col("rank") <= top_size)
    cutoff_positives = selected.groupBy(*level_keys).agg(
        F.sum("y").alias("top_positives")
    )
    level_counts = levels.withColumn(
        "top_positives", when(top_size == size, col("positives"))
    )
    return level_counts.unionByName(cutoff_positives, allowMissingColumns=True).fillna(
        0
    )


def _label_counts() -> list[Column]:
    return [F.sum("y").alias("positives"), F.sum(1 - col("y")).alias("negatives")]


def _precision_recall_f1(
    true_positives: Column,
    predicted_positives: Column,
    actual_positives: Column,
    suffix: str,
) -> list[Column]:
    return [
        ratio_or_zero(true_positives, predicted_positives).alias(f"precision_{suffix}"),
        ratio_or_zero(true_positives, actual_positives).alias(f"recall_{suffix}"),
        ratio_or_zero(2 * true_positives, predicted_positives + actual_positives).alias(
            f"f1_{suffix}"
        ),
    ]


def _n_label_pairs() -> Column:
    return F.sum("positives").cast("double") * F.sum("negatives")


def _auc(running_positives: Column) -> Column:
    """Compute AUC as the fraction of concordant pairs over score levels in descending order."""
    concordant_pairs = col("negatives") * (running_positives - col("positives") / 2)
    return try_divide(F.sum(concordant_pairs), _n_label_pairs())


def ranking_quality(
    scores: DataFrame, group_cols: Sequence[str] = (MODEL,)
) -> DataFrame:
    """Compute each group's size, mean score, churn rate and exact ROC AUC (ties count half)."""
    levels = scores.groupBy(*group_cols, "score").agg(*_label_counts())
    size = col("positives") + col("negatives")
    return (
        with_rank(levels, group_cols, [desc("score")], sums=["positives"])
        .groupBy(*group_cols)
        .agg(
            F.sum(size).alias("n_rows"),
            (F.sum(size * col("score")) / F.sum(size)).alias("mean_score"),
            (F.sum("positives") / F.sum(size)).alias("churn_rate"),
            _auc(col("running_positives")).alias("auc"),
        )
    )


def metric_names(top_fraction: float) -> dict[str, str]:
    """Map each metric column of ``compute_metrics`` to its name in documents and the run log."""
    percent = round(top_fraction * 100)
    names = {"auc": "auc", "logloss": "logloss"}
    for suffix, cutoff in (("half", "0.5"), (f"top{percent}", f"top{percent}pct")):
        names |= {
            f"{metric}_{suffix}": f"{metric}@{cutoff}"
            for metric in ("precision", "recall", "f1")
        }
    return names


def compute_metrics(scores: DataFrame, top_fraction: float) -> DataFrame:
    """Compute exact AUC and log loss, plus precision, recall and F1 at 0.5 and ``top_fraction``."""
    score, size, positives, negatives = map(
        col, ("score", "size", "positives", "negatives")
    )
    levels = score_levels_with_top_counts(scores, top_fraction).withColumn(
        "negatives", size - positives
    )
    n_rows, n_positive = F.sum(size), F.sum(positives)

    clipped = least(greatest(score, lit(LOG_LOSS_CLIP)), lit(1 - LOG_LOSS_CLIP))
    loss = -positives * log(clipped) - negatives * log(1 - clipped)
    prediction = (score >= 0.5).cast("int")
    return levels.groupBy(MODEL).agg(
        n_rows.alias("n_rows"),
        _auc(col("running_positives")).alias("auc"),
        (F.sum(loss) / n_rows).alias("logloss"),
        *_precision_recall_f1(
            F.sum(prediction * positives), F.sum(prediction * size), n_positive, "half"
        ),
        *_precision_recall_f1(
            F.sum("top_positives"),
            F.sum("top_size"),
            n_positive,
            f"top{round(top_fraction * 100)}",
        ),
    )


def compute_roc_curve(scores: DataFrame) -> DataFrame:
    """Compute each model's exact ROC curve from the origin, dropping points between equal steps."""
    count_cols = ["positives", "negatives"]
    levels = scores.groupBy(MODEL, "score").agg(*_label_counts())
    points = with_rank(
        levels, [MODEL], [desc("score")], sums=count_cols, look_ahead=count_cols
    )

    is_corner = (col("rank") == 1) | ~struct(*count_cols).eqNullSafe(col("next"))
    unranked_corners = points.filter(is_corner).drop(
        "rank", "n_rows", "next", *count_cols
    )
    corners = with_rank(unranked_corners, [MODEL], [desc("score")], in_slices=True)

    def make_point(*values: Column | int | None) -> Column:
        names = ("point_no", "threshold", "true_positives", "false_positives")
        return struct(
            *(lit(v).alias(name) for name, v in zip(names, values, strict=True))
        )

    point = make_point(
        *map(col, ("rank", "score", "running_positives", "running_negatives"))
    )
    output_points = when(
        col("rank") == 1, array(make_point(0, None, 0, 0), point)
    ).otherwise(array(point))
    return (
        corners.select(
            MODEL, inline(output_points), "total_positives", "total_negatives"
        )
        .withColumn("tpr", try_divide("true_positives", "total_positives"))
        .withColumn("fpr", try_divide("false_positives", "total_negatives"))
        .drop("total_positives", "total_negatives")
    )


def compute_threshold_metrics(scores: DataFrame) -> DataFrame:
    """Compute each model's confusion matrix, precision, recall and F1 at thresholds in 1% steps."""
    # 0.29 * 100 is just below 29, so find the highest threshold met by comparing, not flooring.
    nearest_pct = rint(col("score") * 100).cast("int")
    max_threshold_pct = nearest_pct - (col("score") < nearest_pct / 100).cast("int")
    bins = scores.groupBy(MODEL, max_threshold_pct.alias("last_passed")).agg(
        *_label_counts()
    )

    prediction = col("last_passed") >= col("threshold_pct")

    def sum_where(count_col: str, condition: Column) -> Column:
        return F.sum(when(condition, col(count_col)).otherwise(0))

    tp = sum_where("positives", prediction)
    fp = sum_where("negatives", prediction)
    return (
        bins.withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy(MODEL, "threshold_pct")
        .agg(
            tp.alias("true_positives"),
            fp.alias("false_positives"),
            sum_where("positives", ~prediction).alias("false_negatives"),
            sum_where("negatives", ~prediction).alias("true_negatives"),
            *_precision_recall_f1(tp, tp + fp, F.sum("positives"), "value"),
        )
    )


def auc_estimate(scores: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Estimate each model's AUC to within ``tolerance`` from a histogram, without sorting scores.

    Only pairs with different scores in the same bin can be misranked, so the histogram also gives
    an error bound. Falls back to the exact AUC for models whose scores are concentrated in so few
    bins that the bound exceeds the tolerance.
    """
    bins = scores.groupBy(MODEL, floor(col("score") * AUC_BINS).alias("bin")).agg(
        *_label_counts(), (F.min("score") < F.max("score")).alias("mixed")
    )
    running_positives = F.sum("positives").over(
        Window.partitionBy(MODEL).orderBy(desc("bin"))
    )
    error_bound = when(col("mixed"), col("positives") / 2 * col("negatives")).otherwise(
        0
    )
    estimates = materialize(
        bins.withColumn("so_far", running_positives)
        .groupBy(MODEL)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            _auc(col("so_far")).alias("auc_estimate"),
            (F.sum(error_bound) > tolerance * _n_label_pairs()).alias("too_coarse"),
        )
    )
    fallback_models = estimates.filter("too_coarse").select(MODEL)
    if not fallback_models.isEmpty():
        exact = ranking_quality(
            scores.join(broadcast_if_small(fallback_models), MODEL, "semi")
        )
        estimates = estimates.join(exact, MODEL, "left").withColumn(
            "auc_estimate", coalesce("auc", "auc_estimate")
        )
    return estimates.select(MODEL, "n_positive", "n_negative", "auc_estimate")
