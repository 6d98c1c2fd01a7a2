"""Evaluate uplift estimates and use them to select campaign contacts.

``uplift`` is the churn probability with an offer minus the probability without one, so a negative
value means that the offer helps. ``treatment`` and ``y`` record who got an offer and who churned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
    when,
)

from holdfast.columns import KEY, MODEL
from holdfast.functions.numbers import is_finite
from holdfast.operators.ordering import with_rank
from holdfast.operators.profit import within_budget
from holdfast.operators.reshape import stack
from holdfast.settings import Campaign


def filter_valid_estimates(
    estimates: DataFrame, need_outcome: bool = False
) -> DataFrame:
    """Keep finite estimates, deduplicated by model and customer; optionally require an outcome."""
    valid_estimates = estimates.filter(is_finite(col("uplift")))
    if need_outcome:
        valid_estimates = valid_estimates.filter(
            col("treatment").isin(0, 1) & col("y").isin(0, 1)
        )
    return valid_estimates.dropDuplicates([MODEL, KEY])


def compute_qini_ranking(
    estimates: DataFrame, by: str = "uplift", groups: Sequence[str] = (MODEL,)
) -> DataFrame:
    """Rank customers by descending ``by`` and compute the running total of their Qini ``step``.

    The step is -1 where treatment and outcome differ and 0 otherwise. This in-house metric is kept
    for comparability with past campaigns; see ``compute_incremental_gain`` for the standard one.
    """
    step = when(col("treatment") != col("y"), -1).otherwise(0).alias("step")
    qini_steps = estimates.select(*groups, KEY, by, step)
    return with_rank(qini_steps, groups, [desc(by), asc(KEY)], sums=["step"])


def compute_qini_curve(ranking: DataFrame) -> DataFrame:
    """Return every point of each model's Qini curve from the output of ``compute_qini_ranking``."""
    return ranking.select(
        MODEL,
        col("rank").alias("k"),
        (col("rank") / col("n_rows")).alias("rate"),
        col("running_step").alias("qini"),
    )


def compute_qini_area(
    ranking: DataFrame, groups: Sequence[str] = (MODEL,)
) -> DataFrame:
    """Compute the trapezoidal area under each Qini curve, from its first point to its last.

    Each step contributes to all later intervals and half of the preceding one, so the area is
    a weighted sum of the steps and needs no running total.
    """
    intervals = col("n_rows") - col("rank") + when(col("rank") > 1, 0.5).otherwise(0.0)
    area = F.sum(col("step") * intervals) / col("n_rows")
    return ranking.groupBy(*groups, "n_rows").agg(area.alias("auc_qini"))


def compare_with_risk(estimates: DataFrame, scores: DataFrame) -> DataFrame:
    """Compare Qini areas of uplift and churn risk rankings on customers scored by both models."""
    model_keys = ["uplift_model", "risk_model"]
    joined = estimates.withColumnRenamed(MODEL, "uplift_model").join(
        scores.select(KEY, col(MODEL).alias("risk_model"), "score"), KEY
    )
    orderings = {"area_by_uplift": col("uplift"), "area_by_risk": col("score")}
    unpivoted = stack(joined, orderings, keep=[*model_keys, KEY, "treatment", "y"])
    groups = [*model_keys, "column_name"]
    areas = compute_qini_area(compute_qini_ranking(unpivoted, "value", groups), groups)
    return (
        areas.groupBy(*model_keys, "n_rows")
        .pivot("column_name", list(orderings))
        .max("auc_qini")
    )


def compute_incremental_gain(estimates: DataFrame) -> DataFrame:
    """Estimate customers retained by the offer per cumulative decile, lowest uplift first."""
    first_decile = expr("(rank * 10 + n_rows - 1) DIV n_rows").alias("first_decile")
    outcome_counts = (
        with_rank(estimates, [MODEL], _uplift_sort_order())
        .groupBy(MODEL, first_decile, "treatment", "y")
        .count()
    )

    def cumulative_count_if(condition: Column) -> Column:
        in_top_deciles = col("first_decile") <= col("decile")
        return F.sum(when(in_top_deciles & condition, col("count")).otherwise(0))

    treated = col("treatment") == 1
    churned = col("y") == 1
    deciles = (
        outcome_counts.withColumn("decile", explode(sequence(lit(1), lit(10))))
        .groupBy(MODEL, "decile")
        .agg(
            cumulative_count_if(lit(True)).alias("k"),
            cumulative_count_if(treated).alias("n_treated"),
            cumulative_count_if(~treated).alias("n_control"),
            cumulative_count_if(treated & churned).alias("churned_treated"),
            cumulative_count_if(~treated & churned).alias("churned_control"),
        )
    )
    scaled_control = col("churned_control").cast("double") * col("n_treated")
    counterfactual_churn = try_divide(scaled_control, "n_control")
    return deciles.withColumn(
        "customers_saved", counterfactual_churn - col("churned_treated")
    )


def contacts(estimates: DataFrame, campaign: Campaign) -> DataFrame:
    """Select customers within budget whose expected retained margin exceeds the contact cost."""
    candidates = estimates.select(MODEL, KEY, "uplift")
    top_candidates = with_rank(
        candidates, [MODEL], _uplift_sort_order(), head=within_budget(campaign.budget)
    )
    return top_candidates.filter(col("uplift") < campaign.break_even_uplift).select(
        MODEL,
        KEY,
        col("rank").alias("contact_rank"),
        "uplift",
        (-campaign.margin * col("uplift") - campaign.contact_cost).alias(
            "expected_profit"
        ),
    )


def _uplift_sort_order() -> list[Column]:
    return [asc("uplift"), asc(KEY)]
