"""Expected profit from contacting each model's highest-risk customers.

A contact earns ``margin * effect * score - contact_cost``. Scores decrease with rank, so the
profit curve is concave, and its first maximum is at the last customer above the break-even risk.
The optimum is found with that threshold rather than by searching rounded running sums.

Curves and contact lists rank individual customers. Summaries need only counts per distinct score.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline,
    least,
    lit,
    struct,
    when,
)

from holdfast.columns import KEY, MODEL
from holdfast.functions.numbers import ratio_or_zero, floor_fraction_of
from holdfast.operators.classification import (
    count_in_top_k,
    descending_risk_order,
    score_levels,
    count_in_top_fraction,
)
from holdfast.operators.ordering import with_rank
from holdfast.settings import Campaign


def within_budget(budget: float) -> Column:
    """Check whether a ranked row is in the top ``budget`` fraction of its group."""
    return col("rank") <= floor_fraction_of(col("n_rows"), budget)


def select_candidates(
    scores: DataFrame, budget: float, keep: Sequence[str] = ()
) -> DataFrame:
    """Select each model's in-budget customers, with ``rank``, ``n_rows`` and ``running_score``."""
    df = scores.select(MODEL, KEY, "score", *keep)
    return with_rank(
        df, [MODEL], descending_risk_order(), sums=["score"], head=within_budget(budget)
    )


def cumulative_profit(campaign: Campaign) -> Column:
    """Return the profit from contacting all customers up to and including the current rank."""
    return campaign.value_per_risk * col("running_score") - campaign.contact_cost * col(
        "rank"
    )


def _is_contacted(break_even_risk: Column | float) -> Column:
    """Check whether a customer is contacted: always at rank 1, otherwise only above break-even."""
    return (col("rank") == 1) | (col("score") > break_even_risk)


def compute_profit_curve(candidates: DataFrame, campaign: Campaign) -> DataFrame:
    """Compute the profit for each number of contacts ``k`` from ``select_candidates`` output."""
    return candidates.select(
        MODEL,
        col("rank").alias("k"),
        (col("rank") / col("n_rows")).alias("contact_rate"),
        cumulative_profit(campaign).alias("profit"),
    )


def select_contacts(candidates: DataFrame, campaign: Campaign) -> DataFrame:
    """Filter ``select_candidates`` output to the optimal campaign and add ``expected_profit``."""
    expected_profit = campaign.value_per_risk * col("score") - campaign.contact_cost
    contacts = candidates.filter(_is_contacted(campaign.break_even_risk))
    return contacts.withColumn("expected_profit", expected_profit)


def to_score_levels(candidates: DataFrame) -> DataFrame:
    """Convert ``select_candidates`` output to score levels of one customer each."""
    size_cols = {
        "size": lit(1),
        "running_size": col("rank"),
        "total_size": col("n_rows"),
    }
    return candidates.withColumns(size_cols)


def summarise_best_campaign(levels: DataFrame, campaign: Campaign) -> DataFrame:
    """Compute the size, profit and ROI of each model's best campaign from its ``score_levels``."""
    n_in_budget = count_in_top_fraction(campaign.budget)
    n_contacted = when(col("score") > campaign.break_even_risk, n_in_budget).otherwise(
        least(n_in_budget, count_in_top_k(lit(1)))
    )
    unit_profit = campaign.value_per_risk * col("score") - campaign.contact_cost
    k = F.sum(n_contacted)
    profit = F.sum(n_contacted * unit_profit)
    n_rows = F.max("total_size")
    return (
        levels.filter(n_contacted > 0)
        .groupBy(MODEL)
        .agg(
            n_rows.alias("n_rows"),
            k.alias("k_at_max"),
            (k / n_rows).alias("contact_rate_at_max"),
            profit.alias("max_profit"),
            ratio_or_zero(profit, campaign.contact_cost * k).alias("roi_at_max"),
        )
    )


def evaluate_scenarios(scores: DataFrame, campaigns: Sequence[Campaign]) -> DataFrame:
    """Find each model's most profitable campaign under each scenario.

    Score levels are pre-aggregated into buckets bounded by the break-even thresholds, so only a
    few buckets, rather than all customers, are replicated per scenario.
    """
    budgets = sorted({campaign.budget for campaign in campaigns})
    thresholds = sorted({campaign.break_even_risk for campaign in campaigns})
    score = col("score")
    in_budget_counts = [count_in_top_fraction(budget) for budget in budgets]
    buckets = (
        score_levels(scores)
        .groupBy(
            MODEL, array(*(score > risk for risk in thresholds)).alias("worthwhile")
        )
        .agg(
            F.max("total_size").alias("n_rows"),
            array(*map(F.sum, in_budget_counts)).alias("sizes"),
            array(*(F.sum(count * score) for count in in_budget_counts)).alias("risks"),
            F.sum(count_in_top_k(lit(1))).alias("holds_first"),
            F.max(score).alias("top_score"),
        )
    )

    scenarios = [
        {
            **asdict(campaign),
            "budget_no": budgets.index(campaign.budget),
            "risk_no": thresholds.index(campaign.break_even_risk),
        }
        for campaign in dict.fromkeys(campaigns)
    ]
    scenario_array = from_json(
        lit(json.dumps(scenarios)),
        "array<struct<margin: double, contact_cost: double, effect: double, budget: double, "
        "budget_no: int, risk_no: int>>",
    )
    is_profitable = expr("worthwhile[risk_no]")
    n_in_budget = expr("sizes[budget_no]")
    min_contacts = least(n_in_budget, "holds_first")
    n_contacted = when(is_profitable, n_in_budget).otherwise(min_contacts)
    score_sum = when(is_profitable, expr("risks[budget_no]")).otherwise(
        col("top_score")
    )
    k = F.sum(n_contacted)
    profit = col("margin") * col("effect") * F.sum(score_sum) - col("contact_cost") * k
    return (
        buckets.select("*", inline(scenario_array))
        .filter(n_contacted > 0)
        .groupBy(MODEL, "margin", "contact_cost", "effect", "budget")
        .agg(
            k.alias("k_at_max"),
            (k / F.max("n_rows")).alias("contact_rate_at_max"),
            profit.alias("max_profit"),
        )
    )


def compute_roi_by_budget(
    scores: DataFrame, campaign: Campaign, step_pct: int = 5
) -> DataFrame:
    """Compute gain, cost and ROI for budgets from 0% to 100%, assuming each is fully spent."""

    def build_metrics(budget_pct: int) -> Column:
        n_contacted = count_in_top_k(expr(f"total_size * {budget_pct} DIV 100"))
        k = F.sum(n_contacted)
        return struct(
            lit(budget_pct).alias("budget_pct"),
            k.alias("k"),
            (campaign.value_per_risk * F.sum(n_contacted * col("score"))).alias("gain"),
            (float(campaign.contact_cost) * k).alias("contact_cost"),
        )

    metrics = array(*map(build_metrics, range(0, 101, step_pct))).alias("outcomes")
    metrics_df = (
        score_levels(scores)
        .groupBy(MODEL)
        .agg(metrics)
        .select(MODEL, inline("outcomes"))
    )
    cost = col("contact_cost")
    return metrics_df.withColumn("roi", ratio_or_zero(col("gain") - cost, cost))
