"""Decision rules for whether to contact each customer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from holdfast.columns import KEY, MODEL
from holdfast.execution import broadcast_if_small
from holdfast.operators.classification import score_levels_with_top_counts
from holdfast.settings import Campaign, ContactRule

# Rule name included in every recommendation; callers match on this exact string.
DECISION_RULE = "contact_if_p_churn * value - cost > 0"


def expected_profit(risk: Column, rule: ContactRule) -> Column:
    """Return the expected profit of contacting a customer with the given churn risk."""
    return risk * rule.customer_value - rule.contact_cost


def should_contact(risk: Column, rule: ContactRule) -> Column:
    """Return whether the risk meets the rule's minimum and the expected profit is positive."""
    return (risk >= rule.min_risk) & (expected_profit(risk, rule) > 0)


def build_recommendations(scored_requests: DataFrame, rule: ContactRule) -> DataFrame:
    """Return each scored request's decision and its expected profit with and without contact."""
    risk = col("churn_probability")
    return scored_requests.select(
        "request_id",
        "customer_id",
        risk,
        should_contact(risk, rule).alias("recommend_contact"),
        lit(DECISION_RULE).alias("decision_rule"),
        expected_profit(risk, rule).alias("expected_profit_if_contact"),
        lit(0.0).alias("expected_profit_if_no_contact"),
        "model_version",
    )


def build_threshold_decisions(scores: DataFrame, rule: ContactRule) -> DataFrame:
    """Return the contact decision for each logged score and the risk threshold applied."""
    risk = col("score")
    return scores.select(
        MODEL,
        KEY,
        risk.alias("churn_risk"),
        expected_profit(risk, rule).alias("expected_profit"),
        when(should_contact(risk, rule), "contact")
        .otherwise("do_not_contact")
        .alias("decision"),
        lit(float(rule.min_risk)).alias("threshold"),
    )


def backtest_rules(
    scores: DataFrame, rules: Mapping[str, ContactRule], campaign: Campaign
) -> DataFrame:
    """Compute reach and expected profit for each rule and for spending the full campaign budget."""
    risk = col("score")
    size = col("size")
    positives = col("positives")

    def summarize_policy(
        policy: str, contacted: Column, reached: Column, unit_profit: Column
    ) -> Column:
        return struct(
            lit(policy).alias("policy"),
            F.sum(contacted).alias("n_contacted"),
            (F.sum(contacted) / F.sum(size)).alias("contact_rate"),
            F.sum(reached).alias("churners_reached"),
            F.sum(positives - reached).alias("churners_missed"),
            F.sum(contacted * unit_profit).alias("expected_profit"),
        )

    def evaluate_rule(policy: str, rule: ContactRule) -> Column:
        selected = should_contact(risk, rule).cast("int")
        return summarize_policy(
            policy, selected * size, selected * positives, expected_profit(risk, rule)
        )

    full_budget = summarize_policy(
        f"top_{round(campaign.budget * 100)}_pct",
        col("top_size"),
        col("top_positives"),
        campaign.value_per_risk * risk - campaign.contact_cost,
    )
    outcomes = array(*map(evaluate_rule, rules, rules.values()), full_budget).alias(
        "outcomes"
    )
    by_model = (
        score_levels_with_top_counts(scores, campaign.budget)
        .groupBy(MODEL)
        .agg(outcomes)
    )
    return by_model.select(MODEL, inline("outcomes"))


def estimate_budget_cutoffs(
    scores: DataFrame, budget: float, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each model's budget cutoff with a quantile sketch, then count its exact reach."""
    cutoff = percentile_approx("score", 1 - budget, round(4 / rank_error))
    cutoffs = scores.groupBy(MODEL).agg(cutoff.alias("cutoff"))
    return (
        scores.join(broadcast_if_small(cutoffs), MODEL)
        .groupBy(MODEL)
        .agg(
            count("*").alias("n_rows"),
            F.max("cutoff").alias("cutoff"),
            count_if(col("score") > col("cutoff")).alias("n_above"),
            count_if(col("score") >= col("cutoff")).alias("n_at_or_above"),
        )
    )
