"""Retention campaign planning jobs: campaign sizing, contact selection and expected return."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.columns import KEY, MODEL
from holdfast.operators import classification, decisions, profit, uplift
from holdfast.settings import (
    EXPECTED_VALUE_RULE,
    RISK_THRESHOLD_RULE,
    STANDARD_CAMPAIGN,
    Campaign,
    ContactRule,
)
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace
from holdfast.steps import modelling

SCENARIOS = tuple(
    Campaign(margin, contact_cost, effect, budget)
    for margin, contact_cost, effect, budget in product(
        (50, 100, 200), (5, 20), (0.1, 0.2, 0.4), (0.1, 0.3)
    )
)


def _read_scores(
    spark: SparkSession, data_dir: str, need_outcome: bool = False
) -> DataFrame:
    return classification.filter_valid_scores(
        read_table(spark, data_dir, "risk_scores"), need_outcome
    )


def profit_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    campaign: Campaign = STANDARD_CAMPAIGN,
) -> DataFrame:
    """Write each model's expected profit for every campaign size within the budget."""
    curve = profit.compute_profit_curve(
        profit.select_candidates(_read_scores(spark, data_dir), campaign.budget),
        campaign,
    )
    return Workspace(spark, output_dir).write(modelling.PROFIT_CURVES, curve)


def profit_summary(
    spark: SparkSession, data_dir: str, campaign: Campaign = STANDARD_CAMPAIGN
) -> DataFrame:
    """Find each model's most profitable campaign size and its ROI."""
    return profit.summarise_best_campaign(
        classification.score_levels(_read_scores(spark, data_dir)), campaign
    )


def roi_by_budget(
    spark: SparkSession, data_dir: str, campaign: Campaign = STANDARD_CAMPAIGN
) -> DataFrame:
    """Compute each model's return on contact cost at increasing budget levels."""
    return profit.compute_roi_by_budget(_read_scores(spark, data_dir), campaign)


def profit_scenarios(
    spark: SparkSession, data_dir: str, scenarios: Sequence[Campaign] = SCENARIOS
) -> DataFrame:
    """Find each model's best campaign per scenario, reporting scenario parameters as integers."""
    best_campaigns = profit.evaluate_scenarios(_read_scores(spark, data_dir), scenarios)
    params = {
        "margin": col("margin"),
        "contact_cost": col("contact_cost"),
        "effect_pct": col("effect") * 100,
        "budget_pct": col("budget") * 100,
    }
    rounded_params = (
        F.round(value).cast("int").alias(name) for name, value in params.items()
    )
    return best_campaigns.select(
        MODEL, *rounded_params, "k_at_max", "contact_rate_at_max", "max_profit"
    )


def contact_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    campaign: Campaign = STANDARD_CAMPAIGN,
) -> DataFrame:
    """Write the contact list for each model's most profitable campaign, highest risk first."""
    subscribers = read_table(
        spark, data_dir, "subscribers", required=[KEY, "customerid"]
    )
    selected = profit.select_contacts(
        profit.select_candidates(_read_scores(spark, data_dir), campaign.budget),
        campaign,
    )
    with_customer_id = selected.join(
        subscribers.select(KEY, "customerid").dropDuplicates([KEY]), KEY, "left"
    )
    contacts = with_customer_id.select(
        MODEL,
        KEY,
        col("rank").alias("contact_rank"),
        "customerid",
        "score",
        "expected_profit",
    )
    return Workspace(spark, output_dir).write("contact_lists", contacts)


def uplift_contact_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    campaign: Campaign = STANDARD_CAMPAIGN,
) -> DataFrame:
    """Write each uplift model's profitable contacts, ranked by descending expected profit."""
    estimates = uplift.filter_valid_estimates(
        read_table(spark, data_dir, "uplift_evals")
    )
    contacts = uplift.contacts(estimates, campaign)
    return Workspace(spark, output_dir).write("uplift_contact_lists", contacts)


def recommend_threshold(
    spark: SparkSession, data_dir: str, rule: ContactRule = RISK_THRESHOLD_RULE
) -> DataFrame:
    """Apply the stricter contact rule, which also requires a minimum risk, to each logged score."""
    return decisions.build_threshold_decisions(_read_scores(spark, data_dir), rule)


def policy_comparison(
    spark: SparkSession, data_dir: str, campaign: Campaign = STANDARD_CAMPAIGN
) -> DataFrame:
    """Backtest the contact rules on a past campaign to compare the churners each would reach."""
    rules = {
        "expected_value": EXPECTED_VALUE_RULE,
        "risk_threshold": RISK_THRESHOLD_RULE,
    }
    return decisions.backtest_rules(
        _read_scores(spark, data_dir, need_outcome=True), rules, campaign
    )


def contact_cutoff_approx(
    spark: SparkSession, data_dir: str, campaign: Campaign = STANDARD_CAMPAIGN
) -> DataFrame:
    """Estimate each model's score cutoff for the budget, enabling per-customer decisions."""
    return decisions.estimate_budget_cutoffs(
        _read_scores(spark, data_dir), campaign.budget
    )
