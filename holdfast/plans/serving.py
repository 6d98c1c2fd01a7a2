"""Jobs that score requests and explain predictions with the deployed models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit

from holdfast.columns import KEY, leaks_label
from holdfast.execution import materialize
from holdfast.functions.numbers import sigmoid
from holdfast.operators import decisions, explanations, profit, requests, trees
from holdfast.operators.ordering import with_rank
from holdfast.operators.reshape import latest_per_key
from holdfast.operators.trees import TreeModel
from holdfast.settings import (
    EXPECTED_VALUE_RULE,
    STANDARD_CAMPAIGN,
    Campaign,
    ContactRule,
)
from holdfast.sources.schemas import normalise_columns
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace
from holdfast.steps.intake import validate_and_store_requests
from holdfast.steps.modelling import (
    TOP_N_FEATURES,
    load_deployed_churn_model,
    load_deployed_models,
    feature_records,
)
from holdfast.steps.prepare import read_extract


def _read_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.filter_accepted(
        requests.validate_and_deduplicate(read_table(spark, data_dir, "score_requests"))
    )


def _score_requests(workspace: Workspace, data_dir: str) -> DataFrame:
    model = load_deployed_churn_model(workspace.spark, data_dir)
    validated = validate_and_store_requests(
        read_table(workspace.spark, data_dir, "score_requests"), workspace
    )
    return requests.score(requests.filter_accepted(validated), model)


def _explain_records(spark: SparkSession, data_dir: str, model: TreeModel) -> DataFrame:
    records = feature_records(spark, data_dir)
    contributions = model.contributions(model.inputs(records))
    return records.select("record_id", contributions.alias("contributions"))


def _margin_and_uplift(
    df: DataFrame, models: dict[str, TreeModel]
) -> tuple[Column, Column]:
    """Return the churn log odds and uplift columns. Uplift is null unless both uplift models exist."""
    margins = {name: model.margin(model.inputs(df)) for name, model in models.items()}
    null_margin = lit(None).cast("double")
    treated, control = (
        margins.get(name, null_margin) for name in (trees.TREATED, trees.CONTROL)
    )
    return margins[trees.CHURN], (sigmoid(treated) - sigmoid(control)).alias("uplift")


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate scoring requests and return each request's accepted flag and invalid fields."""
    raw_requests = read_table(spark, data_dir, "score_requests")
    validated = validate_and_store_requests(raw_requests, Workspace(spark, output_dir))
    return validated.select("request_id", "accepted", "bad_fields")


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each accepted request as a feature array for the deployed churn model."""
    model = load_deployed_churn_model(spark, data_dir)
    return requests.encode(_read_accepted_requests(spark, data_dir), model).drop(
        "received_at"
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model features that no request populates and request values that the model ignores."""
    model = load_deployed_churn_model(spark, data_dir)
    return requests.compute_feature_coverage(
        _read_accepted_requests(spark, data_dir), model
    )


def predict_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deployed model's churn probability for each valid request."""
    workspace = Workspace(spark, output_dir)
    return workspace.write(
        "risks", _score_requests(workspace, data_dir).drop("received_at")
    )


def recommend_action(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: ContactRule = EXPECTED_VALUE_RULE,
) -> DataFrame:
    """Write a contact recommendation for each valid request, based on expected value."""
    workspace = Workspace(spark, output_dir)
    recommendations = decisions.build_recommendations(
        _score_requests(workspace, data_dir), rule
    )
    return workspace.write("recommendations", recommendations)


def predict_with_uplift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each encoded record's churn probability, and its uplift if both uplift models exist."""
    records = feature_records(spark, data_dir)
    models = load_deployed_models(
        spark, data_dir, [trees.CHURN], [trees.TREATED, trees.CONTROL]
    )
    margin, uplift = _margin_and_uplift(records, models)
    scores = records.select("record_id", sigmoid(margin).alias("churn_prob"), uplift)
    return Workspace(spark, output_dir).write("record_scores", scores)


def score_customer_base(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    campaign: Campaign = STANDARD_CAMPAIGN,
) -> DataFrame:
    """Score each customer's latest record and flag the customers the campaign should contact."""
    models = load_deployed_models(
        spark, data_dir, [trees.CHURN], [trees.TREATED, trees.CONTROL]
    )
    extract = read_extract(spark, data_dir)
    snapshots = read_table(
        spark, data_dir, "subscriber_snapshots", required=[KEY, "exported_at"]
    )
    records = extract.unionByName(
        normalise_columns(snapshots), allowMissingColumns=True
    )
    records = records.drop(*filter(leaks_label, records.columns))
    latest_records = latest_per_key(records, [KEY], ["exported_at"])

    id_cols = [KEY, "customerid", "exported_at"]
    inputs = requests.build_model_inputs(
        latest_records, models[trees.CHURN].rules, id_cols
    )
    margin, uplift = _margin_and_uplift(inputs, models)
    scored = materialize(inputs.select("kept.*", margin.alias("margin"), uplift))

    # Round so that equal margins tie regardless of the summation order of their leaf values.
    risk_ranking = with_rank(scored, [], [F.round("margin", 9).desc(), asc(KEY)])
    churn_prob = sigmoid(col("margin"))
    expected_profit = campaign.value_per_risk * churn_prob - campaign.contact_cost
    customers = risk_ranking.select(
        *id_cols,
        churn_prob.alias("churn_prob"),
        "uplift",
        col("rank").alias("risk_rank"),
        expected_profit.alias("expected_profit"),
        ((expected_profit > 0) & profit.within_budget(campaign.budget)).alias(
            "contact"
        ),
    )
    return Workspace(spark, output_dir).write("scored_customers", customers)


def explain_ranking(
    spark: SparkSession, data_dir: str, limit: int = TOP_N_FEATURES
) -> DataFrame:
    """Rank the deployed churn model's features by their contribution to the records' scores."""
    model = load_deployed_churn_model(spark, data_dir)
    return explanations.rank_features(
        _explain_records(spark, data_dir, model), model, limit
    )


def explain_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = TOP_N_FEATURES,
) -> DataFrame:
    """Write each record's Shapley values for the top features."""
    model = load_deployed_churn_model(spark, data_dir)
    contributions = materialize(_explain_records(spark, data_dir, model))
    shapley_values = explanations.get_top_feature_contributions(
        contributions, model, "record_id", limit
    )
    return Workspace(spark, output_dir).write("shapley_values", shapley_values)


def explain_requests(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return each valid request's top feature contributions for the agent contacting the customer."""
    model = load_deployed_churn_model(spark, data_dir)
    encoded = requests.encode(_read_accepted_requests(spark, data_dir), model)
    reasons = explanations.top_contributions_expr(col("features"), model, limit)
    return encoded.select("request_id", "customer_id", reasons.alias("reasons"))
