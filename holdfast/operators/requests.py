"""Scoring requests: JSON payloads that are validated, typed and encoded for the deployed model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    lit,
    size,
    struct,
    when,
)

from holdfast.columns import INDICATORS
from holdfast.execution import spread, with_expensive_columns
from holdfast.functions.json_text import (
    is_missing,
    json_string,
    coerce_json_number,
    with_json_object,
)
from holdfast.functions.numbers import as_numbers, integer_or_null
from holdfast.functions.text import column, snake_case
from holdfast.operators import cleaning, features
from holdfast.operators.cleaning import CleaningRules
from holdfast.operators.reshape import create_local_dataframe
from holdfast.operators.trees import TreeModel

# The request schema. Keys are case-sensitive; the typed columns use the lower-cased names.
NUMERIC_FIELDS = ("tenure", "MonthlyCharges", "TotalCharges", "SeniorCitizen")
YES_NO_FIELDS = ("PaperlessBilling", "Partner", "Dependents", "PhoneService")
CATEGORICAL_FIELDS = ("Contract", "InternetService", "PaymentMethod", "gender")
OPTIONAL_FIELDS = (
    "MultipleLines",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
)
FIELDS = (
    "customerID",
    *NUMERIC_FIELDS,
    *YES_NO_FIELDS,
    *CATEGORICAL_FIELDS,
    *OPTIONAL_FIELDS,
)

# Reported as the only invalid field when the payload is not a JSON object.
MALFORMED_PAYLOAD_FIELD = "payload"

# The model version included in responses; callers depend on this exact string.
MODEL_VERSION = "xgb_telco_v1"


def _cast_field(field: str) -> Column:
    raw_value = col(f"sent.{field}")
    if field not in NUMERIC_FIELDS:
        return json_string(raw_value)
    number = coerce_json_number(raw_value)
    return integer_or_null(number) if field == "SeniorCitizen" else number


def _field_name_if_invalid(field: str) -> Column:
    is_invalid = col(field.lower()).isNull()
    if field in OPTIONAL_FIELDS:
        is_invalid &= ~is_missing(col(f"sent.{field}"))
    return when(is_invalid, field).otherwise("")


def validate(requests: DataFrame) -> DataFrame:
    """Add a typed column per field, ``bad_fields`` and ``accepted``. Supports streaming input.

    Only rejected requests keep their ``payload``; for the others the typed columns replace it.
    """
    schema = "struct<" + ", ".join(f"{field}: variant" for field in FIELDS) + ">"
    parsed_df = with_json_object(spread(requests), "payload", "sent", schema)
    typed_df = parsed_df.withColumns(
        {field.lower(): _cast_field(field) for field in FIELDS}
    )
    invalid_fields = when(
        col("sent").isNull(), array(lit(MALFORMED_PAYLOAD_FIELD))
    ).otherwise(array_remove(array(*map(_field_name_if_invalid, sorted(FIELDS))), ""))
    is_valid = size("bad_fields") == 0
    return (
        with_expensive_columns(typed_df, {"bad_fields": invalid_fields})
        .withColumns({"accepted": is_valid, "payload": when(~is_valid, col("payload"))})
        .drop("sent")
    )


def validate_and_deduplicate(requests: DataFrame) -> DataFrame:
    """Validate requests and drop duplicates caused by redelivery."""
    return validate(requests).distinct()


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the requests that passed validation, with their typed fields."""
    return validated_df.filter("accepted").drop("payload", "bad_fields", "accepted")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their raw payload and invalid fields."""
    rejected_df = validated_df.filter(~col("accepted"))
    return rejected_df.select("request_id", "received_at", "payload", "bad_fields")


def with_defaults(requests: DataFrame) -> DataFrame:
    """Default missing optional service fields to "No", meaning not subscribed."""
    return requests.fillna("No", subset=[field.lower() for field in OPTIONAL_FIELDS])


def build_model_inputs(
    customers: DataFrame, rules: CleaningRules | None, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns in a ``kept`` struct, then numeric and indicator features.

    For models trained in this project, ``rules`` applies the same preprocessing as in training:
    customers are marked as untreated and missing values are imputed. External models get the
    fields without cleaning, with 0 for missing or invalid numeric values.
    """
    customers = with_defaults(customers).withColumn("kept", struct(*keep))
    if rules:
        input_cols = set(customers.columns)
        training_cols = rules.columns(cleaning.NUMERIC, cleaning.CATEGORY)
        fields = (
            (column(n) if n in input_cols else lit(None)).alias(n)
            for n in training_cols
        )
        untreated_df = customers.select("kept", *fields).withColumn("treatment", lit(0))
        return features.select_model_inputs(rules.apply(untreated_df), keep=["kept"])

    numeric_exprs = as_numbers(customers, map(str.lower, NUMERIC_FIELDS))
    for name in map(str.lower, YES_NO_FIELDS):
        numeric_exprs[name] = (col(name) == "Yes").cast("double")
    indicators = (
        coalesce(snake_case(concat(lit(f"{name}_"), name)), lit(""))
        for name in map(str.lower, (*CATEGORICAL_FIELDS, *OPTIONAL_FIELDS))
    )
    return customers.select(
        "kept",
        *(coalesce(expr, lit(0.0)).alias(name) for name, expr in numeric_exprs.items()),
        array_remove(array(*indicators), "").alias(INDICATORS),
    )


def build_request_inputs(requests: DataFrame, rules: CleaningRules | None) -> DataFrame:
    """Build model inputs for accepted requests, keeping their ID, timestamp and ``customer_id``."""
    renamed_df = requests.withColumnRenamed("customerid", "customer_id")
    return build_model_inputs(
        renamed_df, rules, ["request_id", "received_at", "customer_id"]
    )


def encode(requests: DataFrame, model: TreeModel) -> DataFrame:
    """Encode accepted requests as feature vectors, using 0 for absent features."""
    inputs = build_request_inputs(requests, model.rules)
    return inputs.select("kept.*", model.inputs(inputs).alias("features"))


def score(requests: DataFrame, model: TreeModel) -> DataFrame:
    """Predict the churn probability for each accepted request."""
    return (
        encode(requests, model)
        .withColumn("churn_probability", model.probability(col("features")))
        .withColumn("model_version", lit(MODEL_VERSION))
        .drop("features")
    )


def compute_feature_coverage(requests: DataFrame, model: TreeModel) -> DataFrame:
    """Count the accepted requests that produce each feature, including unseen model features."""
    inputs = build_request_inputs(requests, model.rules)
    feature_names = concat(lit(features.number_names(inputs)), INDICATORS)
    request_features = inputs.select(explode(feature_names), lit(False), lit(1))
    model_features = create_local_dataframe(
        requests.sparkSession,
        [(feature, True, 0) for feature in model.features],
        "feature string, in_model boolean, n_requests bigint",
    )
    return (
        model_features.union(request_features)
        .groupBy("feature")
        .agg(
            F.max("in_model").alias("in_model"), F.sum("n_requests").alias("n_requests")
        )
    )
