"""Build the label and model features from the clean table or directly from a raw extract."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    asc,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    when,
)

from holdfast.columns import (
    BILLING_COLUMNS,
    CATEGORY_COLUMNS,
    IDENTIFIERS,
    INDICATORS,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
    leaks_label,
)
from holdfast.errors import SchemaError
from holdfast.execution import run_concurrently
from holdfast.functions.numbers import as_numbers
from holdfast.functions.text import churn_flag, column, trim_and_lower, normalize_names
from holdfast.operators.joins import join_lookup_table
from holdfast.operators.ordering import with_rank
from holdfast.operators.profiling import find_binary_columns
from holdfast.operators.quantiles import compute_medians
from holdfast.sources.schemas import normalise_columns

AVERAGE_VALUE = "avg_monthly_value"

_FLAGS = "_indicator_flags"


def find_target_column(df: DataFrame) -> str:
    """Find the target: ``churn``, else ``churn_flag``, else the first 0/1 ``churn_*`` column."""
    for name in ("churn", LABEL):
        if name in df.columns:
            return name

    candidates = as_numbers(df, filter(leaks_label, df.columns))
    if candidates:
        binary_checks = [
            count_if(expr.isin(0, 1)) == count(column(name))
            for name, expr in candidates.items()
        ]
        for name, is_binary in zip(
            candidates, df.agg(*binary_checks).first(), strict=True
        ):
            if is_binary:
                return name
    raise SchemaError(
        "No churn target: expected churn, churn_flag or a 0/1 column named churn_*"
    )


def encode_label(target_col: str) -> Column:
    """Encode the target as a 0/1 label. Only ``churn`` holds text; other targets are already 0/1."""
    if target_col == "churn":
        return churn_flag(column(target_col))
    return column(target_col).try_cast("double").try_cast("int")


def average_monthly_value() -> Column:
    """Return total charges per month of tenure, or the monthly charge for a new customer."""
    tenure = col("tenure")
    return when(tenure > 0, col("totalcharges") / tenure).otherwise(
        col("monthlycharges")
    )


def number_names(df: DataFrame) -> list[str]:
    """Return the numeric features of a clean or feature table, excluding IDs and label leakage.

    Standard columns come first and the rest are sorted by name, regardless of input column order.
    """
    numeric_cols = {name for name, dtype in df.dtypes if dtype == "double"} - {
        *IDENTIFIERS
    }
    extra_cols = sorted(numeric_cols - {*NUMERIC_COLUMNS, AVERAGE_VALUE})
    ordered_cols = (*NUMERIC_COLUMNS, *extra_cols, AVERAGE_VALUE)
    return [
        name for name in ordered_cols if name in numeric_cols and not leaks_label(name)
    ]


def select_model_inputs(clean_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Select the ``keep`` columns, followed by the numeric features and indicators."""
    numeric_exprs = {name: column(name) for name in number_names(clean_df)}
    numeric_exprs[AVERAGE_VALUE] = average_monthly_value()
    indicators = sort_array(array_distinct(normalize_names(col(INDICATORS))))
    return clean_df.select(
        *keep,
        *(coalesce(expr, lit(0.0)).alias(name) for name, expr in numeric_exprs.items()),
        indicators.alias(INDICATORS),
    )


def feature_table(
    clean_df: DataFrame, target_col: str | None = None, keys: Sequence[str] = (KEY,)
) -> DataFrame:
    """Return each row's keys, model inputs and label, dropping columns that leak the label."""
    labelled_df = clean_df.withColumn(
        LABEL, encode_label(target_col or find_target_column(clean_df))
    )
    inputs_df = select_model_inputs(labelled_df, keep=[*keys, LABEL])
    return inputs_df.select(
        *(column(name) for name in inputs_df.columns if name != LABEL), LABEL
    )


def _distinct_indicators(df: DataFrame) -> DataFrame:
    return df.select(explode(INDICATORS)).distinct()


def get_indicator_names(df: DataFrame) -> list[str]:
    """Collect the sorted distinct indicator names, which a model stores as its vocabulary."""
    return sorted(name for (name,) in _distinct_indicators(df).collect())


def get_feature_names(features_df: DataFrame) -> list[str]:
    """Return the feature names of a feature table: numeric columns first, then indicators."""
    return [*number_names(features_df), *get_indicator_names(features_df)]


def count_features(features_df: DataFrame) -> int:
    """Count the model features without collecting their names, as there may be too many."""
    return len(number_names(features_df)) + _distinct_indicators(features_df).count()


def build_feature_array(
    df: DataFrame,
    feature_names: Sequence[str],
    derived: Mapping[str, Column] | None = None,
) -> Column:
    """Build a feature array, resolving each name to a column, else an indicator, else 0.

    If ``df`` has no indicators column, ``derived`` can supply expressions for missing features.
    """
    columns = set(df.columns)

    def resolve_feature(name: str) -> Column:
        if name in columns:
            return column(name).try_cast("double")
        if INDICATORS in columns:
            return array_contains(INDICATORS, name).cast("double")
        return (derived or {}).get(name, lit(0.0))

    return array(*map(resolve_feature, feature_names)).cast("array<double>")


def get_derivable_features(df: DataFrame) -> dict[str, Column]:
    """Return the training features derivable from records that encode yes/no as 1/0."""
    derived = {}
    for name in set(CATEGORY_COLUMNS).intersection(df.columns):
        is_yes = column(name).try_cast("double")
        derived |= {f"{name}_yes": is_yes, f"{name}_no": 1 - is_yes}
    if set(BILLING_COLUMNS).issubset(df.columns):
        derived[AVERAGE_VALUE] = average_monthly_value()
    return derived


def split_feature_names(
    df: DataFrame, feature_names: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split names into leading columns and trailing indicators; raise if a column is missing."""
    columns = set(df.columns)
    numeric_cols = [name for name in feature_names if name in columns]
    indicators = list(feature_names[len(numeric_cols) :])
    if numeric_cols != list(feature_names[: len(numeric_cols)]) or (
        indicators and INDICATORS not in columns
    ):
        missing_col = next(name for name in feature_names if name not in columns)
        raise SchemaError(f"The rows lack the feature column {missing_col}")
    return numeric_cols, indicators


def with_feature_vector(
    df: DataFrame, feature_names: Sequence[str], output_col: str
) -> DataFrame:
    """Add an MLlib feature vector. ``feature_names`` must list columns before indicators.

    The vector is sparse whenever that is smaller, so its size doesn't grow with cardinality.
    """
    numeric_cols, indicators = split_feature_names(df, feature_names)
    # MLlib can't resolve column names that contain a dot.
    aliased_cols = {
        f"_number_{index}": column(name) for index, name in enumerate(numeric_cols)
    }
    df = df.withColumns(aliased_cols)
    input_cols = list(aliased_cols)
    if indicators:
        encoder = CountVectorizerModel.from_vocabulary(
            indicators, INDICATORS, _FLAGS, binary=True
        )
        df = encoder.transform(df)
        input_cols = [*input_cols, _FLAGS]
    return (
        VectorAssembler(inputCols=input_cols, outputCol=output_col)
        .transform(df)
        .drop(*input_cols)
    )


def build_raw_feature_table(raw_df: DataFrame) -> DataFrame:
    """Build one feature row for each row of an uncleaned extract.

    Billing columns are median-imputed and the contract is ordinal-encoded. A categorical column
    with exactly two values becomes "1" for yes and "0" otherwise, even if neither value is yes.
    """
    df = normalise_columns(raw_df)
    billing_exprs = as_numbers(df, BILLING_COLUMNS)
    medians, binary_cols, contract_codes_df = run_concurrently(
        df.sparkSession,
        lambda: compute_medians(df, billing_exprs),
        lambda: find_binary_columns(
            df, [name for name in CATEGORY_COLUMNS if name in df.columns]
        ),
        lambda: _build_ordinal_codes(df, "contract", "contract_type"),
    )

    updates = {
        name: coalesce(expr, lit(medians[name])) for name, expr in billing_exprs.items()
    }
    updates |= {
        name: when(trim_and_lower(col(name)) == "yes", "1").otherwise("0")
        for name in binary_cols
    }
    feature_cols = [
        name for name in df.columns if name != "customerid" and not leaks_label(name)
    ]
    features_df = (
        join_lookup_table(df, contract_codes_df, {"contract": col("contract")})
        .withColumns(updates)
        .select(
            *map(column, feature_cols),
            average_monthly_value().alias(AVERAGE_VALUE),
            coalesce("contract_type", lit(-1)).alias("contract_type"),
            encode_label(find_target_column(df)).alias(LABEL),
        )
    )
    return features_df.fillna(0).fillna("0")


def _build_ordinal_codes(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    ranked_df = with_rank(
        df.select(input_col).dropna().distinct(), [], [asc(input_col)]
    )
    return ranked_df.select(input_col, (col("rank") - 1).cast("int").alias(output_col))
