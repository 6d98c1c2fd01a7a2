"""Write the clean table, the cleaning rules and the feature table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.columns import BILLING_COLUMNS, KEY, LABEL, leaks_label
from holdfast.execution import run_concurrently
from holdfast.operators import cleaning, correlation, features, profiling
from holdfast.operators.cleaning import CleaningRules
from holdfast.sources import files
from holdfast.sources.schemas import normalise_columns
from holdfast.sources.tables import read_table, require_columns
from holdfast.sources.workspace import Workspace

log = logging.getLogger(__name__)

FILL_VALUES = "fill_values"
CATEGORIES = "categories"
VOCABULARY = "vocabulary"
CLEAN_TABLE = "clean_customers"
FEATURE_TABLE = "features"

# Table readers ignore directories whose names start with an underscore.
_RULES_DIR = "_rules"


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw customer extract and apply ``validate_extract``."""
    return validate_extract(read_table(spark, data_dir, "subscribers"))


def validate_extract(df: DataFrame) -> DataFrame:
    """Normalise column names, raising if a required key or billing column is missing."""
    return require_columns(
        normalise_columns(df), (KEY, *BILLING_COLUMNS), "subscribers"
    )


def numeric_columns(extract_df: DataFrame) -> list[str]:
    """Return the names of the extract's numeric columns."""
    return cleaning.get_columns_by_role(extract_df, cleaning.NUMERIC)


def profile_extract(extract_df: DataFrame, workspace: Workspace) -> None:
    """Write a raw extract's shape, types, missing counts, summary statistics and correlations."""
    numeric_cols = numeric_columns(extract_df)
    run_concurrently(
        workspace.spark,
        lambda: workspace.write_json(
            "inspection/columns", profiling.count_missing_values(extract_df)
        ),
        lambda: workspace.write_json(
            "inspection/summary", profiling.describe(extract_df, numeric_cols)
        ),
        lambda: workspace.write_json(
            "inspection/correlations",
            correlation.pairwise_correlations(extract_df, numeric_cols),
        ),
    )


def save_rules(rules: CleaningRules, path: str) -> None:
    """Save cleaning rules inside a table or model directory so they are copied along with it."""
    run_concurrently(
        rules.categories.sparkSession,
        lambda: rules.fill_values.coalesce(1).write.parquet(
            f"{path}/{_RULES_DIR}/{FILL_VALUES}"
        ),
        lambda: rules.categories.write.parquet(f"{path}/{_RULES_DIR}/{CATEGORIES}"),
    )


def load_rules(spark: SparkSession, path: str) -> CleaningRules | None:
    """Load the cleaning rules saved by ``save_rules``, or return None if there are none."""
    if not (
        files.is_directory(spark, path) and files.exists(spark, f"{path}/{_RULES_DIR}")
    ):
        return None
    rule_dfs = (
        spark.read.parquet(f"{path}/{_RULES_DIR}/{name}")
        for name in (FILL_VALUES, CATEGORIES)
    )
    return CleaningRules.from_tables(*rule_dfs)


def write_with_rules(
    name: str, df: DataFrame, rules: CleaningRules, workspace: Workspace
) -> DataFrame:
    """Write a table and its cleaning rules, atomically replacing the previous version of both."""
    path = workspace.new_version(name)
    save_rules(rules, path)
    df.write.mode("append").parquet(path)
    return workspace.spark.read.schema(df.schema).parquet(path)


def write_clean_table(extract_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Clean an extract and write it with its cleaning rules and source file fingerprint."""
    for name, role in cleaning.infer_column_roles(extract_df).items():
        is_label_leak = leaks_label(name) and role != cleaning.TARGET
        log.info("Column %r: %s", name, cleaning.EXCLUDED if is_label_leak else role)
    fingerprint, (clean_df, rules) = run_concurrently(
        workspace.spark,
        lambda: files.compute_fingerprint(extract_df),
        lambda: cleaning.clean_extract(extract_df),
    )
    stored_df = write_with_rules(CLEAN_TABLE, clean_df, rules, workspace)
    files.write_source_fingerprint(
        workspace.spark, workspace.path(CLEAN_TABLE), fingerprint
    )
    log.info(
        "The clean table has %d rows and %d columns",
        stored_df.count(),
        len(stored_df.columns),
    )
    return stored_df


def is_clean_table_current(extract_df: DataFrame, workspace: Workspace) -> bool:
    """Return whether the clean table is complete and matches the extract's source fingerprint."""
    return workspace.is_complete(CLEAN_TABLE) and files.has_source_fingerprint(
        workspace.spark,
        workspace.path(CLEAN_TABLE),
        files.compute_fingerprint(extract_df),
    )


def profile_and_clean(extract_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Run ``profile_extract`` and ``write_clean_table``, and return the clean table."""
    _, clean_df = run_concurrently(
        workspace.spark,
        lambda: profile_extract(extract_df, workspace),
        lambda: write_clean_table(extract_df, workspace),
    )
    return clean_df


def write_feature_table(
    clean_df: DataFrame, workspace: Workspace, keys: Sequence[str] = (KEY,)
) -> DataFrame:
    """Build and write the feature table, and log its class balance and feature count."""
    features_df = workspace.write(
        FEATURE_TABLE, features.feature_table(clean_df, keys=keys)
    )
    label_counts, n_features = run_concurrently(
        workspace.spark,
        lambda: dict(features_df.groupBy(LABEL).count().collect()),
        lambda: features.count_features(features_df),
    )
    log.info(
        "The feature table has %d features; customers by label: %s",
        n_features,
        label_counts,
    )
    return features_df
