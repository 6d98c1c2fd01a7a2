"""Clean the customer extract: fit imputation and encoding rules once, then apply them to any rows.

One-hot indicators are stored in ``indicators``, a sorted array of the names that are 1 for the row.
This keeps the schema independent of the data and preserves names that differ only in case, which
would be ambiguous as Spark column names.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from holdfast.columns import BILLING_COLUMNS, IDENTIFIERS, INDICATORS, KEY, leaks_label
from holdfast.errors import SchemaError
from holdfast.execution import materialize, run_concurrently
from holdfast.functions.numbers import as_numbers
from holdfast.functions.text import blank_to_null, column
from holdfast.operators.joins import join_lookup_table, get_unused_column_name
from holdfast.operators.ordering import with_rank
from holdfast.operators.quantiles import with_cumulative_counts, quantile
from holdfast.operators.reshape import create_local_dataframe, value_counts

# Inline up to this many categories in the query plan. Above the limit, the highest-cardinality
# columns are encoded with a join. The result is the same either way.
MAX_INLINE_CATEGORIES = 2_000

# Spark map lookups are linear scans. Above this size, building the name per row is cheaper.
MAX_MAPPED_CATEGORIES = 32

NUMERIC = "numeric"
CATEGORY = "category"
TARGET = "label"
EXCLUDED = "left out"


class ImputationStats(NamedTuple):
    """A column's missing value count and fill value."""

    column_name: str
    role: str
    n_missing: int
    median_value: float | None = None
    mode_value: str | None = None


class _Encoding(NamedTuple):
    indicator: Column
    is_unseen: Column


def _infer_column_role(field: StructField) -> str:
    name, dtype = field.name, field.dataType
    if name in IDENTIFIERS:
        return EXCLUDED
    if name == "churn":
        return TARGET
    if name in BILLING_COLUMNS or isinstance(dtype, NumericType | BooleanType):
        return NUMERIC
    return (
        CATEGORY
        if isinstance(dtype, StringType) and not leaks_label(name)
        else EXCLUDED
    )


def infer_column_roles(extract: DataFrame) -> dict[str, str]:
    """Infer each column's role. Identifiers, dates and label-leaking strings are excluded."""
    return {field.name: _infer_column_role(field) for field in extract.schema}


def get_columns_by_role(extract: DataFrame, *roles: str) -> list[str]:
    """Return the names of the columns that have one of the given roles."""
    return [name for name, role in infer_column_roles(extract).items() if role in roles]


def deduplicate_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop duplicate rows. If ``columns`` are given, shuffle and keep only those and the key."""
    return (df.select(KEY, *map(column, columns)) if columns else df).distinct()


class CleaningRules:
    """Fill values and categories fitted on one table."""

    def __init__(
        self, imputation_stats: Sequence[ImputationStats], categories: DataFrame
    ) -> None:
        self.gaps = list(imputation_stats)
        self.categories = categories

    @classmethod
    def learn(cls, extract: DataFrame) -> CleaningRules:
        """Compute exact medians, modes and categories from the deduplicated extract."""
        input_cols = get_columns_by_role(extract, NUMERIC, CATEGORY, TARGET)
        return _fit_cleaning_rules(materialize(deduplicate_rows(extract, *input_cols)))

    @classmethod
    def from_tables(
        cls, fill_values: DataFrame, categories: DataFrame
    ) -> CleaningRules:
        """Rebuild the rules from stored copies of ``fill_values`` and ``categories``."""
        return cls(
            [ImputationStats(**row.asDict()) for row in fill_values.collect()],
            categories,
        )

    @property
    def fill_values(self) -> DataFrame:
        """One row per imputed column, with its role, missing value count and median or mode."""
        schema = "role string, n_missing bigint, median_value double, mode_value string"
        return create_local_dataframe(
            self.categories.sparkSession, self.gaps, f"column_name string, {schema}"
        )

    @cached_property
    def vocabulary(self) -> DataFrame:
        """Each category's ordinal code and indicator name (null for the first in sorted order)."""
        ranked = with_rank(self.categories, ["column_name"], [asc("category")])
        indicator = when(col("rank") > 1, concat_ws("_", "column_name", "category"))
        return ranked.select(
            "column_name",
            "category",
            (col("rank") - 1).cast("int").alias("category_code"),
            indicator.alias("indicator_name"),
            "n_customers",
        )

    def columns(self, *roles: str) -> list[str]:
        """Return the columns that had one of the given roles when the rules were fitted."""
        return [stats.column_name for stats in self.gaps if stats.role in roles]

    def apply(self, df: DataFrame) -> DataFrame:
        """Convert blanks to null, cast and impute columns, and encode categories as ``indicators``.

        A category not seen during fitting sets no indicator and is counted in ``n_unseen``.
        """
        category_cols = _filter_existing_columns(self.columns(CATEGORY), df)
        output_cols = [name for name in df.columns if name not in category_cols]
        if conflicts := {INDICATORS, "n_unseen"}.intersection(output_cols):
            raise SchemaError(
                f"Cleaning needs the column name {min(conflicts)} for its own result"
            )
        inline = {
            name: values
            for name, values in self._inline_categories.items()
            if name in category_cols
        }
        lookup_cols = [name for name in category_cols if name not in inline]
        imputed_df, encodings = self._encode_by_join(self._fill(df), lookup_cols)
        encodings += [
            _encode_inline(name, categories) for name, categories in inline.items()
        ]

        indicators = array(
            *(coalesce(encoding.indicator, lit("")) for encoding in encodings)
        )
        unseen = array(*(encoding.is_unseen for encoding in encodings)).cast(
            "array<boolean>"
        )
        return imputed_df.select(
            *map(column, output_cols),
            sort_array(array_remove(indicators.cast("array<string>"), "")).alias(
                INDICATORS
            ),
            size(array_remove(unseen, False)).alias("n_unseen"),
        )

    def _fill(self, df: DataFrame) -> DataFrame:
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        string_cols += _filter_existing_columns(self.columns(CATEGORY, TARGET), df)
        exprs = {
            name: blank_to_null(column(name).cast("string"))
            for name in set(string_cols)
        }
        exprs |= as_numbers(df, _filter_existing_columns(self.columns(NUMERIC), df))
        for name, role, _, median, mode in self.gaps:
            if name in exprs:
                exprs[name] = coalesce(
                    exprs[name], lit(median if role == NUMERIC else mode)
                )
        return df.withColumns(exprs)

    @cached_property
    def _inline_categories(self) -> dict[str, list[str]]:
        """The sorted categories to inline in the query plan, by column.

        If the total exceeds the inline limit, only columns within an equal share of it are kept.
        """
        by_column: dict[str, list[str]] = {name: [] for name in self.columns(CATEGORY)}
        rows = self.categories.limit(MAX_INLINE_CATEGORIES + 1).collect()
        if len(rows) > MAX_INLINE_CATEGORIES:
            max_per_column = MAX_INLINE_CATEGORIES // len(by_column)
            for name, cardinality in (
                self.categories.groupBy("column_name").count().collect()
            ):
                if cardinality > max_per_column:
                    del by_column[name]
            rows = self.categories.filter(
                col("column_name").isin(list(by_column))
            ).collect()
        for row in sorted(rows):
            by_column[row.column_name].append(row.category)
        return by_column

    def _encode_by_join(
        self, df: DataFrame, names: Sequence[str]
    ) -> tuple[DataFrame, list[_Encoding]]:
        encodings = []
        for i, name in enumerate(names):
            entry_col = get_unused_column_name(f"_entry_{i}", df)
            lookup_df = self.vocabulary.filter(col("column_name") == name).select(
                "category", struct("indicator_name").alias(entry_col)
            )
            df = join_lookup_table(df, lookup_df, {"category": column(name)})
            is_unseen = column(name).isNotNull() & isnull(entry_col)
            encodings.append(_Encoding(col(entry_col).indicator_name, is_unseen))
        return df, encodings


def clean_extract(extract: DataFrame) -> tuple[DataFrame, CleaningRules]:
    """Return the cleaned extract, one row per customer, and the fitted cleaning rules.

    The extract is read and deduplicated once; the rules are fitted on the materialized result.
    """
    customers = materialize(deduplicate_rows(extract))
    rules = _fit_cleaning_rules(customers)
    return rules.apply(customers).drop("n_unseen"), rules


def _filter_existing_columns(names: Sequence[str], df: DataFrame) -> list[str]:
    columns = set(df.columns)
    return [name for name in names if name in columns]


def _missing_count_expr() -> Column:
    return F.sum(when(col("value").isNull(), col("n"))).alias("n_missing")


def _fit_cleaning_rules(customers: DataFrame) -> CleaningRules:
    numeric_stats, (categorical_stats, categories) = run_concurrently(
        customers.sparkSession,
        lambda: _fit_numeric_rules(customers),
        lambda: _fit_categorical_rules(customers),
    )
    return CleaningRules([*numeric_stats, *categorical_stats], categories)


def _fit_numeric_rules(customers: DataFrame) -> list[ImputationStats]:
    counts = value_counts(
        customers, as_numbers(customers, get_columns_by_role(customers, NUMERIC))
    )
    by_column = with_cumulative_counts(counts).groupBy("column_name")
    summaries = by_column.agg(
        _missing_count_expr(), quantile(0.5).alias("median_value")
    )
    return [
        ImputationStats(role=NUMERIC, **row.asDict()) for row in summaries.collect()
    ]


def _fit_categorical_rules(
    customers: DataFrame,
) -> tuple[list[ImputationStats], DataFrame]:
    spark = customers.sparkSession
    roles = infer_column_roles(customers)
    names = get_columns_by_role(customers, CATEGORY, TARGET)
    if not names:
        return [], create_local_dataframe(
            spark, [], "column_name string, category string, n_customers bigint"
        )
    value, n = col("value"), col("n")
    raw_counts = value_counts(
        customers, {name: column(name).cast("string") for name in names}
    )
    counts = materialize(raw_counts.withColumn("value", blank_to_null(value)))

    most_frequent = F.min(when(value.isNotNull(), struct(-n, value)))["value"]
    summaries = counts.groupBy("column_name").agg(
        _missing_count_expr(), most_frequent.alias("mode_value")
    )
    column_stats = [
        ImputationStats(role=roles[row.column_name], **row.asDict())
        for row in summaries.collect()
    ]

    modes = create_local_dataframe(
        spark,
        [
            (stats.column_name, stats.mode_value, stats.n_missing)
            for stats in column_stats
        ],
        "column_name string, value string, n_filled bigint",
    )
    is_category = col("column_name").isin(get_columns_by_role(customers, CATEGORY))
    categories = (
        counts.filter(value.isNotNull() & is_category)
        .join(modes, ["column_name", "value"], "left")
        .select(
            "column_name",
            value.alias("category"),
            (n + coalesce("n_filled", lit(0))).alias("n_customers"),
        )
    )
    return column_stats, categories


def _encode_inline(name: str, categories: list[str]) -> _Encoding:
    value = column(name)
    if 1 < len(categories) <= MAX_MAPPED_CATEGORIES:
        entries = (
            text
            for category in categories[1:]
            for text in (category, f"{name}_{category}")
        )
        indicator = try_element_at(create_map(*map(lit, entries)), value)
    else:
        indicator = when(value.isin(categories[1:]), concat(lit(f"{name}_"), value))
    return _Encoding(indicator, value.isNotNull() & ~value.isin(categories))
