"""Column name normalisation and type inference for tables without a fixed schema."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or

from holdfast.errors import SchemaError
from holdfast.functions.numbers import decimal_value
from holdfast.functions.text import blank_to_null, column, normalize_column_name


def normalise_columns(df: DataFrame) -> DataFrame:
    """Normalise all column names, raising ``SchemaError`` if this produces duplicates."""
    normalised_names = [normalize_column_name(name) for name in df.columns]
    duplicates = [
        name for name, count in Counter(normalised_names).items() if count > 1
    ]
    if duplicates:
        raise SchemaError(f"Several columns normalise to: {', '.join(duplicates)}")
    return df if normalised_names == df.columns else df.toDF(*normalised_names)


def infer_numeric_types(
    df: DataFrame, columns: Sequence[str], numeric_columns: Collection[str] = ()
) -> DataFrame:
    """Cast the given string columns to numeric types if they contain only numbers and blanks.

    Those also in ``numeric_columns`` are always cast, and non-numeric values become null. Integer
    columns become bigint and the rest double. Inference scans all rows in a single pass.
    """
    if not columns:
        return df

    def build_type_flags(col: Column) -> Column:
        is_number = decimal_value(col).isNotNull()
        is_non_integer = (
            blank_to_null(col).isNotNull() & col.try_cast("bigint").isNull()
        )
        return array(
            bool_or(is_non_integer & is_number), bool_or(is_non_integer & ~is_number)
        )

    type_flags = df.agg(*(build_type_flags(column(name)) for name in columns)).first()
    return df.withColumns(
        {
            name: (
                decimal_value(column(name))
                if has_decimals
                else column(name).try_cast("bigint")
            )
            for name, (has_decimals, has_non_numeric) in zip(
                columns, type_flags, strict=True
            )
            if name in numeric_columns or not has_non_numeric
        }
    )
