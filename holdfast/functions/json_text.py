"""Strict parsing of JSON objects with values of any type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    is_variant_null,
    json_array_length,
    lit,
    schema_of_variant,
    when,
)

from holdfast.execution import apply_defaults, with_expensive_columns
from holdfast.functions.numbers import decimal_value

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_json_object(
    df: DataFrame, input_col: str, output_col: str, data_type: str
) -> DataFrame:
    """Parse ``input_col`` into ``output_col``; null unless it is exactly one valid JSON object.

    ``data_type`` is a struct or map of variants, which preserve each value's JSON type. Duplicate
    keys are valid JSON, so the session defaults to keeping the last value instead of failing.
    """
    apply_defaults(df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"})

    # Spark stops parsing after the first value. To reject trailing content, require the text to be
    # valid both inside an object and as the only element of an array.
    object_json = concat(lit('{"body":'), input_col, lit("}"))
    array_json = concat(lit("["), input_col, lit("]"))
    parsed_cols = {
        "_parsed": from_json(
            object_json, f"body {data_type}, corrupt string", _STRICT_JSON_OPTIONS
        ),
        "_n_values": json_array_length(array_json),
    }
    is_valid = col("_parsed.corrupt").isNull() & (col("_n_values") == 1)
    document = when(is_valid, col("_parsed.body")).alias(output_col)
    return with_expensive_columns(df, parsed_cols).select(*df.columns, document)


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including numeric strings."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def coerce_json_number(value: Column) -> Column:
    """Coerce a JSON number, decimal string or boolean (1 or 0) to a double; otherwise null."""
    is_string = schema_of_variant(value) == "STRING"
    parsed_number = decimal_value(value.cast("string"))
    return when(is_string, parsed_number).otherwise(value.try_cast("double"))


def is_json_object(value: Column) -> Column:
    """Return whether the value is a JSON object."""
    return schema_of_variant(value).startswith("OBJECT")


def is_missing(value: Column) -> Column:
    """Return whether the key is absent or its value is JSON null."""
    return value.isNull() | is_variant_null(value)
