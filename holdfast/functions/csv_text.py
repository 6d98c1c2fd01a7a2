"""Parse CSV content stored in a column, where each file may have a different header.

Spark's ``from_csv`` requires a single schema for all rows and does not report a line's field count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\ufeff"
_FIELD_AFTER_COMMA = ',("(?:[^"]++|"")*+"(?=,|\\z)|[^,]*)'


def csv_lines(text: Column) -> Column:
    """Split file content into non-empty lines, stripping any leading byte order mark."""
    content = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(
        text
    )
    return array_remove(split(replace(content, lit("\r\n"), lit("\n")), "\n"), "")


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, unquoted but otherwise unchanged."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1)
    unquoted_fields = transform(raw_fields, _unquote)
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def field_at(fields: Column, index: Column) -> Column:
    """Return the field at a zero-based index, or null if it is empty or out of range."""
    return nullif(get(fields, index), lit(""))
