"""Numeric conversions and arithmetic that return null or zero instead of failing on dirty input."""

from __future__ import annotations

import math
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    floor,
    get,
    lit,
    nanvl,
    regexp_extract_all,
    try_divide,
    when,
)

from holdfast.functions.text import column

# ASCII digits with an optional sign, decimal point, exponent and surrounding Unicode whitespace.
DECIMAL_PATTERN = (
    r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
)
INTEGER_PATTERN = r"(?U)^\s*[+-]?[0-9]+\s*$"


def is_finite(number: Column) -> Column:
    """Return whether the number is finite. NaN is excluded as Spark orders it above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on infinity * 0 being NaN."""
    return nanvl(number + number * 0, lit(None))


def integer_or_null(number: Column) -> Column:
    """Return the number, or null if it has a fractional part."""
    return when(number % 1 == 0, number)


def decimal_value(text: Column) -> Column:
    """Parse a decimal string as a finite double or null, ignoring surrounding whitespace.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats.
    """
    numeric_text = get(regexp_extract_all(text, lit(DECIMAL_PATTERN)), 0)
    return finite_or_null(numeric_text.try_cast("double"))


def as_numbers(df: DataFrame, col_names: Iterable[str]) -> dict[str, Column]:
    """Return expressions that cast the given numeric or string columns to finite double or null."""
    dtypes = dict(df.dtypes)
    return {
        name: (
            decimal_value(column(name))
            if dtypes[name] == "string"
            else finite_or_null(column(name).cast("double"))
        )
        for name in col_names
    }


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def decimal_fraction_of(count: Column, fraction: float) -> Column:
    """Compute ``count * fraction`` in decimal arithmetic, so that 29% of 100 is exactly 29."""
    return count * lit(Decimal(str(fraction)))


def floor_fraction_of(count: Column, fraction: float) -> Column:
    """Return ``count * fraction`` rounded down to a whole row count."""
    return floor(decimal_fraction_of(count, fraction)).cast("long")


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
