"""Numeric conversions as SQL strings for views, which cannot use DataFrame expressions."""

from __future__ import annotations

from holdfast.functions.numbers import DECIMAL_PATTERN


def _decimal_text(expr: str) -> str:
    return f"get(regexp_extract_all({expr}, r'{DECIMAL_PATTERN}'), 0)"


def finite_or_null(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"nanvl({expr} + {expr} * 0, NULL)"


def decimal_value(expr: str) -> str:
    """Build SQL that parses a decimal string as a finite double, or null if invalid."""
    return finite_or_null(f"double({_decimal_text(expr)})")


def cents(expr: str) -> str:
    """Build SQL that rounds to two decimal places (half away from zero), or null on overflow."""
    return f"try_cast({expr} AS DECIMAL(18, 2))"


def decimal_cents(expr: str) -> str:
    """Build SQL that applies ``cents`` directly to a decimal string, avoiding float rounding."""
    numeric_text = _decimal_text(expr)
    # Short-circuit values such as 1e-99999999: rounding them digit by digit would stall the task.
    return cents(f"if(double({numeric_text}) = 0, '0', {numeric_text})")
