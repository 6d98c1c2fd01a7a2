"""String helpers for trimming whitespace, normalizing names and parsing churn labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    expr,
    lit,
    lower,
    replace,
    split,
    transform,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Label values that indicate churn, after trimming and lowercasing.
CHURN_TRUE_VALUES = ("yes", "true", "1")

# Words of visible ASCII characters, separated by a single space or pipe.
_PLAIN_WORDS = r"\A[!-{]++(?:[ |][!-{]++)*+\z"


def column(name: str) -> Column:
    """Reference a column whose name may contain dots, spaces or backticks."""
    return expr("`" + name.replace("`", "``") + "`")


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def trim_and_lower(text: Column) -> Column:
    """Trim and lowercase the text."""
    return lower(trim_whitespace(text))


def blank_to_null(text: Column) -> Column:
    """Replace empty or whitespace-only strings with null, leaving other values unchanged."""
    # Fast path: most values start with a visible ASCII character and skip the expensive trim.
    return when(text.between("!", "~") | (trim_whitespace(text) != ""), text)


def snake_case(text: Column) -> Column:
    """Lowercase the text and replace each space with an underscore."""
    return replace(lower(text), lit(" "), lit("_"))


def normal_name(name: Column) -> Column:
    """Normalize a header or indicator name to the trimmed snake case form used by models."""
    return snake_case(trim_whitespace(name))


def normalize_names(names: Column) -> Column:
    """Apply ``normal_name`` to each element of an array.

    ``transform`` has no codegen support, so names that need no trimming are joined and converted
    as a single string.
    """
    is_plain = array_join(names, "|", null_replacement="").rlike(_PLAIN_WORDS)
    fast_path = split(snake_case(array_join(names, "\n")), "\n")
    return when(is_plain, fast_path).otherwise(transform(names, normal_name))


def normalize_column_name(name: str) -> str:
    """Normalize a schema column name using the same rules as ``normal_name``."""
    return name.strip(WHITE_SPACE).lower().replace(" ", "_")


def churn_flag(label: Column) -> Column:
    """Return 1 if the label indicates churn and 0 for any other value, including null."""
    return when(
        trim_and_lower(label.cast("string")).isin(*CHURN_TRUE_VALUES), 1
    ).otherwise(0)
