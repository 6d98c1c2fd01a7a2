"""Column names and expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

DOC_ID = "doc_id"
TEXT = "text"


def text_of(column: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))
