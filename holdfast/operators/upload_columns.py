"""Profile the columns of uploaded files and detect the churn label column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    lower,
    posexplode_outer,
    struct,
    transform,
    when,
)

from holdfast.columns import LABEL
from holdfast.functions.csv_text import field_at
from holdfast.functions.numbers import INTEGER_PATTERN, decimal_value
from holdfast.functions.text import churn_flag, normal_name
from holdfast.operators.joins import join_lookup_table
from holdfast.operators.uploads import index_of, is_record, parse_lines

TARGET = "target_column"

# Ordered from narrowest to widest; a column's inferred type is the widest among its fields.
FIELD_TYPES = ("empty", "integer", "number", "text")


def _explode_cells(parsed_files: DataFrame) -> DataFrame:
    """Explode files into one row per line and header field; values are null on the header line.

    An empty file or a line with more fields than headers gives one row with a null
    ``column_position``.
    """
    lines = parse_lines(parsed_files)
    exploded_header = posexplode_outer(when(~col("overlong"), col("header")))
    return lines.select(
        "file_id", "record_no", "fields", exploded_header.alias("index", "raw_name")
    ).select(
        "file_id",
        "record_no",
        (col("index") + 1).alias("column_position"),
        "raw_name",
        when(is_record(), field_at(col("fields"), col("index"))).alias("value"),
    )


def profile_columns(parsed_files: DataFrame) -> DataFrame:
    """Profile each file's columns: normalised name, name collisions, inferred type, null count."""
    value = col("value")
    field_type = (
        when(value.isNull(), FIELD_TYPES.index("empty"))
        .when(decimal_value(value).isNull(), FIELD_TYPES.index("text"))
        .when(value.rlike(INTEGER_PATTERN), FIELD_TYPES.index("integer"))
        .otherwise(FIELD_TYPES.index("number"))
    )
    profiles = (
        _explode_cells(parsed_files)
        .dropna(subset="column_position")
        .groupBy("file_id", "column_position", "raw_name")
        .agg(
            get(lit(list(FIELD_TYPES)), F.max(field_type)).alias("inferred_type"),
            count_if(is_record()).alias("n_records"),
            count_if(is_record() & value.isNull()).alias("n_missing"),
        )
        .withColumn("normal_name", normal_name(col("raw_name")))
    )
    name_count = count("*").over(Window.partitionBy("file_id", "normal_name"))
    return profiles.select(
        "file_id",
        "column_position",
        "raw_name",
        "normal_name",
        (name_count > 1).alias("name_clash"),
        "inferred_type",
        "n_records",
        "n_missing",
    )


def _find_churn_columns(
    parsed_files: DataFrame, priority_headers: list[str], check: Column
) -> DataFrame:
    """Return (file_id, column_position, raw_name, passes) for columns with "churn" in their name.

    ``passes`` is the aggregate ``check`` over the column's values. Records of files with one of the
    ``priority_headers`` are skipped, as they can't change the target. Every file gets at least one
    row, even if no column matches.
    """
    has_priority_header = arrays_overlap("header", lit(priority_headers))
    lines = when(has_priority_header, F.slice("lines", 1, 1)).otherwise(col("lines"))
    is_file_placeholder = coalesce(
        (col("column_position") == 1) & ~is_record(), lit(True)
    )
    return (
        _explode_cells(parsed_files.withColumn("lines", lines))
        .filter(lower("raw_name").contains("churn") | is_file_placeholder)
        .groupBy("file_id", "column_position", "raw_name")
        .agg(check.alias("passes"))
    )


def _select_first_match(candidates: DataFrame, rule: Column) -> DataFrame:
    """Select each file's leftmost column with the lowest ``rule`` number; nulls if none matches."""
    match = struct(rule.alias("matched_rule"), "column_position", "raw_name")
    best = candidates.groupBy("file_id").agg(
        F.min(when(rule.isNotNull(), match)).alias("best")
    )
    return best.select(
        "file_id", col("best.raw_name").alias(TARGET), "best.matched_rule"
    )


def _with_normalised_headers(parsed_files: DataFrame) -> DataFrame:
    return parsed_files.withColumn("header", transform("header", normal_name))


def infer_raw_target_columns(parsed_files: DataFrame) -> DataFrame:
    """Infer each file's churn column from its raw headers and report which rule matched.

    Rules 1 and 2 match the exact headers ``Churn`` and ``churn``. Rule 3 matches the leftmost
    binary column whose name contains "churn" and "yes"; rule 4 is the same without the "yes".
    """
    name = col("raw_name")
    is_binary_churn = col("passes") & lower(name).contains("churn")
    rule = (
        when(name == "Churn", 1)
        .when(name == "churn", 2)
        .when(is_binary_churn & lower(name).contains("yes"), 3)
        .when(is_binary_churn, 4)
    )
    is_binary = count_distinct("value") <= 2
    return _select_first_match(
        _find_churn_columns(parsed_files, ["Churn", "churn"], is_binary), rule
    )


def infer_label_columns(parsed_files: DataFrame) -> DataFrame:
    """Infer each file's label column from its normalised headers; null if it has none.

    Prefers ``churn``, then ``churn_flag``, then the leftmost ``churn_*`` containing only 0 and 1.
    """
    is_flag = count(_parse_binary_label(col("value"))) == count("value")
    deduplicated_columns = (
        _find_churn_columns(
            _with_normalised_headers(parsed_files), ["churn", LABEL], is_flag
        )
        .groupBy("file_id", "raw_name")
        .agg(F.min(struct("column_position", "passes")).alias("leftmost"))
        .select("file_id", "raw_name", "leftmost.*")
    )
    name = col("raw_name")
    rule = (
        when(name == "churn", 1)
        .when(name == LABEL, 2)
        .when(col("passes") & name.startswith("churn_"), 3)
    )
    return _select_first_match(deduplicated_columns, rule).drop("matched_rule")


def labels(parsed_files: DataFrame, targets: DataFrame) -> DataFrame:
    """Extract each landed record's 0/1 churn label, using its file's column in ``targets``."""
    candidates = F.filter("header", lambda name: name.startswith("churn")).alias(
        "candidates"
    )

    # Project only the candidate label fields before the join.
    def get_field(name: Column) -> Column:
        return field_at(col("fields"), index_of("header", name))

    projected = (
        parse_lines(_with_normalised_headers(parsed_files), candidates)
        .filter(is_record() & ~col("overlong"))
        .withColumn("values", transform("candidates", get_field))
        .select("file_id", "record_no", "candidates", "values")
    )
    target = col(TARGET)
    value = get("values", index_of("candidates", target))
    flag = when(target == "churn", churn_flag(value)).otherwise(
        _parse_binary_label(value)
    )
    with_target = join_lookup_table(
        projected, targets, {"file_id": col("file_id")}, "inner"
    )
    return with_target.select("file_id", "record_no", target, flag.alias(LABEL))


def _parse_binary_label(text: Column) -> Column:
    number = decimal_value(text)
    return when(number == 1, 1).when(number == 0, 0)
