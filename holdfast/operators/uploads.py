"""Parse customer CSV files uploaded by branches, using each file's own header.

A row holds a whole file or one chunk of a large file. Every chunk starts with the file's header,
and ``skipped`` is the number of records in the preceding chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    explode,
    floor,
    format_string,
    get,
    greatest,
    lit,
    md5,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from holdfast.columns import (
    BILLING_COLUMNS,
    CATEGORY_COLUMNS,
    IDENTIFIERS,
    KEY,
    leaks_label,
)
from holdfast.execution import materialize, with_expensive_columns
from holdfast.functions.csv_text import csv_fields, csv_lines, field_at
from holdfast.functions.numbers import decimal_value, integer_or_null
from holdfast.functions.text import blank_to_null, normal_name
from holdfast.operators.joins import join_lookup_table
from holdfast.operators.ordering import with_rank
from holdfast.operators.reshape import latest_per_key
from holdfast.sources.schemas import infer_numeric_types

# Headers required in every customer file, matched exactly.
REQUIRED_HEADERS = ("customerID", "tenure", "MonthlyCharges", "TotalCharges", "Churn")

# Headers that map to dedicated columns in the landing table.
STANDARD_HEADERS = (*REQUIRED_HEADERS, "Contract", "PaymentMethod", "InternetService")
STANDARD_COLUMNS = tuple(header.lower() for header in STANDARD_HEADERS)

LANDED = "landed"
QUARANTINED = "quarantined"

LANDED_SCHEMA = ", ".join(
    [
        "file_id bigint",
        "record_no int",
        *(f"{name} string" for name in STANDARD_COLUMNS),
    ]
)

LINES_PER_BLOCK = 1_000


def from_lines(lines: DataFrame) -> DataFrame:
    """Group the output of ``csv_files.read_lines`` into upload chunks of bounded size."""
    numbered = with_rank(lines, ["file"], [asc("place")])
    headers = numbered.filter("rank = 1").select("file", col("value").alias("header"))
    chunk_index = floor(greatest(col("rank") - 2, lit(0)) / LINES_PER_BLOCK)
    sorted_lines = sort_array(
        collect_list(when(col("rank") > 1, struct("rank", "value")))
    )
    chunks = numbered.groupBy("file", chunk_index.alias("part")).agg(
        sorted_lines["value"].alias("records")
    )
    return join_lookup_table(
        chunks, materialize(headers), {"file": col("file")}
    ).select(
        "file.file_name",
        col("file.file_modification_time").alias("uploaded_at"),
        concat_ws("\n", "header", "records").alias("csv_text"),
        (col("part") * LINES_PER_BLOCK).cast("int").alias("skipped"),
    )


def with_lines_and_header(files: DataFrame) -> DataFrame:
    """Add each file's ``lines``, its ``header`` and any missing required headers."""
    if "skipped" not in files.columns:
        files = files.withColumn("skipped", lit(0))
    with_lines = with_expensive_columns(files, {"lines": csv_lines(col("csv_text"))})
    header = coalesce(csv_fields(get("lines", 0)), array())
    missing = array_except(lit(list(REQUIRED_HEADERS)), "header")
    return (
        with_expensive_columns(with_lines, {"header": header})
        .withColumn("missing_columns", missing)
        .withColumn("header_complete", size("missing_columns") == 0)
    )


def parse_lines(parsed_files: DataFrame, *file_columns: Column | str) -> DataFrame:
    """Parse each line into (file_id, header, *file_columns, record_no, fields, overlong).

    Files are split into blocks of lines and repartitioned to parse large files in parallel.
    The header is record 0. An empty file gives one row with a null record number.
    """
    starts = sequence(lit(1), greatest(size("lines"), lit(1)), lit(LINES_PER_BLOCK))
    blocks = transform(starts, lambda start: F.slice("lines", start, LINES_PER_BLOCK))
    skipped = col("skipped")
    line_no = col("block") * LINES_PER_BLOCK + col("offset")
    numbered_blocks = posexplode(blocks).alias("block", "lines")
    return (
        parsed_files.select(
            "file_id", "header", *file_columns, skipped, numbered_blocks
        )
        .repartition("file_id", skipped, "block")
        .select("*", posexplode_outer("lines").alias("offset", "line"))
        .filter((skipped == 0) | (line_no > 0))
        .withColumn("record_no", skipped + line_no)
        .withColumn("fields", csv_fields(col("line")))
        .withColumn("overlong", size("fields") > size("header"))
        .drop("lines", "skipped", "block", "offset", "line")
    )


def is_record() -> Column:
    """Check whether a row from ``parse_lines`` is a data record rather than the header."""
    return col("record_no") > 0


def index_of(names: Column | str, name: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of ``name``, or -1 if not found."""
    return (array_position(names, name) - 1).cast("int")


def validate_files(parsed_files: DataFrame, strict: bool) -> DataFrame:
    """Mark each file or chunk as accepted or rejected, retaining rejected CSV text for repair."""
    header_complete = col("header_complete")
    accepted = header_complete | lit(not strict)
    reason = concat(
        lit("missing required columns: "), array_join("missing_columns", ", ")
    )
    return parsed_files.select(
        "file_id",
        "file_name",
        "uploaded_at",
        "skipped",
        accepted.alias("accepted"),
        "missing_columns",
        when(~header_complete, reason).alias("reason"),
        when(~accepted, col("csv_text")).alias("csv_text"),
    )


def extract_records(parsed_files: DataFrame, strict: bool) -> DataFrame:
    """Extract every record from the accepted files, with all its fields and landing ``status``."""
    accepted = parsed_files.filter("header_complete") if strict else parsed_files
    indexes = array(*(index_of("header", header) for header in STANDARD_HEADERS))
    lines = parse_lines(accepted, "header_complete", indexes.alias("indexes"))

    has_extra_fields = col("overlong")
    reason = format_string("%d fields under %d headers", size("fields"), size("header"))
    standard_columns = [
        field_at(col("fields"), col("indexes")[position]).alias(name)
        for position, name in enumerate(STANDARD_COLUMNS)
    ]
    return lines.filter(is_record()).select(
        "file_id",
        "record_no",
        *standard_columns,
        "header_complete",
        "header",
        "fields",
        when(has_extra_fields, reason).alias("reason"),
        when(has_extra_fields, QUARANTINED).otherwise(LANDED).alias("status"),
    )


def select_landed_records(records: DataFrame, *extra: str) -> DataFrame:
    """Select the key, standard and ``extra`` columns of landed rows from ``extract_records``."""
    landed_records = records.filter(col("status") == LANDED)
    return landed_records.select("file_id", "record_no", *STANDARD_COLUMNS, *extra)


def get_latest_records(parsed_files: DataFrame) -> DataFrame:
    """Return the ``header`` and ``fields`` of the latest valid record for each ``customerid``.

    Recency is determined by upload time, then file id, then record number. ``cust_key`` is a hash
    of the id, so it is stable across uploads. Records with a blank id can't be attributed to a
    customer and are dropped. Header names are normalised.
    """
    valid_files = parsed_files.filter("header_complete").withColumn(
        "header", transform("header", normal_name)
    )
    customer_id = blank_to_null(
        field_at(col("fields"), index_of("header", "customerid"))
    )
    lines = parse_lines(valid_files, "uploaded_at").filter(
        is_record() & ~col("overlong")
    )
    valid_records = lines.withColumn("customerid", customer_id).dropna(
        subset="customerid"
    )
    latest_records = latest_per_key(
        valid_records, ["customerid"], ["uploaded_at", "file_id", "record_no"]
    )
    surrogate_key = conv(substring(md5("customerid"), 1, 16), 16, -10).cast("long")
    return latest_records.select(
        surrogate_key.alias(KEY), "customerid", "header", "fields"
    )


def _get_field(name: str) -> Column:
    return field_at(col("fields"), index_of("header", name))


def to_standard_extract(latest_records: DataFrame) -> DataFrame:
    """Convert the output of ``get_latest_records`` to the standard raw customer extract schema."""
    names = (*BILLING_COLUMNS, "seniorcitizen", *CATEGORY_COLUMNS, "churn")
    numeric_columns = {
        "tenure": integer_or_null(decimal_value(col("tenure"))).try_cast("int"),
        "monthlycharges": decimal_value(col("monthlycharges")),
        "seniorcitizen": integer_or_null(decimal_value(col("seniorcitizen"))).try_cast(
            "int"
        ),
    }
    untyped_extract = latest_records.select(
        *IDENTIFIERS, *(_get_field(name).alias(name) for name in names)
    )
    return untyped_extract.withColumns(numeric_columns)


def to_full_extract(latest_records: DataFrame) -> DataFrame:
    """Expand the output of ``get_latest_records`` to one column per header, inferring types."""
    latest_records = materialize(latest_records)
    headers = (
        latest_records.select("header")
        .distinct()
        .select(explode("header"))
        .distinct()
        .collect()
    )
    names = sorted(
        {name for (name,) in headers}.union(BILLING_COLUMNS, ["churn"]) - {*IDENTIFIERS}
    )
    untyped_extract = latest_records.select(
        *IDENTIFIERS, *(_get_field(name).alias(name) for name in names)
    )
    features = [name for name in names if not leaks_label(name)]
    return infer_numeric_types(materialize(untyped_extract), features, BILLING_COLUMNS)
