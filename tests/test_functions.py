"""Tests for column expressions on edge-case values."""

import csv
import io
import random
from datetime import date

from pyspark.sql.functions import col, raise_error, transform

from holdfast.functions import csv_text, numbers, periods, text
from holdfast.operators.reshape import create_local_dataframe


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def test_blank_strings_become_null_and_others_are_unchanged(spark):
    blanks = ["", None, *text.WHITE_SPACE, text.WHITE_SPACE]
    non_blanks = [" a ", "~~", "\x00", "\u200b", "é"]
    assert (
        evaluate(spark, text.blank_to_null, blanks + non_blanks)
        == [None] * len(blanks) + non_blanks
    )


def test_decimal_value_parses_only_finite_decimal_strings(spark):
    valid_cases = {
        "12": 12.0,
        "\u00a0-1.5\n": -1.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1E-2": 0.01,
    }
    invalid_cases = [
        "",
        ".",
        "1,204.50",
        "$7.00",
        "NaN",
        "Infinity",
        "1e999",
        "1f",
        "0x10",
        "١٢",
        None,
    ]
    expected = [*valid_cases.values(), *[None] * len(invalid_cases)]
    assert (
        evaluate(spark, numbers.decimal_value, [*valid_cases, *invalid_cases])
        == expected
    )


def test_churn_labels_are_trimmed_and_case_insensitive(spark):
    labels = ["Yes", " yes\t", "TRUE", "1", "No", "y", "1.0", "", None]
    assert evaluate(spark, text.churn_flag, labels) == [1, 1, 1, 1, 0, 0, 0, 0, 0]


def test_values_and_column_names_are_normalised_consistently(spark):
    names = [" Monthly  Charges\u00a0", "Überweisung", "a\tb"]
    expected = ["monthly__charges", "überweisung", "a\tb"]
    assert evaluate(spark, text.normal_name, names) == expected
    assert [text.normalize_column_name(name) for name in names] == expected


def test_floor_fraction_of_avoids_floating_point_error(spark):
    counts = [100, 3, 10**15]
    actual = evaluate(
        spark, lambda n: numbers.floor_fraction_of(n, 0.29), counts, "bigint"
    )
    assert actual == [29, 0, 29 * 10**13]


def test_week_and_month_boundaries_are_at_midnight_utc(spark):
    timestamps = [
        "2025-08-31 23:59:59.999999Z",
        "2025-09-01 00:00:00Z",
        "1969-12-31 23:59:59.5Z",
    ]
    week_starts = evaluate(
        spark, lambda ts: periods.week_start(ts.cast("timestamp")), timestamps
    )
    month_starts = evaluate(
        spark, lambda ts: periods.month_start(ts.cast("timestamp")), timestamps
    )
    assert week_starts == [date(2025, 8, 25), date(2025, 9, 1), date(1969, 12, 29)]
    assert month_starts == [date(2025, 8, 1), date(2025, 9, 1), date(1969, 12, 1)]


def test_csv_fields_parses_stdlib_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a ,"\\é', k=rng.randrange(5))) for _ in range(1 + n % 6)]
        for n in range(500)
    ]
    records.append(['long, "quoted" ' * 20_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(spark, csv_text.csv_fields, buffer.getvalue().splitlines()) == records
    )


def test_normalize_names_matches_element_wise_transform(spark):
    # Synthetic names whose delimiters, whitespace and letters could be mishandled once concatenated.
    names = [
        "Plan_Two Year",
        "A|B",
        "|",
        " a",
        "b ",
        "a  b",
        "a\nB",
        "c\n",
        "\u00a0Σ",
        "",
        None,
    ]
    arrays = [None, [], *([a] for a in names), *([a, b] for a in names for b in names)]
    df = create_local_dataframe(
        spark, [(array,) for array in arrays], "names array<string>"
    )
    actual = df.select(text.normalize_names(col("names"))).collect()
    assert actual == df.select(transform("names", text.normal_name)).collect()


def test_normalize_names_skips_element_wise_transform_for_simple_names(
    spark, monkeypatch
):
    monkeypatch.setattr(
        text, "normal_name", lambda name: raise_error(name).cast("string")
    )
    df = create_local_dataframe(
        spark, [(["Plan_Two Year", "Pays_By (Card)"],)], "names array<string>"
    )
    [(actual,)] = df.select(text.normalize_names(col("names"))).collect()
    assert actual == ["plan_two_year", "pays_by_(card)"]
