"""Parsing of the JSON metrics documents written by training runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    element_at,
    get,
    inline,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    max_by,
    posexplode,
    reverse,
    struct,
    transform,
    try_variant_get,
    when,
)

from holdfast.execution import spread, with_expensive_columns
from holdfast.functions.json_text import (
    is_json_object,
    json_number,
    coerce_json_number,
    with_json_object,
)


def _with_entries(runs: DataFrame) -> DataFrame:
    """Parse each valid document into ``entries``, an array of (key, value) in document order.

    A duplicate key keeps its first position and its last value.
    """
    parsed_df = with_json_object(
        spread(runs), "metrics_json", "document", "map<string, variant>"
    )
    keys = map_keys("document")
    values = map_values("document")

    def build_entry(key: Column) -> Column:
        reverse_index = array_position(reverse(keys), key).cast("int")
        return struct(
            key.alias("key"), element_at(values, -reverse_index).alias("value")
        )

    return with_expensive_columns(
        parsed_df, {"entries": transform(array_distinct(keys), build_entry)}
    )


def extract_numeric_metrics(runs: DataFrame) -> DataFrame:
    """Return one row per run and top-level key whose value can be coerced to a number."""
    entries = _with_entries(runs).select("run_id", "finished_at", inline("entries"))
    metrics = entries.select(
        "run_id",
        col("key").alias("metric"),
        "finished_at",
        coerce_json_number(col("value")).alias("metric_value"),
    )
    return metrics.filter(col("metric_value").isNotNull())


def select_best_variants(runs: DataFrame) -> DataFrame:
    """Select each run's variant with the highest AUC, breaking ties by document order.

    A document whose first value is an object lists variants; any other is one unnamed variant.
    """

    def build_candidate(name: Column, auc: Column, logloss: Column) -> Column:
        return struct(
            name.alias("variant_name"),
            json_number(auc).alias("auc"),
            json_number(logloss).alias("logloss"),
        )

    def parse_variant(entry: Column) -> Column:
        fields = (
            try_variant_get(entry.value, f"$.{k}", "variant")
            for k in ("auc", "logloss")
        )
        return build_candidate(entry.key, *fields)

    document = map_from_entries("entries")
    unnamed_variant = build_candidate(
        lit(None).cast("string"), document["auc"], document["logloss"]
    )
    has_variants = is_json_object(get("entries", 0).value)
    candidates = when(has_variants, transform("entries", parse_variant)).otherwise(
        array(unnamed_variant)
    )
    return (
        _with_entries(runs)
        .select("run_id", posexplode(candidates).alias("position", "candidate"))
        .filter(col("candidate.auc").isNotNull())
        .groupBy("run_id")
        .agg(
            max_by("candidate", struct("candidate.auc", -col("position"))).alias(
                "best"
            ),
            count("*").cast("int").alias("n_candidates"),
        )
        .select(
            "run_id", "best.variant_name", "n_candidates", "best.auc", "best.logloss"
        )
    )
