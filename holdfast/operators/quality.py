"""Data quality checks for the warehouse layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)


def run_quality_checks(df: DataFrame, layer: str) -> DataFrame:
    """Check in one pass that ``customer_id`` is non-null and unique and ``churn`` is non-null."""
    counts_by_id = df.groupBy("customer_id").agg(
        count("*").alias("n_rows"),
        count_if(col("churn").isNull()).alias("n_unlabelled"),
    )
    has_id = col("customer_id").isNotNull()
    n_rows = col("n_rows")
    is_duplicate = has_id & (n_rows > 1)

    def build_result(name: str, failures: Column, failing_rows: Column) -> Column:
        return struct(
            lit(name).alias("test_name"),
            coalesce(failures, lit(0)).alias("failures"),
            coalesce(failing_rows, lit(0)).alias("failing_rows"),
        )

    n_null_ids = F.sum(when(~has_id, n_rows))
    n_null_labels = F.sum("n_unlabelled")
    results = array(
        build_result("not_null_customer_id", n_null_ids, n_null_ids),
        build_result("not_null_churn", n_null_labels, n_null_labels),
        build_result(
            "unique_customer_id",
            count_if(is_duplicate),
            F.sum(when(is_duplicate, n_rows)),
        ),
    )
    return (
        counts_by_id.agg(results.alias("outcomes"))
        .select(lit(layer).alias("layer"), inline("outcomes"))
        .withColumn("passed", col("failures") == 0)
    )
