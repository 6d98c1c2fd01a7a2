"""Tests for splits, samples and treatment assignment: sizes, determinism and independence from keys."""

import math
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from holdfast.operators import sampling
from holdfast.plans import preparation
from holdfast.sources.csv_files import read_csv
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace
from tests.comparison import assert_rows_equal
from tests.samples import make_customer, sample_dir, write_tables


def are_uncorrelated(x, y):
    return abs(np.corrcoef(x, y)[0, 1]) < 4 / math.sqrt(len(x))


@pytest.mark.usefixtures("many_partitions")
def test_split_has_exact_proportions_per_label(spark):
    split_pdf = preparation.stratified_split(spark, sample_dir("sf0.01")).toPandas()
    assert split_pdf.cust_key.is_unique
    for _, stratum in split_pdf.groupby("churn_flag"):
        sizes = stratum.split_name.value_counts()
        assert sizes["test"] == sizes["validation"] == round(0.2 * len(stratum))
    assert are_uncorrelated(split_pdf.cust_key.rank(), split_pdf.split_name == "test")


def test_split_depends_on_seed_but_not_partitioning_or_duplicates(spark):
    customers_df = spark.range(300).select(
        col("id").alias("cust_key"), (col("id") < 2).cast("int").alias("churn_flag")
    )
    baseline = sampling.stratified_split(
        customers_df, sampling.THREE_WAY_SPLIT
    ).collect()
    shuffled_df = customers_df.union(customers_df.where("cust_key > 200")).repartition(
        5
    )
    assert_rows_equal(
        sampling.stratified_split(shuffled_df, sampling.THREE_WAY_SPLIT).distinct(),
        baseline,
    )
    reseeded = sampling.stratified_split(
        customers_df, sampling.THREE_WAY_SPLIT, seed=7
    ).collect()
    assert set(reseeded) != set(baseline)


@pytest.mark.parametrize(
    "held_out", [sampling.THREE_WAY_SPLIT, {"none": 0.0, "a": 0.5, "b": 0.5}]
)
def test_split_follows_hash_order_without_global_sort(spark, monkeypatch, held_out):
    def fail_on_global_sort(*_):
        raise AssertionError("All keys were sorted")

    customers_df = spark.range(20_003).selectExpr(
        "nullif(id, 9) AS cust_key",
        "CASE WHEN id = 0 THEN 2 WHEN id > 3 THEN int(id % 4 = 0) END AS churn_flag",
    )
    sorted_rows = customers_df.orderBy(
        "churn_flag", xxhash64(lit("split:42"), "cust_key")
    ).collect()
    expected = []
    for _, stratum in groupby(sorted_rows, lambda row: row.churn_flag):
        rows, split_names = list(stratum), []
        for name, fraction in held_out.items():
            split_names += [name] * math.floor(fraction * len(rows) + 0.5)
        expected += [
            (*row, name) for row, name in zip(rows, split_names + ["train"] * len(rows))
        ]

    monkeypatch.setattr(type(customers_df), "repartitionByRange", fail_on_global_sort)
    assert_rows_equal(
        sampling.stratified_split(customers_df.union(customers_df), held_out),
        expected * 2,
    )


def test_treatment_is_near_target_rate_and_independent_of_split(spark):
    assigned_df = preparation.assign_treatment(spark, sample_dir("sf0.01"))
    single_label_df = assigned_df.withColumn("churn_flag", lit(0))
    split_pdf = sampling.stratified_split(
        single_label_df, sampling.TWO_WAY_SPLIT
    ).toPandas()
    assert split_pdf.cust_key.is_unique
    assert abs(split_pdf.treatment.sum() - 0.3 * len(split_pdf)) < 4 * math.sqrt(
        0.21 * len(split_pdf)
    )
    assert are_uncorrelated(split_pdf.treatment, split_pdf.cust_key.rank())
    assert are_uncorrelated(split_pdf.treatment, split_pdf.split_name == "train")


def test_sample_is_stratified_and_fully_exported(spark, data_dir, tmp_path):
    sample_df = preparation.seed_sample(spark, data_dir, str(tmp_path))
    strata = (
        preparation.stratified_split(spark, data_dir)
        .groupBy("churn_flag")
        .count()
        .collect()
    )
    assert_rows_equal(
        sample_df.groupBy("churn_flag").count(),
        [(y, round(0.2 * n)) for y, n in strata],
    )

    schema = read_table(spark, data_dir, "subscribers").schema
    exported_df = read_csv(
        spark, Workspace(spark, tmp_path).path("seed_sample"), schema
    )
    assert_rows_equal(
        exported_df.select("cust_key"), sample_df.select("cust_key").collect()
    )


def test_sample_is_unstratified_when_label_is_missing(spark, tmp_path):
    extract = [make_customer(key) for key in range(23)] * 2
    input_dir = write_tables(tmp_path, without=("churn",), subscribers=extract)
    assert preparation.seed_sample(spark, input_dir).count() == 5


def test_uplift_groups_cover_every_customer_once(spark, tmp_path):
    extract = [make_customer(key, treatment=1, churn="Yes") for key in range(10)]
    extract += [make_customer(key) for key in range(10, 29)] + [
        make_customer(29, treatment=None)
    ]
    groups_df = preparation.uplift_groups(
        spark, write_tables(tmp_path, subscribers=extract * 2)
    )
    assert_rows_equal(
        groups_df,
        [
            ("train", 1, 8, 1),
            ("validation", 1, 2, 1),
            ("train", 0, 16, 0),
            ("validation", 0, 4, 0),
        ],
    )
