"""Tests for drift metrics and significance tests against known results."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from holdfast.errors import MissingInputError, SchemaError
from holdfast.operators import drift, drift_tests
from holdfast.operators.reshape import create_local_dataframe
from holdfast.plans import monitoring, sql
from holdfast.settings import STANDARD_DRIFT_TEST
from holdfast.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_rows_equal, run_sql
from tests.samples import sample_dir

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "amount double, plan string, flag int, void double"


def table(spark, rows):
    return create_local_dataframe(spark, rows, SCHEMA)


def test_distances_for_shifted_disjoint_identical_and_null_features(spark):
    reference_df = table(spark, [(float(n), "old", n % 2, None) for n in range(100)])
    current_df = table(spark, [(n + 2.5, "new", n % 2, 1.0) for n in range(100)])
    assert_rows_equal(
        drift.feature_drift(reference_df, current_df).select(
            "feature", "distance", "drifted"
        ),
        [
            ("amount", 2.5 / math.sqrt((100**2 - 1) / 12), False),
            ("plan", math.sqrt(math.log(2)), True),
            ("flag", 0.0, False),
            ("void", None, False),
        ],
    )


def test_tables_sharing_only_id_columns_raise_schema_error(spark):
    reference_df, current_df = (
        create_local_dataframe(spark, [], f"cust_key bigint, {name} int")
        for name in "ab"
    )
    with pytest.raises(SchemaError, match="no feature in common"):
        drift.feature_drift(reference_df, current_df)


@pytest.mark.parametrize(
    ("critical_value", "freedom"),
    [(3.8415, 1), (5.9915, 2), (11.0705, 5), (124.3421, 100), (100_736.7, 100_000)],
)
def test_chi_square_p_value_at_five_percent_critical_values(critical_value, freedom):
    assert drift_tests.chi_square_p_value(critical_value, freedom) == pytest.approx(
        0.05, abs=1e-4
    )


def test_ks_p_value_at_five_percent_critical_value():
    n = 10**8
    assert drift_tests.ks_p_value(1.3581 * math.sqrt(2 / n), n, n) == pytest.approx(
        0.05, abs=1e-4
    )
    assert drift_tests.ks_p_value(0.0, n, n) == 1


def test_significance_test_is_selected_by_feature_type(spark):
    reference_df = table(
        spark, [(float(n), f"plan {n % 25}", int(n < 50), None) for n in range(100)]
    )
    current_df = table(
        spark, [(n + 50.0, f"plan {n % 25}", int(n < 60), None) for n in range(100)]
    )
    report = {
        row.feature: row
        for row in drift_tests.build_drift_report(reference_df, current_df).collect()
    }

    assert {name: (row.test_name, row.drifted) for name, row in report.items()} == {
        "amount": ("kolmogorov_smirnov", True),
        "plan": ("likelihood_ratio", False),
        "flag": ("likelihood_ratio", False),
        "void": ("kolmogorov_smirnov", False),
    }
    cell_counts = [(50, 55), (50, 45), (60, 55), (40, 45)]
    half_g = sum(
        observed * math.log(observed / expected) for observed, expected in cell_counts
    )
    assert report["flag"].score == pytest.approx(math.erfc(math.sqrt(half_g)))
    assert report["void"].score is None
    assert tuple(report["amount"].distribution[0]) == ("0.00 to 14.90", 0.15, 0.0)
    assert tuple(report["plan"].distribution[-1]) == (
        drift_tests.OTHER_CATEGORIES,
        0.2,
        0.2,
    )


def test_method_is_independent_of_sample_size_and_drift_requires_min_distance(spark):
    def run_drift_test(n_rows, config=STANDARD_DRIFT_TEST):
        reference_df = spark.range(n_rows).select((col("id") / n_rows).alias("amount"))
        shifted_df = reference_df.withColumn("amount", col("amount") + 0.02)
        return drift_tests.build_drift_report(reference_df, shifted_df, config).first()

    result_999 = run_drift_test(999)
    result_1001 = run_drift_test(1_001)
    result_20k = run_drift_test(20_000)
    assert result_999.test_name == result_1001.test_name == result_20k.test_name
    assert result_1001.score == pytest.approx(result_999.score, abs=0.02)
    assert result_20k.score < 0.05 and not result_20k.drifted
    assert run_drift_test(
        20_000, replace(STANDARD_DRIFT_TEST, min_distance=0.05)
    ).drifted


def test_small_sample_of_reference_has_few_false_positives(spark):
    reference_df = read_table(spark, sample_dir("sf0.01"), "subscribers").drop(
        "churn_reason"
    )
    report_df = drift_tests.build_drift_report(
        reference_df, reference_df.orderBy(xxhash64("cust_key")).limit(30)
    )
    drift_flags = [row.drifted for row in report_df.collect()]
    assert len(drift_flags) == 22 and sum(drift_flags) <= 2


def test_feature_tables_are_compared_on_shared_columns_and_indicators(spark, data_dir):
    reference_pdf = run_sql(sql.load("feature_table"), data_dir).to_pandas()
    current_pdf = run_sql("FROM feature_records", data_dir).to_pandas()
    for name in set().union(*reference_pdf.indicators):
        reference_pdf[name] = [
            float(name in indicators) for indicators in reference_pdf.indicators
        ]

    expected = []
    for name in set(reference_pdf.columns) & set(current_pdf.columns):
        ref_values, cur_values = (
            np.sort(pdf[name][np.isfinite(pdf[name])])
            for pdf in (reference_pdf, current_pdf)
        )
        grid = np.union1d(ref_values, cur_values)
        p, q = (
            np.searchsorted(values, grid, "right") / len(values)
            for values in (ref_values, cur_values)
        )
        if set(grid) <= {0, 1}:
            p, q = np.diff(p, prepend=0), np.diff(q, prepend=0)
            kl_terms = [
                pmf[pmf > 0] @ np.log(2 * pmf[pmf > 0] / (p + q)[pmf > 0])
                for pmf in (p, q)
            ]
            kind = "categorical"
            distance = math.sqrt(sum(kl_terms) / 2)
        else:
            kind = "numeric"
            distance = abs(p - q)[:-1] @ np.diff(grid) / max(ref_values.std(), 0.001)
        expected.append(
            (name, kind, len(ref_values), len(cur_values), distance, distance >= 0.1)
        )
    drifted_fraction = np.mean([row[-1] for row in expected])
    summary = (
        len(reference_pdf),
        len(current_pdf),
        drifted_fraction,
        drifted_fraction >= 0.5,
    )
    assert_rows_equal(
        monitoring.drift_feature_tables(spark, data_dir),
        [row + summary for row in expected],
    )


def test_drift_jobs_accept_custom_reference_and_current_paths(spark, tmp_path):
    rows = [(n, float(n), ["plan_b"] * (n % 2), "x") for n in range(4)]
    schema = "cust_key bigint, tenure double, indicators array<string>, note string"
    paths = {
        "reference_path": str(tmp_path / "old"),
        "current_path": str(tmp_path / "new.csv"),
    }
    create_local_dataframe(spark, rows, schema).write.parquet(paths["reference_path"])
    with pytest.raises(MissingInputError, match="new.csv"):
        monitoring.drift_feature_tables(spark, "unused", **paths)

    (tmp_path / "new.csv").write_text("other\n1\n")
    with pytest.raises(SchemaError, match="no feature in common"):
        monitoring.drift_feature_tables(spark, "unused", **paths)

    lines = [f'{n + 9},x,{n},"[""plan_b"",""plan_c""]"\n' for n in range(4)]
    (tmp_path / "new.csv").write_text(
        "cust_key,note,tenure,indicators\n" + "".join(lines)
    )
    report_df = monitoring.drift_report(spark, "unused", **paths)
    assert_rows_equal(report_df, [(4, 4, 3, 1, 1 / 3, False, ["plan_b"])])


def test_report_distances_match_sql_and_distributions_sum_to_one(spark, data_dir):
    report_df = monitoring.drift_test_report(spark, data_dir)
    distances_df = report_df.select(
        "feature", "kind", "n_reference", "n_current", "distance"
    )
    expected_sql = f"SELECT * EXCLUDE drifted FROM ({sql.load('drift_by_feature')})"
    assert_matches_sql(distances_df, expected_sql, data_dir)
    for row in report_df.collect():
        assert sum(
            bucket.reference_share for bucket in row.distribution
        ) == pytest.approx(1)
        assert sum(
            bucket.current_share for bucket in row.distribution
        ) == pytest.approx(1)
