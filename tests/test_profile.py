"""Profiling and analytics jobs against their reference SQL; approximate
jobs against exact answers computed here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.operators import profile as prof_ops
from churnscope.plans import analytics, dataset, profile
from churnscope.plans.sql import reference_sql
from tests.oracle import assert_same_rows, duckdb_rows

JOBS = [
    ("region_distribution", profile.region_distribution, True, 1e-9),
    ("dataset_summary", profile.dataset_summary, False, 1e-9),
    ("feature_histogram", profile.feature_histogram, False, 1e-9),
    ("feature_density", profile.feature_density, False, 1e-7),
    ("feature_correlation", profile.feature_correlation, False, 1e-6),
    ("customer_directory", profile.customer_directory, True, 1e-9),
    ("table_preview", profile.table_preview, False, 1e-9),
    ("table_overview", profile.table_overview, False, 1e-9),
    ("churn_rate_by_segment_region", analytics.churn_rate_by_segment_region, False, 1e-9),
    ("churn_by_signup_cohort", analytics.churn_by_signup_cohort, False, 1e-9),
    ("churn_rate_by_cutoff", analytics.churn_rate_by_cutoff, True, 1e-9),
    ("order_trends", analytics.order_trends, True, 1e-9),
    ("repeat_purchase_curve", analytics.repeat_purchase_curve, True, 1e-9),
]


@pytest.mark.parametrize("name,job,ordered,rel", JOBS, ids=[j[0] for j in JOBS])
def test_matches_reference(spark, odd_dir, name, job, ordered, rel):
    assert_same_rows(job(spark, odd_dir), odd_dir, reference_sql(name), ordered=ordered, rel=rel)


def test_percentiles_within_rank_error(spark, small_dir):
    got = analytics.feature_percentiles_approx(spark, small_dir).collect()
    feats = dataset.customer_features(spark, small_dir)
    assert len(got) == 15
    for r in got:
        values = sorted(float(v[0]) for v in feats.select(r["feature"]).collect())
        n = len(values)
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks, "value must be present in the data"
        assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_active_customers_close_to_exact(spark, small_dir):
    got = {r["month"]: r["active_customers"] for r in
           analytics.approx_active_customers_by_month(spark, small_dir).collect()}
    _, exact = duckdb_rows(small_dir, reference_sql("observation_orders").replace(
        "SELECT order_id, customer_id, order_date, total_amount, status FROM obs",
        "SELECT strftime(order_date, '%Y-%m'), count(DISTINCT customer_id) FROM vo GROUP BY 1"))
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n


def test_histogram_constant_column_in_first_bin(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "customer_id long, x double")
    rows = prof_ops.feature_histogram(df, ["x"], bins=4).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [2, 0, 0, 0]


def test_correlation_null_for_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, None)], "a double, b double")
    rows = prof_ops.feature_correlation(df, ["a", "b"]).collect()
    assert rows[0]["r"] is None


def test_preview_handles_dense_repeats(spark):
    rows = [(1, "x")] * 150 + [(2, "y"), (3, "z"), (4, "w"), (5, "v"), (6, "u")]
    df = spark.createDataFrame(rows, "k long, v string")
    got = prof_ops.table_preview("t", df).orderBy("position").collect()
    assert [r["key"] for r in got] == [1, 2, 3, 4, 5]
    assert got[0]["row_text"] == "1|x"


def test_density_skips_zero_deviation(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0)], "customer_id long, x double")
    assert prof_ops.feature_density(df, ["x"]).count() == 0
    df2 = df.union(spark.createDataFrame([(3, 4.0)], df.schema))
    assert prof_ops.feature_density(df2, ["x"]).where(F.col("density") > 0).count() == 200


def test_numeric_columns_and_formats(spark):
    from churnscope.functions.formatting import currency, percent, signed_percent

    df = spark.createDataFrame([(1, "a", 0.1234, -1234.5)], "k long, s string, r double, m double")
    assert prof_ops.numeric_columns(df).columns == ["k", "r", "m"]
    row = df.select(percent("r"), currency("m"), signed_percent(F.col("r") * 100),
                    signed_percent(F.lit(-5.0))).collect()[0]
    assert tuple(row) == ("12.3%", "-$1,234.50", "+12.3%", "-5.0%")


def test_eda_report(spark, odd_dir):
    assert_same_rows(profile.eda_report(spark, odd_dir), odd_dir, reference_sql("eda_report"))


def test_correlation_with_gaps_and_constant_columns(spark):
    rng = np.random.default_rng(4)
    table = rng.normal(1e5, 3, (900, 4))
    table[:, 1] += table[:, 0]
    table[rng.random(table.shape) < 0.2] = np.nan
    table[:, 3] = 0.1  # constant
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) + (None,) for r in table]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double").repartition(7)
    found = {(r.a, r.b): r.r for r in prof_ops.feature_correlation(df, "abcde").collect()}
    assert len(found) == 10
    for (a, b), r in found.items():
        if {a, b} & {"d", "e"}:
            assert r is None
        else:
            both = table[:, ["abcd".index(a), "abcd".index(b)]]
            both = both[~np.isnan(both).any(axis=1)]
            assert r == pytest.approx(np.corrcoef(both.T)[0, 1], abs=1e-6)
    assert all(r.r is None for r in prof_ops.feature_correlation(df.limit(0), "abcde").collect())
