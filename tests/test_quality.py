"""Quality checks against their reference SQL, plus seeded failures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnscope.operators import quality

NAMES = [n for names in quality.SUITES.values() for n in names]


def test_checks_fail_on_seeded_faults(spark):
    customers = spark.createDataFrame(
        [(1, "a", "a@x", "2024-01-01"), (1, "a", "a@x", "2024-01-01"), (2, None, "b@x", "2024-01-01")],
        "customer_id long, name string, email string, signup_date string")
    assert quality.unique_key(customers, "customer_id", "u").collect()[0]["violations"] == 1
    assert quality.not_null(customers, ["name", "email"], "n").collect()[0]["violations"] == 1
    labels = spark.createDataFrame([(1, 2), (2, None), (3, 0)], "customer_id long, is_churned int")
    assert quality.accepted_values(labels, "is_churned", [0, 1], "v").collect()[0]["violations"] == 1
    empty = spark.createDataFrame([], "customer_id long")
    orders = spark.createDataFrame([], "customer_id long, order_date date")
    row = quality.feature_cutoff(empty, orders).collect()[0]
    assert (row["violations"], row["status"]) == (1, "FAIL")


def test_suite_reports_errors_and_gate(spark):
    def ok():
        return spark.range(1).select(F.lit("x").alias("check_name"),
                                     F.lit(0).cast("long").alias("violations"),
                                     F.lit("PASS").alias("status"))

    def broken():
        raise ValueError("made-up failure for the test")

    checks = {n: ok for n in NAMES}
    checks["dq_label_values"] = broken
    results = quality.run_suite(spark, checks)
    errors = results.where("status = 'ERROR'").collect()
    assert [r["check_name"] for r in errors] == ["dq_label_values"]
    assert errors[0]["violations"] is None
    summary = quality.summarize(results)
    assert summary.collect()[0]["outcome"] == "FAIL"
    with pytest.raises(quality.QualityGateFailed):
        quality.enforce_gate(summary)
    empty = quality.summarize(results.limit(0))
    assert empty.collect()[0]["outcome"] == "FAIL"
