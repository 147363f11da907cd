"""Physical-plan properties: filters reach the scan, no Python in the hot path."""

from __future__ import annotations

import pytest

from churnscope.plans import dataset, evaluation, portfolio


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,end", [(dataset.observation_orders, "2024-06-30"),
                                     (dataset.item_diversity, "2024-06-30"),
                                     (dataset.customer_features, "2024-08-31")])
def test_window_filter_reaches_parquet_scan(spark, small_dir, job, end):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(job(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in plan
    assert f"LessThanOrEqual(order_date,{end})" in plan


@pytest.mark.parametrize("job", [dataset.customer_features, dataset.churn_labels,
                                 evaluation.model_comparison, portfolio.risk_ranking])
def test_no_python_udf(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(dataset.rfm_features(spark, small_dir))
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_date:date," in plan
