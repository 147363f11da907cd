"""Data-quality jobs: single checks, the whole suite and its pass/fail gate.

The schema checks read the raw exports as delivered; the target and leakage
checks read the valid orders and the labels and features derived from them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import quality
from churnscope.plans.context import ShopData
from churnscope.session import source_workspace
from churnscope.sources.tables import TableStore


def _suite_checks(data: ShopData):
    raw = data.raw
    return quality.build_checks(
        raw.customers, raw.purchase_orders, raw.order_items,
        data.orders, data.labels, data.features, data.windows)


def _one(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _suite_checks(ShopData(spark, source_dir))[name]()
    job.__name__ = name
    job.__doc__ = f"Run the {name} check; one row (check_name, violations, status)."
    return job


dq_unique_customers = _one("dq_unique_customers")
dq_unique_orders = _one("dq_unique_orders")
dq_unique_order_items = _one("dq_unique_order_items")
dq_customer_not_null = _one("dq_customer_not_null")
dq_orders_reference_customers = _one("dq_orders_reference_customers")
dq_items_reference_orders = _one("dq_items_reference_orders")
dq_churned_inactive = _one("dq_churned_inactive")
dq_retained_active = _one("dq_retained_active")
dq_label_population = _one("dq_label_population")
dq_label_values = _one("dq_label_values")
dq_feature_cutoff = _one("dq_feature_cutoff")
dq_recency_non_negative = _one("dq_recency_non_negative")
dq_labels_have_features = _one("dq_labels_have_features")
dq_future_recency = _one("dq_future_recency")


def run_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """All fourteen checks; the results are stored as the ``check_results`` table.

    Valid orders, labels and features feed several checks, so they are
    persisted for the run and released afterwards.
    """
    data = ShopData(spark, source_dir, every_order=True)
    data.orders.persist(StorageLevel.MEMORY_AND_DISK)  # labels and features are derived from it
    shared = [data.orders, data.labels, data.features]
    for df in shared[1:]:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = quality.run_suite(spark, _suite_checks(data))
        store = TableStore(spark, source_workspace(spark, source_dir, "tables"))
        version = store.write(results.coalesce(1), "check_results")
    finally:
        for df in shared:
            df.unpersist()
    return store.read("check_results", version)


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals of the suite and its outcome.  Callers that must stop on a
    failed suite pass the result to ``quality.enforce_gate``."""
    return quality.summarize(run_quality_suite(spark, source_dir))
