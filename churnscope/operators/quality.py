"""Data-quality checks: each returns one row (check_name, violations, status).

The checks are built from a few generic shapes (unique key, required values,
references, accepted values, row predicate) and all count in Spark; only the
one-row results reach the driver.  Anti and semi joins replace correlated
NOT EXISTS / EXISTS subqueries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.config import DEFAULT_WINDOWS, ChurnWindows

RESULT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("violations", T.LongType()),
    T.StructField("status", T.StringType()),
])

SUITE_SCHEMA = T.StructType([
    T.StructField("suite", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("violations", T.LongType()),
    T.StructField("status", T.StringType()),
])


def _d(value) -> Column:
    return F.lit(value).cast("date")


def _result(name: str, violations: DataFrame) -> DataFrame:
    """Turn a one-row, one-column count into a check result row."""
    v = F.col(violations.columns[0]).cast("long")
    return violations.select(
        F.lit(name).alias("check_name"), v.alias("violations"),
        F.when(v == 0, "PASS").otherwise("FAIL").alias("status"))


def unique_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Keys carried by two or more rows (keys, not surplus rows)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return _result(name, per_key.agg(F.count_if(F.col("_n") > 1)))


def not_null(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Rows where any of ``columns`` is NULL (empty text is not NULL)."""
    missing = F.lit(False)
    for c in columns:
        missing = missing | F.col(c).isNull()
    return _result(name, df.agg(F.count_if(missing)))


def references(child: DataFrame, parent: DataFrame, key: str, name: str,
               parent_key: str | None = None) -> DataFrame:
    """Child rows whose key matches no parent row."""
    parent_keys = parent.select(F.col(parent_key or key).alias(key))
    orphans = child.join(parent_keys, key, "left_anti")
    return _result(name, orphans.agg(F.count(F.lit(1))))


def accepted_values(df: DataFrame, column: str, allowed: list, name: str) -> DataFrame:
    """Non-NULL values outside ``allowed``."""
    c = F.col(column)
    return _result(name, df.agg(F.count_if(c.isNotNull() & ~c.isin(*allowed))))


def row_predicate(df: DataFrame, bad: Column, name: str) -> DataFrame:
    """Rows for which ``bad`` holds."""
    return _result(name, df.agg(F.count_if(bad)))


def _in(col: str, start, end) -> Column:
    return F.col(col).between(_d(start), _d(end))


def churned_inactive(labels: DataFrame, orders: DataFrame,
                     w: ChurnWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Churned customers that do have a prediction-window order."""
    pred = orders.where(_in("order_date", w.pred_start, w.pred_end)).select("customer_id").distinct()
    bad = labels.where(F.col("is_churned") == 1).join(pred, "customer_id", "left_semi")
    return _result("dq_churned_inactive", bad.agg(F.count(F.lit(1))))


def retained_active(labels: DataFrame, orders: DataFrame,
                    w: ChurnWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Safe customers without a prediction-window order."""
    pred = orders.where(_in("order_date", w.pred_start, w.pred_end)).select("customer_id").distinct()
    bad = labels.where(F.col("is_churned") == 0).join(pred, "customer_id", "left_anti")
    return _result("dq_retained_active", bad.agg(F.count(F.lit(1))))


def label_population(labels: DataFrame, orders: DataFrame,
                     w: ChurnWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Labelled customers without an observation-window order."""
    obs = orders.where(_in("order_date", w.obs_start, w.obs_end)).select("customer_id").distinct()
    bad = labels.join(obs, "customer_id", "left_anti")
    return _result("dq_label_population", bad.agg(F.count(F.lit(1))))


def feature_cutoff(features: DataFrame, orders: DataFrame,
                   w: ChurnWindows = DEFAULT_WINDOWS) -> DataFrame:
    """The latest window order of featured customers is on or before the cutoff.

    Violations are 0 on pass and 1 on fail; no such orders at all fails too.
    """
    obs = orders.where(_in("order_date", w.obs_start, w.obs_end)).join(
        features.select("customer_id"), "customer_id", "left_semi")
    latest = F.max("order_date")
    verdict = F.when(latest.isNull() | (latest > _d(w.obs_end)), 1).otherwise(0)
    return _result("dq_feature_cutoff", obs.agg(verdict))


def future_recency(features: DataFrame, orders: DataFrame,
                   w: ChurnWindows = DEFAULT_WINDOWS) -> DataFrame:
    """(feature row, prediction-window order) pairs whose offset from the cutoff
    equals the recency: a sign that future orders leaked into recency."""
    pred = orders.where(_in("order_date", w.pred_start, w.pred_end)).select(
        "customer_id", F.datediff(_d(w.obs_end), F.col("order_date")).cast("long").alias("_off"))
    pairs = features.select("customer_id", "recency_days").join(pred, "customer_id").where(
        F.col("_off") == F.col("recency_days"))
    return _result("dq_future_recency", pairs.agg(F.count(F.lit(1))))


# Suites and their checks, in run order.
SUITES: dict[str, list[str]] = {
    "schema": ["dq_unique_customers", "dq_unique_orders", "dq_unique_order_items",
               "dq_customer_not_null", "dq_orders_reference_customers",
               "dq_items_reference_orders"],
    "target": ["dq_churned_inactive", "dq_retained_active", "dq_label_population",
               "dq_label_values"],
    "leakage": ["dq_feature_cutoff", "dq_recency_non_negative", "dq_labels_have_features",
                "dq_future_recency"],
}


def build_checks(customers: DataFrame, orders_raw: DataFrame, items_raw: DataFrame,
                 valid_orders: DataFrame, labels: DataFrame, features: DataFrame,
                 w: ChurnWindows = DEFAULT_WINDOWS) -> dict[str, Callable[[], DataFrame]]:
    """Every check as a thunk, keyed by its name (raw tables for the schema suite,
    valid orders, labels and features for the others)."""
    return {
        "dq_unique_customers": lambda: unique_key(customers, "customer_id", "dq_unique_customers"),
        "dq_unique_orders": lambda: unique_key(orders_raw, "order_id", "dq_unique_orders"),
        "dq_unique_order_items": lambda: unique_key(items_raw, "item_id", "dq_unique_order_items"),
        "dq_customer_not_null": lambda: not_null(
            customers, ["name", "email", "signup_date"], "dq_customer_not_null"),
        "dq_orders_reference_customers": lambda: references(
            orders_raw, customers, "customer_id", "dq_orders_reference_customers"),
        "dq_items_reference_orders": lambda: references(
            items_raw, orders_raw, "order_id", "dq_items_reference_orders"),
        "dq_churned_inactive": lambda: churned_inactive(labels, valid_orders, w),
        "dq_retained_active": lambda: retained_active(labels, valid_orders, w),
        "dq_label_population": lambda: label_population(labels, valid_orders, w),
        "dq_label_values": lambda: accepted_values(labels, "is_churned", [0, 1], "dq_label_values"),
        "dq_feature_cutoff": lambda: feature_cutoff(features, valid_orders, w),
        "dq_recency_non_negative": lambda: row_predicate(
            features, F.col("recency_days") < 0, "dq_recency_non_negative"),
        "dq_labels_have_features": lambda: references(
            labels, features, "customer_id", "dq_labels_have_features"),
        "dq_future_recency": lambda: future_recency(features, valid_orders, w),
    }


def run_suite(spark: SparkSession, checks: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Run every check of ``SUITES``; one row per check with its suite.

    All checks run as one Spark job (a union of one-row aggregates).  If that
    job fails, each check is run on its own so a failing check is reported as
    ERROR with NULL violations instead of hiding the others.
    """
    order = [(suite, name) for suite, names in SUITES.items() for name in names]

    def tagged(suite: str, name: str) -> DataFrame:
        return checks[name]().select(F.lit(suite).alias("suite"), "*")

    try:
        parts = [tagged(s, n) for s, n in order]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        rows = {r["check_name"]: r for r in union.collect()}
        results = [(s, n, rows[n]["violations"], rows[n]["status"]) for s, n in order]
    except Exception:
        results = []
        for s, n in order:
            try:
                r = tagged(s, n).collect()[0]
                results.append((s, n, r["violations"], r["status"]))
            except Exception:
                results.append((s, n, None, "ERROR"))
    return spark.createDataFrame(results, SUITE_SCHEMA)


def summarize(results: DataFrame) -> DataFrame:
    """checks, passed, failed (FAIL or ERROR) and the gate outcome."""
    agg = results.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status").isin("FAIL", "ERROR")).alias("failed"))
    return agg.select(
        "checks", "passed", "failed",
        F.when((F.col("failed") == 0) & (F.col("checks") > 0), "PASS")
        .otherwise("FAIL").alias("outcome"))


class QualityGateFailed(RuntimeError):
    """Raised by ``enforce_gate`` when the suite did not pass."""


def enforce_gate(summary: DataFrame) -> None:
    """Raise ``QualityGateFailed`` unless the summary's outcome is PASS."""
    row = summary.collect()[0]
    if row["outcome"] != "PASS":
        raise QualityGateFailed(
            f"quality gate failed: {row['failed']} of {row['checks']} checks failed")
