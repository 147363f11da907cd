"""Churn analytics: rates by segment, cohort and cutoff, approximate profiles."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import FEATURE_COLUMNS
from churnscope.functions.text import iso_date, norm_text, strip_space
from churnscope.operators.profile import PROFILE_FEATURES, long_form


def _rate(df: DataFrame, *groups) -> DataFrame:
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_churned") == 1).alias("churned")).withColumn(
        "churn_rate", F.col("churned") / F.col("customers"))


def churn_rate_by_segment_region(labels: DataFrame) -> DataFrame:
    """customers, churned and churn_rate per trimmed lower-case (region, segment)."""
    return _rate(labels, norm_text("region").alias("region"),
                 norm_text("segment").alias("segment"))


def churn_by_signup_cohort(labels: DataFrame, customers: DataFrame) -> DataFrame:
    """Churn rate by sign-up month ('yyyy-MM'); text that is not a valid
    yyyy-MM-dd date after trimming has a NULL cohort."""
    cohort = F.date_format(iso_date(strip_space("signup_date")), "yyyy-MM")
    joined = labels.select("customer_id", "is_churned").join(
        customers.select("customer_id", "signup_date"), "customer_id")
    return _rate(joined, cohort.alias("cohort")).select(
        "cohort", "customers", "churned", "churn_rate")


def _add_months(d: date, months: int) -> date:
    m = d.month - 1 + months
    y, m = d.year + m // 12, m % 12 + 1
    return date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def cutoff_windows(cutoffs: list[date], obs_months: int = 6, pred_months: int = 2) -> list[tuple]:
    """(cutoff, obs_start, pred_end) per cutoff: observation from the first day
    of the month obs_months - 1 before the cutoff's month through the cutoff;
    prediction over the pred_months calendar months after the cutoff's month."""
    out = []
    for c in cutoffs:
        first = date(c.year, c.month, 1)
        obs_start = _add_months(first, -(obs_months - 1))
        after = _add_months(first, pred_months + 1)
        pred_end = date.fromordinal(after.toordinal() - 1)
        out.append((c, obs_start, pred_end))
    return out


def churn_rate_by_cutoff(customers: DataFrame, orders: DataFrame, cutoffs: list[date],
                         obs_months: int = 6, pred_months: int = 2) -> DataFrame:
    """Backtest: labels recomputed at each cutoff, with labelled, churned and rate.

    Orders are first reduced to (customer, day) counts; the few cutoff windows
    (a fixed parameter list, broadcast) are matched to those days, so all
    cutoffs are computed in one aggregation instead of one job each.
    """
    spark = orders.sparkSession
    windows = spark.createDataFrame(
        cutoff_windows(cutoffs, obs_months, pred_months),
        "cutoff date, obs_start date, pred_end date")
    daily = orders.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("k"))
    joined = daily.join(
        F.broadcast(windows),
        F.col("order_date").between(F.col("obs_start"), F.col("pred_end")))
    per_customer = joined.groupBy("cutoff", "customer_id").agg(
        F.sum(F.when(F.col("order_date") <= F.col("cutoff"), F.col("k"))).alias("obs"),
        F.sum(F.when(F.col("order_date") > F.col("cutoff"), F.col("k"))).alias("pred"),
    ).where(F.col("obs") > 0)
    labelled = per_customer.join(customers.select("customer_id"), "customer_id")
    return labelled.groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(F.coalesce(F.col("pred"), F.lit(0)) == 0).alias("churned"),
    ).withColumn("churn_rate", F.col("churned") / F.col("labelled")).orderBy("cutoff")


def feature_percentiles_approx(features: DataFrame, cols=PROFILE_FEATURES,
                               qs=(0.25, 0.5, 0.75, 0.9, 0.99),
                               accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (values present in the data, rank error at most
    n / accuracy) of each feature, from one streaming-sketch aggregation."""
    vals = long_form(features, cols).where(F.col("value").isNotNull())
    agg = vals.groupBy("feature").agg(
        F.percentile_approx("value", list(qs), accuracy).alias("_v"))
    return agg.select(
        "feature",
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                              F.col("_v").alias("value"))))


def approx_active_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month."""
    return orders.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("active_customers"))


def features_changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: customers (rows of ``before``) and changed (customers whose
    feature values differ or who are present on one side only)."""
    cols = ["customer_id", *FEATURE_COLUMNS]
    b = before.select(*cols).withColumn("_in_b", F.lit(True))
    a = after.select(*[F.col(c).alias(f"_a_{c}") if c != "customer_id" else F.col(c) for c in cols]
                     ).withColumn("_in_a", F.lit(True))
    j = b.join(a, "customer_id", "full")
    same = F.lit(True)
    for c in FEATURE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_a_{c}"))
    differs = F.col("_in_b").isNull() | F.col("_in_a").isNull() | ~same
    return j.agg(F.count_if(F.col("_in_b").isNotNull()).alias("customers"),
                 F.count_if(differs).alias("changed"))

