"""Churn analytics jobs: churn rates by group, cohort and cutoff, and
approximate distributions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnscope.config import DEFAULT_WINDOWS
from churnscope.operators import analytics, cleaning, trends
from churnscope.plans.context import ShopData

BACKTEST_CUTOFFS = [date(2024, 3, 31), date(2024, 4, 30), date(2024, 5, 31), date(2024, 6, 30)]


def churn_rate_by_segment_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate of labelled customers per region and segment."""
    return analytics.churn_rate_by_segment_region(ShopData(spark, source_dir).labels)


def churn_by_signup_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate of labelled customers per sign-up month."""
    data = ShopData(spark, source_dir)
    return analytics.churn_by_signup_cohort(data.labels, data.customers)


def churn_rate_by_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate at each monthly backtest cutoff, from orders of the dates these cover."""
    data = ShopData(spark, source_dir)
    windows = analytics.cutoff_windows(BACKTEST_CUTOFFS, 6, 2)
    orders = cleaning.valid_orders_between(data.raw.purchase_orders, min(w[1] for w in windows),
                                           max(w[2] for w in windows))
    return analytics.churn_rate_by_cutoff(data.customers, orders, BACKTEST_CUTOFFS)


def feature_percentiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and tail percentiles of recency, frequency and spend."""
    return analytics.feature_percentiles_approx(ShopData(spark, source_dir).features)


def approx_active_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per calendar month."""
    return analytics.approx_active_customers_by_month(ShopData(spark, source_dir).orders)


def order_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, value, cancellations, returns and new customers month by month."""
    return trends.order_trends(ShopData(spark, source_dir).orders)


def repeat_purchase_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long customers stay away before they buy again, over both churn windows: it
    shows whether two months without an order really mean that a customer has left."""
    return trends.repeat_purchase_curve(ShopData(spark, source_dir).label_orders, DEFAULT_WINDOWS.pred_end)
