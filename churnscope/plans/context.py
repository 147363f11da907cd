"""Shared, lazily built inputs of the churn jobs for one folder of raw exports.

Every derived DataFrame is built once per context and reused, so a job that
needs features and labels plans them from the same lazy expressions (Catalyst
reuses identical exchanges within one query).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import DEFAULT_WINDOWS, ChurnWindows
from churnscope.operators import cleaning, features, labels
from churnscope.sources.raw import RawTables


class ShopData:
    """Raw exports under ``source_dir`` and the tables derived from them.

    A job that keeps ``every_order`` at hand takes the windows' orders from those.
    """

    def __init__(self, spark: SparkSession, source_dir: str,
                 windows: ChurnWindows = DEFAULT_WINDOWS, every_order: bool = False) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.windows = windows
        self.every_order = every_order
        self.raw = RawTables(spark, source_dir)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.valid_customers(self.raw.customers)

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.valid_orders(self.raw.purchase_orders)

    @cached_property
    def lines(self) -> DataFrame:
        return cleaning.valid_lines(self.raw.order_items, self.orders)

    @cached_property
    def obs_orders(self) -> DataFrame:
        """Valid orders of the observation window, read without
        de-duplicating orders outside it."""
        w = self.windows
        return cleaning.valid_orders_between(self.raw.purchase_orders, w.obs_start, w.obs_end)

    @cached_property
    def label_orders(self) -> DataFrame:
        """Valid orders from the start of observation to the end of prediction."""
        w = self.windows
        if self.every_order:
            return self.orders.where(F.col("order_date").between(F.lit(w.obs_start), F.lit(w.pred_end)))
        return cleaning.valid_orders_between(self.raw.purchase_orders, w.obs_start, w.pred_end)

    @cached_property
    def features(self) -> DataFrame:
        """Features from the same dated orders as the labels, so a job that needs
        both de-duplicates them once (Spark reuses the exchange)."""
        return features.customer_features(
            self.orders if self.every_order else self.raw.purchase_orders, self.raw.order_items, self.windows,
            features.observation_orders(self.label_orders, self.windows))

    def features_of(self, customers: DataFrame) -> DataFrame:
        """Features of the named customers alone, without deriving everyone's."""
        return features.features_of(customers, self.raw.purchase_orders, self.raw.order_items, self.windows)

    @cached_property
    def labels(self) -> DataFrame:
        return labels.churn_labels(self.customers, self.label_orders, self.windows)

    @cached_property
    def requested_ids(self) -> DataFrame:
        """Distinct non-null customer ids named in scoring requests."""
        return (self.raw.score_requests.select("customer_id")
                .where(F.col("customer_id").isNotNull()).distinct())
