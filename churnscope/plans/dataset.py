"""Jobs that derive the churn dataset from a folder of raw exports.

Each function takes ``(spark, source_dir)`` and returns a lazy DataFrame; the
folder holds one Parquet table per raw export (see ``sources.raw``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.config import FEATURE_COLUMNS
from churnscope.operators import features as feat
from churnscope.operators import prepare
from churnscope.plans.context import ShopData
from churnscope.session import source_workspace
from churnscope.sources.tables import TableStore


def observation_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders inside the observation window, as stored."""
    return ShopData(spark, source_dir).obs_orders


def rfm_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per active customer."""
    data = ShopData(spark, source_dir)
    return feat.rfm(data.obs_orders, data.windows)


def spend_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean order values, their recent trend and recent versus earlier counts."""
    data = ShopData(spark, source_dir)
    return feat.spend_trends(data.obs_orders, data.windows)


def status_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancel and return shares of each customer's window orders."""
    data = ShopData(spark, source_dir)
    return feat.status_rates(data.obs_orders, data.windows)


def order_regularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Truncated mean gap between consecutive window orders."""
    data = ShopData(spark, source_dir)
    return feat.order_regularity(data.obs_orders, data.windows)


def item_diversity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct categories and products and mean line quantity per customer."""
    data = ShopData(spark, source_dir)
    return feat.item_diversity(data.raw.order_items, data.raw.purchase_orders, data.windows, data.obs_orders)


def order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day gap to the customer's previous window order, per order."""
    return feat.order_gaps(ShopData(spark, source_dir).obs_orders)


def customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 14 churn features per customer; also registered as a temp view."""
    df = ShopData(spark, source_dir).features
    df.createOrReplaceTempView("customer_features")
    return df


def churn_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn labels, stored as the ``customer_labels`` snapshot and read back."""
    store = TableStore(spark, source_workspace(spark, source_dir, "tables"))
    version = store.write(ShopData(spark, source_dir).labels, "customer_labels")
    return store.read("customer_labels", version)


def churn_training_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features of every labelled customer, in model order, with the label."""
    data = ShopData(spark, source_dir)
    return prepare.training_matrix(data.features, data.labels)


def clean_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model-safe features: doubles with NULL, NaN or bad values as 0."""
    df = ShopData(spark, source_dir).features
    return prepare.clean_features(df, FEATURE_COLUMNS)


def customer_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature rows of the customers named in scoring requests."""
    data = ShopData(spark, source_dir)
    return prepare.lookup_customers(data.features, data.requested_ids)


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer attributes joined to their features."""
    data = ShopData(spark, source_dir)
    return prepare.customer_profile(data.customers, data.features)
