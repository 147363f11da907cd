"""Declared schemas of the raw shop exports and readers for them.

Raw tables are read with their declared schema, never an inferred one, so a
changed export fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("signup_date", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("segment", T.StringType()),
])

PURCHASE_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("total_amount", T.DecimalType(12, 2)),
    T.StructField("status", T.StringType()),
])

ORDER_ITEMS_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
])

ORDER_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", T.DecimalType(12, 2)),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("requested_by", T.StringType()),
])

RETENTION_PLAYBOOK_SCHEMA = T.StructType([
    T.StructField("tier", T.StringType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("offer", T.StringType()),
    T.StructField("channel", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS_SCHEMA,
    "purchase_orders": PURCHASE_ORDERS_SCHEMA,
    "order_items": ORDER_ITEMS_SCHEMA,
    "order_updates": ORDER_UPDATES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "retention_playbook": RETENTION_PLAYBOOK_SCHEMA,
}

# Primary key of each base table (its first column).
KEYS: dict[str, str] = {
    "customers": "customer_id",
    "purchase_orders": "order_id",
    "order_items": "item_id",
    "order_updates": "update_id",
    "score_requests": "request_id",
    "retention_playbook": "tier",
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw export (a Parquet file or folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class RawTables:
    """Lazy accessors for the raw exports under one folder."""

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_raw(self.spark, self.source_dir, name)
        raise AttributeError(name)
