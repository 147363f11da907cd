"""Jobs that apply the order change feed to the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import cleaning, updates
from churnscope.session import source_workspace
from churnscope.sources.raw import read_raw
from churnscope.sources.tables import TableStore


def apply_order_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders with the feed's latest changes applied; the result is
    committed as the new version of the ``orders_current`` table."""
    orders = cleaning.valid_orders(read_raw(spark, source_dir, "purchase_orders"))
    merged = updates.apply_order_updates(orders, read_raw(spark, source_dir, "order_updates"))
    store = TableStore(spark, source_workspace(spark, source_dir, "tables"))
    version = store.write(merged, "orders_current")
    return store.read("orders_current", version)
