"""Valid rows of the raw exports.

Raw exports repeat rows exactly and sometimes carry one key with differing
rows.  Exact repeats count once; a key with differing rows cannot be trusted
and is dropped.  Both rules run as one aggregation per key: the smallest and
largest row of a key are equal exactly when the key has a single distinct row.
Partial aggregation happens before the shuffle, so a key repeated millions of
times costs one row per map task, not one row per repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def single_version_rows(df: DataFrame, *key: str) -> DataFrame:
    """One row per key (of one or more columns) whose rows are all identical; other keys are dropped."""
    rest = [c for c in df.columns if c not in key]
    row = F.struct(*[F.col(c) for c in rest])
    agg = df.groupBy(*key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(*key, "_lo.*")


def conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that carry two or more differing rows."""
    rest = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in rest])
    agg = df.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(key)


def valid_customers(customers: DataFrame) -> DataFrame:
    """Customers rows, exact repeats once, ids with differing rows dropped."""
    return single_version_rows(customers, "customer_id")


def _single_version_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``single_version_rows`` of the orders with an id, and of those without.

    Jobs that also join orders by id need none without one.  Kept apart, the orders with an id are
    the same shuffled rows for every use, and Spark uses them again.
    """
    unnamed = single_version_rows(orders.where(F.col("order_id").isNull()), "order_id")
    no_id = F.lit(None).cast(orders.schema["order_id"].dataType)
    return (single_version_rows(orders.where(F.col("order_id").isNotNull()), "order_id"),
            unnamed.withColumn("order_id", no_id))


def valid_orders(purchase_orders: DataFrame) -> DataFrame:
    """Orders with a date and an amount, repeats once, conflicting ids dropped."""
    usable = purchase_orders.where(
        F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
    named, unnamed = _single_version_orders(usable)
    return named.unionByName(unnamed)


def valid_lines(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines of the given valid orders, repeats once, conflicting ids dropped."""
    of_valid = order_items.join(orders.select("order_id"), "order_id", "left_semi")
    return single_version_rows(of_valid, "item_id")


def valid_orders_between(purchase_orders: DataFrame, start, end) -> DataFrame:
    """Valid orders dated ``start..end`` (inclusive), equal to filtering
    ``valid_orders`` by date but without de-duplicating every order ever made.

    A valid order's rows are all identical, so all of them carry its date: an
    order is valid and inside the range exactly when its rows inside the range
    form a single version and it has no usable row outside the range.  Full
    rows are read and aggregated only inside the range (where a date-partitioned
    table prunes the rest); outside it only the key, date and amount columns
    are read, for an anti-join on the key.
    """
    usable = purchase_orders.where(
        F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
    in_range = F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    inside, unnamed = _single_version_orders(usable.where(in_range))
    outside = usable.where(~in_range).select("order_id")
    return inside.join(outside, "order_id", "left_anti").unionByName(unnamed)
