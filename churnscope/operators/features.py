"""Behavioural churn features per customer over the observation window.

All order-level features come from ONE aggregation of the window's orders by
customer, so the orders are shuffled once; line-level features come from one
aggregation of the window's lines.  The two per-customer results are joined
on the key.  Lines are never joined to orders before aggregating orders,
which would multiply order amounts by their line counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.config import DEFAULT_WINDOWS, FEATURE_COLUMNS, ChurnWindows
from churnscope.functions.text import norm_text
from churnscope.operators.cleaning import single_version_rows, valid_orders


def _d(value) -> Column:
    return F.lit(value).cast("date")


def observation_orders(orders: DataFrame, w: ChurnWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Valid orders dated inside the observation window, both bounds included."""
    return orders.where(F.col("order_date").between(_d(w.obs_start), _d(w.obs_end)))


def order_sums(orders: DataFrame, keys: list[str], more: list[Column] = ()) -> DataFrame:
    """What order features add up: orders, amounts, statuses and the first and last day, per key."""
    status = norm_text("status")
    return orders.groupBy(*keys).agg(
        F.max("order_date").alias("_last"),
        F.min("order_date").alias("_first"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").alias("monetary"),
        F.count_if(status == "cancelled").alias("_cancelled"),
        F.count_if(status == "returned").alias("_returned"),
        *more)


def order_features(sums: DataFrame, end: Column, keys: list[str], kept: list[str] = ()) -> DataFrame:
    """Every order-level feature, from sums over a window that ends on ``end``."""
    lifetime = F.col("monetary").cast("double") / F.col("frequency")
    last_3m = F.col("_recent_sum").cast("double") / F.col("orders_last_3m")
    return sums.select(
        *keys,
        F.datediff(end, F.col("_last")).cast("long").alias("recency_days"),
        "frequency",
        "monetary",
        lifetime.alias("avg_order_value_lifetime"),
        F.when(F.col("orders_last_3m") > 0, last_3m).alias("avg_order_value_last_3m"),
        F.when(lifetime > 0, last_3m / lifetime).otherwise(F.lit(0.0)).alias("trend_ratio"),
        "orders_last_3m",
        "orders_first_3m",
        (F.col("_cancelled") / F.col("frequency")).alias("cancel_rate"),
        (F.col("_returned") / F.col("frequency")).alias("return_rate"),
        # Consecutive gaps telescope: their sum is last - first, so the
        # truncated mean needs no sort of each customer's orders.
        F.when(F.col("frequency") > 1,
               F.expr("datediff(_last, _first) div (frequency - 1)"))
        .otherwise(F.lit(0)).cast("long").alias("avg_days_between_orders"),
        *kept,
    )


def _order_aggregates(obs_orders: DataFrame, w: ChurnWindows) -> DataFrame:
    """Every order-level feature in one groupBy (one shuffle, partial aggregation)."""
    recent = F.col("order_date") >= _d(w.recent_start)
    sums = order_sums(obs_orders, ["customer_id"], [
        F.sum(F.when(recent, F.col("total_amount"))).alias("_recent_sum"),
        F.count_if(recent).alias("orders_last_3m"),
        F.count_if(~recent).alias("orders_first_3m")])
    return order_features(sums, _d(w.obs_end), ["customer_id"])


def rfm(obs_orders: DataFrame, w: ChurnWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Recency (days to window end), frequency and monetary value."""
    return _order_aggregates(obs_orders, w).select(
        "customer_id", "recency_days", "frequency", "monetary")


def spend_trends(obs_orders: DataFrame, w: ChurnWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Mean order values over the window and its recent part, their ratio,
    and recent versus earlier order counts."""
    return _order_aggregates(obs_orders, w).select(
        "customer_id", "avg_order_value_lifetime", "avg_order_value_last_3m",
        "trend_ratio", "orders_last_3m", "orders_first_3m")


def status_rates(obs_orders: DataFrame, w: ChurnWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Shares of the customer's window orders that were cancelled or returned."""
    return _order_aggregates(obs_orders, w).select(
        "customer_id", "cancel_rate", "return_rate")


def order_regularity(obs_orders: DataFrame, w: ChurnWindows = DEFAULT_WINDOWS) -> DataFrame:
    """Mean day gap between consecutive window orders, truncated; 0 for one order."""
    return _order_aggregates(obs_orders, w).select(
        "customer_id", "avg_days_between_orders")


def _on_several_orders(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """The item ids on each order that also lie on another valid order, as an array ``_several``.

    Few ids name several orders.  They are found from the two id columns, and only their orders are
    looked up in ``orders`` (raw or valid ones) before these are de-duplicated.
    """
    of_item = Window.partitionBy("item_id")
    several = F.min("order_id").over(of_item) != F.max("order_id").over(of_item)
    places = order_items.select("item_id", "order_id").withColumn("_other", several).where("_other")
    looked_up = valid_orders(orders.join(places, "order_id", "left_semi"))
    on_valid = places.select("item_id", "order_id").join(looked_up.select("order_id"), "order_id")
    # A struct keeps the missing id, which counts as an id like any other.
    return on_valid.withColumn("_other", several).where("_other").groupBy("order_id").agg(
        F.collect_set(F.struct("item_id")).alias("_several"))


def window_lines(order_items: DataFrame, orders: DataFrame, window_orders: DataFrame,
                 kept: tuple[str, ...] = ("customer_id",), one_row_per_item: bool = False) -> DataFrame:
    """Valid lines of the window's orders, with the columns ``kept`` of their order.

    An item id is dropped when the rows it has on ANY valid order differ.  Ids on several valid
    orders are known beforehand, so all other rows of an id lie on one order: lines are compared where
    the join with their orders has brought them, without another shuffle of full rows.  With
    ``one_row_per_item``, as in conformed lines, there is nothing to compare.
    """
    if one_row_per_item:
        return order_items.join(window_orders.select("order_id", *kept), "order_id")
    marked = window_orders.select("order_id", *kept).join(
        _on_several_orders(order_items, orders), "order_id", "left")
    elsewhere = F.coalesce(F.array_contains("_several", F.struct("item_id")), F.lit(False))
    placed = order_items.join(marked, "order_id").where(~elsewhere).drop("_several")
    return single_version_rows(placed, "item_id", "order_id")


def item_diversity(order_items: DataFrame, orders: DataFrame, w: ChurnWindows = DEFAULT_WINDOWS,
                   window_orders: DataFrame | None = None, one_row_per_item: bool = False) -> DataFrame:
    """Distinct categories and products and mean quantity per line, per customer
    with at least one valid line on a window order.

    ``window_orders`` are the window's valid orders, for callers that can read them alone;
    ``orders`` may then be the raw ones.  Say so if ``order_items`` has ``one_row_per_item`` already.
    """
    if window_orders is None:
        window_orders = observation_orders(orders, w)
    # Sets hold at most the shop's catalogue, and leave each task as one row per customer.
    lines = window_lines(order_items, orders, window_orders, one_row_per_item=one_row_per_item)
    return lines.groupBy("customer_id").agg(
        F.size(F.collect_set(norm_text("category"))).cast("long").alias("unique_categories"),
        F.size(F.collect_set(norm_text("product_name"))).cast("long").alias("unique_products"),
        F.avg("quantity").alias("avg_items_per_order"),
    ).select("customer_id", "unique_categories", "unique_products", "avg_items_per_order")


def customer_features(orders: DataFrame, order_items: DataFrame, w: ChurnWindows = DEFAULT_WINDOWS,
                      window_orders: DataFrame | None = None, one_row_per_item: bool = False) -> DataFrame:
    """The 14 churn features per customer with a valid window order.

    ``orders`` must be valid orders (see ``cleaning.valid_orders``), or raw ones with
    ``window_orders`` as in ``item_diversity``; ``order_items`` the raw lines, or conformed ones
    with ``one_row_per_item``.
    Line features default to 0 for customers whose window orders have no lines.
    """
    if window_orders is None:
        window_orders = observation_orders(orders, w)
    order_part = _order_aggregates(window_orders, w)
    item_part = item_diversity(order_items, orders, w, window_orders, one_row_per_item)
    joined = order_part.join(item_part, "customer_id", "left")
    return with_line_defaults(joined, ["customer_id"])


def shuffled_ids(ids: DataFrame) -> DataFrame:
    """``ids`` for a join that must not broadcast them: lists as long as a table would fill the driver.

    Spark judges such a list by the size of compressed files, which hold many more ids than memory does.
    """
    return ids.hint("merge")


def features_of(customers: DataFrame, purchase_orders: DataFrame, order_items: DataFrame,
                w: ChurnWindows = DEFAULT_WINDOWS, many: bool = False) -> DataFrame:
    """``customer_features`` of some customers, from raw rows, reading in full only what decides them.

    That is every row of their orders, every row of the item ids on those, and the orders that
    these rows name: a line is valid only if all rows of its item id agree.  Say so if the customers
    may be ``many``: then no list of ids is broadcast.
    """
    ids = shuffled_ids if many else lambda df: df
    theirs = purchase_orders.join(ids(customers), "customer_id", "left_semi").select("order_id")
    items = order_items.join(ids(theirs), "order_id", "left_semi").select("item_id")
    lines = order_items.join(ids(items), "item_id", "left_semi")
    named = theirs.unionByName(lines.select("order_id"))
    orders = valid_orders(purchase_orders.join(ids(named), "order_id", "left_semi"))
    return customer_features(orders, lines, w).join(ids(customers), "customer_id", "left_semi")


def with_line_defaults(joined: DataFrame, keys: list[str], kept: list[str] = ()) -> DataFrame:
    """The features in model order, those of lines 0 where a customer has none."""
    return joined.select(
        *keys,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          if c in ("unique_categories", "unique_products") else
          F.coalesce(F.col(c), F.lit(0.0)).alias(c)
          if c == "avg_items_per_order" else F.col(c)
          for c in FEATURE_COLUMNS], *kept)


def order_gaps(obs_orders: DataFrame) -> DataFrame:
    """Days since the customer's previous window order, NULL for the first.

    Orders are ordered per customer by date, then order id.  Only the first
    order of a (customer, day) has a non-zero gap: the days back to the
    customer's previous order day.  So the sort runs over distinct order days
    per customer, which are bounded by the calendar, never over all orders of
    a customer: one customer with a third of all orders is still split by day.
    """
    days = obs_orders.groupBy("customer_id", "order_date").agg(
        F.min("order_id").alias("_first_id"))
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    days = days.withColumn(
        "_day_gap", F.datediff("order_date", F.lag("order_date").over(by_day)).cast("long"))
    joined = obs_orders.select("order_id", "customer_id", "order_date").join(
        days, ["customer_id", "order_date"])
    gap = F.when(F.col("order_id") == F.col("_first_id"), F.col("_day_gap")).otherwise(F.lit(0).cast("long"))
    return joined.select("order_id", "customer_id", "order_date", gap.alias("day_gap"))
