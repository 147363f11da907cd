"""Features and labels as of several month ends, from monthly partial results.

Windows of neighbouring cutoffs overlap, so computing each on its own would read and shuffle
most orders again and again.  Here orders become one row per customer and month, which every
window adds up, and lines one row per customer and product with the set of months in
which it was bought.  The cost of another cutoff is that of a few small rows, not of the orders.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.config import FEATURE_COLUMNS, ChurnWindows
from churnscope.functions.text import norm_text
from churnscope.operators.features import order_features, order_sums, window_lines, with_line_defaults


def _month(day: Column | date) -> Column | int:
    """Months are numbered through, so that windows are ranges of numbers."""
    if isinstance(day, date):
        return day.year * 12 + day.month - 1
    return F.year(day) * 12 + F.month(day) - 1


def _first_day(month: int) -> date:
    return date(month // 12, month % 12 + 1, 1)


def windows_at(cutoff: date, observed: int = 6, recent: int = 3, predicted: int = 2) -> ChurnWindows:
    """The windows of a month end: so many months up to it, and so many after it."""
    if (cutoff + timedelta(days=1)).day != 1:
        raise ValueError(f"a cutoff must be the last day of a month, got {cutoff}")
    after = _month(cutoff) + 1
    return ChurnWindows(_first_day(after - observed), _first_day(after - recent), cutoff,
                        _first_day(after), _first_day(after + predicted) - timedelta(days=1))


def _span(windows: list[ChurnWindows]) -> ChurnWindows:
    """One observation window over those of all cutoffs."""
    last = max(windows, key=lambda w: w.obs_end)
    return ChurnWindows(min(w.obs_start for w in windows), last.recent_start, last.obs_end,
                        last.pred_start, last.pred_end)


def _order_part(orders: DataFrame, windows: list[ChurnWindows]) -> DataFrame:
    """Order features and the number of later orders, per cutoff and active customer."""
    monthly = order_sums(orders.withColumn("_month", _month(F.col("order_date"))), ["customer_id", "_month"])
    # A customer's few rows move together once, before they are copied to each cutoff; all that follows is by customer.
    monthly = monthly.repartition("customer_id")
    roles = [(w.obs_end, m, "recent" if m >= _month(w.recent_start) else "earlier")
             for w in windows for m in range(_month(w.obs_start), _month(w.obs_end) + 1)]
    roles += [(w.obs_end, m, "later") for w in windows for m in range(_month(w.pred_start), _month(w.pred_end) + 1)]
    months = orders.sparkSession.createDataFrame(roles, "cutoff date, _month int, _role string")
    placed = monthly.join(F.broadcast(months), "_month")  # a few rows per cutoff
    seen, recent = F.col("_role") != "later", F.col("_role") == "recent"
    sums = placed.groupBy("cutoff", "customer_id").agg(
        F.max(F.when(seen, F.col("_last"))).alias("_last"), F.min(F.when(seen, F.col("_first"))).alias("_first"),
        *[F.sum(F.when(seen, F.col(c))).alias(c) for c in ("frequency", "_cancelled", "_returned")],
        F.sum(F.when(seen, F.col("monetary"))).cast("decimal(22,2)").alias("monetary"),
        F.sum(F.when(recent, F.col("monetary"))).alias("_recent_sum"),
        F.sum(F.when(recent, F.col("frequency")).otherwise(0)).alias("orders_last_3m"),
        F.sum(F.when(F.col("_role") == "earlier", F.col("frequency")).otherwise(0)).alias("orders_first_3m"),
        F.sum(F.when(~seen, F.col("frequency")).otherwise(0)).alias("later_orders"))
    return order_features(sums.where(F.col("frequency") > 0), F.col("cutoff"), ["cutoff", "customer_id"],
                          ["later_orders"])


def _line_part(lines: DataFrame, windows: list[ChurnWindows]) -> DataFrame:
    """Distinct categories and products and mean quantity: per customer an array ``_at`` with a struct for each cutoff."""
    first = min(_month(w.obs_start) for w in windows)
    if max(_month(w.obs_end) for w in windows) - first > 62:
        raise ValueError("the observation windows of all cutoffs must lie within 63 months")
    month = _month(F.col("order_date")) - first
    facts = F.array(F.struct(F.lit("category").alias("kind"), norm_text("category").alias("value")),
                    F.struct(F.lit("product").alias("kind"), norm_text("product_name").alias("value")),
                    F.struct(F.lit("month").alias("kind"), month.cast("string").alias("value")))
    monthly = lines.select("customer_id", "quantity", F.call_function("shiftleft", F.lit(1).cast("long"), month).alias("_bit"),
        F.explode(facts).alias("_fact")).select("*", "_fact.*").where("value IS NOT NULL").groupBy(
        "customer_id", "kind", "value").agg(
        F.bit_or("_bit").alias("_months"), F.sum("quantity").alias("_sum"), F.count("quantity").alias("_n"))

    def at(w: ChurnWindows) -> Column:
        mask = sum(1 << (m - first) for m in range(_month(w.obs_start), _month(w.obs_end) + 1))
        within = F.col("_months").bitwiseAND(F.lit(mask).cast("long")) != 0
        of = lambda kind: within & (F.col("kind") == kind)
        return F.struct(
            F.lit(w.obs_end).alias("cutoff"), F.count_if(of("category")).alias("unique_categories"),
            F.count_if(of("product")).alias("unique_products"),
            (F.sum(F.when(of("month"), F.col("_sum"))) / F.sum(F.when(of("month") & (F.col("_n") > 0), F.col("_n"))))
            .alias("avg_items_per_order"))

    return monthly.groupBy("customer_id").agg(F.array(*[at(w) for w in windows]).alias("_at"))


def features_by_cutoff(purchase_orders: DataFrame, orders: DataFrame, order_items: DataFrame,
                       windows: list[ChurnWindows]) -> DataFrame:
    """``cutoff``, ``customer_id``, the 14 features and ``later_orders`` for each active customer.

    ``orders`` are the valid orders of all windows, ``purchase_orders`` all raw ones (to tell whether a line
    also lies on an order outside).  The features are those of ``customer_features`` for each cutoff's
    windows; ``later_orders`` counts orders in its prediction window.
    """
    span = _span(windows)
    observed = orders.where(F.col("order_date") <= F.lit(span.obs_end))
    lines = window_lines(order_items, purchase_orders, observed, ("customer_id", "order_date"))
    of_cutoff = F.get(F.filter("_at", lambda at: at["cutoff"] == F.col("cutoff")), F.lit(0))
    joined = _order_part(orders, windows).join(_line_part(lines, windows), "customer_id", "left").withColumn(
        "_at", of_cutoff).select("*", *[f"_at.{c}" for c in ("unique_categories", "unique_products", "avg_items_per_order")])
    return with_line_defaults(joined, ["cutoff", "customer_id"], ["later_orders"])


def training_set(features: DataFrame, customers: DataFrame) -> DataFrame:
    """The rows of valid ``customers`` with their label: churned if no order followed."""
    return features.join(customers.select("customer_id"), "customer_id").select(
        "cutoff", "customer_id", *FEATURE_COLUMNS, (F.col("later_orders") == 0).cast("int").alias("is_churned"))
