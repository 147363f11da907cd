"""How the shop and its customers behave over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.text import norm_text


def order_trends(orders: DataFrame) -> DataFrame:
    """Orders, value, cancellations, returns and new against returning customers, per month.

    Valid orders become one row per customer and month first, so that counting distinct
    customers needs no second pass over them.  A customer is new in their first month.
    """
    status = norm_text("status")
    monthly = orders.groupBy("customer_id", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("order_value"),
        F.count_if(status == "cancelled").alias("cancelled"), F.count_if(status == "returned").alias("returned"))
    first = Window.partitionBy("customer_id")  # a customer has few months
    placed = monthly.withColumn("new", F.col("month") == F.min("month").over(first))
    share = lambda c: F.sum(c) / F.sum("orders")
    return placed.groupBy("month").agg(
        F.sum("orders").alias("orders"), F.sum("order_value").cast("decimal(22,2)").alias("order_value"),
        share("cancelled").alias("cancel_rate"), share("returned").alias("return_rate"),
        F.count(F.lit(1)).alias("customers"), F.count_if("new").alias("new_customers"),
        F.count_if(~F.col("new")).alias("returning_customers")).orderBy("month")


def repeat_purchase_curve(orders: DataFrame, last_day: date) -> DataFrame:
    """The share of customers still away after so many days, from orders up to ``last_day``.

    Every day on which a customer buys starts a wait, which the next such day ends.  Waits
    that are still open on ``last_day`` count as long as they have lasted (``at_risk``) but not
    as returns, so that recent purchases do not make customers look lost.
    """
    days = orders.select("customer_id", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    waits = days.select(F.coalesce(following, F.lit(last_day)).alias("_end"), "order_date",
                        following.isNotNull().alias("_back"))
    lengths = waits.groupBy(F.datediff("_end", "order_date").alias("days")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_back").alias("returned"))
    longest_first, upto = Window.orderBy(F.col("days").desc()), Window.orderBy("days")  # one row per day of the period
    ended = lengths.withColumn("at_risk", F.sum("_n").over(longest_first)).where("returned > 0")
    stays = F.product(1 - F.col("returned") / F.col("at_risk")).over(upto)
    return ended.select("days", "at_risk", "returned", stays.alias("still_away")).orderBy("days")
