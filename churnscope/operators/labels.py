"""Churn labels: who was active in the observation window and did they return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import DEFAULT_WINDOWS, ChurnWindows


def _d(value):
    return F.lit(value).cast("date")


def churn_labels(customers: DataFrame, orders: DataFrame,
                 w: ChurnWindows = DEFAULT_WINDOWS) -> DataFrame:
    """One row per valid customer with a valid order in the observation window.

    ``customers`` and ``orders`` must be the valid rows (see ``cleaning``).
    Orders are aggregated per customer first and only then joined to the
    customers, so the join sees one row per customer on both sides even when
    one customer places a large share of all orders.  Status is ignored: a
    cancelled order still counts as activity.
    """
    in_obs = F.col("order_date").between(_d(w.obs_start), _d(w.obs_end))
    in_pred = F.col("order_date").between(_d(w.pred_start), _d(w.pred_end))
    counts = (
        orders.where(in_obs | in_pred)
        .groupBy("customer_id")
        .agg(F.count_if(in_obs).alias("obs_order_count"),
             F.count_if(in_pred).alias("pred_order_count"))
        .where(F.col("obs_order_count") > 0)
    )
    return customers.select("customer_id", "name", "region", "segment").join(
        counts, "customer_id").select(
        "customer_id", "name", "region", "segment",
        "obs_order_count", "pred_order_count",
        (F.col("pred_order_count") == 0).cast("int").alias("is_churned"))
