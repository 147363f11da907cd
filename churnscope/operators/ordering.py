"""Running totals over a sorted order, computed in parallel.

A window that orders a whole table (or one group that holds most of it) runs
in a single task.  ``running_totals`` instead range-partitions the rows on the
group and order columns, so even one huge group is cut into balanced slices;
each slice computes its own running sums and adds the totals of the slices
before it.  The slice totals form a table of at most (slices + groups) rows.

The range-partitioned rows are checkpointed before they are used twice, so a
recomputation after a lost executor cannot move a row to another slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.session import checkpoint_dir


def running_totals(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                   sums: dict[str, Column], slices: int | None = None,
                   few_groups: bool = True) -> DataFrame:
    """Add, for each name in ``sums``, the sum of that value over the rows of the
    same group that come at or before the row in ``order_cols`` order.

    ``order_cols`` must order the rows of a group totally (end with a unique
    key), otherwise rows that tie share no defined order.  With
    ``few_groups`` the slice offsets, bounded by slices + groups rows, are
    broadcast; pass ``False`` when the number of groups is unbounded.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base_cols = df.columns
    values = [v.alias(f"_v_{k}") for k, v in sums.items()]
    ranged = (df.select("*", *values)
              .repartitionByRange(n, *[F.col(g) for g in group_cols], *order_cols)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy("_slice", *group_cols).agg(
        *[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in sums])
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice", *group_cols,
        *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in sums])
    if few_groups:
        offsets = F.broadcast(offsets)
    joined = ranged.join(offsets, ["_slice", *group_cols])
    upto = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        *base_cols,
        *[(F.col(f"_o_{k}") + F.sum(f"_v_{k}").over(upto)).alias(k) for k in sums])
