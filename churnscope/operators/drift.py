"""How far the distributions of features have moved between two periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import FEATURE_COLUMNS
from churnscope.operators.ordering import running_totals
from churnscope.operators.profile import long_form


def feature_drift(baseline: DataFrame, current: DataFrame, columns=FEATURE_COLUMNS, digits: int = 6) -> DataFrame:
    """Per feature: shares of nulls and means on both sides, and the largest distance.

    ``distance`` is the largest difference, over all numbers x, between the shares of values up to x
    (null values left out, the others rounded to ``digits``).  It is exact: both sides are
    counted per distinct value, and running counts over the merged values meet at each of them.  A
    figure without values to compute it from is null.
    """
    sides = long_form(baseline, columns).withColumn("_old", F.lit(1)).unionByName(
        long_form(current, columns).withColumn("_old", F.lit(0)))
    old, new = F.col("_old") == 1, F.col("_old") == 0
    rounded = F.round("value", digits) + F.lit(0.0)  # one zero, not two
    counts = sides.groupBy("feature", rounded.alias("_x")).agg(
        F.count_if(old).alias("_b"), F.count_if(new).alias("_c"),
        F.sum(F.when(old, F.col("value"))).alias("_b_sum"), F.sum(F.when(new, F.col("value"))).alias("_c_sum"))
    known = F.col("_x").isNotNull()
    totals = counts.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_all") for s in ("_b", "_c")],
        *[F.sum(F.when(known, F.col(s)).otherwise(0)).alias(f"{s}_n") for s in ("_b", "_c")],
        *[F.sum(s).alias(f"{s}_total") for s in ("_b_sum", "_c_sum")])
    upto = running_totals(counts.where(known).select("feature", "_x", "_b", "_c"), ["feature"], [F.col("_x")],
                          {"_b_upto": F.col("_b"), "_c_upto": F.col("_c")})
    gap = F.abs(F.try_divide("_b_upto", "_b_n") - F.try_divide("_c_upto", "_c_n"))
    small = F.broadcast(totals)  # one row per feature
    furthest = upto.join(small, "feature").groupBy("feature").agg(F.max(gap).alias("distance"))
    names = baseline.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    share = lambda s: F.try_divide(F.col(f"{s}_all") - F.col(f"{s}_n"), f"{s}_all")
    return F.broadcast(names).join(totals, "feature", "left").join(F.broadcast(furthest), "feature", "left").select(
        "feature", share("_b").alias("baseline_null_share"), share("_c").alias("current_null_share"),
        F.try_divide("_b_sum_total", "_b_n").alias("baseline_mean"),
        F.try_divide("_c_sum_total", "_c_n").alias("current_mean"), "distance")
