"""Exploratory profiles of customers and their features.

Distributions are computed as tables (histogram bins, density grids,
correlations) rather than drawn, so they scale with the data and feed any
charting tool.  Per-feature work is done for all features in one pass by
turning the features into (feature, value) rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnscope.functions.text import norm_text

PROFILE_FEATURES = ("recency_days", "frequency", "monetary")


def numeric_columns(df: DataFrame) -> DataFrame:
    """Only the numeric columns of ``df``."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)])


def long_form(df: DataFrame, cols) -> DataFrame:
    """(feature, value) rows, value as double."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in cols])).alias("_fv")).select("_fv.feature", "_fv.value")


def region_distribution(profile: DataFrame, col: str = "region") -> DataFrame:
    """Customers per trimmed, lower-case region (NULL its own group),
    largest first, then by region."""
    return (profile.groupBy(norm_text(col).alias("region"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("region").asc_nulls_first()))


def feature_histogram(profile: DataFrame, cols=PROFILE_FEATURES, bins: int = 20) -> DataFrame:
    """Equal-width bins from each feature's min to max, empty bins included.

    Bin b (1..bins) covers [lo, hi); the last bin also holds the max; when
    min = max every value is in bin 1.  A value is placed with the same edge
    arithmetic that produces lo and hi, so it always lies inside its bin.
    """
    spark = profile.sparkSession
    vals = long_form(profile, cols).where(F.col("value").isNotNull())
    bounds = vals.groupBy("feature").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    grid = spark.createDataFrame([(c, b) for c in cols for b in range(1, bins + 1)],
                                 "feature string, bin int")

    def edge(k: Column) -> Column:
        return F.col("mn") + (F.col("mx") - F.col("mn")) * k / bins

    guess = F.least(F.greatest(
        F.floor(F.try_divide(F.col("value") - F.col("mn"), F.col("mx") - F.col("mn")) * bins) + 1,
        F.lit(1)), F.lit(bins)).cast("int")
    placed = vals.join(F.broadcast(bounds), "feature").withColumn("_g", guess)
    # Correct a guess that float rounding put one bin off its edges.
    fixed = (F.when(F.col("mx") == F.col("mn"), F.lit(1))
             .when((F.col("_g") > 1) & (F.col("value") < edge(F.col("_g") - 1)), F.col("_g") - 1)
             .when((F.col("_g") < bins) & (F.col("value") >= edge(F.col("_g"))), F.col("_g") + 1)
             .otherwise(F.col("_g")))
    counts = placed.groupBy("feature", fixed.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    cells = F.broadcast(grid).join(F.broadcast(bounds), "feature")
    return cells.join(counts, ["feature", "bin"], "left").select(
        "feature", "bin",
        edge(F.col("bin") - 1).alias("lo"),
        F.when(F.col("bin") == bins, F.col("mx")).otherwise(edge(F.col("bin"))).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def feature_density(profile: DataFrame, cols=PROFILE_FEATURES, points: int = 200,
                    bins: int = 20) -> DataFrame:
    """Gaussian kernel density on ``points`` equally spaced x from min to max,
    bandwidth h = sample sd * n^(-1/5), scaled by n * (max - min) / bins to
    overlay the histogram.  Features with zero deviation give no rows.

    Values are first collapsed to (feature, value, count), then each distinct
    value meets the fixed grid of ``points`` x per feature (a broadcast of a
    bounded table), so the work is distinct values x points, not rows x points.
    """
    spark = profile.sparkSession
    vals = long_form(profile, cols).where(F.col("value").isNotNull())
    stats = vals.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("mn"), F.max("value").alias("mx"),
        F.stddev_samp("value").alias("sd"))
    stats = stats.where(F.col("sd") > 0).withColumn(
        "h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    grid = spark.createDataFrame([(c, i) for c in cols for i in range(1, points + 1)],
                                 "feature string, point int")
    xs = F.broadcast(grid).join(F.broadcast(stats), "feature").withColumn(
        "x", F.col("mn") + (F.col("mx") - F.col("mn")) * (F.col("point") - 1) / (points - 1))
    distinct_vals = vals.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("w"))
    z = (F.col("x") - F.col("value")) / F.col("h")
    kernel = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    pairs = distinct_vals.join(F.broadcast(xs), "feature")
    dens = pairs.groupBy("feature", "point", "x").agg(
        (F.sum(F.col("w") * kernel) / F.first("n") / F.first("h")
         * F.first("n") * (F.first("mx") - F.first("mn")) / bins).alias("density"))
    return dens.select("feature", F.col("point").cast("int"), "x", "density")


def _pair_sums(pairs: list[tuple[int, int]]):
    """Sums, squares and products of all pairs of columns, one small table per batch of rows."""
    first, second = (np.array(side) for side in zip(*pairs))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            values = batch.to_numpy(float, na_value=np.nan)
            known = ~np.isnan(values)
            n = known.sum(axis=0)
            centre = np.where(known, values, 0).sum(axis=0) / np.maximum(n, 1)
            x, there = np.where(known, values - centre, 0), known.astype(float)
            n = there.T @ there  # rows where both columns are known
            mean = x.T @ there / np.maximum(n, 1)  # of the row's column, where the other is known too
            square = (x * x).T @ there - n * mean ** 2
            product = x.T @ x - n * mean * mean.T
            mean += centre[:, None]
            low, high = (np.stack([pick(np.where(known & known[:, [k]], values, worst), axis=0)
                                   for k in range(x.shape[1])], axis=1)
                         for pick, worst in ((np.min, np.inf), (np.max, -np.inf)))
            a, b = (first, second), (second, first)
            yield pd.DataFrame({
                "k": np.arange(len(pairs)), "n": n[a].astype(int), "mx": mean[a], "my": mean[b], "xx": square[a],
                "yy": square[b], "xy": product[a], "x_lo": low[a], "x_hi": high[a], "y_lo": low[b], "y_hi": high[b]})
    return run


def feature_correlation(profile: DataFrame, cols) -> DataFrame:
    """Sample Pearson r of every pair (a before b), each over the rows where
    both are known (neither NULL nor NaN); NULL with under two such rows or a constant side.

    Every batch of rows becomes one table of sums and products for all pairs, by a few matrix
    products, and these small tables are added up.
    """
    cols = list(cols)
    places = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    sums = profile.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInPandas(
        _pair_sums(places), "k int, n long, mx double, my double, xx double, yy double, xy double, "
                            "x_lo double, x_hi double, y_lo double, y_hi double").where("n > 0")
    total = F.sum("n")
    mean_x, mean_y = (F.sum(F.col("n") * F.col(c)) / total for c in ("mx", "my"))

    def spread(own: str, a: str, b: str, means: Column) -> Column:
        """Squares or products about the overall means, from those about each batch's own."""
        return F.sum(F.col(own) + F.col("n") * F.col(a) * F.col(b)) - total * means

    varied = (F.min("x_lo") < F.max("x_hi")) & (F.min("y_lo") < F.max("y_hi"))
    stats = sums.groupBy("k").agg(F.when(varied, spread("xy", "mx", "my", mean_x * mean_y) / F.sqrt(
        spread("xx", "mx", "mx", mean_x * mean_x) * spread("yy", "my", "my", mean_y * mean_y))).alias("r"))
    grid = profile.sparkSession.createDataFrame(
        [(k, cols[i], cols[j]) for k, (i, j) in enumerate(places)], "k int, a string, b string")
    return F.broadcast(grid).join(stats, "k", "left").select("a", "b", "r")


def customer_directory(customers: DataFrame) -> DataFrame:
    """Customers by id with a '#<id> - <name>' caption (NULL name as empty)."""
    return customers.select(
        "customer_id", "name",
        F.concat(F.lit("#"), F.col("customer_id").cast("string"), F.lit(" - "),
                 F.coalesce("name", F.lit(""))).alias("display")).orderBy("customer_id")


def row_text(df: DataFrame) -> Column:
    """All columns as text joined by '|', NULL as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])


def table_preview(name: str, df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` distinct rows by key (first column), ties broken by the
    other columns ascending, NULLs first.

    The ``n`` smallest distinct keys are found from the key column alone; only their rows are
    read in full and freed of repeats.
    """
    key = df.columns[0]
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    keys = df.select(F.col(key).alias("_key")).distinct().orderBy(F.col("_key").asc_nulls_first()).limit(n)
    candidates = df.join(F.broadcast(keys), F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    top = candidates.dropDuplicates().orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.lit(name).alias("table_name"),
        F.row_number().over(w).cast("int").alias("position"),
        F.col(key).cast("long").alias("key"),
        row_text(df).alias("row_text"))


def table_overview(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """(table_name, row_count, column_count, column_names) per listed table;
    a missing table (None) reads as empty.  Row counts are aggregates that
    run on the executors; only the per-table totals reach the driver."""
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(spark.range(1).select(
                F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("row_count"),
                F.lit(0).alias("column_count"), F.lit("").alias("column_names")))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count",
                F.lit(len(df.columns)).alias("column_count"),
                F.lit(", ".join(df.columns)).alias("column_names")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
