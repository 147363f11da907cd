"""Risk reports over scored customers (columns ``customer_id`` and a score).

Every report is computed for all customers at once; filters run before any
aggregation so Catalyst pushes them into the scan of the scored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.scoring import TIERS, risk_bin, risk_tier
from churnscope.functions.text import norm_text
from churnscope.operators.ordering import running_totals


def with_tier(scored: DataFrame, p: str = "p", closed: str = "left") -> DataFrame:
    return scored.withColumn("tier", risk_tier(p, closed=closed))


def filter_by_risk(scored: DataFrame, lo: float = 0.0, hi: float = 1.0, p: str = "p") -> DataFrame:
    """Rows with lo <= p <= hi."""
    return scored.where(F.col(p).between(F.lit(lo), F.lit(hi)))


def search_customer_id(scored: DataFrame, pattern: str = "") -> DataFrame:
    """Rows whose id, as decimal text, contains a match of the regular
    expression ``pattern``; an empty pattern keeps every row."""
    if not pattern:
        return scored
    return scored.where(F.col("customer_id").cast("string").rlike(pattern))


def risk_kpis(scored: DataFrame, p: str = "p") -> DataFrame:
    """customers, high_risk, medium_risk, mean_probability (one row)."""
    return scored.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("tier") == "HIGH").alias("high_risk"),
        F.count_if(F.col("tier") == "MEDIUM").alias("medium_risk"),
        F.avg(p).alias("mean_probability"))


def risk_histogram(scored: DataFrame, p: str = "p", bins: int = 20) -> DataFrame:
    """(bin, tier, n) for every non-empty cell of width 1/bins."""
    return scored.groupBy(risk_bin(p, bins).alias("bin"), "tier").agg(
        F.count(F.lit(1)).alias("n"))


def risk_ranking(scored: DataFrame, p: str = "p",
                 extra: tuple[str, ...] = ("recency_days", "frequency", "monetary")) -> DataFrame:
    """Unique ranks by p descending, then id ascending (1 = highest risk).

    Ranks are running counts over the global order, computed in parallel
    slices; no single task sorts the whole table.
    """
    narrow = scored.select("customer_id", "tier", p, *extra)
    ranked = running_totals(
        narrow, [], [F.col(p).desc(), F.col("customer_id")], {"rank": F.lit(1).cast("long")})
    return ranked.select("rank", "customer_id", "tier", p, *extra)


def retention_actions(scored: DataFrame, playbook: DataFrame) -> DataFrame:
    """The playbook entry of each customer's tier (tiers compared exactly).

    The playbook is cut to the known tiers, one row each, before it is
    broadcast, so the broadcast side is at most three rows.
    """
    book = (playbook.where(F.col("tier").isin(*TIERS))
            .groupBy("tier").agg(*[F.min(c).alias(c) for c in
                                   ("strategy", "action", "offer", "channel")]))
    return scored.join(F.broadcast(book), "tier").select(
        "customer_id", "tier", "strategy", "action", "offer", "channel")


def customer_scorecard(scored: DataFrame, p: str = "p", active_days: int = 30) -> DataFrame:
    """Score, tier, spend, orders, recency, mean order value and activity."""
    return scored.select(
        "customer_id", p, "tier", "monetary", "frequency", "recency_days",
        "avg_order_value_lifetime",
        F.when(F.col("recency_days") <= active_days, "Active").otherwise("Inactive")
        .alias("activity"))


INDICATORS = ("trend_ratio", "cancel_rate", "return_rate", "avg_days_between_orders")


def key_indicators(features: DataFrame) -> DataFrame:
    """Long form (customer_id, indicator, value, position) of four raw
    indicators, NULLs dropped, position 1 for the customer's largest value.

    The ranking window holds at most four rows per customer.
    """
    long = features.select(
        "customer_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("indicator"),
                                     F.col(c).cast("double").alias("value"))
                            for c in INDICATORS])).alias("_kv"))
    long = long.select("customer_id", "_kv.indicator", "_kv.value").where(
        F.col("value").isNotNull())
    order = Window.partitionBy("customer_id").orderBy(F.col("value").desc(), "indicator")
    return long.withColumn("position", F.row_number().over(order).cast("int"))


def portfolio_averages(features: DataFrame) -> DataFrame:
    """True means of monetary, frequency and recency (one row)."""
    return features.agg(
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        F.avg(F.col("recency_days").cast("double")).alias("avg_recency_days"))


def compare_to_portfolio(features: DataFrame) -> DataFrame:
    """(customer_id, metric, value, average, pct_diff) for monetary,
    frequency and recency; pct_diff is NULL when the average is 0.

    The one-row averages are broadcast to every customer row.
    """
    avgs = portfolio_averages(features)
    joined = features.select("customer_id", "monetary", "frequency", "recency_days").crossJoin(
        F.broadcast(avgs))
    pairs = [("monetary", "avg_monetary"), ("frequency", "avg_frequency"),
             ("recency_days", "avg_recency_days")]
    long = joined.select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                 F.col(a).alias("average")) for m, a in pairs])).alias("_m"))
    long = long.select("customer_id", "_m.metric", "_m.value", "_m.average")
    return long.withColumn(
        "pct_diff",
        F.when(F.col("average") != 0,
               (F.col("value") - F.col("average")) / F.col("average") * 100))


def region_key(col: str = "region"):
    """Region grouping value: trimmed, lower case; NULL stays its own group."""
    return norm_text(col)


def risk_tier_by_region(scored_profile: DataFrame) -> DataFrame:
    """(region, tier, n) over scored customers with a profile."""
    return scored_profile.groupBy(region_key().alias("region"), "tier").agg(
        F.count(F.lit(1)).alias("n"))


def top_risk_per_region(scored_profile: DataFrame, k: int = 10, p: str = "p") -> DataFrame:
    """The k highest scores per region (ties by smaller id).

    ``row_number() <= k`` lets Spark keep only the top k per region in each
    map task before the shuffle, so a region holding most customers ships k
    rows per task, not all its rows.
    """
    order = Window.partitionBy("region").orderBy(F.col(p).desc(), "customer_id")
    ranked = scored_profile.select(region_key().alias("region"), "customer_id", p, "tier") \
        .withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "region", F.col("rank").cast("int").alias("rank"), "customer_id", p, "tier")



def customer_briefs(scored: DataFrame, asked: DataFrame, customers: DataFrame, playbook: DataFrame) -> DataFrame:
    """One row for each customer in ``asked`` that has scored features.

    ``customers`` gives the names.  Averages are those of all scored customers, so a brief does
    not depend on who else was asked about.  Without a customer row or playbook entry the name or the
    advice is NULL.
    """
    few = customer_scorecard(scored.join(asked, "customer_id", "left_semi"), "probability").join(
        scored.select("customer_id", *INDICATORS), "customer_id")
    advice = retention_actions(few, playbook).drop("tier")
    averages = F.broadcast(portfolio_averages(scored))  # one row
    differences = [F.try_divide((F.col(c).cast("double") - F.col(average)) * 100, average).alias(name)
                   for c, average, name in (("monetary", "avg_monetary", "monetary_pct_diff"),
                                            ("frequency", "avg_frequency", "frequency_pct_diff"),
                                            ("recency_days", "avg_recency_days", "recency_pct_diff"))]
    return (few.join(customers.select("customer_id", "name"), "customer_id", "left")
            .join(advice, "customer_id", "left").crossJoin(averages).select(
                "customer_id", "name", "probability", "tier", "strategy", "action", "offer", "channel", "monetary",
                "frequency", "recency_days", "avg_order_value_lifetime", *INDICATORS, "activity", *differences))


def risk_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Scored customers of two times side by side, and the change of their probability; the columns of
    a time at which a customer was not active are NULL."""
    shown = ["probability", "tier", "frequency", "recency_days"]
    earlier = before.select("customer_id", *[F.col(c).alias(f"{c}_before") for c in shown])
    return earlier.join(now.select("customer_id", *shown), "customer_id", "full").select(
        "customer_id", *[f"{c}_before" for c in shown], *shown,
        (F.col("probability") - F.col("probability_before")).alias("change"))
