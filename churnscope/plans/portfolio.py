"""Portfolio and risk-report jobs over the stand-in recency score.

The stand-in score p = recency / (recency + 60 * frequency) ranks customers
reproducibly without a fitted model; ``plans.models.model_portfolio_report`` runs
the same report on model scores.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import FEATURE_COLUMNS
from churnscope.functions.scoring import recency_score
from churnscope.operators import portfolio as pf
from churnscope.plans.context import ShopData
from churnscope.session import source_workspace
from churnscope.sources.tables import TableStore, new_version_id


def scored_features(data: ShopData) -> DataFrame:
    """Every feature row with its stand-in score ``p`` and tier."""
    return pf.with_tier(data.features.withColumn("p", recency_score()))


def risk_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """customer_id, p and its tier (0.4 and 0.7 go up a tier)."""
    return scored_features(ShopData(spark, source_dir)).select("customer_id", "p", "tier")


def filter_by_risk(spark: SparkSession, source_dir: str, lo: float = 0.3,
                   hi: float = 0.8) -> DataFrame:
    """Customers with lo <= p <= hi."""
    scored = scored_features(ShopData(spark, source_dir))
    return pf.filter_by_risk(scored, lo, hi).select("customer_id", "p")


def search_customer_id(spark: SparkSession, source_dir: str,
                       pattern: str = "^10004|99$") -> DataFrame:
    """Customers whose id text matches ``pattern`` anywhere."""
    scored = scored_features(ShopData(spark, source_dir))
    return pf.search_customer_id(scored, pattern).select("customer_id", "p")


def risk_kpis(spark: SparkSession, source_dir: str, lo: float = 0.3, hi: float = 0.9,
              pattern: str = "7") -> DataFrame:
    """Headline figures after the range and id filters."""
    scored = scored_features(ShopData(spark, source_dir))
    return pf.risk_kpis(pf.search_customer_id(pf.filter_by_risk(scored, lo, hi), pattern))


def risk_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per 0.05-wide score bin and tier."""
    return pf.risk_histogram(scored_features(ShopData(spark, source_dir)))


def risk_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """All customers ranked from highest to lowest score."""
    return pf.risk_ranking(scored_features(ShopData(spark, source_dir)))


def retention_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's playbook entry for its tier."""
    data = ShopData(spark, source_dir)
    return pf.retention_actions(scored_features(data), data.raw.retention_playbook)


def customer_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One scorecard row per customer."""
    return pf.customer_scorecard(scored_features(ShopData(spark, source_dir)))


def key_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw indicator values per customer in long form, largest first."""
    return pf.key_indicators(ShopData(spark, source_dir).features)


def portfolio_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean spend, order count and recency over all customers with features."""
    return pf.portfolio_averages(ShopData(spark, source_dir).features)


def compare_to_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's RFM values against the portfolio means."""
    return pf.compare_to_portfolio(ShopData(spark, source_dir).features)


def _scored_profile(data: ShopData) -> DataFrame:
    scored = scored_features(data)
    return scored.join(data.customers.select("customer_id", "region"), "customer_id")


def risk_tier_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per region and tier."""
    return pf.risk_tier_by_region(_scored_profile(ShopData(spark, source_dir)))


def top_risk_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-risk customers of each region."""
    return pf.top_risk_per_region(_scored_profile(ShopData(spark, source_dir)))


REPORT_SCHEMA = (
    "customer_id bigint, recency_days bigint, frequency bigint, monetary decimal(22,2), "
    "avg_order_value_lifetime double, avg_order_value_last_3m double, trend_ratio double, "
    "orders_last_3m bigint, orders_first_3m bigint, cancel_rate double, return_rate double, "
    "unique_categories bigint, avg_items_per_order double, unique_products bigint, "
    "avg_days_between_orders bigint, p double, tier string")


def export_risk_report(scored: DataFrame, path: str) -> DataFrame:
    """Write key, features, score and tier as headed UTF-8 CSV (NULL as an
    empty field), highest score first; return the rows read back."""
    cols = ["customer_id", *FEATURE_COLUMNS, "p", "tier"]
    (scored.select(*cols).orderBy(F.col("p").desc(), "customer_id")
     .write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path))
    back = scored.sparkSession.read.schema(REPORT_SCHEMA).option("header", True).csv(path)
    return back.orderBy(F.col("p").desc(), "customer_id")


def risk_report_export(spark: SparkSession, source_dir: str, lo: float = 0.4,
                       hi: float = 1.0) -> DataFrame:
    """Customers with lo <= p <= hi exported as CSV and read back."""
    scored = pf.filter_by_risk(scored_features(ShopData(spark, source_dir)), lo, hi)
    path = source_workspace(spark, source_dir, "exports", f"risk_report-{new_version_id()}")
    return export_risk_report(scored, path)


def store_report(spark: SparkSession, source_dir: str, scored: DataFrame, prefix: str = "",
                 lo: float = 0.0, hi: float = 1.0, pattern: str = "", run: str | None = None) -> DataFrame:
    """Filter scored feature rows once, then KPIs (returned), histogram and ranking
    (stored as tables) and the CSV export, all from the same persisted rows.

    ``prefix`` keeps the outputs of different scores apart; ``run`` names this one's version.
    """
    kept = pf.search_customer_id(pf.filter_by_risk(scored, lo, hi), pattern)
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store = TableStore(spark, source_workspace(spark, source_dir, "tables"))
        run = run or new_version_id()
        store.write(pf.risk_histogram(kept), f"{prefix}risk_histogram", run)
        store.write(pf.risk_ranking(kept), f"{prefix}risk_ranking", run)
        export_risk_report(kept, source_workspace(spark, source_dir, "exports",
                                                  f"{prefix}portfolio_report-{run}"))
        kpis = pf.risk_kpis(kept)
        return spark.createDataFrame(kpis.collect(), kpis.schema)
    finally:
        kept.unpersist()


def portfolio_report(spark: SparkSession, source_dir: str, lo: float = 0.2, hi: float = 1.0,
                     pattern: str = "") -> DataFrame:
    """The portfolio report on the stand-in score."""
    scored = scored_features(ShopData(spark, source_dir))
    return store_report(spark, source_dir, scored, "", lo, hi, pattern)


def describe_customer(scored: DataFrame, features: DataFrame, playbook: DataFrame) -> DataFrame:
    """Scored customers with their playbook entry and, as ``comparison``, their values against
    the averages of all ``features``.  Without an entry for the tier its columns are NULL."""
    actions = pf.retention_actions(scored, playbook).drop("tier")
    compared = pf.compare_to_portfolio(features).join(scored, "customer_id", "left_semi")
    compared = compared.groupBy("customer_id").agg(F.array_sort(F.collect_list(
        F.struct("metric", "value", "average", "pct_diff"))).alias("comparison"))
    return scored.join(actions, "customer_id", "left").join(compared, "customer_id")
