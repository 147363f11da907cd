"""Profiling jobs: sizes, distributions, correlations and table previews."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import FEATURE_COLUMNS
from churnscope.operators import prepare, profile
from churnscope.plans.context import ShopData
from churnscope.sources.raw import SCHEMAS, read_raw, table_path
from churnscope.session import source_workspace
from churnscope.sources.tables import TableStore, new_version_id, path_exists


def _profile(data: ShopData) -> DataFrame:
    return prepare.customer_profile(data.customers, data.features)


def region_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiled customers per region, largest first."""
    return profile.region_distribution(_profile(ShopData(spark, source_dir)))


def dataset_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiled customers, feature count, valid orders and valid lines (one row)."""
    data = ShopData(spark, source_dir)
    customers = _profile(data).agg(F.count(F.lit(1)).alias("customers_with_features"))
    orders = data.orders.agg(F.count(F.lit(1)).alias("orders"))
    lines = data.lines.agg(F.count(F.lit(1)).alias("order_lines"))
    return customers.crossJoin(orders).crossJoin(lines).select(
        "customers_with_features", F.lit(len(FEATURE_COLUMNS)).alias("feature_columns"),
        "orders", "order_lines")


def feature_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """20-bin histograms of recency, frequency and spend."""
    return profile.feature_histogram(_profile(ShopData(spark, source_dir)))


def feature_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kernel density of recency, frequency and spend on a 200-point grid."""
    return profile.feature_density(_profile(ShopData(spark, source_dir)))


def feature_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the 14 features."""
    return profile.feature_correlation(_profile(ShopData(spark, source_dir)), FEATURE_COLUMNS)


def customer_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid customers by id with a display caption."""
    return profile.customer_directory(ShopData(spark, source_dir).customers)


def table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First five distinct rows of each base export by key."""
    parts = [profile.table_preview(name, read_raw(spark, source_dir, name))
             for name in ("customers", "purchase_orders", "order_items")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


OVERVIEW_TABLES = ("customers", "purchase_orders", "order_items", "order_updates",
                   "score_requests", "retention_playbook", "customer_labels")


def table_overview(spark: SparkSession, source_dir: str,
                   names: tuple[str, ...] = OVERVIEW_TABLES) -> DataFrame:
    """Row and column counts of the listed tables in the folder; a table that
    is not there reads as empty instead of failing."""
    tables = {}
    for name in names:
        path = table_path(source_dir, name)
        if not path_exists(spark, path):
            tables[name] = None
        elif name in SCHEMAS:
            tables[name] = read_raw(spark, source_dir, name)
        else:
            tables[name] = spark.read.parquet(path)
    return profile.table_overview(spark, tables)


def eda_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exploratory report: region counts, histograms, kernel densities and
    correlations of the profiled customers, each stored as a table; returns
    (table_name, rows) per stored table.  The profile is persisted once for
    all four."""
    store = TableStore(spark, source_workspace(spark, source_dir, "tables"))
    run = new_version_id()
    prof = _profile(ShopData(spark, source_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = {
            "eda_region_distribution": profile.region_distribution(prof),
            "eda_feature_histogram": profile.feature_histogram(prof),
            "eda_feature_density": profile.feature_density(prof),
            "eda_feature_correlation": profile.feature_correlation(prof, FEATURE_COLUMNS),
        }
        counts = []
        for name, df in parts.items():
            store.write(df, name, run)
            counts.append((name, store.read(name, run).count()))
    finally:
        prof.unpersist()
    return spark.createDataFrame(counts, "table_name string, rows bigint")
