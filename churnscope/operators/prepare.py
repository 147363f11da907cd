"""Model preparation: the training matrix, cleaning, the split, scaling and weights."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import FEATURE_COLUMNS, KEY_COLUMN, LABEL_COLUMN
from churnscope.operators.ordering import running_totals
from churnscope.session import checkpoint_dir


def training_matrix(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Key, the 14 features in model order and the label, per labelled customer."""
    return features.join(labels.select(KEY_COLUMN, LABEL_COLUMN), KEY_COLUMN).select(
        KEY_COLUMN, *FEATURE_COLUMNS, LABEL_COLUMN)


def clean_features(df: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Each listed column as a double; NULL, NaN or unparseable values become 0.

    Columns missing from ``df`` are skipped; other columns pass through.
    """
    present = set(columns) & set(df.columns)

    def cleaned(c: str):
        as_double = F.try_cast(F.col(c).cast("string"), "double") \
            if dict(df.dtypes)[c] == "string" else F.col(c).cast("double")
        return F.coalesce(F.nanvl(as_double, F.lit(0.0)), F.lit(0.0)).alias(c)

    return df.select(*[cleaned(c) if c in present else F.col(c) for c in df.columns])


def drop_unlabelled(df: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    return df.where(F.col(label).isNotNull())


def lookup_customers(features: DataFrame, ids: DataFrame) -> DataFrame:
    """Feature rows of the given customer ids; unknown ids give no row."""
    return features.join(ids.select(KEY_COLUMN), KEY_COLUMN, "left_semi")


class CustomerNotFound(KeyError):
    """Raised when a single requested customer has no feature row."""


def lookup_customer(features: DataFrame, customer_id: int) -> DataFrame:
    """The feature row of one customer; raises ``CustomerNotFound`` when the
    customer has none (the filter runs in Spark; one row at most is fetched)."""
    row = features.where(F.col(KEY_COLUMN) == F.lit(customer_id))
    if not row.take(1):
        raise CustomerNotFound(customer_id)
    return row


def customer_profile(customers: DataFrame, features: DataFrame) -> DataFrame:
    """Customer attributes followed by the 14 features, for customers with both."""
    return customers.join(features, KEY_COLUMN).select(
        KEY_COLUMN, "name", "email", "signup_date", "region", "segment", *FEATURE_COLUMNS)


def split_quotas(class_sizes: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Test rows per class: ceil(f * n) in all, shared by largest remainder of
    f * n_c, so each class gets floor(f * n_c) or one more."""
    f = Fraction(str(test_fraction))
    total = sum(class_sizes.values())
    n_test = math.ceil(f * total)
    exact = {c: f * n for c, n in class_sizes.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    extra = n_test - sum(quotas.values())
    by_remainder = sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in by_remainder[:extra]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, test_fraction: float = 0.3, seed: int = 42,
                     label: str = LABEL_COLUMN, key: str = KEY_COLUMN) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-class test quotas.

    Each row gets a seeded hash of its key; within each class the rows with the
    smallest hashes (key breaks ties) go to test.  The hash depends only on the
    key and the seed, so the split does not change with partitioning or row
    order.  Ranks come from ``running_totals``, so a class holding most rows is
    still ranked by many tasks.  The input is checkpointed first because it is
    read three times (class sizes, ranks, result).
    """
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    sizes = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = split_quotas(sizes, test_fraction)
    ranked = running_totals(
        df.select(key, label, F.xxhash64(F.lit(seed), F.col(key)).alias("_h")),
        [label], [F.col("_h"), F.col(key)], {"_rank": F.lit(1)})
    quota_map = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    flagged = ranked.select(
        key, F.when(F.col("_rank") <= quota_map[F.col(label)], "test")
        .otherwise("train").alias("split"))
    return df.join(flagged, key)


def standard_scale(df: DataFrame, columns=FEATURE_COLUMNS, split_col: str = "split") -> DataFrame:
    """Z-score ``columns`` with means and population deviations of train rows.

    One aggregation over the train rows gives a one-row table of statistics,
    joined to every row; a zero deviation is replaced by 1.
    """
    stats = df.where(F.col(split_col) == "train").agg(
        *[F.avg(c).alias(f"_m_{c}") for c in columns],
        *[F.stddev_pop(c).alias(f"_s_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(stats))
    scaled = {
        c: ((F.col(c) - F.col(f"_m_{c}")) /
            F.when(F.col(f"_s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_s_{c}"))).alias(c)
        for c in columns}
    return joined.select(*[scaled.get(c, F.col(c)) for c in df.columns])


def class_weight_map(train: DataFrame, scheme: str = "balanced",
                     label: str = LABEL_COLUMN) -> dict[int, float]:
    """Per-class weights.  ``balanced``: n / (2 n_c); ``positive_ratio``:
    positives weigh n_neg / n_pos (1 with no positives), negatives 1."""
    counts = {r[label]: r["n"] for r in
              train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_pos, n_neg = counts.get(1, 0), counts.get(0, 0)
    if scheme == "balanced":
        if n_pos == 0 or n_neg == 0:
            raise ValueError(f"balanced weights need both classes, got counts {counts}")
        n = n_pos + n_neg
        return {0: n / (2 * n_neg), 1: n / (2 * n_pos)}
    if scheme == "positive_ratio":
        return {0: 1.0, 1: (n_neg / n_pos) if n_pos else 1.0}
    raise ValueError(f"unknown weighting scheme {scheme!r}")


def with_class_weights(train: DataFrame, scheme: str = "balanced",
                       label: str = LABEL_COLUMN, weight_col: str = "weight") -> DataFrame:
    weights = class_weight_map(train, scheme, label)
    return train.withColumn(
        weight_col, F.when(F.col(label) == 1, F.lit(weights[1])).otherwise(F.lit(weights[0])))


def prepare_training_data(features: DataFrame, labels: DataFrame,
                          test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Training matrix, cleaned, unlabelled rows dropped, split train/test.

    Columns: key, split, the 14 filled features, label.
    """
    matrix = drop_unlabelled(training_matrix(features, labels))
    filled = clean_features(matrix)
    split = stratified_split(filled, test_fraction, seed)
    return split.select(KEY_COLUMN, "split", *FEATURE_COLUMNS, LABEL_COLUMN)
