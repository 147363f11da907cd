"""Jobs over several periods: against plain SQL, and the rules that must always hold."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from churnscope.operators import cutoffs, drift, portfolio
from churnscope.operators.models import ModelSettings
from churnscope.plans.context import ShopData
QUICK = ModelSettings(logistic_max_iter=50, forest_trees=5, forest_depth=4, boosted_rounds=3, boosted_depth=3)


def test_windows_at_month_ends():
    w = cutoffs.windows_at(date(2024, 2, 29))
    assert (w.obs_start, w.recent_start, w.pred_start, w.pred_end) == (
        date(2023, 9, 1), date(2023, 12, 1), date(2024, 3, 1), date(2024, 4, 30))
    with pytest.raises(ValueError):
        cutoffs.windows_at(date(2024, 2, 28))


def test_distance_between_distributions(spark):
    rng = random.Random(5)
    rows = [[(rng.choice([None, rng.randrange(9) / 3, 0.0, -0.0]), None, 1.0) for _ in range(n)] for n in (70, 45)]
    old, new = (spark.createDataFrame(r, "x double, y double, z double").repartition(5) for r in rows)
    found = {r.feature: r for r in drift.feature_drift(old, new, ["x", "y", "z"]).collect()}
    known = [[x for x, _, _ in r if x is not None] for r in rows]
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    want = max(abs(share(known[0], x) - share(known[1], x)) for x in known[0] + known[1])
    assert found["x"].distance == pytest.approx(want) and found["z"].distance == 0
    assert found["x"].baseline_null_share == pytest.approx(1 - len(known[0]) / 70)
    assert (found["y"].distance, found["y"].current_mean, found["y"].current_null_share) == (None, None, 1)
    swapped = {r.feature: r.distance for r in drift.feature_drift(new, old, ["x", "y", "z"]).collect()}
    assert swapped["x"] == pytest.approx(want)
    empty = drift.feature_drift(old.limit(0), new, ["x"]).first()
    assert (empty.distance, empty.baseline_null_share) == (None, None)


def test_features_of_some_customers(spark, odd_dir):
    data = ShopData(spark, odd_dir)
    asked = data.requested_ids
    rounded = lambda df: sorted(str(tuple(round(v, 9) if isinstance(v, float) else v for v in r)) for r in df.collect())
    found = rounded(data.features_of(asked))
    assert found == rounded(data.features.join(asked, "customer_id", "left_semi")) and len(found) > 50


def test_risk_changes_side_by_side(spark):
    # Made-up scores of two months.
    schema = "customer_id long, probability double, tier string, frequency long, recency_days long"
    before = spark.createDataFrame([(1, 0.2, "LOW", 3, 9), (2, 0.8, "HIGH", 1, 99)], schema)
    now = spark.createDataFrame([(1, 0.5, "MEDIUM", 3, 39), (3, 0.1, "LOW", 5, 1)], schema)
    found = {r.customer_id: r for r in portfolio.risk_changes(before, now).collect()}
    assert found[1].change == pytest.approx(0.3) and (found[1].tier_before, found[1].tier) == ("LOW", "MEDIUM")
    assert found[2].tier is None and found[2].change is None and found[3].probability_before is None


def test_briefs_do_not_depend_on_who_else_is_asked_about(spark, small_dir):
    data = ShopData(spark, small_dir)
    scored = data.features.withColumn("probability", F.lit(0.75)).withColumn("tier", F.lit("HIGH")).cache()
    asked = data.requested_ids
    brief = lambda ids: portfolio.customer_briefs(scored, ids, data.customers, data.raw.retention_playbook)
    rows = brief(asked).collect()
    known = {r.customer_id: r for r in scored.collect()}
    assert {r.customer_id for r in rows} == {r.customer_id for r in asked.collect()} & set(known)
    mean = sum(float(r.monetary) for r in known.values()) / len(known)
    for r in rows:
        given = known[r.customer_id]
        assert (r.monetary, r.recency_days, r.trend_ratio) == (given.monetary, given.recency_days, given.trend_ratio)
        assert r.monetary_pct_diff == pytest.approx((float(given.monetary) - mean) / mean * 100)
        assert r.activity == ("Active" if given.recency_days <= 30 else "Inactive") and r.strategy
    alone = brief(asked.where(F.col("customer_id") == rows[0].customer_id)).collect()
    assert alone == rows[:1]
    assert all(r.strategy is None for r in portfolio.customer_briefs(
        scored, asked, data.customers.limit(0), data.raw.retention_playbook.limit(0)).collect())
