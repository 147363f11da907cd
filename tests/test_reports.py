"""Evaluation and portfolio jobs against their reference SQL."""

from __future__ import annotations

import pytest

from churnscope.plans import evaluation, portfolio

JOBS = [
    ("average_precision", evaluation.average_precision, False),
    ("roc_auc", evaluation.roc_auc, False),
    ("f1_score", evaluation.f1_score, False),
    ("classification_report", evaluation.classification_report, False),
    ("confusion_matrix", evaluation.confusion_matrix, False),
    ("pr_curve", evaluation.pr_curve, False),
    ("model_comparison", evaluation.model_comparison, True),
    ("churn_lift_by_decile", evaluation.churn_lift_by_decile, True),
    ("risk_tiers", portfolio.risk_tiers, False),
    ("filter_by_risk", portfolio.filter_by_risk, False),
    ("search_customer_id", portfolio.search_customer_id, False),
    ("risk_kpis", portfolio.risk_kpis, False),
    ("risk_histogram", portfolio.risk_histogram, False),
    ("risk_ranking", portfolio.risk_ranking, False),
    ("retention_actions", portfolio.retention_actions, False),
    ("customer_scorecard", portfolio.customer_scorecard, False),
    ("key_indicators", portfolio.key_indicators, False),
    ("portfolio_averages", portfolio.portfolio_averages, False),
    ("compare_to_portfolio", portfolio.compare_to_portfolio, False),
    ("risk_tier_by_region", portfolio.risk_tier_by_region, False),
    ("top_risk_per_region", portfolio.top_risk_per_region, False),
    ("risk_report_export", portfolio.risk_report_export, True),
    ("portfolio_report", portfolio.portfolio_report, False),
]


def test_retention_actions_use_known_tiers_only(spark):
    from churnscope.operators import portfolio as pf

    scored = spark.createDataFrame([(1, "HIGH"), (2, "LOW"), (3, None)],
                                   "customer_id long, tier string")
    # A made-up playbook with a lower-case duplicate and an unknown tier.
    book = spark.createDataFrame(
        [("HIGH", "s1", "a1", "o1", "c1"), ("LOW", "s3", "a3", "o3", "c3"),
         ("high", "x", "x", "x", "x"), ("VIP", "y", "y", "y", "y")],
        "tier string, strategy string, action string, offer string, channel string")
    got = {r["customer_id"]: r["strategy"] for r in pf.retention_actions(scored, book).collect()}
    assert got == {1: "s1", 2: "s3"}


def test_key_indicator_positions(spark):
    from churnscope.operators import portfolio as pf

    feats = spark.createDataFrame([(1, 0.5, 0.5, None, 3)],
                                  "customer_id long, trend_ratio double, cancel_rate double, "
                                  "return_rate double, avg_days_between_orders long")
    got = [(r["indicator"], r["position"]) for r in
           pf.key_indicators(feats).orderBy("position").collect()]
    assert got == [("avg_days_between_orders", 1), ("cancel_rate", 2), ("trend_ratio", 3)]


def test_report_outputs_hold_the_same_customers(spark, small_dir):
    from churnscope.plans.context import ShopData
    from churnscope.session import source_workspace
    from churnscope.sources.tables import TableStore

    scored = portfolio.scored_features(ShopData(spark, small_dir))
    wanted = {r[0] for r in scored.where("p BETWEEN 0.3 AND 0.9 AND customer_id LIKE '%7%'")
              .select("customer_id").collect()}
    kpis = portfolio.store_report(spark, small_dir, scored, "test_", 0.3, 0.9, "7", run="one").first()
    store = TableStore(spark, source_workspace(spark, small_dir, "tables"))
    ranked = store.read("test_risk_ranking", "one").collect()
    path = source_workspace(spark, small_dir, "exports", "test_portfolio_report-one")
    exported = spark.read.option("header", True).csv(path).collect()
    assert wanted and kpis["customers"] == len(wanted) == len(ranked) == len(exported)
    assert {r["customer_id"] for r in ranked} == {int(r["customer_id"]) for r in exported} == wanted
    assert sum(r["n"] for r in store.read("test_risk_histogram", "one").collect()) == len(wanted)


def test_customer_description(spark, small_dir):
    from churnscope.plans.context import ShopData

    data = ShopData(spark, small_dir)
    scored = portfolio.scored_features(data)
    some_id = scored.first()["customer_id"]
    one = scored.where(f"customer_id = {some_id}")
    rows = portfolio.describe_customer(one, data.features, data.raw.retention_playbook).collect()
    assert [r["customer_id"] for r in rows] == [some_id]
    action = portfolio.retention_actions(spark, small_dir).where(f"customer_id = {some_id}").first()
    assert [c["metric"] for c in rows[0]["comparison"]] == ["frequency", "monetary", "recency_days"]
    assert rows[0]["action"] == action["action"] and rows[0]["tier"] == action["tier"]
