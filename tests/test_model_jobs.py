"""Model jobs: the prepared table, equal forests on any layout, selection, the store and the full run."""

from __future__ import annotations

import math
import threading

import pytest

from churnscope.config import FEATURE_COLUMNS
from churnscope.operators import models, quality
from churnscope.operators.models import ModelSettings
from churnscope.plans import dataset
from churnscope.plans import models as jobs
from churnscope.session import WORKSPACE_CONF, workspace

QUICK = ModelSettings(logistic_max_iter=50, forest_trees=5, forest_depth=4, boosted_rounds=3, boosted_depth=3)


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    return jobs.ModelJobs(spark, small_dir, QUICK)


def test_prepared_table(spark, small_dir, trained):
    rows = trained.prepared.collect()
    matrix = {r.customer_id: r for r in dataset.churn_training_matrix(spark, small_dir).collect()}
    assert len(rows) == len(matrix) and {r.customer_id for r in rows} == set(matrix)
    for r in rows:
        given = matrix[r.customer_id]
        assert r.is_churned == given.is_churned
        assert [r[c] for c in FEATURE_COLUMNS] == [pytest.approx(float(given[c] or 0)) for c in FEATURE_COLUMNS]
    test = [r for r in rows if r.split == "test"]
    assert len(test) == math.ceil(0.3 * len(rows))
    for label in (0, 1):
        share = sum(r.is_churned == label for r in rows) * 0.3
        assert abs(sum(r.is_churned == label for r in test) - share) <= 1


def test_label_distribution(spark, small_dir, trained):
    rows = trained.prepared.select("split", "is_churned").collect()
    found = {(r.scope, r.is_churned): (r.n, r.share) for r in jobs.label_distribution(spark, small_dir).collect()}
    assert len(found) == 6
    for (scope, label), (n, share) in found.items():
        within = [r for r in rows if scope in ("all", r.split)]
        assert n == sum(r.is_churned == label for r in within)
        assert share == pytest.approx(n / len(within))


def test_equal_forests_on_any_layout(spark, trained, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_TRAINING_PARTITION", 60)  # several training partitions
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts in (3, 11):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            prepared = trained.prepared.repartition(parts)
            assert models.training_rows(prepared).rdd.getNumPartitions() > 2
            forest = models.fit_candidate("random_forest", prepared, QUICK)
            found.append(forest.model.stages[-1].toDebugString.split("\n", 1)[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_forest_rows_keep_their_places(trained):
    assert trained.candidate("random_forest").model.stages[-1].getCacheNodeIds()


def test_candidates_are_fitted_at_the_same_time(spark, small_dir, monkeypatch):
    started = threading.Barrier(len(models.CANDIDATES), timeout=20)

    def fit(name, *_):
        started.wait()  # fails unless all others start, too
        return name

    monkeypatch.setattr(models, "fit_candidate", fit)
    monkeypatch.setattr(models, "save_bundle", lambda *_: None)
    apart = jobs.ModelJobs(spark, small_dir, QUICK, purpose="fitted_together")
    apart._prepared = spark.range(1)
    assert apart.candidates() == list(models.CANDIDATES)


def test_selection_saves_the_best_candidate(spark, small_dir, trained, monkeypatch):
    comparison, winner = trained.select()
    rows = comparison.collect()
    assert [r.model for r in rows] == list(models.CANDIDATES)
    best = max(rows, key=lambda r: r.pr_auc)
    assert [r.model for r in rows if r.is_best] == [best.model] == [winner.metadata.model_name]
    assert all(0 <= v <= 1 for r in rows for v in (r.pr_auc, r.roc_auc, r.f1))

    again = jobs.ModelJobs(spark, small_dir, QUICK)  # as another application would
    monkeypatch.setattr(models, "fit_candidate", lambda *_: pytest.fail("trained again"))
    saved = again.winner().metadata
    assert (saved.model_name, saved.pr_auc, saved.features) == (best.model, best.pr_auc, list(FEATURE_COLUMNS))
    monkeypatch.setattr(jobs, "_RULES", (*jobs._RULES, quality))  # as if a feature rule had changed
    assert jobs.ModelJobs(spark, small_dir, QUICK).root != again.root


def test_workspace_outlives_the_application(spark):
    kept = spark.conf.get(WORKSPACE_CONF)
    own = spark.sparkContext.getCheckpointDir().rstrip("/").rpartition("/")
    try:
        spark.conf.unset(WORKSPACE_CONF)
        assert workspace(spark, "x") == own[0] + "/workspace/x" and own[2] not in workspace(spark)
    finally:
        spark.conf.set(WORKSPACE_CONF, kept)
