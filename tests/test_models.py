"""Split, scaling, weights, fitted models and metric fixtures."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnscope.config import FEATURE_COLUMNS
from churnscope.functions.scoring import risk_tier
from churnscope.operators import metrics, models, prepare
from churnscope.operators.models import ModelBundle, ModelMetadata, ModelSettings
from churnscope.plans import dataset

SMALL = ModelSettings(logistic_max_iter=200, forest_trees=20, forest_depth=5,
                      boosted_rounds=10, boosted_depth=3)


def test_split_quotas_are_exact():
    assert prepare.split_quotas({0: 7, 1: 3}, 0.3) == {0: 2, 1: 1}
    q = prepare.split_quotas({0: 1525, 1: 1948}, 0.3)
    assert sum(q.values()) == math.ceil(0.3 * 3473)
    assert all(abs(q[c] - 0.3 * n) <= 1 for c, n in {0: 1525, 1: 1948}.items())


def test_split_ignores_partitioning(spark):
    rows = [(i, int(i % 3 == 0)) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "customer_id long, is_churned int")
    a = {r[0]: r[1] for r in prepare.stratified_split(df.repartition(1)).select(
        "customer_id", "split").collect()}
    b = {r[0]: r[1] for r in prepare.stratified_split(df.repartition(7)).select(
        "customer_id", "split").collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == 600
    test_pos = sum(1 for (i, y) in rows if y == 1 and a[i] == "test")
    assert abs(test_pos - 0.3 * sum(y for _, y in rows)) <= 1


def test_training_rows_keep_several_cores_busy(spark):
    train = spark.range(50_000).select(F.col("id").alias("customer_id"), F.lit("train").alias("split"))
    assert models.training_rows(train).rdd.getNumPartitions() == 3


def test_boosting_gets_fewer_partitions_than_a_forest(spark, monkeypatch):
    monkeypatch.setattr(models, "train_forest", lambda train, _: train.rdd.getNumPartitions())
    monkeypatch.setattr(models, "train_boosted", lambda train, _: train.rdd.getNumPartitions())
    train = spark.range(100_000).select(F.col("id").alias("customer_id"), F.lit("train").alias("split"))
    parts = [models.fit_candidate(name, train).model for name in ("random_forest", "boosted_trees")]
    assert parts == [5, 3]


def test_large_training_tables_get_larger_partitions(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_TRAINING_PARTITION", 10)
    monkeypatch.setattr(models, "MOST_ROWS_PER_PARTITION", 100)
    train = spark.range(3000).select(F.col("id").alias("customer_id"), F.lit("train").alias("split"))
    assert models.training_rows(train.where("id < 1000")).rdd.getNumPartitions() == 24
    assert models.training_rows(train).rdd.getNumPartitions() == 30


def test_standard_scale_uses_train_rows(spark):
    df = spark.createDataFrame(
        [(1, "train", 1.0), (2, "train", 3.0), (3, "test", 10.0), (4, "train", 2.0)],
        "customer_id long, split string, x double")
    out = {r["customer_id"]: r["x"] for r in prepare.standard_scale(df, ["x"]).collect()}
    sd = math.sqrt(2 / 3)
    assert out[1] == pytest.approx(-1 / sd) and out[3] == pytest.approx(8 / sd)
    const = spark.createDataFrame([(1, "train", 5.0), (2, "test", 7.0)],
                                  "customer_id long, split string, x double")
    assert {r["x"] for r in prepare.standard_scale(const, ["x"]).collect()} == {0.0, 2.0}


def test_class_weights(spark):
    df = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 0)], "customer_id long, is_churned int")
    w = prepare.with_class_weights(df).groupBy("is_churned").agg(F.sum("weight")).collect()
    assert all(r[1] == pytest.approx(2.0) for r in w)
    with pytest.raises(ValueError):
        prepare.class_weight_map(df.where("is_churned = 0"))
    assert prepare.class_weight_map(df, "positive_ratio") == {0: 1.0, 1: 3.0}


def test_metric_fixture(spark):
    preds = spark.createDataFrame(
        [("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8),
         ("flat", 0, 0.5), ("flat", 0, 0.5), ("flat", 1, 0.5), ("flat", 1, 0.5)],
        "model string, label int, probability double")
    ap = {r[0]: r[1] for r in metrics.average_precision(preds).collect()}
    auc = {r[0]: r[1] for r in metrics.roc_auc(preds).collect()}
    f1 = {r[0]: r[1] for r in metrics.f1_score(preds).collect()}
    assert ap["m"] == pytest.approx(5 / 6) and auc["m"] == pytest.approx(0.75)
    assert f1["m"] == pytest.approx(2 / 3)
    assert ap["flat"] == pytest.approx(0.5) and auc["flat"] == pytest.approx(0.5)
    assert f1["flat"] == 0.0
    cm = {(r[0], r[1], r[2]): r[3] for r in metrics.confusion_matrix(preds).collect()}
    assert cm[("m", 0, 0)] == 2 and cm[("m", 1, 0)] == 1 and cm[("m", 1, 1)] == 1
    assert cm[("m", 0, 1)] == 0 and len(cm) == 8
    one_class = preds.where("label = 0")
    assert metrics.roc_auc(one_class).collect()[0][1] is None
    assert metrics.average_precision(one_class).collect()[0][1] is None


def test_tier_bounds(spark):
    df = spark.createDataFrame([(0.0,), (0.39996,), (0.4,), (0.7,), (1.0,), (None,), (float("nan"),)],
                               "p double")
    left = [r[0] for r in df.select(risk_tier("p")).collect()]
    right = [r[0] for r in df.select(risk_tier("p", closed="right")).collect()]
    assert left == ["LOW", "LOW", "MEDIUM", "HIGH", "HIGH", None, None]
    assert right == ["LOW", "LOW", "LOW", "MEDIUM", "HIGH", None, None]


@pytest.fixture(scope="module")
def planted(spark, small_dir):
    """Real features with a planted label: recent buyers stay, with 5% flipped."""
    feats = dataset.customer_features(spark, small_dir)
    labelled = feats.withColumn(
        "is_churned",
        ((F.col("recency_days") > 60) != (F.col("customer_id") % 20 == 0)).cast("int"))
    filled = prepare.clean_features(labelled)
    return prepare.stratified_split(filled).checkpoint(eager=True)


@pytest.mark.parametrize("name", ["logistic", "random_forest", "boosted_trees"])
def test_models_learn_planted_signal(spark, planted, name, tmp_path):
    train = planted.where("split = 'train'")
    scaler = None
    if name == "logistic":
        scaler = models.fit_scaler(planted)
        model = models.train_logistic(scaler.transform(train), SMALL)
    elif name == "random_forest":
        model = models.train_forest(train, SMALL)
    else:
        model = models.train_boosted(train, SMALL)
    bundle = ModelBundle(model, ModelMetadata(name, needs_scaling=scaler is not None), scaler)
    preds = models.test_predictions(bundle, planted).select(
        F.lit(name).alias("model"), F.col("is_churned").alias("label"), "probability")
    assert metrics.average_precision(preds).collect()[0]["pr_auc"] > 0.8
    models.save_bundle(bundle, str(tmp_path / name), spark)
    again = models.load_bundle(str(tmp_path / name), spark.newSession())
    a = {r[0]: r[1] for r in models.predict(bundle, planted).select("customer_id", "probability").collect()}
    b = {r[0]: r[1] for r in models.predict(again, planted).select("customer_id", "probability").collect()}
    assert a == b
    if name == "random_forest":
        imp = models.feature_importance(model, spark).collect()
        assert len(imp) == len(FEATURE_COLUMNS)
        assert sum(r[1] for r in imp) == pytest.approx(1.0)
        assert imp[0]["feature"] == "recency_days"


def test_single_customer_lookup_and_score(spark, planted):
    from churnscope.operators.prepare import CustomerNotFound, lookup_customer

    train = planted.where("split = 'train'")
    bundle = ModelBundle(models.train_forest(train, SMALL), ModelMetadata("random_forest"))
    some_id = planted.select("customer_id").first()[0]
    row = models.score_customer(bundle, planted.drop("split", "is_churned"), some_id).collect()
    assert len(row) == 1 and 0 <= row[0]["probability"] <= 1
    with pytest.raises(CustomerNotFound):
        lookup_customer(planted, -1)


def test_requested_customers_scored_once(spark, planted):
    from churnscope.operators.prepare import lookup_customers

    train = planted.where("split = 'train'")
    bundle = ModelBundle(models.train_forest(train, SMALL), ModelMetadata("random_forest"))
    ids = [r[0] for r in planted.select("customer_id").limit(3).collect()]
    # Made-up scoring requests: a repeated id, an unknown id and a NULL id.
    requests = spark.createDataFrame(
        [(ids[0],), (ids[0],), (ids[1],), (ids[2],), (-5,), (None,)], "customer_id long")
    feats = planted.drop("split", "is_churned")
    wanted = requests.where("customer_id IS NOT NULL").distinct()
    scored = models.score_customers(bundle, lookup_customers(feats, wanted)).collect()
    assert sorted(r["customer_id"] for r in scored) == sorted(ids)
    for r in scored:
        expected = "HIGH" if r["probability"] >= 0.7 else "MEDIUM" if r["probability"] >= 0.4 else "LOW"
        assert r["tier"] == expected
