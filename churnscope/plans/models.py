"""Model jobs: prepare the training table, train and compare the candidates,
save and reload the winner, and score customers with it.

Fitted models are kept in the workspace under a fingerprint of the input
files, so the scoring jobs use the model saved by the selection job and a
rerun on unchanged inputs reloads models instead of refitting them (the same
seed and data give the same model).
"""

from __future__ import annotations

import hashlib
import inspect
from dataclasses import dataclass
from functools import partial, reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import config
from churnscope.config import FEATURE_COLUMNS, KEY_COLUMN, LABEL_COLUMN
from churnscope.functions import text
from churnscope.operators import cleaning, cutoffs, features, labels, metrics, models, portfolio, prepare
from churnscope.operators.models import ModelBundle, ModelMetadata, ModelSettings
from churnscope.plans.context import ShopData
from churnscope.plans.portfolio import describe_customer, store_report
from churnscope.session import checkpoint_dir, source_workspace
from churnscope.sources.raw import table_path
from churnscope.sources.tables import TableStore, new_version_id, path_exists

WINNER = "churn_model"


#: Code that decides what a model is trained on; a changed rule must not be scored by an old model.
_RULES = (config, text, cleaning, features, labels, cutoffs, prepare, models)


def _fingerprint(spark: SparkSession, source_dir: str, settings: ModelSettings) -> str:
    """Digest of the input files (path, size, modification time), settings and feature rules."""
    sc = spark.sparkContext
    jvm = sc._jvm
    parts = [repr(settings), *map(inspect.getsource, _RULES)]
    for name in ("customers", "purchase_orders", "order_items"):
        path = jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
        fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


@dataclass
class DerivedTables:
    """Features and labels that a job has derived itself."""

    features: DataFrame
    labels: DataFrame


class ModelJobs:
    """Training inputs and fitted models for one folder of raw exports.

    ``data`` has the ``features`` and ``labels`` to train on, by default those of the raw exports'
    valid rows; models trained on others are kept apart under ``purpose``.
    """

    keys: tuple[str, ...] = (KEY_COLUMN,)

    def __init__(self, spark: SparkSession, source_dir: str, settings: ModelSettings | None = None,
                 data: ShopData | DerivedTables | None = None, purpose: str = "models") -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.settings = settings or ModelSettings()
        self.data = data or ShopData(spark, source_dir)
        self.root = source_workspace(spark, source_dir, purpose,
                                     _fingerprint(spark, source_dir, self.settings))
        self.store = TableStore(spark, f"{self.root}/selected")
        self._prepared: DataFrame | None = None
        self._predictions: DataFrame | None = None

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    @property
    def prepared(self) -> DataFrame:
        """The model-ready table, checkpointed once and shared by all models."""
        if self._prepared is None:
            checkpoint_dir(self.spark)
            df = prepare.prepare_training_data(self.data.features, self.data.labels)
            self._prepared = df.checkpoint(eager=True)
        return self._prepared

    def candidate(self, name: str) -> ModelBundle:
        """A fitted candidate, loaded when this input was already fitted."""
        path = f"{self.root}/{name}"
        if self._exists(f"{path}/metadata/_SUCCESS"):
            return models.load_bundle(path, self.spark)
        bundle = models.fit_candidate(name, self.prepared, self.settings, self.keys)
        models.save_bundle(bundle, path, self.spark)
        return bundle

    def candidates(self) -> list[ModelBundle]:
        """Every candidate, all fitted at the same time: boosting is a chain of short jobs, which leave cores
        to the forest."""
        self.prepared  # derived once, before each fit asks for it
        fits = [inheritable_thread_target(self.spark)(partial(self.candidate, name)) for name in models.CANDIDATES]
        with ThreadPool(len(fits)) as pool:
            return pool.map(lambda fit: fit(), fits, chunksize=1)

    def predictions(self, name: str) -> DataFrame:
        return models.test_predictions(self.candidate(name), self.prepared)

    def all_predictions(self) -> DataFrame:
        """The test rows' predictions by every candidate, named in ``model``; checkpointed, as metrics read
        them several times."""
        if self._predictions is None:
            parts = [models.test_predictions(bundle, self.prepared).select(F.lit(name).alias("model"), "*")
                     for name, bundle in zip(models.CANDIDATES, self.candidates())]
            self._predictions = reduce(DataFrame.unionByName, parts).checkpoint()
        return self._predictions

    def compare(self) -> DataFrame:
        """Metrics of every candidate on the test rows, the best one flagged."""
        return metrics.model_comparison(self.all_predictions().select(
            "model", F.col(LABEL_COLUMN).alias("label"), "probability"), list(models.CANDIDATES))

    def select(self) -> tuple[DataFrame, ModelBundle]:
        """Train every candidate, compare them on the test rows, save the winner."""
        comparison = self.compare()
        rows = comparison.collect()
        best = next(r for r in rows if r["is_best"])
        winner = self.candidate(best["model"])
        winner.metadata = ModelMetadata(best["model"], best["pr_auc"], best["roc_auc"], best["f1"],
                                        list(FEATURE_COLUMNS), winner.metadata.needs_scaling)
        path = f"{self.root}/{WINNER}/{new_version_id()}"
        models.save_bundle(winner, path, self.spark)
        # Readers follow this record, so a stop during the save leaves the last model in force.
        self.store.write(self.spark.createDataFrame([(path,)], "path string"), WINNER)
        return self.spark.createDataFrame(rows, comparison.schema), winner

    def winner(self) -> ModelBundle:
        if self.store.exists(WINNER):
            return models.load_bundle(self.store.read(WINNER).first()["path"], self.spark)
        return self.select()[1]


def prepare_training_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled customers with filled features and a train/test split."""
    return ModelJobs(spark, source_dir).prepared


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """customer_id, is_churned and split of every labelled customer."""
    return ModelJobs(spark, source_dir).prepared.select(KEY_COLUMN, LABEL_COLUMN, "split")


def standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The filled features z-scored with train-row statistics."""
    prepared = ModelJobs(spark, source_dir).prepared
    return prepare.standard_scale(prepared).select(KEY_COLUMN, "split", *FEATURE_COLUMNS)


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced weights of the train rows."""
    train = ModelJobs(spark, source_dir).prepared.where(F.col("split") == "train")
    return prepare.with_class_weights(train).select(KEY_COLUMN, LABEL_COLUMN, "weight")


def label_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and shares of each label overall and per split."""
    prepared = ModelJobs(spark, source_dir).prepared
    scoped = prepared.select(LABEL_COLUMN, F.lit("all").alias("scope")).unionByName(
        prepared.select(LABEL_COLUMN, F.col("split").alias("scope")))
    counts = scoped.groupBy("scope", LABEL_COLUMN).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("scope").agg(F.sum("n").alias("_total"))
    return counts.join(F.broadcast(totals), "scope").select(
        "scope", LABEL_COLUMN, "n", (F.col("n") / F.col("_total")).alias("share"))


def train_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test-row predictions of the balanced logistic regression."""
    return ModelJobs(spark, source_dir).predictions("logistic")


def train_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test-row predictions of the balanced random forest."""
    return ModelJobs(spark, source_dir).predictions("random_forest")


def train_boosted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test-row predictions of the gradient-boosted trees."""
    return ModelJobs(spark, source_dir).predictions("boosted_trees")


def train_and_select_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metrics of the three candidates with the winner flagged (and saved)."""
    return ModelJobs(spark, source_dir).select()[0]


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impurity importances of the random forest, largest first."""
    return models.feature_importance(
        ModelJobs(spark, source_dir).candidate("random_forest").model, spark)


def save_and_reload_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of the winning model before saving and after loading it back in
    a new session, for every prepared customer."""
    jobs = ModelJobs(spark, source_dir)
    bundle = jobs.winner()
    path = source_workspace(spark, source_dir, "saved_models", new_version_id())
    models.save_bundle(bundle, path, spark)
    other = spark.newSession()
    reloaded = models.load_bundle(path, other)
    rows = jobs.prepared.select(KEY_COLUMN, *FEATURE_COLUMNS)
    saved = models.predict(bundle, rows).select(KEY_COLUMN, F.col("probability").alias("p_saved"))
    again = models.predict(reloaded, rows).select(KEY_COLUMN, F.col("probability").alias("p_reloaded"))
    return saved.join(again, KEY_COLUMN)


def stored_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer with features, scored by the saved winning model and
    stored as ``scored_customers``."""
    jobs = ModelJobs(spark, source_dir)
    store = TableStore(spark, source_workspace(spark, source_dir, "tables"))
    version = store.write(models.score_customers(jobs.winner(), jobs.data.features), "scored_customers")
    return store.read("scored_customers", version)


def score_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why a customer is at risk: each feature's effect on the saved model's probability."""
    return models.score_drivers(ModelJobs(spark, source_dir).winner(), stored_scores(spark, source_dir))


def score_all_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored scores of all customers, highest risk first."""
    return stored_scores(spark, source_dir).orderBy(
        F.col("probability").desc(), KEY_COLUMN).select(
        KEY_COLUMN, "probability", "tier", "recency_days", "frequency", "monetary")


def score_requested_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers named in scoring requests, scored once each; unknown ids are
    skipped.  Probability rounded to 4 places, tier from the exact value."""
    jobs = ModelJobs(spark, source_dir)
    asked = jobs.data.features_of(jobs.data.requested_ids)
    rounded = models.score_customers(jobs.winner(), asked).select(
        KEY_COLUMN, F.round("probability", 4).alias("probability"), "tier", *FEATURE_COLUMNS)
    return rounded.orderBy(F.col("probability").desc(), KEY_COLUMN)


def model_portfolio_report(spark: SparkSession, source_dir: str, lo: float = 0.2, hi: float = 1.0,
                           pattern: str = "") -> DataFrame:
    """The portfolio report on the saved model's probabilities: KPIs are returned;
    histogram, ranking and CSV export are stored."""
    scored = stored_scores(spark, source_dir).withColumnRenamed("probability", "p")
    return store_report(spark, source_dir, scored, "model_", lo, hi, pattern)


def customer_view(spark: SparkSession, source_dir: str, customer_id: int = 1000042) -> DataFrame:
    """What an account manager needs to know of one customer: probability, tier, the
    playbook entry of that tier, and spend, orders and recency against the averages."""
    jobs = ModelJobs(spark, source_dir)
    asked = spark.createDataFrame([(customer_id,)], "customer_id long")
    scored = models.score_customer(jobs.winner(), jobs.data.features_of(asked), customer_id)
    return describe_customer(scored, jobs.data.features, jobs.data.raw.retention_playbook)


def requested_customer_briefs(spark: SparkSession, source_dir: str) -> DataFrame:
    """What account managers need to know of every customer that someone asked about: risk,
    retention advice, key figures and how these compare with the portfolio."""
    scored, data = stored_scores(spark, source_dir), ShopData(spark, source_dir)
    return portfolio.customer_briefs(scored, data.requested_ids, data.customers, data.raw.retention_playbook)
