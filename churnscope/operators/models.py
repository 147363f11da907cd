"""MLlib churn models: training, prediction, saving, loading and scoring.

A model bundle is an MLlib ``PipelineModel`` (feature assembly plus the
classifier), an optional scaler stage kept apart from it, and a metadata
record.  Scoring applies the scaler only when the metadata says the model was
trained on scaled inputs, so a bundle can never be scored on the wrong inputs.
Training and scoring run on the executors; the driver only holds parameters.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.config import FEATURE_COLUMNS, KEY_COLUMN, LABEL_COLUMN
from churnscope.functions.scoring import risk_tier
from churnscope.operators.prepare import clean_features, class_weight_map, lookup_customer

CANDIDATES = ("logistic", "random_forest", "boosted_trees")
#: Small partitions keep every core busy, but each one sends statistics of its own for every tree node.  So
#: there are ``TRAINING_PARTITIONS`` at most, unless more are needed for partitions that fit into memory.
ROWS_PER_TRAINING_PARTITION, MOST_ROWS_PER_PARTITION, TRAINING_PARTITIONS = 20_000, 250_000, 24
#: Boosting runs a short job for every level of every tree, whose tasks cost more to start than a small partition saves.
ROWS_PER_BOOSTING_PARTITION = 40_000


@dataclass
class ModelSettings:
    """Training settings; the defaults are the production ones."""

    logistic_max_iter: int = 1000
    logistic_c: float = 1.0
    forest_trees: int = 200
    forest_depth: int = 10
    boosted_rounds: int = 200
    boosted_depth: int = 6
    boosted_step: float = 0.1
    seed: int = 42


@dataclass
class ModelMetadata:
    model_name: str
    pr_auc: float | None = None
    roc_auc: float | None = None
    f1: float | None = None
    features: list[str] = field(default_factory=lambda: list(FEATURE_COLUMNS))
    needs_scaling: bool = False


@dataclass
class ModelBundle:
    model: PipelineModel
    metadata: ModelMetadata
    scaler: PipelineModel | None = None


SCALED_SUFFIX = "__z"


def _assembler(scaled: bool = False) -> VectorAssembler:
    suffix = SCALED_SUFFIX if scaled else ""
    return VectorAssembler(inputCols=[c + suffix for c in FEATURE_COLUMNS], outputCol="features")


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(LABEL_COLUMN).cast("double"))


def _weighted(train: DataFrame, scheme: str) -> DataFrame:
    w = class_weight_map(train, scheme)
    return train.withColumn("weight", F.when(F.col(LABEL_COLUMN) == 1, F.lit(w[1]))
                            .otherwise(F.lit(w[0])))


def fit_scaler(prepared: DataFrame, split_col: str = "split") -> PipelineModel:
    """Z-score stage with means and population deviations of the train rows
    (a zero deviation becomes 1), stored as a SQL statement so it saves and
    loads with the model."""
    train = prepared.where(F.col(split_col) == "train")
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURE_COLUMNS],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURE_COLUMNS]).collect()[0]
    exprs = []
    for c in FEATURE_COLUMNS:
        mean = stats[f"m_{c}"] or 0.0
        sd = stats[f"s_{c}"] or 0.0
        sd = sd if sd != 0 else 1.0
        exprs.append(f"(`{c}` - ({mean!r})) / ({sd!r}) AS `{c}{SCALED_SUFFIX}`")
    statement = f"SELECT *, {', '.join(exprs)} FROM __THIS__"
    return PipelineModel(stages=[SQLTransformer(statement=statement)])


def train_logistic(train_scaled: DataFrame, s: ModelSettings = ModelSettings()) -> PipelineModel:
    """Class-balanced L2 logistic regression on scaled features (the output
    columns of ``fit_scaler``).

    The penalty 0.5 * ||w||^2 / C on the weighted log-loss sum equals MLlib's
    objective (mean weighted loss + regParam / 2 * ||w||^2) with
    regParam = 1 / (C * sum of weights); balanced weights sum to n.
    """
    weighted = _labelled(_weighted(train_scaled, "balanced"))
    total_weight = weighted.agg(F.sum("weight")).collect()[0][0]
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            maxIter=s.logistic_max_iter, regParam=1.0 / (s.logistic_c * total_weight),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, tol=1e-8)
    return Pipeline(stages=[_assembler(scaled=True), lr]).fit(weighted)


def train_forest(train: DataFrame, s: ModelSettings = ModelSettings()) -> PipelineModel:
    """Class-balanced random forest on raw filled features.

    Each row keeps its place in every tree, instead of going down all trees again for each level.
    """
    weighted = _labelled(_weighted(train, "balanced"))
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                numTrees=s.forest_trees, maxDepth=s.forest_depth,
                                featureSubsetStrategy="sqrt", seed=s.seed, cacheNodeIds=True)
    return Pipeline(stages=[_assembler(), rf]).fit(weighted)


def train_boosted(train: DataFrame, s: ModelSettings = ModelSettings()) -> PipelineModel:
    """Gradient-boosted trees (log loss); positives weigh n_neg / n_pos."""
    weighted = _labelled(_weighted(train, "positive_ratio"))
    gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                        maxIter=s.boosted_rounds, maxDepth=s.boosted_depth,
                        stepSize=s.boosted_step, lossType="logistic", seed=s.seed)
    return Pipeline(stages=[_assembler(), gbt]).fit(weighted)


def training_rows(prepared: DataFrame, keys: tuple[str, ...] = (KEY_COLUMN,),
                  rows_per_partition: int | None = None) -> DataFrame:
    """Train rows laid out by key, in a number of partitions that follows from their
    count alone.  Forests draw their samples per partition, so the same rows give the same
    model whatever the session's partition settings."""
    train = prepared.where(F.col("split") == "train")
    count = train.count()
    parts = max(1, min(-(-count // (rows_per_partition or ROWS_PER_TRAINING_PARTITION)), TRAINING_PARTITIONS),
                -(-count // MOST_ROWS_PER_PARTITION))
    return train.repartition(parts, *keys).sortWithinPartitions(*keys)


def fit_candidate(name: str, prepared: DataFrame, s: ModelSettings = ModelSettings(),
                  keys: tuple[str, ...] = (KEY_COLUMN,)) -> ModelBundle:
    """One of the ``CANDIDATES``, fitted to the rows whose ``split`` is 'train'; ``keys`` identify a row."""
    train = training_rows(prepared, keys, ROWS_PER_BOOSTING_PARTITION if name == "boosted_trees" else None)
    if name == "logistic":
        scaler = fit_scaler(prepared)
        return ModelBundle(train_logistic(scaler.transform(train), s),
                           ModelMetadata("logistic", needs_scaling=True), scaler)
    if name == "random_forest":
        return ModelBundle(train_forest(train, s), ModelMetadata("random_forest"))
    if name == "boosted_trees":
        return ModelBundle(train_boosted(train, s), ModelMetadata("boosted_trees"))
    raise ValueError(f"unknown candidate {name!r}")


def predict(bundle: ModelBundle, rows: DataFrame) -> DataFrame:
    """Add ``probability`` (of churn, a double) to rows of filled features."""
    inputs = rows
    if bundle.metadata.needs_scaling:
        if bundle.scaler is None:
            raise ValueError("metadata asks for scaled inputs but the bundle has no scaler")
        inputs = bundle.scaler.transform(inputs)
    out = bundle.model.transform(inputs)
    p = vector_to_array(F.col("probability"))[1]
    keep = [c for c in rows.columns]
    return out.select(*[F.col(c) for c in keep if c not in ("probability",)],
                      p.alias("probability"))


def test_predictions(bundle: ModelBundle, prepared: DataFrame) -> DataFrame:
    """(customer_id, is_churned, probability, prediction) for the test rows."""
    test = prepared.where(F.col("split") == "test")
    scored = predict(bundle, test)
    return scored.select(KEY_COLUMN, LABEL_COLUMN, "probability",
                         (F.col("probability") > 0.5).cast("int").alias("prediction"))


def score_customers(bundle: ModelBundle, features: DataFrame) -> DataFrame:
    """Every feature row with its probability and tier (from the unrounded probability).

    Features are filled (NULL or bad values as 0) for scoring only and returned as they came.
    """
    rows = features.select(KEY_COLUMN, F.struct(*FEATURE_COLUMNS).alias("_given"), *FEATURE_COLUMNS)
    return predict(bundle, clean_features(rows)).select(
        KEY_COLUMN, "_given.*", "probability").withColumn("tier", risk_tier("probability"))


def score_customer(bundle: ModelBundle, features: DataFrame, customer_id: int) -> DataFrame:
    """One customer's probability rounded to 4 places, tier from the exact
    value, and the unfilled features; raises when the customer is unknown."""
    return score_customers(bundle, lookup_customer(features, customer_id)).select(
        KEY_COLUMN, F.round("probability", 4).alias("probability"), "tier", *FEATURE_COLUMNS)


def score_drivers(bundle: ModelBundle, features: DataFrame) -> DataFrame:
    """How much each feature raises or lowers each customer's probability.

    A customer is scored as they are and once per feature with that feature alone set to its mean
    over all customers; ``effect`` is the difference.  All these rows go through the model in one pass.
    Columns: ``customer_id, feature, value, average, probability, effect``, 14 rows per customer.
    """
    filled = clean_features(features.select(KEY_COLUMN, *FEATURE_COLUMNS))
    means = filled.agg(F.struct(*[F.avg(c).alias(c) for c in FEATURE_COLUMNS]).alias("_mean"))
    joined = filled.crossJoin(F.broadcast(means))  # one row of means

    def variant(changed: str | None) -> Column:
        value, mean = (F.col(changed), F.col(f"_mean.{changed}")) if changed else (F.lit(None).cast("double"),) * 2
        return F.struct(F.lit(changed).cast("string").alias("feature"), value.alias("value"), mean.alias("average"),
                        *[F.col(f"_mean.{c}" if c == changed else c).alias(c) for c in FEATURE_COLUMNS])

    variants = joined.select(KEY_COLUMN, F.inline(F.array(*map(variant, (None, *FEATURE_COLUMNS)))))
    scored = predict(bundle, variants)
    given = F.col("feature").isNull()
    per_customer = scored.groupBy(KEY_COLUMN).agg(
        F.max(F.when(given, F.col("probability"))).alias("_as_is"),
        F.collect_list(F.when(~given, F.struct("feature", "value", "average", "probability"))).alias("_changed"))
    return per_customer.select(KEY_COLUMN, "_as_is", F.inline("_changed")).select(
        KEY_COLUMN, "feature", "value", "average", F.col("_as_is").alias("probability"),
        (F.col("_as_is") - F.col("probability")).alias("effect"))


def feature_importance(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """(feature, importance) of a tree-ensemble pipeline, largest first."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    df = spark.createDataFrame(list(zip(FEATURE_COLUMNS, [float(v) for v in values])),
                               "feature string, importance double")
    return df.orderBy(F.col("importance").desc(), "feature")


METADATA_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("pr_auc", T.DoubleType()),
    T.StructField("roc_auc", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("needs_scaling", T.BooleanType()),
])


def save_bundle(bundle: ModelBundle, path: str, spark: SparkSession) -> None:
    """Write model, scaler and metadata under ``path`` (metadata last, so a
    folder with metadata is complete)."""
    bundle.model.write().overwrite().save(f"{path}/model")
    if bundle.scaler is not None:
        bundle.scaler.write().overwrite().save(f"{path}/scaler")
    meta = spark.createDataFrame([tuple(asdict(bundle.metadata).values())], METADATA_SCHEMA)
    meta.coalesce(1).write.mode("overwrite").json(f"{path}/metadata")


def load_bundle(path: str, spark: SparkSession) -> ModelBundle:
    row = spark.read.schema(METADATA_SCHEMA).json(f"{path}/metadata").collect()[0]
    meta = ModelMetadata(**row.asDict())
    scaler = PipelineModel.read().session(spark).load(f"{path}/scaler") if meta.needs_scaling else None
    return ModelBundle(PipelineModel.read().session(spark).load(f"{path}/model"), meta, scaler)


def metadata_json(meta: ModelMetadata) -> str:
    return json.dumps(asdict(meta))
