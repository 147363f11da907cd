"""Evaluation jobs over the fixed stand-in scorers.

Every labelled customer is scored by ``recency_model`` and
``frequency_model`` (see ``functions.scoring``); the metrics are those used
to compare fitted models, so they can be checked without training anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import metrics, prepare
from churnscope.plans.context import ShopData
from churnscope.session import checkpoint_dir


def stand_in_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both stand-in models' scores for every labelled customer, checkpointed:
    each metric reads them in several branches, and the checkpoint computes
    features and labels once."""
    checkpoint_dir(spark)
    data = ShopData(spark, source_dir)
    preds = metrics.stand_in_predictions(prepare.training_matrix(data.features, data.labels))
    return preds.checkpoint(eager=True)


def average_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Step-sum average precision per stand-in model."""
    return metrics.average_precision(stand_in_predictions(spark, source_dir))


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC-AUC per stand-in model, ties counting half."""
    return metrics.roc_auc(stand_in_predictions(spark, source_dir))


def f1_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """F1 of the churned class per stand-in model."""
    return metrics.f1_score(stand_in_predictions(spark, source_dir))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support per model."""
    return metrics.classification_report(stand_in_predictions(spark, source_dir))


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four (actual, predicted) cells per model."""
    return metrics.confusion_matrix(stand_in_predictions(spark, source_dir))


def pr_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision-recall points per distinct score, plus the end point."""
    return metrics.pr_curve(stand_in_predictions(spark, source_dir))


def model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three metrics per stand-in model and the best one flagged."""
    return metrics.model_comparison(stand_in_predictions(spark, source_dir),
                                    metrics.STAND_IN_MODELS)


def churn_lift_by_decile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gains table of the recency stand-in score over labelled customers:
    churn rate, lift and cumulative capture per score decile."""
    preds = stand_in_predictions(spark, source_dir).where("model = 'recency_model'")
    return metrics.lift_by_decile(preds)
