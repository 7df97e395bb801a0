"""Queries that evaluate holdout predictions from earlier training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import evaluation
from faultline.sources.tables import PREDICTION_LOG

_CLASS_COLUMNS = ("true_class", "predicted_class")
_MODEL_KEYS = ("run_id", "model_name")


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's accuracy and majority-class baseline."""
    return evaluation.accuracy(
        PREDICTION_LOG.load(spark, data_dir), *_CLASS_COLUMNS, by=_MODEL_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's per-class precision, recall and F1, with their averages."""
    report = evaluation.classification_report(
        PREDICTION_LOG.load(spark, data_dir), *_CLASS_COLUMNS, by=_MODEL_KEYS
    )
    return report.withColumnRenamed("true_class", "class_id")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each logged model."""
    return evaluation.confusion_matrix(
        PREDICTION_LOG.load(spark, data_dir), *_CLASS_COLUMNS, by=_MODEL_KEYS
    )


def pairwise_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models in a run on shared cases: how often they agree and how often only one is correct."""
    predictions = PREDICTION_LOG.load(spark, data_dir)
    return evaluation.paired_outcomes(
        predictions,
        *_CLASS_COLUMNS,
        model="model_name",
        case="case_id",
        made_at="logged_at",
        by=["run_id"],
    )
