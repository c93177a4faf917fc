"""Evaluation jobs over the labelled training years.

These score rows with a fixed rule, ``(10 - ieg) / 10`` (lower engagement,
higher risk), so every metric has an exact, model-free expected value; a
fitted model's probabilities go through the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise import config
from panelwise.operators import evaluate, profile
from panelwise.plans import ingest

CHOSEN_THRESHOLD = config.DEFAULT_THRESHOLD


def engagement_score(ieg):
    """Rule-based risk score: (10 - ieg) / 10."""
    return (F.lit(10.0) - ieg.cast("double")) / F.lit(10.0)


def scored_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(label, score)`` over Gold rows of the training years."""
    first, last = config.TRAIN_PERIODS
    g = profile.in_periods(ingest.gold(spark, base_dir), first, last)
    return g.select(F.col("target_risco").alias("label"), engagement_score(F.col("ieg")).alias("score"))


def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1, ROC AUC, average precision, flagged at 0.5."""
    return evaluate.binary_metrics(scored_training_rows(spark, base_dir), 0.5)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under the ROC curve, ties counted half."""
    return evaluate.roc_auc(scored_training_rows(spark, base_dir))


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average precision as a step sum over distinct score thresholds."""
    return evaluate.average_precision(scored_training_rows(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts at the chosen threshold."""
    return evaluate.confusion_counts(scored_training_rows(spark, base_dir), CHOSEN_THRESHOLD)


def class_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with averages, at the chosen threshold."""
    return evaluate.class_report(scored_training_rows(spark, base_dir), CHOSEN_THRESHOLD)


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ROC point, one per distinct score."""
    return evaluate.roc_curve(scored_training_rows(spark, base_dir))


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every precision-recall point, one per distinct score."""
    return evaluate.pr_curve(scored_training_rows(spark, base_dir))


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics at thresholds 0.3 .. 0.7."""
    return evaluate.threshold_sweep(scored_training_rows(spark, base_dir))


def select_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operating threshold by the recall-floor rule."""
    return evaluate.select_threshold(evaluate.threshold_sweep(scored_training_rows(spark, base_dir)))
