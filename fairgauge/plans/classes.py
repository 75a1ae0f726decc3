"""Audit jobs over multiclass predictions, one one-vs-rest audit per model.

The input holds one row per prediction with ``model_id``, the protected
attributes ``genero``, ``region`` and ``tramo_edad``, and the predicted
(``score``) and true (``label_value``) class as text. Classes are compared
exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairgauge.operators.joins import join_small
from fairgauge.operators.verdicts import recalculate_fairness
from fairgauge.plans.audit import AuditResult, audit_multiclass, bind_text_roles
from fairgauge.sources.tables import read_table

ATTRIBUTES = ["genero", "region", "tramo_edad"]
KEYS = ["model_id"]
GROUP = ["model_id", "class", "attribute_name", "attribute_value"]


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "class_predictions")


def model_audit(spark: SparkSession, folder: str, **options) -> AuditResult:
    bound = bind_text_roles(predictions(spark, folder), ATTRIBUTES, keep=KEYS)
    return audit_multiclass(bound, ATTRIBUTES, KEYS, **options)


def binarize_one_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per prediction and class of its model, with 0/1 score and label.

    Every class counts, however many a model has. The class list is joined by broadcast
    after a size check, so the hot model's rows are usually not shuffled.
    """
    df = predictions(spark, folder)
    classes = df.select("model_id", F.explode(F.array("score", "label_value")).alias("class")) \
        .where(F.col("class").isNotNull()).distinct()
    joined = join_small(df.select("prediction_id", "model_id", "score", "label_value"), classes.cache(), KEYS)
    return joined.select(
        "prediction_id", "model_id", "class",
        F.coalesce((F.col("score") == F.col("class")).cast("long"), F.lit(0)).alias("score_bin"),
        F.coalesce((F.col("label_value") == F.col("class")).cast("long"), F.lit(0)).alias("label_bin"),
    )


def audit_multiclass_models(spark: SparkSession, folder: str) -> DataFrame:
    return model_audit(spark, folder).bias_metrics.select(
        *GROUP, "group_size", "tp", "fp", "tn", "fn", "fpr", "fpr_disparity", "fairness_conclusion")


def multiclass_group_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return model_audit(spark, folder).group_table.select(*GROUP, "tp", "fp", "tn", "fn", "group_size", "tpr", "fpr", "precision")


def fairness_overall(spark: SparkSession, folder: str) -> DataFrame:
    return model_audit(spark, folder).fairness_overall.select(
        "model_id", "attribute_name", "fairness_conclusion", "unfair_classes")


def recalculate_multiclass_fairness(spark: SparkSession, folder: str, tolerance: float = 1.5,
                                    min_group_size: int = 100) -> DataFrame:
    """Re-judge the saved per-class results under tolerance 1.5 and minimum size 100."""
    saved = model_audit(spark, folder).bias_metrics
    redone = recalculate_fairness(saved, [*KEYS, "class"], tolerance, min_group_size)
    return redone["fairness_summary"].select("model_id", "class", "attribute_name", "fairness_conclusion")
