"""Audit every model of a predictions table, choosing binary or multiclass per model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairgauge.operators.reference import METHODS
from fairgauge.operators.roles import LABEL, SCORE, detect_task
from fairgauge.operators.verdicts import DEFAULT_MIN_GROUP_SIZE, DEFAULT_TOLERANCE, check_tolerance
from fairgauge.plans import cases, classes
from fairgauge.plans.report import KEYS, ModelReport
from fairgauge.plans.requests import class_margins
from fairgauge.sources.tables import read_table


@dataclass
class ModelAudits:
    """``tasks``: one row per model with its task and parameters; ``report``: the audits and chart tables."""

    tasks: DataFrame
    report: ModelReport


def audit_models(df: DataFrame, protected: Sequence[str], score: str = SCORE, label: str = LABEL, max_classes: int = 100,
                 fairness_threshold: float = DEFAULT_TOLERANCE, min_group_size: int = DEFAULT_MIN_GROUP_SIZE,
                 ref_method: str = "majority", performance_metric: str = "fpr") -> ModelAudits:
    """Detect the task of each ``model_id`` and run the model through the matching audit.

    One pass over the predictions stores their class margins; tasks, audits and charts all come
    from these, so no row is joined with its model. A model of more than ``max_classes`` classes
    is listed with status ``too_many_classes`` and not audited.
    """
    if ref_method not in METHODS:
        raise ValueError(f"unknown reference method {ref_method!r}; expected one of {METHODS}")
    tolerance = check_tolerance(fairness_threshold)
    margins = class_margins(df, list(protected), score, label)
    seen = margins.select(*KEYS, F.col("cls").alias(SCORE), F.col("cls").alias(LABEL))
    tasks = detect_task(seen, KEYS, common_type="string", max_classes=max_classes)
    meta = tasks.select(
        *KEYS, "task", "classes", "n_classes", "status",
        F.array(*[F.lit(p) for p in protected]).alias("attributes"),
        F.lit(ref_method).alias("ref_method"), F.lit(float(tolerance)).alias("fairness_threshold"),
        F.lit(int(min_group_size)).cast("long").alias("min_group_size"),
        F.lit(performance_metric).alias("performance_metric"),
    )
    sound = margins.join(tasks.where("status = 'ok'").select(*KEYS), KEYS, "left_semi")
    return ModelAudits(meta, ModelReport(sound, ref_method=ref_method, fairness_threshold=tolerance,
                                         min_group_size=min_group_size, performance_metric=performance_metric))


def audit_auto_task(spark: SparkSession, folder: str) -> DataFrame:
    """Task and audit metadata of every model in the binary and the multiclass tables."""
    binary_side = audit_models(read_table(spark, folder, "scored_cases"), cases.ATTRIBUTES)
    multi_side = audit_models(read_table(spark, folder, "class_predictions"), classes.ATTRIBUTES)
    return binary_side.tasks.unionByName(multi_side.tasks)
