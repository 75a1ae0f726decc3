"""Jobs that audit each case once: its current prediction and its latest known outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairgauge.operators.outcomes import current_rows, merge_outcomes
from fairgauge.operators.roles import bind_roles
from fairgauge.plans.audit import audit_binary
from fairgauge.plans.cases import ATTRIBUTES, GROUP, KEYS, cases
from fairgauge.sources.tables import read_table

AUDIT_COLUMNS = [*GROUP, "group_size", "tp", "fp", "tn", "fn", "fpr", "fpr_disparity", "fairness_conclusion"]


def current_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The current row of each case, without its free text."""
    rows = cases(spark, folder).drop("notes")
    return current_rows(rows)


def merged_cases(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Current case rows with their latest known label, and the quarantined outcomes."""
    return merge_outcomes(current_cases(spark, folder), read_table(spark, folder, "case_outcomes"))


def merge_late_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    merged, _ = merged_cases(spark, folder)
    return merged.select("case_id", "model_id", "entity_id", "loaded_at", "score", "label_value", "label_source")


def quarantined_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Late outcomes whose case is unknown, as they came."""
    known = cases(spark, folder).select("case_id")
    return read_table(spark, folder, "case_outcomes").join(known, "case_id", "left_anti") \
        .select("case_id", "observed_at", "label_value", "source")


def _audit(rows: DataFrame) -> DataFrame:
    result = audit_binary(bind_roles(rows, ATTRIBUTES, keep=KEYS), ATTRIBUTES, KEYS)
    return result.bias_metrics.select(*AUDIT_COLUMNS)


def audit_with_late_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Audit per model once late outcomes have replaced missing or stale labels."""
    merged, _ = merged_cases(spark, folder)
    return _audit(merged)


def audit_latest_score_per_case(spark: SparkSession, folder: str) -> DataFrame:
    """Audit per model counting each case once, with its current prediction."""
    return _audit(current_cases(spark, folder))


def write_merged(merged: DataFrame, path: str) -> None:
    """Write the merged cases table; rewriting with the same inputs yields the same files' rows."""
    merged.write.mode("overwrite").parquet(path)
