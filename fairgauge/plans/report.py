"""One fairness report over every model, whatever its task, from one stored table of class margins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairgauge.operators import reports
from fairgauge.operators.counts import binary_counts, margin_tasks, multiclass_counts
from fairgauge.plans import cases, classes
from fairgauge.plans.audit import AuditResult, judge
from fairgauge.plans.requests import class_margins
from fairgauge.sources.tables import read_table

KEYS = ["model_id"]


class ModelReport:
    """The audits of all models and the tables behind their charts, none of which read predictions again.

    ``margins`` counts, per model, attribute value and class, how often the class was predicted,
    true and both. Binary models have two classes at most, all numerically 0 or 1; the others are
    audited class by class, however many there are. ``options`` go to ``judge``.
    """

    def __init__(self, margins: DataFrame, **options):
        self.margins = margins
        self.options = options
        self.tasks = margin_tasks(margins, KEYS)

    def _of(self, binary: bool) -> DataFrame:
        return self.margins.join(self.tasks.where(F.col("binary") == binary), KEYS, "left_semi")

    @cached_property
    def binary(self) -> AuditResult:
        return judge(binary_counts(self._of(True), KEYS), KEYS, **self.options)

    @cached_property
    def multiclass(self) -> AuditResult:
        return judge(multiclass_counts(self._of(False), KEYS), [*KEYS, "class"], **self.options)

    @property
    def fpr_chart(self) -> DataFrame:
        """The disparity chart of false positive rates, per class for multiclass models."""
        one = reports.disparity_chart_table(self.binary.bias_metrics, KEYS).withColumn("class", F.lit(None).cast("string"))
        return one.unionByName(reports.disparity_chart_table(self.multiclass.bias_metrics, [*KEYS, "class"]))

    @property
    def outcome_distribution(self) -> DataFrame:
        """Rows per group and predicted class, and per group and true class."""
        known = self.margins.where("cls IS NOT NULL AND attribute_value IS NOT NULL")
        return known.select(*KEYS, "attribute_name", "attribute_value", F.expr(
            "stack(2, 'predicted', cls, n_pred, 'actual', cls, n_true) AS (kind, outcome_value, rows)")).where("rows > 0")

    @property
    def verdicts(self) -> DataFrame:
        """Per model and attribute: its values, the verdict over all classes, and the classes where it is Unfair."""
        values = self.margins.where("attribute_value IS NOT NULL").groupBy(*KEYS, "attribute_name") \
            .agg(F.sort_array(F.collect_set("attribute_value")).alias("attribute_values"))
        one = self.binary.fairness_summary.select(*KEYS, "attribute_name", "fairness_conclusion",
                                                  F.array().cast("array<string>").alias("unfair_classes"))
        every = one.unionByName(self.multiclass.fairness_overall.select(*one.columns))
        return values.join(every, [*KEYS, "attribute_name"])


def report(tables: Sequence[tuple[DataFrame, list[str]]]) -> ModelReport:
    """Report on the models of several prediction tables, each with its attributes; a model counts in its first table."""
    margins = None
    for df, attributes in tables:
        found = class_margins(df, attributes)
        if margins is not None:
            found = margins.unionByName(found.join(margins.select(*KEYS).distinct(), KEYS, "left_anti"))
        margins = found
    return ModelReport(margins)


def model_fairness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Task and verdict per attribute of every model, registered or not, with or without predictions."""
    found = report([(read_table(spark, folder, "scored_cases"), cases.ATTRIBUTES),
                    (read_table(spark, folder, "class_predictions"), classes.ATTRIBUTES)])
    names = read_table(spark, folder, "models").select("model_id", "model_name")
    task = F.when(F.col("binary"), "binary").when(~F.col("binary"), "multiclass")
    return names.join(found.tasks, KEYS, "full").join(found.verdicts, KEYS, "left").select(
        "model_id", "model_name", task.alias("task"), "attribute_name", "attribute_values", "fairness_conclusion", "unfair_classes")
