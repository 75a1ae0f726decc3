"""Audit jobs over a table of scored binary predictions, one audit per model.

The input is a flat audit upload: one row per prediction with ``model_id``,
the protected attributes ``race``, ``sex`` and ``age_cat``, a 0/1 ``score`` and a
0/1 ``label_value``. Each function takes the session and the folder that holds
``scored_cases.parquet`` and returns a lazy DataFrame. All of them share one
plan shape: a pruned scan, one expansion per attribute, a partial aggregate and
a shuffle of per-group counts; the rest runs on the small group table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairgauge.functions.rates import DECIDING_METRICS, DISPARITY_METRICS, PARITY_NAMES
from fairgauge.operators import reports
from fairgauge.operators.counts import ORDER, finish_counts, binary_cells
from fairgauge.operators.disparity import add_disparities
from fairgauge.operators.metrics import add_rates
from fairgauge.operators.reference import (
    best_order, majority_order, minority_order, reference_table, unknown_choices,
)
from fairgauge.operators.roles import attribute_values as _attribute_values
from fairgauge.operators.roles import bind_roles as _bind_roles
from fairgauge.operators.roles import validate_binary as _validate_binary
from fairgauge.operators.verdicts import add_parities, fairness_by_attribute as _by_attribute, mark_reliable
from fairgauge.plans.audit import AuditResult, audit_binary
from fairgauge.sources.tables import read_table

ATTRIBUTES = ["race", "sex", "age_cat"]
KEYS = ["model_id"]
GROUP = ["model_id", "attribute_name", "attribute_value"]
CUSTOM_REFERENCES = {"race": "Caucasian", "sex": "Male"}


def cases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scored_cases")


def bound_cases(spark: SparkSession, folder: str) -> DataFrame:
    return _bind_roles(cases(spark, folder), ATTRIBUTES, keep=KEYS)


def model_counts(spark: SparkSession, folder: str, bound: DataFrame | None = None) -> DataFrame:
    """Group counts of every model whose scores and labels are all 0 or 1."""
    bound = bound if bound is not None else bound_cases(spark, folder)
    return finish_counts(binary_cells(bound, ATTRIBUTES, KEYS), KEYS, only_valid=True)


def model_audit(spark: SparkSession, folder: str, **options) -> AuditResult:
    """The full binary audit of every 0/1 model, majority reference by default."""
    return audit_binary(bound_cases(spark, folder), ATTRIBUTES, KEYS, **options)


def bind_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with its protected columns as stored and score/label as doubles."""
    return _bind_roles(cases(spark, folder), ATTRIBUTES, keep=["case_id", "model_id"])


def validate_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and role column: values other than 0/1 and the ten smallest of them."""
    return _validate_binary(cases(spark, folder), KEYS)


def attribute_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored values of each protected attribute per model, with row counts."""
    return _attribute_values(cases(spark, folder), ATTRIBUTES, KEYS)


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return model_counts(spark, folder).select(*GROUP, "tp", "fp", "tn", "fn")


def group_counts(spark: SparkSession, folder: str) -> DataFrame:
    return model_counts(spark, folder).select(
        *GROUP, "tp", "fp", "tn", "fn", "pp", "pn", "k", "group_label_pos", "group_label_neg",
        "group_size", "total_entities")


def group_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return model_audit(spark, folder).group_metrics_for_plotting.select(
        *GROUP, "group_size", "accuracy", "tpr", "tnr", "for", "fdr", "fpr", "fnr", "npv", "precision",
        "ppr", "pprev", "prev")


def predicted_positive_share(spark: SparkSession, folder: str) -> DataFrame:
    w = Window.partitionBy("model_id", "attribute_name")
    return model_counts(spark, folder).select(
        *GROUP, "pp", F.sum("pp").over(w).alias("attribute_pp"),
    ).withColumn("ppr", F.try_divide(F.col("pp").cast("double"), F.col("attribute_pp").cast("double")))


def audit_binary_models(spark: SparkSession, folder: str) -> DataFrame:
    """The full audit's group table: counts, deciding rates and disparities, verdicts."""
    return model_audit(spark, folder).bias_metrics.select(
        *GROUP, "group_size", "tp", "fp", "tn", "fn", "fpr", "fnr", "fdr", "for",
        "fpr_disparity", "fnr_disparity", "fdr_disparity", "for_disparity",
        "insufficient_sample", "fairness_conclusion")


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return add_rates(model_counts(spark, folder), KEYS)


def reference_majority(spark: SparkSession, folder: str) -> DataFrame:
    return reference_table(_metrics(spark, folder), KEYS, majority_order()).select(
        "model_id", "attribute_name", F.col("_ref.attribute_value").alias("ref_value"),
        F.col("_ref.group_size").alias("ref_group_size"))


def reference_minority(spark: SparkSession, folder: str) -> DataFrame:
    return reference_table(_metrics(spark, folder), KEYS, minority_order()).select(
        "model_id", "attribute_name", F.col("_ref.attribute_value").alias("ref_value"),
        F.col("_ref.group_size").alias("ref_group_size"))


def reference_best_metric(spark: SparkSession, folder: str) -> DataFrame:
    return reference_table(_metrics(spark, folder), KEYS, best_order("fpr")).select(
        "model_id", "attribute_name", F.col("_ref.attribute_value").alias("ref_value"),
        F.col("_ref.fpr").alias("ref_fpr"))


def reference_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen references (race Caucasian, sex Male) checked per model; age_cat by majority."""
    from fairgauge.operators.reference import custom_order
    metrics = _metrics(spark, folder)
    refs = reference_table(metrics, KEYS, custom_order(CUSTOM_REFERENCES))
    bad = unknown_choices(metrics, KEYS, CUSTOM_REFERENCES).select("model_id", "attribute_name",
                                                                   F.lit(True).alias("_bad"))
    return refs.join(bad, ["model_id", "attribute_name"], "left").select(
        "model_id", "attribute_name",
        F.when(F.col("_bad").isNull(), F.col("_ref.attribute_value")).alias("ref_value"),
        F.when(F.col("_bad").isNull(), "ok").otherwise("unknown_value").alias("status"))


def _disparity_columns() -> list[str]:
    return [f"{m}_disparity" for m in DISPARITY_METRICS]


def _bias(spark: SparkSession, folder: str, **options) -> DataFrame:
    return add_disparities(_metrics(spark, folder), KEYS, **options)


def disparity_majority(spark: SparkSession, folder: str) -> DataFrame:
    return _bias(spark, folder).select(*GROUP, F.col("fpr_ref_group_value").alias("ref_value"),
                                       *_disparity_columns())


def rejected_custom_models(spark: SparkSession, folder: str) -> DataFrame:
    """Models whose chosen custom reference names no group of theirs."""
    return unknown_choices(_metrics(spark, folder), KEYS, CUSTOM_REFERENCES)


def disparity_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Disparities against race Caucasian and sex Male (majority for age_cat).

    Models where a chosen value is absent are left out; ``rejected_custom_models``
    reports them.
    """
    metrics = _metrics(spark, folder)
    bad_models = unknown_choices(metrics, KEYS, CUSTOM_REFERENCES).select("model_id").distinct()
    bias = add_disparities(metrics.join(bad_models, KEYS, "left_anti"), KEYS, method="custom",
                           choices=CUSTOM_REFERENCES)
    return bias.select(*GROUP, F.col("fpr_ref_group_value").alias("ref_value"), *_disparity_columns())


def disparity_min_metric(spark: SparkSession, folder: str) -> DataFrame:
    return _bias(spark, folder, per_metric_reference=True).select(
        *GROUP, *_disparity_columns(), F.col("fpr_ref_group_value").alias("fpr_ref_value"),
        F.col("fnr_ref_group_value").alias("fnr_ref_value"))


def disparity_significance(spark: SparkSession, folder: str) -> DataFrame:
    from fairgauge.functions.rates import yates_chi2
    bias = _bias(spark, folder, metrics=["fpr", "fnr", "fdr", "for", "ppr"])
    # The chi-square statistic itself, for the false positive rate.
    w = Window.partitionBy("model_id", "attribute_name")
    with_chi = bias.withColumn("_r", F.min_by(F.struct("fp", "tn"), majority_order()).over(w)).withColumn(
        "fpr_chi2", yates_chi2("fp", "tn", "_r.fp", "_r.tn"))
    return with_chi.select(*GROUP, "fpr_chi2", "fpr_significance", "fnr_significance", "fdr_significance",
                           "for_significance", "ppr_significance")


def disparity_zero_reference_inf(spark: SparkSession, folder: str) -> DataFrame:
    bias = _bias(spark, folder, metrics=DECIDING_METRICS, zero_reference="inf", significance=False)
    bias = add_parities(bias)
    return bias.select(*GROUP, "fpr_disparity", "fnr_disparity", "fdr_disparity", "for_disparity",
                       "fairness_conclusion")


def _judged(spark: SparkSession, folder: str, tolerance: float = 1.25, min_group_size: int = 50) -> DataFrame:
    return add_parities(_bias(spark, folder, significance=False), tolerance, min_group_size)


PARITY_COLUMNS = ["statistical_parity", "impact_parity", "fdr_parity", "for_parity", "fpr_parity", "fnr_parity",
                  "tpr_parity", "tnr_parity", "npv_parity", "precision_parity"]


def group_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return _judged(spark, folder).select(*GROUP, "group_size", "insufficient_sample", *PARITY_COLUMNS,
                                         "fairness_conclusion")


def reliable_groups(spark: SparkSession, folder: str) -> DataFrame:
    marked = mark_reliable(model_counts(spark, folder), KEYS, 50)
    return marked.where("_kept").select(*GROUP, "group_size", F.col("_all_small").alias("all_small"))


def fairness_by_attribute(spark: SparkSession, folder: str) -> DataFrame:
    return _by_attribute(_judged(spark, folder), KEYS).select(
        "model_id", "attribute_name", *PARITY_COLUMNS, "fairness_conclusion")


def fairness_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _by_attribute(_judged(spark, folder), KEYS).select("model_id", "attribute_name", "fairness_conclusion")


def conclusion_on_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conclusion_on_metrics(_judged(spark, folder), KEYS, ["fpr", "ppr"]).select(
        *GROUP, "group_size", "fpr_parity", "statistical_parity", "group_conclusion", "attribute_conclusion")


def composite_parities(spark: SparkSession, folder: str) -> DataFrame:
    return reports.composite_parities(_bias(spark, folder, significance=False), KEYS)


def model_fairness(spark: SparkSession, folder: str) -> DataFrame:
    return reports.model_fairness(_judged(spark, folder), KEYS)


def explain_verdict(spark: SparkSession, folder: str) -> DataFrame:
    return reports.explain_verdict(_judged(spark, folder), KEYS)


def capped_disparity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.capped_disparity(_bias(spark, folder, metrics=["fpr"]), KEYS)


SWEEP_TOLERANCES = [1.1, 1.25, 1.5, 2.0, 3.0]


def tolerance_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tolerance_sweep(_judged(spark, folder), KEYS, SWEEP_TOLERANCES).select(
        "model_id", "attribute_name", "tolerance", "fairness_conclusion")


def fair_tolerance_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fair_tolerance_threshold(_judged(spark, folder), KEYS)


def metric_chart_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.metric_chart_table(_metrics(spark, folder), KEYS, "fpr")


def disparity_chart_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.disparity_chart_table(_bias(spark, folder, metrics=["fpr"], significance=False), KEYS, "fpr")


def outcome_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per group and score value, and per group and label value, over all models."""
    return reports.outcome_distribution(bound_cases(spark, folder), ATTRIBUTES, KEYS)


def small_intersections(spark: SparkSession, folder: str, min_group_size: int = 50) -> DataFrame:
    """Cells of the race-by-sex grid of each model below the minimum size, empty ones included.

    The grid is the model's race values joined to its sex values on the model key;
    its size is that of the result's domain, never a pairing of input rows.
    """
    df = cases(spark, folder).select("model_id", "race", "sex")
    cells = df.where(F.col("race").isNotNull() & F.col("sex").isNotNull()) \
        .groupBy("model_id", "race", "sex").agg(F.count(F.lit(1)).alias("rows"))
    races = df.where(F.col("race").isNotNull()).select("model_id", "race").distinct()
    sexes = df.where(F.col("sex").isNotNull()).select("model_id", "sex").distinct()
    grid = races.join(sexes, "model_id")
    return grid.join(cells, ["model_id", "race", "sex"], "left") \
        .select("model_id", "race", "sex", F.coalesce("rows", F.lit(0)).alias("rows")) \
        .where(F.col("rows") < min_group_size)


def intersectional_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit over one crossed attribute, 'race|sex', valued race + ' | ' + sex."""
    crossed = cases(spark, folder).withColumn(
        "race|sex", F.when(F.col("race").isNotNull() & F.col("sex").isNotNull(), F.concat_ws(" | ", "race", "sex")))
    # Rows with a null race or sex fall in the null group, which still carries their
    # bad score or label values into the model's validity check.
    bound = _bind_roles(crossed, ["race|sex"], keep=KEYS)
    result = audit_binary(bound, ["race|sex"], KEYS)
    return result.bias_metrics.select(*GROUP, "group_size", "fpr", "fpr_disparity", "insufficient_sample",
                                      "fairness_conclusion")


def recalculate_fairness(spark: SparkSession, folder: str, tolerance: float = 1.5,
                         min_group_size: int = 100) -> DataFrame:
    """Re-judge the saved bias metrics under tolerance 1.5 and minimum size 100."""
    from fairgauge.operators.verdicts import attribute_conclusion, recalculate_fairness as _recalculate
    saved = model_audit(spark, folder).bias_metrics
    redone = _recalculate(saved, KEYS, tolerance, min_group_size)["bias_metrics"]
    return attribute_conclusion(redone, KEYS).select(
        *GROUP, "group_size", "insufficient_sample", "fpr_parity", "fnr_parity", "fdr_parity", "for_parity",
        "fairness_conclusion", "attribute_conclusion")
