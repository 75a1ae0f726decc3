"""Jobs that follow fairness over time and over the loading delay of cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairgauge.functions.rates import ratio
from fairgauge.operators.counts import binary_cells, finish_counts, long_groups
from fairgauge.operators.disparity import add_disparities
from fairgauge.operators.metrics import add_rates
from fairgauge.functions.dates import utc_date
from fairgauge.operators.roles import LABEL, SCORE, bind_roles
from fairgauge.operators.verdicts import add_parities, fairness_by_attribute
from fairgauge.plans.cases import ATTRIBUTES, cases

MONTH_KEYS = ["model_id", "month"]


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    df = cases(spark, folder).withColumn("month", F.trunc(utc_date(F.col("scored_at")), "month"))
    bound = bind_roles(df, ATTRIBUTES, keep=MONTH_KEYS)
    counts = finish_counts(binary_cells(bound, ATTRIBUTES, MONTH_KEYS), MONTH_KEYS, valid_by=["model_id"])
    judged = add_parities(add_disparities(add_rates(counts, MONTH_KEYS), MONTH_KEYS, significance=False))
    return judged


def audit_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Binary audit per model and calendar month of scoring (UTC)."""
    return _monthly(spark, folder).select("model_id", "month", "attribute_name", "attribute_value", "group_size",
                                          "fpr", "fpr_disparity", "fairness_conclusion")


def verdict_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Months where an attribute's verdict differs from the previous month with one."""
    per_month = fairness_by_attribute(_monthly(spark, folder), MONTH_KEYS).select(
        "model_id", "month", "attribute_name", "fairness_conclusion")
    w = Window.partitionBy("model_id", "attribute_name").orderBy("month")
    prev = F.lag("fairness_conclusion").over(w)
    return per_month.select(
        "model_id", "attribute_name", "month", "fairness_conclusion", prev.alias("previous_conclusion"),
    ).withColumn("changed", F.coalesce(F.col("previous_conclusion") != F.col("fairness_conclusion"), F.lit(False)))


def late_load_impact(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Per group, the false positive rate with and without cases loaded more than ``days`` late."""
    df = cases(spark, folder)
    late = F.col("loaded_at") > F.col("scored_at") + F.make_interval(days=F.lit(days))
    bound = bind_roles(df.withColumn("_late", late), ATTRIBUTES, keep=["model_id", "_late"])
    s, lab = F.col(SCORE), F.col(LABEL)
    bad = (s.isNotNull() & ~s.isin(0.0, 1.0)) | (lab.isNotNull() & ~lab.isin(0.0, 1.0))
    cells = long_groups(bound, ATTRIBUTES, ["model_id", "_late", SCORE, LABEL]).groupBy(
        "model_id", "attribute_name", "attribute_value").agg(
        F.count_if((s == 1.0) & (lab == 0.0)).alias("fp"),
        F.count_if((s == 0.0) & (lab == 0.0)).alias("tn"),
        F.count_if((s == 1.0) & (lab == 0.0) & ~F.col("_late")).alias("fp_on"),
        F.count_if((s == 0.0) & (lab == 0.0) & ~F.col("_late")).alias("tn_on"),
        F.count_if(F.col("_late")).alias("late_rows"),
        F.count_if(bad).alias("_bad"),
    )
    out = cells.withColumn("_model_bad", F.sum("_bad").over(Window.partitionBy("model_id"))) \
        .where((F.col("_model_bad") == 0) & F.col("attribute_value").isNotNull())
    fpr_on = ratio(F.col("fp_on"), F.col("fp_on") + F.col("tn_on"))
    fpr_all = ratio(F.col("fp"), F.col("fp") + F.col("tn"))
    return out.select("model_id", "attribute_name", "attribute_value", "late_rows",
                      fpr_on.alias("fpr_on_time"), fpr_all.alias("fpr_all"), (fpr_all - fpr_on).alias("delta"))
