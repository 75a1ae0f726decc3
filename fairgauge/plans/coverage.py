"""What an audit of scored cases can judge: coverage, cutoffs, custom references and group spellings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairgauge.operators.counts import INVALID, ORDER, binary_cells, finish_counts, long_groups
from fairgauge.operators.joins import join_small
from fairgauge.operators.roles import LABEL, SCORE, bind_roles
from fairgauge.plans import classes
from fairgauge.plans.audit import judge
from fairgauge.plans.cases import ATTRIBUTES, GROUP, KEYS, bound_cases, cases
from fairgauge.sources.tables import read_table, written

SHOWN_VALUES = 10
CUTOFFS = range(2, 11)
SPELLED = {"scored_cases": [*ATTRIBUTES, "district"], "class_predictions": classes.ATTRIBUTES}


def audit_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows of each group have both a prediction and an outcome, and which models are rejected."""
    bound = bound_cases(spark, folder)
    odd = bound.select(*KEYS, F.explode(F.array(SCORE, LABEL)).alias("v")).where("v NOT IN (0, 1)").distinct()
    place = F.row_number().over(Window.partitionBy(*KEYS).orderBy("v"))
    rejected = odd.withColumn("place", place).where(F.col("place") <= SHOWN_VALUES) \
        .groupBy(*KEYS).agg(F.sort_array(F.collect_list("v")).alias("found"))
    rows = long_groups(bound, ATTRIBUTES, [*KEYS, SCORE, LABEL]).groupBy(*GROUP).agg(
        F.count("*").alias("rows"), F.count_if(F.col(SCORE).isNull()).alias("missing_score"),
        F.count_if(F.col(LABEL).isNull()).alias("missing_label"),
        F.count_if(F.col(SCORE).isNotNull() & F.col(LABEL).isNotNull()).alias("both"))
    judged = F.when(F.col("found").isNull() & F.col("attribute_value").isNotNull(), F.col("both")).otherwise(F.lit(0))
    return rows.join(rejected, KEYS, "left").withColumn("judged", judged).select(
        *GROUP, F.when(F.col("found").isNull(), "audited").otherwise("rejected").alias("status"),
        "rows", "missing_score", "missing_label", "judged", (F.col("judged") / F.col("rows")).alias("coverage"),
        F.coalesce("found", F.array().cast("array<double>")).alias("smallest_invalid"))


def audit_by_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, positive share and verdicts when cases from each risk decile upwards are predicted positive.

    Rows are counted once per decile; every cutoff is then judged from those counts.
    """
    bound = bind_roles(cases(spark, folder), ATTRIBUTES, score="decile_score", keep=KEYS)
    deciles = written(long_groups(bound, ATTRIBUTES, [*KEYS, SCORE, LABEL])
                      .groupBy(*GROUP, ORDER, SCORE, LABEL).agg(F.count("*").alias("n")), "decile-counts")
    keys = [*KEYS, "cutoff"]
    cut = deciles.withColumn("cutoff", F.explode(F.array(*[F.lit(c).cast("long") for c in CUTOFFS]))) \
        .withColumn("positive", F.col(SCORE) >= F.col("cutoff"))

    def total(condition: str, name: str) -> F.Column:
        return F.sum(F.expr(f"CASE WHEN {condition} THEN n ELSE 0 END")).alias(name)

    cells = cut.groupBy(*keys, "attribute_name", "attribute_value", ORDER).agg(
        total(f"positive AND {LABEL} = 1", "tp"), total(f"positive AND {LABEL} = 0", "fp"),
        total(f"NOT positive AND {LABEL} = 0", "tn"), total(f"NOT positive AND {LABEL} = 1", "fn"),
        F.sum("n").alias("rows"), total(f"{LABEL} NOT IN (0, 1)", INVALID))
    verdicts = judge(finish_counts(cells, keys, valid_by=KEYS), keys).fairness_summary
    overall = cells.where(F.col("attribute_name") == ATTRIBUTES[0]).groupBy(*keys).agg(
        F.expr("try_divide(sum(tp + tn), sum(tp + fp + tn + fn))").alias("accuracy"),
        F.expr("try_divide(sum(tp + fp), sum(tp + fp + tn + fn))").alias("positive_share"))
    return verdicts.join(overall, keys).select(
        *keys, "attribute_name", "fairness_conclusion", "accuracy", "positive_share")


def rejected_custom_models(spark: SparkSession, folder: str) -> DataFrame:
    """Choices of a reference group that name no group of their model, with the values that would do."""
    cells = written(binary_cells(bound_cases(spark, folder), ATTRIBUTES, KEYS), "case-cells")
    audited = cells.groupBy(*KEYS).agg(F.sum(INVALID).alias("bad")).where("bad = 0").select(*KEYS)
    values = cells.groupBy(*KEYS, "attribute_name").agg(F.sort_array(F.collect_set("attribute_value")).alias("valid_values"))
    choices = read_table(spark, folder, "reference_choices").where(F.col("attribute_name").isin(ATTRIBUTES))
    return choices.join(audited, KEYS).join(values, [*KEYS, "attribute_name"]) \
        .where("NOT array_contains(valid_values, reference_value)") \
        .select(*KEYS, "attribute_name", "reference_value", "valid_values")


def normal_spelling(value: str) -> F.Column:
    """Lower case, with every run of hyphens and white space of any kind as one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(value), r"(?U)[\s‐‑-]+", " "))


def spellings(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Each attribute value with its row count and the commonest spelling of its group."""
    counted = long_groups(df, attributes, []).where("attribute_value IS NOT NULL") \
        .groupBy("attribute_name", "attribute_value").agg(F.count("*").alias("rows"))
    group = Window.partitionBy("attribute_name", normal_spelling("attribute_value"))
    clean = F.min_by("attribute_value", F.struct(-F.col("rows"), "attribute_value")).over(group)
    return counted.withColumn("clean_value", clean).withColumn("changed", F.col("clean_value") != F.col("attribute_value"))


def with_clean_values(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """``df`` with the commonest spelling of every attribute value, ready to audit."""
    changes = written(spellings(df, attributes).where("changed"), "spellings")
    for a in attributes:
        one = changes.where(F.col("attribute_name") == a).select(F.col("attribute_value").alias(a), "clean_value")
        df = join_small(df, one, [a], "left").withColumn(a, F.coalesce("clean_value", a)).drop("clean_value")
    return df


def clean_group_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings that split one protected group into several, in both prediction tables."""
    found = [spellings(read_table(spark, folder, t), a).withColumn("table_name", F.lit(t)) for t, a in SPELLED.items()]
    return found[0].unionByName(found[1]).select(
        "table_name", "attribute_name", "attribute_value", "rows", "clean_value", "changed")
