"""Running a batch of submitted audit requests, each with its own parameters, in one plan.

Every request names a model, its score, label and protected columns, a reference
method, a tolerance and a minimum group size. Instead of one audit per request, the
group counts of every model and every requested column are built once (one scan per
predictions table and pair of score and label columns), the requests are joined to them, and references, disparities
and verdicts are computed with each request's own parameters as columns. A
request that fails validation gets one error row and does not stop the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairgauge.functions.rates import DECIDING_METRICS
from fairgauge.operators.counts import ORDER, binary_counts, margin_tasks, multiclass_cells, multiclass_counts
from fairgauge.operators.metrics import add_rates
from fairgauge.operators.reference import METHODS
from fairgauge.operators.roles import LABEL, SCORE, class_values, is_numeric, quoted
from fairgauge.operators.verdicts import any_unfair, reliable_groups
from fairgauge.sources.tables import read_table, written

DEFAULT_TOLERANCE = 1.25
TABLES = ["scored_cases", "class_predictions"]
KEYS = ["model_id", "score_col", "label_col"]


@dataclass
class RequestAudits:
    """``groups``: every group of every accepted request, judged; ``accepted`` request attributes; ``refused`` requests."""

    groups: DataFrame
    accepted: DataFrame
    refused: DataFrame


def class_margins(df: DataFrame, attributes: list[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Stored class margins per model and group, under the names of the columns judged: one pass over the predictions."""
    common_type = "double" if is_numeric(df, score) and is_numeric(df, label) else "string"
    bound = df.select("model_id", F.lit(score).alias("score_col"), F.lit(label).alias("label_col"),
                      *[quoted(a) for a in attributes], quoted(score).alias(SCORE), quoted(label).alias(LABEL))
    return written(multiclass_cells(class_values(bound, common_type=common_type), attributes, KEYS), "class-margins")


def _groups(cells: DataFrame) -> DataFrame:
    """Per model, class and group: counts and rates, binary models with a null class."""
    tasks = margin_tasks(cells, KEYS)
    binary = add_rates(binary_counts(cells.join(tasks.where("binary"), KEYS, "left_semi"), KEYS), KEYS) \
        .withColumn("class", F.lit(None).cast("string"))
    multi = add_rates(multiclass_counts(cells.join(tasks.where("NOT binary"), KEYS, "left_semi"), KEYS), [*KEYS, "class"])
    cols = [*KEYS, "class", "attribute_name", "attribute_value", ORDER, "group_size", *DECIDING_METRICS]
    return binary.select(*cols).unionByName(multi.select(*cols))


def _in_list(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def audit_requests(requests: DataFrame, tables: dict[str, DataFrame]) -> RequestAudits:
    """Judge every group of every request by the request's own parameters, or say why it is refused.

    ``tables`` maps a table name to its predictions (``model_id``, attributes, and the columns
    that requests name as score and label); a model is audited from the first table that
    holds it. Parameters are checked first: rows are read only for requests that pass.
    """
    error = (F.when(F.coalesce(F.size("protected"), F.lit(0)) <= 0, "no protected attributes")
             .when(F.coalesce(~F.col("ref_method").isin(*METHODS), F.lit(True)),
                   F.concat(F.lit("unknown reference method "), F.coalesce("ref_method", F.lit("null"))))
             .when(F.col("_tau") < 1, "fairness threshold below 1"))
    checked = requests.withColumn("_tau", F.coalesce(F.col("fairness_threshold"), F.lit(DEFAULT_TOLERANCE))) \
        .withColumn("_error", error)
    sound = checked.where("_error IS NULL")
    asked = sorted({r[0] for r in sound.select(F.explode("protected")).distinct().collect()} - {None})
    judged = sorted(map(tuple, sound.select("score_col", "label_col").dropna().distinct().collect()))

    margins, homes = [], None
    for name, df in tables.items():
        attrs = [a for a in asked if a in df.columns and a not in ("model_id", SCORE, LABEL)]
        home = df.select("model_id").distinct().withColumn("_table", F.lit(name))
        if homes is not None:
            home = home.join(homes.select("model_id"), "model_id", "left_anti")
        home = written(home, "model-tables")
        homes = home if homes is None else homes.unionByName(home)
        margins += [class_margins(df, attrs, score, label).join(home.select("model_id"), "model_id", "left_semi")
                    for score, label in judged if attrs and {score, label} <= set(df.columns)]
    if margins:
        groups = written(_groups(reduce(DataFrame.unionByName, margins)), "request-groups")
    else:
        groups = requests.sparkSession.createDataFrame([], ", ".join([
            "model_id long, score_col string, label_col string, class string, attribute_name string, attribute_value string",
            f"{ORDER} double, group_size long", *[f"`{m}` double" for m in DECIDING_METRICS]]))
    table_columns = F.coalesce(*[F.when(F.col("_table") == n, _in_list(df.columns)) for n, df in tables.items()])

    named = F.concat("protected", F.array("score_col", "label_col"))
    missing = F.when(F.col("_table").isNull(), "model has no predictions") \
        .when(~F.forall(named, lambda p: F.coalesce(F.array_contains(table_columns, p), F.lit(False))),
              "a protected, score or label column is not in the predictions")
    req = checked.join(homes, "model_id", "left").withColumn("_error", F.coalesce("_error", missing))
    # Chosen custom references that name no group of the model.
    chosen = req.where(F.col("_error").isNull() & (F.col("ref_method") == "custom")).select(
        "request_id", *KEYS, "protected", F.explode("ref_groups").alias("c")).where(
        F.array_contains("protected", F.col("c.attribute"))).select(
        "request_id", *KEYS, F.col("c.attribute").alias("attribute_name"), F.col("c.value").alias("attribute_value"))
    unknown = chosen.join(groups.select(*KEYS, "attribute_name", "attribute_value"),
                          [*KEYS, "attribute_name", "attribute_value"], "left_anti") \
        .groupBy("request_id").agg(F.concat(F.lit("unknown reference value "),
                                            F.coalesce(F.min("attribute_value"), F.lit("null"))).alias("_bad_ref"))
    req = req.join(unknown, "request_id", "left").withColumn("_error", F.coalesce("_error", "_bad_ref"))

    ok = req.where(F.col("_error").isNull()).select(
        "request_id", *KEYS, "ref_method", "_tau", "min_group_size", "ref_groups",
        F.explode(F.array_distinct("protected")).alias("attribute_name"))
    choice = F.filter("ref_groups", lambda c: c["attribute"] == F.col("attribute_name"))
    ok = ok.withColumn("_choice", F.when(F.size(choice) > 0, choice[0]["value"]))
    g = ok.join(groups, [*KEYS, "attribute_name"])
    scope = Window.partitionBy("request_id", "class", "attribute_name")
    method = F.col("ref_method")
    is_chosen = F.coalesce(F.col("attribute_value") == F.col("_choice"), F.lit(False))
    order = F.struct((method == "custom") & ~is_chosen,
                     F.when(method == "minority", F.col("group_size")).otherwise(-F.col("group_size")),
                     F.col(ORDER), F.col("attribute_value"))
    row = F.struct("attribute_value", *[F.col(m) for m in DECIDING_METRICS])
    common = F.min_by(row, order).over(scope)
    cols = {}
    for m in DECIDING_METRICS:
        own = F.min_by(row, F.struct(F.col(m).isNull(), F.col(m), F.col(ORDER), F.col("attribute_value"))) \
            .over(scope)
        ref = F.when(method == "best_performance", own).otherwise(common)
        cols[f"{m}_ref_value"] = ref["attribute_value"]
        cols[f"{m}_disparity"] = F.try_divide(F.col(m), ref[m])
    g = g.withColumns(cols)
    outside = None
    for m in DECIDING_METRICS:
        d = F.col(f"{m}_disparity")
        o = F.coalesce((d < F.lit(1.0) / F.col("_tau")) | (d > F.col("_tau")), F.lit(False))
        outside = o if outside is None else outside | o
    g = g.withColumn("insufficient_sample", F.col("group_size") < F.col("min_group_size")) \
        .withColumn("fairness_conclusion", F.when(outside, "Unfair").otherwise("Fair"))
    refused = req.where(F.col("_error").isNotNull()).select("request_id", F.col("_error").alias("error"))
    return RequestAudits(g, ok.select("request_id", "attribute_name"), refused)


def _submitted(spark: SparkSession, folder: str) -> RequestAudits:
    return audit_requests(read_table(spark, folder, "audit_requests"),
                          {t: read_table(spark, folder, t) for t in TABLES})


def audit_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per request and protected attribute, or one error row per refused request."""
    audits = _submitted(spark, folder)
    kept = reliable_groups(audits.groups, ["request_id", "class"])
    verdicts = kept.groupBy("request_id", "attribute_name").agg(any_unfair("fairness_conclusion"))
    good = audits.accepted.join(verdicts, ["request_id", "attribute_name"], "left").select(
        "request_id", "attribute_name", F.lit("ok").alias("status"), F.lit(None).cast("string").alias("error"),
        "fairness_conclusion")
    return good.unionByName(audits.refused.select(
        "request_id", F.lit(None).cast("string").alias("attribute_name"), F.lit("error").alias("status"), "error",
        F.lit(None).cast("string").alias("fairness_conclusion")))


def audit_request_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The bias table behind every accepted request, under that request's own parameters."""
    return _submitted(spark, folder).groups.select(
        "request_id", "class", "attribute_name", "attribute_value", "group_size", *DECIDING_METRICS, "fpr_ref_value",
        *[f"{m}_disparity" for m in DECIDING_METRICS], "insufficient_sample", "fairness_conclusion")
