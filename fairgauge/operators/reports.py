"""Views over audit results: composite criteria, explanations, sweeps and chart tables.

All of these work on the small per-group result tables, never on input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairgauge.functions.rates import DECIDING_METRICS, DISPARITY_METRICS, PARITY_NAMES
from fairgauge.operators.counts import ORDER
from fairgauge.operators.metrics import scope
from fairgauge.operators.verdicts import group_conclusion, mark_reliable


def value_order(df: DataFrame) -> Column:
    """Groups in the order of their numbers; saved results have no such column, so it comes from the names."""
    return F.col(ORDER) if ORDER in df.columns else F.col("attribute_value").try_cast("double")


def holds(disparity: Column, tolerance: float = 1.25) -> Column:
    """True when the disparity is null or within [1/tolerance, tolerance]."""
    lo, hi = 1.0 / tolerance, float(tolerance)
    return disparity.isNull() | ((disparity >= F.lit(lo)) & (disparity <= F.lit(hi)))


def composite_parities(bias: DataFrame, keys: Sequence[str], tolerance: float = 1.25) -> DataFrame:
    """Type I (fdr, fpr), Type II (for, fnr), equalized odds (fpr, tpr),
    unsupervised (ppr, pprev) and supervised (Type I and Type II) parity per group."""
    h = {m: holds(F.col(f"{m}_disparity"), tolerance) for m in DISPARITY_METRICS}
    type_i = h["fdr"] & h["fpr"]
    type_ii = h["for"] & h["fnr"]
    return bias.select(
        *keys, "attribute_name", "attribute_value",
        type_i.alias("type_i"), type_ii.alias("type_ii"), (h["fpr"] & h["tpr"]).alias("equalized_odds"),
        (h["ppr"] & h["pprev"]).alias("unsupervised"), (type_i & type_ii).alias("supervised"),
    )


def conclusion_on_metrics(bias: DataFrame, keys: Sequence[str], metrics: Sequence[str],
                          tolerance: float = 1.25, min_group_size: int = 50) -> DataFrame:
    """Group and attribute verdicts judged only on the chosen metrics."""
    parities = [PARITY_NAMES[m] for m in metrics]
    judged = bias.withColumn("group_conclusion", group_conclusion([F.col(p) for p in parities]))
    judged = mark_reliable(judged, keys, min_group_size)
    w = Window.partitionBy(*scope(keys))
    unfair = F.bool_or(F.col("_kept") & (F.col("group_conclusion") == "Unfair")).over(w)
    return judged.withColumn("attribute_conclusion", F.when(unfair, "Unfair").otherwise("Fair")) \
        .select(*keys, "attribute_name", "attribute_value", "group_size", *parities, "group_conclusion",
                "attribute_conclusion")


def model_fairness(bias: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One verdict per key over every parity of every kept group of every attribute."""
    parities = [PARITY_NAMES[m] for m in DISPARITY_METRICS if PARITY_NAMES[m] in bias.columns]
    kept = mark_reliable(bias, keys).where("_kept")
    per_attr = kept.groupBy(*scope(keys)).agg(
        F.bool_or(F.array_contains(F.array(*[F.col(p) for p in parities]), "Unfair")).alias("_unfair"))
    return per_attr.groupBy(*keys).agg(
        F.when(F.bool_or("_unfair"), "Unfair").otherwise("Fair").alias("model_conclusion"),
        F.count_if("_unfair").alias("unfair_attributes"),
    )


def _severity(d: Column) -> Column:
    # How far a disparity is from 1 in either direction; a zero disparity is worst of all.
    return F.when(d == 0.0, F.lit(float("inf"))).otherwise(F.greatest(d, F.lit(1.0) / d))


def worst_metric(metrics: Sequence[str] = DECIDING_METRICS) -> Column:
    """Struct (severity, metric, disparity) of the metric furthest from parity, earlier metric on ties."""
    cands = [F.when(F.col(f"{m}_disparity").isNotNull(),
                    F.struct(_severity(F.col(f"{m}_disparity")).alias("sev"), F.lit(-i).alias("pos"),
                             F.lit(m).alias("metric"), F.col(f"{m}_disparity").alias("d")))
             for i, m in enumerate(metrics)]
    return F.greatest(*cands) if len(cands) > 1 else cands[0]


def explain_verdict(bias: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each attribute with an Unfair kept group: those groups with their worst metric,
    and the groups left out as too small."""
    marked = mark_reliable(bias, keys)
    w = Window.partitionBy(*scope(keys))
    marked = marked.withColumn(
        "_attr_unfair", F.bool_or(F.col("_kept") & (F.col("fairness_conclusion") == "Unfair")).over(w))
    worst = worst_metric()
    cause = F.col("_kept") & (F.col("fairness_conclusion") == "Unfair")
    return marked.where(F.col("_attr_unfair") & (cause | ~F.col("_kept"))).select(
        *keys, "attribute_name", "attribute_value",
        F.when(cause, "cause").otherwise("excluded_small").alias("role"),
        "group_size",
        F.when(cause, worst["metric"]).alias("worst_metric"),
        F.when(cause, worst["d"]).alias("worst_disparity"),
    )


def capped_disparity(bias: DataFrame, keys: Sequence[str], metric: str = "fpr",
                     lo: float = 0.1, hi: float = 10.0) -> DataFrame:
    """Disparity clamped to [lo, hi] for display, labelled with '**' when significant."""
    d = F.col(f"{metric}_disparity")
    capped = F.when(d.isNotNull(), F.least(F.lit(hi), F.greatest(F.lit(lo), d)))
    sig = F.col(f"{metric}_significance")
    label = F.when(capped.isNotNull(), F.concat(F.format_string("%.2f", F.round(capped, 2)),
                                                F.when(sig, F.lit("**")).otherwise(F.lit(""))))
    return bias.select(*keys, "attribute_name", "attribute_value", d.alias(f"{metric}_disparity"),
                       capped.alias("capped"), sig.alias("significant"), label.alias("label"))


def unfair_at(tolerance: Column, metrics: Sequence[str] = DECIDING_METRICS) -> Column:
    """True when any non-null deciding disparity lies outside [1/tolerance, tolerance]."""
    outside = [F.coalesce((F.col(f"{m}_disparity") < F.lit(1.0) / tolerance) | (F.col(f"{m}_disparity") > tolerance),
                          F.lit(False)) for m in metrics]
    out = outside[0]
    for o in outside[1:]:
        out = out | o
    return out


def tolerance_sweep(bias: DataFrame, keys: Sequence[str], tolerances: Sequence[float],
                    min_group_size: int = 50) -> DataFrame:
    """Attribute verdicts under each tolerance of a fixed list."""
    kept = mark_reliable(bias, keys, min_group_size).where("_kept")
    swept = kept.select("*", F.explode(F.array(*[F.lit(float(t)) for t in tolerances])).alias("tolerance"))
    return swept.groupBy(*scope(keys), "tolerance").agg(
        F.when(F.bool_or(unfair_at(F.col("tolerance"))), "Unfair").otherwise("Fair").alias("fairness_conclusion"))


def fair_tolerance_threshold(bias: DataFrame, keys: Sequence[str], min_group_size: int = 50,
                             metrics: Sequence[str] = DECIDING_METRICS) -> DataFrame:
    """Per attribute, the smallest tolerance at which it is judged fair.

    Null when some kept disparity is 0 (no tolerance suffices); 1.0 when no
    disparity is defined.
    """
    kept = mark_reliable(bias, keys, min_group_size).where("_kept")
    cells = kept.select(
        *scope(keys), "attribute_value", value_order(kept).alias(ORDER),
        F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(m).alias("metric"),
                                     F.col(f"{m}_disparity").alias("d")) for i, m in enumerate(metrics)])).alias("c"),
    ).where(F.col("c.d").isNotNull())
    need = F.when(F.col("c.d") == 0.0, F.lit(float("inf"))).otherwise(F.greatest(F.col("c.d"), 1.0 / F.col("c.d")))
    cells = cells.withColumn("_need", need)
    agg = cells.groupBy(*scope(keys)).agg(
        F.max("_need").alias("_max"),
        F.min_by(F.struct(F.col("attribute_value"), F.col("c.metric").alias("metric")),
                 F.struct(-F.col("_need"), F.col(ORDER), F.col("attribute_value"), F.col("c.pos"))).alias("_w"),
    )
    attrs = bias.select(*scope(keys)).distinct()
    return attrs.join(agg, scope(keys), "left").select(
        *scope(keys),
        F.when(F.col("_max").isNull(), F.lit(1.0))
        .when(F.col("_max") == float("inf"), F.lit(None).cast("double"))
        .otherwise(F.col("_max")).alias("min_tolerance"),
        F.col("_w.attribute_value").alias("worst_value"),
        F.col("_w.metric").alias("worst_metric"),
    )


def metric_chart_table(metrics: DataFrame, keys: Sequence[str], metric: str = "fpr",
                       attribute: str | None = None) -> DataFrame:
    """One metric per group with min-max scaled size and a display label.

    A null metric shows as 0. ``attribute`` of None, 'all' or 'todas' shows every
    attribute; an unknown metric or attribute gives no rows.
    """
    if metric not in metrics.columns:
        return metrics.select(*keys, "attribute_name", "attribute_value", "group_size",
                              F.lit(None).cast("double").alias("value"), F.lit(None).cast("double").alias("size_scaled"),
                              F.lit(None).cast("string").alias("label")).limit(0)
    df = metrics
    if attribute not in (None, "", "all", "todas"):
        df = df.where(F.col("attribute_name") == attribute)
    w = Window.partitionBy(*keys)
    lo, hi = F.min("group_size").over(w), F.max("group_size").over(w)
    value = F.coalesce(F.col(metric), F.lit(0.0))
    scaled = F.when(hi == lo, F.lit(0.0)).otherwise((F.col("group_size") - lo).cast("double") / (hi - lo))
    label = F.concat(F.col("attribute_value"), F.lit(" (Num: "), F.format_number(F.col("group_size"), 0),
                     F.lit("), "), F.format_string("%.2f", value))
    return df.select(*keys, "attribute_name", "attribute_value", "group_size", value.alias("value"),
                     scaled.alias("size_scaled"), label.alias("label"))


def disparity_chart_table(bias: DataFrame, keys: Sequence[str], metric: str = "fpr",
                          attribute: str | None = None) -> DataFrame:
    """One disparity per group with tile order, area share and a reference flag."""
    df = bias
    if attribute not in (None, "", "all", "todas"):
        df = df.where(F.col("attribute_name") == attribute)
    w = Window.partitionBy(*scope(keys))
    rank = F.row_number().over(w.orderBy(F.col("group_size").desc(), value_order(df), F.col("attribute_value")))
    share = F.try_divide(F.col("group_size").cast("double"), F.sum("group_size").over(w).cast("double"))
    return df.select(*keys, "attribute_name", "attribute_value", "group_size", f"{metric}_disparity",
                     rank.cast("long").alias("tile_rank"), share.alias("area_share"),
                     (F.col("attribute_value") == F.col(f"{metric}_ref_group_value")).alias("is_reference"))


def outcome_distribution(bound: DataFrame, attributes: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Rows per group and predicted value, and per group and actual value."""
    from fairgauge.operators.counts import long_groups
    from fairgauge.operators.roles import LABEL, SCORE
    long_form = long_groups(bound, attributes, [*keys, SCORE, LABEL]).where(F.col("attribute_value").isNotNull())
    both = long_form.select(*keys, "attribute_name", "attribute_value", F.inline(F.array(
        F.struct(F.lit("predicted").alias("kind"), F.col(SCORE).alias("outcome_value")),
        F.struct(F.lit("actual").alias("kind"), F.col(LABEL).alias("outcome_value")),
    ))).where(F.col("outcome_value").isNotNull())
    return both.groupBy(*keys, "attribute_name", "attribute_value", "kind", "outcome_value") \
        .agg(F.count(F.lit(1)).alias("rows"))
