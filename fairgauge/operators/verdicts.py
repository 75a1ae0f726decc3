"""Fair/Unfair verdicts per group and their roll-ups per attribute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairgauge.functions.rates import DECIDING_METRICS, DISPARITY_METRICS, PARITY_NAMES, parity
from fairgauge.operators.metrics import scope

DEFAULT_TOLERANCE = 1.25
DEFAULT_MIN_GROUP_SIZE = 50

# Parity columns in the order the roll-up reports them.
PARITY_ORDER = ["statistical_parity", "impact_parity", "fdr_parity", "for_parity", "fpr_parity", "fnr_parity",
                "tpr_parity", "tnr_parity", "npv_parity", "precision_parity"]


def check_tolerance(tolerance: float) -> float:
    if tolerance is None:
        return DEFAULT_TOLERANCE
    if tolerance < 1:
        raise ValueError(f"fairness tolerance must be at least 1, got {tolerance}")
    return float(tolerance)


def present_metrics(df: DataFrame, metrics: Sequence[str] = DISPARITY_METRICS) -> list[str]:
    return [m for m in metrics if f"{m}_disparity" in df.columns]


def group_conclusion(parities: Sequence[Column]) -> Column:
    """'Unfair' when any of the given parity columns is Unfair, else 'Fair'."""
    return F.when(F.array_contains(F.array(*parities), "Unfair"), "Unfair").otherwise("Fair")


def add_parities(bias: DataFrame, tolerance: float = DEFAULT_TOLERANCE,
                 min_group_size: int = DEFAULT_MIN_GROUP_SIZE,
                 deciding: Sequence[str] = DECIDING_METRICS) -> DataFrame:
    """Append ``insufficient_sample``, one parity per disparity present and ``fairness_conclusion``.

    The conclusion is Unfair when any deciding metric's parity is. With no deciding
    metric present it copies statistical parity; without that there is none.
    Existing verdict columns are overwritten, so re-judging saved results is the same call.
    """
    tolerance = check_tolerance(tolerance)
    metrics = present_metrics(bias)
    parities = {PARITY_NAMES[m]: parity(f"{m}_disparity", tolerance) for m in metrics}
    cols = {"insufficient_sample": F.col("group_size") < F.lit(int(min_group_size))}
    cols.update(parities)
    decide = [PARITY_NAMES[m] for m in deciding if m in metrics]
    out = bias.withColumns(cols)
    if decide:
        out = out.withColumn("fairness_conclusion", group_conclusion([F.col(p) for p in decide]))
    elif "statistical_parity" in parities:
        out = out.withColumn("fairness_conclusion", F.col("statistical_parity"))
    return out


def mark_reliable(df: DataFrame, keys: Sequence[str] = (), min_group_size: int | None = None) -> DataFrame:
    """Add ``_kept``: the group is large enough, or every group of its attribute is small."""
    small = F.col("insufficient_sample") if min_group_size is None \
        else F.col("group_size") < F.lit(int(min_group_size))
    all_small = F.bool_and(small).over(Window.partitionBy(*scope(keys)))
    return df.withColumn("_all_small", all_small).withColumn("_kept", F.col("_all_small") | ~small)


def reliable_groups(df: DataFrame, keys: Sequence[str] = (), min_group_size: int | None = None) -> DataFrame:
    """Keep the groups large enough to judge, or all of an attribute when none is."""
    return mark_reliable(df, keys, min_group_size).where("_kept").drop("_kept")


def any_unfair(c: str) -> Column:
    return F.when(F.bool_or(F.col(c) == "Unfair"), "Unfair").otherwise("Fair").alias(c)


def fairness_by_attribute(bias: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per key and attribute, each parity and the conclusion rolled up over reliable groups."""
    kept = reliable_groups(bias, keys)
    cols = [c for c in PARITY_ORDER if c in bias.columns]
    if "fairness_conclusion" in bias.columns:
        cols.append("fairness_conclusion")
    return kept.groupBy(*scope(keys)).agg(*[any_unfair(c) for c in cols])


def fairness_summary(by_attribute: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return by_attribute.select(*scope(keys), "fairness_conclusion")


def recalculate_fairness(bias: DataFrame, keys: Sequence[str] = (), tolerance: float = DEFAULT_TOLERANCE,
                         min_group_size: int = DEFAULT_MIN_GROUP_SIZE) -> dict[str, DataFrame]:
    """Re-judge saved bias metrics under a new tolerance and minimum size.

    Only the small saved table is read: counts and disparities are kept, the flag,
    parities and conclusions are overwritten, and both roll-ups are rebuilt with
    every key (a class among them) kept apart. Running it on its own output with
    the same parameters changes nothing.
    """
    judged = add_parities(bias, tolerance, min_group_size)
    by_attr = fairness_by_attribute(judged, keys)
    return {
        "bias_metrics": judged,
        "fairness_by_attribute": by_attr,
        "fairness_summary": fairness_summary(by_attr, keys),
    }


def attribute_conclusion(judged: DataFrame, keys: Sequence[str] = (), column: str = "fairness_conclusion",
                         min_group_size: int | None = None) -> DataFrame:
    """Add ``attribute_conclusion``: Unfair when any reliable group of the attribute is Unfair."""
    marked = mark_reliable(judged, keys, min_group_size)
    unfair = F.bool_or(F.col("_kept") & (F.col(column) == "Unfair")).over(Window.partitionBy(*scope(keys)))
    return marked.withColumn("attribute_conclusion", F.when(unfair, "Unfair").otherwise("Fair")) \
        .drop("_kept", "_all_small")
