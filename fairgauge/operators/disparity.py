"""Disparities against the reference group and their significance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairgauge.functions.rates import DISPARITY_METRICS, TESTED_CELLS, chi2_critical, q, yates_chi2_sql
from fairgauge.operators.metrics import scope
from fairgauge.operators.reference import _ref_struct, min_metric_order, ordering


def disparity_expr(rate: str, ref_rate: str, zero_reference: str = "null") -> Column:
    """rate / reference rate (column names); null if either is null or the reference is 0.

    With ``zero_reference='inf'`` a positive rate over a zero reference is +infinity.
    """
    r, ref = q(rate), q(ref_rate)
    plain = f"try_divide({r}, {ref})"
    if zero_reference == "null":
        return F.expr(plain)
    if zero_reference == "inf":
        return F.expr(f"CASE WHEN {ref} = 0.0 AND {r} > 0.0 THEN CAST('Infinity' AS DOUBLE) ELSE {plain} END")
    raise ValueError("zero_reference must be 'null' or 'inf'")


def add_disparities(groups: DataFrame, keys: Sequence[str] = (), method: str = "majority",
                    choices: Mapping[str, str] | None = None, performance_metric: str = "fpr",
                    metrics: Sequence[str] = DISPARITY_METRICS, per_metric_reference: bool = False,
                    alpha: float = 0.05, significance: bool = True, zero_reference: str = "null") -> DataFrame:
    """Append ``{m}_disparity``, ``{m}_ref_group_value`` and ``{m}_significance`` per metric.

    With ``per_metric_reference`` each metric takes as reference the group with its
    lowest non-null value (the smallest value when all are null); otherwise one
    reference per attribute is chosen by ``method``. All windows share one
    partitioning of the small group table.
    """
    w = Window.partitionBy(*scope(keys))
    row = _ref_struct(groups)
    if per_metric_reference:
        refs = {m: F.min_by(row, min_metric_order(m)).over(w) for m in metrics}
        df = groups.select("*", *[refs[m].alias(f"_ref_{m}") for m in metrics])
        ref_of = {m: f"_ref_{m}" for m in metrics}
    else:
        df = groups.withColumn("_ref", F.min_by(row, ordering(method, choices, performance_metric)).over(w))
        ref_of = {m: "_ref" for m in metrics}
    crit = chi2_critical(alpha)
    out = []
    for m in metrics:
        ref = ref_of[m]
        out.append(disparity_expr(m, f"{ref}.{m}", zero_reference).alias(f"{m}_disparity"))
        out.append(F.col(ref)["attribute_value"].alias(f"{m}_ref_group_value"))
        if significance:
            a, b = TESTED_CELLS[m]
            chi2 = yates_chi2_sql(a, b, f"{ref}.{a}", f"{ref}.{b}")
            out.append(F.expr(f"({chi2}) > {crit!r}D").alias(f"{m}_significance"))
    refs_cols = sorted(set(ref_of.values()))
    return df.select("*", *out).drop(*refs_cols)
