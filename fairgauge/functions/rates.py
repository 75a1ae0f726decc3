"""Rate, ratio and test-statistic expressions over confusion counts.

All of these are plain SQL expressions, so they stay inside whole-stage codegen.
They are written as SQL text: one expression costs one call into the JVM to
build, however many operators it holds. A zero denominator yields null rather
than an error or an infinity.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve per-group rates, in the order result tables list them.
RATE_NAMES = ["accuracy", "tpr", "tnr", "for", "fdr", "fpr", "fnr", "npv", "precision", "ppr", "pprev", "prev"]

# The ten rates compared with a reference group, in result-table order.
DISPARITY_METRICS = ["ppr", "pprev", "precision", "fdr", "for", "fpr", "fnr", "tpr", "tnr", "npv"]

# The four error rates whose parity decides a group's conclusion.
DECIDING_METRICS = ["fpr", "fnr", "fdr", "for"]

# Parity column of each compared rate.
PARITY_NAMES = {
    "ppr": "statistical_parity",
    "pprev": "impact_parity",
    "precision": "precision_parity",
    "fdr": "fdr_parity",
    "for": "for_parity",
    "fpr": "fpr_parity",
    "fnr": "fnr_parity",
    "tpr": "tpr_parity",
    "tnr": "tnr_parity",
    "npv": "npv_parity",
}

# The two confusion cells each rate's significance test compares, as (a, b).
TESTED_CELLS = {
    "tpr": ("tp", "fn"),
    "tnr": ("tn", "fp"),
    "fpr": ("fp", "tn"),
    "fnr": ("fn", "tp"),
    "precision": ("tp", "fp"),
    "fdr": ("fp", "tp"),
    "for": ("fn", "tn"),
    "npv": ("tn", "fn"),
    "pprev": ("pp", "pn"),
    "ppr": ("pp", "pn"),
}

# Numerator and denominator of each rate that needs only the group's own counts.
RATE_FORMULAS = {
    "accuracy": ("tp + tn", "group_size"),
    "tpr": ("tp", "tp + fn"),
    "tnr": ("tn", "tn + fp"),
    "for": ("fn", "tn + fn"),
    "fdr": ("fp", "tp + fp"),
    "fpr": ("fp", "fp + tn"),
    "fnr": ("fn", "fn + tp"),
    "npv": ("tn", "tn + fn"),
    "precision": ("tp", "tp + fp"),
    "pprev": ("tp + fp", "group_size"),
    "prev": ("tp + fn", "group_size"),
}


def q(name: str) -> str:
    """SQL reference to a column or a struct field path such as ``_ref.fp``."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _sql_counts(text: str) -> str:
    # Quote the count names inside a formula such as "tp + fn".
    return " ".join(q(tok) if tok.isidentifier() else tok for tok in text.split())


def ratio_sql(numerator: str, denominator: str) -> str:
    return f"try_divide(CAST(({numerator}) AS DOUBLE), CAST(({denominator}) AS DOUBLE))"


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def own_rates() -> dict[str, Column]:
    """The eleven rates that need only a group's own counts (every rate but ppr)."""
    return {name: F.expr(ratio_sql(_sql_counts(n), _sql_counts(d))) for name, (n, d) in RATE_FORMULAS.items()}


def chi2_critical(alpha: float) -> float:
    """Critical value of a one-degree-of-freedom chi-square test at level alpha."""
    return NormalDist().inv_cdf(1.0 - alpha / 2.0) ** 2


def yates_chi2_sql(a: str, b: str, c: str, d: str) -> str:
    """Yates-corrected chi-square of the 2x2 table [[a, b], [c, d]], in doubles.

    Arguments are column or field names. Null when any row or column margin is 0.
    """
    a, b, c, d = (f"CAST({q(x)} AS DOUBLE)" for x in (a, b, c, d))
    n = f"({a} + {b} + {c} + {d})"
    excess = f"greatest(abs({a} * {d} - {b} * {c}) - {n} / 2.0, 0.0)"
    margins = f"(({a} + {b}) * ({c} + {d}) * ({a} + {c}) * ({b} + {d}))"
    return (f"CASE WHEN {a} + {b} > 0 AND {c} + {d} > 0 AND {a} + {c} > 0 AND {b} + {d} > 0 "
            f"THEN {n} * {excess} * {excess} / {margins} END")


def yates_chi2(a: str, b: str, c: str, d: str) -> Column:
    return F.expr(yates_chi2_sql(a, b, c, d))


def _float(x: float) -> str:
    return repr(float(x)) + "D"


def within_sql(disparity: str, tolerance: float) -> str:
    """SQL test that a disparity column is within [1/tolerance, tolerance], ends included."""
    lo, hi = 1.0 / float(tolerance), float(tolerance)
    d = q(disparity)
    return f"({d} >= {_float(lo)} AND {d} <= {_float(hi)})"


def parity(disparity: str, tolerance: float) -> Column:
    """'Fair' when the disparity column is null or within [1/tolerance, tolerance], else 'Unfair'."""
    d = q(disparity)
    return F.expr(f"CASE WHEN {d} IS NULL OR {within_sql(disparity, tolerance)} THEN 'Fair' ELSE 'Unfair' END")


def nan_to_null(c: Column) -> Column:
    """A double column with NaN turned into null."""
    c = c.cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))
