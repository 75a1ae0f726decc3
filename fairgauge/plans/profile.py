"""The pre-audit data profile of a table.

``profile`` shares one small table of totals and commonest values between the
per-column outputs and one pair-count table between Cramér's V and the crosstabs. The only data brought to
the driver is one row per column, to decide which columns are numeric or
categorical-like before the pair plan is built.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairgauge.operators import alerts as A
from fairgauge.operators import association, columns as C

CROSSTAB_MAX_VALUES = 15


class ProfileResult:
    """Lazy profile tables; each is planned (and any bounded action run) on first access."""

    def __init__(self, build: Callable[[str], DataFrame]):
        self._build = build
        self._made: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._made:
            self._made[name] = self._build(name)
        return self._made[name]

    summary = property(lambda self: self._get("summary"))
    columns = property(lambda self: self._get("columns"))
    top_values = property(lambda self: self._get("top_values"))
    numeric_stats = property(lambda self: self._get("numeric_stats"))
    histograms = property(lambda self: self._get("histograms"))
    associations = property(lambda self: self._get("associations"))
    crosstabs = property(lambda self: self._get("crosstabs"))
    alerts = property(lambda self: self._get("alerts"))
    value_counts = property(lambda self: self._get("value_counts"))
    pair_counts = property(lambda self: self._get("pair_counts"))

    def tables(self) -> dict[str, DataFrame]:
        return {n: self._get(n) for n in ("summary", "columns", "top_values", "numeric_stats", "histograms",
                                          "associations", "crosstabs", "alerts")}


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The commonest values of every column with their counts, and the per-column counts.

    Values are counted in one scan. What is cached of them are the totals and the commonest values
    of each column, all of them where it is categorical-like, so an identifier column costs no memory.
    """
    names = list(columns) if columns is not None else df.columns
    both = C.totals_and_commonest(C.value_counts(df, names)).cache()
    common = both.where(F.col("value").isNotNull()).select("column_name", "value", "count")
    totals = both.where(F.col("value").isNull()).drop("value", "count")
    return common, C.described(totals, C.column_info(df.sparkSession, df, names)).cache()


def eligible(counts: DataFrame) -> dict[str, list[str]]:
    """Column lists by role in the profile, in table order (one row per column collected)."""
    rows = sorted(counts.select("position", "column_name", "kind", "categorical_like", "n_unique").collect())
    return {
        "numeric": [r["column_name"] for r in rows if r["kind"] == "numeric"],
        "categorical_like": [r["column_name"] for r in rows if r["categorical_like"]],
        "crosstab": [r["column_name"] for r in rows if 2 <= r["n_unique"] <= CROSSTAB_MAX_VALUES],
    }


def profile(df: DataFrame, columns: Sequence[str] | None = None, min_group_size: int = 50,
            exact_median: bool = True) -> ProfileResult:
    """Profile every column (or the given ones) of ``df``."""
    spark = df.sparkSession
    vc, counts = column_profile(df, columns)
    state: dict = {}

    def groups() -> dict[str, list[str]]:
        if "groups" not in state:
            state["groups"] = eligible(counts)
        return state["groups"]

    def build(name: str) -> DataFrame:
        if name == "value_counts":
            return C.value_counts(df, columns)
        if name == "columns":
            return counts
        if name == "summary":
            return C.dataset_summary(counts)
        if name == "top_values":
            return C.top_values(vc, counts)
        if name == "pair_counts":
            return association.pair_counts(df, groups()["categorical_like"]).cache()
        if name == "associations":
            return association.association_matrix(spark, result.pair_counts, groups()["categorical_like"])
        if name == "numeric_stats":
            return C.numeric_stats(df, groups()["numeric"], exact_median)
        if name == "histograms":
            return C.histogram(df, groups()["numeric"])
        if name == "crosstabs":
            cat, cross_cols = groups()["categorical_like"], groups()["crosstab"]
            if set(cross_cols) <= set(cat):
                pairs = result.pair_counts.where(F.col("column_a").isin(cross_cols) & F.col("column_b").isin(cross_cols))
            else:
                pairs = association.pair_counts(df, cross_cols)
            ranked = C.ranked_values(vc.where(F.col("column_name").isin(cross_cols)))
            return association.crosstabs(spark, pairs, ranked, cross_cols)
        if name == "alerts":
            return A.ordered(counts, result.top_values, result.associations, min_group_size)
        raise KeyError(name)

    result = ProfileResult(build)
    return result
