"""Data alerts raised by a profile: missing, constant, high cardinality, imbalance,
small groups and proxies, and their reporting order.

``keys`` name the dataset of every row where several were profiled at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rule order within a level, for columns; proxies come after all of these.
RULES = ["missing", "constant", "high_cardinality", "imbalance", "small_group"]
LEVELS = ["critical", "warning", "info"]


def missing(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return counts.where(F.col("missing_pct") >= 5).select(
        *keys, "position", "column_name",
        F.when(F.col("missing_pct") >= 20, "critical").otherwise("warning").alias("level"), "missing_pct")


def constant(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return counts.where(F.col("n_unique") <= 1).select(*keys, "position", "column_name", F.lit("warning").alias("level"),
                                                       "n_unique")


def high_cardinality(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    ratio = F.try_divide(F.col("n_unique").cast("double"), F.col("rows").cast("double"))
    return counts.where((ratio > 0.5) & (F.col("n_unique") > 20)).select(
        *keys, "position", "column_name", F.lit("info").alias("level"), "n_unique")


def imbalance(counts: DataFrame, top: DataFrame, threshold: float = 90.0, keys: Sequence[str] = ()) -> DataFrame:
    """Categorical-like columns whose commonest value covers ``threshold`` % of all rows or more."""
    first = top.where((F.col("rank") == 1) & ~F.col("is_aggregate"))
    return counts.where("categorical_like").join(first, [*keys, "column_name"]).where(F.col("pct") >= threshold).select(
        *keys, "position", "column_name", F.lit("warning").alias("level"), F.col("value").alias("top_value"),
        F.col("pct").alias("top_pct"))


def small_group(counts: DataFrame, top: DataFrame, min_group_size: int = 50, named: int = 5,
                keys: Sequence[str] = ()) -> DataFrame:
    """Categorical-like columns with a top value counted below the minimum group size."""
    small = top.where(~F.col("is_aggregate") & (F.col("count") < min_group_size))
    per = small.groupBy(*keys, "column_name").agg(
        F.count(F.lit(1)).alias("n_small"),
        F.sort_array(F.collect_list(F.struct("rank", "value", "count"))).alias("_s"))
    return counts.where("categorical_like").join(per, [*keys, "column_name"]).select(
        *keys, "position", "column_name", F.lit("warning").alias("level"), F.col("n_small").cast("long").alias("n_small"),
        F.transform(F.slice("_s", 1, named), lambda x: x["value"]).alias("named"),
        F.transform(F.slice("_s", 1, named), lambda x: x["count"]).alias("named_counts"))


def proxy(matrix: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unordered pairs (a before b) with V of at least 0.5: warning from 0.7, else info."""
    return matrix.where((F.col("pos_a") < F.col("pos_b")) & (F.col("cramers_v") >= 0.5)).select(
        *keys, "pos_a", "pos_b", "column_a", "column_b",
        F.when(F.col("cramers_v") >= 0.7, "warning").otherwise("info").alias("level"), "cramers_v")


def ordered(counts: DataFrame, top: DataFrame, matrix: DataFrame, min_group_size: int = 50,
            keys: Sequence[str] = ()) -> DataFrame:
    """Every alert, numbered: critical, warning, info; then columns by position and rule; proxies last."""
    def col_alerts(df: DataFrame, rule: str) -> DataFrame:
        return df.select(*keys, F.col("level"), F.lit(rule).alias("type"), F.col("column_name").alias("column_a"),
                         F.lit(None).cast("string").alias("column_b"), F.lit(0).alias("_proxy"),
                         F.col("position").alias("_p1"), F.lit(RULES.index(rule)).cast("long").alias("_p2"))
    parts = [col_alerts(missing(counts, keys), "missing"), col_alerts(constant(counts, keys), "constant"),
             col_alerts(high_cardinality(counts, keys), "high_cardinality"),
             col_alerts(imbalance(counts, top, keys=keys), "imbalance"),
             col_alerts(small_group(counts, top, min_group_size, keys=keys), "small_group")]
    p = proxy(matrix, keys)
    parts.append(p.select(*keys, "level", F.lit("proxy").alias("type"), "column_a", "column_b", F.lit(1).alias("_proxy"),
                          F.col("pos_a").alias("_p1"), F.col("pos_b").alias("_p2")))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    level_rank = F.array_position(F.array(*[F.lit(x) for x in LEVELS]), F.col("level"))
    w = Window.partitionBy(*keys).orderBy(level_rank, "_proxy", "_p1", "_p2")
    return every.select(*keys, F.row_number().over(w).cast("long").alias("position"), "level", "type", "column_a",
                        "column_b")
