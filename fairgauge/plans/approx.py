"""Approximate profiles for very large tables: one pass, bounded memory per column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairgauge.operators.columns import numeric_cells, text_cells
from fairgauge.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
QUANTILE_COLUMNS = {"scored_cases": ["age", "priors_count", "decile_score"],
                    "loan_applications": ["ingreso", "monto_solicitado"]}


def column_profile(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact missing counts and sketched distinct counts of every column, in one aggregate."""
    cells = text_cells(df)
    return cells.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.count(F.lit(1)).alias("_rows"),
        F.approx_count_distinct("value", rsd).alias("approx_unique"),
    ).select("column_name", "missing",
             F.bround(F.col("missing") * 100.0 / F.col("_rows"), 2).alias("missing_pct"), "approx_unique")


def quantiles(df: DataFrame, columns: list[str], probabilities=(0.1, 0.5, 0.9),
              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact non-null counts and sketched quantiles; every returned value occurs in its column."""
    q = F.percentile_approx("v", list(probabilities), accuracy)
    return numeric_cells(df, columns).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_non_null"), q.alias("_q")
    ).select("column_name", "n_non_null", *[F.col("_q")[i].alias(f"p{int(p * 100)}")
                                           for i, p in enumerate(probabilities)])


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(read_table(spark, folder, "scored_cases"))


def approx_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    parts = [quantiles(read_table(spark, folder, t), cols).select(F.lit(t).alias("table_name"), "*")
             for t, cols in QUANTILE_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
