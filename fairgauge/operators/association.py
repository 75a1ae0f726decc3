"""Associations between categorical columns: pair counts, Cramér's V and crosstabs.

Pair counts come from one pass that copies no row per pair, so wide tables stay cheap:
every task numbers the values of each column once and adds up one small block of counts
per pair of columns. The shuffle carries at most the cells of these blocks per task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairgauge.operators.columns import as_text

# Largest block of counts that a task keeps per pair; it holds two columns of 63 values each.
BLOCK_CELLS = 64 * 64


def pair_list(spark: SparkSession, columns: Sequence[str], ordered: bool = False, diagonal: bool = False) -> DataFrame:
    """The column pairs, with the positions of each column in ``columns``."""
    pos = {c: i + 1 for i, c in enumerate(columns)}
    rows = []
    for a in columns:
        for b in columns:
            if (a == b and diagonal) or (a != b and (ordered or pos[a] < pos[b])):
                rows.append((a, b, pos[a], pos[b]))
    return spark.createDataFrame(rows, "column_a string, column_b string, pos_a long, pos_b long")


def pair_counts(df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """(column_a, column_b, value_a, value_b, count) for each unordered pair, a before b.

    Rows with a null in either column are left out of that pair. A pair with too many values for
    a block of ``BLOCK_CELLS`` is counted per batch of rows instead, and Spark adds up the rest.
    """
    if pairs is None:
        pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    schema = "column_a string, column_b string, value_a string, value_b string, count long"
    if not pairs:
        return df.sparkSession.createDataFrame([], schema)
    names = list(dict.fromkeys(c for p in pairs for c in p))
    places = [(names.index(a), names.index(b)) for a, b in pairs]
    largest = BLOCK_CELLS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cells(a: int, b: int, value_a: pa.Array, value_b: pa.Array, n: np.ndarray) -> pa.RecordBatch:
            of = [pa.array([names[c]] * len(n), pa.string()) for c in (a, b)]
            return pa.RecordBatch.from_arrays([*of, value_a.cast(pa.string()), value_b.cast(pa.string()), pa.array(n, pa.int64())],
                                              names=["column_a", "column_b", "value_a", "value_b", "count"])

        numbers: list[dict] = [{None: 0} for _ in names]
        blocks = {pair: np.zeros((1, 1), np.int64) for pair in places}
        for batch in batches:
            codes = []
            for column, known in zip(batch.columns, numbers):
                coded = column.dictionary_encode(null_encoding="encode")
                number = np.array([known.setdefault(v, len(known)) for v in coded.dictionary.to_pylist()], np.int64)
                codes.append(number[coded.indices.to_numpy()])
            for (a, b), block in blocks.items():
                shape = len(numbers[a]), len(numbers[b])
                both = codes[a] * shape[1] + codes[b]
                if shape[0] * shape[1] <= largest:
                    grown = np.bincount(both, minlength=shape[0] * shape[1]).reshape(shape)
                    grown[:block.shape[0], :block.shape[1]] += block
                    blocks[a, b] = grown
                else:
                    _, row, n = np.unique(both, return_index=True, return_counts=True)
                    known = (codes[a][row] > 0) & (codes[b][row] > 0)
                    row = pa.array(row[known])
                    yield cells(a, b, batch.column(a).take(row), batch.column(b).take(row), n[known])
        values = [pa.array(list(known), pa.string()) for known in numbers]
        for (a, b), block in blocks.items():
            i, j = np.nonzero(block[1:, 1:])
            if len(i):
                yield cells(a, b, values[a].take(pa.array(i + 1)), values[b].take(pa.array(j + 1)), block[i + 1, j + 1])

    return (df.select(*[as_text(df, c).alias(f"c{i}") for i, c in enumerate(names)])
            .mapInArrow(count, schema)
            .groupBy("column_a", "column_b", "value_a", "value_b")
            .agg(F.sum("count").alias("count")))


def cramers_v(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Bias-corrected Cramér's V of each pair from its contingency counts, with n.

    chi2 = n * (sum o^2 / (row * col) - 1) needs no empty cells. phi2 = max(0,
    chi2/n - (k-1)(r-1)/(n-1)); r' = r - (r-1)^2/(n-1), k' likewise; V = min(1,
    sqrt(phi2 / min(r'-1, k'-1))), or 0 when r or k < 2, n < 2 or that denominator
    is not positive. ``keys`` name the dataset of every row where several are counted at once.
    """
    pair = [*keys, "column_a", "column_b"]
    with_margins = counts.select(
        *pair, "value_a", "value_b", F.col("count").cast("double").alias("o"),
        F.sum("count").over(Window.partitionBy(*pair, "value_a")).cast("double").alias("row"),
        F.sum("count").over(Window.partitionBy(*pair, "value_b")).cast("double").alias("col"),
    )
    per_pair = with_margins.groupBy(*pair).agg(
        F.sum("o").alias("n"),
        F.count_distinct("value_a").alias("r"),
        F.count_distinct("value_b").alias("k"),
        F.sum(F.col("o") * F.col("o") / (F.col("row") * F.col("col"))).alias("_s"),
    )
    n, r, k = F.col("n"), F.col("r").cast("double"), F.col("k").cast("double")
    chi2 = n * (F.col("_s") - 1.0)
    phi2 = F.greatest(F.lit(0.0), chi2 / n - (k - 1) * (r - 1) / (n - 1))
    r_adj = r - (r - 1) * (r - 1) / (n - 1)
    k_adj = k - (k - 1) * (k - 1) / (n - 1)
    denom = F.least(r_adj - 1, k_adj - 1)
    v = F.when((F.col("r") < 2) | (F.col("k") < 2) | (n < 2) | (denom <= 0), F.lit(0.0)) \
        .otherwise(F.least(F.lit(1.0), F.sqrt(phi2 / denom)))
    return per_pair.select(*pair, n.cast("long").alias("n"), v.alias("cramers_v"))


def every_pair(v: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``v`` with a row for each of ``pairs``: n and V are 0 where no row has both values."""
    listed = v.sparkSession.createDataFrame(list(pairs), "column_a string, column_b string")
    return listed.join(v, ["column_a", "column_b"], "left").na.fill({"n": 0, "cramers_v": 0.0})


def association_matrix(spark: SparkSession, counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """V for every ordered pair of the columns, 3 decimals, 1 on the diagonal, symmetric.

    Pairs with no shared non-null rows give 0; fewer than two columns give no rows.
    """
    if len(columns) < 2:
        return spark.createDataFrame([], "column_a string, column_b string, cramers_v double")
    v = cramers_v(counts).select("column_a", "column_b", F.bround("cramers_v", 3).alias("v"))
    mirrored = v.unionByName(v.select(F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "v"))
    grid = pair_list(spark, columns, ordered=True, diagonal=True)
    return grid.join(mirrored, ["column_a", "column_b"], "left").select(
        "column_a", "column_b",
        F.when(F.col("column_a") == F.col("column_b"), F.lit(1.0)).otherwise(F.coalesce("v", F.lit(0.0)))
        .alias("cramers_v"), "pos_a", "pos_b")


def crosstabs(spark: SparkSession, counts: DataFrame, ranked: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Zero-filled contingency tables for each ordered pair of different columns.

    ``ranked`` holds (column_name, value, rank) for every non-null value of each
    column; each axis lists all values of its column, so a table is at most
    (values of a) x (values of b) cells.
    """
    pairs = pair_list(spark, columns, ordered=True)
    axis_a = ranked.select(F.col("column_name").alias("column_a"), F.col("value").alias("value_a"),
                           F.col("rank").alias("rank_a"))
    axis_b = ranked.select(F.col("column_name").alias("column_b"), F.col("value").alias("value_b"),
                           F.col("rank").alias("rank_b"))
    grid = pairs.join(axis_a, "column_a").join(axis_b, "column_b")
    both = counts.unionByName(counts.select(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"),
        F.col("value_b").alias("value_a"), F.col("value_a").alias("value_b"), "count"))
    return grid.join(both, ["column_a", "column_b", "value_a", "value_b"], "left").select(
        "column_a", "column_b", "value_a", "value_b", "rank_a", "rank_b",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def proxy_level(v: Column) -> Column:
    """'warning' from 0.7, 'info' from 0.5, on V rounded to 3 decimals."""
    rounded = F.bround(v, 3)
    return F.when(rounded >= 0.7, "warning").when(rounded >= 0.5, "info")
