"""Column profiles: missing values, distinct values, kinds, top values and statistics.

Everything starts from one value-count table ``(column_name, value, count)`` built by
a single pass: every column is cast to text, the row is unpivoted, and counts
are summed with partial aggregation. Totals per column come from a ``groupBy``
on that table, never from a window, so an identifier column's millions of values
are counted in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, NumericType

from fairgauge.functions.rates import nan_to_null
from fairgauge.operators.roles import quoted

TOP_VALUES = 12
MAX_CATEGORIES = 50
REMAINDER = "Otros"

# Lower-cased name fragments that mark a prediction or outcome column.
OUTCOME_NAME_HINTS = ["score", "pred", "prob", "riesgo", "resultado", "label", "target", "real", "clase",
                      "y_true", "outcome"]


def column_info(spark: SparkSession, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column from the schema alone: name, 1-based position, numeric type flag."""
    names = list(columns) if columns is not None else df.columns
    rows = [(i + 1, n, isinstance(df.schema[n].dataType, NumericType)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "position long, column_name string, is_numeric boolean")


def as_text(df: DataFrame, name: str) -> Column:
    """The column as text by Spark's cast, with floating NaN as null."""
    c = quoted(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        c = nan_to_null(c)
    return c.cast("string")


def as_number(df: DataFrame, name: str) -> Column:
    c = quoted(name)
    if isinstance(df.schema[name].dataType, DecimalType):
        return c.cast("double")
    return nan_to_null(c.cast("double"))


def text_cells(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value) for every cell, values as text, nulls kept."""
    names = list(columns) if columns is not None else df.columns
    wide = df.select(*[as_text(df, n).alias(n) for n in names])
    return wide.unpivot([], [quoted(n) for n in names], "column_name", "value")


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value, count) with the null value kept as its own row."""
    return text_cells(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def column_totals(vc: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per column of a value-count table: rows, missing, n_unique and the sums behind its evenness."""
    return vc.groupBy(*keys, "column_name").agg(
        F.sum("count").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).alias("missing"),
        F.count("value").alias("n_unique"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("count"))).alias("_non_null"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("count") * F.log(F.col("count")))).alias("_clnc"),
    )


def totals_and_commonest(vc: DataFrame, limit: int = MAX_CATEGORIES) -> DataFrame:
    """One small table of both: a row of totals per column (null ``value``) and its ``limit`` commonest values.

    These are all values of a categorical-like column. Both parts read the same shuffled counts.
    """
    # Null values rank last rather than being filtered out, so that both parts share one shuffle.
    order = Window.partitionBy("column_name").orderBy(F.col("value").isNull(), F.col("count").desc(), F.col("value"))
    common = vc.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= limit).drop("_rank")
    return column_totals(vc).unionByName(common.where(F.col("value").isNotNull()), allowMissingColumns=True)


def column_counts(vc: DataFrame, info: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``described`` columns straight from a value-count table."""
    return described(column_totals(vc, keys), info, keys)


def described(totals: DataFrame, info: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per column: rows, missing, missing_pct (2 decimals, half-even), n_unique, kind and flags.

    Columns of an empty table appear with zero counts. ``keys`` name the dataset of every row
    where several are profiled at once; so they do in the functions below.
    """
    out = info.join(totals, [*keys, "column_name"], "left").na.fill(0, ["rows", "missing", "n_unique"])
    pct = F.when(F.col("rows") > 0, F.bround(F.col("missing") * 100.0 / F.col("rows"), 2)).otherwise(F.lit(0.0))
    kind = (F.when(F.col("n_unique") <= 2, "binary")
            .when(F.col("is_numeric") & (F.col("n_unique") > 10), "numeric")
            .otherwise("categorical"))
    cat_like = (F.col("n_unique") >= 2) & (F.col("n_unique") <= MAX_CATEGORIES)
    # Evenness: entropy of the non-null values over its maximum, ln(n_unique).
    entropy = F.log(F.col("_non_null")) - F.col("_clnc") / F.col("_non_null")
    evenness = F.when(cat_like, entropy / F.log(F.col("n_unique")))
    return out.select(
        *keys, "position", "column_name", "is_numeric", F.col("rows").cast("long").alias("rows"),
        F.col("missing").cast("long").alias("missing"), pct.alias("missing_pct"),
        F.col("n_unique").cast("long").alias("n_unique"), kind.alias("kind"), cat_like.alias("categorical_like"),
        evenness.alias("_evenness"),
    ).withColumns({
        "evenness": F.bround("_evenness", 3),
        "balance_label": F.when(F.col("_evenness") >= 0.85, "equilibrada")
        .when(F.col("_evenness") >= 0.6, "moderada")
        .when(F.col("_evenness").isNotNull(), "desbalanceada"),
        "role_hint": role_hint(),
    }).drop("_evenness")


def role_hint() -> Column:
    """First match: id, outcome by name, binary outcome/protected, categorical protected, else feature."""
    name = F.lower(F.col("column_name"))
    outcome_name = F.lit(False)
    for hint in OUTCOME_NAME_HINTS:
        outcome_name = outcome_name | F.contains(name, F.lit(hint))
    ratio = F.try_divide(F.col("n_unique").cast("double"), F.col("rows").cast("double"))
    return (F.when((ratio > 0.5) & (F.col("n_unique") > 20), "id")
            .when(outcome_name, "outcome")
            .when((F.col("kind") == "binary") & F.col("is_numeric"), "outcome")
            .when(F.col("kind") == "binary", "protected")
            .when(F.col("kind") == "categorical", "protected")
            .otherwise("feature"))


def ranked_values(vc: DataFrame, limit: int | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Non-null values ranked per column by count descending, then value ascending.

    With ``limit`` the rank filter sits directly on the window, so Spark keeps only
    the first ``limit`` values of each column in every task before the shuffle.
    """
    w = Window.partitionBy(*keys, "column_name").orderBy(F.col("count").desc(), F.col("value"))
    ranked = vc.where(F.col("value").isNotNull()).withColumn("rank", F.row_number().over(w))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked.withColumn("rank", F.col("rank").cast("long"))


def top_values(vc: DataFrame, counts: DataFrame, limit: int = TOP_VALUES,
               keys: Sequence[str] = ()) -> DataFrame:
    """The ``limit`` commonest values of each column plus one remainder row when values remain."""
    top = ranked_values(vc, limit, keys)
    rows = counts.select(*keys, "column_name", "rows", "missing", "n_unique")
    shown = top.join(rows, [*keys, "column_name"]).select(
        *keys, "column_name", "rank", "value", "count",
        F.bround(F.col("count") * 100.0 / F.col("rows"), 2).alias("pct"), F.lit(False).alias("is_aggregate"))
    rest = top.groupBy(*keys, "column_name").agg(F.sum("count").alias("_shown")).join(rows, [*keys, "column_name"]) \
        .where(F.col("n_unique") > limit).select(
            *keys, "column_name", F.lit(limit + 1).cast("long").alias("rank"), F.lit(REMAINDER).alias("value"),
            (F.col("rows") - F.col("missing") - F.col("_shown")).alias("count"),
            F.bround((F.col("rows") - F.col("missing") - F.col("_shown")) * 100.0 / F.col("rows"), 2).alias("pct"),
            F.lit(True).alias("is_aggregate"))
    return shown.unionByName(rest)


def numeric_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, v) as doubles for the given columns, nulls and NaN dropped."""
    wide = df.select(*[as_number(df, n).alias(n) for n in columns])
    return wide.unpivot([], [quoted(n) for n in columns], "column_name", "v").where(F.col("v").isNotNull())


def around_median() -> Column:
    """Two values of ``v`` between which its median lies: 0.2 % of the rows apart, by a sketch that errs by 0.01 %."""
    return F.percentile_approx("v", [0.499, 0.501], 10000).alias("around")


def exact_medians(cells: DataFrame, around: Mapping[str, Sequence[float]] | None = None, bins: int = 1024) -> DataFrame:
    """Exact median of each column of ``(column_name, v)``: the middle value, or the mean of the two.

    A column's values are never gathered in one place. ``around`` brackets each median (by default
    with a sketch, see ``around_median``); one pass counts the rows below the bracket and the distinct
    values inside it, which are cached. Where those are many, each round counts them in ``bins``
    equal-width bins of the interval still holding the wanted rank and keeps only that bin, so a
    round moves at most ``bins`` rows per wanted rank to the driver. Once the bin holds at most
    ``bins`` distinct values they are fetched and the rank is read off. A column whose median lies
    outside its bracket is counted again without one.
    """
    spark = cells.sparkSession
    if around is None:
        around = {r["column_name"]: r["around"] for r in cells.groupBy("column_name").agg(around_median()).collect()}
    bounds = spark.createDataFrame([(c, float(lo), float(hi)) for c, (lo, hi) in around.items()],
                                   "column_name string, lo double, hi double")
    # Rows on either side of the bracket are only counted, under a null value.
    side = F.when(F.col("v") < F.col("lo"), -1).when(F.col("v") > F.col("hi"), 1).otherwise(0)
    held = F.when(side == 0, F.col("v"))
    counted = cells.join(F.broadcast(bounds), "column_name").groupBy("column_name", side.alias("side"), held.alias("v")) \
        .agg(F.count(F.lit(1)).alias("c")).cache()
    distinct = counted.where("side = 0").drop("side")
    finite = (F.col("side") == 0) & (F.abs("v") < math.inf)

    def rows(where: Column) -> Column:
        return F.sum(F.when(where, F.col("c")).otherwise(0))

    stats = counted.groupBy("column_name").agg(
        F.sum("c").alias("n"), rows(F.col("side") < 0).alias("under"), rows(F.col("side") > 0).alias("over"),
        rows((F.col("side") < 0) | (F.col("v") == -math.inf)).alias("below"), rows(finite).alias("inside"),
        F.min(F.when(finite, F.col("v"))).alias("lo"), F.max(F.when(finite, F.col("v"))).alias("hi"),
        F.count_if(finite).alias("d")).collect()
    missed = {r["column_name"]: (-math.inf, math.inf) for r in stats
              if (r["n"] + 1) // 2 <= r["under"] or r["n"] // 2 + 1 > r["n"] - r["over"]}
    # One search per wanted rank: (column, rank) -> [lo, hi, rank within the interval, distinct values inside]
    searches: dict[tuple[str, int], list] = {}
    found: dict[tuple[str, int], float] = {}
    for r in stats:
        if r["column_name"] in missed:
            continue
        n = int(r["n"])
        for k in {(n + 1) // 2, n // 2 + 1}:
            if r["below"] < k <= r["below"] + r["inside"]:
                searches[(r["column_name"], k)] = [r["lo"], r["hi"], k - r["below"], r["d"]]
            else:
                found[(r["column_name"], k)] = -math.inf if k <= r["below"] else math.inf
    while searches:
        small = {key: s for key, s in searches.items() if s[3] <= bins or s[0] == s[1]}
        if small:
            targets = spark.createDataFrame([(c, k, float(lo), float(hi)) for (c, k), (lo, hi, _r, _d)
                                             in small.items()], "column_name string, target long, lo double, hi double")
            rows = (distinct.join(F.broadcast(targets), "column_name")
                    .where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
                    .select("column_name", "target", "v", "c").collect())
            per: dict[tuple[str, int], list] = {}
            for row in rows:
                per.setdefault((row["column_name"], row["target"]), []).append((row["v"], row["c"]))
            for key, values in per.items():
                rank = searches[key][2]
                for v, c in sorted(values):
                    rank -= c
                    if rank <= 0:
                        found[key] = v
                        break
                del searches[key]
        if not searches:
            break
        targets = spark.createDataFrame([(c, k, float(lo), float(hi)) for (c, k), (lo, hi, _r, _d)
                                         in searches.items()], "column_name string, target long, lo double, hi double")
        width = F.col("hi") / bins - F.col("lo") / bins
        b = F.least(F.floor((F.col("v") - F.col("lo")) / width), F.lit(bins - 1)).cast("long")
        hist = (distinct.join(F.broadcast(targets), "column_name")
                .where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
                .groupBy("column_name", "target", b.alias("bin"))
                .agg(F.sum("c").alias("c"), F.min("v").alias("bmin"), F.max("v").alias("bmax"),
                     F.count(F.lit(1)).alias("d"))
                .collect())
        per_hist: dict[tuple[str, int], list] = {}
        for row in hist:
            per_hist.setdefault((row["column_name"], row["target"]), []).append(row)
        for key, rows in per_hist.items():
            rank = searches[key][2]
            for row in sorted(rows, key=lambda x: x["bin"]):
                if rank <= row["c"]:
                    searches[key] = [row["bmin"], row["bmax"], rank, row["d"]]
                    break
                rank -= row["c"]
    counted.unpersist()
    by_col: dict[str, list[float]] = {}
    for (c, _k), v in sorted(found.items()):
        by_col.setdefault(c, []).append(v)
    medians = [(c, sum(vs) / len(vs)) for c, vs in by_col.items()]
    exact = spark.createDataFrame(medians, "column_name string, median double")
    return exact.unionByName(exact_medians(cells.where(F.col("column_name").isin(*missed)), missed, bins)) if missed else exact


def numeric_stats(df: DataFrame, columns: Sequence[str], exact_median: bool = True) -> DataFrame:
    """n_non_null, min, max, mean, population std and median of each column.

    The median is exact by default: one scan for the other figures and a bracket around the
    median, one for the median itself (see ``exact_medians``). ``exact_median=False`` takes it
    from the sketch in the first scan.
    """
    schema = "column_name string, n_non_null long, min double, max double, mean double, std double, median double"
    if not columns:
        return df.sparkSession.createDataFrame([], schema)
    cells = numeric_cells(df, columns)
    middle = around_median() if exact_median else F.percentile_approx("v", 0.5, 10000).alias("median")
    stats = cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_non_null"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"), middle)
    if not exact_median:
        return stats
    found = stats.collect()  # one row per column
    medians = exact_medians(cells, {r["column_name"]: r["around"] for r in found})
    return df.sparkSession.createDataFrame([tuple(r)[:-1] for r in found], schema.rsplit(",", 1)[0]).join(medians, "column_name")


def _edge(i: Column) -> Column:
    return F.col("lo") + i * F.col("step")


def histogram(df: DataFrame, columns: Sequence[str], min_bins: int = 5, max_bins: int = 20) -> DataFrame:
    """Equal-width histogram per column, empty bins kept.

    bins = min(max_bins, max(min_bins, ceil(sqrt(n)))); a value's bin is the number of
    inner edges min + i*step (i = 1 .. bins-1) at or below it, so the maximum falls
    in the last bin. Per-column bounds are one row per column, broadcast to the scan.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, bin long, x0 double, x1 double, count long")
    cells = numeric_cells(df, columns)
    bounds = cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")
    ).withColumn("bins", F.least(F.lit(max_bins), F.greatest(F.lit(min_bins), F.ceil(F.sqrt("n")))).cast("long")) \
     .withColumn("step", (F.col("hi") - F.col("lo")) / F.col("bins"))
    guess = F.when(F.col("step") > 0, F.floor((F.col("v") - F.col("lo")) / F.col("step"))).otherwise(F.col("bins"))
    guess = F.least(F.greatest(guess, F.lit(0)), F.col("bins") - 1).cast("long")
    placed = cells.join(F.broadcast(bounds), "column_name").withColumn("_g", guess)
    # The division can land one bin off at an edge; compare with the edges themselves.
    fixed = (F.when((F.col("_g") >= 1) & (_edge(F.col("_g")) > F.col("v")), F.col("_g") - 1)
             .when((F.col("_g") + 1 <= F.col("bins") - 1) & (_edge(F.col("_g") + 1) <= F.col("v")), F.col("_g") + 1)
             .otherwise(F.col("_g")))
    counts = placed.groupBy("column_name", fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("column_name", "lo", "step", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                           F.col("bins") - 1)).alias("bin"))
    x0 = F.col("lo") + F.col("bin") * F.col("step")
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", F.bround(x0, 4).alias("x0"), F.bround(x0 + F.col("step"), 4).alias("x1"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def dataset_summary(counts: DataFrame) -> DataFrame:
    """n_rows, n_cols, missing_cells and missing_cells_pct (2 decimals, half-even)."""
    return counts.agg(
        F.coalesce(F.max("rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_cols"),
        F.coalesce(F.sum("missing"), F.lit(0)).cast("long").alias("missing_cells"),
    ).withColumn("missing_cells_pct", F.bround(
        F.col("missing_cells") * 100.0 / F.greatest(F.lit(1), F.col("n_rows") * F.col("n_cols")), 2))
