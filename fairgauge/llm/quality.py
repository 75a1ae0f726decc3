"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs suit one corpus and fail on the next. Here every rule compares a document
with its own kind: quantile sketches of each measure are built per language and source,
merged per language and over everything for groups too small to judge by themselves, and
joined back. A document fails when a measure lies far outside what is usual for its group.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fairgauge.llm.common import WORD, saved, text_or_empty

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]
SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
WORDS = re.compile(WORD)
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")

# Each measure as a ratio of two counts, the sides on which it can fail, and the least
# spread a group is given: below it, differences inside a group say nothing about quality.
MEASURES = {
    "symbols_per_word": ("n_symbols", "n_words", "high", 0.05),
    "marks_per_word": ("n_marks", "n_words", "high", 0.05),
    "capitals_share": ("n_capitals", "word_chars", "high", 0.05),
    "mean_word_chars": ("word_chars", "n_words", "both", 0.5),
    "dup_lines_share": ("n_dup_lines", "n_lines", "high", 0.05),
    "repeat_words_share": ("n_repeat_words", "n_words", "high", 0.04),
}


def repeated_window_words(words: list[str], size: int = WINDOW) -> int:
    """How many words lie in a window of ``size`` words that occurs twice or more.

    Windows get exact numbers by doubling: a number stands for two neighbouring numbers
    of the step before, so memory stays in proportion to the words.
    """
    if len(words) <= size or len(set(words)) == len(words):
        return 0
    names: dict[str, int] = {}
    ids = np.fromiter((names.setdefault(w, len(names)) for w in words), np.int64, len(words))
    width = 1
    while width < size:
        pairs = ids[:-width] * (int(ids.max()) + 1) + ids[width:]
        _, ids = np.unique(pairs, return_inverse=True)
        width *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    if not len(starts):
        return 0
    return int(size + np.minimum(np.diff(starts), size).sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The counts of one text, in the order of ``COUNTS``."""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_window_words(words), len(lines), len(CAPITALS.findall(text)), text.count("!") + text.count("?"))


@F.pandas_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def measured(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS)


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``_q``: the counts of the text, the base rule and the derived measures."""
    counted = docs.withColumn("_c", measured(text_or_empty(text_col)))
    failed = F.expr("_c.n_words < 20 OR 100 * _c.n_repeat_words > 30 * _c.n_words").alias("base_failed")
    rates = [F.expr(f"_c.{top} / nullif(_c.{bottom}, 0)").alias(m) for m, (top, bottom, _, _) in MEASURES.items()]
    return counted.withColumn("_q", F.struct("_c.*", failed, *rates)).drop("_c")


def adaptive_limits(measures: DataFrame, groups: list[str], reach: float, group_rows: int) -> DataFrame:
    """Per group, the lowest and highest accepted value of every measure.

    A limit lies ``reach`` half-spreads from the median. The spread is that between the
    median and the 10th percentile (90th for the low side), which junk on the judged side
    cannot widen. A group with fewer than ``group_rows`` documents takes the limits of its
    first column, and failing that those of all documents, from merged sketches.
    """
    sketches = saved(measures.groupBy(*groups).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]), "quality-sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]

    def limits(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        bounds = []
        for m, (_, _, side, least) in MEASURES.items():
            low, mid, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.1, 0.5, 0.9))
            up = mid + reach * F.greatest(mid - low, F.lit(least))
            down = mid - reach * F.greatest(high - mid, F.lit(least)) if side == "both" else F.lit(float("-inf"))
            bounds.append(F.struct(down.alias("low"), up.alias("high")).alias(m))
        return df.select(*keys, F.when(F.col("n") >= (group_rows if keys else 0), F.struct(*bounds)).alias(name))

    own = limits(sketches, groups, "own")
    first = limits(sketches.groupBy(groups[0]).agg(*merged), groups[:1], "first") \
        .withColumnRenamed(groups[0], "_first")
    every = limits(sketches.agg(*merged).where("n > 0"), [], "every")
    return own.join(first, F.col(groups[0]).eqNullSafe(F.col("_first")), "left") \
        .select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
                F.coalesce("own", "first", every.scalar()).alias("_limits"))


def judge(docs: DataFrame, text_col: str = "text", groups: tuple[str, ...] = ("lang", "source"), reach: float = 6.0,
          group_rows: int = 200) -> DataFrame:
    """``docs`` with ``quality``: counts, ``base_failed``, ``failed_rule`` and ``kept``.

    A document fails outright with fewer than 20 words or with over 30 % of its words in
    repeated windows; others fail by the first measure outside their group's limits. Null
    texts have no words and fail. Null languages and sources form groups of their own.
    Repeated rows are judged alike; an empty table gives no rows.
    """
    keys = list(groups)
    measures = with_counts(docs.select(*keys, text_col), text_col).where("NOT _q.base_failed").select(*keys, "_q.*")
    limits = saved(adaptive_limits(measures, keys, reach, group_rows), "quality-limits")
    return apply_limits(with_counts(docs, text_col), limits, keys)


def apply_limits(counted: DataFrame, limits: DataFrame, groups: list[str]) -> DataFrame:
    """Join every document with its group's limits and say which rule it breaks."""
    same = F.lit(True)
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    broken = F.coalesce(
        F.when(F.col("_q.base_failed"), F.lit("base")),
        *[F.when(~F.col(f"_q.{m}").between(F.col(f"_limits.{m}.low"), F.col(f"_limits.{m}.high")), F.lit(m))
          for m in MEASURES])
    judged = counted.join(limits, same, "left").withColumn("_rule", broken)
    quality = F.struct("_q.*", F.col("_rule").alias("failed_rule"), F.col("_rule").isNull().alias("kept"))
    return judged.withColumn("quality", quality).drop("_q", "_limits", "_rule", *[f"_g{i}" for i in range(len(groups))])


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   groups: tuple[str, ...] = ("lang", "source"), reach: float = 6.0,
                   group_rows: int = 200) -> DataFrame:
    """The verdict and all counts of every document, without its text; rules as in ``judge``."""
    keys = list(groups)
    counted = saved(with_counts(docs.select(id_col, *keys, text_col), text_col).drop(text_col), "quality-counts")
    limits = adaptive_limits(counted.where("NOT _q.base_failed").select(*keys, "_q.*"), keys, reach, group_rows)
    return apply_limits(counted, limits, keys).select(id_col, "quality.*")
