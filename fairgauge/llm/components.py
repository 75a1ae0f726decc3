"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairgauge.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node that ``edges`` (``a``, ``b``) joins to another.

    Each step hangs every node's neighbours on its smallest one: first those above the
    node, then those below. Paths shorten by half or more, until only stars are left.
    Smallest neighbours are found by partial aggregation, so hubs do no harm.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "component-edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")) \
                .union(edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("low"))
        above = both.join(low, F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        above = above.distinct()
        low = above.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        below = above.join(low, F.col("a") == F.col("node")).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(below.union(low).distinct(), "component-edges")
