"""Mixing sources to target weights by budgets handed down a tree.

The tree's levels are columns such as domain, language and source. A budget of tokens is
split among the children of every node by weight. A child that cannot use its share passes
the rest to its siblings first; only when all of them are full has their parent less room,
which its own siblings then make up for. Each leaf spends its budget on whole passes over
its documents and on a prefix of one more pass, each in an order of its own by seed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fairgauge.llm.common import saved, text_or_empty

CELL_BITS = 12
UNNAMED_SHARE = 0.01
Weights = Mapping[str, Mapping[str, float]]


def path(levels: Sequence[str]) -> Column:
    """The name of a node: its values on all levels, with null apart from every text."""
    return F.to_json(F.struct(*levels)) if levels else F.lit("{}")


def level_weight(level: str, weights: Weights) -> Column:
    """The weight of a value on its level; null where none is given."""
    column = F.lit(None).cast("double")
    for value, weight in weights.get(level, {}).items():
        column = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(column)
    return column


def sibling_weight() -> Column:
    """The ``named`` weight of a node. Siblings without one divide ``UNNAMED_SHARE`` of their parent, or
    all of it where no sibling is named, evenly."""
    siblings = Window.partitionBy("parent")
    together = F.coalesce(F.sum("named").over(siblings) * UNNAMED_SHARE / (1 - UNNAMED_SHARE), F.lit(1.0))
    return F.coalesce("named", together / F.sum(F.col("named").isNull().cast("int")).over(siblings))


def share_out(nodes: DataFrame) -> DataFrame:
    """Split each ``parent_budget`` among siblings by ``weight``, none above its ``room``.

    Siblings are taken in order of room per weight. As long as the fullest would overflow
    at the current rate it gets its room, and the others divide what is left.
    """
    order = Window.partitionBy("parent").orderBy(F.col("room") / F.col("weight"), "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    rate = (F.col("parent_budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    full = nodes.withColumn("rate", rate).withColumn("full", F.col("room") <= F.col("rate") * F.col("weight"))
    final = F.max(F.when(~F.col("full"), F.col("rate"))).over(Window.partitionBy("parent"))
    return full.withColumn("budget", F.when(F.col("full"), F.col("room")).otherwise(final * F.col("weight"))) \
        .drop("rate", "full")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Weights, budget_share: float,
                 max_epochs: int) -> DataFrame:
    """The token budget of every leaf, from its ``tokens`` on hand."""
    weight = F.lit(1.0)
    for level in levels:
        weight = weight * F.coalesce(level_weight(level, weights), F.lit(1.0))
    leaves = leaves.withColumn("room", F.col("tokens").cast("double") * max_epochs).where(weight > 0)
    budgets = leaves.agg((F.sum("tokens") * budget_share).alias("t"), F.sum("room").alias("r")) \
        .select(F.lit("{}").alias("node"), F.least("t", "r").alias("budget"))
    for depth in range(1, len(levels) + 1):
        here = list(levels[:depth])
        nodes = leaves.groupBy(*here).agg(F.sum("room").alias("room")).where("room > 0") \
            .select(path(here[:-1]).alias("parent"), path(here).alias("node"),
                    level_weight(here[-1], weights).alias("named"), "room") \
            .withColumn("weight", sibling_weight()).drop("named")
        above = budgets.select(F.col("node").alias("parent"), F.col("budget").alias("parent_budget"))
        budgets = share_out(nodes.join(above, "parent")).select("node", "budget")
    return budgets.withColumnRenamed("node", "leaf")


def mix(docs: DataFrame, levels: Sequence[str], weights: Weights, budget_share: float = 1.0, max_epochs: int = 4,
        seed: int = 0, id_col: str = "doc_id", text_col: str = "text", tokens: Column | None = None) -> DataFrame:
    """The rows of the mix, each with ``epoch`` (from 0) and ``tokens``.

    The mix holds ``budget_share`` of all tokens on hand, with no document used more than
    ``max_epochs`` times. ``tokens`` counts a row's tokens and defaults to a quarter of its
    UTF-8 bytes, rounded up; null and empty texts have none and go with their leaf's first
    rows. Null level values are leaves of their own. Where ``weights`` names some values of a
    level, all others, null included, get one hundredth together, and more only when the
    named ones are used up. Repeated rows are drawn together or
    not at all; an empty table gives no rows. ``epoch`` and ``tokens`` replace columns of these
    names; all others stay, whatever they are called, but for names that start with ``_``.
    """
    levels = list(levels)
    count = tokens if tokens is not None else F.ceil(F.octet_length(text_or_empty(text_col)) / 4)
    marked = docs.withColumn("tokens", count.cast("long")).withColumn("_leaf", path(levels))
    sizes = saved(marked.select(id_col, *[c for c in levels if c != id_col], "_leaf", "tokens"), "mix-sizes")
    budgets = leaf_budgets(sizes.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), levels, weights,
                           budget_share, max_epochs)
    on_hand = sizes.groupBy(F.col("_leaf").alias("leaf")).agg(F.sum("tokens").alias("on_hand"))
    plan = saved(budgets.join(on_hand, "leaf").select(
        "leaf", F.floor(F.col("budget") / F.col("on_hand") + 1e-9).cast("int").alias("passes"),
        (F.col("budget") % F.col("on_hand")).alias("rest")), "mix-plan")

    # The last pass ends at a point of its random order. Running sums first find the cell of
    # the order that holds the point, then the point itself, so no leaf is sorted in one task.
    def place(row_id: str, passes: str) -> Column:
        return F.xxhash64(F.lit(seed), passes, row_id, "tokens")

    last = sizes.select(F.col("_leaf").alias("leaf"), F.col(id_col).alias("id"), "tokens").join(plan, "leaf") \
        .select("leaf", "rest", "tokens", place("id", "passes").alias("place")) \
        .withColumn("cell", F.shiftright("place", 64 - CELL_BITS))
    cells = last.groupBy("leaf", "cell").agg(F.sum("tokens").alias("held"))
    up_to = Window.partitionBy("leaf").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("start", F.coalesce(F.sum("held").over(up_to), F.lit(0)))
    running = F.sum("tokens").over(Window.partitionBy("leaf", "cell").orderBy("place"))
    ends = last.join(cells, ["leaf", "cell"]).where("start <= rest").withColumn("end", F.col("start") + running) \
        .where("end <= rest").groupBy("leaf").agg(F.max("place").alias("last_place"))
    # Stored, so that Spark knows its size: while the leaves fit a broadcast, no text is shuffled.
    chosen = saved(plan.join(ends, "leaf", "left").select(F.col("leaf").alias("_l"), F.struct("passes", "last_place").alias("_draw")), "mix-draws")

    drawn = marked.join(chosen, F.col("_leaf") == F.col("_l"))
    in_last = place(id_col, "_draw.passes") <= F.col("_draw.last_place")
    times = F.col("_draw.passes") + F.coalesce(in_last.cast("int"), F.lit(0))
    epochs = F.expr("filter(sequence(0, _times), e -> e < _times)")
    return drawn.withColumn("_times", times).withColumn("epoch", F.explode(epochs)) \
        .drop("_leaf", "_l", "_draw", "_times")
