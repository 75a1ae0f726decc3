"""Formatting preference pairs for training on chosen and rejected conversations.

Both conversations of a pair open with the same turns. That longest common prefix is
rendered once, as the prompt; what follows is rendered as two completions, with a mask
that marks the assistant's words as the ones to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendered(turns: Column) -> Column:
    """Turns as text: a role line, the words, and an end mark for each."""
    return F.array_join(F.transform(turns, lambda t: segment(t)), "")


def segment(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("<|end|>\n"))


def masked(turns: Column) -> Column:
    """The completion's pieces in order, each with ``learn``: 1 for the assistant's words and end mark, else 0."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit("<|"), t["role"], F.lit("|>\n")).alias("text"), F.lit(0).alias("learn")),
        F.struct(F.concat(t["text"], F.lit("<|end|>\n")).alias("text"),
                 (t["role"] == "assistant").cast("int").alias("learn")))))


def format_preferences(turns: DataFrame, pair_col: str = "pair_id") -> DataFrame:
    """One row per pair: ``prompt``, both completions as text and as masked pieces, and turn counts.

    ``turns`` has ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``. Null texts
    are empty and null roles are ``user``. Of rows that repeat a turn the smallest text
    counts, so reloaded rows change nothing. A pair that lacks a side has an empty prompt and
    one empty completion; equal conversations have two empty completions. Rows without a
    pair, side or turn number belong to no conversation and are left out.
    """
    known = turns.where(F.col(pair_col).isNotNull() & F.col("turn").isNotNull()
                        & F.col("side").isin("chosen", "rejected"))
    once = known.groupBy(pair_col, "side", "turn").agg(F.min(F.struct(
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("user")).alias("role"))).alias("t"))
    item = F.struct("turn", "t.role", "t.text")

    def side(name: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("side") == name, item))).alias(name)

    pairs = once.groupBy(pair_col).agg(side("chosen"), side("rejected"))
    same = "transform(arrays_zip(chosen, rejected), p -> p.chosen <=> p.rejected)"
    pairs = pairs.withColumn("n_common", F.expr(f"coalesce(nullif(array_position({same}, false), 0) - 1, size(chosen))"))
    rest = {name: F.slice(name, F.col("n_common").cast("int") + 1, F.size(name)) for name in ("chosen", "rejected")}
    return pairs.select(
        pair_col, F.col("n_common").cast("long").alias("prompt_turns"),
        rendered(F.slice("chosen", 1, F.greatest(F.col("n_common").cast("int"), F.lit(0)))).alias("prompt"),
        rendered(rest["chosen"]).alias("chosen"), rendered(rest["rejected"]).alias("rejected"),
        masked(rest["chosen"]).alias("chosen_pieces"), masked(rest["rejected"]).alias("rejected_pieces"))
