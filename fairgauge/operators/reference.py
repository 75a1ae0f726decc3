"""Choice of each attribute's reference group, as windows over the group table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairgauge.functions.rates import RATE_NAMES
from fairgauge.operators.counts import ORDER
from fairgauge.operators.metrics import scope

METHODS = ("majority", "minority", "custom", "best_performance")

# Fields of the reference row that later steps read.
REF_FIELDS = ["attribute_value", "group_size", "tp", "fp", "tn", "fn", "pp", "pn", *RATE_NAMES]


def _ref_struct(df: DataFrame) -> Column:
    return F.struct(*[F.col(f) for f in REF_FIELDS if f in df.columns])


def _value_order() -> list[Column]:
    # Ties break on the value's natural order: as a number for numeric columns, else as text.
    return [F.col(ORDER), F.col("attribute_value")]


def majority_order() -> Column:
    return F.struct(-F.col("group_size"), *_value_order())


def minority_order() -> Column:
    return F.struct(F.col("group_size"), *_value_order())


def custom_order(choices: Mapping[str, str]) -> Column:
    """Chosen value first; attributes without a choice fall back to the largest group."""
    chosen = _choice(choices)
    is_chosen = F.coalesce(F.col("attribute_value") == chosen, F.lit(False))
    return F.struct(~is_chosen, -F.col("group_size"), *_value_order())


def best_order(metric: str) -> Column:
    """Lowest non-null value of ``metric``; when all are null, the largest group."""
    m = F.col(metric)
    return F.struct(m.isNull(), F.when(m.isNull(), -F.col("group_size").cast("double")).otherwise(m),
                    *_value_order())


def min_metric_order(metric: str) -> Column:
    """Lowest non-null value of ``metric``; when all are null, the smallest value."""
    m = F.col(metric)
    return F.struct(m.isNull(), m, *_value_order())


def _choice(choices: Mapping[str, str]) -> Column:
    if not choices:
        return F.lit(None).cast("string")
    pairs = []
    for attribute, value in choices.items():
        pairs += [F.lit(str(attribute)), F.lit(None if value is None else str(value))]
    return F.element_at(F.create_map(*pairs), F.col("attribute_name"))


def ordering(method: str, choices: Mapping[str, str] | None = None, performance_metric: str = "fpr") -> Column:
    if method == "majority":
        return majority_order()
    if method == "minority":
        return minority_order()
    if method == "custom":
        return custom_order(choices or {})
    if method == "best_performance":
        return best_order(performance_metric)
    raise ValueError(f"unknown reference method {method!r}; expected one of {METHODS}")


def with_reference(groups: DataFrame, keys: Sequence[str], order: Column, name: str = "_ref") -> DataFrame:
    """Attach the reference row of each attribute as a struct column ``name``."""
    w = Window.partitionBy(*scope(keys))
    return groups.withColumn(name, F.min_by(_ref_struct(groups), order).over(w))


def reference_table(groups: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per key and attribute: the reference row's fields."""
    return groups.groupBy(*scope(keys)).agg(F.min_by(_ref_struct(groups), order).alias("_ref"))


def unknown_choices(groups: DataFrame, keys: Sequence[str], choices: Mapping[str, str]) -> DataFrame:
    """Per key, the chosen (attribute, value) pairs that name no existing group.

    Values are compared as text. Keys without any group of a chosen attribute are
    reported too.
    """
    if not choices:
        return groups.select(*keys, F.lit(None).cast("string").alias("attribute_name"),
                             F.lit(None).cast("string").alias("ref_value")).limit(0)
    chosen = groups.select(*keys).distinct().select(
        *keys, F.explode(F.map_entries(F.create_map(*[x for a, v in choices.items()
                                                      for x in (F.lit(str(a)), F.lit(str(v)))]))).alias("c")
    ).select(*keys, F.col("c.key").alias("attribute_name"), F.col("c.value").alias("ref_value"))
    present = groups.select(*keys, "attribute_name", F.col("attribute_value").alias("ref_value"))
    return chosen.join(present, [*keys, "attribute_name", "ref_value"], "left_anti")
