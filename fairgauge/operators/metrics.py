"""The twelve per-group rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairgauge.functions.rates import RATE_NAMES, own_rates, ratio


def scope(keys: Sequence[str]) -> list[str]:
    """The partition of one attribute's groups: the keys plus the attribute name."""
    return [*keys, "attribute_name"]


def add_rates(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Append accuracy, tpr, tnr, for, fdr, fpr, fnr, npv, precision, ppr, pprev and prev.

    ``ppr`` is the group's share of its attribute's predicted positives; the
    attribute total comes from a window over the small group table.
    """
    rates = own_rates()
    rates["ppr"] = ratio(F.col("pp"), F.sum("pp").over(Window.partitionBy(*scope(keys))))
    return counts.select("*", *[rates[name].alias(name) for name in RATE_NAMES])
