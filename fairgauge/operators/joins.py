"""Joins of a large table with a small one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that is broadcast to every task.
BROADCAST_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only after checking its size.

    ``small`` is counted first (it should be an aggregate, cheap to compute and
    worth caching). Within ``max_rows`` rows it is broadcast, so the large side is
    not shuffled and a hot key cannot overload one task. Beyond that the join is
    left to the planner, whose adaptive execution splits skewed partitions.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), list(on), how)
    return big.join(small, list(on), how)
