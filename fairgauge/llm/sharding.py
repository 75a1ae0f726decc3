"""Dealing rows into shards on a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring. A row hashes to a point of the ring and
belongs to the next node clockwise; once that node's shard is full, the row goes on
clockwise to the first shard with room. Capacities add up to the number of rows, so
shard sizes differ by one row at most, and most rows stay at home when shards change.

The ring is cut into a fixed number of cells. Only the row count of each cell reaches
the driver, where the overflow is planned in whole runs of rows; the rows themselves are
numbered inside their cells, in parallel.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fairgauge.llm.common import saved, text_or_empty

CELL_BITS = 14
CELLS = 1 << CELL_BITS

Run = tuple[int, int, int, int, int]  # cell, first rank, end rank, shard, first slot


def ring_owners(shards: int, virtual_nodes: int) -> list[int]:
    """The shard that owns each cell: that of the next virtual node clockwise."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            nodes.setdefault(zlib.crc32(f"shard {shard} node {node}".encode()) % CELLS, shard)
    owner = nodes[min(nodes)]
    owners = [0] * CELLS
    for cell in reversed(range(CELLS)):
        owner = nodes.get(cell, owner)
        owners[cell] = owner
    return owners


def plan_runs(counts: Mapping[int, int], shards: int, virtual_nodes: int) -> list[Run]:
    """Split every cell's rows into runs, each with its shard and first slot there."""
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    taken: dict[int, int] = defaultdict(int)
    owners = ring_owners(shards, virtual_nodes)
    runs: list[Run] = []

    def place(cell: int, shard: int) -> None:
        n = min(counts[cell] - taken[cell], room[shard] - filled[shard])
        if n > 0:
            runs.append((cell, taken[cell], taken[cell] + n, shard, filled[shard]))
            taken[cell] += n
            filled[shard] += n

    for cell in sorted(counts):
        place(cell, owners[cell])
    for cell in sorted(counts):
        step = cell
        while taken[cell] < counts[cell]:
            step = (step + 1) % CELLS
            place(cell, owners[step])
    return runs


def assign_shards(docs: DataFrame, shards: int = 8, virtual_nodes: int = 128, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``size`` (UTF-8 bytes and one more), ``text_crc32``, ``shard`` and ``slot``.

    Slots count from 0 without gaps in each shard. A null text has no bytes. Repeated rows
    and null ids are rows like any other; an empty table gives no rows.
    """
    text = text_or_empty(text_col)
    sized = docs.select(F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    point = F.xxhash64(id_col, "size", "text_crc32")
    sized = saved(sized.withColumn("_point", point)
                  .withColumn("_cell", F.shiftrightunsigned("_point", 64 - CELL_BITS).cast("int")), "ring-rows")
    counts = {r["_cell"]: r["count"] for r in sized.groupBy("_cell").count().collect()}
    runs = docs.sparkSession.createDataFrame(
        plan_runs(counts, shards, virtual_nodes), "_cell int, _from long, _to long, shard int, _slot long")
    order = Window.partitionBy("_cell").orderBy("_point", id_col, "size", "text_crc32")
    ranked = sized.withColumn("_rank", F.row_number().over(order).cast("long") - 1)
    inside = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    # One run per cell and a few more for the overflow: the plan never grows with the rows.
    return ranked.join(F.broadcast(runs.withColumnRenamed("_cell", "_run_cell")),
                       (F.col("_cell") == F.col("_run_cell")) & inside) \
        .select(id_col, "size", "text_crc32", "shard", (F.col("_slot") + F.col("_rank") - F.col("_from")).alias("slot"))
