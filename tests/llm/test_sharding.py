import zlib
from collections import defaultdict

from fairgauge.llm.sharding import CELLS, assign_shards, plan_runs
from tests.llm.rows import SCHEMA, odd_documents


def test_balanced_and_gapless(spark):
    docs = odd_documents(spark)
    rows = assign_shards(docs).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == docs.count() and len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    want = sorted((str(r.doc_id), len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode()))
                  for r in docs.collect())
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in rows) == want


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_more_shard_moves_few_rows():
    counts = {cell: 5 + cell % 3 for cell in range(0, CELLS, 3)}

    def homes(shards):
        where = {}
        for cell, start, end, shard, _ in plan_runs(counts, shards, 128):
            where.update({(cell, rank): shard for rank in range(start, end)})
        return where

    before, after = homes(8), homes(9)
    assert len(before) == sum(counts.values())
    moved = sum(before[k] != after[k] for k in before) / len(before)
    assert 1 / 9 <= moved < 0.45


def test_one_full_cell_overflows_clockwise():
    runs = plan_runs({7: 800, 900: 4}, 8, 16)
    sizes = defaultdict(int)
    for _, start, end, shard, _ in runs:
        sizes[shard] += end - start
    assert sorted(sizes.values()) == [100] * 4 + [101] * 4
