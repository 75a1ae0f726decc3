import hashlib
import re
from collections import defaultdict

from fairgauge.llm.exact_dedup import directory, exact_duplicates
from tests.llm.rows import SCHEMA, odd_documents


def test_equals_brute_force(spark):
    docs = odd_documents(spark)
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = defaultdict(list)
    for r in docs.collect():
        groups[norm(r.text)].append(r.doc_id)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    got = [tuple(r) for r in exact_duplicates(docs, bucket_keys=10).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_white_space_is_the_ascii_kind_only(spark):
    rows = [(1, "a b", None, None, None), (2, "a\t\x0b\r\n b", None, None, None), (3, "a\xa0b", None, None, None),
            (4, " a b", None, None, None), (5, "a\x1cb", None, None, None)]
    got = {r.doc_id: r.keep_id for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5}


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_directory_splits_until_buckets_fit(spark):
    keys = spark.range(4000).selectExpr("xxhash64(id) AS key")
    cells = directory(keys, bucket_keys=300, bits=8).collect()
    assert len({c.cell for c in cells}) == len(cells) == 256
    assert all(c.cell >> (8 - c.depth) == c.prefix for c in cells)
    held = defaultdict(int)
    where = {c.cell: (c.depth, c.prefix) for c in cells}
    for r in keys.collect():
        held[where[(r.key % (1 << 64)) >> 56]] += 1
    assert max(held.values()) <= 300
    for depth, prefix in held:
        pair = [b for b in held if b[0] >= depth and b[1] >> (b[0] - depth + 1) == prefix >> 1]
        assert sum(held[b] for b in pair) > 300
