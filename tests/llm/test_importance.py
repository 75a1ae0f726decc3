import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
from hypothesis import given, settings, strategies as st

from fairgauge.llm.importance import bit_planes, resample, weigh
from tests.llm.rows import SCHEMA, odd_documents


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])], len(words)


def brute_force(docs, target, percent=25):
    s, t = (Counter(crc32(f.encode()) % 10_000 for text in texts for f in features(text)[0])
            for texts in ([d.text for d in docs], target))
    s_all, t_all = s.total() + 10_000, t.total() + 10_000
    rows = []
    for d in docs:
        found, words = features(d.text)
        buckets = [crc32(f.encode()) % 10_000 for f in found]
        gains = [math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"7:{'' if d.doc_id is None else d.doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((d.doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words))
    fit = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0]))
    ranks = {}
    for place, r in enumerate(fit[:percent * len(fit) // 100], 1):
        ranks.setdefault(r[:4], []).append(place)
    return [(*r[:4], ranks[r[:4]].pop(0) if ranks.get(r[:4]) else None) for r in rows if r[0] is not None]


@settings(deadline=None, max_examples=100)
@given(st.lists(st.integers(0, 99), min_size=1, max_size=300), st.lists(st.integers(-5000, 5000), min_size=100, max_size=100))
def test_planes_add_up_to_the_plain_sum(found, gains):
    planes = bit_planes(np.array(gains), max(map(abs, gains)).bit_length() + 1)
    assert weigh(np.array(found), planes, 100) == sum(gains[b] for b in found)


def test_equals_brute_force_on_odd_rows(spark):
    docs = odd_documents(spark).withColumnRenamed("n_chars", "score").withColumnRenamed("source", "rank")
    target = [r.text for r in docs.limit(12).collect()] + [None, "", "Ünïcode WORDS\x00here_and-there 42"]
    got = resample(docs, spark.createDataFrame([(x, 1) for x in target], "text string, id int"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == docs.count()
    expected = brute_force(docs.collect(), target)
    assert Counter(r for r in rows if r[0] is not None) == Counter(expected)


def test_empty_tables(spark):
    docs, none = odd_documents(spark), spark.createDataFrame([], SCHEMA)
    assert resample(none, docs).count() == 0
    assert resample(docs, none).count() == docs.count()
