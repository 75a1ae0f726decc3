import random
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings, strategies as st

from fairgauge.llm import collocations as mining
from tests.llm.rows import SCHEMA, odd_documents


def brute_force(rows, min_count, top, longest=5):
    n, f = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        held = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inside = {q[i:j] for q, a in held.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and counts[q[i:j]] == a}
        rows = []
        for p, a in held.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                            for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=60), st.integers(2, 5))
def test_intervals_count_all_phrases(ids, depth):
    ids = [*ids, 0]
    found = {tuple(p): c for phrases, n in mining.intervals(mining.transform(np.array(ids), depth), depth)
             for p, c in zip(phrases.tolist(), n.tolist())}
    windows = (tuple(ids[i:i + k]) for k in range(2, depth + 1) for i in range(len(ids) - k + 1))
    assert found == Counter(w for w in windows if 0 not in w)


def test_equals_brute_force_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(mining, "SHARD_BYTES", 3000)
    rng = random.Random(1)
    words = ["New", "york", "of", "the", "a", "\x1cé", "x\x00", "état", "zum", "b\x85c", "U.S", "the", "the"]
    phrase = ["in the city of new york today", "one two three", "ab cd"]
    rows = [(i, " ".join(rng.choice(words + phrase) + rng.choice(["", "", "", ",", "\t", "\n", "!"]) for _ in range(rng.randint(0, 90))),
             rng.choice(["en", "en", "fr", None, "und"]), "s", 1) for i in range(300)]
    rows += [(900, None, "en", None, None), (901, "", None, None, None), (902, "ab cd " * 4000, "en", None, None), *rows[:3]]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("source", "words").withColumnRenamed("n_chars", "shard").repartition(4)
    got = mining.collocations(docs, top=40, min_count=12)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force([(r[2], r[1]) for r in rows], 12, 40)


def test_each_word_is_sent_once_and_each_pair_to_one_bucket(spark, monkeypatch):
    monkeypatch.setattr(mining, "SHARD_BYTES", 500)
    rng = random.Random(2)
    texts = [[rng.choice("abcdefgh") for _ in range(50)] for _ in range(60)]
    docs = spark.createDataFrame([("en", " ".join(t).encode()) for t in texts], "lang string, text binary").repartition(3)
    parts = mining.saved(mining.shards(docs), "text-shards")
    assert parts.count() > 5
    sent, buckets = Counter(), defaultdict(set)
    for row in mining.windows(parts, mining.frequent_words(parts, 4, 2), 4, 5).collect():
        for window in mining.unpacked(bytes(row.ids)).reshape(5, -1).T.tolist():
            sent[tuple(window[:2])] += 1
            buckets[tuple(window[:2])].add(row.bucket)
    assert sorted(sent.values()) == sorted(Counter(p for t in texts for p in zip(t, t[1:])).values())
    assert all(len(b) == 1 for b in buckets.values()) and len(set.union(*buckets.values())) > 1


def test_tables_without_frequent_phrases(spark):
    assert mining.collocations(odd_documents(spark)).count() == 0
    assert mining.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
