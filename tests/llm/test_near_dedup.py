import random

import numpy as np
import pytest

from fairgauge.llm import near_dedup
from fairgauge.llm.components import connected_components
from fairgauge.llm.near_dedup import near_duplicates, shingle_set, similarity_sketch
from tests.llm.rows import SCHEMA, made_up_text, odd_documents


def brute(docs, percent, size):
    """Components over all pairs of shingle sets."""
    sets = {}
    for r in docs:
        words = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if c == high else c for i, c in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in ids}


def altered(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(["one", "two", "six", "ten"]) + str(rng.randrange(99))
    return " ".join(words)


@pytest.mark.parametrize("percent,size,block", [(85, 3, 2_000_000), (80, 5, 3_000)])
def test_equals_all_pairs(spark, monkeypatch, percent, size, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    rng = random.Random(7)
    base = made_up_text(rng, 150)
    family = [(2000 + i, altered(rng, base, i % 9), None, None, None) for i in range(90)]
    short = [(3000 + i, t, None, None, None) for i, t in enumerate(["A b", "a  B", "a b c", "a", "b a"])]
    docs = odd_documents(spark).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]) \
        .union(spark.createDataFrame(family + short, SCHEMA))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_duplicates(docs, percent, size).collect()}
    assert got == brute(docs.collect(), percent, size)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketch_agreement_estimates_similarity():
    rng = np.random.default_rng(1)
    for n in (3, 40, 2000):
        got = []
        for _ in range(60):
            items = rng.integers(0, 2**63, 2 * n, dtype=np.uint64)
            a, b = similarity_sketch(items[:int(1.5 * n)], 120), similarity_sketch(items[n // 2:], 120)
            got.append((a == b).mean())
        union = 2 * n
        assert np.mean(got) == pytest.approx((int(1.5 * n) - n // 2) / union, abs=0.04)


def test_shingles_of_short_texts():
    assert len(shingle_set("", 3)) == 0 and len(shingle_set("a b", 3)) == 1 == len(shingle_set("a", 3))
    assert (shingle_set("A b C d", 3) == shingle_set("a\tB c\nd", 3)).all() and len(shingle_set("a b c d", 3)) == 2


def test_components_of_chains_and_stars(spark):
    chain = [(i + 1, i) for i in range(100, 140)] + [(5, 900), (7, 5), (7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {900: 5, 7: 5, 5: 5}
