import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fairgauge.llm.language_model import CLASSES, END, WordModel, block_scores, dealt_words, features, score_texts, shard_scores
from tests.llm.rows import SCHEMA, odd_documents


def test_base_score_equals_brute_force(spark):
    docs = odd_documents(spark)
    rows = docs.collect()
    words = lambda r: [*(r.text or "").encode().lower().split(), None]
    counts = Counter(w for r in rows if r.doc_id is None or r.doc_id % 5 != 1 for w in words(r))
    total = sum(counts.values())
    want = [(str(r.doc_id), r.doc_id is not None and r.doc_id % 5 == 1, len(words(r)), sum(w in counts for w in words(r)),
             sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words(r))) for r in rows]
    got = score_texts(docs, F.col("doc_id") % 5 == 1, frequent_words=50).collect()
    assert {r.train_tokens for r in got} == {total} and all(r.score < 0 for r in got)
    got = sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.base_score) for r in got)
    for a, b in zip(got, sorted(want), strict=True):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4])


def test_held_out_texts_are_likelier_than_under_the_base(spark):
    rng = random.Random(4)
    follow = {w: rng.sample(["sun", "moon", "rain", "snow", "wind", "fog", "hail", "ice"], 2)
              for w in ["sun", "moon", "rain", "snow", "wind", "fog", "hail", "ice"]}

    def text():
        out = ["sun"]
        for _ in range(80):
            out.append(rng.choice(follow[out[-1]]) if rng.random() < 0.95 else "w" + str(rng.randrange(10**6)))
            if out[-1] not in follow:
                out.append("sun")
        return " ".join(out)

    docs = spark.createDataFrame([(i, text(), None, None, None) for i in range(600)], SCHEMA).repartition(2)
    rows = [r for r in score_texts(docs, F.col("doc_id") % 5 == 1, 8, passes=12).collect() if r.held_out]
    assert sum(r.score for r in rows) > 0.85 * sum(r.base_score for r in rows)


def test_nothing_to_learn_from(spark):
    docs = odd_documents(spark)
    rows = score_texts(docs, F.lit(True)).collect()
    assert len(rows) == docs.count() and {(r.base_score, r.score, r.n_known) for r in rows} == {(None, None, 0)}
    assert score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_context_lowers_the_surprise_of_held_out_texts(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    docs = spark.createDataFrame([(i, " ".join(words[k] + " " + words[k - 1] for k in rng.choices(range(40), k=60)),
                                   None, None, None) for i in range(400)], SCHEMA)
    blind, seeing = ({r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 5 == 1, passes=p).collect() if r.held_out}
                     for p in (0, 4))
    assert sum(seeing.values()) > 0.85 * sum(blind.values())


def test_equal_texts_are_scored_alike_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr("fairgauge.llm.language_model.SHARD_WORDS", 500)
    rng = random.Random(6)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(60))) for _ in range(40)]
    docs = spark.createDataFrame([(i, texts[i % 40], None, None, None) for i in range(400)], SCHEMA).repartition(7)
    rows = score_texts(docs, F.col("doc_id") % 5 == 1, 5).collect()
    by_text = {}
    for r in rows:
        by_text.setdefault(r.doc_id % 40, []).append(r.score)
    assert len(rows) == 400
    for scores in by_text.values():
        assert scores == pytest.approx([scores[0]] * 10)


def test_events_hold_every_word_once():
    model = WordModel(np.array([END, 7]), np.array([3, 9]), np.array([0, 1]), np.zeros(2), np.zeros(CLASSES))
    batches = pa.RecordBatch.from_pylist([{"text": "a b a", "held_out": False}, {"text": "", "held_out": True},
                                          {"text": "a b a", "held_out": False}])
    rows = [r for b in dealt_words(model, 4, 0.5)(iter([batches])) for r in b.to_pylist()]
    assert sum(len(r["events"]) for r in rows) == sum(sum(r["lengths"]) for r in rows) == 5
    assert {t for r in rows for t in r["times"]} == {0, 2}
    assert len({r["shard"] for r in rows}) == len(rows)
    # The same words in the same place have the same contexts, whatever text stands before.
    a, b = np.array([7, 5, 7, END]), np.array([7] * 50 + [END])
    one, two = features(np.concatenate([a, b])), features(np.concatenate([b, a]))
    assert one[:4].tolist() == two[-4:].tolist()


def test_many_shards_send_back_ten_bytes_a_word_at_most():
    rng = random.Random(7)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(50)) for _ in range(200)]
    model = WordModel(np.array([END]), np.array([200]), np.array([0]), np.zeros(1), np.zeros(CLASSES))
    batch = pa.RecordBatch.from_pylist([{"text": t, "held_out": False} for t in texts])
    score = shard_scores(np.zeros(CLASSES, np.float32), 0)
    for shards in (1, 300):
        dealt = pa.Table.from_batches(dealt_words(model, shards, 1.0)(iter([batch])))
        found = pa.concat_tables(score(dealt.slice(i, 1)) for i in range(len(dealt)))
        assert len(found) == len(dealt) <= shards
        assert found.select(["texts", "chances"]).nbytes <= 10 * 200 * 51 + 8 * (shards + len(found))
        # Without training all classes are alike, so each of a text's 51 words has the same chance.
        assert block_scores(found)["chance"].to_pylist() == pytest.approx([51 * math.log10(1 / CLASSES)] * 200)
    with pytest.raises(RuntimeError, match="order of the texts"):
        block_scores(found.slice(1))
