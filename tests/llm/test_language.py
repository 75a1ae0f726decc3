import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairgauge.llm.language import fit, forward_backward, label_texts, predict_languages
from tests.llm.rows import SCHEMA, odd_documents

# Syllables of two languages made up for the tests.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ne"], "bb": ["schr", "ung", "öl", "eit", "pf"]}


def sentence(rng, language, words):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 4])
    scores, moves = rng.normal(size=(8, 2)), rng.normal(size=(2, 2))
    chance, expected = forward_backward(scores, np.array([0, 3, 4]), lengths, moves)
    want, counts = np.zeros((8, 2)), np.zeros((2, 2))
    for start, n in zip((0, 3, 4), lengths):
        paths = list(itertools.product((0, 1), repeat=int(n)))
        weight = np.array([np.exp(sum(scores[start + i, k] for i, k in enumerate(p))
                                  + sum(moves[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        for p, w in zip(paths, weight / weight.sum()):
            for i, k in enumerate(p):
                want[start + i, k] += w
            for a, b in zip(p, p[1:]):
                counts[a, b] += w
    assert np.allclose(chance, want) and np.allclose(expected, counts)


def test_words_of_a_mixed_text():
    rng = random.Random(2)
    model = fit([(k, sentence(rng, k, 40)) for k in SYLLABLES for _ in range(80)])
    assert (np.diag(model.transitions) > model.transitions[[0, 1], [1, 0]]).all()
    mixed = sentence(rng, "aa", 30) + " " + sentence(rng, "bb", 10)
    (language, share), *rest = label_texts([mixed, None, " 12 ! ", sentence(rng, "bb", 1)], model)
    assert language == "aa" and share == pytest.approx(0.75, abs=0.05)
    assert rest == [("und", 0.0), ("und", 0.0), ("bb", pytest.approx(1, abs=0.3))]


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, k, rng.randint(3, 60)), k, None, None) for i, k in enumerate(["aa", "bb"] * 150)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.lang_pred for r in predict_languages(docs, F.col("doc_id") % 2 < 2, 60).collect()}
    assert np.mean([got[r[0]] == r[2] for r in rows]) > 0.98


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = predict_languages(docs, F.col("doc_id") > 5).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in predict_languages(docs, F.lit(False)).collect()} == {"und"}
    assert predict_languages(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
