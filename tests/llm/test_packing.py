import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairgauge.llm.packing import combinations, load_encoding, non_negative_least_squares, pack, plan_windows
from tests.llm.rows import SCHEMA, odd_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenizer():
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(PATH)
    t.encode_special_tokens = True
    return t


def test_ids_equal_those_of_the_tokenizer_file():
    texts = ["", " ", "Don't  stop\n\n  now\t!", "é ñ 漢字 🙂🙂 ½ x²", "<|endoftext|> a", "a" * 700, "1234567 \xa0 x", "\r\n \n"]
    want = [e.ids for e in tokenizer().encode_batch(texts, add_special_tokens=False)]
    encoding = load_encoding(PATH)
    assert [encoding.encode_ordinary(t) for t in texts] == want


@pytest.mark.parametrize("window", [64, 2048])
def test_pieces_rebuild_every_document(spark, window):
    docs = odd_documents(spark).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    pieces = pack(docs, PATH, window=window).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    t = tokenizer()
    assert by_doc.keys() == texts.keys()
    for doc, parts in by_doc.items():
        ids = t.encode(texts[doc], add_special_tokens=False).ids + [1]
        parts.sort(key=lambda p: p.start)
        assert [p.start for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        assert b"".join(bytes(p.ids) for p in parts) == np.array(ids, "<u4").tobytes()
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        assert sum(p.length for p in parts) <= window


def test_payload_replaces_the_ids(spark):
    docs = spark.createDataFrame([(1, "one two", None, None, None)], SCHEMA)
    row = pack(docs, PATH, payload=F.crc32).first()
    ids = tokenizer().encode("one two", add_special_tokens=False).ids + [1]
    assert row.payload == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], SCHEMA), PATH).count() == 0


def test_least_squares_meets_its_optimality_conditions():
    rng = np.random.default_rng(1)
    a, b = rng.random((12, 30)), rng.normal(size=12)
    x = non_negative_least_squares(a, b)
    slope = a.T @ (b - a @ x)
    assert (x >= 0).all() and (slope < 1e-6).all() and np.abs(slope[x > 0]).max(initial=0) < 1e-6
    exact = combinations(16)
    counts = np.zeros(exact.shape[1])
    counts[[3, 9]] = 5, 7
    assert np.allclose(exact @ non_negative_least_squares(exact, exact @ counts), exact @ counts, atol=1e-6)


@pytest.mark.parametrize("case", ["mixed", "only just over half", "short"])
def test_plan_uses_every_tail_once_with_little_padding(case):
    rng = np.random.default_rng(2)
    histogram = np.zeros(257, np.int64)
    sizes = {"mixed": np.minimum(255, rng.geometric(1 / 60, 90_000)), "short": rng.integers(1, 9, 90_000),
             "only just over half": rng.integers(130, 160, 90_000)}[case]
    np.add.at(histogram, sizes, 1)
    runs, windows = plan_windows(histogram)
    used = np.zeros(257, np.int64)
    for size, start, end, *_ in sorted(runs):
        assert start == used[size]
        used[size] = end
    assert (used == histogram).all()
    assert (histogram @ np.arange(257)) / (windows * 256) > 0.985
