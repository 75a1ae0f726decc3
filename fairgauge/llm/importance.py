"""Drawing documents that resemble a target set, by importance weights from bit planes.

A text's features are its words and its pairs of neighbouring words, hashed into buckets.
Every bucket has a gain: how much commoner it is in the target than in all documents, on a
log scale. A document's weight is the mean gain of its features. It comes out exactly, in
whole numbers: the document's counts are cut into bit planes with one bit per bucket, so are the
gains (in two's complement), and each pair of planes adds its common bits times a power of two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fairgauge.llm.common import saved, text_or_empty

# Lower-cases A-Z and blanks every ASCII character that is neither a letter nor a digit.
PLAIN = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def feature_buckets(text: bytes, buckets: int) -> np.ndarray:
    """The bucket of every word and every pair of neighbours, repeats included."""
    words = text.translate(PLAIN).split()
    single = list(map(crc32, words))
    pairs = map(crc32, [b" " + w for w in words[1:]], single)
    return np.fromiter([*single, *pairs], np.int64) % buckets


def bit_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """One row per binary digit, lowest first, with one bit per number; padded to whole 64-bit words."""
    padded = np.pad(numbers, (0, -len(numbers) % 64))
    return np.packbits(padded >> np.arange(planes)[:, None] & 1, axis=1).view(np.uint64)


def weigh(features: np.ndarray, gain_planes: np.ndarray, buckets: int) -> int:
    """The sum of the features' gains; the last gain plane holds the signs."""
    counts = np.bincount(features, minlength=buckets)
    planes = bit_planes(counts, int(counts.max()).bit_length())
    common = np.bitwise_count(planes[:, None] & gain_planes).sum(axis=2, dtype=np.int64)
    worth = 1 << np.arange(len(gain_planes))
    worth[-1] *= -1
    return int((1 << np.arange(len(planes))) @ common @ worth)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features all texts have in every bucket. Each task sends one row per bucket at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py(), buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())])


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``n_words``, ``n_features`` and ``weight`` beside the ``id`` of every document."""
    buckets = len(gains)
    gain_planes = bit_planes(gains, int(np.abs(gains).max()).bit_length() + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [], []
            for text in batch.column(1):
                features = feature_buckets(text.as_py(), buckets)
                sizes.append(len(features))
                weights.append(weigh(features, gain_planes, buckets) // len(features) if len(features) else 0)
            size = np.array(sizes, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((size + 1) // 2), pa.array(size),
                                              pa.array(weights, pa.int64())], names=["id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, min_words: int = 20,
             buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_features``, ``weight``, ``score`` and ``rank`` (null where not drawn).

    Of the documents with ``min_words`` words or more, ``percent`` in a hundred are drawn without
    replacement, with odds that grow with their weight: the score adds to the weight a random
    number (Gumbel noise) that only the seed and the id decide, and the highest scores win.
    Ties go to the smaller id.

    Null texts, in ``target`` too, are empty: no features and weight 0. A null id gets the same noise
    as an empty one. Rows repeated whole count one by one and score alike. An empty target gives
    gains from the documents alone; an empty table gives no rows. Other columns are not read.
    """
    def texts(df: DataFrame) -> DataFrame:
        return df.select(text_or_empty(text_col).cast("binary").alias("text"))

    gains = bucket_gains(bucket_counts(texts(docs), buckets), bucket_counts(texts(target), buckets))
    source = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).cast("binary").alias("text"))
    noise = f"""floor(-1000D * ln(-ln((cast(conv(substr(sha2(concat('{seed}:',
        coalesce(cast(id AS string), '')), 256), 1, 8), 16, 10) AS double) + 0.5D) / 4294967296D)))"""
    scored = saved(weighed(source, gains).withColumn("score", F.col("weight") + F.expr(noise)), "importance-scores")

    # Gains and noise bound the whole-numbered scores: some 100,000 values, however many rows there are.
    levels = scored.where(F.col("n_words") >= min_words).groupBy("score").agg(F.count("*").alias("n"))
    order = Window.orderBy(F.desc("score"))
    levels = levels.select("score", (F.sum("n").over(order) - F.col("n")).alias("before"),
                           F.floor(percent * F.sum("n").over(Window.partitionBy()) / 100).alias("quota"))
    placed = scored.join(F.broadcast(levels), "score", "left") \
        .withColumn("candidate", F.expr(f"coalesce(n_words >= {min_words} AND before < quota, false)"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    drawn = placed.where("candidate").withColumn("rank", place).withColumn("rank", F.expr("IF(rank <= quota, rank, NULL)"))
    rest = placed.where("NOT candidate").withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
