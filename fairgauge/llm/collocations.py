"""Mining phrases whose words belong together, with FM-indexes of text dealt by word pairs.

Texts are read in shards of bounded size. Every word that has a next one then goes, with the
few words after it, to the bucket of these two words. So all occurrences of a phrase meet in one
bucket, each word is sent once, and only phrases that are frequent in all texts leave a bucket.

A bucket's index is the Burrows-Wheeler transform of its word numbers, sorted only as deep as
the longest phrase. All phrases of m words are intervals of that order; the words that precede
an interval extend its phrase to the left, and its parts extend it to the right, so each step
counts all phrases that are one word longer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fairgauge.llm.common import saved, text_or_empty

SHARD_BYTES = 4 << 20
BUCKET_WORDS = 2 << 20
INDEXED = 1 << 18  # windows in one index, unless a single pair has more
BREAK = b"\xff"  # ends a piece; no UTF-8 text holds this byte
# Lower-cases A-Z, ends pieces at punctuation and line ends, and blanks tabs.
PLAIN = bytes(0xFF if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def numbered(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words and the texts as word numbers; number 0 ends a piece."""
    numbers = defaultdict(count().__next__)
    numbers[BREAK]
    words = BREAK.join([*texts, b""]).translate(PLAIN).replace(BREAK, b" \xff ").split(b" ")
    ids = np.fromiter(map(numbers.__getitem__, filter(None, words)), np.int32)
    return list(numbers), ids


def packed(ids: np.ndarray) -> bytes:
    """Word numbers with their low bytes first, then the higher ones, which are mostly 0 and compress well."""
    return ids.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()


def shards(docs: DataFrame) -> DataFrame:
    """One row per ``shard``: its ``lang``, its distinct ``words`` with their ``counts``, and its texts as packed ``ids``."""
    def rows(held: dict[str, list[bytes]], shard: int) -> pa.RecordBatch:
        columns: list[list] = [[], [], [], [], []]
        for shard, (lang, texts) in enumerate(held.items(), shard):
            words, ids = numbered(texts)
            counts = np.bincount(ids, minlength=len(words))
            row = (shard, lang, pa.array(words[1:], pa.binary()).cast(pa.string()), counts[1:], packed(ids))
            for column, value in zip(columns, row):
                column.append(value)
        kinds = (pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["shard", "lang", "words", "counts", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = TaskContext.get().partitionId() << 32, 0
        held: dict[str, list[bytes]] = defaultdict(list)
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                held[lang.as_py()].append(text.as_py())
                size += len(held[lang.as_py()][-1])
                if size >= SHARD_BYTES:
                    yield rows(held, shard)
                    shard, size = shard + len(held), 0
                    held.clear()
        if held:
            yield rows(held, shard)

    return docs.mapInArrow(run, "shard long, lang string, words array<string>, counts array<long>, ids binary")


def transform(ids: np.ndarray, depth: int) -> np.ndarray:
    """The Burrows-Wheeler transform of ``ids``, whose rows are sorted by their first ``depth`` words."""
    return ids[np.lexsort([np.roll(ids, -k) for k in reversed(range(depth))]) - 1]


def intervals(bwt: np.ndarray, depth: int, leading: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All phrases of two to ``depth`` words: their words, one row each, and how often each occurs.

    With ``leading``, only occurrences at the start of a piece count: those that a 0 precedes.
    """
    counted = (bwt == 0 if leading else np.ones(len(bwt), bool)).astype(np.int64)
    rest = np.argsort(bwt, kind="stable")  # the row that starts one word later
    first = bwt[rest]
    label, whole = first, first > 0
    for length in range(2, depth + 1):
        # A row's phrase is its first word before the phrase of the row that starts one word later.
        after = label[rest]
        starts = np.append(True, (first[1:] != first[:-1]) | (after[1:] != after[:-1]))
        label, whole = np.cumsum(starts), (first > 0) & whole[rest]
        at = np.flatnonzero(starts)
        n = np.add.reduceat(counted, at)[whole[at]]
        at = at[whole[at]]
        words = []
        for _ in range(length):
            words.append(first[at])
            at = rest[at]
        yield np.array(words).T, n


def frequent_words(parts: DataFrame, groups: int, min_count: int) -> DataFrame:
    """Where each ``shard`` has the words that occur ``min_count`` times or more in their ``lang``, ``f`` times, and their ``number``.

    Words are dealt into ``groups`` that number their own in turn, so one shuffle both counts and numbers them.
    """
    held = parts.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")) \
        .select("shard", "lang", (F.col("at") + 1).alias("at"), F.col("w.words").alias("phrase"), F.col("w.counts").alias("n")) \
        .withColumn("group", F.pmod(F.hash("lang", "phrase"), F.lit(groups)))
    f = F.sum("n").over(Window.partitionBy("group", "lang", "phrase"))
    rank = F.dense_rank().over(Window.partitionBy("group").orderBy("lang", "phrase"))
    return saved(held.withColumn("f", f).where(F.col("f") >= min_count)
                 .withColumn("number", (rank - 1) * groups + F.col("group") + 1).drop("group", "n"), "frequent-words")


def windows(parts: DataFrame, places: DataFrame, buckets: int, max_words: int) -> DataFrame:
    """Every frequent word before another one, with up to ``max_words`` words from it on, in the ``bucket`` of these two.

    Rare words end a window. A row holds all windows that a shard has for a bucket, as packed numbers, column by column.
    """
    def run(shard: pa.Table, known: pa.Table) -> pa.Table:
        held, blocks, lang = np.zeros(0, np.int64), [], None
        if shard.num_rows and known.num_rows:
            lang, ids = shard["lang"][0].as_py(), unpacked(shard["ids"][0].as_py())
            numbers = np.zeros(ids.max() + 1, np.int32)
            numbers[known["at"].to_numpy()] = known["number"].to_numpy()
            ids = np.append(numbers[ids], np.zeros(max_words, np.int32))
            at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
            mixed = (ids[at].astype(np.uint64) << np.uint64(32) | ids[at + 1].astype(np.uint64)) * GOLDEN
            order = np.argsort(mixed)  # equal pairs side by side compress well
            found = ids[at[order, None] + np.arange(max_words)]
            found *= np.logical_and.accumulate(found > 0, axis=1)
            bucket = (mixed[order] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            held, first = np.unique(bucket.astype(np.int64), return_index=True)
            blocks = [packed(block.T.ravel()) for block in np.split(found, first[1:])] if len(held) else []
        return pa.table([pa.array(held), pa.array([lang] * len(held), pa.string()), pa.array(blocks, pa.binary())],
                        names=["bucket", "lang", "ids"])

    places = places.select(F.col("shard").alias("of"), "at", "number")
    return parts.select("shard", "lang", "ids").groupBy("shard").cogroup(places.groupBy("of")) \
        .applyInArrow(run, "bucket long, lang string, ids binary")


def frequent_windows(found: np.ndarray, min_count: int) -> Iterator[np.ndarray]:
    """The windows whose first two words occur together ``min_count`` times or more, some pairs at a time."""
    pair = found[:, 0].astype(np.int64) << 32 | found[:, 1]
    order = np.argsort(pair, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(pair[order]) != 0))
    n = np.diff(np.append(starts, len(pair)))
    order, ends = order[np.repeat(n >= min_count, n)], np.cumsum(n[n >= min_count])
    start = 0
    while start < len(order):
        end = ends[max(np.searchsorted(ends, start + INDEXED, "right") - 1, np.searchsorted(ends, start, "right"))]
        yield found[order[start:end]]
        start = end


def frequent_phrases(found: DataFrame, words: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """``f`` of every ``phrase`` of two to ``max_words`` words that occurs ``min_count`` times or more in the ``found`` windows."""
    def run(table: pa.Table) -> pa.Table:
        numbers, times = [], []
        found = np.concatenate([unpacked(ids.as_py()).reshape(max_words, -1).T for ids in table["ids"]])
        for some in frequent_windows(found, min_count):
            ids = np.append(some, np.zeros((len(some), 1), np.int32), axis=1).ravel()
            ids = ids[(ids > 0) | (np.roll(ids, 1) > 0)]
            for phrases, n in intervals(transform(ids, max_words), max_words, leading=True):
                phrases, n = phrases[n >= min_count], n[n >= min_count]
                ends = np.arange(len(n) + 1, dtype=np.int32) * phrases.shape[1]
                numbers.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(phrases.ravel())))
                times.append(pa.array(n))
        times = pa.chunked_array(times, pa.int64())
        return pa.table([pa.array([table["lang"][0].as_py()] * len(times), pa.string()),
                         pa.chunked_array(numbers, pa.list_(pa.int32())), times], names=["lang", "numbers", "f"])

    found = found.groupBy("lang", "bucket").applyInArrow(run, "lang string, numbers array<int>, f long")
    return found.select("*", F.posexplode("numbers").alias("at", "number")) \
        .join(words.select("lang", "number", F.col("phrase").alias("word")), ["lang", "number"]) \
        .groupBy("lang", "numbers", "f").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("w")) \
        .select("lang", F.array_join("w.word", " ").alias("phrase"), F.size("numbers").alias("words"), "f")


def scored(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every phrase with its weakest cut: counts ``l`` and ``r`` of both parts and the floored ``score``."""
    cut = counts.where("words > 1").select("lang", "phrase", F.col("f").alias("a"), F.expr("explode(sequence(1, words - 1))").alias("k")) \
        .withColumn("left", F.expr("substring_index(phrase, ' ', k)")) \
        .withColumn("right", F.expr("substr(phrase, length(left) + 2)"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    # Whole decimals of 38 digits hold products that pass 64 bits.
    exact = "(1000 * cast(a AS decimal(18, 0)) * cast(n AS decimal(16, 0))) div (cast(l AS decimal(18, 0)) * cast(r AS decimal(18, 0)))"
    return cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(F.broadcast(sizes), "lang") \
        .withColumn("score", F.expr(exact)) \
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 100, max_words: int = 5,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, counts ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase has 2 to ``max_words`` words within a piece of text between punctuation marks, and
    occurs ``a`` times, ``min_count`` at least. Cut in two parts that occur ``l`` and ``r`` times
    among ``n`` words, it scores 1000 a n / (l r), by its weakest cut, rounded down. Phrases that
    only ever occur inside one longer phrase are left out. Ties go to the commoner phrase, then
    by its bytes.

    A null language is ``und``; null and empty texts have no words. Repeated rows count one by
    one; an empty table gives no rows. Other columns are not read.
    """
    source = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), text_or_empty(text_col).cast("binary").alias("text"))
    parts = saved(shards(source), "text-shards")
    buckets = (parts.agg(F.sum(F.length("ids"))).first()[0] or 0) // 4 // BUCKET_WORDS + 1
    places = frequent_words(parts, buckets, min_count)
    words = places.select("lang", "phrase", "f", "number").distinct()
    phrases = frequent_phrases(windows(parts, places, buckets, max_words), words, min_count, max_words)
    counts = saved(phrases.unionByName(words.select("lang", "phrase", F.lit(1).alias("words"), "f")), "phrase-counts")

    # A longer phrase with the same count has a phrase one word longer than the short one with that count.
    shorter = counts.where("words > 2").select("lang", "f", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substr(phrase, locate(' ', phrase) + 1)"))).alias("phrase"))
    sizes = parts.select("lang", F.expr("aggregate(counts, 0L, (a, b) -> a + b)").alias("n")).groupBy("lang").agg(F.sum("n").alias("n"))
    best = scored(counts, sizes).join(shorter.withColumnRenamed("f", "a"), ["lang", "phrase", "a"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
