"""Scoring texts with a hashed maximum-entropy language model.

A word's probability has two factors: that of its class given the words before it, and that
of the word within its class. Frequent words fill classes of about equal weight; all others
form one class, in which unseen words count as one word, with the share that words seen once
suggest for them.

The class comes from a maximum-entropy model (a softmax) over three hashed features: the last
word, the last two, and the last with the third last, which skips the one between. All three
hold the last word, so the words to predict are dealt by it: each shard trains the weights of
its own last words by gradient updates and scores every text's share of them. The number of
shards follows the number of words, so the weights grow with the corpus while a task holds a
fixed number. A last word too common for one shard is spread over several by the text it stands in.

The more shards there are, the more of them hold words of one text. So texts travel in blocks, in
which a short number stands for each, and come back in them: whatever the number of shards, a word
takes some ten bytes on its way to them and as many at most on its way back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairgauge.llm.common import saved, text_or_empty

CLASSES = 16
CELL_BITS = 19  # cells of each feature in a shard; three cells and a class share 64 bits
SHARD_WORDS = 1 << 20
BLOCK_TEXTS = 1 << 15  # at most, so that 16 bits number them
END = 0  # stands for the end of a text, which counts as a word
BATCH = 1 << 14
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class WordModel:
    words: np.ndarray  # sorted hashes of the frequent words
    counts: np.ndarray  # how often each occurs
    classes: np.ndarray  # the class of each
    within: np.ndarray  # log10 of its share of that class
    prior: np.ndarray  # log of each class's share of all words


def hashes(words: list[bytes]) -> np.ndarray:
    """The hashes of a text's words and of its end."""
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)
    return np.append(h, END)


def find(frequent: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The position of each word among the sorted frequent ones, or -1."""
    if not len(frequent):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return np.where(frequent[at] == words, at, -1)


def earlier(words: np.ndarray) -> np.ndarray:
    """The word before each; ``END`` before the first, which is also what stands between texts."""
    return np.append(END, words[:-1])


def features(words: np.ndarray) -> np.ndarray:
    """The three hashed contexts of each word of some texts in a row, packed into one number."""
    last = earlier(words)
    second = np.where(last == END, END, earlier(last))
    third = np.where(second == END, END, earlier(second))
    packed = np.zeros(len(words), np.uint64)
    for word, salt in ((END, 1), (second, 2), (third, 3)):
        h = (last.view(np.uint64) * MIX + np.asarray(word).astype(np.int64).view(np.uint64) + np.uint64(salt)) * MIX
        h = (h ^ (h >> np.uint64(32))) * MIX
        packed = (packed << np.uint64(CELL_BITS)) | (h >> np.uint64(64 - CELL_BITS))
    return packed


def unpacked(packed: np.ndarray) -> np.ndarray:
    """The rows of the weight table that each packed context switches on."""
    kinds = np.arange(3, dtype=np.uint64)[:, None]
    cells = (packed >> (kinds * np.uint64(CELL_BITS))) & np.uint64((1 << CELL_BITS) - 1)
    return (cells | (kinds << np.uint64(CELL_BITS))).astype(np.int32)


def class_odds(weights: np.ndarray, prior: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The odds of all classes after each context, and their sums."""
    scores = prior + weights[contexts[0]]
    scores += weights[contexts[1]]
    scores += weights[contexts[2]]
    odds = np.exp(np.clip(scores, -60, 60, out=scores), out=scores)
    return odds, odds @ np.ones(CLASSES, np.float32)


def gradient_step(weights: np.ndarray, squares: np.ndarray, prior: np.ndarray, contexts: np.ndarray,
                  wanted: np.ndarray, times: np.ndarray, rate: float) -> None:
    """One update of the weights in place; a cell's steps shrink with the gradients it has had."""
    odds, total = class_odds(weights, prior, contexts)
    error = odds * (-times / total)[:, None]
    error[np.arange(len(wanted)), wanted] += times
    for cells in contexts:
        order = np.argsort(cells)
        cells = cells[order]
        starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
        slope, cell = error[order[starts]], cells[starts]
        size = np.diff(np.append(starts, len(cells)))
        many = size > 1  # most cells are met once, and need no sum
        if many.any():
            slope[many] = np.add.reduceat(error[order[np.repeat(many, size)]], np.cumsum(size[many]) - size[many])
        squares[cell] += np.einsum("ij,ij->i", slope, slope)
        weights[cell] += slope * (rate / np.sqrt(squares[cell] + 1))[:, None]


def flat(column: pa.ChunkedArray) -> np.ndarray:
    """The values of all lists of a column."""
    return np.concatenate([chunk.flatten().to_numpy() for chunk in column.chunks])


def text_words(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, list[bytes]]]:
    """Each text's own hash and its words."""
    for text in batch.column(column).to_pylist():
        lower = text.encode().lower()
        yield xxhash.xxh3_64_intdigest(lower), lower.split()


def parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over all texts; each task sends a word once per few thousand texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 5000):
            word, n = np.unique(np.concatenate([hashes(w) for _, w in text_words(batch, 0)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], names=["word", "n"])

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_word_model(counts: DataFrame, total: int, frequent_words: int) -> WordModel:
    """Classes and shares of the commonest words, ``frequent_words`` at most, and of the end.

    A histogram of the counts, in steps of 3 %, gives the count from which words are frequent,
    so no more words than that reach the driver.
    """
    step = F.floor(F.log("n") * 32)
    cutoff, above = None, 0
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        above += row["count"]
        if above > frequent_words:
            break
        cutoff = row["step"]
    frequent = F.lit(False) if cutoff is None else step >= cutoff
    top = sorted(((r["n"], r["word"]) for r in counts.where(frequent | (F.col("word") == END)).collect()), reverse=True)
    n, words = np.array(top, np.int64).reshape(-1, 2).T
    classes = (np.cumsum(n) - n) * (CLASSES - 1) // max(1, n.sum())
    held = np.bincount(classes, n, CLASSES)
    held[-1] = total - n.sum()
    order = np.argsort(words)
    return WordModel(words[order], n[order], classes[order], np.log10(n / held[classes])[order],
                     np.log((held + 0.5) / (total + 0.5 * CLASSES)).astype(np.float32))


EVENTS = "shard long, block long, keys array<long>, size long, texts array<short>, times array<int>, lengths array<int>, " \
         "events array<long>"
CHANCES = "block long, keys array<long>, missing long, texts array<short>, chances array<double>"


def lists(starts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists that begin at ``starts``."""
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))


def dealt_words(model: WordModel, shards: int, share: float) -> Callable:
    """A function that deals the words of (text, held out) rows to ``shards`` by the word before.

    Texts travel in blocks, one row per shard; ``texts`` holds their numbers in the block. Its first
    row also has the ``keys`` of all its texts and its ``size`` in words. Equal texts of a block are dealt
    once; ``times`` says how many of them may be learned from. ``share`` is how many shards each
    count of a frequent word fills.
    """
    spread = np.append(np.ceil(model.counts * share), 1).astype(np.uint64)  # the last is for all rare words

    def deal(held: dict[int, list], number: int) -> pa.RecordBatch:
        keys = np.fromiter(held, np.uint64, len(held))
        times = np.array([t for t, _ in held.values()], np.int32)
        words = np.concatenate([w for _, w in held.values()])
        text = np.repeat(np.arange(len(held)), [len(w) for _, w in held.values()])
        at, last = find(model.words, words), earlier(words)
        classes = np.where(at < 0, CLASSES - 1, model.classes[at]).astype(np.uint64)
        events = features(words) | (classes << np.uint64(3 * CELL_BITS))
        before = np.append(find(model.words, last[:1]), at[:-1])
        own = (last.view(np.uint64) + keys[text] % spread[before]) * MIX
        shard = ((own >> np.uint64(20)) % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable")
        shard, text = shard[order], text[order]
        new_shard = np.append(True, shard[1:] != shard[:-1])
        runs = np.flatnonzero(new_shard | np.append(True, text[1:] != text[:-1]))
        rows = np.flatnonzero(new_shard)
        by_text = np.searchsorted(runs, rows)
        first = np.arange(len(rows)) == 0
        # A task that runs again and meets its texts in another order makes other blocks.
        block = np.uint64(xxhash.xxh3_64_intdigest(keys.tobytes(), number)).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(shard[rows]), pa.array(np.full(len(rows), block)), lists(np.where(first, 0, len(keys)), keys.view(np.int64)),
             pa.array(np.where(first, len(text), 0)), lists(by_text, text[runs].astype(np.int16)), lists(by_text, times[text[runs]]),
             lists(by_text, np.diff(np.append(runs, len(text))).astype(np.int32)), lists(rows, events[order].view(np.int64))],
            names=["shard", "block", "keys", "size", "texts", "times", "lengths", "events"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        number = task.partitionId() << 32 if task else 0
        held, size = {}, 0
        for batch in parts(batches):
            for (key, words), out in zip(text_words(batch, 0), batch.column(1).to_pylist()):
                if key not in held:
                    held[key] = [0, hashes(words)]
                    size += len(words) + 1
                held[key][0] += not out
                if size >= SHARD_WORDS or len(held) == BLOCK_TEXTS:
                    yield deal(held, number)
                    held, size, number = {}, 0, number + 1
        if held:
            yield deal(held, number)

    return run


def shard_scores(prior: np.ndarray, passes: int, rate: float = 1.0) -> Callable:
    """A function that trains one shard's weights and sums the log10 class probabilities of its words by text.

    Each row of a block gives one row back; ``missing`` is the block's size less the words in its rows.
    """
    def run(table: pa.Table) -> pa.Table:
        texts, times, lengths, events = (flat(table[c]) for c in ("texts", "times", "lengths", "events"))
        text = np.repeat(np.arange(len(texts)), lengths)
        # The same word after the same context is one event that counts several times.
        packed, event = np.unique(events.view(np.uint64), return_inverse=True)
        wanted = (packed >> np.uint64(3 * CELL_BITS)).astype(np.int64)
        seen = np.bincount(event, times[text], len(packed)).astype(np.float32)
        weights = np.zeros((3 << CELL_BITS, CLASSES), np.float32)
        squares = np.zeros(len(weights), np.float32)
        learned = np.random.default_rng(0).permutation(np.flatnonzero(seen))
        for _ in range(passes):
            for start in range(0, len(learned), BATCH):
                some = learned[start:start + BATCH]
                gradient_step(weights, squares, prior, unpacked(packed[some]), wanted[some], seen[some], rate)
        chance = np.zeros(len(packed))
        for start in range(0, len(packed), BATCH):
            goal = wanted[start:start + BATCH]
            odds, total = class_odds(weights, prior, unpacked(packed[start:start + BATCH]))
            chance[start:start + BATCH] = np.log10(odds[np.arange(len(goal)), goal] / total)
        chance = np.bincount(text, chance[event], len(texts))
        held = pc.list_value_length(table["texts"]).to_numpy()
        words = pc.list_value_length(table["events"]).to_numpy()
        return pa.table({"block": table["block"], "keys": table["keys"], "missing": table["size"].to_numpy() - words,
                         "texts": table["texts"], "chances": lists(np.cumsum(held) - held, chance)})

    return run


def block_scores(table: pa.Table) -> pa.Table:
    """The summed chance of each text of a block, from what all shards say of it."""
    if pc.sum(table["missing"]).as_py():
        raise RuntimeError("the order of the texts changed while they were scored; store them first")
    keys = flat(table["keys"])
    return pa.table({"text_key": keys, "chance": np.bincount(flat(table["texts"]), flat(table["chances"]), len(keys))})


def score_texts(docs: DataFrame, held_out: Column, frequent_words: int = 1 << 17, passes: int = 1,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``held_out``, word counts, a smoothed unigram ``base_score`` and the model's ``score``.

    Words are runs without ASCII white space, with A-Z in lower case, and every text has
    one more: its end. All statistics come from the rows that are not held out. Null texts
    are empty. Words that no text to learn from has are one and the same word to both scores.
    With nothing to learn from, scores are null. Repeated rows are scored alike;
    an empty table gives no rows.
    """
    held = F.coalesce(held_out, F.lit(False))
    texts = docs.select(text_or_empty(text_col).alias("text"), held.alias("held_out"))
    counts = saved(count_words(texts.where(~F.col("held_out")).select("text")), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v"),
                        F.count_if(F.col("n") == 1).alias("once")).first()
    model = fit_word_model(counts, totals["n"], frequent_words)
    learned = len(model.words) > 0
    rest = max(1, totals["n"] - int(model.counts.sum()))
    unseen = min(0.5, max(1, totals["once"]) / rest)
    log_all = float(np.log10(totals["n"] + 0.5 * (totals["v"] + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            columns: list[list] = [[] for _ in range(7)]
            for key, words in text_words(batch, 2):
                hashed = hashes(words)
                at = find(model.words, hashed)
                at, others = at[at >= 0], hashed[at < 0]
                rare, times = np.unique(others, return_counts=True)
                values = (len(hashed), len(at), float(np.log10(model.counts[at] + 0.5).sum()),
                          float(model.within[at].sum()), rare, times, np.uint64(key).astype(np.int64))
                for column, value in zip(columns, values):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *map(pa.array, columns, kinds)],
                names=["id", "held_out", "n_tokens", "n_known", "base", "within", "rare", "times", "text_key"])

    source = docs.select(F.col(id_col).alias("id"), held.alias("held_out"), text_or_empty(text_col))
    scored = saved(source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, held_out boolean, "
                                          "n_tokens long, n_known long, base double, within double, rare array<long>, "
                                          "times array<long>, text_key long").withColumn("row", F.monotonically_increasing_id()),
                   "scored-texts")
    # Counts of the other words are joined, for no table of all words fits a task.
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", "w.*")
    found = rare.join(counts, F.col("rare") == F.col("word"), "left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_base"),
        F.sum(F.col("times") * F.log10(F.coalesce((1 - unseen) * F.col("n") / rest, F.lit(unseen)))).alias("more_score"))
    words = scored.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    deal = dealt_words(model, words // SHARD_WORDS + 1, words / SHARD_WORDS / max(1, totals["n"]))
    # Equal texts of several blocks have the same sum.
    chances = texts.mapInArrow(deal, EVENTS).groupBy("shard") \
        .applyInArrow(shard_scores(model.prior, passes), CHANCES).groupBy("block") \
        .applyInArrow(block_scores, "text_key long, chance double").groupBy("text_key").agg(F.max("chance").alias("chance"))
    base = F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * log_all
    score = F.col("within") + F.coalesce("more_score", F.lit(0.0)) + F.col("chance")
    return scored.join(found, "row", "left").join(chances, "text_key", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(totals["n"]).cast("long").alias("train_tokens"),
        F.when(F.lit(totals["n"] > 0), base).alias("base_score"),
        F.when(F.lit(learned), score).alias("score"))
