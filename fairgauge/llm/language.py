"""Labelling the language of every word with a linear-chain conditional random field.

Texts switch languages in mid-sentence, so the model labels words, not documents. A word's
evidence is the sum of learned weights of its affixes, inner character n-grams and its own
entry in the lexicon; learned transitions say how rarely the language changes from one word
to the next. Forward-backward gives each word's probabilities, and a document takes the
language that holds the largest share of its words.

The model is fitted on a bounded sample: spans of labelled documents, spliced together so
that the language of every word is known and changes do occur.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FEATURE_BITS = 18
SPAN = 60
DRAW_CELLS = 16
SPACE = 0x20


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # features x languages
    transitions: np.ndarray  # log weights, from x to


def word_features(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features and the word each belongs to.

    Every run of two to four bytes in a word and its surrounding spaces is a feature, so
    runs that touch a space stand for prefixes and suffixes; the whole word is one more.
    """
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    space = data == SPACE
    word = np.cumsum(space) - 1
    code = data.astype(np.uint32)
    features, owners = [], []
    run = code[:-1] * np.uint32(0x9E3779B1) + code[1:]
    inside = np.ones(len(run), bool)
    for n in (2, 3, 4):
        if n > 2:
            inside = inside[:len(data) - n + 1] & ~space[n - 2:len(data) - 1]
            run = run[:len(inside)] * np.uint32(0x85EBCA77) + code[n - 1:]
        at = np.flatnonzero(inside)
        features.append(run[at] + np.uint32(n))
        owners.append(word[at])
    starts = np.flatnonzero(space)[:-1] + 1
    place = np.arange(len(data)) - np.maximum.accumulate(np.where(space, np.arange(len(data)), 0))
    spelled = (code + np.uint32(1)) * (place.astype(np.uint32) * np.uint32(0xC2B2AE3D) + np.uint32(0x27D4EB2F))
    features.append(np.add.reduceat(spelled ^ (spelled >> np.uint32(13)), starts, dtype=np.uint32))
    owners.append(np.arange(len(starts)))
    hashed = np.concatenate(features) * np.uint32(0x9E3779B1)
    return (hashed >> np.uint32(32 - FEATURE_BITS)).astype(np.int64), np.concatenate(owners)


def evidence(words: Sequence[bytes], weights: np.ndarray) -> np.ndarray:
    """Per word and language, the summed weights of the word's features."""
    features, owners = word_features(words)
    found = weights[features]
    return np.stack([np.bincount(owners, found[:, k], len(words)) for k in range(weights.shape[1])], axis=1)


def forward_backward(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                     transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's language probabilities, and expected transition counts, over many texts at once.

    ``scores`` holds the words of all texts; text i has ``lengths[i]`` words from
    ``starts[i]``. All texts advance together, longest first, so a step costs one small
    matrix product however many texts take part.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    move = np.exp(transitions)
    local = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    ahead = np.empty_like(local)
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    state = np.ones((len(starts), scores.shape[1]))
    for step, n in enumerate(active):
        at = starts[:n] + step
        state = (state[:n] @ move if step else state[:n]) * local[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    expected = np.zeros_like(move)
    behind = np.ones((len(starts), scores.shape[1]))
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        after = behind[:n] * local[at]
        if step:
            before = ahead[at - 1]
            pair = (before @ move * after).sum(axis=1, keepdims=True)
            expected += move * ((before / pair).T @ after)
        ahead[at] *= behind[:n]
        behind[:n] = after @ move.T
        behind[:n] /= behind[:n].sum(axis=1, keepdims=True)
    return ahead / ahead.sum(axis=1, keepdims=True), expected


def fit(spans: Sequence[tuple[str, str]], epochs: int = 6, rate: float = 0.3, seed: int = 0) -> LanguageModel:
    """Fit the field on (language, text) spans, spliced into code-switched sequences."""
    languages = sorted({language for language, _ in spans})
    rng = np.random.default_rng(seed)
    weights = np.zeros((1 << FEATURE_BITS, len(languages)))
    transitions = np.zeros((len(languages), len(languages)))
    squares, transition_squares = np.full(weights.shape, 1e-2), np.full(transitions.shape, 1.0)
    pieces = [(languages.index(language), text.lower().encode().split()) for language, text in spans]
    for _ in range(epochs):
        rng.shuffle(pieces)
        for start in range(0, len(pieces), 200):
            batch = pieces[start:start + 200]
            words = [w for _, piece in batch for w in piece]
            if not words:
                continue
            labels = np.concatenate([np.full(len(piece), label) for label, piece in batch])
            ends = np.cumsum([sum(len(piece) for _, piece in batch[i:i + 4]) for i in range(0, len(batch), 4)])
            lengths = np.diff(ends, prepend=0)
            features, owners = word_features(words)
            found = weights[features]
            scores = np.stack([np.bincount(owners, found[:, k], len(words)) for k in range(len(languages))], axis=1)
            chance, expected = forward_backward(scores, ends - lengths, lengths, transitions)
            error = -chance
            error[np.arange(len(words)), labels] += 1
            inner = np.ones(len(words), bool)
            inner[(ends - lengths)[lengths > 0]] = False
            observed = np.zeros_like(transitions)
            np.add.at(observed, (labels[:-1][inner[1:]], labels[1:][inner[1:]]), 1)
            for k in range(len(languages)):
                slope = np.bincount(features, error[owners, k], len(weights)) - 1e-3 * weights[:, k]
                squares[:, k] += slope ** 2
                weights[:, k] += rate * slope / np.sqrt(squares[:, k])
            slope = observed - expected
            transition_squares += slope ** 2
            transitions += rate * slope / np.sqrt(transition_squares)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def label_texts(texts: Sequence[str | None], model: LanguageModel) -> list[tuple[str, float]]:
    """The main language of each text and its share of the words; ``und`` and 0 without a letter."""
    words = [t.lower().encode().split() if t and any(map(str.isalpha, t)) else [] for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(lengths)
    if not lengths.sum():
        return [("und", 0.0)] * len(texts)
    scores = np.concatenate([evidence(w, model.weights) for w in words if w])
    chance, _ = forward_backward(scores, (ends - lengths)[lengths > 0], lengths[lengths > 0], model.transitions)
    total = np.vstack([np.zeros(len(model.languages)), np.cumsum(chance, axis=0)])
    share = (total[ends] - total[ends - lengths]) / np.maximum(lengths, 1)[:, None]
    best = share.argmax(axis=1)
    return [(model.languages[k], float(min(1.0, s[k]))) if n else ("und", 0.0) for k, s, n in zip(best, share, lengths)]


def sample_spans(labelled: DataFrame, per_language: int, text_col: str, lang_col: str) -> list[tuple[str, str]]:
    """About ``per_language`` spans of 60 words at most, each from a random place of a random labelled document.

    Documents fall into cells by their draw and every cell gives the same number. That is few
    enough for Spark to cut each task's rows before it shuffles them, however common a language.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    draw = F.xxhash64(text_col)
    ranked = known.select(lang_col, draw.alias("draw"), F.split(text_col, r"[\x20\x09-\x0D]+").alias("w")) \
        .select(lang_col, "draw", F.expr(f"""array_join(slice(w, 1 + int(pmod(draw, greatest(1, size(w) - {SPAN}))),
                                                      {SPAN}), ' ')""").alias("span"))
    first = F.row_number().over(Window.partitionBy(lang_col, F.pmod("draw", F.lit(DRAW_CELLS))).orderBy("draw", "span"))
    return [(r[0], r[1]) for r in ranked.withColumn("n", first).where(F.col("n") <= -(-per_language // DRAW_CELLS))
            .orderBy(lang_col, "draw", "span").select(lang_col, "span").collect()]


def predict_languages(docs: DataFrame, train: Column, per_language: int = 1500, id_col: str = "doc_id",
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score`` (the language's share of the words).

    The model learns from rows where ``train`` holds and the language is known. Null texts
    and texts without a letter are ``und`` with score 0, and so is everything when no row
    can be learned from. Repeated rows get equal answers; an empty table gives no rows.
    """
    model = fit(sample_spans(docs.where(train), per_language, text_col, lang_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                texts = batch.column(1).to_pylist()
                found = label_texts(texts, model) if model.languages else [("und", 0.0)] * len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([x for x, _ in found], pa.string()),
                     pa.array([s for _, s in found], pa.float64())], names=[id_col, "lang_pred", "score"])

    source = docs.select(id_col, text_col)
    return source.mapInArrow(run, f"`{id_col}` {source.schema[id_col].dataType.simpleString()}, "
                                  "lang_pred string, score double")
