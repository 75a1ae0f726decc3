"""Finding near-duplicate texts with fast similarity sketches.

A text is the set of its word shingles. Its sketch has a fixed number of coordinates: in
rounds, every shingle throws its hash into one random coordinate, and the smallest stays;
later rounds aim at each coordinate in turn, so all are filled however few the shingles.
Texts whose sketches agree in a whole band of coordinates share a bucket. Links between
them are confirmed on the full sets.

Buckets may be huge, so pairs are never spelled out. Texts with equal sets count once. Each
bucket first compares everyone with one center: the text that shares most buckets, which
in a family of copies is the least altered one. Only members that did not join the center's
component are then compared with the rest, block by block, and only as long as a link
could still join two components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairgauge.llm.common import saved, text_or_empty
from fairgauge.llm.components import connected_components

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
BLOCK_SHINGLES = 2_000_000
MISSED = 1e-6


def mixed(h: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer that spreads every input bit over the output."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str, size: int) -> np.ndarray:
    """The sorted distinct hashes of the shingles; a text of fewer words is one shingle."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    out = h[:len(h) - size + 1] + np.uint64(size)
    for k in range(1, size):
        out = mixed(out * GOLDEN + h[k:len(h) - size + 1 + k])
    return np.unique(out)


def similarity_sketch(items: np.ndarray, size: int) -> np.ndarray:
    """A sketch of ``size`` coordinates; two sets agree in each with the probability of their similarity."""
    sketch = np.full(size, EMPTY)
    bits = max(9, (2 * size - 1).bit_length())  # hold the turn; the hash has the rest
    for turn in range(2 * size):
        h = mixed(items + np.uint64(int(GOLDEN) * (turn + 1) % 2**64))
        value = np.uint64(turn << 64 - bits) | (h >> np.uint64(bits))
        if turn < size:
            np.minimum.at(sketch, (mixed(h) % np.uint64(size)).astype(np.intp), value)
        else:
            sketch[turn - size] = min(sketch[turn - size], value.min())
        if turn + 1 >= size // max(1, len(items)) and (sketch != EMPTY).all():
            break
    return sketch


def band_shape(threshold: float) -> tuple[int, int]:
    """Bands and rows such that a pair at the threshold shares a bucket but for one case in a million."""
    rows = 5 if threshold >= 0.85 else 4
    return math.ceil(math.log(MISSED) / math.log(1 - threshold ** rows)), rows


def sketched(docs: DataFrame, id_col: str, text_col: str, shingle: int, bands: int, rows: int) -> DataFrame:
    """Per row: ``n_shingles``, a ``set_key`` of the whole set, its band keys and a short sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                counts, keys, buckets, sketches = [], [], [], []
                for text in batch.column(1).to_pylist():
                    items = shingle_set(text, shingle)
                    counts.append(len(items))
                    if not len(items):
                        keys.append(None), buckets.append([]), sketches.append(None)
                        continue
                    sketch = similarity_sketch(items, bands * rows)
                    key = np.arange(bands, dtype=np.uint64)
                    for column in sketch.reshape(bands, rows).T:
                        key = mixed(key * GOLDEN + column)
                    keys.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest())
                    buckets.append(key.view(np.int64))
                    sketches.append(sketch.astype(np.uint8).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(buckets, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                    names=["id", "n_shingles", "set_key", "buckets", "sketch"])

    source = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, n_shingles long, "
                                  "set_key binary, buckets array<long>, sketch binary")


def shingled(docs: DataFrame, shingle: int) -> DataFrame:
    """``id`` and the full set of shingle hashes, from ``id`` and ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                items = [shingle_set(t, shingle).view(np.int64) for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(items, pa.list_(pa.int64()))],
                                                 names=["id", "items"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, items array<long>")


def merging_links(percent: int, least_agreement: float):
    """Compare the left rows of a block with its right rows and return links that join components."""
    def run(table: pa.Table) -> pa.Table:
        ids, labels = table["id"].to_pylist(), table["component"].to_pylist()
        left, right = (np.flatnonzero(table[c].to_numpy()) for c in ("is_left", "is_right"))
        sketches = np.stack([np.frombuffer(s, np.uint8) for s in table["sketch"].to_pylist()])
        items = [table["items"][i].values.to_numpy() for i in range(len(ids))]
        sizes = np.array([len(s) for s in items])
        names = {label: k for k, label in enumerate(dict.fromkeys(labels))}
        group = np.array([names[label] for label in labels])
        links = []
        for x in left:
            fits = (100 * np.minimum(sizes[right], sizes[x]) >= percent * np.maximum(sizes[right], sizes[x]))
            others = right[fits & (group[right] != group[x])]
            agreement = (sketches[others] == sketches[x]).mean(axis=1)
            for y in others[np.argsort(-agreement)][: np.count_nonzero(agreement >= least_agreement)]:
                if group[y] == group[x]:
                    continue
                common = len(np.intersect1d(items[x], items[y], assume_unique=True))
                if 100 * common >= percent * (sizes[x] + sizes[y] - common):
                    links.append((ids[x], ids[y]))
                    group[group == group[y]] = group[x]
        kind = table.schema.field("id").type
        return pa.table({"a": pa.array([a for a, _ in links], kind), "b": pa.array([b for _, b in links], kind)})

    return run


def near_duplicates(docs: DataFrame, percent: int = 80, shingle: int = 5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when 100 * common shingles >= ``percent`` * shingles of either.
    Words are runs without ASCII white space, with A-Z in lower case. ``component_id`` is
    the smallest id reachable over links, and that document is kept. A text without words,
    or null, has no shingles and no links. Rows that share an id are one document. Rows
    with a null id follow their copies, and without copies have a null component and are
    kept. An empty table gives no rows.
    """
    bands, rows = band_shape(percent / 100)
    marks = saved(sketched(docs, id_col, text_col, shingle, bands, rows), "sketches")
    classes = saved(marks.where("set_key IS NOT NULL AND id IS NOT NULL").groupBy("set_key").agg(
        F.min("id").alias("id"), F.min_by(F.struct("buckets", "sketch", "n_shingles"), "id").alias("s")), "set-classes")

    # The members of every bucket that holds two or more different sets.
    members = classes.select("id", F.explode("s.buckets").alias("bucket"), F.col("s.n_shingles").alias("n"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("held"), F.sum("n").alias("shingles")).where("held > 1")
    members = saved(members.drop("n").join(shared, "bucket"), "bucket-members")
    weight = members.groupBy("id").agg(F.sum("held").alias("weight"))
    centers = saved(members.join(weight, "id").groupBy("bucket").agg(F.min_by(
        "id", F.struct(-F.col("weight"), "id")).alias("center")), "bucket-centers")

    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")) \
        .join(weight.select("id"), "id", "left_semi")
    sets = saved(shingled(texts, shingle), "shingle-sets")
    pairs = members.join(centers, "bucket").where("id <> center").select("id", "center").distinct()
    common = F.size(F.array_intersect("items", "center_items"))
    near = pairs.join(sets, "id").join(
        sets.select(F.col("id").alias("center"), F.col("items").alias("center_items")), "center") \
        .where(100 * common >= percent * (F.size("items") + F.size("center_items") - common))
    first = connected_components(near.select(F.col("id").alias("a"), F.col("center").alias("b")))

    # Buckets that still hold several components: those outside the center's against all.
    labelled = members.join(first, "id", "left").withColumn("component", F.coalesce("component", "id"))
    center_labels = centers.join(first.select(F.col("id").alias("center"), F.col("component").alias("main")),
                                 "center", "left").select("bucket", F.coalesce("main", "center").alias("main"))
    labelled = saved(labelled.join(center_labels, "bucket").withColumn("outside", F.expr("component <> main")),
                     "bucket-components")
    open_buckets = labelled.where("outside").select("bucket").distinct()
    blocks = F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int")
    spots = """transform(sequence(0, blocks - 1), k -> named_struct(
        'i', k, 'j', own, 'is_left', outside AND k = own, 'is_right', true))"""
    more = """transform(filter(sequence(0, blocks - 1), k -> outside AND k <> own), k -> named_struct(
        'i', own, 'j', k, 'is_left', true, 'is_right', false))"""
    dealt = labelled.join(open_buckets, "bucket", "left_semi").withColumn("blocks", blocks) \
        .withColumn("own", F.expr("int(pmod(xxhash64(id), blocks))")) \
        .withColumn("spot", F.explode(F.concat(F.expr(spots), F.expr(more)))) \
        .select("id", "bucket", "component", "spot.*")
    agreement = percent / 100 - 5.3 * math.sqrt(percent / 100 * (1 - percent / 100) / (bands * rows))
    id_type = marks.schema["id"].dataType.simpleString()
    late = dealt.join(classes.select("id", "s.sketch"), "id").join(sets, "id").groupBy("bucket", "i", "j") \
        .applyInArrow(merging_links(percent, agreement), f"a {id_type}, b {id_type}")
    joined = first.select(F.col("id").alias("a"), F.col("component").alias("b")).union(late)
    final = connected_components(joined)

    class_of = classes.select("set_key", F.col("id").alias("first")).join(
        final.select(F.col("id").alias("first"), "component"), "first", "left") \
        .select("set_key", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "id")
    return marks.select("id", "n_shingles", "set_key").join(class_of, "set_key", "left") \
        .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                component.eqNullSafe(F.col("id")).alias("kept"))
