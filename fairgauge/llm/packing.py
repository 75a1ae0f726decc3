"""Packing tokenised documents into fixed windows by non-negative least squares.

Documents are cut into whole windows and a tail. Tail lengths are rounded up to a grid and
counted. From that histogram alone the packer finds how often to repeat each combination
of up to three lengths that fills a window exactly: it solves a non-negative least squares
problem, rounds the answer to what the histogram can supply, and fills further windows
greedily from the rest. Lengths that then still leave wide gaps are laid end to end and
cut at the window's edge. The plan's size depends on the grid, never on the documents;
each document finds its place from its number among tails of its length.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fairgauge.llm.common import saved, text_or_empty

GRID = 8
TOKENS = "doc_tokens long, ids binary, part int, size int, size_rank long, window_rank long"
TOKEN_NAMES = [c.split()[0] for c in TOKENS.split(", ")]
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Tail size, first number, end number, first window, repeats, place in the window, start on the line.
Run = tuple[int, int, int, int, int, int, int]


def load_encoding(path: str):
    """A fast encoder with the vocabulary of a byte-level BPE ``tokenizer.json`` or rank file.

    Ids equal those of the file's own tokenizer; strings of special tokens in a text are
    ordinary text.
    """
    import tiktoken

    if path.endswith(".json"):
        with open(path, encoding="utf-8") as f:
            vocab = json.load(f)["model"]["vocab"]
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        shown = {chr(b): b for b in plain} | {
            chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
        ranks = {bytes(shown[c] for c in token): i for token, i in vocab.items() if all(c in shown for c in token)}
        ranks = {token: i for token, i in ranks.items() if not token.startswith(b"<|")}
    else:
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(i) for token, i in (line.split() for line in f if line.strip())}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def tokenised(docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str, end_id: int, window: int) -> DataFrame:
    """Every document's token ids and its numbers among the tails and whole windows of its task."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_path)
        part = TaskContext.get().partitionId()
        sizes = np.zeros(window // GRID + 1, np.int64)
        windows = 0
        end = np.array([end_id], np.uint32).tobytes()
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                rows = []
                for text in batch.column(1).to_pylist():
                    ids = encoding.encode_to_numpy(text).astype("<u4").tobytes() + end
                    n = len(ids) // 4
                    size = -(-(n % window) // GRID)
                    rows.append((n, ids, part, size, int(sizes[size]), windows))
                    sizes[size] += 1
                    windows += n // window
                columns = [pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, *TOKEN_NAMES])

    source = docs.select(id_col, text_or_empty(text_col).alias("_text"))
    id_type = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(encode, f"`{id_col}` {id_type}, {TOKENS}")


def combinations(units: int) -> np.ndarray:
    """All ways to fill a window of ``units`` with up to three lengths, as columns of counts."""
    found = [(units,)] + [(a, units - a) for a in range(1, units // 2 + 1)]
    found += [(a, b, units - a - b) for a in range(1, units // 3 + 1) for b in range(a, (units - a) // 2 + 1)]
    matrix = np.zeros((units + 1, len(found)))
    for column, sizes in enumerate(found):
        for size in sizes:
            matrix[size, column] += 1
    return matrix


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-6) -> np.ndarray:
    """The x >= 0 that makes ``a @ x`` closest to ``b``, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    active: list[int] = []
    for _ in range(3 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[active] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= tolerance * max(1.0, float(np.abs(b).max())):
            break
        active.append(best)
        while True:
            trial = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if (trial > 0).all():
                break
            now = x[active]
            falling = trial <= 0
            step = float(np.min(now[falling] / np.maximum(now[falling] - trial[falling], 1e-300)))
            moved = now + step * (trial - now)
            x[active] = np.maximum(moved, 0)
            keep = [i for i, v in zip(active, moved) if v > 1e-12]
            x[[i for i in active if i not in keep]] = 0
            active = keep
            if not active:
                break
        if active:
            x[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
    return np.maximum(x, 0)


def plan_windows(histogram: np.ndarray, fullness: float = 0.98) -> tuple[list[Run], int]:
    """Runs of tails with the windows they go to, and the number of windows.

    ``repeats`` windows in a row take one tail each of the run, then the next one each, from
    ``place`` on. With ``repeats`` 0 the run's tails lie end to end from unit ``line`` of
    ``first window``, across window edges.
    """
    units = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    taken = np.zeros_like(left)
    runs: list[Run] = []
    windows = 0

    def use(counts: dict[int, int], repeats: int) -> None:
        nonlocal windows
        place = 0
        for size, n in sorted(counts.items(), reverse=True):
            runs.append((size, int(taken[size]), int(taken[size]) + n * repeats, windows, repeats, place, 0))
            taken[size] += n * repeats
            left[size] -= n * repeats
            place += n
        windows += repeats

    if left.sum():
        ways = combinations(units)
        scale = float(left.max())
        repeats = non_negative_least_squares(ways, left / scale) * scale
        for way in np.argsort(-repeats)[: np.count_nonzero(repeats > 0.5)]:
            counts = {int(s): int(ways[s, way]) for s in np.flatnonzero(ways[:, way])}
            n = min(int(round(repeats[way])), *(int(left[s]) // c for s, c in counts.items()))
            if n > 0:
                use(counts, n)
    while left.any():
        counts, room, rest = {}, units, left.copy()
        while room and (fit := np.flatnonzero(rest[: room + 1])).size:
            size = int(fit[-1])
            n = min(room // size, int(rest[size]))
            counts[size] = n
            rest[size] -= n
            room -= n * size
        if units - room < fullness * units:
            break
        use(counts, min(int(left[s]) // n for s, n in counts.items()))
    line = 0
    for size in np.flatnonzero(left)[::-1]:
        runs.append((int(size), int(taken[size]), int(taken[size] + left[size]), windows, 0, 0, line))
        line += int(size) * int(left[size])
    return runs, windows + -(-line // units)


def pack(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text", payload: Callable[[Column], Column] | None = None) -> DataFrame:
    """All documents as pieces of sequences of at most ``window`` tokens.

    One row per piece: the document's id, ``start`` and ``length`` in it, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` (little-endian 32-bit), or
    what ``payload`` makes of them under the name ``payload``. Each document ends with
    ``end_id``; a null or empty text is that token alone. Every token lies in exactly one
    piece. Repeated rows and null ids are packed like any other; an empty table gives no rows.
    """
    if window % GRID:
        raise ValueError(f"window must be a multiple of {GRID}")
    spark = docs.sparkSession
    units = window // GRID
    tokens = saved(tokenised(docs, id_col, text_col, tokenizer_path, end_id, window), "tokens", "zstd")

    in_part = saved(tokens.groupBy("part", "size").agg(
        F.count("*").alias("n"), F.sum(F.floor(F.col("doc_tokens") / window)).alias("windows")), "tail-counts")
    histogram = np.zeros(units + 1, np.int64)
    for r in in_part.groupBy("size").agg(F.sum("n").alias("n")).collect():
        histogram[r["size"]] = r["n"] if r["size"] else 0
    planned, whole_first = plan_windows(histogram)
    runs = spark.createDataFrame(
        planned, "_size int, _from long, _to long, _window long, _repeats long, _place long, _line long")

    before_size = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = in_part.groupBy("part").agg(F.sum("windows").alias("windows"))
    before_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes_before = in_part.withColumn("_sizes", F.coalesce(F.sum("n").over(before_size), F.lit(0))) \
        .groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("size", "_sizes"))).alias("_sizes"))
    parts = parts.withColumn("_windows", F.coalesce(F.sum("windows").over(before_part), F.lit(0))) \
        .select(F.col("part").alias("_part"), "_windows") \
        .join(sizes_before.withColumnRenamed("part", "_p"), F.col("_part") == F.col("_p")).drop("_p")

    ranked = tokens.join(parts, F.col("part") == F.col("_part")) \
        .withColumn("_rank", F.col("size_rank") + F.expr("_sizes[size]"))
    placed = ranked.join(F.broadcast(runs), F.expr("size = _size AND _rank >= _from AND _rank < _to"), "left")

    tail = f"(doc_tokens % {window})"
    head = f"(doc_tokens - {tail})"
    at = "(_line + (_rank - _from) * size)"
    first = f"least({tail}, ({units} - {at} % {units}) * {GRID})"
    piece = "named_struct('start', {}, 'length', {}, 'sequence_id', {}, '_order', {})"
    whole = piece.format(f"i * {window}", f"bigint({window})", f"{whole_first} + _windows + window_rank + i", "0L")
    slot = piece.format(head, tail, "_window + (_rank - _from) % _repeats",
                        "_place + bigint((_rank - _from) div _repeats)")
    cut_a = piece.format(head, first, f"_window + {at} div {units}", f"{at} % {units}")
    cut_b = piece.format(f"{head} + {first}", f"{tail} - {first}", f"_window + {at} div {units} + 1", "-1L")
    pieces = F.expr(f"""filter(concat(
        transform(filter(sequence(0L, doc_tokens div {window}), i -> i < doc_tokens div {window}), i -> {whole}),
        CASE WHEN size = 0 THEN array() WHEN _repeats > 0 THEN array({slot}) ELSE array({cut_a}, {cut_b}) END),
        p -> p.length > 0)""")

    def with_ids(p: Column) -> Column:
        ids = F.substring("ids", (4 * p["start"] + 1).cast("int"), (4 * p["length"]).cast("int"))
        return F.struct(p["start"].alias("start"), p["length"].alias("length"), p["sequence_id"].alias("sequence_id"),
                        p["_order"].alias("_order"), payload(ids).alias("payload") if payload else ids.alias("ids"))

    # The ids are cut before the pieces become rows, so a long document is copied once.
    cut = placed.select(id_col, "doc_tokens", F.explode(F.transform(pieces, with_ids)).alias("_piece")) \
        .select(id_col, "_piece.*", "doc_tokens")
    order = Window.partitionBy("sequence_id").orderBy("_order")
    offset = F.coalesce(F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return cut.withColumn("offset", offset).drop("_order")
