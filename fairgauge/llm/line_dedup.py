"""Removing passages that repeat across documents, by windows of three sentences.

Every line is broken into its sentences, and every three consecutive sentences with content
form a window, within a line or across lines. Of windows with the same sentences anywhere in
the corpus the first stays, by document id and place; the sentences that later occurrences
cover are merged per document and removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairgauge.llm.common import saved

SIZE = 3
# A sentence ends at an end mark and closing quotes or brackets, where white space leads to more
# text. Full-width marks need no space.
END = r"""[.!?\u2026]["')\]\u00BB\u201C\u201D\u2019]*+(?=[ \t\r]++[^ \t\r\n])|[\u3002\uFF01\uFF1F](?=[^ \t\r\n])"""


def sentences(text: str) -> str:
    """SQL for the sentences of a text or line in order; blank lines are blank sentences."""
    pattern = END.replace("\\", "\\\\").replace("'", "\\'")
    return f"split(regexp_replace({text}, '{pattern}', '$0\\n'), '\\n')"


def placed_sentences(text_col: str) -> str:
    """SQL for a text's sentences ``s``, each with its line ``i``."""
    return f"""flatten(transform(split({text_col}, '\\n'),
        (l, i) -> transform({sentences('l')}, s -> named_struct('i', i, 's', s))))"""


def passage_windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per window: its document, the number ``n`` of its first sentence there, and a 96-bit key, ``key`` and ``more``."""
    # Trimming spaces alone is much faster, and nearly always enough.
    more = " OR ".join(f"{side}with(s, '{c}')" for side in ("starts", "ends") for c in ("\\t", "\\r"))
    content = f"""filter(transform(transform({sentences(text_col)}, s -> btrim(s)),
        s -> IF({more}, btrim(s, ' \\t\\r'), s)), s -> s <> '')"""
    hashed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"),
                         F.expr(f"transform({content}, s -> xxhash64(s))").alias("c"))
    # Short texts give no windows here; a filter would have Spark split every text twice.
    shifted = ", ".join(f"slice(c, {k + 1}, greatest(0, size(c) - {SIZE - 1}))" for k in range(SIZE))
    windows = hashed.select("id", "mark", F.posexplode(F.expr(f"arrays_zip({shifted})")).alias("n", "w"))
    three = "w.`0`, w.`1`, w.`2`"
    return windows.selectExpr("id", "mark", "n", f"xxhash64({three}) AS key", f"hash({three}) AS more")


def without(text_col: str, covered: str) -> str:
    """SQL for a text without its ``covered`` sentences; a line goes when all of its sentences do."""
    places = "filter(transform(t, (s, p) -> IF(btrim(s.s, ' \\t\\r') <> '', p, NULL)), p -> p IS NOT NULL)"
    gone = f"transform(array({places}), c -> transform({covered}, n -> c[n]))[0]"
    kept = f"transform(array_except(sequence(0, size(t) - 1), {gone}), p -> t[p])"
    joined = """array_join(zip_with(k, concat(array(NULL), k), (s, before) ->
        IF(s.i > before.i, concat('\\n', s.s), s.s)), '')"""
    return f"transform(transform(array({placed_sentences(text_col)}), t -> {kept}), k -> {joined})[0]"


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated passages cut from the text, and ``n_removed_lines``.

    ``n_removed_lines`` counts the lines that lost sentences, all or some of them.
    Sentences match without the white space around them; blank lines neither match nor go.
    A text of fewer than three sentences stays as it is, and so does a null text.
    The first occurrence stays whole even where copies in the same document overlap it.
    Rows repeated whole count as one document; an empty table gives no rows. Other columns stay
    as they are, but for one named ``n_removed_lines``, which is replaced.
    """
    windows = saved(passage_windows(docs, id_col, text_col), "passage-windows")
    # Stored, so that the join can split the windows of a very common passage among tasks.
    repeated = saved(windows.groupBy("key", "more").agg(F.min(F.struct("id", "mark", "n")).alias("first"), F.count("*").alias("times"))
                     .where("times > 1").select("key", "more", "first"), "repeated-passages")
    same = "id <=> first.id AND mark = first.mark"
    later = windows.join(repeated, ["key", "more"]).where(f"NOT ({same} AND n = first.n)")
    covered = later.withColumn("sentence", F.explode(F.expr(
        f"filter(sequence(n, n + {SIZE - 1}), p -> NOT ({same}) OR n > first.n AND p >= first.n + {SIZE})"))) \
        .groupBy("id", "mark").agg(F.collect_set("sentence").alias("_covered"))
    # The row stays whole until the end, so that its columns may have any name.
    text = f"doc.`{text_col}`"
    joined = docs.select(F.struct("*").alias("doc"), F.xxhash64(text_col).alias("own")).join(
        covered, F.expr(f"doc.`{id_col}` <=> id AND own = mark"), "left")
    lines = f"""transform(array(filter({placed_sentences(text)}, s -> btrim(s.s, ' \\t\\r') <> '')),
        c -> size(array_distinct(transform(_covered, n -> c[n].i))))[0]"""
    cut = F.expr(f"IF(_covered IS NULL, {text}, {without(text, '_covered')})")
    columns = [cut.alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns if c != "n_removed_lines"]
    return joined.select(*columns, F.expr(f"IF(_covered IS NULL, 0, {lines})").alias("n_removed_lines"))
