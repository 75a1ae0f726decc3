"""Finding equal texts with an extendible-hash index kept on shared files.

Texts are equal when they match after every run of ASCII white space becomes one space.
The index maps a hash of the text to its entries. Its directory doubles wherever a bucket
holds more keys than it should, so buckets stay even however many texts there are; copies
of one text are a single key and never fill a bucket. Entries that share a hash form a
chain and are told apart by their bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fairgauge.llm.common import saved, text_or_empty

DIRECTORY_BITS = 12


def directory(keys: DataFrame, bucket_keys: int, bits: int = DIRECTORY_BITS) -> DataFrame:
    """The bucket of every directory cell, from the distinct hashes in ``key``.

    A bucket is named by its depth and hash prefix. Starting from one bucket, each that
    holds more than ``bucket_keys`` keys is split in two, down to ``bits`` bits; so the
    directory has 2^bits rows at most.
    """
    cells = keys.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("cell")).agg(F.count("*").alias("n"))
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits)))) \
        .withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
    held = levels.withColumn("held", F.sum("n").over(Window.partitionBy("depth", "prefix")))
    fits = held.where((F.col("held") <= bucket_keys) | (F.col("depth") == bits))
    return fits.groupBy("cell").agg(F.min(F.struct("depth", "prefix")).alias("b")) \
        .select("cell", F.col("b.depth").alias("depth"), F.col("b.prefix").alias("prefix"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_keys: int = 1_000_000) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the smallest id stays. A null text counts as empty, so null, empty and
    empty texts are equal. Rows that repeat an id count one by one in ``group_size`` and
    are all marked alike. Null ids sort last: a null id stays only among null ids.
    """
    norm = F.regexp_replace(text_or_empty(text_col), r"[\x20\x09-\x0D]+", " ")
    texts = docs.select(F.col(id_col).alias("id"), norm.alias("norm"))
    marks = saved(texts.select("id", F.xxhash64("norm").alias("key"), F.sha2("norm", 256).alias("text_sha256")),
                  "text-marks")
    cells = saved(directory(marks.select("key").distinct(), bucket_keys), "hash-directory")
    # Grouping by the text itself compares bytes; copies meet in their own task first, so a
    # text that fills a third of the table crosses the network once per task.
    chains = texts.withColumn("key", F.xxhash64("norm")).groupBy("key", "norm") \
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = chains.select("key", F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size",
                            F.shiftrightunsigned("key", 64 - DIRECTORY_BITS).alias("cell"))
    index = saved(entries.join(F.broadcast(cells), "cell")
                  .repartitionByRange("cell", "key").drop("cell")
                  .sortWithinPartitions("depth", "prefix", "key"), "hash-index")
    return marks.join(index.select("key", "text_sha256", "keep_id", "group_size"), ["key", "text_sha256"]) \
        .select(F.col("id").alias(id_col), "keep_id", "group_size",
                F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
