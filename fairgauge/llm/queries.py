"""Whole-corpus jobs over a folder of Parquet tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairgauge.llm.collocations import collocations
from fairgauge.llm.exact_dedup import exact_duplicates
from fairgauge.llm.importance import resample
from fairgauge.llm.language import predict_languages
from fairgauge.llm.language_model import score_texts
from fairgauge.llm.licenses import scan
from fairgauge.llm.line_dedup import drop_repeated_passages
from fairgauge.llm.mixing import mix
from fairgauge.llm.near_dedup import near_duplicates
from fairgauge.llm.packing import pack
from fairgauge.llm.quality import quality_report
from fairgauge.llm.sharding import assign_shards
from fairgauge.sources.tables import read_table

# The share of each language in a mix; sources of one language and both forms count alike.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder() -> Column:
    """A fixed number from 0 to 4 for every document id, for dividing documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def with_form(docs: DataFrame) -> DataFrame:
    """``docs`` with ``form``: whether a document is long (8,000 characters or more) or short."""
    return docs.withColumn("form", F.when(F.length("text") >= 8000, "long").otherwise("short"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens, with a checksum of each piece."""
    pieces = pack(read_table(spark, folder, "documents"), tokenizer_path(), payload=F.crc32)
    return pieces.select("doc_id", "start", "length", F.col("payload").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of all documents say the same as an earlier one."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's wording is, under a model of four fifths of them."""
    return score_texts(read_table(spark, folder, "documents"), id_remainder() == 1)


def mix_languages_and_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a training mix with set language shares, repeating scarce documents up to four times."""
    docs = with_form(read_table(spark, folder, "documents"))
    return mix(docs, ["form", "lang", "source"], {"lang": LANGUAGE_WEIGHTS}) \
        .select("doc_id", "form", "lang", "source", "epoch", "tokens")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles, directly or through others."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85, shingle=3)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = docs.select("doc_id", "text", "lang", (id_remainder() == 0).alias("held_out"))
    found = predict_languages(held_out.withColumn("key", F.struct("doc_id", "held_out")), ~F.col("held_out"), id_col="key")
    return found.select("key.doc_id", "key.held_out", "lang_pred", "score")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document under thresholds of its own language and source."""
    return quality_report(read_table(spark, folder, "documents"))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document has too."""
    return drop_repeated_passages(read_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into eight shards whose row counts differ by one at most."""
    return assign_shards(read_table(spark, folder, "documents")) \
        .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                F.lit(None).cast("int").alias("grown_shard"))


def resample_towards_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the quarter of all documents that reads most like the benchmark's texts, with chance."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return scan(read_table(spark, folder, "documents"))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_table(spark, folder, "documents"))
