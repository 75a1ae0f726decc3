"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet
and read back as the next stage's documents. All stages but the last keep the columns of
the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fairgauge.llm.common import saved
from fairgauge.llm.line_dedup import drop_repeated_passages
from fairgauge.llm.mixing import mix
from fairgauge.llm.near_dedup import near_duplicates
from fairgauge.llm.packing import pack
from fairgauge.llm.quality import judge
from fairgauge.llm.queries import LANGUAGE_WEIGHTS, tokenizer_path, with_form
from fairgauge.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return judge(docs).where("quality.kept").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing else left go."""
    cut = drop_repeated_passages(docs)
    return cut.where(r"n_removed_lines = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates (80 % of five-word shingles in common)."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A mix near the set language shares with nine tenths of all tokens, no document twice."""
    mixed = mix(with_form(docs), ["form", "lang", "source"], {"lang": LANGUAGE_WEIGHTS}, budget_share=0.9, max_epochs=1)
    return mixed.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in training sequences of 2,048."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_passages),
    ("near dedup", keep_one_of_each),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
