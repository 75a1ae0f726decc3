"""Helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairgauge.session import scratch_dir

WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps reuse the rows instead of computing them again, and a lost executor
    costs no more than a reread.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text"):
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
