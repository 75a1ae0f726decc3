"""Result tables as strict JSON records, and back.

Every null, NaN and infinity is written as JSON null, never omitted and never as
a text token, so any JSON reader can load the records under the fixed schema.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from fairgauge.operators.roles import quoted

JSON_OPTIONS = {"ignoreNullFields": "false"}


def finite_or_null(df: DataFrame) -> DataFrame:
    """Floating columns with NaN and infinities turned into null."""
    out = []
    for f in df.schema.fields:
        c = quoted(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c).alias(f.name)
        out.append(c)
    return df.select(*out)


def to_records(df: DataFrame) -> Column:
    """One JSON object per row holding every column, nulls written as null.

    Apply ``finite_or_null`` to ``df`` first.
    """
    return F.to_json(F.struct(*[quoted(c) for c in df.columns]), JSON_OPTIONS)


def write_records(tables: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table as JSON lines under ``folder/<name>``; return the paths."""
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        finite_or_null(df).write.mode("overwrite").options(**JSON_OPTIONS).json(path)
        paths[name] = path
    return paths


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load records written by ``write_records`` under the table's fixed schema."""
    return spark.read.schema(schema).json(path)
