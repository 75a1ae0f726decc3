"""Reading CSV files by path into one typed table."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairgauge.operators.roles import quoted
from fairgauge.sources.uploads import BOM, NULL_TOKENS, column_type, file_facts


def read_csv(spark: SparkSession, path: str | list[str], schema: str | None = None,
             null_tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """The rows of all CSV files under ``path`` as one table that ``audit`` and ``profile`` accept.

    Files are comma-separated with a header, in UTF-8, or else in Latin-1. Columns are matched
    by name, so files may order them differently; a column that a file lacks is null there.
    ``null_tokens`` become null, and each column gets the narrowest type of long, double,
    boolean and string that holds all its values. ``schema`` (such as ``"id long, race string"``)
    names and types the columns instead, which saves a pass. A value that does not fit its type is null.

    A line with fewer fields than the header ends in nulls; one with more is an error, as is a header
    that repeats a name. Fields may hold quoted commas and doubled quotes, but no line ends, so a
    large file is read by many tasks at once. Only one row per file reaches Spark's driver.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("raw"),
                                         "_metadata.file_block_start", F.monotonically_increasing_id().alias("place"))
    first = lines.where("file_block_start = 0").groupBy("file").agg(F.min("place").alias("place"))
    headers = lines.join(first, ["file", "place"], "left_semi").select("file", F.col("raw").alias("header"))
    facts = file_facts(lines, "file", F.lit(False)).join(headers, "file").collect()
    if not facts:
        raise ValueError(f"no lines in {path}")

    alike = defaultdict(list)
    for f in sorted(facts, key=lambda f: f["file"]):
        encoding = "UTF-8" if f["utf8"] else "ISO-8859-1"
        alike[encoding, bytes(f["header"]).decode(encoding).rstrip("\r").removeprefix(BOM)].append(f)
    parts = []
    for (encoding, _), files in alike.items():
        part = spark.read.csv([f["file"] for f in files], header=True, escape='"', encoding=encoding, inferSchema=False)
        long = [f["file"] for f in files if f["max_fields"] > len(part.columns)]
        if long:
            raise ValueError(f"lines with more fields than the header in {long[:10]}")
        parts.append(part.select(*[F.when(~quoted(c).isin(null_tokens), quoted(c)).alias(c) for c in part.columns]))
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part, allowMissingColumns=True)

    if schema is None:
        found = table.agg(*[column_type(quoted(c)).alias(str(i)) for i, c in enumerate(table.columns)]).first()
        types = dict(zip(table.columns, found))
    else:
        types = {f.name: f.dataType for f in spark.createDataFrame([], schema).schema}
        table = table.select(*[quoted(c) if c in table.columns else F.lit(None).cast("string").alias(c) for c in types])
    return table.select(*[quoted(c).try_cast(t).alias(c) for c, t in types.items()])
