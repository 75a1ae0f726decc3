"""Streaming jobs over arriving scored cases.

The source is a folder that receives Parquet files of scored cases. Both jobs keep
their aggregation state in Spark's state store under a checkpoint folder, so a
stop and restart at any point resumes without losing or double counting rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fairgauge.functions.dates import utc_date
from fairgauge.operators.counts import long_groups
from fairgauge.operators.roles import LABEL, SCORE, bind_roles
from fairgauge.streaming.upserts import batch_writer, read_latest

GROUP = ["model_id", "attribute_name", "attribute_value"]
DAY_GROUP = ["day", *GROUP]


def arriving(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = 1) -> DataFrame:
    """Scored cases as a stream of the Parquet files landing in ``source``.

    A batch takes ``files_per_batch`` files, or with None all that have landed: for loads
    that Spark writes as many files at once, whose rows are in no order among these files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def confusion_counts_stream(stream: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Running tp, fp, tn, fn, group size and rows per model, attribute and value."""
    bound = bind_roles(stream, attributes, keep=["model_id"])
    s, lab = F.col(SCORE), F.col(LABEL)
    return (long_groups(bound, attributes, ["model_id", SCORE, LABEL])
            .where(F.col("attribute_value").isNotNull())
            .groupBy(*GROUP)
            .agg(F.count_if((s == 1.0) & (lab == 1.0)).alias("tp"), F.count_if((s == 1.0) & (lab == 0.0)).alias("fp"),
                 F.count_if((s == 0.0) & (lab == 0.0)).alias("tn"), F.count_if((s == 0.0) & (lab == 1.0)).alias("fn"),
                 F.count(F.lit(1)).alias("total_rows"))
            .withColumn("group_size", F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")))


def start_confusion_counts(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
                           attributes: Sequence[str], available_now: bool = True,
                           files_per_batch: int | None = 1) -> StreamingQuery:
    """Start the counts stream; changed groups are upserted into ``table`` each batch."""
    counts = confusion_counts_stream(arriving(spark, source, schema, files_per_batch), attributes)
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_writer(table)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_confusion_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, GROUP).select(*GROUP, "tp", "fp", "tn", "fn", "group_size", "total_rows")


def too_late(stream: DataFrame, days: int) -> DataFrame:
    return stream.where(F.col("loaded_at") > F.col("scored_at") + F.make_interval(days=F.lit(days)))


def daily_fpr_stream(stream: DataFrame, attributes: Sequence[str], days: int = 30) -> DataFrame:
    """Per UTC scoring day and group: rows, fp, tn and fpr of the rows loaded within ``days``.

    Rows arrive in load order, so the watermark on scoring time (``days`` behind the
    latest scoring time seen) never drops a row that is kept, and a day's state is
    released once no row that could still be kept can belong to it.
    """
    kept = stream.where(F.col("loaded_at") <= F.col("scored_at") + F.make_interval(days=F.lit(days))) \
        .withWatermark("scored_at", f"{days} days")
    bound = bind_roles(kept, attributes, keep=["model_id", "scored_at"])
    s, lab = F.col(SCORE), F.col(LABEL)
    agg = (long_groups(bound, attributes, ["model_id", "scored_at", SCORE, LABEL])
           .where(F.col("attribute_value").isNotNull())
           .groupBy(F.window("scored_at", "1 day").alias("w"), *GROUP)
           .agg(F.count(F.lit(1)).alias("rows"), F.count_if((s == 1.0) & (lab == 0.0)).alias("fp"),
                F.count_if((s == 0.0) & (lab == 0.0)).alias("tn")))
    return agg.select(utc_date(F.col("w.start")).alias("day"), *GROUP, "rows", "fp", "tn")


def start_daily_fpr(spark: SparkSession, source: str, schema: StructType, table: str, late_table: str,
                    checkpoint: str, attributes: Sequence[str], days: int = 30,
                    available_now: bool = True, files_per_batch: int | None = 1) -> list[StreamingQuery]:
    """Start the daily stream and the side stream that writes too-late rows to ``late_table``."""
    stream = arriving(spark, source, schema, files_per_batch)
    daily = daily_fpr_stream(stream, attributes, days).writeStream.outputMode("update") \
        .foreachBatch(batch_writer(table)).option("checkpointLocation", f"{checkpoint}/daily")
    late = too_late(arriving(spark, source, schema, files_per_batch), days).writeStream.format("parquet") \
        .option("path", late_table).option("checkpointLocation", f"{checkpoint}/late")
    queries = []
    for w in (daily, late):
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        queries.append(w.start())
    return queries


def read_daily_fpr(spark: SparkSession, table: str) -> DataFrame:
    rows = read_latest(spark, table, DAY_GROUP)
    return rows.select(*DAY_GROUP, "rows", "fp", "tn",
                       F.try_divide(F.col("fp").cast("double"), (F.col("fp") + F.col("tn")).cast("double")).alias("fpr"))
