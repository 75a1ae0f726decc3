"""A keyed table kept up to date by a stream's micro-batches.

Each micro-batch writes the rows it changed to its own folder named by the batch
id, so a replayed batch (after a restart) rewrites the same folder with the same
rows. Reading the table takes, per key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's changed rows under ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")) \
            .write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id:012d}")
    return write


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table: per key, the row written by the latest batch."""
    rows = spark.read.option("basePath", path).parquet(f"{path.rstrip('/')}/batch=*")
    other = [c for c in rows.columns if c not in (*keys, BATCH, "batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in other]), F.col(BATCH)).alias("_r"))
    return latest.select(*keys, *[F.col("_r")[c].alias(c) for c in other])
