"""Exactly-once outputs of streaming jobs.

Micro-batch outputs are written by ``foreachBatch`` into the folder of their
batch id, replacing it, so a batch that is replayed after a failure rewrites
the same folder instead of adding rows twice. Aggregations in update mode
write the changed groups of each batch (a change log); the current result is
the latest version of each group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace the output of one micro-batch under ``root``."""
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(root)
    )


def latest_versions(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The current result of an update-mode change log: each group's row from its latest batch."""
    log = spark.read.parquet(root)
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def start_batches(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` handler and a checkpoint; drain what has landed when ``available_now``."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
