"""Position of each row in the file it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.session import run_dir

# Rows of one physical Parquet file numbered together; bounds the largest window group.
CHUNK_ROWS = 1 << 20


def with_source_row_index(
    df: DataFrame, file_col: str = "source_file", name: str = "index", chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add the 0-based position of each row among the rows of its source file.

    ``df`` must be read straight from Parquet, whose rows keep the order they
    were loaded in (file path, then row index). Where a source file's rows lie
    together in a Parquet file, subtracting the first row index places them
    without moving a row. Rows that lie scattered are ranked within chunks of
    ``chunk_rows``, so no window group grows with the source file.
    """
    rows = df.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_pos"))
    keys = [file_col, "_path"]
    runs = rows.groupBy(*keys).agg(
        F.min("_pos").alias("_first"), F.max("_pos").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(file_col).orderBy("_path").rowsBetween(Window.unboundedPreceding, -1)
    runs = _small_table(
        runs.select(
            *keys, "_first", (F.col("_last") - F.col("_first") + 1 == F.col("_n")).alias("_together"),
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        )
    )
    together = rows.join(runs.where("_together"), keys)
    placed = together.withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first"))
    scattered = _ranked(rows.join(runs.where("NOT _together"), keys), keys, name, chunk_rows)
    return placed.select(*df.columns, name).unionByName(scattered.select(*df.columns, name))


def _small_table(df: DataFrame) -> DataFrame:
    """Store one row per pair of files and read it back, so that Spark plans joins by its real size."""
    path = run_dir(df.sparkSession, "file-runs")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _ranked(rows: DataFrame, keys: list[str], name: str, chunk_rows: int) -> DataFrame:
    """Positions of scattered rows: the rank within a chunk, after the rows of earlier chunks and files."""
    rows = rows.withColumn("_chunk", F.floor(F.col("_pos") / F.lit(chunk_rows)))
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy("_pos")) - 1)
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier")
    )
    return ranked.join(chunks, [*keys, "_chunk"]).withColumn(name, F.col("_offset") + F.col("_earlier") + F.col("_rank"))
