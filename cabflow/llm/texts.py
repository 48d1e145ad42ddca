"""Reading documents and looking at their text as plain byte arrays inside tasks.

Tasks take Arrow batches apart into chunks of bounded size and work on the
UTF-8 bytes of a whole chunk at once with numpy. A word is a run of bytes
without ASCII white space (space, tab to carriage return), which is the same
as the pattern ``[^\\x20\\x09-\\x0D]+`` on characters.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.session import shared_dir
from cabflow.sources.tables import read_table

CHUNK_BYTES = 1 << 20
ROW = "_document_row"
_OWN_ID = "_document_id"  # there only if row numbers differ from it
_ROW_BITS = 33  # monotonically_increasing_id() keeps the partition above the row number

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20210101).integers(1, 2**63, 256, dtype=np.uint64)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``; a null text counts as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result into the shared folder and read it back, so that later steps do not repeat it."""
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, order: list[str], name: str, column: str) -> DataFrame:
    """Store ``rows`` with their place (from 0) in the given order as a new column.

    Ranges of rows are sorted apart, and each range starts after the rows of
    those before it, so no task sees more than its range.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    placed = stored(ranges.withColumn(column, F.monotonically_increasing_id()), name)
    part, start = F.shiftright(column, _ROW_BITS), f"{column}_start"
    # One row for each range.
    sizes = placed.groupBy(part.alias(f"{column}_part")).agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy(f"{column}_part")) - F.col("rows")
    starts = F.broadcast(sizes.select(f"{column}_part", before.alias(start)))
    place = F.col(start) + F.col(column).bitwiseAND((1 << _ROW_BITS) - 1)
    return placed.join(starts, part == F.col(f"{column}_part")).withColumn(column, place).drop(f"{column}_part", start)


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """Add a number :data:`ROW` that no two rows share, ascending with ``doc_id``.

    Where every row has a ``doc_id`` of its own, that is the number. Only if
    some are missing or repeat are the rows sorted and counted.
    """
    odd = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if odd.isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    return numbered(docs, ["doc_id", "text"], "numbered-documents", ROW).withColumn(_OWN_ID, F.col("doc_id"))


def row_texts(rows: DataFrame) -> DataFrame:
    """Row numbers under the name ``doc_id``, with their texts, for operators that work by ``doc_id``."""
    return ids_and_texts(rows.select(F.col(ROW).alias("doc_id"), "text"))


def with_own_ids(result: DataFrame, rows: DataFrame) -> DataFrame:
    """Put the documents' own ``doc_id`` back into a result that has row numbers under that name."""
    if _OWN_ID not in rows.columns:
        return result
    own = rows.select(F.col(ROW).alias("doc_id"), _OWN_ID)
    return result.join(own, "doc_id").withColumn("doc_id", F.col(_OWN_ID)).drop(_OWN_ID)


def slice_count(spark: SparkSession) -> int:
    """Parts into which packed arrays are dealt: a few for each shuffle partition."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_chunks(batches: Iterator[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with at most ``limit`` bytes of text; a longer text comes alone."""
    for batch in batches:
        ends = text_bytes(batch.column("text"))[1][1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (one more entry for the end)."""
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text (plus the total)."""
    inside = IS_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = bounds[:-1][np.diff(bounds) > 0]
    last = bounds[1:][np.diff(bounds) > 0] - 1
    begins[filled] = inside[filled]
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = values ^ (values >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def window_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, multiplier: int = _MULTIPLIER) -> np.ndarray:
    """Polynomial (Rabin-Karp) hash modulo 2**64 of values[start:end] for many ranges at once.

    Running sums of value * multiplier**-i give any range by one subtraction.
    """
    inverse = pow(multiplier, -1, 1 << 64)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(inverse, len(values)), out=sums[1:])
    scale = powers(multiplier, len(values) + 1)
    return (sums[ends] - sums[starts]) * scale[starts]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes data[start:end] for many ranges at once."""
    hashed = window_hashes(_BYTE_VALUES[data], starts, ends)
    return mixed(hashed ^ ((ends - starts).astype(np.uint64) * np.uint64(_MULTIPLIER)))
