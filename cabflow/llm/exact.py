"""Exact deduplication of documents with mergeable counting quotient filters.

Each task folds the 64-bit fingerprints of its texts into a counting quotient
filter: the high bits (the quotient) name a run, the low bits (the remainder)
are stored sorted within the run, and a counter says how often each occurs.
Filters merge without loss by merging their sorted remainders and adding the
counters, so a text that a third of the corpus repeats is one entry per task.
Only texts whose merged fingerprint has a count above one are compared byte by
byte; all others are known to be unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.texts import ROW, documents, ids_and_texts, row_texts, slice_count, stored, with_row_numbers

QUOTIENT_BITS = 16
REMAINDER_BITS = 64 - QUOTIENT_BITS


@dataclass
class CountingQuotientFilter:
    """Run lengths by quotient, sorted remainders within each run, and their counters."""

    runs: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> CountingQuotientFilter:
        """Build from fingerprints in any order; repeated ones add up."""
        values, where = np.unique(fingerprints, return_inverse=True)
        weights = np.ones(len(fingerprints), np.int64) if counts is None else counts
        totals = np.zeros(len(values), np.int64)
        np.add.at(totals, where, weights)
        runs = np.bincount(
            (values >> np.uint64(REMAINDER_BITS)).astype(np.int64), minlength=1 << QUOTIENT_BITS
        )
        return cls(runs, values & np.uint64((1 << REMAINDER_BITS) - 1), totals)

    def fingerprints(self) -> np.ndarray:
        """The stored fingerprints, ascending: quotient and remainder put together again."""
        quotients = np.repeat(np.arange(len(self.runs), dtype=np.uint64), self.runs)
        return (quotients << np.uint64(REMAINDER_BITS)) | self.remainders

    def merge(self, other: CountingQuotientFilter) -> CountingQuotientFilter:
        """A filter with the entries of both, counters added."""
        return CountingQuotientFilter.of(
            np.concatenate([self.fingerprints(), other.fingerprints()]),
            np.concatenate([self.counts, other.counts]),
        )

    def slices(self, parts: int) -> Iterator[tuple[int, CountingQuotientFilter]]:
        """Cut into filters over consecutive quotient ranges."""
        edges = np.linspace(0, len(self.runs), min(parts, len(self.runs)) + 1).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(self.runs)])
        for part, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            begin, end = ends[low], ends[high]
            if end > begin:
                runs = np.zeros_like(self.runs)
                runs[low:high] = self.runs[low:high]
                yield part, CountingQuotientFilter(runs, self.remainders[begin:end], self.counts[begin:end])

    def repeated(self) -> np.ndarray:
        return self.fingerprints()[self.counts > 1]

    def to_row(self) -> tuple[int, bytes, bytes, bytes]:
        """First used quotient, and run lengths from there on, remainders and counters as bytes."""
        used = np.flatnonzero(self.runs)
        first, last = (used[0], used[-1] + 1) if len(used) else (0, 0)
        remainders = self.remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : REMAINDER_BITS // 8]
        return (
            int(first),
            self.runs[first:last].astype("<u4").tobytes(),
            remainders.tobytes(),
            self.counts.astype("<u8").tobytes(),
        )

    @classmethod
    def from_row(cls, first: int, runs: bytes, remainders: bytes, counts: bytes) -> CountingQuotientFilter:
        lengths = np.zeros(1 << QUOTIENT_BITS, np.int64)
        stored_runs = np.frombuffer(runs, "<u4")
        lengths[first : first + len(stored_runs)] = stored_runs
        totals = np.frombuffer(counts, "<u8").astype(np.int64)
        wide = np.zeros((len(totals), 8), np.uint8)
        wide[:, : REMAINDER_BITS // 8] = np.frombuffer(remainders, np.uint8).reshape(len(totals), -1)
        return cls(lengths, wide.view("<u8").ravel(), totals)


_FILTER_ROW = "part int, first int, runs binary, remainders binary, counts binary"


def _build(parts: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = CountingQuotientFilter.of(np.zeros(0, np.uint64))
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            merged = merged.merge(CountingQuotientFilter.of(prints))
        rows = [(part, *piece.to_row()) for part, piece in merged.slices(parts)]
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            names=["part", "first", "runs", "remainders", "counts"],
        )

    return build


def _merge(table: pa.Table) -> pa.Table:
    filters = [
        CountingQuotientFilter.from_row(r["first"], r["runs"], r["remainders"], r["counts"])
        for r in table.to_pylist()
    ]
    while len(filters) > 1:
        filters = [a.merge(b) for a, b in zip(filters[::2], filters[1::2], strict=False)] + (
            filters[-1:] if len(filters) % 2 else []
        )
    return pa.table({"fingerprint": pa.array(filters[0].repeated().view(np.int64))})


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """Fingerprints (one bigint column) that occur more than once, through merged filters."""
    parts = slice_count(prints.sparkSession)
    filters = prints.mapInArrow(_build(parts), _FILTER_ROW)
    return filters.groupBy("part").applyInArrow(_merge, "fingerprint bigint")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: which copy of its text stays, and how many rows share it.

    Texts are equal when their bytes are; null counts as empty. Of equal texts
    the row with the largest ``doc_id`` stays. Other columns of ``docs`` are
    ignored, and an empty table gives an empty result. A ``doc_id`` that
    repeats is reported once per row.
    """
    texts = ids_and_texts(docs).withColumn("fingerprint", F.xxhash64("text"))
    repeated = stored(repeated_fingerprints(texts.select("fingerprint")), "repeated-fingerprints")
    # Grouping by the text itself compares bytes; hot texts fold before the shuffle.
    groups = (
        texts.join(repeated, "fingerprint", "left_semi")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    narrow = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    return narrow.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each text, with all its columns: the one with the largest ``doc_id``.

    Of rows that repeat exactly one stays, and a ``doc_id`` that is missing or
    stands on several texts drops none of them.
    """
    rows = with_row_numbers(docs)
    dropped = duplicate_groups(row_texts(rows)).where("not kept").select(F.col("doc_id").alias(ROW))
    return rows.join(dropped, ROW, "left_anti").select(docs.columns)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return duplicate_groups(documents(spark, tables_dir))
