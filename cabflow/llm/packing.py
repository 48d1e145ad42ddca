"""Packing of tokenized documents into training sequences by their length histogram.

Only the number of pieces of each length matters to the plan. Lengths are
placed longest first, each into the open packs that are shortest so far, and
new packs open when none has room. Equal packs are one pattern with a count,
so the plan stays small however many documents there are. The pieces then take
their places by rank: the n-th piece of a length gets the n-th place for it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.texts import documents, stored
from cabflow.llm.tokens import SEQUENCE_TOKENS, cut, local_path, shipped, tokenized

PIECES_A_BATCH = 4096


def pack_patterns(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Packs (lengths, how many such packs) that hold every piece of the histogram."""
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        grown = []
        shortest = iter(sorted(room for room in open_packs if open_packs[room])[::-1])
        room = next(shortest, 0)
        while left:
            while room >= length and not open_packs[room]:
                room = next(shortest, 0)
            if room < length:
                # A new pack takes as many of the length as its own room allows.
                each = size // length
                if left >= each:
                    grown.append((size - each * length, ((length,) * each, left // each)))
                if left % each:
                    grown.append((size - left % each * length, ((length,) * (left % each), 1)))
                break
            lengths, count = open_packs[room].pop()
            taken = min(count, left)
            if taken < count:
                open_packs[room].append((lengths, count - taken))
            grown.append((room - length, ((*lengths, length), taken)))
            left -= taken
            if room - length >= length and left:
                # Packs that still are the shortest may take the length again.
                again_room, pack = grown.pop()
                open_packs[again_room].append(pack)
                shortest = iter(sorted(r for r in open_packs if open_packs[r])[::-1])
                room = next(shortest, 0)
        for room, pack in grown:
            open_packs[room].append(pack)
    return [pack for packs in open_packs.values() for pack in packs]


@dataclass
class Places:
    """Places for pieces by (length, rank): ranges of ranks with their first sequence and their offset."""

    keys: np.ndarray
    ranks: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        at = np.searchsorted(self.keys, _key(lengths, ranks), side="right") - 1
        return self.sequences[at] + ranks - self.ranks[at], self.offsets[at]


def _key(lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    return (lengths.astype(np.uint64) << np.uint64(44)) | ranks.astype(np.uint64)


def places(patterns: list[tuple[tuple[int, ...], int]]) -> Places:
    """Number the sequences of all patterns, and deal their places out to the ranks of each length."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for lengths, count in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Places(_key(table[:, 0], table[:, 1]), table[:, 1], table[:, 2], table[:, 3])


_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
        ("ids", pa.binary()), ("task", pa.int32()), ("task_rank", pa.int64()),
    ]
)


def token_pieces(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """All pieces of all documents with their ids, numbered by length within each task."""
    texts, name = shipped(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        rows: list[tuple] = []
        for number, ids in tokenized(batches, local_path(name)):
            for start, length in zip(*(x.tolist() for x in cut(len(ids), size)), strict=True):
                rows.append((number, start, length, len(ids), ids[start : start + length].tobytes(), task, int(seen[length])))
                seen[length] += 1
            if len(rows) >= PIECES_A_BATCH:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    kinds = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, task int, task_rank bigint"
    return texts.mapInArrow(run, kinds)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECES, strict=True)], schema=_PIECES)


def in_sequences(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces; nothing overlaps, and sequences fill from 0."""
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(places(pack_patterns(histogram, size)))
    up_to = F.sum("pieces").over(Window.partitionBy("length").orderBy("task"))
    # At most one row for each length and task. The pieces with their ids stay where they are.
    earlier = F.broadcast(counts.select("length", "task", (up_to - F.col("pieces")).alias("earlier")))
    ranked = pieces.join(earlier, ["length", "task"])

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        found = plan.value.find(length.to_numpy(), rank.to_numpy())
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], ["sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("task", "task_rank")]
    placed = ranked.select(*kept, place("length", F.col("earlier") + F.col("task_rank")).alias("place"))
    return placed.select(*kept, "place.sequence_id", "place.offset")


def pack(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their ids and their places in sequences of ``size`` tokens.

    ``ids`` holds unsigned 32-bit little-endian numbers. A null or empty text
    is a document of its end mark alone. Further columns are ignored, and an
    empty table gives an empty result.
    """
    return in_sequences(stored(token_pieces(docs, vocabulary, size), "token-pieces"), size)


def packing_plan(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """As :func:`pack`, with a checksum in place of the ids."""
    pieces = token_pieces(docs, vocabulary, size).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return in_sequences(stored(pieces, "token-pieces"), size).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of all documents lies in the packed sequences."""
    return packing_plan(documents(spark, tables_dir))
