"""Removal of passages that repeat, found by hashing every window of words.

Every window of a fixed number of consecutive words gets a Rabin-Karp hash.
Tasks settle repeats among their own documents first and send on only the
first occurrence of each hash, so a passage found everywhere costs one entry
per task and not one per document. The hashes are then dealt out by range,
and whoever holds a range marks every occurrence but the first. Marked
windows merge into maximal removal intervals.

Windows travel as packed arrays: 8 bytes of hash and about 2 bytes of place.
Two different windows share a 64-bit hash with probability 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.texts import (
    documents,
    mixed,
    range_hashes,
    row_texts,
    slice_count,
    text_bytes,
    text_chunks,
    window_hashes,
    with_own_ids,
    with_row_numbers,
    word_spans,
)

WINDOW_WORDS = 20
WINDOWS_A_SORT = 2_000_000

_PLACES = "part int, hashes binary, docs binary, positions binary"


def _packed(values: np.ndarray, kind: str) -> bytes:
    """Differences of whole numbers, compressed; slowly changing columns take about a byte a value."""
    return pa.compress(np.diff(values, prepend=values.dtype.type(0)).astype(kind).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, count: int, kind: str) -> np.ndarray:
    size = count * np.dtype(kind).itemsize
    return np.cumsum(np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), kind), dtype=np.int64)


def _rows(parts: np.ndarray, hashes: np.ndarray | None, docs: np.ndarray, positions: np.ndarray) -> pa.RecordBatch:
    """One packed row for each part, entries in their present order."""
    order = np.argsort(parts, kind="stable")
    present, begin = np.unique(parts[order], return_index=True)
    columns: list[list] = [[], [], []]
    for at in np.split(order, begin[1:]) if len(order) else []:
        columns[0].append(None if hashes is None else hashes[at].tobytes())
        columns[1].append(_packed(docs[at], "<i8"))
        columns[2].append(len(at).to_bytes(4, "little") + _packed(positions[at], "<i4"))
    return pa.RecordBatch.from_arrays(
        [pa.array(present.astype(np.int32)), *(pa.array(c, pa.binary()) for c in columns)],
        ["part", "hashes", "docs", "positions"],
    )


def _read_row(docs: bytes, positions: bytes) -> tuple[np.ndarray, np.ndarray]:
    count = int.from_bytes(positions[:4], "little")
    return _unpacked(docs, count, "<i8"), _unpacked(positions[4:], count, "<i4")


def doc_part(docs: np.ndarray, parts: int) -> np.ndarray:
    """The part that handles a document, from its number."""
    return (mixed(docs.view(np.uint64)) % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)


def hash_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part that handles a hash: an even range of its high bits."""
    high = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    return high.astype(np.uint16 if parts < 1 << 16 else np.int64)


def repeats(hashes: np.ndarray, docs: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Whether the same hash occurs earlier: in a smaller document, or earlier in the same one."""
    if len(docs) > 1 and (np.diff(docs) < 0).any():
        ordered = np.lexsort((positions, docs))
    else:
        ordered = np.arange(len(docs))
    order = ordered[np.argsort(hashes[ordered], kind="stable")]
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return again


def _hash_windows(parts: int, doc_parts: int, window: int):
    def settle(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        hashes, docs, positions = (np.concatenate(x) for x in zip(*held, strict=True))
        again = repeats(hashes, docs, positions)
        first = ~again
        yield _rows(hash_part(hashes[first], parts), hashes[first], docs[first], positions[first])
        yield _rows(doc_part(docs[again], doc_parts), None, docs[again], positions[again])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for chunk in text_chunks(batches):
            data, bounds = text_bytes(chunk.column("text"))
            starts, ends, first = word_spans(data, bounds)
            windows = np.maximum(np.diff(first) - window + 1, 0)
            if not windows.sum():
                continue
            position = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            at = np.repeat(first[:-1], windows) + position
            hashes = mixed(window_hashes(range_hashes(data, starts, ends), at, at + window))
            ids = np.repeat(chunk.column("doc_id").to_numpy(), windows)
            held.append((hashes, ids, position.astype(np.int32)))
            count += len(hashes)
            if count >= WINDOWS_A_SORT:
                yield from settle(held)
                held, count = [], 0
        if held:
            yield from settle(held)

    return run


def _mark(doc_parts: int):
    def mark(table: pa.Table) -> pa.Table:
        found, passed = [], []
        for row in table.to_pylist():
            docs, positions = _read_row(row["docs"], row["positions"])
            if row["hashes"] is None:
                passed.append((docs, positions))
            else:
                found.append((np.frombuffer(row["hashes"], np.uint64), docs, positions))
        if found:
            hashes, docs, positions = (np.concatenate(x) for x in zip(*found, strict=True))
            again = repeats(hashes, docs, positions)
            passed.append((docs[again], positions[again]))
        docs, positions = (np.concatenate(x) for x in zip(*passed, strict=True))
        order = np.lexsort((positions, docs))
        batch = _rows(doc_part(docs[order], doc_parts), None, docs[order], positions[order])
        return pa.Table.from_batches([batch]).drop_columns(["hashes"])

    return mark


def _cut(window: int):
    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        batch = texts.combine_chunks().to_batches()
        if not batch:
            return _CUT_SCHEMA.empty_table()
        ids = texts["doc_id"].to_numpy()
        found = [_read_row(r["docs"], r["positions"]) for r in marks.to_pylist()]
        docs, positions = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
        order = np.argsort(docs, kind="stable")
        docs, positions = docs[order], positions[order]
        out = []
        for chunk in text_chunks(iter(batch)):
            data, bounds = text_bytes(chunk.column("text"))
            starts, ends, first = word_spans(data, bounds)
            numbers = chunk.column("doc_id").to_numpy()
            low, high = np.searchsorted(docs, numbers), np.searchsorted(docs, numbers, side="right")
            hits = high - low
            at = np.repeat(low - (np.cumsum(hits) - hits), hits) + np.arange(hits.sum())
            begin = np.repeat(first[:-1], hits) + positions[at]
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + window, -1)
            out.append(_kept(chunk, data, bounds, starts, ends, first, np.cumsum(change[:-1]) == 0))
        assert len(ids) == sum(len(x) for x in out)
        return pa.Table.from_batches(out)

    return cut


_CUT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]
)


def _kept(chunk, data, bounds, starts, ends, first, keep) -> pa.RecordBatch:
    """Counts of words, and the kept ones joined by one space."""
    counts = np.concatenate([[0], np.cumsum(keep)])[first]
    kept = np.flatnonzero(keep)
    text = np.searchsorted(first, kept, side="right") - 1
    change = np.zeros(len(data) + 1, np.int8)
    change[starts[kept]] = 1
    change[ends[kept]] -= 1
    mask = np.cumsum(change[:-1], dtype=np.int8) > 0
    spaced = kept[:-1][text[1:] == text[:-1]] if len(kept) else kept
    plain = data.copy()
    plain[ends[spaced]] = 0x20
    mask[ends[spaced]] = True
    offsets = np.concatenate([[0], np.cumsum(mask)])[bounds].astype(np.int32)
    joined = pa.Array.from_buffers(
        pa.string(), len(chunk), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(plain[mask].tobytes())]
    )
    words = np.diff(first).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [chunk.column("doc_id"), pa.array(words), pa.array(words - np.diff(counts)), joined], schema=_CUT_SCHEMA
    )


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text): each document without the passages seen before.

    A word goes when a window of ``window`` words that covers it also starts
    earlier: in a document with a smaller ``doc_id``, or before it in the same
    document. Windows are judged on the input. Kept words are joined by one
    space. Null and short texts lose nothing; further columns are ignored.
    Of rows that share a ``doc_id`` one counts as the first, so of a repeated
    row one copy keeps its words. A missing ``doc_id`` comes before all others.
    """
    rows = with_row_numbers(docs)
    parts = slice_count(docs.sparkSession)
    doc_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = row_texts(rows)
    marks = (
        texts.mapInArrow(_hash_windows(parts, doc_parts, window), _PLACES)
        .groupBy("part")
        .applyInArrow(_mark(doc_parts), "part int, docs binary, positions binary")
    )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = doc_part(batch.column("doc_id").to_numpy(), doc_parts).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(part), *batch.columns], ["part", "doc_id", "text"])

    numbered = texts.mapInArrow(number, "part int, doc_id bigint, text string")
    cut = (
        numbered.groupBy("part")
        .cogroup(marks.groupBy("part"))
        .applyInArrow(_cut(window), "doc_id bigint, n_words bigint, n_removed bigint, text string")
    )
    return with_own_ids(cut, rows)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because a passage repeats, with a digest of what is left."""
    cut = without_repeated_passages(documents(spark, tables_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
