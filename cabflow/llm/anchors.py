"""Repeated strings found among stretches of text that share an anchor.

The anchor of a string is the part of a little over half its length with the
lowest hash, so equal strings have equal anchors wherever they stand.
Neighbouring strings mostly share one too, and travel together as one stretch
of text. First only the anchors are exchanged, four bytes or less for each, and
stretches whose anchor no other document has stay where they are. The others
meet by anchor. There the suffixes of all stretches are sorted as far as a
repeat must reach, and equal neighbours in that order are repeats.

Whole stretches that are equal need no sorting: all but those of the smallest
document are repeats. Each slice of documents settles these before it sends
anything, so a text found everywhere costs one copy for each slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cabflow.llm.texts import mixed, text_bytes, text_chunks

SHORTEST_ANCHORED = 32  # parts of shorter strings are in most documents
SUFFIXES_A_SORT = 1_000_000
STRETCH_BYTES = 1 << 26
CHUNK_BYTES = 1 << 17  # numbers for every byte of a chunk stay in the processor's cache

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20210102).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass
class Runs:
    """Runs of consecutive strings with one anchor: document, first position, number of strings."""

    docs: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def __getitem__(self, at: np.ndarray) -> Runs:
        return Runs(self.docs[at], self.starts[at], self.sizes[at])

    @staticmethod
    def joined(parts: list[Runs]) -> Runs:
        columns = [(p.docs, p.starts, p.sizes) for p in parts] or [(np.zeros(0, np.int64),) * 3]
        return Runs(*(np.concatenate(c) for c in zip(*columns, strict=True)))

    def packed(self) -> tuple[int, bytes, bytes, bytes]:
        """Their number, and differences of each column, compressed."""
        return len(self.docs), *(
            pa.compress(np.diff(x, prepend=0).astype("<i8").tobytes(), "zstd", asbytes=True)
            for x in (self.docs, self.starts, self.sizes)
        )

    @staticmethod
    def read(row: dict) -> Runs:
        columns = (pa.decompress(row[c], 8 * row["runs"], "zstd", asbytes=True) for c in ("docs", "starts", "sizes"))
        return Runs(*(np.cumsum(np.frombuffer(c, "<i8")) for c in columns))


_RUNS = "runs int, docs binary, starts binary, sizes binary"
_RUN_FIELDS = [("runs", pa.int32()), ("docs", pa.binary()), ("starts", pa.binary()), ("sizes", pa.binary())]
_KEYS = pa.schema([("bucket", pa.int32()), ("slice", pa.int32()), ("runs", pa.int32()), ("keys", pa.binary())])
_SHARED = pa.schema([("part", pa.int32()), ("bucket", pa.int32()), ("shared", pa.binary())])
_STRETCHES = pa.schema(
    [("bucket", pa.int32()), ("slice", pa.int32()), *_RUN_FIELDS, ("keys", pa.binary()), ("text", pa.binary()), ("bytes", pa.int64())]
)
_MARKS = pa.schema([("part", pa.int32()), *_RUN_FIELDS])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _lowest_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes the lowest hash of its parts."""
    size = length // 2 + 1
    values, reach = _BYTE_VALUES[data], 1
    while reach < size:
        step = min(reach, size - reach)
        values = values[:-step] * np.uint64(pow(_MULTIPLIER, step, 1 << 64)) + values[step:]
        reach += step
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_MULTIPLIER)
    while reach < length:
        step = min(reach - size + 1, length - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def anchored_runs(docs: np.ndarray, data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[Runs, np.ndarray, np.ndarray]:
    """Runs of all strings within the texts, where each begins in ``data``, and their anchors' hashes."""
    if len(data) < length:
        return Runs.joined([]), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lowest = _lowest_hashes(data, length)
    inside = np.ones(len(lowest), bool)
    for end in bounds[1:-1].tolist():
        inside[max(end - length + 1, 0) : end] = False
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | (lowest[1:] != lowest[:-1])
    last[:-1] &= ~inside[1:] | first[1:]
    begin = np.flatnonzero(first)
    text = np.searchsorted(bounds, begin, side="right") - 1
    return Runs(docs[text], begin - bounds[text], np.flatnonzero(last) + 1 - begin), begin, mixed(lowest[begin])


def _chunks(texts: pa.Table, length: int) -> Iterator[tuple]:
    for chunk in text_chunks(iter(texts.combine_chunks().to_batches()), CHUNK_BYTES):
        data, bounds = text_bytes(chunk.column("text"))
        yield data, *anchored_runs(chunk.column("doc_id").to_numpy(), data, bounds, length)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Each value once, ascending."""
    ordered = np.sort(values)
    return ordered[np.diff(ordered, prepend=ordered[:1] + ordered.dtype.type(1)) != 0]


def _by_bucket(anchors: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the anchors by bucket, the buckets there are, and where each begins in that order."""
    bucket = (anchors % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    return order, *np.unique(bucket[order], return_index=True)


def _short(anchors: np.ndarray) -> np.ndarray:
    """Half of each hash. Within a bucket few anchors agree in it by chance, and these are told apart later."""
    return (anchors >> np.uint64(32)).astype("<u4")


def _anchor_keys(length: int, buckets: int):
    def keys(part: tuple, texts: pa.Table) -> pa.Table:
        found = [anchors for *_, anchors in _chunks(texts, length)]
        anchors = _distinct(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        order, present, begin = _by_bucket(anchors, buckets)
        rows = []
        for bucket, at in zip(present.tolist(), np.split(order, begin[1:]), strict=False):
            steps = np.diff(_short(anchors[at]), prepend=np.uint32(0)).astype("<u4")
            rows.append((bucket, part[0].as_py(), len(at), pa.compress(steps.tobytes(), "zstd", asbytes=True)))
        return _table(rows, _KEYS)

    return keys


def _shared_keys(table: pa.Table) -> pa.Table:
    """For each slice, which of its anchors another slice has too, as one bit each."""
    rows = table.to_pylist()
    keys = [
        np.cumsum(np.frombuffer(pa.decompress(r["keys"], 4 * r["runs"], "zstd", asbytes=True), "<u4"), dtype=np.uint32) for r in rows
    ]
    every = np.sort(np.concatenate([_distinct(k) for k in keys]))
    shared = _distinct(every[1:][every[1:] == every[:-1]])
    bits = [np.packbits(np.searchsorted(shared, k, side="right") > np.searchsorted(shared, k)).tobytes() for k in keys]
    return _table([(r["slice"], r["bucket"], b) for r, b in zip(rows, bits, strict=True)], _SHARED)


def _gathered(data: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of ``data`` one after the other, and where each begins there (one more entry for the end)."""
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return data[np.repeat(begin - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds


def _equal_to_earlier(data: np.ndarray, bounds: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same whole stretch."""
    if not len(docs):
        return np.zeros(0, bool)
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    codes = pa.Array.from_buffers(pa.large_binary(), len(docs), buffers).dictionary_encode().indices.to_numpy()
    smallest = np.full(codes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, codes, docs)
    return docs > smallest[codes]


def _in_several(numbers: np.ndarray, docs: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` numbers, whether more than one document has it."""
    low, high = np.full(count, np.iinfo(np.int64).max), np.full(count, np.iinfo(np.int64).min)
    np.minimum.at(low, numbers, docs)
    np.maximum.at(high, numbers, docs)
    return low < high


def _stretches(length: int, buckets: int):
    """Stretches with a shared anchor, by bucket; those that a smaller document of the slice has are marks already."""

    def settle(part: int, held: list[tuple]) -> Iterator[tuple]:
        runs, anchors = Runs.joined([h[0] for h in held]), np.concatenate([h[1] for h in held])
        data = np.concatenate([h[2] for h in held])
        bounds = np.concatenate([[0], np.cumsum(runs.sizes + length - 1)])
        again = _equal_to_earlier(data, bounds, runs.docs)
        if again.any():
            yield part, part, *runs[again].packed(), None, None, 0
        left = np.flatnonzero(~again)
        order, present, begin = _by_bucket(anchors[left], buckets)
        for bucket, some in zip(present.tolist(), np.split(order, begin[1:]), strict=False):
            at = left[some]
            text = _gathered(data, bounds[at], runs.sizes[at] + length - 1)[0].tobytes()
            keys = _short(anchors[at]).tobytes()
            yield bucket, part, *runs[at].packed(), keys, pa.compress(text, "zstd", asbytes=True), len(text)

    def stretches(part: tuple, texts: pa.Table, shared: pa.Table) -> pa.Table:
        chunks = list(_chunks(texts, length))
        if not sum(len(anchors) for *_, anchors in chunks):
            return _STRETCHES.empty_table()
        every = np.concatenate([anchors for *_, anchors in chunks])
        docs = np.concatenate([runs.docs for _, runs, *_ in chunks])
        anchors, numbers = np.unique(every, return_inverse=True)
        wanted = _in_several(numbers, docs, len(anchors))
        order, present, begin = _by_bucket(anchors, buckets)
        places = dict(zip(present.tolist(), np.split(order, begin[1:]), strict=True))
        for row in shared.to_pylist():
            at = places[row["bucket"]]
            wanted[at] |= np.unpackbits(np.frombuffer(row["shared"], np.uint8), count=len(at)).astype(bool)
        rows, held, size, done = [], [], 0, 0
        for data, runs, begin, own in chunks:
            at = np.flatnonzero(wanted[numbers[done : done + len(own)]])
            done += len(own)
            text = _gathered(data, begin[at], runs.sizes[at] + length - 1)[0]
            held.append((runs[at], own[at], text))
            size += len(text)
            if size >= STRETCH_BYTES:
                rows.extend(settle(part[0].as_py(), held))
                held, size = [], 0
        if size:
            rows.extend(settle(part[0].as_py(), held))
        return _table(rows, _STRETCHES)

    return stretches


def repeated_suffixes(data: np.ndarray, at: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """Whether the first ``length`` bytes of each suffix also start one in a smaller document.

    Many suffixes are sorted in several turns, dealt out by some of their bytes.
    """
    again = np.zeros(len(at), bool)
    turns = len(at) // SUFFIXES_A_SORT + 1
    turn = np.zeros(len(at), np.int64)
    for step in range(0, length, 7) if turns > 1 else ():
        turn = turn * 31 + data[at + step]
    strings = np.lib.stride_tricks.sliding_window_view(data, length) if len(at) else None
    for number in range(turns if len(at) else 0):
        own = np.flatnonzero(turn % turns == number)
        if not len(own):
            continue
        order = own[np.argsort(strings[at[own]].view(f"S{length}").ravel())]
        ordered = strings[at[order]]
        new = np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(axis=1)])
        smallest = np.minimum.reduceat(docs[order], np.flatnonzero(new))
        again[order] = docs[order] > smallest[np.cumsum(new) - 1]
    return again


def _marks(length: int):
    """Runs of strings that a smaller document has too, for the slices they came from."""

    def marks(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = [(r["slice"], r["runs"], r["docs"], r["starts"], r["sizes"]) for r in rows if r["text"] is None]
        rows = [r for r in rows if r["text"] is not None]
        if not rows:
            return _table(out, _MARKS)
        runs = Runs.joined([Runs.read(r) for r in rows])
        slices = np.repeat([r["slice"] for r in rows], [r["runs"] for r in rows])
        keys = np.concatenate([np.frombuffer(r["keys"], "<u4") for r in rows])
        data = np.concatenate([np.frombuffer(pa.decompress(r["text"], r["bytes"], "zstd", asbytes=True), np.uint8) for r in rows])
        bounds = np.concatenate([[0], np.cumsum(runs.sizes + length - 1)])
        whole = _equal_to_earlier(data, bounds, runs.docs)
        # What is left of an anchor may share strings only if several documents still have it.
        left = np.flatnonzero(~whole)
        present, numbers = np.unique(keys[left], return_inverse=True)
        left = left[_in_several(numbers, runs.docs[left], len(present))[numbers]]
        sizes = runs.sizes[left]
        run = np.repeat(left, sizes)
        step = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        again = repeated_suffixes(data, bounds[run] + step, runs.docs[run], length)
        first, last = again.copy(), again.copy()
        first[1:] &= ~again[:-1] | (step[1:] == 0)
        last[:-1] &= ~again[1:] | (step[1:] == 0)
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        parts = Runs(runs.docs[run[begin]], runs.starts[run[begin]] + step[begin], end - begin)
        found, where = Runs.joined([runs[whole], parts]), np.concatenate([slices[whole], slices[run[begin]]])
        order = np.lexsort((found.starts, found.docs, where))
        present, begin = np.unique(where[order], return_index=True)
        for part, at in zip(present.tolist(), np.split(order, begin[1:]), strict=False):
            out.append((part, *found[at].packed()))
        return _table(out, _MARKS)

    return marks


def repeated_runs(texts: DataFrame, part: Column, slices: int, length: int) -> DataFrame:
    """Packed :class:`Runs` of the strings that also start in a smaller ``doc_id``, by ``part`` of the documents."""
    grouped = texts.groupBy(part.alias("part"))
    shared = (
        grouped.applyInArrow(_anchor_keys(length, slices), "bucket int, slice int, runs int, keys binary")
        .groupBy("bucket").applyInArrow(_shared_keys, "part int, bucket int, shared binary")
    )
    return (
        grouped.cogroup(shared.groupBy("part"))
        .applyInArrow(_stretches(length, slices), f"bucket int, slice int, {_RUNS}, keys binary, text binary, bytes bigint")
        .groupBy("bucket").applyInArrow(_marks(length), f"part int, {_RUNS}")
    )
