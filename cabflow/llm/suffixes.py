"""Removal of byte strings that already occur in earlier documents, by sorting suffixes.

Suffixes are ordered as far as a repeat must reach. For long repeats only those
with a part that another document has too are sorted, see
:mod:`cabflow.llm.anchors`. Parts of short repeats are in most documents, so
there all suffixes are ordered, with a difference cover modulo 3. Positions that leave remainder 1 or 2 are the
sample. Triples of short strings are sorted and named by their order, then
triples of those names, and so on: each round triples the bytes that a name
stands for, until names reach over all but the last two to four bytes of a
repeat. Any two suffixes have a common shift of at most two bytes that takes
both into the sample. So the remaining suffixes merge in by up to two bytes
before a sampled name, and what is missing of the length is compared behind it.
Windows with equal keys are equal strings, and all but those in the smallest
document are marked.

Every step is a sort or an exchange by Spark over rows of fixed size. A common
string may lie in any number of documents: its copies sort into several
partitions, which agree on one name by their first and last rows, and each
slice of documents sends on only the copies of its smallest document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.anchors import SHORTEST_ANCHORED, Runs, repeated_runs
from cabflow.llm.texts import (
    documents,
    row_texts,
    slice_count,
    stored,
    text_bytes,
    text_chunks,
    with_own_ids,
    with_row_numbers,
)

REPEATED_BYTES = 50
PACK = 6  # most bytes in one sorted number
SHORTEST = 5  # one byte in each number of a triple, and two for the shift
FEWEST_SLICES = 8
BYTES_A_MESSAGE = 1 << 14


def _within(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte the number of its text, its position there, and how many bytes follow from it on."""
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    position = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    return text, position, np.repeat(sizes, sizes) - position


def _sampled_strings(pack: int):
    """Three numbers of ``pack`` bytes each for the bytes from each sampled position on."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            data, bounds = text_bytes(chunk.column("text"))
            text, position, left = _within(bounds)
            at = np.flatnonzero((position % 3 > 0) & (left >= 3 * pack))
            packed = np.zeros(max(len(data) - pack + 1, 0), np.int64)
            for step in range(pack):
                packed = packed << 8 | data[step : step + len(packed)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(chunk.column("doc_id").to_numpy()[text[at]]), pa.array(position[at].astype(np.int32)),
                    *(pa.array(packed[at + pack * i]) for i in range(3)),
                ],
                ["doc_id", "position", "a", "b", "c"],
            )

    return strings


def _changes(columns: list[np.ndarray], before: tuple | None) -> np.ndarray:
    """Whether each sorted row differs from the one before it."""
    new = np.zeros(len(columns[0]), bool)
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    new[0] = before is None or before != tuple(c[0] for c in columns)
    return new


def _edge(name: int, triple: tuple) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(_NAMED.names, (None, None, name, *triple), strict=True))], _NAMED)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names in sort order; partitions hold consecutive ranges.

    The first and last triple of a partition follow as rows without a document.
    """
    name, before = TaskContext.get().partitionId() << 40, None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(c).to_numpy() for c in "abc"]
        names = name + np.cumsum(_changes(columns, before))
        if before is None:
            yield _edge(int(names[0]), tuple(int(c[0]) for c in columns))
        name, before = int(names[-1]), tuple(c[-1] for c in columns)
        none = pa.nulls(batch.num_rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("position"), pa.array(names), none, none, none], schema=_NAMED
        )
    if before is not None:
        yield _edge(name, tuple(map(int, before)))


_NAMED = pa.schema(
    [("doc_id", pa.int64()), ("position", pa.int32()), ("name", pa.int64()), *((c, pa.int64()) for c in "abc")]
)


def sorted_names(triples: DataFrame) -> DataFrame:
    """(doc_id, position, name): equal triples (a, b, c) get one name, and names order as triples do.

    Copies of a common triple may fill several partitions. Each partition names
    them anew, so the names at its edges give way to the first one of an equal triple.
    """
    order = ["a", "b", "c", "doc_id", "position"]
    ranges = triples.repartitionByRange(*order).sortWithinPartitions(*order)
    named = stored(
        ranges.mapInArrow(_number, "doc_id bigint, position int, name bigint, a bigint, b bigint, c bigint"), "suffix-names"
    )
    first = F.min("name").over(Window.partitionBy("a", "b", "c"))
    # At most two rows for each partition.
    edges = named.where("doc_id is null").select("name", first.alias("first")).where("name > first").distinct()
    return (
        named.where("doc_id is not null").join(F.broadcast(edges), "name", "left")
        .select("doc_id", "position", F.coalesce("first", "name").alias("name"))
    )


def _lookup(table: pa.Table):
    """Function (documents, positions) -> names, -1 where there is none."""
    docs, positions = table["doc_id"].to_numpy(), table["position"].to_numpy().astype(np.int64)
    numbers = np.unique(docs)
    keys = np.searchsorted(numbers, docs) << 32 | positions
    order = np.argsort(keys)
    keys, names = keys[order], table["name"].to_numpy()[order]

    def find(wanted: np.ndarray, at: np.ndarray) -> np.ndarray:
        if not len(keys):
            return np.full(len(wanted), -1)
        where = np.minimum(np.searchsorted(numbers, wanted), len(numbers) - 1)
        key = where << 32 | at
        place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return np.where((keys[place] == key) & (numbers[where] == wanted), names[place], -1)

    return find


def _triples(reach: int, further: int):
    """Three names of ``reach`` bytes that together stand for ``further``; steps of multiples of 3 stay in the sample."""
    last = further - reach
    steps = (0, last // 2 // 3 * 3, last)

    def join(table: pa.Table) -> pa.Table:
        find = _lookup(table)
        docs, positions = table["doc_id"].to_numpy(), table["position"].to_numpy()
        names = [find(docs, positions.astype(np.int64) + step) for step in steps]
        whole = pa.array(names[2] >= 0)
        columns = [table["doc_id"], table["position"], *map(pa.array, names)]
        return pa.table(columns, names=["doc_id", "position", "a", "b", "c"]).filter(whole)

    return join


def _settled(keys: pa.Table) -> pa.Table:
    """Windows that a smaller document of this slice has too need no further comparison: they get keys of their own."""
    a, b, c, docs, positions = (column.to_numpy() for column in keys.columns)
    order = np.lexsort((docs, c, b))
    new = _changes([b[order], c[order]], None) if len(order) else np.zeros(0, bool)
    begin = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    again = np.zeros(len(docs), bool)
    again[order] = docs[order] > docs[order][begin]
    columns = [np.where(again, _SETTLED, a), np.where(again, docs, b), np.where(again, positions, c), docs, positions]
    return pa.table([pa.array(x, f.type) for x, f in zip(columns, _KEYS, strict=True)], schema=_KEYS)


def _window_keys(length: int, reach: int):
    """Two keys for every window of ``length`` bytes, one for each other remainder it is compared with."""

    def keys(texts: pa.Table, ranks: pa.Table) -> pa.Table:
        find, out = _lookup(ranks), ([], [], [])
        for chunk in text_chunks(iter(texts.combine_chunks().to_batches())):
            data, bounds = text_bytes(chunk.column("text"))
            text, position, left = _within(bounds)
            docs = chunk.column("doc_id").to_numpy()
            # Bytes before the rank decide which remainders meet: none for 1 and 2, one for 0 and 1, two for 0 and 2.
            for ahead, others in ((0, 0), (1, 2), (2, 1)):
                at = np.flatnonzero((position % 3 != others) & (left >= length))
                rank = find(docs[text[at]], position[at] + ahead)
                rest = np.zeros(len(at), np.int64)
                for step in [*range(ahead), *range(reach + ahead, length)]:
                    rest = rest << 8 | data[at + step]
                columns = [np.full(len(at), ahead), rank, rest, docs[text[at]], position[at]]
                out[ahead].append(pa.table([pa.array(x, f.type) for x, f in zip(columns, _KEYS, strict=True)], schema=_KEYS))
        return pa.concat_tables([_settled(pa.concat_tables(kind)) for kind in out if kind] or [_KEYS.empty_table()])

    return keys


_SETTLED = 3  # in place of the number of bytes before the rank
_KEYS = pa.schema([("a", pa.int32()), ("b", pa.int64()), ("c", pa.int64()), ("doc_id", pa.int64()), ("position", pa.int32())])


def _seen_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows whose key also occurs in a smaller document; rows come sorted by key, then document."""
    before, smallest = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(c).to_numpy() for c in "abc"]
        docs = batch.column("doc_id").to_numpy()
        new = _changes(columns, before)
        begin = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        first = np.where(begin >= 0, docs[begin], smallest)
        before, smallest = tuple(c[-1] for c in columns), first[-1]
        yield batch.select(["doc_id", "position"]).filter(pa.array((docs > first) | (columns[0] == _SETTLED)))


def _single(marks: pa.Table) -> Runs:
    """Marks of single strings."""
    return Runs(marks["doc_id"].to_numpy(), marks["position"].to_numpy(), np.ones(len(marks), np.int64))


def _packed(marks: pa.Table) -> Runs:
    return Runs.joined([Runs.read(row) for row in marks.to_pylist()])


def _cut(length: int, read: Callable[[pa.Table], Runs]):
    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        found = read(marks)
        found = found[np.argsort(found.docs, kind="stable")]
        rows = []
        for chunk in text_chunks(iter(texts.combine_chunks().to_batches())):
            data, bounds = text_bytes(chunk.column("text"))
            for number, begin, end in zip(chunk.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                own = found[slice(*np.searchsorted(found.docs, [number, number + 1]))]
                change = np.zeros(end - begin + 1, np.int32)
                np.add.at(change, own.starts, 1)
                np.add.at(change, own.starts + own.sizes + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = data[begin:end][~gone].tobytes()
                rows.append((number, len(gone), int(gone.sum()), spans, kept, hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*rows, strict=True)) or [[]] * len(_CUT)
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, _CUT, strict=True)], schema=_CUT)

    return cut


_CUT = pa.schema(
    [
        ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
        ("kept", pa.binary()), ("kept_sha256", pa.string()),
    ]
)


def _slices(texts: DataFrame) -> int:
    """Into how many slices the documents are dealt.

    Every slice sends every other a message. So that their number stays in
    proportion to the text, each gets some kilobytes of it, however many
    partitions an exchange has.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(slice_count(texts.sparkSession), max(FEWEST_SLICES, math.isqrt(size // BYTES_A_MESSAGE)))


def without_repeated_strings(docs: DataFrame, length: int = REPEATED_BYTES) -> DataFrame:
    """Each document without the strings of ``length`` bytes that also start in a smaller ``doc_id``.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept
    (the remaining UTF-8 bytes, which may begin or end within a character) and
    their digest. Repeats are judged on the input and never cross documents.
    Null and short texts lose nothing; further columns are ignored. Of rows
    that share a ``doc_id`` one counts as the first, so of a repeated row one
    copy keeps its bytes. A missing ``doc_id`` comes before all others.
    """
    if length < SHORTEST:
        raise ValueError(f"repeats have at least {SHORTEST} bytes")
    rows = with_row_numbers(docs)
    texts = row_texts(rows)
    slices = _slices(texts)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(slices)).cast("int")
    if length >= SHORTEST_ANCHORED:
        marks, read = repeated_runs(texts, part, slices, length).groupBy("part"), _packed
    else:
        marks, read = _repeats_of_all_suffixes(texts, part, length).groupBy(part.alias("part")), _single
    cut = texts.groupBy(part.alias("part")).cogroup(marks).applyInArrow(
        _cut(length, read), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string"
    )
    return with_own_ids(cut, rows)


def _repeats_of_all_suffixes(texts: DataFrame, part: Column, length: int) -> DataFrame:
    """(doc_id, position) of strings that also start in a smaller document, with every suffix sorted."""
    sample = (length - 2) // 3 * 3
    pack = min(PACK, sample // 3)
    triple, reach = "doc_id bigint, position int, a bigint, b bigint, c bigint", 3 * pack
    names = sorted_names(texts.mapInArrow(_sampled_strings(pack), triple))
    while reach < sample:
        further = min(3 * reach, sample)
        names = sorted_names(names.groupBy(part.alias("part")).applyInArrow(_triples(reach, further), triple))
        reach = further
    keys = texts.groupBy(part.alias("part")).cogroup(names.groupBy(part.alias("part"))).applyInArrow(
        _window_keys(length, reach), "a int, b bigint, c bigint, doc_id bigint, position int"
    )
    return (
        keys.repartition("a", "b", "c").sortWithinPartitions("a", "b", "c", "doc_id")
        .mapInArrow(_seen_before, "doc_id bigint, position int")
    )


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from each document because an earlier one has them, with a digest of what is left."""
    return without_repeated_strings(documents(spark, tables_dir)).drop("kept")
