"""Training matrices of token ids in binary form, packed by best fit.

Tasks tokenize their documents and pack them block by block, so memory holds
one block however large a partition is. Within a block the pieces go longest
first into the sequence that they fill best. A segment tree over free space
finds it: each leaf counts the open sequences with exactly that much room, each
inner node adds up its leaves, and the search descends to the smallest room
that is large enough.

A matrix is a run of rows of equal length. Beside its ids it has the positions
of the ids within their documents' pieces, which restart at 0 with each piece,
and the running sum of segment lengths. Padding at the end of a row is a
segment of its own, without a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cabflow.llm.texts import documents
from cabflow.llm.tokens import SEQUENCE_TOKENS, cut, local_path, shipped, tokenized

BLOCK_TOKENS = 4_000_000
MATRIX_ROWS = 128
PADDING = 0

MATRIX_COLUMNS = (
    "matrix_id bigint, n_rows int, ids binary, positions binary, segment_ends array<int>, "
    "segment_doc_ids array<bigint>, segment_starts array<bigint>"
)


class RoomTree:
    """Open sequences by free space, with a search for the smallest room of at least a given size."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the smallest room from ``least`` on."""
        node = least + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: everything larger lies further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.open[room].pop()


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Pieces of each sequence, by best fit with the longest pieces first."""
    tree, sequences = RoomTree(size), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = tree.take(length)
        if found is None:
            found = (size, len(sequences))
            sequences.append([])
        room, sequence = found
        sequences[sequence].append(piece)
        if room > length:
            tree.put(room - length, sequence)
    return sequences


def matrix(rows: list[list[tuple[int | None, int, np.ndarray]]], size: int) -> tuple:
    """Ids, positions and segments of rows of (document, start, ids)."""
    ids = np.full((len(rows), size), PADDING, "<u4")
    positions = np.zeros((len(rows), size), "<u4")
    ends, numbers, starts = [], [], []
    for line, pieces in enumerate(rows):
        at = 0
        for number, start, piece in pieces:
            ids[line, at : at + len(piece)] = piece
            positions[line, at : at + len(piece)] = np.arange(len(piece))
            at += len(piece)
            ends.append(line * size + at)
            numbers.append(number)
            starts.append(start)
        if at < size:
            positions[line, at:] = np.arange(size - at)
            ends.append((line + 1) * size)
            numbers.append(None)
            starts.append(None)
    return len(rows), ids.tobytes(), positions.tobytes(), ends, numbers, starts


def _matrices(pieces: list[tuple[int | None, int, np.ndarray]], size: int, numbers: Iterator[int]) -> Iterator[pa.RecordBatch]:
    sequences = best_fit(np.array([len(ids) for _, _, ids in pieces]), size)
    for at in range(0, len(sequences), MATRIX_ROWS):
        content = matrix([[pieces[p] for p in s] for s in sequences[at : at + MATRIX_ROWS]], size)
        kinds = (
            pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()),
        )
        names = [column.split()[0] for column in MATRIX_COLUMNS.split(", ")]
        columns = [pa.array([x], k) for x, k in zip((next(numbers), *content), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names)


def token_matrices(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Matrices of up to 128 rows of ``size`` ids that hold every document once, ready to be written.

    ``ids`` and ``positions`` are unsigned 32-bit little-endian matrices in row
    order; ``segment_ends`` counts through the whole matrix. A document longer
    than a row is cut without loss, and ``segment_starts`` says where each
    piece begins in it. Null and empty texts are their end mark alone; an empty
    table gives no matrix.
    """
    texts, name = shipped(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        pieces, held = [], 0
        for number, ids in tokenized(batches, local_path(name)):
            pieces += [(number, s, ids[s : s + n]) for s, n in zip(*(x.tolist() for x in cut(len(ids), size)), strict=True)]
            held += len(ids)
            if held >= BLOCK_TOKENS:
                yield from _matrices(pieces, size, numbers)
                pieces, held = [], 0
        if pieces:
            yield from _matrices(pieces, size, numbers)

    return texts.mapInArrow(run, MATRIX_COLUMNS)


def document_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training matrices of all documents."""
    return token_matrices(documents(spark, tables_dir))
