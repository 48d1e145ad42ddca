"""Near-duplicate documents by SimHash fingerprints, searched through Golay codewords.

A fingerprint holds, for each of 64 bits, what most shingles of the document
say. Two fingerprints link when they differ in few bits. The search cuts the
64 bits into three segments of at most 23 bits and decodes each to codewords
of the perfect binary Golay code: a segment keeps the indices of all codewords
within distance 4, which are one or six. Two segments that differ in up to two
bits always share such an index (take the word halfway between them: its
codeword is at distance 3 or less from it, so at most 4 from both). With five
differing bits or fewer, at least two of the three segments differ in two bits
or fewer, so matching fingerprints meet under an index pair of two segments,
where the full distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.components import component_labels
from cabflow.llm.texts import (
    IS_WORD,
    ROW,
    documents,
    ids_and_texts,
    row_texts,
    slice_count,
    stored,
    text_bytes,
    text_chunks,
    with_row_numbers,
    word_spans,
)

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
PAIRS = ((0, 1), (1, 2), (2, 0))  # segment that deals fingerprints out, segment matched within
GOLAY_POLYNOMIAL = 0b101011100011
SHORT_RUN = 16
CODEWORDS = 4096
FULL_GROUP = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER[~IS_WORD] = 0x20


# Fingerprints


def fingerprints(batch: pa.RecordBatch, shingle_words: int) -> np.ndarray:
    """SimHash of each text: lower-cased words, shingles joined by one space, majority of bits."""
    data, bounds = text_bytes(batch.column("text"))
    starts, ends, first = word_spans(data, bounds)
    out = np.zeros(batch.num_rows, np.uint64)
    if not len(starts):
        return out
    # Keep the words and the one white space after each; shingles then are plain slices.
    keep = IS_WORD[data]
    after = ends[ends < len(data)]
    keep[after] = True
    place = np.cumsum(keep) - 1
    plain = _LOWER[data[keep]].tobytes()
    words = np.diff(first)
    shingles = np.where(words > 0, np.maximum(words - shingle_words + 1, 1), 0)
    texts = np.repeat(np.arange(len(words)), shingles)
    begin = np.cumsum(shingles) - shingles
    head = first[texts] + np.arange(len(texts)) - begin[texts]
    tail = np.minimum(head + shingle_words, first[texts + 1]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(plain[a:b], SEED) for a, b in zip(place[starts[head]].tolist(), (place[ends[tail] - 1] + 1).tolist(), strict=True)),
        np.uint64,
        len(head),
    )
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    some = shingles > 0
    ones = np.add.reduceat(bits, begin[some], axis=0, dtype=np.int32)
    majority = ones * 2 > shingles[some][:, None]
    out[some] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return out


def document_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint bigint) for every document; texts without words get zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            prints = fingerprints(chunk, shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    return ids_and_texts(docs).mapInArrow(run, "doc_id bigint, fingerprint bigint")


# Golay codewords


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit polynomial modulo the code's generator."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    return rest


@cache
def _patterns() -> tuple[np.ndarray, np.ndarray]:
    """By remainder: the error of up to three bits, and the five errors of four bits (or -1)."""
    one = 1 << np.arange(23, dtype=np.int64)
    two = np.array([a | b for i, a in enumerate(one) for b in one[:i]])
    three = np.unique([a | b for a in two for b in one if not a & b])
    four = np.unique([a | b for a in three for b in one if not a & b])
    nearest = np.full(2048, 0)
    close = np.concatenate([[0], one, two, three])
    nearest[_remainders(close)] = close
    further = np.full((2048, 5), -1)
    rests = _remainders(four)
    order = np.argsort(rests, kind="stable")
    groups, counts = np.unique(rests, return_counts=True)
    further[groups] = four[order].reshape(len(groups), counts[0])
    return nearest, further


def nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of all codewords within distance 4 of 23-bit words; six columns, -1 where none."""
    nearest, further = _patterns()
    rests = _remainders(segments)
    errors = np.concatenate([nearest[rests][:, None], further[rests]], axis=1)
    return np.where(errors >= 0, (segments[:, None] ^ errors) >> 11, -1)


def _segment(prints: np.ndarray, number: int) -> np.ndarray:
    low, width = SEGMENTS[number]
    return (prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)


# Links


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest position of each of ``count`` nodes' component, given links between positions."""
    root = np.arange(count)
    while len(left):
        least = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], least)
        np.minimum.at(root, root[right], least)
        while not np.array_equal(root, hop := root[root]):
            root = hop
        apart = root[left] != root[right]
        left, right = left[apart], right[apart]
    return root


def _links_in_run(prints: np.ndarray, members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all members of a long run that are reachable from each other.

    Walks from member to member over those not reached yet, so a dense group
    is reached after few steps, and at most one link per member comes out.
    """
    left, right, rest = [], [], members
    waiting: list[int] = []
    while len(rest):
        if not waiting:
            waiting, rest = [int(rest[0])], rest[1:]
        at = waiting.pop()
        near = np.bitwise_count(prints[rest] ^ prints[at]) <= max_bits
        if near.any():
            found = rest[near]
            left.append(np.full(len(found), at))
            right.append(found)
            waiting.extend(found.tolist())
            rest = rest[~near]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def close_links(prints: np.ndarray, keys: np.ndarray, members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a key and differ in at most ``max_bits`` bits."""
    order = np.argsort(keys, kind="stable")
    keys, members = keys[order], members[order]
    begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    lengths = np.diff(np.concatenate([begin, [len(keys)]]))
    short = np.repeat(lengths <= SHORT_RUN, lengths)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, SHORT_RUN):
        near = np.flatnonzero((keys[step:] == keys[:-step]) & short[step:])
        a, b = members[near], members[near + step]
        linked = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        left.append(a[linked])
        right.append(b[linked])
    for start, length in zip(begin[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN], strict=True):
        a, b = _links_in_run(prints, members[start : start + length], max_bits)
        left.append(a)
        right.append(b)
    return np.concatenate(left), np.concatenate(right)


def _outer_codes(prints: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and codewords of the segment that deals fingerprints out, numbered over all pairs of segments."""
    codes = nearby_codewords(_segment(prints, PAIRS[number][0]))
    row, column = np.nonzero(codes >= 0)
    return row, codes[row, column] + CODEWORDS * number


def _count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CODEWORDS * len(PAIRS), np.int64)
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy().view(np.uint64)
        for number in range(len(PAIRS)):
            counts += np.bincount(_outer_codes(prints, number)[1], minlength=len(counts))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts), dtype=np.int32)), pa.array(counts)], ["code", "rows"])


def _deal(parts: int, full: np.ndarray):
    """Copy fingerprints to the groups of their codewords; ``full`` groups split by the second segment's codeword."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            for number, (_, inner) in enumerate(PAIRS):
                row, code = _outer_codes(prints, number)
                second = np.full(len(row), -1)
                split = full[code]
                if split.any():
                    codes = nearby_codewords(_segment(prints[row[split]], inner))
                    at, column = np.nonzero(codes >= 0)
                    row = np.concatenate([row[~split], row[split][at]])
                    code = np.concatenate([code[~split], code[split][at]])
                    second = np.concatenate([second[~split], codes[at, column]])
                part = (code + (second + 1) * len(full)) % parts
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array(x.astype(np.int32)) for x in (part, code, second)),
                        batch.column("fingerprint").take(pa.array(row)), batch.column("node").take(pa.array(row)),
                    ],
                    ["part", "code", "second", "fingerprint", "node"],
                )

    return deal


def _verify(max_bits: int):
    def verify(table: pa.Table) -> pa.Table:
        codes = table["code"].to_numpy().astype(np.int64) << 13 | table["second"].to_numpy() + 1
        values = table["fingerprint"].to_numpy().view(np.uint64)
        prints, first, member = np.unique(values, return_index=True, return_inverse=True)
        nodes = table["node"].to_numpy()[first]
        order = np.argsort(codes, kind="stable")
        groups, begin = np.unique(codes[order], return_index=True)
        left, right = [], []
        for code, mine in zip(groups.tolist(), np.split(member[order], begin[1:]), strict=True):
            if code & 0x1FFF:
                a, b = close_links(prints, np.zeros(len(mine), np.int64), mine, max_bits)
            else:
                inner = nearby_codewords(_segment(prints[mine], PAIRS[(code >> 13) // CODEWORDS][1]))
                row, column = np.nonzero(inner >= 0)
                a, b = close_links(prints, inner[row, column], mine[row], max_bits)
            left.append(a)
            right.append(b)
        root = local_roots(len(prints), np.concatenate(left), np.concatenate(right))
        moved = np.flatnonzero(root != np.arange(len(prints)))
        return pa.table({"a": nodes[moved], "b": nodes[root[moved]]})

    return verify


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between nodes that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct ``fingerprint`` values with a ``node`` number each.
    The links span the same components as all close pairs would, without
    listing every pair. A codeword that more than :data:`FULL_GROUP`
    fingerprints share is split by the codewords of the next segment, which
    matching fingerprints share as well.
    """
    if max_bits > 5:
        raise ValueError("the search finds all links up to 5 differing bits, not beyond")
    counts = prints.mapInArrow(_count_codes, "code int, rows bigint").groupBy("code").agg(F.sum("rows").alias("rows"))
    full = np.zeros(CODEWORDS * len(PAIRS), bool)
    full[[r["code"] for r in counts.where(F.col("rows") > FULL_GROUP).collect()]] = True
    dealt = prints.mapInArrow(
        _deal(slice_count(prints.sparkSession), full), "part int, code int, second int, fingerprint bigint, node bigint"
    )
    return dealt.groupBy("part").applyInArrow(_verify(max_bits), "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document with its fingerprint (hexadecimal) and the smallest ``doc_id`` it links to.

    Links are transitive, and a document links to itself. Null, empty and
    blank texts have fingerprint zero and link like any others. Further
    columns are ignored; an empty table gives an empty result. Repeated rows
    are reported once each. A fingerprint that only rows without a ``doc_id``
    have links with no other, and has no component.
    """
    prints = stored(document_fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    labels = component_labels(fingerprint_links(distinct.where("node is not null"), max_bits))
    groups = distinct.join(labels, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def distinct_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates (the smallest ``doc_id``), with all its columns.

    Of rows that repeat exactly one stays, and a missing ``doc_id`` comes before all others.
    """
    rows = with_row_numbers(docs)
    groups = near_duplicate_groups(row_texts(rows), shingle_words, max_bits)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(ROW))
    return rows.join(dropped, ROW, "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents among all documents."""
    return near_duplicate_groups(documents(spark, tables_dir))
