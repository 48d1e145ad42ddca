"""Ranked search: the documents that share the most telling terms with each query.

The queries are a stated set, taken in blocks of bounded size, and the corpus is
read once for a block. Tasks keep the postings of the block's terms in shards of
some ten thousand documents. Document frequencies and lengths add up over all
shards before any document is scored.

Within a shard a query is answered in two ways at once. Its short posting lists
are summed term by term into accumulators. These then count as one more list
beside the long ones, with bounds of its own, and all of them are walked
document by document. Bounds for stretches of documents tell which cannot reach
the worst score still wanted, so most of the long lists is never looked at.
A task carries the best documents from shard to shard and returns only those.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.texts import documents, ids_and_texts, range_hashes, stored, text_bytes, text_chunks, word_spans
from cabflow.sources.tables import read_table

WANTED = 10
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_TERMS = 200_000  # terms of the queries that are answered in one pass over the corpus
SHARD_DOCUMENTS = 32_768
SHARD_POSTINGS = 4_000_000
SHORT_SHARE = 16  # a list with at most one document in so many is short
STRETCH = 128  # documents that share a bound
FIRST_STEP = 1_024

# Letters and digits in lower case, and all bytes beyond ASCII; anything else separates terms.
_PLAIN = np.full(256, 0x20, np.uint8)
for _byte in [*range(0x80, 0x100), *(string.ascii_lowercase + string.digits).encode()]:
    _PLAIN[_byte] = _byte
_PLAIN[list(string.ascii_uppercase.encode())] = list(string.ascii_lowercase.encode())


@dataclass
class Vocabulary:
    """Terms in the order of their hashes, with their bytes one after another."""

    hashes: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    numbers: dict[str, int]

    @classmethod
    def of(cls, terms: set[str]) -> Vocabulary:
        def laid_out(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            ends = np.cumsum([0, *(len(w.encode()) for w in words)])
            return np.frombuffer("".join(words).encode(), np.uint8), ends

        words = sorted(terms)
        data, ends = laid_out(words)
        words = [words[i] for i in np.argsort(range_hashes(data, ends[:-1], ends[1:]))]
        data, ends = laid_out(words)
        hashes = range_hashes(data, ends[:-1], ends[1:])
        return cls(hashes, data, ends[:-1], np.diff(ends), {w: i for i, w in enumerate(words)})

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words data[start:end] are terms, and their numbers; equal hashes are compared byte by byte."""
        hashes = range_hashes(data, starts, ends)
        number = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        hit = np.flatnonzero((self.hashes[number] == hashes) & (self.lengths[number] == ends - starts))
        number, sizes = number[hit], self.lengths[number[hit]]
        before = np.cumsum(sizes) - sizes
        within = np.arange(sizes.sum()) - np.repeat(before, sizes)
        same = data[np.repeat(starts[hit], sizes) + within] == self.data[np.repeat(self.starts[number], sizes) + within]
        equal = np.logical_and.reduceat(same, before) if len(hit) else np.zeros(0, bool)
        return hit[equal], number[equal]


# Shards of the index

_SHARD = (
    "documents bigint, words bigint, terms array<int>, frequencies array<int>, "
    "doc_ids binary, lengths binary, places binary, counts binary"
)


def _shard(held: list[tuple]) -> pa.RecordBatch:
    """One row: documents by ascending number, and for each term its documents and their counts."""
    ids, lengths, docs, terms, counts = (np.concatenate(x) for x in zip(*held, strict=True))
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    docs = place[docs]
    by_term = np.lexsort((docs, terms))
    present, frequencies = np.unique(terms, return_counts=True)
    values = [
        int((lengths > 0).sum()), int(lengths.sum()), present.astype(np.int32), frequencies.astype(np.int32),
        ids[order].astype("<i8").tobytes(), lengths[order].astype("<i8").tobytes(),
        docs[by_term].astype("<i4").tobytes(), counts[by_term].astype("<i4").tobytes(),
    ]
    kinds = [pa.int64(), pa.int64(), *[pa.list_(pa.int32())] * 2, *[pa.binary()] * 4]
    names = [field.split()[0] for field in _SHARD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)


def _index(vocabulary: Vocabulary):
    size = len(vocabulary.hashes)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, postings = [], 0, 0
        for chunk in text_chunks(batches):
            data, bounds = text_bytes(chunk.column("text"))
            plain = _PLAIN[data]
            starts, ends, first = word_spans(plain, bounds)
            hit, term = vocabulary.find(plain, starts, ends)
            text = np.searchsorted(first, hit, side="right") - 1
            pairs, counts = np.unique(text * size + term, return_counts=True)
            ids = chunk.column("doc_id").to_numpy()
            held.append((ids, np.diff(first), pairs // size + documents, pairs % size, counts))
            documents += len(ids)
            postings += len(pairs)
            if documents >= SHARD_DOCUMENTS or postings >= SHARD_POSTINGS:
                yield _shard(held)
                held, documents, postings = [], 0, 0
        if held:
            yield _shard(held)

    return index


# Scores


@dataclass
class Statistics:
    """Documents with terms, their terms with repeats, and the weight of each term."""

    documents: int
    words: int
    weights: np.ndarray

    @classmethod
    def of(cls, documents: int, words: int, frequencies: np.ndarray) -> Statistics:
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in frequencies]
        return cls(documents, words, np.array(weights, np.int64))


class ShardLists:
    """Posting lists of one shard with what each posting adds to a score, and bounds by stretch."""

    def __init__(self, row: dict, statistics: Statistics) -> None:
        self.doc_ids = np.frombuffer(row["doc_ids"], "<i8")
        lengths = np.frombuffer(row["lengths"], "<i8")
        self.places = np.frombuffer(row["places"], "<i4")
        terms, sizes = np.array(row["terms"], np.int64), np.array(row["frequencies"], np.int64)
        ends = np.cumsum(sizes)
        self.spans = dict(zip(terms.tolist(), zip((ends - sizes).tolist(), ends.tolist(), strict=True), strict=True))
        slope = 10 + 90 * lengths * statistics.documents // max(statistics.words, 1)
        counts = np.frombuffer(row["counts"], "<i4").astype(np.int64)
        weights = np.repeat(statistics.weights[terms], sizes)
        self.gains = weights * (1_000_000_000 * counts // (1000 * counts + 8 * slope[self.places]))
        self.short = len(self.doc_ids) // SHORT_SHARE
        self._bounds: dict[int, np.ndarray] = {}

    def bounds(self, places: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """The largest gain of a list in each stretch of documents."""
        out = np.zeros(len(self.doc_ids) // STRETCH + 1, np.int64)
        if len(places):
            stretch = places // STRETCH
            begin = np.flatnonzero(np.diff(stretch, prepend=-1))
            out[stretch[begin]] = np.maximum.reduceat(gains, begin)
        return out

    def long_list(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        begin, end = self.spans[term]
        places, gains = self.places[begin:end], self.gains[begin:end]
        if term not in self._bounds:
            self._bounds[term] = self.bounds(places, gains)
        return places, gains, self._bounds[term]

    def best(self, terms: list[int], wanted: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the documents that could be among the ``wanted`` best and score ``least`` or more."""
        spans = [(t, *self.spans[t]) for t in terms if t in self.spans]
        short = [slice(a, b) for _, a, b in spans if b - a <= self.short]
        none = np.zeros(0, np.int64)
        summed = np.zeros(len(self.doc_ids), np.int64)
        for part in short:  # a document occurs once in a list
            summed[self.places[part]] += self.gains[part]
        touched = np.flatnonzero(summed)
        lists = [(touched, summed[touched], self.bounds(touched, summed[touched]))]
        lists += [self.long_list(t) for t, a, b in spans if b - a > self.short]
        if len(touched) >= wanted:  # their full scores can only be higher
            least = max(least, int(np.partition(summed[touched], -wanted)[-wanted]))
        lists.sort(key=lambda x: -int(x[2].max()))
        after = np.cumsum([0, *(int(x[2].max()) for x in lists[::-1])])[::-1]
        # Documents found only in lists whose bounds together stay below the least score are out.
        leading = [x[0] for x, rest in zip(lists, after, strict=False) if rest >= least]
        found, scores, at, step = none, none, 0, FIRST_STEP
        candidates = np.unique(np.concatenate([none, *leading]))
        reach = np.sum([x[2] for x in lists], axis=0)
        while at < len(candidates):
            now = candidates[at : at + step]
            now = now[reach[now // STRETCH] >= least]
            score, open_ = np.zeros(len(now), np.int64), reach[now // STRETCH]
            for places, gains, bound in lists:
                hit = np.minimum(np.searchsorted(places, now), len(places) - 1)
                gain = np.where(places[hit] == now, gains[hit], 0) if len(places) else 0
                score, open_ = score + gain, open_ - bound[now // STRETCH] + gain
                stay = open_ >= least
                now, score, open_ = now[stay], score[stay], open_[stay]
            found, scores = np.concatenate([found, now]), np.concatenate([scores, score])
            if len(found) > wanted:
                top = np.lexsort((found, -scores))[:wanted]
                found, scores = found[top], scores[top]
                least = max(least, int(scores[-1]))
            at, step = at + step, step * 2
        return self.doc_ids[found], scores


def _search(items: list[tuple], statistics: Statistics, wanted: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for batch in batches:
            for at in range(batch.num_rows):
                shard = ShardLists(batch.slice(at, 1).to_pylist()[0], statistics)
                for number, (_, terms) in enumerate(items):
                    ids, scores = best[number]
                    least = int(scores[-1]) if len(ids) == wanted else 1
                    found, gained = shard.best(terms, wanted, least)
                    ids, scores = np.concatenate([ids, found]), np.concatenate([scores, gained])
                    top = np.lexsort((ids, -scores))[:wanted]
                    best[number] = ids[top], scores[top]
        counts = [len(ids) for ids, _ in best]
        columns = [
            pa.array([item for (item, _), n in zip(items, counts, strict=True) for _ in range(n)], pa.int64()),
            pa.array(np.concatenate([ids for ids, _ in best])), pa.array(np.concatenate([s for _, s in best])),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return search


def _answered(texts: DataFrame, items: list[tuple], wanted: int) -> DataFrame:
    """The best documents of each task for one block of queries."""
    vocabulary = Vocabulary.of({term for _, terms in items for term in terms})
    shards = stored(texts.mapInArrow(_index(vocabulary), _SHARD), "postings")
    totals = shards.agg(F.sum("documents"), F.sum("words")).first()
    frequencies = np.zeros(len(vocabulary.hashes), np.int64)
    each = shards.select(F.explode(F.arrays_zip("terms", "frequencies")).alias("x")).groupBy("x.terms")
    for term, count in each.agg(F.sum("x.frequencies")).collect():  # one row for each term of the queries
        frequencies[term] = count
    statistics = Statistics.of(totals[0] or 0, totals[1] or 0, frequencies)
    telling = [(i, [n for t in terms if statistics.weights[n := vocabulary.numbers[t]] > 0]) for i, terms in items]
    return shards.mapInArrow(_search(telling, statistics, wanted), "item_id bigint, doc_id bigint, score bigint")


def best_documents(docs: DataFrame, queries: DataFrame, wanted: int = WANTED) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``wanted`` highest-scoring documents of each query, best first.

    ``queries`` has ``item_id`` and ``text``. Terms are runs of letters, digits
    and characters beyond ASCII, without regard to the case of A-Z. Each
    different term of a query adds to a document's score, more if it is rare
    in the corpus or frequent in the document, less if the document is long.
    Equal scores go by ascending ``doc_id``, and only scores above 0 count.
    Rows of ``queries`` with one ``item_id`` are one query with the terms of
    all; queries without terms get no rows. Null texts have no terms.
    Documents without ``doc_id`` are left out, and repeated ones rank each by
    itself. Further columns are ignored.
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = stored(
        queries.select(F.col("item_id").cast("bigint"), F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term"))
        .groupBy("item_id").agg(F.collect_set("term").alias("terms")),
        "query-terms",
    )
    blocks = max(1, math.ceil((terms.agg(F.sum(F.size("terms"))).first()[0] or 0) / BLOCK_TERMS))
    texts = ids_and_texts(docs).where("doc_id is not null")
    found = None
    for block in range(blocks):
        items = [tuple(r) for r in terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()]
        if items:
            best = _answered(texts, items, wanted)
            found = best if found is None else found.unionByName(best)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)
    return ranked.select("item_id", "rank", "doc_id", "score")


def documents_of_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents closest in wording to each benchmark item, among all documents."""
    return best_documents(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
