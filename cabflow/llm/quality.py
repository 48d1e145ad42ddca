"""Text quality scores from learned subword vectors.

A document is the average of the vectors of its words and of its n-grams of
three and four characters (which may take in the white space beside a word),
all hashed into one table of vectors. A softmax layer turns the average into
class probabilities. Vectors and layer are trained together by stochastic
gradient descent on a bounded sample of labelled documents. Because the average
is linear, a trained model scores a text by adding up one number for each of
its words and n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.texts import IS_WORD, documents, ids_and_texts, range_hashes, text_bytes, text_chunks, word_spans
from cabflow.sources.tables import read_table

TABLE_BITS = 18
DIMENSIONS = 8
EPOCHS = 8
LEARNING_RATE = 0.3
MAX_TRAINING_DOCUMENTS = 5000
KEEP_FROM = 0.3
HOLD_OUT_ONE_IN = 5

_PACK = np.uint32(2654435761)


@dataclass
class SubwordModel:
    """Vectors by hashed subword, and the softmax layer over their average (classes 0 and 1)."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def evidence(self) -> np.ndarray:
        """What each table entry adds for class 1 against class 0."""
        return (self.vectors @ (self.layer[1] - self.layer[0])).astype(np.float32)


def characters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One number for each character of UTF-8 texts (its bytes in a row), and where each text begins among them."""
    follows = data & 0xC0 == 0x80
    if not follows.any():
        return data.astype(np.uint32), bounds
    starts = np.flatnonzero(~follows)
    sizes = np.diff(starts, append=len(data))
    chars = data[starts].astype(np.uint32)
    for step in (1, 2, 3):
        longer = np.flatnonzero(sizes > step)
        chars[longer] = chars[longer] << np.uint32(8) | data[starts[longer] + step]
    return chars, np.searchsorted(starts, bounds)


def _grams(chars: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, table entries by first character, and which characters begin an n-gram."""
    inside = IS_WORD[np.minimum(chars, 0xFF)]
    plain = np.where(inside, chars, 0x20).astype(np.uint32)
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    for length in (3, 4):
        count = len(chars) - length + 1
        if count <= 0:
            continue
        packed = np.full(count, length, np.uint32)
        valid = text[:count] == text[length - 1 :]
        for step in range(length):
            packed = packed * np.uint32(257) + plain[step : step + count]
            if 0 < step < length - 1:
                valid &= inside[step : step + count]
        packed ^= packed >> np.uint32(15)
        yield (packed * _PACK) >> np.uint32(32 - TABLE_BITS), valid


def _word_entries(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_spans(data, bounds)
    return range_hashes(data, starts, ends) >> np.uint64(64 - TABLE_BITS), first


def subword_bag(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table entries of one text and the share of each (none for a text without subwords)."""
    bounds = np.array([0, len(text)])
    entries = [_word_entries(text, bounds)[0].astype(np.int64)]
    entries += [found[valid].astype(np.int64) for found, valid in _grams(*characters(text, bounds))]
    together = np.concatenate(entries)
    ids, counts = np.unique(together, return_counts=True)
    return ids.astype(np.uint32), (counts / max(len(together), 1)).astype(np.float32)


def evidence_per_text(data: np.ndarray, bounds: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Average evidence over the words and n-grams of each text; 0 for a text without any."""
    entries, first = _word_entries(data, bounds)
    sums = np.concatenate([[0.0], np.cumsum(evidence[entries], dtype=np.float64)])
    total, count = sums[first[1:]] - sums[first[:-1]], np.diff(first).astype(np.float64)
    chars, bounds = characters(data, bounds)
    for found, valid in _grams(chars, bounds):
        edges = np.minimum(bounds, len(found))
        sums = np.concatenate([[0.0], np.cumsum(np.where(valid, evidence[found], 0), dtype=np.float64)])
        total += sums[edges[1:]] - sums[edges[:-1]]
        seen = np.concatenate([[0], np.cumsum(valid)])
        count += seen[edges[1:]] - seen[edges[:-1]]
    return total / np.maximum(count, 1)


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS,
          rate: float = LEARNING_RATE, seed: int = 7) -> SubwordModel:
    """Stochastic gradient descent on the log loss, one document a step, with a falling rate."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    layer[1], layer[0] = rng.normal(0, 1, (2, DIMENSIONS))
    steps = epochs * len(bags)
    for step, at in enumerate(np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)]) if bags else []):
        now = rate * (1 - step / steps)
        ids, shares = bags[at]
        average = shares @ vectors[ids] if len(ids) else np.zeros(DIMENSIONS, np.float32)
        logits = layer @ average + bias
        odds = np.exp(logits - logits.max())
        error = odds / odds.sum()
        error[labels[at]] -= 1
        if len(ids):
            # Dividing by the squared shares makes a step move the average alike for short and long texts.
            vectors[ids] -= (now / (shares @ shares)) * shares[:, None] * (error @ layer)
        layer -= now * np.outer(error, average)
        bias -= now * error
    return SubwordModel(vectors, layer, bias)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        data, bounds = text_bytes(chunk.column("text"))
        bags = [subword_bag(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                chunk.column("doc_id"),
                chunk.column("label"),
                pa.array([ids.tobytes() for ids, _ in bags], pa.binary()),
                pa.array([shares.tobytes() for _, shares in bags], pa.binary()),
            ],
            ["doc_id", "label", "ids", "shares"],
        )


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda r: (r["doc_id"], r["label"]))
    bags = [(np.frombuffer(r["ids"], np.uint32), np.frombuffer(r["shares"], np.float32)) for r in rows]
    model = train(bags, np.array([r["label"] for r in rows], int))
    parts = [pa.array([x.astype("<f4").tobytes()], pa.binary()) for x in (model.vectors, model.layer, model.bias)]
    yield pa.RecordBatch.from_arrays(parts, ["vectors", "layer", "bias"])


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> SubwordModel:
    """Train on at most ``max_documents`` labelled documents, chosen by a hash of their number.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows with a null in
    either do not count. Executors turn the whole texts into bags of
    subwords; one task trains on the bounded sample. Without any labelled
    document the model scores every text 0.5 or near it.
    """
    sample = (
        labels.select("doc_id", F.col("label").cast("int").alias("label"))
        .where("doc_id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    bags = ids_and_texts(docs).join(F.broadcast(sample), "doc_id").mapInArrow(
        _bags, "doc_id bigint, label int, ids binary, shares binary"
    )
    row = bags.repartition(1).mapInArrow(_train, "vectors binary, layer binary, bias binary").first()
    vectors, layer, bias = (np.frombuffer(x, "<f4") for x in row)
    return SubwordModel(vectors.reshape(-1, DIMENSIONS), layer.reshape(2, DIMENSIONS), bias)


def score(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """(doc_id, score) for every document: the probability of class 1 from its whole text.

    Null and empty texts get the probability that the bias alone gives.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.evidence())
    offset = float(model.bias[1] - model.bias[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            logit = offset + evidence_per_text(*text_bytes(chunk.column("text")), shared.value)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(logit, -500, 500))))], ["doc_id", "score"]
            )

    return ids_and_texts(docs).mapInArrow(run, "doc_id bigint, score double")


def held_out() -> F.Column:
    """Whether a document is kept from training: a fixed fifth by checksum of its number."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLD_OUT_ONE_IN == 0


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality labels of the documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return labels.select("doc_id", F.col("quality").alias("label"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labels outside the held-out fifth."""
    docs = documents(spark, tables_dir)
    model = fit(docs, training_labels(spark, tables_dir))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )


def good_documents(docs: DataFrame, model: SubwordModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents whose score reaches ``keep_from``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model.evidence())
    offset = float(model.bias[1] - model.bias[0])
    least = math.log(keep_from / (1 - keep_from))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            logit = offset + evidence_per_text(*text_bytes(chunk.column("text")), shared.value)
            yield chunk.filter(pa.array(logit >= least))

    return docs.mapInArrow(run, docs.schema)
