"""Token ids of documents, cut into pieces that fit a training sequence.

The byte-pair vocabulary is read from a tokenizer file in the common JSON
format, byte-level kind. The pieces of a document hold each of its ids once,
in order; all but the last are full.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from cabflow.llm.texts import ids_and_texts, text_chunks

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
VOCABULARY = "byte_bpe_50k.json"

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _letters_of_bytes() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible letter: itself if printable, else from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary as an encoder; special tokens written out in a text count as such."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    letters = _letters_of_bytes()
    ranks = {
        bytes(letters[c] for c in token): number
        for token, number in content["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, encoder: tiktoken.Encoding, end: int = END_OF_DOCUMENT) -> np.ndarray:
    """Ids of a text and the end mark, as unsigned 32-bit numbers."""
    return np.append(encoder.encode_to_numpy(text, allowed_special="all", disallowed_special=()), end).astype("<u4")


def cut(total: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the pieces of a document of ``total`` ids."""
    starts = np.arange(0, total, size)
    return starts, np.minimum(size, total - starts)


def tokenized(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's number and ids."""
    encoder = encoding(path)
    for chunk in text_chunks(batches):
        for number, text in zip(chunk.column("doc_id").to_pylist(), chunk.column("text").to_pylist(), strict=True):
            yield number, token_ids(text, encoder)


def shipped(docs: DataFrame, path: str | None) -> tuple[DataFrame, str]:
    """The documents' ids and texts, and the name under which tasks find the vocabulary file."""
    path = path or default_vocabulary()
    docs.sparkSession.sparkContext.addFile(path)
    return ids_and_texts(docs), os.path.basename(path)


def local_path(name: str) -> str:
    """Where a task finds a file that was sent along."""
    return SparkFiles.get(name)
