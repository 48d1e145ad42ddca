"""Manifests against a tree built by hand, leaf by leaf."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cabflow.llm import merkle

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, place string, node int, tree string"


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars, *_) -> str:
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return _digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def _grow(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The root of the given leaves, and for each leaf its siblings level by level."""
    proofs, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for proof, i in zip(proofs, at, strict=True):
            run = level[i // 8 * 8 : i // 8 * 8 + 8]
            proof += run[: i % 8] + run[i % 8 + 1 :]
        level = [_digest(*level[i : i + 8]) for i in range(0, len(level), 8)]
        at = [i // 8 for i in at]
    return level[0], proofs


def _expected(rows: list[tuple]) -> list[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees, out = [], []
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(*r)))
        trees.append((own, *_grow([_leaf(*r) for r in own])))
    root, above = _grow([subroot for _, subroot, _ in trees])
    for (own, subroot, proofs), upper in zip(trees, above, strict=True):
        out += [(r[0], _leaf(*r), subroot, root, _digest(*proof, *upper)) for r, proof in zip(own, proofs, strict=True)]
    return out


def _documents(sizes: dict[str | None, int]) -> list[tuple]:
    rows = []
    for lang, size in sizes.items():
        for i in range(size):
            text = [None, "", f"Text {i} é\U0001f600", "x" * 3000][min(i % 7, 3)]
            rows.append((len(rows) * 7 % 1009, text, lang, None if i % 3 else "web", i if i % 5 else None, "p", 1, None))
    return rows


@pytest.mark.parametrize(
    "sizes",
    [
        {"en": 530, "de": 64, None: 9, "zh": 1, "": 8, "é": 2},
        {"en": 70},
        {"en": 1},
        {f"l{i:02}": 1 + i % 3 for i in range(75)},
    ],
)
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rows = _documents(sizes)
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    got = merkle.verified(merkle.manifest(docs)).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(_expected(rows))
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_missing_numbers_and_repeated_rows_are_leaves(spark):
    rows = [(None, "a", "en", "s", 1, "", 1, ""), (3, "b", "en", "s", 1, "", 1, ""), (3, "b", "en", "s", 1, "", 1, "")]
    rows += [(3, "c", "en", "s", 1, "", 1, ""), (-4, None, None, None, None, None, None, None)] * 2
    got = merkle.verified(merkle.manifest(spark.createDataFrame(rows, COLUMNS))).collect()
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, _expected(rows)))


def test_changed_documents_do_not_verify(spark):
    docs = spark.createDataFrame(_documents({"en": 40, "de": 3}), COLUMNS)
    changed = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    proofs = merkle.manifest(docs, merkle.leaf({"text": changed}))
    for row in merkle.verified(proofs).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert row.verified == (row.doc_id % 2 == 1 or row.text is None)
        assert row.verified == (row.folded_root == row.root)


def test_no_documents(spark):
    assert merkle.verified(merkle.manifest(spark.createDataFrame([], COLUMNS))).count() == 0
