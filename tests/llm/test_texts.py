"""Quality scores, credentials, tokens, pieces and packing."""

from __future__ import annotations

import base64
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cabflow.llm import credentials, matrices, packing, pieces, quality, tokens
from cabflow.llm.texts import text_bytes


def test_quality_on_held_out_documents(spark, small):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    rows = quality.quality_scores(spark, small).collect()
    assert len(rows) == spark.read.parquet(f"{small}/documents.parquet").count()
    tested = [r for r in rows if r.held_out and r.doc_id in labels]
    assert len(tested) > 50
    assert np.mean([r.predicted == labels[r.doc_id] for r in tested]) > 0.9
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)


def test_characters_of_texts():
    texts = ["", "aß", "東京 \U0001f600", "", "plain", "é"]
    data, bounds = text_bytes(pa.array(texts))
    chars, begin = quality.characters(data, bounds)
    want = [int.from_bytes(c.encode()) for c in "".join(texts)]
    assert chars.tolist() == want and np.diff(begin).tolist() == [len(t) for t in texts]


def test_score_is_the_mean_evidence_of_words_and_character_ngrams():
    texts = ["größe  東京 ok", "ab", "", "one two\nthree größe"]
    evidence = np.random.default_rng(5).normal(size=1 << quality.TABLE_BITS).astype(np.float32)
    got = quality.evidence_per_text(*text_bytes(pa.array(texts)), evidence)
    entry_of = {}
    for text, score in zip(texts, got, strict=True):
        data = np.frombuffer(text.encode(), np.uint8)
        plain, found = text.replace("\n", " "), []
        for n, (entries, valid) in zip((3, 4), quality._grams(*quality.characters(data, np.array([0, len(data)]))), strict=False):
            # White space may begin or end an n-gram, but not lie within.
            starts = [i for i in range(len(text) - n + 1) if " " not in plain[i + 1 : i + n - 1]]
            assert np.flatnonzero(valid).tolist() == starts
            for i in starts:
                assert entry_of.setdefault(plain[i : i + n], entries[i]) == entries[i]
            found += entries[starts].tolist()
        words = quality._word_entries(data, np.array([0, len(data)]))[0].tolist()
        assert len(words) == len(text.split())
        assert score == pytest.approx(np.mean(evidence[words + found]) if text else 0, abs=1e-5)
    assert len(set(entry_of.values())) == len(entry_of)


def test_quality_of_odd_documents(spark, docs, no_docs, texts):
    labels = spark.createDataFrame([(4, 1), (15, 0), (None, 1), (5, None)], "doc_id bigint, label int")
    model = quality.fit(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert scores.keys() == texts.keys() and all(0 <= s <= 1 for s in scores.values())
    assert scores[1] == scores[2] and scores[4] > 0.5 > scores[15]
    kept = quality.good_documents(docs, model, 0.5)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.5}
    assert quality.score(no_docs, quality.fit(no_docs, labels)).count() == 0


@pytest.fixture(scope="module")
def made_up_credentials(spark):
    """None of these is a real credential; they are made up for the test."""
    rng = random.Random(1)
    rows = []
    for i in range(40):
        rows.append((2 * i, f"é \U0001f600 {base64.b64encode(rng.randbytes(36)).decode()} end"))
        rows.append((2 * i + 1, f"see user_profile_Image_final_version_{i} in archive/2021/Reports/summary{i}"))
    rows.append((100, "secret=ab token:abcdefgh \"API_KEY\": 'secret: abcdefgh' " + "deadbeef" * 4 + " AKIA" + "A" * 17))
    rows += [(101, None), (102, ""), (103, "password = hunter2hunter2 password=hunter2hunter2")]
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def test_credentials(made_up_credentials):
    report = {r.doc_id: r for r in credentials.credential_report(credentials.find_credentials(made_up_credentials)).collect()}
    assert sum("random" in report[2 * i].spans for i in range(40)) >= 36
    assert not any("random" in report[2 * i + 1].spans for i in range(40))
    text = made_up_credentials.where("doc_id = 100").first().text
    found = [(m.start(), m.end()) for m in re.finditer(r"token:abcdefgh|API_KEY\": 'secret|(deadbeef){4}|AKIAA+", text)]
    kinds = ("assign", "assign", "hex", "access")
    assert report[100].spans == ",".join(f"{k}:{a}:{b}" for k, (a, b) in zip(kinds, found, strict=True))
    assert report[101].spans == report[102].spans == "" and report[103].n_assign == 2


def test_keys_in_one_case_and_with_signs(spark):
    """All keys are made up for the test."""
    rng = random.Random(2)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "abcdefghijklmnopqrstuvwxyz0123456789"
    forms = [("", upper, 40), ("key-", lower, 32), ("sk_", lower, 40), ("KEY-", upper, 40)]
    rows = [
        (100 * n + i, f"see {prefix}{''.join(rng.choices(letters, k=length))} end")
        for n, (prefix, letters, length) in enumerate(forms) for i in range(40)
    ]
    rows += [(1000 + i, f"see user-profile-image-final-version-{i} in archive/2021/reports/summary_{i}") for i in range(40)]
    found = credentials.find_credentials(spark.createDataFrame(rows, "doc_id bigint, text string"))
    hits = [r.doc_id // 100 for r in found.where("size(credentials) > 0").collect()]
    assert all(hits.count(n) >= 34 for n in range(len(forms)))
    assert hits.count(10) <= credentials.FALSE_SHARE * len(hits)


def test_redaction(made_up_credentials, no_docs):
    texts = {r.doc_id: r.text for r in credentials.redact(made_up_credentials).collect()}
    assert texts[103] == "[REDACTED] [REDACTED]" and texts[101] is None and texts[102] == ""
    assert "version_3 in" in texts[7]
    assert credentials.redact(no_docs).columns == no_docs.columns and credentials.redact(no_docs).count() == 0


def _library(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _ids(texts) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    return {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in texts.items()}


def test_packing(docs, no_docs, texts):
    want, documents, sequences = _ids(texts), defaultdict(list), defaultdict(list)
    for row in packing.pack(docs).collect():
        documents[row.doc_id].append((row.start, bytes(row.ids)))
        sequences[row.sequence_id].append((row.offset, row.length))
    assert {i: b"".join(p for _, p in sorted(x)) for i, x in documents.items()} == {i: x.tobytes() for i, x in want.items()}
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert packing.pack(no_docs).count() == 0


def test_token_ids_are_not_exchanged(spark, docs):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        plan = packing.pack(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ids" in plan and "SortMergeJoin" not in plan


def test_plan_is_tight_and_complete():
    rng = np.random.default_rng(2)
    lengths, counts = np.unique(np.minimum(rng.geometric(1 / 500, 30_000), 2048), return_counts=True)
    placed = defaultdict(int)
    patterns = packing.pack_patterns(dict(zip(lengths.tolist(), counts.tolist(), strict=True)))
    for pack, count in patterns:
        assert sum(pack) <= 2048
        for length in pack:
            placed[length] += count
    assert placed == dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    assert sum(c for _, c in patterns) <= 1.01 * (lengths * counts).sum() / 2048 + 1


def test_matrices(docs, no_docs, texts):
    found = defaultdict(list)
    for row in matrices.token_matrices(docs).collect():
        ids, positions = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.positions, "<u4")
        assert len(ids) == row.n_rows * 2048 == row.segment_ends[-1]
        for begin, end, doc, start in zip([0, *row.segment_ends], row.segment_ends, row.segment_doc_ids, row.segment_starts, strict=False):
            assert np.array_equal(positions[begin:end], np.arange(end - begin)) and begin // 2048 == (end - 1) // 2048
            if doc is not None:
                found[doc].append((start, ids[begin:end].tobytes()))
    assert {i: b"".join(p for _, p in sorted(x)) for i, x in found.items()} == {i: x.tobytes() for i, x in _ids(texts).items()}
    assert matrices.token_matrices(no_docs).count() == 0


def test_best_fit_takes_the_smallest_room():
    assert matrices.best_fit(np.array([6, 5, 4, 3, 2]), 10) == [[0, 2], [1, 3, 4]]


def test_long_texts_without_spaces_equal_the_library():
    """Other scripts, random letters, words of every length, and repeating characters that are cut by their start."""
    model, library = (f(pieces.default_model()) for f in (pieces.PieceModel.load, _library))
    rng = random.Random(9)
    texts = [
        "".join(chr(rng.randrange(0x4E00, 0x5200)) for _ in range(20_000)), "x" * 3000, "_" * 1500, "ab" * 2000,
        "".join(rng.choices("abcdefghij0123ABC+/", k=20_000)), "thereforeandthen" * 300,
        " ".join("".join(rng.choices("etaoins", k=k)) for k in range(0, 1200, 7)), "",
    ]
    ids, bounds = model.encode(pa.array([f" {t}" if t else t for t in texts]))
    for text, begin, end in zip(texts, bounds, bounds[1:], strict=False):
        assert ids[begin:end].tolist() == library.encode(text)


def test_pieces_equal_the_library(docs, no_docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    encoded = pieces.encode(docs)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t or "") for i, t in texts.items()}
    assert {r.doc_id: r.text for r in pieces.decode(encoded).collect()} == {i: t or "" for i, t in texts.items()}
    assert pieces.encode(no_docs).count() == 0
