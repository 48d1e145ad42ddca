"""Rows that repeat, by themselves in each operator and through the whole pipeline."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from cabflow.llm import credentials, exact, packing, simhash, suffixes, windows

COLUMNS = "doc_id bigint, text string, lang string"


def _passage(start: int, words: int = 60) -> str:
    rng = random.Random(start)
    return " ".join(f"word{rng.randrange(2000)}" for _ in range(words))


@pytest.fixture(scope="module")
def repeated(spark):
    """A row that repeats, one number on two texts, and texts without a number."""
    rows = [(1, _passage(0), "en")] * 3 + [(2, _passage(100), "en"), (2, _passage(300), "de"), (3, _passage(300), "de")]
    return spark.createDataFrame([*rows, (None, _passage(500), None), (None, _passage(500), None), (4, None, "en")], COLUMNS)


def test_one_copy_of_each_text_stays(repeated):
    texts = [_passage(0), _passage(100), _passage(300), _passage(500)]
    for distinct in (exact.distinct_documents(repeated), simhash.distinct_documents(repeated)):
        assert distinct.columns == repeated.columns
        assert Counter(r.text for r in distinct.collect()) == Counter([*texts, None])
    cut = windows.without_repeated_passages(repeated).collect()
    assert sorted(str(r.doc_id) for r in cut) == sorted(str(r.doc_id) for r in repeated.collect())
    assert Counter(r.text for r in cut if r.text) == Counter(texts)
    kept = [bytes(r.kept).decode() for r in suffixes.without_repeated_strings(repeated).collect()]
    assert Counter(filter(None, kept)) == Counter(texts)


def test_operators_on_single_rows_answer_for_each_repeat(repeated):
    assert Counter(r.doc_id for r in exact.duplicate_groups(repeated).collect())[1] == 3
    assert Counter(r.doc_id for r in simhash.near_duplicate_groups(repeated).collect())[1] == 3
    assert credentials.find_credentials(repeated).count() == repeated.count()
    pieces = packing.pack(repeated.where("doc_id = 1")).collect()
    assert len(pieces) == 3 and len({(p.sequence_id, p.offset) for p in pieces}) == 3


def _write(spark, rows, labels, folder):
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")


def test_stages_take_effect_one_after_another(spark, monkeypatch, tmp_path):
    """Good prose and junk, with copies, near copies, repeated rows, and a made-up password."""
    prose = [_passage(70 * i, 80) for i in range(60)]
    good = [(i, t, "en", None, None) for i, t in enumerate(prose)]
    junk = [(1000 + i, f"$$ {i} ## !! " * 20, "en", "s", 1) for i in range(60)]
    more = [(200, prose[0], "en", "s", 1), (201, prose[1] + " end", "en", "s", 1), good[2], (202, prose[3] + " password=hunter2hunter2", None, "s", 1)]
    _write(spark, good + junk + more, [(r[0], int(r[0] < 1000)) for r in good + junk], tmp_path)
    kept, stages = {}, []
    for name, stage in corpus_pipeline.STAGES:
        def watched(spark, docs, tables_dir, name=name, stage=stage):
            kept[name] = docs
            return stage(spark, docs, tables_dir)
        stages.append((name, watched))
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    after = {name: sorted(r.doc_id for r in docs.collect()) for name, docs in kept.items()}
    assert set(after["exact dedup"]) == {r[0] for r in good + more}
    assert after["near dedup"] == [*range(1, 60), 200, 201, 202]
    assert after["secret scan"] == [*range(1, 60), 200]
    assert after["packing"] == after["secret scan"]
    assert {p.doc_id for p in packed.collect()} == set(after["packing"])
    assert all(docs.columns == kept["quality classifier"].columns for docs in kept.values())


def test_documents_with_odd_rows(spark, data_root):
    """Nothing is lost but what a stage drops, and no text is packed twice."""
    packed = corpus_pipeline.run(spark, f"{data_root}/odd")
    pieces = packed.collect()
    assert len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces) > 300
    whole = Counter()
    for p in pieces:
        whole[p.doc_id] += p.length
    assert whole == {p.doc_id: p.doc_tokens for p in pieces}
