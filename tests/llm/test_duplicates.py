"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cabflow.llm import anchors, exact, simhash, suffixes, windows
from cabflow.llm.components import component_labels
from cabflow.llm.exact import CountingQuotientFilter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _digest(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    left, right = (rng.integers(0, 2**63, 500, dtype=np.uint64) for _ in range(2))
    right[:50] = left[:50]
    merged = CountingQuotientFilter.of(left).merge(CountingQuotientFilter.of(right))
    again = [CountingQuotientFilter.from_row(*piece.to_row()) for _, piece in merged.slices(7)]
    assert np.array_equal(np.concatenate([f.fingerprints() for f in again]), np.unique(np.concatenate([left, right])))
    assert sorted(np.concatenate([f.repeated() for f in again])) == sorted(left[:50])


def test_exact_groups(docs, texts):
    same = defaultdict(list)
    for i, text in texts.items():
        same[text or ""].append(i)
    for row in exact.duplicate_groups(docs).collect():
        text = texts[row.doc_id] or ""
        group = same[text]
        assert row[1:] == (max(group), len(group), max(group) == row.doc_id, _digest(text))
    assert exact.distinct_documents(docs).count() == len(same)


def _fingerprint(text: str) -> int:
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_groups(docs, texts):
    prints = {i: _fingerprint(t or "") for i, t in texts.items()}
    groups = {i: {i} for i in texts}
    for a in texts:
        for b in texts:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for member in groups[b]:
                    groups[member] = groups[a]
    got = simhash.near_duplicate_groups(docs).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (i, f"{prints[i]:016x}", min(groups[i])) for i in texts
    }


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_close_segments_share_a_codeword(bits):
    rng = np.random.default_rng(bits)
    one = rng.integers(0, 1 << 23, 5000)
    other = one.copy()
    for _ in range(bits):
        other ^= 1 << rng.integers(0, 23, len(one))
    a, b = simhash.nearby_codewords(one), simhash.nearby_codewords(other)
    assert ((a[:, :, None] == b[:, None, :]) & (a[:, :, None] >= 0)).any(axis=(1, 2)).all()


@pytest.mark.parametrize("full", [1_000_000, 100])
def test_all_links_within_reach_are_found(spark, monkeypatch, full):
    """Chains of fingerprints a few bits apart, and one dense group of over a thousand."""
    monkeypatch.setattr(simhash, "FULL_GROUP", full)
    rng = np.random.default_rng(3)
    chains = []
    for start in rng.integers(0, 2**63, 40, dtype=np.uint64):
        for _ in range(6):
            chains.append(int(start))
            for bit in rng.choice(64, 4, replace=False):
                start ^= np.uint64(1) << np.uint64(bit)
    dense = {int(chains[0]) ^ 1 << int(a) ^ 1 << int(b) for a, b in rng.integers(0, 64, (1500, 2))}
    values = np.array(sorted(set(chains) | dense), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    left, right = np.nonzero(near)
    want = simhash.local_roots(len(values), left, right)
    df = spark.createDataFrame([(int(v), i) for i, v in enumerate(values.view(np.int64))], "fingerprint bigint, node bigint")
    got = np.arange(len(values))
    for row in component_labels(simhash.fingerprint_links(df)).collect():
        got[row.node] = row.component
    assert np.array_equal(got, want)


def test_full_codewords_are_split():
    """Fingerprints that all share one codeword of the first segment go to groups of their own."""
    rng = np.random.default_rng(4)
    prints = rng.integers(0, 1 << 42, 3000, dtype=np.uint64) << np.uint64(22)
    batch = pa.record_batch({"fingerprint": prints.view(np.int64), "node": np.arange(3000)})
    sizes = []
    for full in (np.zeros(3 * 4096, bool), np.ones(3 * 4096, bool)):
        first = next(simhash._deal(10_000, full)(iter([batch])))
        sizes.append(np.unique(np.stack([first["code"], first["second"]]), axis=1, return_counts=True)[1].max())
    assert sizes[0] == 3000 and sizes[1] < 60


def test_repeated_passages(docs, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                keep[at : at + 20] = [False] * 20
            seen.add(window)
        want[i] = (len(words), keep.count(False), " ".join(w for w, k in zip(words, keep, strict=True) if k))
    got = {r.doc_id: tuple(r)[1:] for r in windows.without_repeated_passages(docs).collect()}
    assert got == want and want[5][1] == 60


@pytest.mark.parametrize("length", [5, 24, 50, 75])
def test_repeated_strings(docs, texts, length):
    seen, want = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone, own = np.zeros(len(data), bool), set()
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                gone[at : at + length] = True
            own.add(data[at : at + length])
        seen |= own
        spans = int(np.sum(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        want[i] = (len(data), int(gone.sum()), spans, _digest(np.frombuffer(data, np.uint8)[~gone].tobytes()))
    got = suffixes.without_repeated_strings(docs, length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def test_common_strings_get_one_name_over_partitions(spark):
    """A triple with most of the rows fills several partitions, which still agree on its name."""
    triples = [(i, 0, *((5, 5, 5) if i % 10 else (i % 7, i, 1))) for i in range(20_000)]
    df = spark.createDataFrame(triples, "doc_id bigint, position int, a bigint, b bigint, c bigint")
    names = {r.doc_id: r.name for r in suffixes.sorted_names(df).collect()}
    by_name = defaultdict(set)
    for i, _, *triple in triples:
        by_name[names[i]].add(tuple(triple))
    assert all(len(same) == 1 for same in by_name.values())
    ordered = [next(iter(by_name[name])) for name in sorted(by_name)]
    assert ordered == sorted({tuple(t[2:]) for t in triples})


def test_nothing_in_nothing_out(no_docs):
    assert exact.duplicate_groups(no_docs).count() == 0
    assert simhash.near_duplicate_groups(no_docs).count() == 0
    assert windows.without_repeated_passages(no_docs).count() == 0
    assert suffixes.without_repeated_strings(no_docs).count() == 0


def test_only_shared_stretches_are_sent_on():
    """Of texts made up for this test, only what two of them share leaves its slice of documents."""
    rng = np.random.default_rng(6)
    texts = ["".join(map(chr, rng.integers(97, 123, 5000))) for _ in range(20)]
    texts[7] = texts[7][:2000] + texts[3][1000:1400] + texts[7][2400:]
    table = pa.table({"doc_id": list(range(20)), "text": texts})
    sent = anchors._stretches(50, 8)((pa.scalar(0),), table, anchors._SHARED.empty_table())
    runs = anchors.Runs.joined([anchors.Runs.read(row) for row in sent.to_pylist()])
    assert set(runs.docs) == {3, 7} and 351 <= runs.sizes.sum() / 2 < 500


def test_messages_between_slices_stay_in_proportion_to_the_text(docs, texts, monkeypatch):
    seen, find = [], suffixes.repeated_runs

    def run(found, part, slices, length):
        seen.append(slices)
        return find(found, part, slices, length)

    monkeypatch.setattr(suffixes, "repeated_runs", run)
    monkeypatch.setattr(suffixes, "slice_count", lambda spark: 4 * 500)
    suffixes.without_repeated_strings(docs)
    assert 1 < seen[0] ** 2 <= max(64, sum(len((t or "").encode()) for t in texts.values()) / 10_000)
