"""The secret scan against a plain version of its patterns and tests, text by text."""

from __future__ import annotations

import math
import random
import re

from cabflow.llm import credentials
from cabflow.llm.texts import documents

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
FORMS = [("access", re.compile(r"AKIA[A-Z0-9]+"), 20), ("hex", re.compile(r"[0-9a-f]+"), 24)]
TOKEN = re.compile(r"[A-Za-z0-9+/_-]+")


def _bits(token: str) -> float | None:
    """Evidence that a token was generated: evenness of its characters, unless they show structure."""
    if not (re.search("[a-z]", token) and re.search("[A-Z]", token)):
        token = re.sub("[-+/_]", "", token)
    for pattern, alphabet, excess in credentials.ENCODINGS:
        if re.search(pattern, token):
            break
    else:
        return None
    x = [alphabet.find(c) for c in token.translate(str.maketrans("-_", "+/"))]
    n, letters = len(x), len(alphabet)
    distance = sum((x.count(v) - n / letters) ** 2 for v in range(letters)) / (n / letters)
    usual_distance, spread = letters - 1 + n * excess, math.sqrt(2 * (letters - 1) + 4 * n * excess)
    evenness = max((usual_distance - distance) / spread, 0)
    halves = [v >= letters / 2 for v in x]
    runs, high = 1 + sum(a != b for a, b in zip(halves, halves[1:], strict=False)), sum(halves)
    usual = 2 * high * (n - high) / n + 1
    runs_off = (runs - usual) / math.sqrt(max((usual - 1) * (usual - 2) / (n - 1), 0.01))
    mean = sum(x) / n
    together = sum((a - mean) * (b - mean) for a, b in zip(x, x[1:], strict=False))
    correlation = together / max(sum((v - mean) ** 2 for v in x), 1e-9)
    if abs(runs_off) > 3.3 or abs((correlation + 1 / n) * math.sqrt(n)) > 3.3:
        return None
    return 1 + evenness**2 / 2 / math.log(2)


def _least(bits: list[float], false_share: float) -> float:
    levels = [math.floor(min(b, 256) * 8) / 8 for b in bits]
    passing = [b for b in set(levels) if 2.0**-b * len(levels) <= false_share * sum(x >= b for x in levels)]
    return min(passing, default=math.inf)


def _known(text: str) -> list[tuple]:
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for place, (kind, pattern, least) in enumerate(FORMS, 1):
        found += [(m.start(), place, m.end(), kind) for m in pattern.finditer(text) if m.end() - m.start() >= least]
    return found


def _spans(texts: dict) -> dict:
    tokens = {
        i: [(m.start(), m.end(), b) for m in TOKEN.finditer(t) if len(m[0]) >= 20 and (b := _bits(m[0])) is not None]
        for i, t in texts.items()
    }
    least = _least([b for found in tokens.values() for _, _, b in found], credentials.FALSE_SHARE)
    out = {}
    for i, text in texts.items():
        known = _known(text)
        new = [(a, 3, b, "random") for a, b, bits in tokens[i] if bits >= least and not any(s < b and a < e for s, _, e, _ in known)]
        out[i] = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(known + new))
    return out


def _redacted(text: str, spans: str) -> str:
    out, at = [], 0
    for span in spans.split(",") if spans else []:
        start, end = map(int, span.split(":")[1:])
        if start >= at:
            out += [text[at:start], credentials.REDACTED]
        at = max(at, end)
    return "".join(out) + text[at:]


def _check(docs) -> dict:
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    want = _spans(texts)
    found = credentials.credential_report(credentials.find_credentials(docs)).collect()
    assert {r.doc_id: r.spans for r in found} == want
    assert {r.doc_id: r.text or "" for r in credentials.redact(docs).collect()} == {i: _redacted(t, want[i]) for i, t in texts.items()}
    return want


def test_all_sample_documents(spark, small):
    spans = _check(documents(spark, small).select("doc_id", "text"))
    assert sum(map(bool, spans.values())) > 10


def test_long_texts_full_of_tokens(spark):
    """Made-up keys, identifiers and passwords beside characters of up to four bytes; one text is a single token."""
    rng = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

    def key(size: int) -> str:
        return "".join(rng.choices(letters, k=size))

    makers = [
        lambda: key(40), lambda: f"password={key(9)}", lambda: "user_profile_image_final_version_2", lambda: "\U0001f600é",
        lambda: "deadbeef" * 4, lambda: "AKIA" + "A" * 17, lambda: f"token: {'0123456789abcdef' * 2}",
    ]
    rows = [(i, " ".join(rng.choice(makers)() for _ in range(size))) for i, size in enumerate([1, 2, 3, 4, 5, 900, 4000])]
    spans = _check(spark.createDataFrame([*rows, (10, key(50_000)), (11, None), (12, "")], "doc_id bigint, text string"))
    assert len(spans[6].split(",")) > 2000 and spans[10]
