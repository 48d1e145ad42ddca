"""Documents made up for these tests, with the odd cases every operator has to bear."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id bigint, text string, part string, fingerprint string, rank string"


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoin shrdlu"[:6], k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Nulls, empty and blank texts, copies, near copies, shared passages, other scripts, a very long text."""
    passage = _prose(1, 60)
    long = _prose(2, 40_000)
    return {
        1: None,
        2: "",
        3: " \n\t ",
        4: passage,
        5: passage,
        6: passage.upper(),
        7: _prose(3, 30) + "\n" + passage + "\n" + _prose(4, 30),
        8: _prose(5, 10) + " " + passage + " " + passage,
        9: long,
        10: long + " end",
        11: "Größe 東京 \U0001f600 é " + passage[:90],
        12: "one two three",
        13: "One  two\nthree ",
        -14: passage[:200],
        15: "x" * 5000,
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Further columns bear names that operators use themselves, and hold nulls."""
    rows = [(i, t, None, "f" if i % 2 else None, "r") for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
