"""Small documents for the training-data operators, odd rows included.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "se", "to") for b in ("", "n", "r", "st", "vel", "dan", "mo")]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    text = [draw.choice(WORDS) + str(draw.randrange(10)) * draw.randrange(2) for _ in range(words)]
    return " ".join(w + ("\n" if draw.random() < 0.08 else "") for w in text).strip()


def edited(text: str, every: int) -> str:
    words = text.split(" ")
    return " ".join("zz" + w if i % every == every - 1 else w for i, w in enumerate(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    base = prose(1, 120)
    rows: dict[int, str | None] = {i: prose(i + 10, 20 + 7 * i) for i in range(12)}
    rows |= {20: base, 21: base.upper(), 22: edited(base, 40), 23: edited(base, 60), 24: edited(base, 7), 25: base + " end"}
    rows |= {30: None, 31: "", 32: "  \n\t ", 33: "one", 34: "ONE", 35: "two words", 36: "É é", 37: "é é"}
    rows |= {40: prose(50, 3000) + " " + prose(1, 120), 41: "same " * 200, 42: "7" * 5000, 43: prose(3, 60) + " " + prose(3, 60)}
    rows |= {50 + i: prose(1, 120) if i % 2 else "hot text, copied often" for i in range(40)}
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names clash with those used inside."""
    rows = [(i, t, None if i % 5 else "en", "h", 1, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, h string, key int, size string").repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
