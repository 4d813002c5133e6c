"""Made-up documents for the corpus operators: copies, near copies and odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, source string, id string, key int, size int, a int, component string"


def near_copy(text: str, changes: int, rng: random.Random) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """(doc_id, text, source): invented text with groups of copies, ties, nulls, empty and long texts."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "Ne", "su") for b in ("ra", "to", "vi", "zu", "x.", "é,")]
    texts: list[str | None] = []
    for n in (1, 2, 3, 4, 5, 6, 8, 12, 20, 40, 80, 150, 400):
        base = " ".join(rng.choices(vocabulary, k=n))
        texts += [base, base.upper(), base + " tail", near_copy(base, 1, rng), near_copy(base, max(1, n // 50), rng)]
        texts += [near_copy(base, max(1, n // 25), rng) for _ in range(3)]
    lines = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 25))) for _ in range(12)]
    texts += ["\n".join(near_copy(x, rng.randint(0, 2), rng) for x in rng.sample(lines, 5)) for _ in range(15)]
    texts += [None, None, "", "", " \t\n", "\x1ca b c \x0b d", "the same line\nthe same line", " ".join(rng.choices(vocabulary, k=9000))]
    rows = [(i * 7 % 1009, text, rng.choice(["web", "web", "books", "code", None])) for i, text in enumerate(texts)]
    return rows + rows[3:6]  # repeated rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows as a table with further columns whose names operators also use."""
    return spark.createDataFrame([(*r, "x", None, 1, 2, "y") for r in odd_rows], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
