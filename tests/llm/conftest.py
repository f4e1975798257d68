"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, measures int"


def made_up_rows() -> list[tuple]:
    """Invented texts: random words, copies, near copies, shared lines, junk, missing values."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(400)]

    def text(n: int) -> str:
        return "".join(w + draw.choice([" "] * 12 + ["\n", "  ", "\t", ". "]) for w in draw.choices(vocabulary, k=n))

    texts: list[str | None] = [text(draw.randint(1, 300)) for _ in range(60)]
    base = text(200).split()
    for _ in range(12):
        words = list(base)
        for at in draw.sample(range(len(words)), draw.randint(0, 9)):
            words[at] = draw.choice(vocabulary)
        texts.append(" ".join(words))
    shared = "A line that several documents have in common"
    texts += [f"{text(60)}\n{shared}\n{text(60)}\n  {shared.upper()}\t\n{text(5)}" for _ in range(5)]
    texts += [texts[3], texts[3], texts[60], None, "", " \n\t ", "one", "One", "two words", "### $$$ *** " * 40,
              "same words again " * 60, "é è " * 80, text(6000)]
    return [(3 * i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"host{i % 4}", None, "x", 1)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
