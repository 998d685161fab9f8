"""Small made-up documents, odd ones included: null and empty texts, copies, repeated rows, a missing id, clashing column names."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, id string, row int, print double"


def made_up_texts() -> list[str | None]:
    """Texts over a small vocabulary with exact copies, near copies, shared lines and a shared passage."""
    draw = random.Random(7)
    vocabulary = [f"{a}{b}" for a in ("ka", "Lo", "mi", "né", "pu") for b in ("ra", "ti", "so", "vex", "")]

    def words(count: int) -> list[str]:
        return draw.choices(vocabulary, k=count)

    line = "This line stands in many documents."
    passage = " ".join(words(60))
    base = words(120)
    texts: list[str | None] = [None, "", "  \n\t", "word", "one two three", line, line.upper() + "\n\nend", " ".join(base), " ".join(base)]
    for changes in (1, 2, 3, 12):
        copy = list(base)
        for place in draw.sample(range(len(copy)), changes):
            copy[place] = f"changed{place}"
        texts.append(" ".join(copy))
    for number in range(12):
        parts = [" ".join(words(draw.randrange(3, 90)))]
        parts += [f"  {line} "] * (number % 3 == 0) + [passage] * (number % 4 == 1)
        texts.append("\n".join(parts))
    texts.append("ab" * 400)
    texts.append("\n".join([" ".join(words(2000)), line] * 3))
    return texts


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, f"x{i}", i, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_docs(spark, texts):
    """Also a repeated row, an id with two texts, and a row without an id."""
    rows = [(i, t, None, i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], (10, "another text for an id", "", 0, 0.0), (None, texts[7], "", 0, 0.0)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
