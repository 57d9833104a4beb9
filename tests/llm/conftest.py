"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omikron pi rho sigma tau".split()
SCHEMA = "doc_id long, text string, lang string, part int, turned string, node long"


def prose(seed: int, count: int) -> str:
    """Text of ``count`` words with little repetition."""
    random_ = random.Random(seed)
    return " ".join(random_.choice(WORDS) + random_.choice(WORDS)[:3] for _ in range(count))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, nulls, empty, very short and very long texts, and a repeated row."""
    base, passage = prose(1, 200), prose(2, 30)
    return [
        (5, base), (3, base), (9, base + " extra words"), (11, prose(3, 60) + " " + passage), (12, passage + "\n" + prose(4, 50)),
        (13, passage), (20, None), (21, ""), (22, " \n\t "), (23, "one two"), (24, "One TWO"), (25, "été naïve 東京 😀 x"),
        (26, prose(5, 40_000)), (27, "word " * 500), (28, "line one here\nline one here\n\nline two"), (28, "line one here\nline one here\n\nline two"),
        (None, "a row without an id"), (-4, "x" * 5000),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts with further columns, whose names some operators use themselves."""
    rows = [(doc_id, text, None if i % 2 else "en", i, None, 7) for i, (doc_id, text) in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
