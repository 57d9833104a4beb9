"""Repeated byte strings against a dictionary of all strings, and the sorted suffixes behind them."""

from __future__ import annotations

import hashlib
import random
from itertools import pairwise

import numpy as np
import pytest

from saleflake.llm import repeated_bytes as repeats
from saleflake.llm.collection_bwt import stretch_classes


@pytest.mark.parametrize("seed", range(40))
def test_equal_stretches_have_equal_numbers(seed):
    chance = random.Random(seed)
    strings = [bytes(chance.choice(b"ab") for _ in range(chance.randint(0, chance.choice([3, 30, 300])))) for _ in range(chance.randint(1, 12))]
    size = chance.randint(1, 9)
    offsets = np.cumsum([0] + [len(one) for one in strings])
    classes = stretch_classes(np.frombuffer(b"".join(strings), np.uint8), offsets, size).tolist()
    stretches = [one[at:at + size] for one in strings for at in range(len(one) - size + 1)]
    assert len(classes) == len(stretches)
    assert len(set(zip(classes, stretches, strict=True))) == len(set(classes)) == len(set(stretches))


def brute_force(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    """Every string of 100 bytes is looked up in a dictionary of the earlier ones."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        spans = sum(b > a for a, b in pairwise(b"\0" + gone))
        out.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(bytes(x for x, y in zip(data, gone, strict=True) if not y)).hexdigest()))
    return out


def found(spark, rows):
    table = spark.createDataFrame([(doc_id, text, 3, None) for doc_id, text in rows], "doc_id long, text string, part int, keys string")
    return sorted(map(tuple, repeats.repeated_bytes(table.repartition(3)).collect()), key=str)


def test_odd_texts(spark, odd_texts):
    rows = [row for row in odd_texts if len(row[1] or "") < 10_000]
    assert found(spark, rows) == sorted(brute_force(rows), key=str)


def test_common_line_copies_and_periods(spark):
    """One line in all documents, many copies of one text, near copies and texts that repeat themselves."""
    chance = random.Random(8)

    def words(count: int) -> str:
        return " ".join(chance.choice(["lorem", "ipsum", "dolor", "sit", "amet", "été", "東京"]) + str(chance.randint(0, 99)) for _ in range(count))

    line, copied = words(12)[:90], words(60)
    rows = [(number, f"{words(chance.randint(0, 40))}\n{line}\n{words(20)}") for number in range(5000)]
    rows += [(10_000 + number, copied) for number in range(300)]
    rows += [(20_000 + number, copied[:200 + number] + "changed" + copied[200 + number:]) for number in range(100)]
    rows += [(30_000, "x" * 3000), (30_001, "y" + "x" * 150), (30_002, "abcdefg" * 60), (30_003, "été" * 100), (30_004, "z" * 100), (30_005, "z" * 99)]
    assert found(spark, rows) == sorted(brute_force(rows), key=str)


def test_texts_keep_whole_characters(spark):
    text = "é" * 10 + "".join(chr(0x4E00 + number) for number in range(60))
    rows = spark.createDataFrame([(1, text), (2, "new " + text), (3, None)], "doc_id long, text string")
    left = dict(map(tuple, repeats.texts_without_repeated_bytes(rows).collect()))
    assert left == {1: text, 2: "new ", 3: ""}


def test_no_documents(spark, no_documents):
    assert repeats.repeated_bytes(no_documents).count() == 0
