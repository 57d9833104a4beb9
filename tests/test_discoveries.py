"""Key discovery, misspellings, revenue levels, sketches and topic health against plain Python."""

from __future__ import annotations

import datetime
import random
from itertools import combinations

import numpy as np
import pytest

from saleflake import jobs
from saleflake.operators import key_discovery
from saleflake.operators.misspellings import one_edit_apart
from saleflake.plans.levels import SHORTEST, stretches
from saleflake.plans.topic_health import offset_gaps
from saleflake.schemas import MESSAGE_SCHEMA
from saleflake.streaming.activity import keep_activity, silent_partitions


@pytest.mark.parametrize("sample", [5000, 3])
def test_smallest_keys(spark, monkeypatch, sample):
    """Also where the sample rules out almost nothing."""
    monkeypatch.setattr(key_discovery, "SAMPLE", sample)
    chance = random.Random(2)
    rows = [tuple(chance.choice([None, "", "a", "b"]) for _ in range(3)) + (chance.randint(0, 40), number // 2) for number in range(60)]
    columns = list("pqrst")
    unique = {one for size in range(1, 5) for one in combinations(range(5), size) if len({tuple(row[i] for i in one) for row in rows}) == len(rows)}
    smallest = {one for one in unique if not any(set(other) < set(one) for other in unique)}
    found = key_discovery.smallest_keys(spark.createDataFrame(rows, "p string, q string, r string, s int, t int"), columns, 4)
    assert smallest and sorted(found) == sorted(tuple(columns[i] for i in one) for one in smallest)


def test_the_sample_rules_out_sets_that_repeat_late(spark, monkeypatch):
    tried, on_all_rows = [], key_discovery._ambiguous
    monkeypatch.setattr(key_discovery, "_ambiguous", lambda values, sets: tried.extend(sets) or on_all_rows(values, sets))
    rows = spark.range(0, 12_000, 1, 1).selectExpr("id", "id % 7000 AS early", "id % 11000 AS late")
    assert sorted(key_discovery.smallest_keys(rows, rows.columns, 2)) == [("early", "late"), ("id",)]
    assert sorted(tried) == [(0,), (1, 2)]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_texts_one_edit_apart(spark):
    chance = random.Random(6)
    texts = {"".join(chance.choice("aé😀 ") for _ in range(chance.randint(0, 5))) for _ in range(120)} | {"", "ab", "ba"}
    rows = [("x", one) for one in texts] + [("y", "ab"), ("y", "abc"), ("y", None), ("x", "ab")]
    found = one_edit_apart(spark.createDataFrame(rows, "field string, value string"), ["field"], "value").collect()
    expected = {("x", *sorted(pair)) for pair in combinations(texts, 2) if edits(*pair) == 1} | {("y", "ab", "abc")}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def cheapest(values: list[float]) -> list[tuple[int, int]]:
    """All ways to cut, by the definition."""
    count = len(values)
    price = 3 * sum((b - a) ** 2 for a, b in zip(values, values[1:], strict=False)) / (2 * (count - 1)) * np.log(count)
    options = []
    for cuts in range(count // SHORTEST):
        for places in combinations(range(SHORTEST, count), cuts):
            edges = [0, *places, count]
            if min(np.diff(edges)) >= SHORTEST:
                cost = sum(np.square(np.array(values[a:b]) - np.mean(values[a:b])).sum() for a, b in zip(edges, edges[1:], strict=False))
                options.append((round(cost + price * cuts, 6), cuts, places))
    edges = [0, *min(options)[2], count]
    return [(a, b - 1) for a, b in zip(edges, edges[1:], strict=False)]


def test_revenue_levels():
    assert stretches(np.full(12, 5.0)) == [(0, 11)]
    assert stretches(np.array([1.0, 900, 1, 900, 1])) == [(0, 4)]
    jump = np.array([100, 104, 98, 101, 99, 300, 304, 297, 301, 299.0])
    assert stretches(jump) == stretches(7 * jump) == [(0, 4), (5, 9)]
    for seed in range(40):
        chance = random.Random(seed)
        values = [chance.choice([0, 50, 60]) + chance.randint(0, 5) for _ in range(chance.randint(6, 14))]
        assert stretches(np.array(values, float)) == cheapest(values), seed


@pytest.mark.parametrize("size", [4, 1 << 20])
def test_offset_gaps(spark, size):
    """Runs that reach over the ends of one or several ranges stay in one piece."""
    chance = random.Random(9)
    state = {(part, offset): chance.choice(["missing", "rejected", "staged"]) if part or not 5 < offset < 22 else ("missing", "rejected")[offset > 13]
             for part in (0, 1) for offset in range(3, 90)}
    state |= {(part, end): "staged" for part in (0, 1) for end in (3, 89)} | {(2, 5): "staged"}
    expected, run = [], None
    for (part, offset), cause in sorted(state.items()):
        if run and (run[0], run[2] + 1, run[3]) == (part, offset, cause):
            run[2] = offset
        else:
            run = [part, offset, offset, cause]
            expected.append(run)
    sent = spark.createDataFrame([key for key, cause in state.items() if cause != "missing"] + [(2, 5)], "msg_partition int, msg_offset long")
    refused = spark.createDataFrame([key for key, cause in state.items() if cause == "rejected"], "msg_partition int, msg_offset long")
    found = sorted(map(tuple, offset_gaps(sent, refused, size).collect()))
    assert found == [(part, low, high, high - low + 1, cause) for part, low, high, cause in expected if cause != "staged"]


def test_silences_over_restarts_and_late_messages(spark, scratch):
    def at(day: int, hour: int) -> datetime.datetime:
        return datetime.datetime(2022, 3, day, hour)

    def send(*sent: tuple[int, datetime.datetime]) -> set[tuple]:
        rows = [(number, part, when, None) for number, (part, when) in enumerate(sent)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/sale_messages.parquet")
        keep_activity(jobs.message_stream(spark, scratch, 1), f"{scratch}/times", f"{scratch}/checkpoint").awaitTermination()
        return set(map(tuple, silent_partitions(spark, f"{scratch}/times").collect()))

    # Exactly a day is no silence; partition 1 has been silent since the first.
    assert send((0, at(1, 5)), (0, at(2, 5)), (0, at(4, 6)), (1, at(1, 0))) == {
        (0, at(2, 5), at(4, 6), 49.0), (1, at(1, 0), None, 78.0)}
    # A late message splits one silence, another ends one.
    assert send((0, at(3, 5)), (1, at(4, 0))) == {(0, at(3, 5), at(4, 6), 25.0), (1, at(1, 0), at(4, 0), 72.0)}
