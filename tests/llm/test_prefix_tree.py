"""The tree of conversation beginnings against a plain grouping of all prefixes."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from saleflake.llm import prefix_tree as tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    out = set()
    for node, ids in members.items():
        subtree = [x for x in members if x[:len(node)] == node]
        ends = sorted(x for x in ids if len(conversations[x]) == len(node))
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in subtree if x)
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                 sum(len(x) == len(node) + 1 for x in subtree),
                 sum(not any(len(y) == len(x) + 1 and y[:len(x)] == x for y in members) for x in subtree), saved,
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    """Many copies of one conversation, a long one, some without turns, and texts that repeat often."""
    chance = random.Random(5)
    texts = ["", "a", "one two", " three  words\there ", "été 東京"]
    out = {number: [(chance.choice(["user", "assistant"]), chance.choice(texts)) for _ in range(chance.choice([0, 1, 1, 2, 3, 5]))]
           for number in range(-3, 150)}
    out |= {200_000 + 7 * number: [("user", "hello there"), ("assistant", "same")] for number in range(80)}
    out[999_999] = [("user", f"turn {number}") for number in range(120)]
    return out


@pytest.mark.parametrize("cells", [1 << 20, 130, 8])
def test_nodes_equal_grouped_prefixes(spark, cells):
    """Whatever the size of the blocks, and so however many nodes go on in the next one."""
    conversations = made_up_conversations()
    rows = [(conv_id, number, role, text, "other") for conv_id, turns in conversations.items() for number, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(x,) for x in conversations], "conv_id long")
    nodes = tree.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, cells)
    found = nodes.select(*COLUMNS).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == brute_force(conversations)


def test_odd_turns(spark):
    """Null places come first, nulls are empty texts, repeated rows count twice, rows without an id are left out."""
    rows = [(1, 2, "user", "b", ""), (1, None, None, None, ""), (2, 0, "", "", ""), (2, 1, "user", "b", ""), (3, 5, "user", "b", ""),
            (3, 5, "user", "b", ""), (None, 1, "user", "b", "")]
    nodes = tree.prefix_tree(spark.createDataFrame(rows, SCHEMA)).select(*COLUMNS).collect()
    assert set(map(tuple, nodes)) == brute_force({1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("user", "b")] * 2})


def test_no_conversations(spark):
    assert tree.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
