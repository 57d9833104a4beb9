"""Near duplicates, repeated passages and test passages against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from conftest import prose
from saleflake.llm import decontaminate, near_duplicates, repeated_passages
from saleflake.llm.components import connected
from saleflake.llm.phrase_index import PhraseIndex

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def brute_components(texts) -> dict[int, int]:
    sets = {}
    for doc_id, text in texts:
        words = WORD.findall(lower(text))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a, one in sets.items():
            for b, other in sets.items():
                if one and other and 100 * len(one & other) >= 85 * len(one | other):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def edited(text: str, seed: int, edits: int) -> str:
    random_ = random.Random(seed)
    words = text.split()
    for _ in range(edits):
        words[random_.randrange(len(words))] = f"edit{random_.random()}"
    return " ".join(words)


def test_near_duplicates_of_odd_rows(odd_documents, odd_texts):
    got = {(row.doc_id, row.component_id, row.kept) for row in near_duplicates.near_duplicates(odd_documents).collect()}
    expected = {(a, b, a == b) for a, b in brute_components([x for x in odd_texts if x[0] is not None]).items()}
    assert got == expected | {(None, None, True)}


def test_near_copies_of_one_base_link_as_brute_force_says(spark):
    """Many copies with more and fewer edits: some link to the base, some only to each other, some to none."""
    base = prose(10, 150)
    texts = [(i, edited(base, i, i % 9)) for i in range(60)]
    texts += [(100 + i, edited(texts[8][1], 100 + i, 1)) for i in range(5)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    got = {row.doc_id: row.component_id for row in near_duplicates.near_duplicates(frame).collect()}
    assert got == brute_components(texts)
    assert len(set(got.values())) > 3


def test_similarity_decides_what_is_a_near_duplicate(spark):
    """Four changed words in 200 leave about 81 percent of the shingles in common."""
    words = [f"w{i}" for i in range(200)]
    changed = [f"x{i}" if i in (20, 60, 100, 140) else word for i, word in enumerate(words)]
    documents = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert near_duplicates.without_near_duplicates(documents).count() == 2
    assert [row.doc_id for row in corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()] == [1]
    assert near_duplicates.least_matches(85) == 16 and near_duplicates.least_matches(80) < 16


def test_one_document_of_each_group_stays(odd_documents, no_documents):
    kept = near_duplicates.without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [row.doc_id for row in kept.collect()]
    assert sorted(ids, key=str) == sorted([3, 11, 12, 13, 20, 21, 22, 23, 25, 26, 27, 28, None, -4], key=str)
    assert near_duplicates.without_near_duplicates(no_documents).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 299)]
    roots = {row.node: row.root for row in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {299: 299, 300: 299}


def brute_passages(texts):
    words = [(doc_id, WORD.findall(text or "")) for doc_id, text in texts]
    first: dict[tuple, float] = {}

    def order(doc_id):
        return float("inf") if doc_id is None else doc_id

    for doc_id, own in words:
        for i in range(len(own) - 12):
            key = tuple(own[i:i + 13])
            first[key] = min(first.get(key, float("inf")), order(doc_id))
    for doc_id, own in words:
        gone = set()
        for i in range(len(own) - 12):
            if first[tuple(own[i:i + 13])] < order(doc_id):
                gone.update(range(i, i + 13))
        kept = " ".join(word for i, word in enumerate(own) if i not in gone)
        yield doc_id, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()


def test_repeated_passages_of_odd_rows(odd_documents, odd_texts, no_documents):
    got = sorted(map(tuple, repeated_passages.repeated_passages(odd_documents).collect()), key=str)
    assert got == sorted(brute_passages(odd_texts), key=str)
    assert repeated_passages.repeated_passages(no_documents).count() == 0


def test_passages_at_every_alignment(spark):
    """A shared passage is found however many words stand before it in either text."""
    shared = prose(20, 13)
    texts = [(i, f"{f'before{i} ' * i}{shared} after{i}") for i in range(15)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    assert {row.doc_id: row.n_removed for row in repeated_passages.repeated_passages(frame).collect()} == {i: 13 * (i > 0) for i in range(15)}


def test_phrase_index_finds_every_occurrence():
    random_ = np.random.default_rng(1)
    for size in (1, 2, 50, 400):
        symbols = random_.integers(1, 4, size)
        phrases = random_.integers(1, 5, (20, 3))
        rows, starts = PhraseIndex(symbols, 4).find(phrases)
        found = {(int(a), int(b)) for a, b in zip(rows, starts, strict=True)}
        assert found == {(r, s) for r in range(20) for s in range(size - 2) if list(symbols[s:s + 3]) == list(phrases[r])}


@pytest.fixture(scope="module")
def items(spark):
    rows = [(1, prose(2, 30)), (10, "One, two"), (2, "东京"), (3, None), (None, "line one"), (4, "..."), (1, "line two"), (5, "WORD " * 12)]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_contamination_of_odd_rows(odd_documents, odd_texts, items, no_documents):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases: dict[tuple, set[str]] = {}
    for name, text in items.collect():
        words = split.findall(lower(text)) if name is not None else []
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            phrases.setdefault(tuple(words[i:i + size]), set()).add(str(name))
    expected = []
    for doc_id, text in odd_texts:
        words, hit, names = split.findall(lower(text)), set(), set()
        for size in {len(x) for x in phrases}:
            for i in range(len(words) - size + 1):
                if found := phrases.get(tuple(words[i:i + size])):
                    names |= found
                    hit.update(range(i, i + size))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        expected.append((doc_id, len(words), len(hit), len(names), digest, bool(hit)))
    got = map(tuple, decontaminate.contamination(odd_documents, items).collect())
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert decontaminate.contamination(no_documents, items).count() == 0


def test_phrases_in_parts_give_the_whole_result(odd_documents, items, monkeypatch):
    at_once = sorted(map(str, decontaminate.contamination(odd_documents, items).collect()))
    cut_at_once = sorted(map(str, decontaminate.without_test_passages(odd_documents, items).collect()))
    monkeypatch.setattr(decontaminate, "PART_PHRASES", 4)
    assert len(decontaminate.phrases_of(items)[0]) > 3
    assert sorted(map(str, decontaminate.contamination(odd_documents, items).collect())) == at_once
    assert sorted(map(str, decontaminate.without_test_passages(odd_documents, items).collect())) == cut_at_once


def test_without_items_nothing_is_contaminated(odd_documents, items):
    assert decontaminate.contamination(odd_documents, items.limit(0)).where("contaminated").count() == 0


def test_test_passages_are_cut_and_the_rest_stays(spark, items):
    documents = spark.createDataFrame([(1, "Start, one two. End!"), (2, "one TWO"), (3, None), (4, "clean  text\n"), (5, "été (one two)")],
                                      "doc_id long, text string")
    got = {row.doc_id: row.text for row in decontaminate.without_test_passages(documents, items).collect()}
    assert got == {1: "Start, . End!", 3: None, 4: "clean  text\n", 5: "été ()"}
