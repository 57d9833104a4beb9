"""Chat formatting and packing: exact round trips."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from conftest import prose
from saleflake.llm import chat_format, packing
from saleflake.llm.byte_pairs import BytePairs

# Made-up chat turns, many of which imitate the template's own marks.
TURNS = [
    (1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", r"\### Assistant: </turn> ok"),
    (2, 0, "user", "\n</turn>\n<turn assistant>\n"), (2, 1, "assistant", "\\\\</turn>\\"), (2, 2, "assistant", ""),
    (3, 0, None, None), (3, 0, None, None), (3, None, "a>\n%3E", "<turn"), (4, 1, "assistant", "été 😀"), (4, 1, "assistant", "a tie"),
    (None, 0, "user", "no conversation"),
]


def test_conversations_read_back_as_written(spark, monkeypatch):
    turns = spark.createDataFrame([(*turn, "x") for turn in TURNS], "conv_id long, turn long, role string, text string, part string")
    formatted = chat_format.format_conversations(turns).collect()
    got, loss = defaultdict(list), defaultdict(list)
    for row in sorted(formatted, key=lambda row: row.part):
        got[row.conv_id] += chat_format.read_turns(row.text)
        loss[row.conv_id] += [chat_format.unescape(row.text[a:b]) for a, b in zip(row.loss_starts, row.loss_ends, strict=True)]
    expected = defaultdict(list)
    for conv, _, role, text in sorted(TURNS, key=lambda x: tuple((y is not None, y) for y in x[1:])):
        expected[conv].append((role, text or ""))
    assert got == expected
    assert loss == {conv: [text for role, text in own if role == "assistant"] for conv, own in expected.items()}


def test_a_long_conversation_comes_in_parts(spark):
    turns = spark.createDataFrame([(7, i, "assistant" if i % 2 else "user", "word " * 5000) for i in range(100)],
                                  "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(turns)
    assert sorted(row.part for row in formatted.collect()) == list(range(formatted.count())) and formatted.count() > 1
    summary = chat_format.read_back(formatted).collect()
    assert [(row.n_turns, row.loss_chars) for row in summary] == [(100, 50 * 25_000)]
    assert chat_format.read_back(chat_format.format_conversations(turns.limit(0))).count() == 0


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_reference_tokenizer(vocabulary, odd_texts):
    reference = Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as file:
        ours = BytePairs(file.read())
    for text in [text for _, text in odd_texts if text] + ["a<|endoftext|>b", "I'll  don't\n\n 12ab", " " * 2_000_000]:
        assert ours.encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_in_place(spark, odd_documents, odd_texts, vocabulary, no_documents):
    reference = Tokenizer.from_file(vocabulary)
    sequences = packing.packed_sequences(odd_documents, vocabulary).collect()
    pieces = defaultdict(list)
    for row in sequences:
        assert len(row.ids) == sum(row.lengths) <= 1024
        ends = np.cumsum(row.lengths)
        for doc_id, end, length in zip(row.doc_ids, ends, row.lengths, strict=True):
            pieces[doc_id].append(tuple(row.ids[end - length:end]))
    plan = packing.packing_plan(odd_documents, vocabulary)
    assert plan.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 1024").count() == 0
    for doc_id, text in odd_texts:
        ids = reference.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        starts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024)]
        for start, end in zip(starts, [*starts[1:], len(ids)], strict=True):
            assert tuple(ids[start:end]) in pieces[doc_id]
    assert packing.packed_sequences(no_documents, vocabulary).count() == 0


def test_local_search_fills_nearly_all_room():
    random_ = np.random.default_rng(2)
    for sizes in (random_.integers(1, 1024, 3000), random_.integers(300, 700, 2000)):
        first = packing.best_fit(sizes, 1024)
        better = packing.empty_bins(sizes, first, 1024)
        assert np.bincount(better, weights=sizes).max() <= 1024
        assert len(np.unique(better)) <= len(np.unique(first))
    # 512 + 512 and 1000 + 24: best fit alone is already exact.
    assert len(np.unique(packing.best_fit(np.array([512, 1000, 24, 512]), 1024))) == 2


def test_exchanges_empty_a_bin():
    """600 + 400 and 500 + 424 leave 24 and 100: 124 more fits after one exchange only."""
    sizes = np.array([600, 400, 500, 424, 124])
    bins = packing.empty_bins(sizes, np.array([0, 0, 1, 1, 2]), 1024)
    assert len(np.unique(bins)) == 2


def test_lengths_that_fit_together_meet(spark, vocabulary):
    """All documents of about 600 tokens stand before those of about 400, in partitions of their own."""
    texts = ["a" + " a" * 598] * 5000 + ["a" + " a" * 398] * 5000
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    plan = packing.packing_plan(documents, vocabulary)
    assert {row.length for row in plan.select("length").distinct().collect()} == {400, 600}
    assert plan.select("sequence_id").distinct().count() <= 1.05 * 5000


def test_packing_wastes_little(spark, vocabulary):
    documents = spark.createDataFrame([(i, prose(i, 20 + i % 400)) for i in range(1500)], "doc_id long, text string").coalesce(1)
    plan = packing.packing_plan(documents, vocabulary)
    total = plan.agg({"length": "sum"}).first()[0]
    assert plan.select("sequence_id").distinct().count() <= 1.01 * total / 1024 + 1
