"""Find and cut passages of evaluation sets in training documents.

A test phrase is ``WINDOW`` consecutive words of an item (all its words, if it has
fewer). Spark collects the distinct phrases with their items and splits them into parts
by their hash. Each task looks up its documents' word runs in one part after another,
then indexes each block that shares any with an FM-index and searches the phrases of
all parts in it backwards. So neither a task nor the driver holds more than one part.
Words that no phrase has cannot be part of a match, so only runs of known words enter
the index; the result is the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleflake.llm.phrase_index import PhraseIndex
from saleflake.llm.tables import stored
from saleflake.llm.words import LETTERS_AND_DIGITS, TextBlock, blocks, covered

WINDOW = 10
# Pairs of a phrase and an item in one part, about.
PART_PHRASES = 500_000
SHARD_BYTES = 2 << 20
# Text that is looked up in a part before the next part is read.
HELD_BYTES = 16 << 20


@dataclass
class Phrases:
    """Word hashes in order, and per phrase length the phrases as word numbers with the items that have them."""

    words: np.ndarray
    by_length: list[tuple[np.ndarray, list[list[str]]]]


def _item_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, words, item_id) of every test phrase: its hash, and those of its words."""
    for batch in blocks(batches):
        block = TextBlock(batch.column("text"), LETTERS_AND_DIGITS, lower=True)
        for size in np.unique(np.minimum(block.counts, WINDOW)).tolist():
            if size:
                at, keys = block.windows(size)
                own = np.minimum(block.counts, WINDOW)[block.text_of[at]] == size
                at, keys = at[own], keys[own]
                words = block.hashes[at[:, None] + np.arange(size)].view(np.int64)
                yield pa.record_batch({
                    "key": pa.array(keys.view(np.int64)),
                    "words": pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * size, pa.array(words.ravel())),
                    "item_id": batch.column("item_id").take(pa.array(block.text_of[at]))})


def phrases_of(items: DataFrame) -> tuple[list[Broadcast], list[int]]:
    """The distinct test phrases of ``items`` (item_id, text) in parts by ascending key, and their lengths.

    Items without an id or words are ignored.
    """
    spark = items.sparkSession
    phrases = stored(
        items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
        .where("item_id is not null and text is not null")
        .mapInArrow(_item_phrases, "key long, words array<long>, item_id string")
        .groupBy("key").agg(F.first("words").alias("words"), F.collect_set("item_id").alias("items")), "phrases")
    sizes = {row["size"]: row["pairs"] for row in
             phrases.groupBy(F.size("words").alias("size")).agg(F.sum(F.size("items")).alias("pairs")).collect()}
    count = -(-sum(sizes.values()) // PART_PHRASES)
    parts = []
    for part in range(count):
        rows = phrases.where(F.expr(f"shiftright(shiftrightunsigned(key, 32) * {count}L, 32) = {part}")).toArrow()
        if len(rows):
            order = np.argsort(rows.column("key").to_numpy().view(np.uint64))
            parts.append(spark.sparkContext.broadcast(rows.take(pa.array(order)).combine_chunks()))
    return parts, sorted(sizes)


def _joined(found: list[pa.Table]) -> Phrases:
    """The phrases of several tables, ready to be searched."""
    by_length: dict[int, tuple[list, list]] = {}
    for table in found:
        for words, items in zip(table.column("words").to_pylist(), table.column("items").to_pylist(), strict=True):
            own = by_length.setdefault(len(words), ([], []))
            own[0].append(words)
            own[1].append(items)
    tables = [(np.array(words, dtype=np.int64).view(np.uint64), items) for words, items in by_length.values()]
    known = np.unique(np.concatenate([words.ravel() for words, _ in tables]))
    return Phrases(known, [(np.searchsorted(known, words) + 1, items) for words, items in tables])


def _matches(block: TextBlock, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and phrase items' index (as text, item pairs are made later) of every occurrence."""
    place = np.minimum(np.searchsorted(phrases.words, block.hashes), len(phrases.words) - 1)
    known = phrases.words[place] == block.hashes
    shortest = min(one.shape[1] for one, _ in phrases.by_length)
    # Runs of known words within one text, each followed by a number that no phrase has.
    breaks = np.concatenate([[True], ~known[:-1] | (block.text_of[1:] != block.text_of[:-1])])
    run = np.cumsum(breaks | ~known)
    useful = known & (np.bincount(run, weights=known)[run] >= shortest)
    at = np.flatnonzero(useful)
    if not len(at):
        return (np.zeros(0, np.int64),) * 3
    ends = np.flatnonzero(np.diff(run[at], append=-1))
    stranger = len(phrases.words) + 1
    symbols = np.insert(place[at] + 1, ends + 1, stranger)
    words = np.insert(at, ends + 1, -1)
    index = PhraseIndex(symbols, stranger)
    starts, stops, texts_items = [], [], []
    for number, (table, _) in enumerate(phrases.by_length):
        rows, places = index.find(table)
        starts.append(words[places])
        stops.append(words[places] + table.shape[1])
        texts_items.append(rows * len(phrases.by_length) + number)
    return np.concatenate(starts), np.concatenate(stops), np.concatenate(texts_items)


def _run_keys(batch: pa.RecordBatch, sizes: list[int]) -> np.ndarray:
    """The sorted hashes of all word runs that are as long as some phrase."""
    block = TextBlock(batch.column("text"), LETTERS_AND_DIGITS, lower=True)
    return np.sort(np.concatenate([block.windows(size)[1] for size in sizes]))


def _shared_phrases(held: list[pa.RecordBatch], parts: list[Broadcast], sizes: list[int]) -> list[list[pa.Table]]:
    """Per block the phrases that it has, from all parts."""
    found: list[list[pa.Table]] = [[] for _ in held]
    runs = [_run_keys(batch, sizes) for batch in held] if parts else []
    for part in parts:
        phrases = part.value
        keys = phrases.column("key").to_numpy().view(np.uint64)
        for own, tables in zip(runs, found, strict=True):
            near = own[np.searchsorted(own, keys[0]):np.searchsorted(own, keys[-1], side="right")]
            place = np.searchsorted(keys, near)
            if len(rows := np.unique(place[keys[place] == near])):
                tables.append(phrases.take(pa.array(rows)))
        if len(parts) > 1 and getattr(part, "_path", None):
            del part._value  # it is read from the executor's disk again
    return found


def _searched(batches: Iterator[pa.RecordBatch], parts: list[Broadcast], sizes: list[int]):
    """Per block: its rows, its words, which words are hit, and the items found per text."""
    def search(held: list[pa.RecordBatch]):
        for batch, found in zip(held, _shared_phrases(held, parts, sizes), strict=True):
            block = TextBlock(batch.column("text"), LETTERS_AND_DIGITS, lower=True)
            items: dict[int, set[str]] = {}
            hit = np.zeros(len(block.starts), dtype=bool)
            if found:
                phrases = _joined(found)
                starts, stops, which = _matches(block, phrases)
                hit = covered(starts, stops, len(block.starts))
                for text, one in np.unique(np.stack([block.text_of[starts], which]), axis=1).T:
                    phrase, number = divmod(int(one), len(phrases.by_length))
                    items.setdefault(int(text), set()).update(phrases.by_length[number][1][phrase])
            yield batch, block, hit, items

    held, size = [], 0
    for batch in blocks(batches, limit=SHARD_BYTES):
        held.append(batch)
        size += batch.column("text").nbytes
        if size >= HELD_BYTES or len(parts) < 2:
            yield from search(held)
            held, size = [], 0
    yield from search(held)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def contamination(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256 and contaminated.

    Words are runs of ASCII letters, digits and any characters beyond ASCII, with
    A-Z in lower case. A word is hit if it lies inside any occurrence of a test
    phrase. ``n_items`` counts the items that have an occurring phrase. Null texts
    have no words. Without items nothing is contaminated.
    """
    parts, sizes = phrases_of(items)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block, hit, found in _searched(batches, parts, sizes):
            names = [",".join(sorted(found.get(text, ()))) for text in range(len(block))]
            hits = np.diff(np.concatenate([[0], np.cumsum(hit)])[block.first])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(block.counts, pa.int64()), "n_hit": pa.array(hits, pa.int64()),
                "n_items": pa.array([len(found.get(text, ())) for text in range(len(block))], pa.int64()),
                "items_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in names]),
                "contaminated": pa.array(hits > 0)})

    return _texts(documents).mapInArrow(
        report, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def without_test_passages(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` with every occurrence of a test phrase cut from ``text``.

    Overlapping and touching occurrences are cut as one span, from the first byte of
    its first word to the last byte of its last. Other columns pass through;
    documents of which no word is left go. Null texts stay.
    """
    parts, sizes = phrases_of(items)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block, hit, _ in _searched(batches, parts, sizes):
            texts = batch.column("text").to_pylist()
            keep = np.ones(len(texts), dtype=bool)
            edges = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
            edges[1:-1][(block.text_of[1:] != block.text_of[:-1]) & hit[1:] & hit[:-1]] = 2
            starts, ends = np.flatnonzero(edges > 0), np.flatnonzero((edges < 0) | (edges == 2))
            spans: dict[int, list[tuple[int, int]]] = {}
            for start, end in zip(starts, ends, strict=True):
                spans.setdefault(int(block.text_of[start]), []).append((int(block.starts[start]), int(block.ends[end - 1])))
            hits = np.diff(np.concatenate([[0], np.cumsum(hit)])[block.first])
            for text, own in spans.items():
                base, raw, stay, last = int(block.offsets[text]), texts[text].encode(), [], 0
                for start, end in own:
                    stay.append(raw[last:start - base])
                    last = end - base
                texts[text] = b"".join([*stay, raw[last:]]).decode()
                keep[text] = hits[text] < block.counts[text]
            column = batch.schema.get_field_index("text")
            yield batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type)) \
                .filter(pa.array(keep))

    return documents.mapInArrow(cut, documents.schema)
