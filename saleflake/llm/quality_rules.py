"""Rule counts per document, and a language model ratio between trusted texts and the whole corpus.

The corpus and the trusted texts are each counted as a multinomial over hashed byte
n-grams. A document's ratio is the mean, over its own n-grams, of the log of how much
likelier trusted texts are to have them. Lists, shouting and symbol noise are common in
a raw corpus and rare in trusted texts, so their ratio is well below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleflake.llm.words import TextBlock, blocks, covered, mix

REPEAT_WINDOW = 8
GRAM = 4
BUCKETS = 1 << 16
LEAST_RATIO = -0.5

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _same_as_another(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per key: whether its text has it more than once, and whether earlier."""
    keys = mix(keys + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    repeated[order] = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(keys) else False
    return repeated, later


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[edges])


def rule_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words per text."""
    characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    in_words = np.concatenate([[0], np.cumsum(characters[block.ends] - characters[block.starts])])

    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, block.offsets[1:]]))
    full = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[full], ends[full]
    texts = np.searchsorted(block.offsets, starts, side="right") - 1
    dup_lines = _same_as_another(block.hash_spans(starts, ends), texts)[1]

    at, windows = block.windows(REPEAT_WINDOW)
    again = at[_same_as_another(windows, block.text_of[at])[0]]
    return {
        "n_words": block.counts, "word_chars": np.diff(in_words[block.first]),
        "n_symbols": _per_text(_SYMBOLS[block.data], block.offsets),
        "n_dup_lines": np.bincount(texts, weights=dup_lines, minlength=len(block)).astype(np.int64),
        "n_repeat_words": _per_text(covered(again, again + REPEAT_WINDOW, len(block.starts)), block.first),
    }


def _grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram from each byte on, and how many start in each text (the last bytes start none)."""
    data = block.data.astype(np.uint32)
    count = max(0, len(data) - GRAM + 1)
    packed = data[:count] << 24 | data[1:count + 1] << 16 | data[2:count + 2] << 8 | data[3:count + 3] if count else data[:0]
    return ((packed * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64), np.maximum(0, np.diff(block.offsets) - GRAM + 1)


def _gram_ends(block: TextBlock, grams: np.ndarray) -> np.ndarray:
    """Whether the n-gram from each byte lies within one text."""
    inside = np.ones(len(grams), dtype=bool)
    for back in range(1, GRAM):
        edges = block.offsets[1:-1] - back
        inside[edges[(edges >= 0) & (edges < len(grams))]] = False
    return inside


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, times) over all texts of a task."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for batch in blocks(batches):
        block = TextBlock(batch.column("text"))
        grams, _ = _grams(block)
        counts += np.bincount(grams[_gram_ends(block, grams)], minlength=BUCKETS)
    full = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": pa.array(full, pa.int32()), "times": pa.array(counts[full])})


def _total_grams(texts: DataFrame) -> np.ndarray:
    totals = np.zeros(BUCKETS)
    for bucket, times in texts.select("text").mapInArrow(_gram_counts, "bucket int, times long").groupBy("bucket").agg(F.sum("times")).collect():
        totals[bucket] = times
    return totals


def gram_log_ratios(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Per bucket, the log of its share in trusted texts over its share in all documents, each smoothed.

    ``trusted`` has the doc_id of texts that are known to be good. All of them count.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    corpus = _total_grams(texts)
    # A merge join at every size: how many texts are trusted says nothing about how many executors can hold the ids.
    ids = trusted.select(F.col("doc_id").cast("long").alias("doc_id")).hint("merge")
    good = _total_grams(texts.join(ids, "doc_id", "semi"))
    if not good.any():
        return np.zeros(BUCKETS)
    # The corpus is the prior of the trusted counts, so what neither has is neutral.
    share = (corpus + 1) / (corpus.sum() + BUCKETS)
    prior = 0.01 * good.sum()
    return np.log((good + prior * share) / (good.sum() + prior) / share)


def quality_rules(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Per document: doc_id, rule counts, base_failed, ratio and kept.

    ``base_failed`` marks texts of fewer than 20 words or with over 30 percent of their
    words in repeated 8-word windows. Other texts are kept if their ratio is at least
    LEAST_RATIO. Null texts have no words; texts without an n-gram have ratio 0.
    Without trusted texts every ratio is 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(gram_log_ratios(documents, trusted))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = shared.value
        for batch in blocks(batches):
            block = TextBlock(batch.column("text"))
            counts = rule_counts(block)
            grams, times = _grams(block)
            sums = np.concatenate([[0], np.cumsum(ratios[grams] * _gram_ends(block, grams))])
            ratio = np.diff(sums[np.minimum(block.offsets, len(grams))]) / np.maximum(1, times)
            failed = (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **{k: pa.array(v, pa.int64()) for k, v in counts.items()},
                                   "base_failed": pa.array(failed), "kept": pa.array(~failed & (ratio >= LEAST_RATIO)), "ratio": pa.array(ratio)})

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(judge, "doc_id long, " + ", ".join(f"{name} long" for name in names) + ", base_failed boolean, kept boolean, ratio double")
