"""Toxicity scores from a learned lexicon whose misspellings count, too.

``fit`` finds words and word beginnings that mark labelled toxic documents, compiles
them into a word automaton that also accepts one edit, and fits a small logistic
model on how often a text has them: exactly or misspelled, and plainly or inside
quotation marks. A quoted term is reported speech and weighs what the labels say it
weighs. Labels are used by ``fit`` only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleflake.llm.fuzzy_lexicon import MISSPELLED, Term, WordAutomaton, compile_lexicon
from saleflake.llm.words import LETTERS_AND_DIGITS, TextBlock, blocks, mix

# Labelled documents of each class that the model is fitted on, about.
SAMPLE = 4000
STEM_LENGTHS = range(4, 9)
# Words that are too short for a stem can be terms from this length on, as exact whole words.
SHORTEST = 2
# A term must be this many times as frequent in toxic documents as in others, and so
# unevenly spread that chance would do it about once in exp(LEAST_EVIDENCE) terms.
LEAST_LIFT = 20
LEAST_EVIDENCE = 11
CONTEXT = 8
VOICES = range(1, 5)


@dataclass
class ToxicityModel:
    terms: list[Term]
    automaton: WordAutomaton
    bias: float
    weights: np.ndarray


def _voices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the smallest hashes of their word pairs, in all of which close copies agree."""
    for batch in blocks(batches):
        block = TextBlock(batch.column("text"), LETTERS_AND_DIGITS, lower=True)
        at, hashes = block.windows(2)
        least = np.zeros((len(VOICES), len(block)), dtype=np.uint64) + block.counts.astype(np.uint64)
        texts, starts = np.unique(block.text_of[at], return_index=True)
        if len(texts):
            for row, salt in enumerate(VOICES):
                least[row, texts] = np.minimum.reduceat(mix(hashes ^ np.uint64(salt)), starts)
        yield pa.record_batch([batch.column("text"), batch.column("toxic"), *(pa.array(x.view(np.int64)) for x in least)],
                              ["text", "toxic", *(f"voice{i}" for i in range(len(VOICES)))])


def _sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of about SAMPLE labelled documents per class, picked by a hash of doc_id.

    Of close copies only one is taken: their rare words would look like evidence.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, SAMPLE / max(1, counts.get(1, 0))).otherwise(SAMPLE / max(1, counts.get(0, 0)))
    picked = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 20)) < share * (1 << 20))
    # At most about 2 * SAMPLE rows of two numbers.
    sample = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .join(F.broadcast(picked), "doc_id").select("text", "toxic")
    names = [f"voice{i}" for i in range(len(VOICES))]
    sample = sample.mapInArrow(_voices, "text string, toxic int, " + ", ".join(f"{name} long" for name in names))
    # The same one each time, so that a model can be fitted again.
    sample = sample.groupBy(*names, "toxic").agg(F.min(F.struct(F.xxhash64("text").alias("order"), "text")).alias("one"))
    return sample.select("one.text", "toxic")


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, open, toxic, times): how many documents of a class have a word, or a word beginning so, outside quotations."""
    counts: Counter = Counter()
    for batch in blocks(batches):
        block = TextBlock(batch.column("text"), LETTERS_AND_DIGITS, lower=True)
        plain = ~_quoted(block, np.arange(len(block.starts)))
        for text, toxic in enumerate(batch.column("toxic").to_pylist()):
            raw = block.data[block.offsets[text]:block.offsets[text + 1]].tobytes()
            own, base = slice(block.first[text], block.first[text + 1]), block.offsets[text]
            spans = zip(block.starts[own][plain[own]] - base, block.ends[own][plain[own]] - base, strict=True)
            words = {raw[a:b].decode("utf-8", "replace") for a, b in spans}
            counts.update((word, False, toxic) for word in words if len(word) >= SHORTEST)
            counts.update({(word[:size], True, toxic) for word in words for size in STEM_LENGTHS if size <= len(word)})
    keys = list(counts)
    yield pa.record_batch({
        "term": pa.array([x[0] for x in keys], pa.string()), "open": pa.array([x[1] for x in keys], pa.bool_()),
        "toxic": pa.array([x[2] for x in keys], pa.int32()), "times": pa.array([counts[x] for x in keys], pa.int64())})


def _lexicon(sample: DataFrame) -> list[Term]:
    """The terms that mark toxic texts: whole words where nearly all uses are that word, else beginnings."""
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    lift = (F.col("in_toxic") + 0.5) / (toxic + 1) / ((F.col("in_other") + 0.5) / (other + 1))
    times = F.col("in_toxic") + F.col("in_other")
    evidence = sum(F.col(name) * F.log(F.greatest(F.col(name), F.lit(0.5)) / (times * (size + 1e-9) / (toxic + other + 1e-9)))
                   for name, size in (("in_toxic", toxic), ("in_other", other)))
    rows = (sample.mapInArrow(_term_counts, "term string, open boolean, toxic int, times long").groupBy("term", "open")
            .agg(F.sum(F.when(F.col("toxic") == 1, F.col("times")).otherwise(0)).alias("in_toxic"),
                 F.sum(F.when(F.col("toxic") == 0, F.col("times")).otherwise(0)).alias("in_other"))
            .where(lift >= LEAST_LIFT).where(evidence >= LEAST_EVIDENCE).collect())  # terms of a bounded sample
    words = {row["term"]: row["in_toxic"] for row in rows if not row["open"]}
    stems = {row["term"]: row["in_toxic"] for row in rows if row["open"]}
    below: dict[str, list[tuple[str, bool]]] = {}
    for term, opened in [*((x, False) for x in words), *((x, True) for x in stems)]:
        for size in STEM_LENGTHS:
            if size <= len(term):
                below.setdefault(term[:size], []).append((term, opened))
    terms: dict[str, bool] = {}
    for stem in sorted(stems, key=lambda x: (len(x), x)):
        if any(stem[:size] in terms for size in range(1, len(stem) + 1)):
            continue
        whole = [x for x, opened in below[stem] if not opened and words[x] >= 0.9 * stems[stem]]
        if whole:
            terms[max(whole, key=lambda x: (words[x], x))] = False
            continue
        longer = [x for x, opened in below[stem] if opened and stems[x] >= 0.97 * stems[stem]]
        terms[max(longer, key=lambda x: (len(x), x))] = True
    # Words that are too short for a beginning, or share all of theirs with harmless words.
    alone = sorted(word for word in words if word not in terms and not any(terms.get(word[:size]) for size in STEM_LENGTHS))
    return [Term(text, opened) for text, opened in terms.items()] + [Term(word) for word in alone]


def _quoted(block: TextBlock, words: np.ndarray) -> np.ndarray:
    """Whether each word stands inside quotation marks that open and close within CONTEXT words of it."""
    data = np.concatenate([block.data, np.zeros(2, np.uint8)])
    marks = (data[:-2] == 0x22) | ((data[:-2] == 0xC2) & np.isin(data[1:-1], (0xAB, 0xBB))) \
        | ((data[:-2] == 0xE2) & (data[1:-1] == 0x80) & np.isin(data[2:], (0x9C, 0x9D, 0x9E)))
    before = np.concatenate([[0], np.cumsum(marks)])
    text = block.text_of[words]
    first, last = np.maximum(words - CONTEXT, block.first[text]), np.minimum(words + CONTEXT, block.first[text + 1] - 1)
    left = np.where(first == block.first[text], block.offsets[text], block.starts[first])
    right = np.where(last == block.first[text + 1] - 1, block.offsets[text + 1], block.ends[last])
    return ((before[block.starts[words]] - before[left]) % 2 == 1) & (before[right] > before[block.ends[words]])


def _features(block: TextBlock, automaton: WordAutomaton) -> np.ndarray:
    """Per text: log counts of exact and misspelled terms, plain and quoted."""
    found = automaton.match(block)
    words = np.flatnonzero(found)
    out = np.zeros((len(block), 4))
    np.add.at(out, (block.text_of[words], 2 * _quoted(block, words) + (found[words] == MISSPELLED)), 1)
    return np.log1p(out)


def _fit_weights(features: np.ndarray, labels: np.ndarray, rate: float) -> tuple[float, np.ndarray]:
    """Ridge logistic regression by Newton steps; the bias is moved to the true rate of toxic documents."""
    rows = np.column_stack([np.ones(len(features)), features])
    ridge = np.diag([1e-3] + [0.05] * features.shape[1])
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - labels) + ridge @ weights
        weights -= np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + ridge, slope)
    sampled = min(max(labels.mean(), 1e-6), 1 - 1e-6) if len(labels) else 0.5
    return float(weights[0] + np.log(rate / (1 - rate)) - np.log(sampled / (1 - sampled))), weights[1:]


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from ``labels`` (doc_id, toxic: 0 or 1; other values are ignored).

    It is fitted on about SAMPLE documents of each class. Without toxic examples the
    lexicon is empty and every text gets the same low score.
    """
    sample = _sample(documents, labels).persist()
    automaton = compile_lexicon(terms := _lexicon(sample))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = _features(TextBlock(batch.column("text"), LETTERS_AND_DIGITS, lower=True), automaton)
            yield pa.record_batch([batch.column("toxic"), *(pa.array(x) for x in found.T)], ["toxic", "a", "b", "c", "d"])

    rows = np.array([tuple(row) for row in sample.mapInArrow(features, "toxic int, a double, b double, c double, d double")
                    .collect()], dtype=float).reshape(-1, 5)
    sample.unpersist()
    counts = {row["toxic"]: row["count"] for row in labels.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    rate = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1) if counts.get(1) else 0.01
    return ToxicityModel(terms, automaton, *_fit_weights(rows[:, 1:], rows[:, 0], rate))


def _score(batch: pa.RecordBatch, model: ToxicityModel) -> np.ndarray:
    found = _features(TextBlock(batch.column("text"), LETTERS_AND_DIGITS, lower=True), model.automaton)
    return 1 / (1 + np.exp(-np.clip(model.bias + found @ model.weights, -30, 30)))


def toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) per document; score is 0 to 1, higher for more likely toxic. Null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(_score(batch, shared.value))})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(score, "doc_id long, score double")


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows of ``documents`` whose score is below ``threshold``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield batch.filter(pa.array(_score(batch, shared.value) < threshold))

    return documents.mapInArrow(keep, documents.schema)
