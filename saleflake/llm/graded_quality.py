"""Quality grades from an ordinal regression on hashed text features.

Ratings are whole grades, for example 0 to 4. One weight per hashed feature, shared by
all grades, gives a text its place on a line; ordered thresholds cut the line into
grades (a cumulative-link model). So a model trained on any number of grades predicts
the expected grade and the chance of at least a wanted one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleflake.llm.words import TextBlock, blocks, mix

FEATURES = 1 << 15
# Rated documents that the model is fitted on, about.
SAMPLE = 6000
STEPS = 300

# Letters and digits of a word's shape; other characters stand for themselves.
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[0x30:0x3A], _SHAPES[0x41:0x5B], _SHAPES[0x61:0x7B], _SHAPES[0x80:] = 0x30, 0x41, 0x61, 0x61


@dataclass
class GradeModel:
    grades: list[int]
    thresholds: np.ndarray
    weights: np.ndarray


def _features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text and hashed feature of every word, word ending shape, and word like the one before."""
    hashes, text = block.hashes, block.text_of
    ends = np.zeros(len(hashes), dtype=np.uint64)
    for back in range(1, 5):
        at = block.ends - back
        ends = ends * np.uint64(257) + np.where(at >= block.starts, _SHAPES[block.data[np.maximum(at, 0)]], 0).astype(np.uint64)
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    keys = np.concatenate([hashes, mix(ends + np.uint64(1)), mix(again.astype(np.uint64) + np.uint64(1 << 40))])
    return np.tile(text, 3), (keys % np.uint64(FEATURES)).astype(np.int64)


def _scores(block: TextBlock, weights: np.ndarray) -> np.ndarray:
    text, keys = _features(block)
    return np.bincount(text, weights=weights[keys], minlength=len(block)) / np.maximum(1, block.counts)


def _chances(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Per text and grade, the chance of at most this grade."""
    below = 1 / (1 + np.exp(-np.clip(thresholds[None, :] - scores[:, None], -30, 30)))
    return np.column_stack([below, np.ones(len(scores))])


def _fit(rows: np.ndarray, keys: np.ndarray, values: np.ndarray, grades: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Thresholds and weights of the most likely cumulative-link model, by Adam steps with a small ridge."""
    share = np.clip(np.cumsum(np.bincount(grades, minlength=count))[:-1] / len(grades), 1e-3, 1 - 1e-3)
    cuts = np.log(share / (1 - share))
    # The first threshold and the logs of the gaps, so that they stay in order.
    free = np.concatenate([np.zeros(FEATURES), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-2))])
    speed, size = np.zeros_like(free), np.zeros_like(free)
    texts = np.arange(len(grades))
    for step in range(1, STEPS + 1):
        weights, gaps = free[:FEATURES], np.exp(free[FEATURES + 1:])
        thresholds = free[FEATURES] + np.concatenate([[0], np.cumsum(gaps)])
        scores = np.bincount(rows, weights=values * weights[keys], minlength=len(grades))
        below = np.column_stack([np.zeros(len(grades)), _chances(scores, thresholds)])
        chance = np.maximum(below[texts, grades + 1] - below[texts, grades], 1e-9)
        density = below * (1 - below)
        upper, lower = density[texts, grades + 1] / chance, density[texts, grades] / chance
        by_threshold = (np.bincount(grades, weights=-upper, minlength=count)[:-1] + np.bincount(grades, weights=lower, minlength=count)[1:]) / len(grades)
        later = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate([
            np.bincount(keys, weights=values * (upper - lower)[rows], minlength=FEATURES) / len(grades) + 1e-6 * weights,
            later[:1], later[1:] * gaps])
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope ** 2
        free = free - 0.3 * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-6)
    return free[FEATURES] + np.concatenate([[0], np.cumsum(np.exp(free[FEATURES + 1:]))]), free[:FEATURES]


def fit(documents: DataFrame, ratings: DataFrame) -> GradeModel:
    """A model from ``ratings`` (doc_id, grade), fitted on about SAMPLE rated documents picked by a hash of doc_id.

    Null ratings are ignored. With fewer than two grades every text gets the one there
    is (0 without any).
    """
    ratings = ratings.where("doc_id is not null and grade is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("grade").cast("int").alias("grade"))
    share = SAMPLE / max(1, ratings.count())
    picked = ratings.where(F.pmod(F.xxhash64("doc_id", F.lit("grades")), F.lit(1 << 20)) < share * (1 << 20))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = TextBlock(batch.column("text"))
            text, keys = _features(block)
            found, times = np.unique(text * FEATURES + keys, return_counts=True)
            cuts = np.searchsorted(found // FEATURES, np.arange(len(block) + 1)).astype(np.int32)
            values = times / np.maximum(1, block.counts)[found // FEATURES]
            yield pa.record_batch({"grade": batch.column("grade"),
                                   "keys": pa.ListArray.from_arrays(cuts, pa.array(found % FEATURES, pa.int32())),
                                   "values": pa.ListArray.from_arrays(cuts, pa.array(values, pa.float32()))})

    # At most about SAMPLE rows with the distinct features of one text each.
    sample = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
              .join(F.broadcast(picked), "doc_id").select("text", "grade")
              .mapInArrow(features, "grade int, keys array<int>, values array<float>").toArrow())
    grades = sorted(set(sample.column("grade").to_pylist()))
    if len(grades) < 2:
        return GradeModel(grades or [0], np.zeros(0), np.zeros(FEATURES))
    keys = sample.column("keys").combine_chunks()
    rows = np.repeat(np.arange(len(keys)), np.diff(keys.offsets.to_numpy()))
    values = sample.column("values").combine_chunks().flatten().to_numpy().astype(float)
    ranks = np.searchsorted(grades, sample.column("grade").to_numpy())
    return GradeModel(grades, *_fit(rows, keys.flatten().to_numpy(), values, ranks, len(grades)))


def graded_quality(documents: DataFrame, model: GradeModel, wanted: int, least_chance: float = 0.5) -> DataFrame:
    """Per document: doc_id, expected_grade, tail_chance (of ``wanted`` or better) and kept (at least ``least_chance``).

    Null texts count as empty, which sit where the weights are zero.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in blocks(batches):
            at_most = _chances(_scores(TextBlock(batch.column("text")), model.weights), model.thresholds)
            chances = np.diff(at_most, axis=1, prepend=0)
            tail = chances[:, np.array(model.grades) >= wanted].sum(axis=1)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "expected_grade": pa.array(chances @ np.array(model.grades, float)),
                                   "tail_chance": pa.array(tail), "kept": pa.array(tail >= least_chance)})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(grade, "doc_id long, expected_grade double, tail_chance double, kept boolean")
