"""Pack tokenized documents into training sequences of fixed length with little padding.

Documents are dealt out and ordered by a hash, so that every task sees the whole mix of
lengths at any time, however the input is sorted. Pieces are first put where they fit best,
largest first; then a local search empties the emptiest sequences. It moves one or
two pieces of such a sequence into a fuller one, for nothing or in exchange for one
smaller piece, whenever that raises the sum of squared fills. Sequences that are
still loose are taken apart and packed again with the next documents, so a task leaves
about one half-empty sequence.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleflake.llm.byte_pairs import BytePairs, read_vocabulary
from saleflake.llm.words import blocks

LENGTH = 1024
END_OF_DOCUMENT = 2
# Pieces that are packed together, and how many sequences in a row may resist being emptied.
POOL = 8192
PATIENCE = 12


def best_fit(sizes: np.ndarray, length: int) -> np.ndarray:
    """The bin of each piece: largest first, each into the fullest bin that takes it."""
    bins = np.zeros(len(sizes), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0  # bit r is set while some bin has room r
    count = 0
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            one = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, one, count = length, count, count + 1
        bins[piece] = one
        by_room[room - size].append(one)
        rooms |= 1 << (room - size)
    return bins


def empty_bins(sizes: np.ndarray, bins: np.ndarray, length: int) -> np.ndarray:
    """Better bins, by exchanges that raise the sum of squared fills until bins run empty."""
    bins = bins.copy()
    fill = np.bincount(bins, weights=sizes).astype(np.int64)
    failed: set[int] = set()
    while len(failed) < PATIENCE:
        open_bins = [int(x) for x in np.argsort(np.where(fill > 0, fill, length + 1), kind="stable")[:PATIENCE + 1] if x not in failed]
        if not open_bins or not 0 < fill[open_bins[0]] < length:
            break
        source = open_bins[0]
        if (length - fill[fill > 0]).sum() - (length - fill[source]) < fill[source]:
            break
        while fill[source]:
            own = np.flatnonzero(bins == source).tolist()
            groups = [(x,) for x in own] + (list(combinations(own, 2)) if len(own) <= 16 else [])
            best = (0, None, None, None)
            room = np.where((fill > 0) & (np.arange(len(fill)) != source), length - fill, -1)
            for group in groups:
                given = int(sizes[list(group)].sum())
                moved = np.where(room >= given, given, 0)
                gain = moved * (fill - fill[source] + moved)
                if (at := int(gain.argmax())) >= 0 and gain[at] > best[0]:
                    best = (int(gain[at]), group, at, None)
                moved = given - sizes
                gain = np.where((moved > 0) & (moved <= room[bins]), moved * (fill[bins] - fill[source] + moved), 0)
                if gain[at := int(gain.argmax())] > best[0]:
                    best = (int(gain[at]), group, int(bins[at]), at)
            _, group, target, back = best
            if group is None:
                break
            bins[list(group)] = target
            if back is not None:
                bins[back] = source
            change = int(sizes[list(group)].sum()) - (int(sizes[back]) if back is not None else 0)
            fill[target] += change
            fill[source] -= change
        if fill[source]:
            failed.add(source)
        else:
            failed.clear()
    return bins


def _pieces(doc_id: int | None, ids: np.ndarray, length: int) -> list[tuple]:
    """(doc_id, piece, start, ids): one piece, or pieces of full length after a first one that may be shorter."""
    first = len(ids) - (len(ids) - 1) // length * length
    cuts = [0, *range(first, len(ids) + 1, length)]
    return [(doc_id, k, start, ids[start:end]) for k, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]


def _packed(pieces: list[tuple], length: int, last: bool) -> tuple[list[list[tuple]], list[tuple]]:
    """Finished sequences, and the pieces of loose ones unless these are the last."""
    if not pieces:
        return [], []
    sizes = np.array([len(piece[3]) for piece in pieces])
    bins = empty_bins(sizes, best_fit(sizes, length), length)
    fill = np.bincount(bins, weights=sizes)
    sequences: dict[int, list[tuple]] = {}
    again = []
    for piece, one in zip(pieces, bins.tolist(), strict=True):
        if last or fill[one] >= 0.98 * length:
            sequences.setdefault(one, []).append(piece)
        else:
            again.append(piece)
    return list(sequences.values()), again


def _sequences(batches: Iterator[pa.RecordBatch], vocabulary: BytePairs, length: int) -> Iterator[list[tuple]]:
    pool: list[tuple] = []
    for batch in blocks(batches):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids = np.append(vocabulary.encode(text or ""), np.uint32(END_OF_DOCUMENT)).astype(np.uint32)
            for piece in _pieces(doc_id, ids, length):
                if len(piece[3]) == length:
                    yield [piece]
                else:
                    pool.append(piece)
        if len(pool) >= POOL:
            done, pool = _packed(pool, length, False)
            yield from done
            if len(pool) > POOL // 2:  # hard to fill: let them go rather than try for ever
                done, pool = _packed(pool, length, True)
                yield from done
    yield from _packed(pool, length, True)[0]


def _numbered(batches: Iterator[pa.RecordBatch], vocabulary: BytePairs, length: int) -> Iterator[list[tuple[int, list[tuple]]]]:
    """Sequences with ids that no other task gives, a few hundred at a time."""
    number, part = TaskContext.get().partitionId() << 40, []
    for sequence in _sequences(batches, vocabulary, length):
        part.append((number, sequence))
        number += 1
        if len(part) == 512:
            yield part
            part = []
    if part:
        yield part


def _mixed(documents: DataFrame) -> DataFrame:
    """doc_id and text in an order that has nothing to do with the input's, the same each time."""
    # The text counts, too: rows without an id must not all go to one task.
    place = F.xxhash64("doc_id", "text")
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .repartition(place).sortWithinPartitions(place))


def _vocabulary(documents: DataFrame, path: str | None):
    spark = documents.sparkSession
    return spark.sparkContext.broadcast(read_vocabulary(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def packed_sequences(documents: DataFrame, vocabulary: str | None = None, length: int = LENGTH) -> DataFrame:
    """One row per training sequence: sequence_id, ids, and doc_ids and lengths of its pieces in order.

    Every document is kept whole: its token ids, then END_OF_DOCUMENT. Only one that
    is longer than ``length`` is cut. A null text counts as empty. ``vocabulary`` is
    the path of a byte-level BPE file, by default byte_bpe_50k.json in TOKENIZER_DIR.
    """
    content = _vocabulary(documents, vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _numbered(batches, BytePairs(content.value), length):
            yield pa.record_batch({
                "sequence_id": pa.array([number for number, _ in part], pa.int64()),
                "ids": pa.array([np.concatenate([x[3] for x in one]).astype(np.int32) for _, one in part], pa.list_(pa.int32())),
                "doc_ids": pa.array([[x[0] for x in one] for _, one in part], pa.list_(pa.int64())),
                "lengths": pa.array([[len(x[3]) for x in one] for _, one in part], pa.list_(pa.int32()))})

    return _mixed(documents).mapInArrow(pack, "sequence_id long, ids array<int>, doc_ids array<long>, lengths array<int>")


def packing_plan(documents: DataFrame, vocabulary: str | None = None, length: int = LENGTH) -> DataFrame:
    """Where each piece went: doc_id, piece, start, length, ids_crc32, sequence_id and offset; see ``packed_sequences``."""
    content = _vocabulary(documents, vocabulary)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _numbered(batches, BytePairs(content.value), length):
            rows = []
            for number, sequence in part:
                offset = 0
                for doc_id, piece, start, ids in sequence:
                    rows.append((doc_id, piece, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), number, offset))
                    offset += len(ids)
            names = ("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
            yield pa.record_batch([pa.array(x, pa.int32() if name == "piece" else pa.int64()) for name, x in zip(names, zip(*rows, strict=True), strict=True)],
                                  names)

    return _mixed(documents).mapInArrow(
        plan, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
