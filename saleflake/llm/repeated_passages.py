"""Remove passages that already stand in an earlier document, found through difference-cover anchors.

A passage is a window of ``WINDOW`` consecutive words. Hashing every window of the
corpus is wasteful, so only runs of ``ANCHOR`` words are hashed that start at a
cover position: a word number whose remainder modulo ``PERIOD`` is in ``COVER``.
COVER is a difference cover: for any two word numbers there is a shift below PERIOD
that moves both onto cover positions. Two equal windows therefore always share an
aligned anchor, as ``PERIOD - 1 + ANCHOR <= WINDOW``. Anchors that only one document
has are dropped; the others are extended to the windows around them, which are
compared whole.

Documents are dealt into groups and hashes into buckets, both of bounded size. A
group sends each bucket one row with its different hashes and gets one answer per hash back,
so a passage that a third of all documents share adds one hash per group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleflake.llm.exchange import Distinct, answered, column, packed, received
from saleflake.llm.words import TextBlock, blocks, covered, hash_runs

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1

# Text per group of documents and per bucket of hashes. Each needs about three times that memory.
GROUP_BYTES = 48 << 20

_ANCHORS = "bucket int, part int, keys binary"
_WINDOWS = "bucket int, part int, keys binary, low binary"
_ANSWERS = "part int, step int, bucket int, answers binary"


def _anchors(block: TextBlock) -> np.ndarray:
    """First words of the anchors."""
    at = np.flatnonzero(np.isin((np.arange(len(block.starts)) - block.first[block.text_of]) % PERIOD, COVER))
    return at[at + ANCHOR <= block.first[block.text_of[at] + 1]]


def _windows_around(block: TextBlock, anchors: np.ndarray) -> np.ndarray:
    """First words of the windows in which one of these anchors can be the shared one."""
    near = covered(np.maximum(anchors - PERIOD + 1, block.first[block.text_of[anchors]]), anchors + 1, len(block.starts))
    at = np.flatnonzero(near)
    return at[at + WINDOW <= block.first[block.text_of[at] + 1]]


class _Group:
    """The documents of one group in a fixed order, with the hashes that they send."""

    def __init__(self, documents: pa.Table):
        documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.batches = list(blocks(documents.combine_chunks().to_batches()))

    def texts(self):
        for batch in self.batches:
            yield batch, TextBlock(batch.column("text"))

    def anchors(self) -> list[np.ndarray]:
        return [_anchors(block) for _, block in self.texts()]


def _hashes(group: _Group, places: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of the runs of ``size`` words at the given places."""
    docs, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for (batch, block), at in zip(group.texts(), places, strict=True):
        docs.append(batch.column("doc_id").to_numpy()[block.text_of[at]])
        keys.append(hash_runs(block.hashes, at, size))
    return np.concatenate(docs), np.concatenate(keys)


def _send_anchors(buckets: int, documents: pa.Table) -> pa.Table:
    group = _Group(documents)
    return packed(documents.column("part")[0].as_py(), buckets, Distinct(_hashes(group, group.anchors(), ANCHOR)[1]).keys)


def _in_several_groups(rows: pa.Table) -> pa.Table:
    """Per key of a bucket, whether more than one group has it."""
    found = Distinct(column(rows, "keys", np.uint64))
    return answered(rows, 1, (found.counts > 1)[found.which].astype(np.uint8), _sizes(rows))


def _seen_earlier(rows: pa.Table) -> pa.Table:
    """Per key of a bucket, whether another group has it in an earlier document."""
    found, low = Distinct(column(rows, "keys", np.uint64)), column(rows, "low", np.int64)
    least = np.full(len(found.keys), np.iinfo(np.int64).max)
    np.minimum.at(least, found.which, low)
    return answered(rows, 2, (low > least[found.which]).astype(np.uint8), _sizes(rows))


def _sizes(rows: pa.Table) -> np.ndarray:
    return np.array([len(one) // 8 for one in rows.column("keys").to_pylist()])


def _shared_windows(group: _Group, answers: pa.Table, buckets: int) -> list[np.ndarray]:
    """First words of the windows around anchors that several documents have, per block."""
    anchors = group.anchors()
    docs, keys = _hashes(group, anchors, ANCHOR)
    found = Distinct(keys)
    # A doc_id is in one group only, so several groups are several documents.
    several = (received(answers, 1, found.keys, buckets) > 0) | (docs[found.first] < docs[found.last])
    shared = np.split(several[found.which], np.cumsum([len(at) for at in anchors])[:-1])
    return [_windows_around(block, at[mine]) for (_, block), at, mine in zip(group.texts(), anchors, shared, strict=True)]


def _send_windows(buckets: int, documents: pa.Table, answers: pa.Table) -> pa.Table:
    if not len(documents):
        return packed(0, buckets, np.zeros(0, np.uint64), low=np.zeros(0, np.int64))
    group = _Group(documents)
    docs, keys = _hashes(group, _shared_windows(group, answers, buckets), WINDOW)
    found = Distinct(keys)
    return packed(documents.column("part")[0].as_py(), buckets, found.keys, low=docs[found.first])


def _remove(buckets: int, finish: Callable, documents: pa.Table, answers: pa.Table) -> pa.Table:
    if not len(documents):
        return finish(None, None, None)
    group = _Group(documents)
    windows = _shared_windows(group, answers, buckets)
    docs, keys = _hashes(group, windows, WINDOW)
    found = Distinct(keys)
    earlier = (received(answers, 2, found.keys, buckets) > 0)[found.which] | (docs > docs[found.first][found.which])
    earlier = np.split(earlier, np.cumsum([len(at) for at in windows])[:-1])
    return pa.concat_tables([
        finish(batch, block, covered(at[gone], at[gone] + WINDOW, len(block.starts)))
        for (batch, block), at, gone in zip(group.texts(), windows, earlier, strict=True)])


def _kept_words(block: TextBlock, gone: np.ndarray) -> list[bytes]:
    """The words left of each text, joined by one space."""
    data = np.append(block.data, np.uint8(0x20))
    keep = np.flatnonzero(~gone)
    lengths = block.ends[keep] - block.starts[keep] + 1
    ends = np.cumsum(lengths)
    joined = data[np.repeat(block.starts[keep] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
    joined[ends - 1] = 0x20
    cuts = np.concatenate([[0], ends])[np.searchsorted(keep, block.first)]
    return [joined[low:max(low, high - 1)].tobytes() for low, high in zip(cuts[:-1], cuts[1:], strict=True)]


def _digest(batch: pa.RecordBatch | None, block: TextBlock | None, gone: np.ndarray | None) -> pa.Table:
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())])
    if batch is None:
        return schema.empty_table()
    removed = np.concatenate([[0], np.cumsum(gone)])[block.first]
    return pa.table([batch.column("doc_id"), pa.array(block.counts), pa.array(np.diff(removed)),
                     pa.array([hashlib.sha256(text).hexdigest() for text in _kept_words(block, gone)])], schema=schema)


def _texts(batch: pa.RecordBatch | None, block: TextBlock | None, gone: np.ndarray | None) -> pa.Table:
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    if batch is None:
        return schema.empty_table()
    return pa.table([batch.column("doc_id"), pa.array([text.decode() for text in _kept_words(block, gone)])], schema=schema)


def _without_repeats(documents: DataFrame, finish: Callable, schema: str) -> DataFrame:
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    count = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // GROUP_BYTES))
    texts = documents.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int").alias("part"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), F.col("text").cast("string").alias("text"))

    def send_anchors(group: pa.Table) -> pa.Table:
        return _send_anchors(count, group)

    def send_windows(group: pa.Table, answers: pa.Table) -> pa.Table:
        return _send_windows(count, group, answers)

    def remove(group: pa.Table, answers: pa.Table) -> pa.Table:
        return _remove(count, finish, group, answers)

    by_part = texts.groupBy("part")
    shared = by_part.applyInArrow(send_anchors, _ANCHORS).groupBy("bucket").applyInArrow(_in_several_groups, _ANSWERS)
    windows = by_part.cogroup(shared.groupBy("part")).applyInArrow(send_windows, _WINDOWS)
    earlier = windows.groupBy("bucket").applyInArrow(_seen_earlier, _ANSWERS)
    return (by_part.cogroup(shared.union(earlier).groupBy("part")).applyInArrow(remove, schema)
            .withColumn("doc_id", F.expr(f"nullif(doc_id, {(1 << 63) - 1})")))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and the SHA-256 of the words kept, joined by one space.

    A word goes if a window over it also starts in a document with a smaller
    doc_id. Windows are judged on the texts as given. Only doc_id (long) and text
    are read. Null and short texts lose nothing. Rows that share a doc_id do not
    repeat each other. Rows without a doc_id count as the last document of all.
    """
    return _without_repeats(documents, _digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def texts_without_repeats(documents: DataFrame) -> DataFrame:
    """doc_id and the text that is left, its words joined by one space; see ``repeated_passages``."""
    return _without_repeats(documents, _texts, "doc_id long, text string")
