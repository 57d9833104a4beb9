"""Remove byte strings that already stand earlier in the corpus, found through sorted suffixes.

Every stretch of ``SIZE`` bytes is judged, wherever it starts. Stretches are told apart by the
Burrows-Wheeler transform of a collection of text pieces. One transform of the whole corpus
would have to pass through one task, so pieces are dealt out by content first: each stretch belongs to
the ``GRAM`` bytes in it that have the smallest hash. Equal stretches choose equal
bytes. Neighbours mostly choose the same ones and travel as one piece.

Pieces whose chosen bytes occur only once in the corpus cannot repeat and stay at home. Of equal
pieces only the first counts: all later ones repeat it anyway. The transform then finds what
pieces have in common that are not equal, such as the surroundings of an edit. Where very many pieces share their chosen bytes, as around a common line, each stretch travels alone,
dealt out by its whole content, so they spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleflake.llm.collection_bwt import stretch_classes
from saleflake.llm.exchange import Distinct, answered, column, dealt, packed, received
from saleflake.llm.words import TextBlock, blocks, byte_class, mix

SIZE = 100
GRAM = 40
# Text per group of documents. A task needs about six times that memory.
GROUP_BYTES = 32 << 20
# From this many occurrences on, about, chosen bytes do not decide where a stretch goes.
COMMON = 4096
# Bytes of pieces that are sorted at once.
COLLECTION_BYTES = 1 << 18
NO_ID = (1 << 63) - 1

_ONCE, _REPEATED, _COMMON = 0, 1, 2
_KEYS = "bucket int, part int, keys binary"
_PIECES = "bucket int, part int, keys binary, contents binary, docs binary, places binary, lengths binary, bytes binary"
_ANSWERS = "part int, step int, bucket int, answers binary"


def _block(texts: pa.Array) -> TextBlock:
    """The bytes of some texts; their words do not matter here."""
    return TextBlock(texts, byte_class())


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - width + reach], values[width - reach:]) if width > reach else values


class _Pieces:
    """The pieces of some texts: runs of neighbouring stretches that chose the same bytes."""

    def __init__(self, texts: pa.Array):
        block = _block(texts)
        grams = block.hash_every(GRAM)
        inside = np.arange(len(block.data)) < np.repeat(block.offsets[1:] - SIZE + 1, np.diff(block.offsets))
        at = np.flatnonzero(inside)
        chosen = np.zeros(0, np.int64)
        if len(at):
            # Of equal hashes the first counts, so the choice depends on a stretch's content alone.
            least = _least((grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64), SIZE - GRAM + 1)[at]
            chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        begins = np.flatnonzero(np.diff(chosen, prepend=-1) | (np.diff(at, prepend=-1) != 1))
        self.texts, self.size = texts, len(block.data)
        self.starts, self.counts, self.keys = at[begins], np.diff(np.append(begins, len(at))), grams[chosen[begins]]
        self.contents = block.hash_spans(self.starts, self.starts + self.counts + SIZE - 1)
        self.text_of = np.searchsorted(block.offsets, self.starts, side="right") - 1

    def select(self, answers: np.ndarray) -> None:
        """Keep the pieces to compare; common ones as single stretches, each with a key of its own."""
        kept = np.flatnonzero(answers != _ONCE)
        common = answers[kept] == _COMMON
        times = np.where(common, self.counts[kept], 1)
        steps = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        alone, kept = np.repeat(common, times), np.repeat(kept, times)
        self.starts, self.text_of, self.keys, self.contents = self.starts[kept] + steps, self.text_of[kept], self.keys[kept], self.contents[kept]
        self.counts = np.where(alone, 1, self.counts[kept])
        if alone.any():
            self.keys[alone] = _block(self.texts).hash_spans(self.starts[alone], self.starts[alone] + SIZE)
            self.contents[alone] = self.keys[alone]


class _Group:
    """The documents of one group in a fixed order, and their pieces."""

    def __init__(self, documents: pa.Table):
        documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.batches = list(blocks(documents.combine_chunks().to_batches()))
        self.pieces = [_Pieces(batch.column("text")) for batch in self.batches]
        self.marks = Distinct(self.joined("keys"))

    def joined(self, name: str) -> np.ndarray:
        return np.concatenate([getattr(one, name) for one in self.pieces])


def _marks_sent(marks: Distinct) -> np.ndarray:
    """Hashes of chosen bytes, with the magnitude of their number of occurrences in the last byte."""
    return (marks.keys & ~np.uint64(0xFF)) | np.ceil(np.log2(marks.counts)).astype(np.uint64)


def _judge_marks(rows: pa.Table) -> pa.Table:
    keys = column(rows, "keys", np.uint64)
    same = Distinct(keys >> np.uint64(8))
    times = np.bincount(same.which, weights=2.0 ** (keys & np.uint64(0xFF)))
    answers = np.where(times >= COMMON, _COMMON, np.where(times >= 2, _REPEATED, _ONCE)).astype(np.uint8)
    return answered(rows, 1, answers[same.which], np.array([len(one) // 8 for one in rows.column("keys").to_pylist()]))


class _Compared:
    """The pieces that a group has compared, in order; of equal ones only the first is sent."""

    def __init__(self, group: _Group, answers: pa.Table, buckets: int):
        verdicts = received(answers, 1, _marks_sent(group.marks), buckets)[group.marks.which]
        seen, before, docs, places = 0, 0, [], []
        for batch, pieces in zip(group.batches, group.pieces, strict=True):
            count = len(pieces.keys)
            pieces.select(verdicts[seen:seen + count])
            docs.append(batch.column("doc_id").to_numpy()[pieces.text_of])
            places.append(pieces.starts + before)
            seen, before = seen + count, before + pieces.size
        self.pieces, self.counts = group.pieces, group.joined("counts")
        self.sent = np.sort(Distinct(group.joined("contents")).first)
        self.docs, self.places = np.concatenate(docs)[self.sent], np.concatenate(places)[self.sent]
        self.keys, self.contents = group.joined("keys")[self.sent], group.joined("contents")[self.sent]

    def texts(self) -> np.ndarray:
        """The sent pieces as an array of byte strings."""
        out, seen = [], 0
        for pieces in self.pieces:
            low, high = np.searchsorted(self.sent, [seen, seen + len(pieces.starts)])
            mine = self.sent[low:high] - seen
            data, ends = _block(pieces.texts).data.tobytes(), pieces.starts + pieces.counts + SIZE - 1
            out += [data[a:b] for a, b in zip(pieces.starts[mine].tolist(), ends[mine].tolist(), strict=True)]
            seen += len(pieces.starts)
        texts = np.empty(len(out), object)
        texts[:] = out
        return texts


def _send_pieces(buckets: int, documents: pa.Table, answers: pa.Table) -> pa.Table:
    names = ("keys", "contents", "docs", "places", "lengths", "bytes")
    schema = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), *((name, pa.binary()) for name in names)])
    if not len(documents):
        return schema.empty_table()
    compared = _Compared(_Group(documents), answers, buckets)
    rows = packed(documents.column("part")[0].as_py(), buckets, compared.keys, contents=compared.contents, docs=compared.docs,
                  places=compared.places, lengths=(compared.counts[compared.sent] + SIZE - 1).astype(np.uint8),
                  numbers=np.arange(len(compared.keys)))
    texts = compared.texts()
    joined = [b"".join(texts[np.frombuffer(one, np.int64)]) for one in rows.column("numbers").to_pylist()]
    return rows.drop_columns("numbers").append_column("bytes", pa.array(joined, pa.binary())).cast(schema)


def _judge_pieces(rows: pa.Table) -> pa.Table:
    """Per stretch of each piece, whether an equal one stands earlier in the corpus."""
    lengths = column(rows, "lengths", np.uint8).astype(np.int64)
    data, keys, contents = (column(rows, name, kind) for name, kind in (("bytes", np.uint8), ("keys", np.uint64), ("contents", np.uint64)))
    offsets, counts = np.concatenate([[0], np.cumsum(lengths)]), lengths - SIZE + 1
    first = np.cumsum(counts) - counts
    # All of a copied piece stands earlier. What is left has to be compared only where pieces that differ chose the same bytes.
    in_order = np.lexsort((column(rows, "places", np.int64), column(rows, "docs", np.int64)))
    new_pieces = in_order[np.sort(Distinct(contents[in_order]).first)]
    copied = np.ones(len(keys), bool)
    copied[new_pieces] = False
    earlier = np.repeat(copied, counts).astype(np.uint8)
    chosen = Distinct(keys[new_pieces])
    compared = new_pieces[chosen.counts[chosen.which] > 1]
    # Equal stretches have equal keys, so the pieces can be sorted in parts.
    part = mix(keys[compared]) % np.uint64(lengths[compared].sum() // COLLECTION_BYTES + 1)
    order = np.argsort(part, kind="stable")
    for own in np.split(compared[order], np.flatnonzero(np.diff(part[order])) + 1):
        if not len(own):
            continue
        inside = np.concatenate([[0], np.cumsum(lengths[own])])
        classes = stretch_classes(data[np.repeat(offsets[own] - inside[:-1], lengths[own]) + np.arange(inside[-1])], inside, SIZE)
        # Stretches stand in the order of the corpus: of each class the first one is new.
        number = np.arange(len(classes))
        new = np.zeros(classes.max() + 1, np.int64)
        new[classes[::-1]] = number[::-1]
        ahead = np.cumsum(counts[own]) - counts[own]
        earlier[np.repeat(first[own] - ahead, counts[own]) + number] = new[classes] < number
    cuts = np.cumsum([len(one) for one in rows.column("lengths").to_pylist()])
    ends = np.concatenate([[0], np.cumsum(counts)])[cuts]
    bits = [np.packbits(one) for one in np.split(earlier, ends[:-1])]
    return answered(rows, 2, np.concatenate(bits), np.array([len(one) for one in bits]))


def _earlier_stretches(compared: _Compared, answers: pa.Table, buckets: int) -> list[np.ndarray]:
    """First bytes of the stretches that stand earlier in the corpus, per block."""
    counts = compared.counts[compared.sent]
    order, cuts = dealt(compared.keys, buckets)
    first = np.cumsum(counts) - counts
    new = np.zeros(counts.sum(), bool)
    for row in answers.to_pylist():
        if row["step"] == 2:
            own = order[cuts[row["bucket"]]:cuts[row["bucket"] + 1]]
            bits = np.unpackbits(np.frombuffer(row["answers"], np.uint8), count=int(counts[own].sum())).astype(bool)
            ahead = np.cumsum(counts[own]) - counts[own]
            new[np.repeat(first[own] - ahead, counts[own]) + np.arange(len(bits))] = bits
    # What was not sent repeats an earlier piece of the same group.
    sent_first = np.full(len(compared.counts), -1)
    sent_first[compared.sent] = first
    out, seen = [], 0
    for pieces in compared.pieces:
        starts, counts = pieces.starts, pieces.counts
        steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        source = np.repeat(sent_first[seen:seen + len(starts)], counts)
        repeats = source < 0
        repeats[~repeats] = new[(source + steps)[~repeats]]
        out.append((np.repeat(starts, counts) + steps)[repeats])
        seen += len(starts)
    return out


def _gone(block: TextBlock, earlier: np.ndarray) -> np.ndarray:
    """Which bytes lie in one of these stretches."""
    starts = np.zeros(len(block.data), np.int64)
    starts[earlier] = 1
    so_far = np.cumsum(starts)
    return so_far > np.concatenate([np.zeros(SIZE, np.int64), so_far])[:len(so_far)]


def _remove(buckets: int, finish: Callable, documents: pa.Table, answers: pa.Table) -> pa.Table:
    if not len(documents):
        return finish(None, None, None)
    group = _Group(documents)
    earlier = _earlier_stretches(_Compared(group, answers, buckets), answers, buckets)
    return pa.concat_tables([finish(batch, block := _block(batch.column("text")), _gone(block, own))
                             for batch, own in zip(group.batches, earlier, strict=True)])


def _kept(block: TextBlock, gone: np.ndarray) -> list[bytes]:
    left = block.data[~gone].tobytes()
    cuts = np.concatenate([[0], np.cumsum(~gone)])[block.offsets].tolist()
    return [left[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _digest(batch: pa.RecordBatch | None, block: TextBlock | None, gone: np.ndarray | None) -> pa.Table:
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])
    if batch is None:
        return schema.empty_table()
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    edges = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins[edges] = gone[edges]
    removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[block.offsets]) for x in (gone, begins))
    return pa.table([batch.column("doc_id"), pa.array(np.diff(block.offsets)), pa.array(removed), pa.array(spans),
                     pa.array([hashlib.sha256(text).hexdigest() for text in _kept(block, gone)])], schema=schema)


def _texts(batch: pa.RecordBatch | None, block: TextBlock | None, gone: np.ndarray | None) -> pa.Table:
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    if batch is None:
        return schema.empty_table()
    return pa.table([batch.column("doc_id"), pa.array([text.decode("utf-8", "ignore") for text in _kept(block, gone)])], schema=schema)


def _without_repeats(documents: DataFrame, finish: Callable, schema: str) -> DataFrame:
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    count = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // GROUP_BYTES))
    texts = documents.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int").alias("part"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))

    def send_marks(group: pa.Table) -> pa.Table:
        return packed(group.column("part")[0].as_py(), count, _marks_sent(_Group(group).marks))

    def send_pieces(group: pa.Table, answers: pa.Table) -> pa.Table:
        return _send_pieces(count, group, answers)

    def judge_marks(bucket: pa.Table) -> pa.Table:
        return _judge_marks(bucket)

    def judge_pieces(bucket: pa.Table) -> pa.Table:
        return _judge_pieces(bucket)

    def remove(group: pa.Table, answers: pa.Table) -> pa.Table:
        return _remove(count, finish, group, answers)

    by_part = texts.groupBy("part")
    marks = by_part.applyInArrow(send_marks, _KEYS).groupBy("bucket").applyInArrow(judge_marks, _ANSWERS)
    pieces = by_part.cogroup(marks.groupBy("part")).applyInArrow(send_pieces, _PIECES)
    earlier = pieces.groupBy("bucket").applyInArrow(judge_pieces, _ANSWERS)
    return (by_part.cogroup(marks.union(earlier).groupBy("part")).applyInArrow(remove, schema)
            .withColumn("doc_id", F.expr(f"nullif(doc_id, {NO_ID})")))


def repeated_bytes(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes kept.

    A byte goes if it lies in a string of ``SIZE`` bytes that also starts earlier: in a document
    with a smaller doc_id, or further ahead in the same one, overlaps included. Strings are
    judged on the texts as given and never reach across documents. n_spans counts the unbroken
    runs removed. Only doc_id (long) and text are read. Null texts are empty. Rows that share a
    doc_id count as one document, one text behind another in the order of their texts, but stay
    rows of their own. Rows without a doc_id come last of all.
    """
    return _without_repeats(documents, _digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def texts_without_repeated_bytes(documents: DataFrame) -> DataFrame:
    """doc_id and the text that is left, without characters that were cut in half; see ``repeated_bytes``."""
    return _without_repeats(documents, _texts, "doc_id long, text string")
