"""Questions that groups of documents ask about hashes, and the answers they get back.

A group sends each bucket one row with all its hashes that belong there, and the bucket
answers with one small number per hash, in the same order. A hash is sent once per group,
however often the group has it, so a hash that all documents share costs one entry per group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Distinct:
    """The different ones among some keys: their first and last occurrence, and how often each occurs."""

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        begins = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), ordered[1:] != ordered[:-1]]))
        self.counts = np.diff(np.append(begins, len(keys)))
        self.keys = ordered[begins]
        self.first = order[begins]
        self.last = order[begins + self.counts - 1]
        self.which = np.empty(len(keys), np.int64)
        self.which[order] = np.repeat(np.arange(len(begins)), self.counts)


def dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the keys by bucket, and where each bucket begins in it."""
    bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    return np.argsort(bucket, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])


def packed(part: int, buckets: int, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row per bucket with its keys and the columns beside them as bytes."""
    order, cuts = dealt(keys, buckets)
    full = np.flatnonzero(np.diff(cuts))
    out = {"bucket": pa.array(full, pa.int32()), "part": pa.array(np.full(len(full), part), pa.int32())}
    for name, values in {"keys": keys, **columns}.items():
        values = values[order]
        out[name] = pa.array([values[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary())
    return pa.table(out)


def column(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    """The values of all rows of a bucket, one row after another."""
    return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)


def answered(rows: pa.Table, step: int, answers: np.ndarray, sizes: np.ndarray) -> pa.Table:
    """The answers (uint8) of a bucket to each group that sent a row; ``sizes`` is how many each row gets."""
    return pa.table({
        "part": rows.column("part"), "step": pa.array(np.full(len(sizes), step), pa.int32()), "bucket": rows.column("bucket"),
        "answers": pa.array([one.tobytes() for one in np.split(answers, np.cumsum(sizes)[:-1])], pa.binary())})


def received(answers: pa.Table, step: int, keys: np.ndarray, buckets: int) -> np.ndarray:
    """The answer for each key that was sent."""
    order, cuts = dealt(keys, buckets)
    out = np.zeros(len(keys), np.uint8)
    own = answers.filter(pc.equal(answers.column("step"), step))
    for bucket, values in zip(own.column("bucket").to_pylist(), own.column("answers").to_pylist(), strict=True):
        out[order[cuts[bucket]:cuts[bucket + 1]]] = np.frombuffer(values, np.uint8)
    return out
