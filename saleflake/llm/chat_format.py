r"""Write conversations as training text with a loss mask, and read them back.

A turn becomes ``<turn ROLE>``, a line break, its text, and ``</turn>`` on a line of its
own. Where a text itself has ``<turn`` or ``</turn``, with any number of backslashes
before it, one more backslash is put in front; reading takes it off again. In roles,
``%``, ``>`` and line breaks are percent-encoded.

Texts are assembled by column: the lengths of all headers, texts and footers give their
places in one preallocated buffer, and each kind is copied there by a single indexed
assignment. A conversation is one row, or several numbered parts if it is longer than
a block, so no task holds a whole long conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleflake.llm.words import blocks

TRAINED_ROLES = ("assistant",)
FOOTER = "\n</turn>\n"
_PERCENT = {"%": "%25", ">": "%3E", "\n": "%0A"}


def _header(role: str | None) -> str:
    return "<turn>\n" if role is None else "<turn " + "".join(_PERCENT.get(x, x) for x in role) + ">\n"


def _role(header: str) -> str | None:
    if header == "<turn>":
        return None
    role = header[len("<turn "):-1]
    for letter, code in reversed(_PERCENT.items()):
        role = role.replace(code, letter)
    return role


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"(\\*</?turn)", r"\\\1")


def unescape(text: str) -> str:
    return re.sub(r"\\(\\*</?turn)", r"\1", text)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _scatter(out: np.ndarray, places: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
    """Copy ``lengths`` bytes from each start in ``data`` to each place in ``out``."""
    steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(places, lengths) + steps] = data[np.repeat(starts, lengths) + steps]


def assemble(roles: list[str | None], texts: pa.Array, first: np.ndarray) -> pa.Array:
    """One string per group of turns; group i has the turns ``first[i]:first[i + 1]``."""
    kinds = {role: number for number, role in enumerate(dict.fromkeys(roles))}
    which = np.array([kinds[role] for role in roles], dtype=np.int64)
    headers, header_at = _bytes_of(pa.array([_header(role) for role in kinds], pa.string()))
    bodies, body_at = _bytes_of(texts)
    footer = np.frombuffer(FOOTER.encode(), np.uint8)
    lengths = np.column_stack([np.diff(header_at)[which], np.diff(body_at), np.full(len(which), len(footer))])
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    places = ends - lengths
    out = np.empty(ends[-1, -1], dtype=np.uint8)
    _scatter(out, places[:, 0], headers, header_at[which], lengths[:, 0])
    _scatter(out, places[:, 1], bodies, body_at[:-1], lengths[:, 1])
    _scatter(out, places[:, 2], footer, np.zeros(len(which), np.int64), lengths[:, 2])
    offsets = np.append(places[first[:-1], 0], len(out)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


def _by_conversation(frame: DataFrame, *order: str) -> DataFrame:
    return frame.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, part = object(), 0
    for batch in blocks(batches):
        ids, roles = batch.column("conv_id").to_pylist(), batch.column("role").to_pylist()
        texts = escape(pc.fill_null(batch.column("text"), ""))
        first = np.array([row for row in range(len(ids)) if not row or ids[row] != ids[row - 1]] + [len(ids)])
        parts = []
        for row in first[:-1]:
            part = part + 1 if ids[row] == last else 0
            last = ids[row]
            parts.append(part)
        # The loss mask, in code points from the start of the row's text.
        heads = np.array([len(_header(role)) for role in roles])
        bodies = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
        ends = np.cumsum(heads + bodies + len(FOOTER))
        starts = ends - bodies - len(FOOTER) - np.repeat((ends - heads - bodies - len(FOOTER))[first[:-1]], np.diff(first))
        trained = np.array([role in TRAINED_ROLES for role in roles])
        offsets = np.concatenate([[0], np.cumsum(trained)])[first].astype(np.int32)
        yield pa.record_batch({
            "conv_id": pa.array([ids[row] for row in first[:-1]], pa.int64()), "part": pa.array(parts, pa.int32()),
            "text": assemble(roles, texts, first),
            "loss_starts": pa.ListArray.from_arrays(offsets, pa.array(starts[trained], pa.int64())),
            "loss_ends": pa.ListArray.from_arrays(offsets, pa.array((starts + bodies)[trained], pa.int64()))})


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, part, text, loss_starts, loss_ends) from turns (conv_id, turn, role, text).

    Turns stand in the order of ``turn``, equal ones by role and text; repeated rows
    stay. The loss mask covers the texts of TRAINED_ROLES, without headers and footers.
    A null text is empty, a null role has a header of its own, and turns without a
    conv_id form one conversation.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.col("role").cast("string").alias("role"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return _by_conversation(turns, "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(
        _formatted, "conv_id long, part int, text string, loss_starts array<long>, loss_ends array<long>")


def read_turns(text: str) -> list[tuple[str | None, str]]:
    """(role, text) of each turn in a formatted text."""
    pieces = (one.split("\n", 1) for one in text.split(FOOTER)[:-1])
    return [(_role(header), unescape(body)) for header, body in pieces]


@dataclass
class _Summary:
    conv_id: int | None
    n_turns: int = 0
    loss_chars: int = 0
    formatted_chars: int = 0
    turns: hashlib._Hash = field(default_factory=hashlib.sha256)
    loss: hashlib._Hash = field(default_factory=hashlib.sha256)

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def rows(done: list[_Summary]) -> pa.RecordBatch:
        columns = zip(*(one.row() for one in done), strict=True)
        return pa.record_batch([pa.array(x, pa.string() if "sha" in name else pa.int64()) for name, x in zip(names, columns, strict=True)], names)

    current, done = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if current is None or row["part"] == 0:
                done += [current] if current else []
                current = _Summary(row["conv_id"])
            for role, text in read_turns(row["text"]):
                current.n_turns += 1
                current.turns.update(f"{role or ''}\n{text}\n".encode())
            for start, end in zip(row["loss_starts"], row["loss_ends"], strict=True):
                text = unescape(row["text"][start:end])
                current.loss_chars += len(text)
                current.loss.update(text.encode())
            current.formatted_chars += len(row["text"])
        if done:
            yield rows(done)
            done = []
    if current:
        yield rows([current])


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text says when it is read again.

    conv_id, n_turns, turns_sha256 (of role, line break, text, line break per turn),
    loss_chars and loss_sha256 (of the texts under the loss mask) and formatted_chars.
    """
    return _by_conversation(formatted, "part").mapInArrow(
        _summaries, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
