"""Words of whole text columns, found and hashed with numpy on the Arrow buffers.

Texts are never cut. They are worked on in blocks of about ``BLOCK_BYTES``; a
longer text makes a block of its own, so a task needs about 30 bytes of memory
per byte of its longest text.

Hashes have 64 bits. Two different words, windows or lines share one with a
chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_BASE = 0xD6E8FEB86659FD93


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < count:
        have = np.full(max(count, BLOCK_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if len(have) <= 4 * BLOCK_BYTES:
            _powers[base] = have
    return have[:count]


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# White space as the ASCII space and the controls from tab to carriage return.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
# Letters and digits; every character beyond ASCII counts as a letter.
LETTERS_AND_DIGITS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


class TextBlock:
    """Words of some texts: ``starts`` and ``ends`` are byte positions in ``data``.

    ``first[i]:first[i + 1]`` are the words of text i. A null text has none.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False):
        texts = pc.fill_null(texts, "")
        wide = pa.types.is_large_string(texts.type)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
        offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = raw[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        if lower:
            self.data = _LOWER[self.data]
        inside = word_bytes[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self)), self.counts)

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _powers_of(_BASE, len(self.data)), out=sums[1:])
        return sums

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span, wherever the span stands."""
        unshift = _powers_of(pow(_BASE, -1, 1 << 64), len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * unshift[starts] + (ends - starts).astype(np.uint64))

    def hash_every(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each byte on, as ``hash_spans`` gives it."""
        count = max(0, len(self.data) - size + 1)
        unshift = _powers_of(pow(_BASE, -1, 1 << 64), len(self.data) + 1)
        return mix((self._sums[size:] - self._sums[:count]) * unshift[:count] + np.uint64(size)) if count else np.zeros(0, np.uint64)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash per word."""
        return self.hash_spans(self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        count = max(0, len(self.starts) - size + 1)
        at = np.flatnonzero(self.text_of[:count] == self.text_of[size - 1:]) if count else np.zeros(0, np.int64)
        return at, hash_runs(self.hashes, at, size)

    def word(self, index: int) -> str:
        return self.data[self.starts[index]:self.ends[index]].tobytes().decode("utf-8", "replace")


def hash_runs(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` word hashes from each position in ``at``."""
    total = np.full(len(at), size, dtype=np.uint64)
    for step in range(size):
        total = total * np.uint64(_BASE) + hashes[at + step]
    return mix(total)


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows, so that each part has about ``limit`` bytes of text at most."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        low = 0
        while low < len(total):
            before = total[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(low, high - low)
            low = high
        pa.default_memory_pool().release_unused()


def covered(starts: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` places lie in at least one half-open span."""
    depth = np.zeros(count + 1, dtype=np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth[:-1]) > 0
