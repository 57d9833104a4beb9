"""Equal stretches in a collection of short byte strings, from its Burrows-Wheeler transform.

The transform is built column by column. Each round puts one more symbol in front of the longest
suffix so far of all strings at once, and merges the suffixes so made into the sorted order of
the shorter ones. No strings are compared: a suffix's place follows from counting its first
symbol in the transform. Each round reads and writes the transform once, from front to back.
"""

from __future__ import annotations

import numpy as np


# The transform is counted through in strides of this many symbols.
STRIDE = 128
# Row i marks the first i symbols of a stride, a bit for each.
_AHEAD = np.packbits(np.tri(STRIDE, STRIDE, -1, dtype=bool), axis=1).view(np.uint64)


def _symbols_before(bwt: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each place, how many smaller symbols the transform has, and equal ones further ahead (end marks left out)."""
    kinds, strides = int(bwt.max()) + 1, len(bwt) // STRIDE + 1
    padded = np.zeros(strides * STRIDE, np.uint8)
    padded[:len(bwt)] = bwt
    rows = padded.reshape(strides, STRIDE)
    cells = (np.arange(strides) * kinds)[:, None] + rows
    counts = np.bincount(cells.ravel(), minlength=strides * kinds).reshape(strides, kinds)
    counts[:, 0] = 0
    total = counts.sum(axis=0)
    ahead = np.cumsum(counts, axis=0) - counts
    symbol, stride = bwt[places], places // STRIDE
    same = np.packbits(rows[stride] == symbol[:, None], axis=1).view(np.uint64) & _AHEAD[places % STRIDE]
    return (np.cumsum(total) - total)[symbol] + ahead[stride, symbol] + np.bitwise_count(same).sum(axis=1, dtype=np.int64)


def _transform(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The symbol in front of each suffix, in sorted order; 0 where a string begins. Empty suffixes come first."""
    ends, lengths = offsets[1:], np.diff(offsets)
    bwt = np.zeros(len(lengths), np.uint8)
    going = np.flatnonzero(lengths)
    places = going.copy()  # where the longest suffix so far of each string that goes on stands
    for step in range(1, int(lengths.max(initial=0)) + 1):
        bwt[places] = data[ends[going] - step]
        # Behind the empty suffixes, the n-th suffix belongs to the n-th symbol.
        places = len(lengths) + _symbols_before(bwt, places)
        old = np.ones(len(bwt) + len(places), bool)
        old[places] = False
        wider = np.zeros(len(old), np.uint8)
        wider[old] = bwt
        bwt = wider
        more = lengths[going] > step
        going, places = going[more], places[more]
    return bwt


def _prefix_classes(bwt: np.ndarray, order: np.ndarray, strings: int, size: int) -> np.ndarray:
    """A number per suffix in sorted order; equal ones have their first ``size`` symbols in common.

    Neighbours with a common prefix of n symbols and, n further on, another one have one of 2n.
    """
    rest = np.concatenate([np.arange(strings), order[len(order) - (len(bwt) - strings):]])  # the suffix without its first symbol
    first = np.concatenate([np.zeros(strings, np.uint8), bwt[rest[strings:]]])
    begins = np.concatenate([[True], first[1:] != first[:-1]])
    known, ahead, jumps = 1, rest, {1: rest}
    while 2 * known <= size:
        classes = np.cumsum(begins)[ahead]
        begins[1:] |= classes[1:] != classes[:-1]
        known *= 2
        ahead = ahead[ahead]
        jumps[known] = ahead
    left, at = size - known, np.arange(len(bwt))
    for jump in sorted(jumps):
        if left & jump:
            at = jumps[jump][at]
    classes = np.cumsum(begins)[at]
    begins[1:] |= classes[1:] != classes[:-1]
    return np.cumsum(begins)


def stretch_classes(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """A number for each stretch of ``size`` bytes within a string, in order; equal stretches have equal numbers.

    String i is ``data[offsets[i]:offsets[i + 1]]``. At most 255 different bytes may occur, as in UTF-8.
    """
    lengths = np.diff(offsets)
    occurring = np.bincount(data, minlength=256) > 0
    data = np.cumsum(occurring).astype(np.uint8)[data]
    bwt = _transform(data, offsets)
    order = np.argsort(bwt, kind="stable")
    classes = _prefix_classes(bwt, order, len(lengths), size)
    longer = np.empty(len(bwt), np.int64)
    longer[order] = np.arange(len(bwt)) + (len(lengths) - (len(bwt) - np.count_nonzero(bwt)))
    counts = np.maximum(0, lengths - size + 1)
    out, last = np.empty(counts.sum(), np.int64), np.cumsum(counts)
    going = np.flatnonzero(lengths >= size)
    places = going.copy()
    for step in range(1, int(lengths.max(initial=0)) + 1):
        places = longer[places]
        if step >= size:
            out[last[going] - 1 - (step - size)] = classes[places]
        more = lengths[going] > step
        going, places = going[more], places[more]
    return out
