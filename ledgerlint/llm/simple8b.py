"""Simple-8b: unsigned integers packed into 64-bit words, coded and decoded by numpy.

A word's top four bits select how many values of which width fill the other sixty. Selector 0 is
the escape: its word names a place in a list of values that need more than sixty bits. Values form
blocks of ``BLOCK``; a block starts with a word of its own, whose index is kept, so that any block
can be decoded alone and all blocks at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 512

# Values in a word and bits of each, for selectors 1 to 14.
PACKINGS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
_COUNTS = np.array([1] + [n for n, _ in PACKINGS] + [0], dtype=np.int64)
_LIMITS = np.array([1 << bits for _, bits in PACKINGS], dtype=np.uint64)

# The first packing wide enough for each value below 65,536, as most token ids are.
_CLASSES = np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), side="right").astype(np.int8)


class Packed(NamedTuple):
    words: np.ndarray
    escapes: np.ndarray
    offsets: np.ndarray
    n: int


def _selectors(classes: np.ndarray) -> np.ndarray:
    """For each place the fullest packing that fits the values from there to the end of its block."""
    n, most = len(classes), max(count for count, _ in PACKINGS)
    blocks = -(-n // BLOCK)
    largest = np.zeros((blocks, BLOCK + most), dtype=np.int8)  # beyond a block's end, anything fits
    largest[:, :BLOCK] = np.pad(classes, (0, blocks * BLOCK - n)).reshape(blocks, BLOCK)
    selector, width = np.zeros((blocks, BLOCK), dtype=np.int8), 1
    for k in range(len(PACKINGS) - 1, -1, -1):
        while width < PACKINGS[k][0]:  # the largest class among the next ``width`` values
            step = min(width, PACKINGS[k][0] - width)
            largest = np.maximum(largest[:, :-step], largest[:, step:])
            width += step
        np.copyto(selector, k + 1, where=largest[:, :BLOCK] <= k)
    return selector.ravel()[:n]


def encode(values: np.ndarray) -> Packed:
    values = np.ascontiguousarray(values, dtype=np.uint64)
    n = len(values)
    if not n:
        return Packed(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int32), 0)
    few = int(values.max()) < len(_CLASSES)
    classes = _CLASSES[values] if few else np.searchsorted(_LIMITS, values, side="right").astype(np.int8)
    place = np.arange(n, dtype=np.int32)
    stop = np.minimum((place // BLOCK + 1) * BLOCK, n).astype(np.int32)
    selector = _selectors(classes)
    after = np.minimum(place + _COUNTS[selector], stop)
    at, found = np.arange(0, n, BLOCK), []
    ends = stop[at]
    while len(at):  # one word of every block that still has values, at each step
        found.append(at)
        at = after[at]
        more = at < ends
        at, ends = at[more], ends[more]
    starts = np.sort(np.concatenate(found))
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    escaped = np.flatnonzero(chosen == 0)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    padded = np.append(values, np.zeros(PACKINGS[0][0], np.uint64))
    for k, (count, bits) in enumerate(PACKINGS):
        own = np.flatnonzero(chosen == k + 1)
        first, packed = starts[own], np.zeros(len(own), np.uint64)
        inside = stop[first] - first
        for j in range(count if len(own) else 0):
            packed |= (padded[first + j] * (inside > j)) << np.uint64(j * bits)
        words[own] |= packed
    return Packed(words, values[starts[escaped]], np.searchsorted(starts, np.arange(0, n, BLOCK)).astype(np.int32), n)


def decode(packed: Packed) -> np.ndarray:
    words, escapes, offsets, n = packed
    out = np.zeros(n, dtype=np.uint64)
    if not n:
        return out
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[chosen]
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(words))))
    at = before - before[offsets][block] + block * BLOCK
    stop = np.minimum((block + 1) * BLOCK, n)
    out[at[chosen == 0]] = escapes[(words[chosen == 0] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    for k, (count, bits) in enumerate(PACKINGS):
        own = np.flatnonzero(chosen == k + 1)
        for j in range(count if len(own) else 0):
            inside = own[at[own] + j < stop[own]]
            out[at[inside] + j] = (words[inside] >> np.uint64(j * bits)) & np.uint64((1 << bits) - 1)
    return out
