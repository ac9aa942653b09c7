"""Elias-Fano coding of sorted integers, and a two-level n-gram trie on top of it."""

from __future__ import annotations

import tempfile

import numpy as np

PACKED_AT_ONCE = 1 << 16


def mapped(values: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped file that vanishes with it."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class Monotone:
    """Sorted unsigned integers: low bits packed as they are, high bits in unary.

    The number of low bits follows from the largest value and the count, which
    leaves about two bits of each value to the unary part.
    """

    def __init__(self, values: np.ndarray):
        self.count = len(values)
        top = int(values[-1]) if self.count else 0
        self.low_bits = max(0, ((top + 1) // max(self.count, 1)).bit_length() - 1)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        unary = np.zeros(int(high[-1]) + self.count + 1 if self.count else 0, np.uint8)
        unary[high + np.arange(self.count)] = 1
        self.unary = mapped(np.packbits(unary))
        packed = []
        for i in range(0, self.count, PACKED_AT_ONCE):
            part = values[i:i + PACKED_AT_ONCE].view(np.uint8).reshape(-1, 8)
            packed.append(np.packbits(np.unpackbits(part, axis=1, bitorder="little")[:, :self.low_bits], bitorder="little"))
        low = np.concatenate([*packed, np.zeros(16, np.uint8)])
        self.low = mapped(low[:len(low) // 8 * 8].view(np.uint64))
        # The directory of the unary part: how many values have a smaller high part.
        zeros = np.flatnonzero(np.unpackbits(self.unary, count=len(unary)) == 0)
        self.below = np.concatenate([[0], zeros - np.arange(len(zeros))]) if self.count else np.zeros(2, np.int64)

    def low_part(self, index: np.ndarray) -> np.ndarray:
        bit = index.astype(np.uint64) * np.uint64(self.low_bits)
        word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
        upper = np.where(shift > 0, self.low[word + 1] << ((np.uint64(64) - shift) & np.uint64(63)), np.uint64(0))
        return ((self.low[word] >> shift) | upper) & np.uint64((1 << self.low_bits) - 1)

    def value(self, index: np.ndarray) -> np.ndarray:
        high = np.searchsorted(self.below, index, side="right").astype(np.uint64) - np.uint64(1)
        return (high << np.uint64(self.low_bits)) | self.low_part(index)

    def find(self, values: np.ndarray, start: np.ndarray | int = 0, end: np.ndarray | None = None) -> np.ndarray:
        """The place of each value within its own range of places, or -1 if it isn't there."""
        if not self.count:
            return np.full(len(values), -1)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        outside = high >= len(self.below) - 1
        high[outside] = 0
        low = values & np.uint64((1 << self.low_bits) - 1)
        at = np.maximum(self.below[high], start)
        stop = self.below[high + 1] if end is None else np.minimum(self.below[high + 1], end)
        stop = np.where(outside, at, stop)
        last, open_ = stop.copy(), np.flatnonzero(at < stop)
        while len(open_):  # the first place whose low part isn't smaller
            middle = (at[open_] + stop[open_]) >> 1
            smaller = self.low_part(middle) < low[open_]
            at[open_[smaller]], stop[open_[~smaller]] = middle[smaller] + 1, middle[~smaller]
            open_ = open_[at[open_] < stop[open_]]
        inside = np.flatnonzero(at < last)
        found = np.full(len(values), -1)
        hit = inside[self.low_part(at[inside]) == low[inside]]
        found[hit] = at[hit]
        return found


class PairTrie:
    """Counts of word pairs: contexts, pointers to their successors, and quantised values.

    A key holds its context in the upper bits and the successor below. The
    successors of a context stand together and are numbered relative to it.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, successor_bits: int):
        self.bits = np.uint64(successor_bits)
        self.mask = np.uint64((1 << successor_bits) - 1)
        contexts, starts = np.unique(keys >> self.bits, return_index=True)
        rank = np.repeat(np.arange(len(contexts), dtype=np.uint64), np.diff(np.append(starts, len(keys))))
        self.contexts = Monotone(contexts)
        self.pointers = Monotone(np.append(starts, len(keys)).astype(np.uint64))
        self.successors = Monotone((rank << self.bits) | (keys & self.mask))
        self.values = mapped(values)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, 0 for those that are missing."""
        out = np.zeros(len(keys), self.values.dtype)
        context = self.contexts.find(keys >> self.bits)
        known = np.flatnonzero(context >= 0)
        if len(known):
            rank = context[known]
            start, end = self.pointers.value(rank).astype(np.int64), self.pointers.value(rank + 1).astype(np.int64)
            place = self.successors.find((rank.astype(np.uint64) << self.bits) | (keys[known] & self.mask), start, end)
            out[known[place >= 0]] = self.values[place[place >= 0]]
        return out
