"""Compact n-gram levels: rising integers in Elias-Fano code, in memory-mapped files."""

from __future__ import annotations

import tempfile

import numpy as np

_U = np.uint64
AT_ONCE = 1 << 16  # values that are packed or looked for together, as that takes many arrays of their length


def _mapped(array: np.ndarray) -> np.ndarray:
    """The array in an unnamed temporary file, which the system pages in and out as needed."""
    if not array.nbytes:
        return array
    with tempfile.TemporaryFile() as f:
        array.tofile(f)
        f.flush()
        return np.memmap(f, array.dtype, "r", shape=array.shape)


def _select(words: np.ndarray, before: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Positions of the set bits of these ranks. before: set bits ahead of each word."""
    at = np.searchsorted(before, rank, "right") - 1
    word, rank, place = words[at], rank - before[at], at * 64
    for width in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count(word & _U((1 << width) - 1)).astype(np.int64)
        up = rank >= low
        rank = np.where(up, rank - low, rank)
        word = np.where(up, word >> _U(width), word)
        place = place + width * up
    return place


class EliasFano:
    """A rising sequence: low bits packed side by side, high parts as gaps in unary."""

    def __init__(self, values: np.ndarray):
        values = values.astype(_U)
        self.size = n = len(values)
        self.top = int(values[-1]) if n else 0
        self.bits = max(0, ((self.top + 1) // max(n, 1)).bit_length() - 1)
        high = (values >> _U(self.bits)).astype(np.int64)
        self.highs = (self.top >> self.bits) + 1
        flags = np.zeros(-(-(n + self.highs) // 64) * 64, np.uint8)
        flags[high + np.arange(n)] = 1
        ones = np.packbits(flags, bitorder="little").view(_U)
        counts = np.bitwise_count(ones).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(counts)[:-1]])
        self.gaps_before = np.arange(len(ones)) * 64 - self.before
        self.ones = _mapped(ones)
        lows = np.zeros(n * self.bits // 64 + 2, _U)
        for at in range(0, n if self.bits else 0, AT_ONCE):
            low = values[at : at + AT_ONCE] & _U((1 << self.bits) - 1)
            start = np.arange(at, at + len(low)) * self.bits
            word, shift = start // 64, (start % 64).astype(_U)
            np.bitwise_or.at(lows, word, low << shift)
            over = shift > 64 - self.bits
            np.bitwise_or.at(lows, word[over] + 1, low[over] >> (_U(64) - shift[over]))
        self.lows = _mapped(lows)

    def _low(self, at: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros(len(at), _U)
        start = at * self.bits
        word, shift = start // 64, (start % 64).astype(_U)
        rest = np.where(shift > 0, self.lows[word + 1] << (_U(64) - np.maximum(shift, _U(1))), _U(0))
        return ((self.lows[word] >> shift) | rest) & _U((1 << self.bits) - 1)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        high = _select(self.ones, self.before, at) - at
        return (high.astype(_U) << _U(self.bits)) | self._low(at)

    def find(self, values: np.ndarray, first: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """Where each value stands, or -1; looks only from ``first`` to before ``end`` if given."""
        found = np.full(len(values), -1, np.int64)
        todo = np.flatnonzero(values <= _U(self.top)) if self.size else np.zeros(0, np.int64)
        high = (values[todo] >> _U(self.bits)).astype(np.int64)
        zeros = ~self.ones[:]
        gap = lambda k: _select(zeros, self.gaps_before, k)
        at = np.where(high > 0, gap(np.maximum(high - 1, 0)) - high + 1, 0)
        last = gap(high) - high
        if first is not None:
            at, last = np.maximum(at, first[todo]), np.minimum(last, end[todo])
        low, end = values[todo] & _U((1 << self.bits) - 1), last.copy()
        open_ = np.flatnonzero(at < last)
        while len(open_):
            middle = (at[open_] + last[open_]) // 2
            after = self._low(middle) < low[open_]
            at[open_], last[open_] = np.where(after, middle + 1, at[open_]), np.where(after, last[open_], middle)
            open_ = open_[at[open_] < last[open_]]
        there = np.flatnonzero(at < end)
        there = there[self._low(at[there]) == low[there]]
        found[todo[there]] = at[there]
        return found


SUCCESSOR_BITS = 28
LOG_STEPS = 1000  # of the quantised values, for each doubling


def quantised(counts: np.ndarray) -> np.ndarray:
    """Counts in 16 bits: 0 for none, then even steps of their logarithm, so the error is below 0.04 % at every size."""
    return np.where(counts > 0, np.rint(np.log2(np.maximum(counts, 1)) * LOG_STEPS) + 1, 0).astype(np.uint16)


def restored(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 2.0 ** ((codes.astype(np.float64) - 1) / LOG_STEPS), 0.0)


class PairTrie:
    """Two levels: contexts, and for each context its successors with quantised frequencies.

    A key holds the context in its upper bits and the successor in the lower
    SUCCESSOR_BITS. Pointers say where each context's successors start.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        contexts = keys >> _U(SUCCESSOR_BITS)
        starts = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]])) if len(keys) else np.zeros(0, np.int64)
        rank = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
        self.contexts = EliasFano(contexts[starts])
        self.pointers = EliasFano(np.append(starts, len(keys)))
        self.successors = EliasFano(self._relative(rank, keys))
        self.values = _mapped(quantised(counts))

    @staticmethod
    def _relative(rank: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return (rank.astype(_U) << _U(SUCCESSOR_BITS)) | (keys & _U((1 << SUCCESSOR_BITS) - 1))

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The quantised value of each key; 0 if it is not there."""
        parts = [self._found(keys[at : at + AT_ONCE]) for at in range(0, len(keys), AT_ONCE)]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint16)

    def _found(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys), np.uint16)
        context = self.contexts.find(keys >> _U(SUCCESSOR_BITS))
        known = np.flatnonzero(context >= 0)
        context = context[known]
        first, end = self.pointers[context].astype(np.int64), self.pointers[context + 1].astype(np.int64)
        at = self.successors.find(self._relative(context, keys[known]), first, end)
        out[known[at >= 0]] = self.values[at[at >= 0]]
        return out
