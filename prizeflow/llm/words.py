"""Words of whole texts as 64-bit hashes, computed on Arrow string buffers.

A word is a run of characters other than space and tab to carriage return;
A-Z are lower-cased, all other characters stay as they are. The bytes of a batch are
hashed together by one polynomial over the buffer, so the cost a text adds is a
few array operations and not a Python step for each word.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@functools.cache
def _byte_values() -> np.ndarray:
    values = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits; one-to-one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, end to end, and where each text starts (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def _pieces(data: np.ndarray, starts: np.ndarray) -> list[tuple[int, int]]:
    """Cuts the buffer into pieces of about CHUNK_BYTES that end where a word may not go on."""
    cuts, at, size = [], 0, len(data)
    while at < size:
        end = min(at + CHUNK_BYTES, size)
        if end < size:
            text = starts[np.searchsorted(starts, end, "right") - 1]
            space = np.flatnonzero(_IS_SPACE[data[max(at, end - 4096) : end]])
            if len(space):
                end = max(at, end - 4096) + int(space[-1]) + 1
            elif text > at:
                end = int(text)
            else:
                later = np.flatnonzero(_IS_SPACE[data[end:]])
                end = min(end + int(later[0]) + 1 if len(later) else size, int(starts[np.searchsorted(starts, end, "right")]))
        cuts.append((at, end))
        at = end
    return cuts


def hashed_words(texts: pa.Array, positions: bool = False) -> tuple[np.ndarray, ...]:
    """Hashes of the words of all texts in order, and where each text's words start.

    The second array has one entry more than there are texts. With ``positions``
    two further arrays hold each word's first byte and end within its text.
    """
    data, starts = text_buffer(texts)
    hashes, begins, ends = [], [], []
    text_start = np.zeros(len(data) + 1, bool)
    text_start[starts] = True
    for a, b in _pieces(data, starts):
        part = data[a:b]
        inside = ~_IS_SPACE[part]
        new = text_start[a:b]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | new[1:]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | new[1:]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        if not len(first):
            continue
        up, down = _powers(max(CHUNK_BYTES, 1 << int(b - a - 1).bit_length()))
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_byte_values()[part] * up[: b - a], out=sums[1:])
        hashes.append(mix((sums[last + 1] - sums[first]) * down[first]))
        begins.append(first + a)
        ends.append(last + 1 + a)
    if hashes:
        found, begin, end = np.concatenate(hashes), np.concatenate(begins), np.concatenate(ends)
    else:
        found, begin, end = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.searchsorted(begin, starts)
    if not positions:
        return found, at
    shift = np.repeat(starts[:-1], np.diff(at))
    return found, at, begin - shift, end - shift


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words; of all words if there are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xA0761D6478BD642F) + words[k : len(words) - size + 1 + k]
    return mix(total + np.uint64(size))
