"""Numpy codes for words, word sequences and byte strings of many texts at once.

Arrow hands a task whole batches of texts. These helpers work on the batch's byte buffer, so
a text costs a few vectorised passes instead of a Python loop over its words. A code is a
64-bit polynomial hash taken from prefix sums, which gives any stretch of words or bytes in
constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every output bit depends on every input bit."""
    x = codes.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE, _INVERSE = 0x2545F4914F6CDD1D, pow(0x2545F4914F6CDD1D, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``count`` of each."""
    return _powers(1 << max(20, int(count).bit_length()))


def stretch_codes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One code for each stretch ``items[start:end]``; equal stretches have equal codes."""
    up, down = powers(len(items) + 1)
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * up[: len(items)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def gram_codes(items: np.ndarray, length: int) -> np.ndarray:
    """The code of every stretch of ``length`` items, as :func:`stretch_codes` gives it."""
    up, down = powers(len(items) + 1)
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * up[: len(items)], out=sums[1:])
    count = max(len(items) - length + 1, 0)
    return mix((sums[length:] - sums[:count]) * down[:count] + np.uint64(length))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch of texts into slices of about ``limit`` bytes, whole texts each.

    Yields the first and last row, the slice's bytes and each text's offset in them. Nulls
    count as empty texts.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's offset among the words.

    A word is a run of bytes for which ``breaks`` is false, by default all but space and the
    controls 9 to 13; no word crosses two texts.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(breaks[data], out=inside[1:-1])
    edge = inside[1:] != inside[:-1]
    starts, ends = inside[1:] & edge, inside[:-1] & edge
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # texts that touch without a space between
    starts[cuts] = ends[cuts] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
    """A code for each word; ``fold`` makes A-Z equal to a-z."""
    return stretch_codes(_BYTE_CODES[LOWER[data] if fold else data], starts, ends)


def runs(offsets: np.ndarray, length: int) -> np.ndarray:
    """Start of every run of ``length`` items that stays inside one text."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return within + np.repeat(offsets[:-1], counts)


def owners(offsets: np.ndarray) -> np.ndarray:
    """For every item, the row of its text."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sliding_minima(codes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest code in each window of ``width`` codes, the leftmost if several are.

    Codes are compared by their upper 36 bits, so that code and position fit one number.
    """
    if len(codes) < width:
        return np.zeros(0, np.int64)
    place = np.uint64((1 << 28) - 1)
    best, span = codes & ~place | np.arange(len(codes), dtype=np.uint64), 1
    while span < width:  # windows of up to twice the width from two that overlap
        step = min(span, width - span)
        best = np.minimum(best[: len(best) - step], best[step:])
        span += step
    return (best & place).astype(np.int64)


def gather(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The stretches ``flat[start:start + count]`` one after another."""
    shift = starts - (np.cumsum(counts) - counts)
    return flat[np.arange(counts.sum()) + np.repeat(shift, counts)]
