"""Words and shingles of a text as 64-bit hashes, computed on its UTF-8 bytes.

Everything is vectorised, so a text costs a few passes over its bytes and no
Python object per word.  Hashes are the same in every process and run.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 18
BASE = 0x9E3779B97F4A7C15
WORD_BITS = 1 << 64

#: Bytes that separate words: tab to carriage return, and the blank.
IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    powers = np.full(BLOCK + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


POWERS = _powers(BASE)
INVERSES = _powers(pow(BASE, -1, WORD_BITS))
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
POSITION_FACTORS = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


def byte_array(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; none for NULL."""
    return np.frombuffer((text or "").encode("utf-8"), np.uint8)


def _long_word(values: np.ndarray) -> int:
    total = 0
    for start in range(0, len(values), BLOCK):
        part = values[start:start + BLOCK]
        total += int(np.sum(part * POWERS[:len(part)], dtype=np.uint64)) * pow(BASE, start, WORD_BITS)
    return total % WORD_BITS


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """One hash per word, in text order; ``fold_case`` equates A-Z with a-z."""
    table = FOLDED_VALUES if fold_case else BYTE_VALUES
    starts, ends = word_bounds(data)
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = int(np.searchsorted(ends, base + BLOCK, side="right"))
        if last == first:
            hashes[first] = _long_word(table[data[base:ends[first]]])
            first += 1
            continue
        part = table[data[base:ends[last - 1]]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * POWERS[:len(part)], out=sums[1:])
        begin, end = starts[first:last] - base, ends[first:last] - base
        hashes[first:last] = (sums[end] - sums[begin]) * INVERSES[begin]
        first = last
    return mix(hashes)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words.

    A text with fewer words, but not none, is one window as a whole.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for offset in range(size):
        total += words[offset:offset + count] * POSITION_FACTORS[offset]
    return mix(total)
