"""Word shingles of texts as sets of 64-bit hashes, computed with numpy a whole text at a time."""

from __future__ import annotations

import numpy as np

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word of a UTF-8 text, A-Z lower-cased, in order."""
    data = np.frombuffer(text.translate(_LOWER), np.uint8)
    inside = np.concatenate(([False], ~_IS_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    letters = data[inside[1:-1]]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    return mix(np.add.reduceat(_BYTE[letters] * powers[place], first))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Hashes of the distinct ``width``-word shingles, sorted.

    A text of fewer words has its whole word sequence as its one shingle; a text without words,
    or no text, has none.
    """
    words = word_hashes(text or b"")
    if not len(words):
        return words
    if len(words) < width:
        return mix((words * _PLACE[:len(words)]).sum(keepdims=True) + _PLACE[-len(words)])
    n = len(words) - width + 1
    return np.unique(mix(sum(words[i:i + n] * _PLACE[i] for i in range(width))))
