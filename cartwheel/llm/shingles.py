"""Sets of word shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

WIDTH = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
# A-Z read as a-z; space and the control characters 9 to 13 stand between words.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def _mixed(x: np.ndarray) -> np.ndarray:
    """Every input bit spread over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = _mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each UTF-8 text.

    A shingle is five words in a row. A text of one to four words has one
    shingle, the whole of it; a text without words has none.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    data = _LOWER[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    edges = np.flatnonzero(np.diff(_IN_WORD[data].astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a difference of running sums, moved to a common position.
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), _STEP)]), dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * powers[:-1], dtype=np.uint64)])
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), _INVERSE)]), dtype=np.uint64)
    words = _mixed((sums[ends] - sums[starts]) * back[starts])
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
    last = np.repeat(first[1:], np.diff(first))
    at = np.arange(len(words))
    padded, hashes = np.concatenate([words, np.zeros(WIDTH, np.uint64)]), np.zeros(len(words), np.uint64)
    for k in range(WIDTH):
        hashes = hashes * _STEP + np.where(at + k < last, padded[k : k + len(words)], np.uint64(0))
    hashes = _mixed(hashes)
    return [np.unique(hashes[a : max(b - WIDTH + 1, min(a + 1, b))]) for a, b in zip(first[:-1], first[1:], strict=True)]
