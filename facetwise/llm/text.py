"""Word hashing shared by the text operators, vectorized over UTF-8 bytes.

A word is a maximal run of bytes outside space and ``\\x09``-``\\x0D``; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

_SPACE = bytes(b in (9, 10, 11, 12, 13, 32) for b in range(256))  # 1 for bytes between words
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32

_CHUNK = 1 << 16  # bytes hashed at once; its tables stay in the processor's cache
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(_FOLD.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
_POWERS: dict[int, np.ndarray] = {}


def _powers(factor: int, n: int) -> np.ndarray:
    """At least the first ``n`` powers of an odd number, modulo 2**64."""
    if len(_POWERS.get(factor, ())) < n:
        steps = np.full(max(n, 2 * len(_POWERS.get(factor, ())), 256), factor, dtype=np.uint64)
        steps[0] = 1
        _POWERS[factor] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[factor]


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which words start and end."""
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = np.frombuffer(data.translate(_SPACE), dtype=bool)
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text, in order."""
    return hash_words(data, *word_bounds(data))


def hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words that ``word_bounds`` found.

    A word is a polynomial of its bytes.  It is the difference of two running sums over the text,
    divided by the power at which the word starts."""
    out = np.empty(len(starts), dtype=np.uint64)
    raw = np.frombuffer(data, dtype=np.uint8)
    at = 0
    while at < len(starts):
        lo = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, lo + _CHUNK, side="right")))
        size = int(ends[to - 1]) - lo
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE[raw[lo : lo + size].astype(np.intp)] * _powers(_FACTOR, size)[:size], out=sums[1:])
        first = starts[at:to] - lo
        out[at:to] = (sums[ends[at:to] - lo] - sums[first]) * _powers(_INVERSE, size)[first]
        at = to
    return mix(out + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words in order; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count])
    return total
