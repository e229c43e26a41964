"""Word shingles of a text as 64-bit hashes, computed column-wise with NumPy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.  A shingle's
hash is the polynomial hash (modulo 2^64) of its words joined by single spaces, taken from
one prefix sum over the whole text, so any number of shingles costs one pass.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(BASE, -1, 1 << 64)
_powers = {BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers[base]
    if len(have) < n:
        steps = np.full(max(n, 1 << 16, 2 * len(have)), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spreads 64-bit hashes over all their bits; another seed gives an independent spread."""
    h = h + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % (1 << 64))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """Distinct shingle hashes of a UTF-8 text, sorted.

    A text of fewer than ``width`` words has one shingle, all its words; a text without
    words, or none, has no shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    line = np.frombuffer(b" ".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    prefix = np.zeros(len(line) + 1, np.uint64)
    np.cumsum((line.astype(np.uint64) + np.uint64(1)) * _powers_of(BASE, len(line)), out=prefix[1:])
    width = min(width, len(words))
    first, last = (ends - lengths)[: len(words) - width + 1], ends[width - 1 :]
    hashes = np.sort(mix((prefix[last] - prefix[first]) * _powers_of(_INVERSE, len(line))[first]))
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]
