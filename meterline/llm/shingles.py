"""Word shingles of a text as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd 64-bit multipliers of the hash functions.
MIX_A, MIX_B, MIX_C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit values, one for each input value."""
    values = (values ^ (values >> np.uint64(30))) * MIX_B
    values = (values ^ (values >> np.uint64(27))) * MIX_C
    return values ^ (values >> np.uint64(31))


def shingles(text: bytes, width: int = 2) -> frozenset:
    """Distinct runs of ``width`` neighbouring words; all words of a shorter text as one."""
    words = text.lower().split()  # both treat ASCII only
    count = max(len(words) - width + 1, min(len(words), 1))
    return frozenset(tuple(words[k : k + width]) for k in range(count))


def shingle_hashes(text: bytes, width: int = 2) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return hashes
    last = len(words) - width + 1
    joined = hashes[:last] + np.uint64(width)
    for k in range(1, width):
        joined = mixed(joined * MIX_A + hashes[k : k + last])
    return np.unique(joined)
