"""Suffix arrays by two-stage sorting, in numpy.

Only suffixes smaller than their successor are sorted directly. The others follow from them: in a
scan over the sorted suffixes, bucket by bucket of first characters, each larger
predecessor takes the next place of its own bucket. Suffixes are told apart by their first
``depth`` characters; those that agree so far stand together.
"""

from __future__ import annotations

import numpy as np

#: Stands between texts; text bytes are stored one higher, which UTF-8 leaves room for.
SEPARATOR = 0


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array, each followed by a separator, and where each one starts."""
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    starts = np.concatenate([[0], lengths.cumsum()])[:-1]
    block = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8) + np.uint8(1)
    return block, starts


def words_at(block: np.ndarray) -> np.ndarray:
    """The eight characters from each position on, as one number that sorts like them."""
    padded = np.concatenate([block, np.zeros(8, np.uint8)]).astype(np.uint64)
    n, width = len(block), 1
    while width < 8:  # pairs of 1, 2 and 4 characters
        padded = (padded[: n + 8 - width] << np.uint64(8 * width)) | np.concatenate(
            [padded[width:], np.zeros(width, np.uint64)]
        )[: n + 8 - width]
        width *= 2
        padded = np.concatenate([padded, np.zeros(n + 8 - len(padded), np.uint64)])
    return padded[:n]


def smaller_than_next(block: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last one is not."""
    change = np.flatnonzero(block[1:] != block[:-1])
    rises = np.append(block[change] < block[change + 1], False)
    return rises[np.searchsorted(change, np.arange(len(block)))]


def sorted_directly(at: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Positions ``at`` in the order of their suffixes, eight characters at a time."""
    at = at[np.argsort(words[at], kind="stable")]
    tied = np.arange(len(at))
    group = np.cumsum(np.append(True, words[at[1:]] != words[at[:-1]]))[: len(at)]
    for step in range(8, depth, 8):
        same = np.append(group[1:] == group[:-1], False)
        same[1:] |= same[:-1].copy()
        tied, group = tied[same[: len(tied)]], group[same[: len(group)]]
        if not len(tied):
            break
        place = at[tied] + step
        word = np.where(place < len(words), words[np.minimum(place, len(words) - 1)], np.uint64(0))
        order = np.lexsort((word, group))
        at[tied] = at[tied][order]
        word, group = word[order], group[order]
        group = np.cumsum(np.append(True, (group[1:] != group[:-1]) | (word[1:] != word[:-1])))
    return at


def suffix_array(block: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``block`` in the order of their suffixes, up to ``depth`` characters."""
    small = smaller_than_next(block)
    direct = sorted_directly(np.flatnonzero(small), words, depth)
    bounds = np.searchsorted(block[direct], np.arange(257))
    # The last suffix has no successor that could place it.
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[block[-1]].append(np.array([len(block) - 1]))
    result = []
    for first in range(256):
        found = waiting[first]
        wave = np.concatenate(found) if found else np.zeros(0, np.int64)
        bucket = []
        while len(wave):  # runs of one character place each other
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[block[before] == first]
        bucket.append(direct[bounds[first] : bounds[first + 1]])
        done = np.concatenate(bucket)
        result.append(done)
        before = done[done > 0] - 1
        before = before[block[before] > first]
        if len(before):
            before = before[np.argsort(block[before], kind="stable")]
            cuts = np.flatnonzero(np.diff(block[before])) + 1
            for part in np.split(before, cuts):
                waiting[block[part[0]]].append(part)
    return np.concatenate(result)


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Per text, whether the ``length`` bytes from each position on start anywhere else too."""
    if not texts:
        return []
    block, starts = joined(texts)
    words = words_at(block)
    order = suffix_array(block, words, length)
    text_of = np.repeat(np.arange(len(texts)), np.diff(np.append(starts, len(block))))
    room = np.append(starts[1:], len(block))[text_of] - 1 - np.arange(len(block))
    order = order[room[order] >= length]
    # Neighbours share the window if their common prefix is that long.
    left, right = order[:-1], order[1:]
    alike = np.arange(len(left))
    for step in [*range(0, length - 7, 8), length - 8]:
        alike = alike[words[left[alike] + step] == words[right[alike] + step]]
    repeated = np.zeros(len(block), bool)
    repeated[left[alike]] = repeated[right[alike]] = True
    return [repeated[s : s + max(0, len(t) - length + 1)] for s, t in zip(starts, texts, strict=True)]
