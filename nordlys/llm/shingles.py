"""Sets of word shingles as sorted arrays of 64-bit hashes, many texts at a time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_CHUNK = 1_000_000  # bytes hashed at a time, so that arrays stay small
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _PRIME), dtype=np.uint64)


def _chunk(texts: list[bytes], words: int) -> list[np.ndarray]:
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
    space = _SPACE[data]
    start = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(start):
        return [np.empty(0, np.uint64) for _ in texts]
    length = np.flatnonzero(space & np.concatenate([[False], ~space[:-1]])) - start
    # A word's hash is a polynomial over its bytes; white space adds nothing.
    since = np.repeat(np.concatenate([[0], start]), np.diff(np.concatenate([[0], start, [len(data)]])))
    place = np.arange(len(data)) - since
    values = np.where(space, np.uint64(0), _LOWER[data] + np.uint64(1))
    word = mix(np.add.reduceat(values * _powers(int(place.max()) + 1)[place], start) + length.astype(np.uint64))
    first = np.searchsorted(start, np.concatenate([[0], ends_of_texts[:-1]]))
    last = np.concatenate([first[1:], [len(start)]])
    shingle = np.zeros(len(word), np.uint64)
    for i in range(words):
        shingle[: len(word) - i] = mix(shingle[: len(word) - i] * _PRIME + word[i:])
    sets = []
    for a, b in zip(first.tolist(), last.tolist()):
        if b - a >= words:
            sets.append(np.unique(shingle[a : b - words + 1]))
        elif b > a:
            few = np.full(1, b - a, np.uint64)
            for i in range(a, b):
                few = mix(few * _PRIME + word[i])
            sets.append(few)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def shingle_sets(texts: Sequence[str | None], words: int) -> list[np.ndarray]:
    """The distinct runs of ``words`` words of every whole text, as sorted hashes.

    Words stand between spaces, tabs, line breaks, vertical tabs and form feeds; A to Z count as lower case. A
    shorter text is one shingle; a text without words, or null, has an empty set.
    """
    sets, chunk, size = [], [], 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(chunk[-1])
        if size >= _CHUNK:
            sets += _chunk(chunk, words)
            chunk, size = [], 0
    return sets + (_chunk(chunk, words) if chunk else [])
