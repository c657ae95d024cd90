"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than the ASCII white space U+0009 to
U+000D and U+0020.  Texts are UTF-8 bytes; words become 64-bit hashes, so
that windows of words can be compared without Python objects.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """1, p, p^2, ... of an odd number, modulo 2^64."""
    out = np.full(n, _ODD)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_POWERS = powers(1 << 12)


class Words(NamedTuple):
    data: bytes  # the texts, a line feed after each
    first: np.ndarray  # index of each text's first word, then the number of words
    start: np.ndarray  # where words begin and end in data
    end: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def read_words(texts: list[bytes], fold_case: bool = False) -> Words:
    """Find and hash the words of texts; ``fold_case`` makes A-Z equal to a-z."""
    data = b"\n".join([*texts, b""])
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = ~SPACE[codes]
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edge[::2], edge[1::2]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(start, begins)
    if not len(start):
        return Words(data, first, start, end, np.zeros(0, np.uint64))
    length = end - start
    at = np.cumsum(length) - length
    place = np.arange(at[-1] + length[-1]) - np.repeat(at, length)
    weight = _POWERS if length.max() <= len(_POWERS) else powers(int(length.max()))
    value = (_FOLDED if fold_case else _BYTE)[codes[inside]] * weight[place]
    return Words(data, first, start, end, mix(np.add.reduceat(value, at)))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and each run's first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = words.text
    begins = np.flatnonzero(text[:n] == text[size - 1:])
    total = np.zeros(n, np.uint64)
    for k, weight in enumerate(powers(size + 1)[1:]):
        total += words.hash[k:n + k] * weight
    return mix(total[begins]), begins


def in_chunks(texts: list[bytes], limit: int = 1 << 21) -> Iterator[slice]:
    """Slices of ``texts`` of about ``limit`` bytes each, one text at least."""
    begin = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield slice(begin, i)
            begin, held = i, 0
        held += len(text)
    if begin < len(texts):
        yield slice(begin, len(texts))


def filled(column) -> list[bytes]:
    """The values of an Arrow binary column, nulls as empty."""
    return [value or b"" for value in column.to_pylist()]


def text_chunks(batches: Iterator, column: str = "text") -> Iterator[tuple]:
    """Slices of Arrow batches with their texts, about 2 MB each, so that work on them stays small."""
    for batch in batches:
        texts = filled(batch[column])
        for part in in_chunks(texts):
            yield batch.slice(part.start, part.stop - part.start), texts[part]
