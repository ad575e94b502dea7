"""Words and word windows of many texts at once, as numpy arrays.

Python tasks that work on every word of a corpus hash whole batches of texts with a few array
operations instead of looping over words.  A word's hash is the sum of ``table[byte] * base**i`` modulo
2**64, taken from running sums over the batch; windows of words are hashed the same way from the
hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash like a-z
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
IS_MARK = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])  # white space, punctuation, signs

CHUNK_BYTES = 3_000_000  # text hashed at once; about 50 bytes of memory for each byte


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2**64, extended as needed."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = np.uint64(pow(self.base, len(self.values), 2**64))
            self.values = np.concatenate([self.values, self.values * step])
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``values[start:end]`` for each pair, independent of where the range lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _UP.upto(len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _DOWN.upto(len(values) + 1)[starts])


@dataclass
class Words:
    """The words of several texts in order; text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of ``size`` consecutive words of one text."""
        n = len(self.starts) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        text_end = np.repeat(self.first[1:], np.diff(self.first))
        at = np.flatnonzero(np.arange(n) + size <= text_end[:n])
        return at, _range_hashes(self.hashes, at, at + size)


def split_words(texts: list[str | None], fold_case: bool = False, between: np.ndarray = IS_SPACE) -> Words:
    """Words are runs of bytes other than those marked in ``between``; null texts have none.

    ``fold_case`` hashes A-Z like a-z.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b" ".join(encoded) + b" "
    raw = np.frombuffer(data, np.uint8)
    space = between[raw]
    change = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(raw) and not space[0]:
        change = np.concatenate([[0], change])
    starts, ends = change[0::2], change[1::2]
    offsets = np.cumsum([0] + [len(e) + 1 for e in encoded])
    hashes = _range_hashes((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[raw], starts, ends)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def chunks(texts: list[str | None], most: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of a batch, each with about ``most`` characters, or one longer text."""
    begin = size = 0
    for i, text in enumerate(texts):
        length = len(text or "")
        if i > begin and size + length > most:
            yield slice(begin, i)
            begin, size = i, 0
        size += length
    if begin < len(texts):
        yield slice(begin, len(texts))


def byte_ranges(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``raw[start:end]`` for each pair."""
    return _range_hashes(_BYTE_VALUES[raw], starts, ends)


def byte_windows(raw: np.ndarray, size: int) -> np.ndarray:
    """A hash of ``raw[i : i + size]`` for each place; those that reach over the end count as largest."""
    out = np.full(len(raw), np.uint64(2**64 - 1))
    if len(raw) >= size:
        at = np.arange(len(raw) - size + 1)
        out[: len(at)] = byte_ranges(raw, at, at + size)
    return out
