"""Fast hashing of the words of many texts with numpy.

A word is a run of characters other than space and the control characters
9 to 13. In UTF-8 these separators never occur inside a longer character, so
the work is done on bytes. Every word gets a 64-bit hash that depends on its
bytes alone, the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 20
SEPARATORS = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    h = values ^ (values >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of an odd base modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.base = np.uint64(base)
        self.table = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.table) < n:
            step = self.table[-1:] * self.base
            self.table = np.concatenate([self.table, self.table * step])
        return self.table[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for every span, whatever its place."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _UP.upto(len(codes)), out=sums[1:])
    down = _DOWN.upto(len(codes) + 1)
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * down[starts] + lengths)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words of one text."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    starts = np.arange(n)
    return span_hashes(words, starts, starts + width)


@dataclass
class Block:
    """Words of some consecutive texts. ``first[i]:first[i + 1]`` are those of
    text i; ``starts`` and ``ends`` are byte places in ``data``."""

    texts: range
    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def blocks(texts: Sequence[str | None], lower: bool = False) -> Iterator[Block]:
    """Word hashes of whole texts, about a megabyte of text at a time; a null
    text has no words. ``lower`` folds the letters A to Z."""
    begin, size, held = 0, 0, []
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        held.append(raw.lower() if lower else raw)
        size += len(raw) + 1
        if size >= BLOCK_BYTES:
            yield _block(held, range(begin, i + 1))
            begin, size, held = i + 1, 0, []
    if held:
        yield _block(held, range(begin, begin + len(held)))


def _block(held: list[bytes], texts: range) -> Block:
    data = b" ".join(held) + b" "
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(codes) + 1, dtype=np.int8)
    inside[1:] = _IS_WORD[codes]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    places = np.cumsum([0] + [len(x) + 1 for x in held])
    return Block(texts, data, starts, ends, span_hashes(_BYTE_CODES[codes], starts, ends), np.searchsorted(starts, places))
