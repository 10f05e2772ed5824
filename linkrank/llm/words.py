"""Splitting texts into words and hashing words and word windows with numpy.

Texts are handled as UTF-8 bytes, many at a time.  A word is a run of bytes
other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from types import ModuleType
from typing import Any

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
HASHED_TOGETHER = 1 << 14

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers so that all their bits can be used as a hash."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 1)


def kept_in_worker(name: str, make: Callable[[], Any]) -> Any:
    """An object that a Python worker keeps from one task to the next.

    The globals of this package reach a worker anew with every task, because
    its functions travel by value.
    """
    state = vars(sys.modules.setdefault("_linkrank_llm_state", ModuleType("_linkrank_llm_state")))
    if name not in state:
        state[name] = make()
    return state[name]


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of the base and of its inverse, modulo 2**64."""
    bits = max(12, int(count).bit_length())

    def make() -> tuple[np.ndarray, np.ndarray]:
        bases = int(_BASE), pow(int(_BASE), -1, 2**64)
        up, down = (np.full(1 << bits, base, dtype=np.uint64) for base in bases)
        up[0] = down[0] = 1
        return np.cumprod(up), np.cumprod(down)

    up, down = kept_in_worker(f"powers{bits}", make) if bits <= 21 else make()
    return up[:count], down[:count]


@dataclass
class Words:
    """The words of several texts.

    ``start`` and ``end`` are byte offsets into ``buffer``, ``text`` is the
    number of the text a word is in, and the words of text ``i`` are
    ``first[i]`` to ``first[i + 1]``.
    """

    buffer: bytes
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        raw = np.frombuffer(self.buffer, np.uint8)
        out = np.zeros(len(self.start), np.uint64)
        # Some words at a time, so that the arrays by byte stay small.
        for at in range(0, len(out), HASHED_TOGETHER):
            start = self.start[at : at + HASHED_TOGETHER]
            length = self.end[at : at + HASHED_TOGETHER] - start
            offset = np.cumsum(length) - length
            place = np.arange(int(length.sum()))
            values = _BYTE_VALUES[raw[place + np.repeat(start - offset, length)]]
            values *= powers(int(length.max()))[0][place - np.repeat(offset, length)]
            out[at : at + HASHED_TOGETHER] = np.add.reduceat(values, offset)
        return mix(out)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Number of the first word, and Rabin-Karp hash, of every run of
        ``size`` consecutive words of one text."""
        count = len(hashes) - size + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        up, down = powers(len(hashes))
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * up, out=sums[1:])
        start = np.flatnonzero(self.text[:count] == self.text[size - 1 :])
        return start, mix((sums[start + size] - sums[start]) * down[start], size)


def split_words(texts: list[bytes | None]) -> Words:
    """The words of ``texts``; a null text has none."""
    buffer = b"\n".join(t or b"" for t in texts)
    raw = np.frombuffer(buffer, np.uint8)
    solid = np.ones(len(raw) + 2, bool)
    solid[0] = solid[-1] = False
    np.not_equal(raw, 32, out=solid[1:-1])
    solid[1:-1] &= (raw - np.uint8(9)) > 4
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    start, end = edges[::2], edges[1::2]
    begins = np.cumsum([0, *(len(t or b"") + 1 for t in texts)])
    first = np.searchsorted(start, begins)
    return Words(buffer, start, end, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def pieces(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes | None]]]:
    """The texts of an Arrow column in runs of about ``size`` bytes, each with
    the number of its first row.  A longer text is a run of its own."""
    texts: list[bytes | None] = []
    held = begin = 0
    for i, value in enumerate(column):
        text = value.as_buffer() if value.is_valid else None
        length = 0 if text is None else text.size
        if texts and held + length > size:
            yield begin, texts
            texts, held, begin = [], 0, i
        texts.append(None if text is None else text.to_pybytes())
        held += length
    if texts:
        yield begin, texts
