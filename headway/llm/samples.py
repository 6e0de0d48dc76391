"""Samples of a text's positions that equal stretches share, and hashes of any stretch.

Suffixes are compared at a sample of positions only.  As in a difference cover, two
equal stretches of ``LENGTH`` bytes must both have a sampled position at the same
distance from their start.  A cover by position alone needs two of every three
bytes; this one looks at the bytes: a position is sampled if the twelve bytes there
have a smaller hash than those at all positions near it.  Equal stretches then have the
same samples, and one position in about a hundred is enough.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from headway.llm.words import mixed

LENGTH = 400
NEAR = 48
GRAM = 12
# A sample depends on these bytes, which begin NEAR bytes before it.
CONTEXT = 2 * NEAR + GRAM
_CODE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0xD1342543DE82EF95


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``size`` many, one range after the other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


class Bytes:
    """Texts as one run of bytes, with hashes of its stretches read off running sums."""

    def __init__(self, texts: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([0, *map(len, texts)])
        self.begin, self.end = ends[:-1], ends[1:]
        # The tables have a power of two of entries, so that few are ever made.
        up, self.down = _powers(1 << max(20, len(self.data).bit_length()))
        self.sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_CODE[self.data] * up[: len(self.data)], out=self.sums[1:])

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the stretches from ``first`` to ``last`` (exclusive)."""
        return mixed((self.sums[last] - self.sums[first]) * self.down[first])

    def text_of(self, at: np.ndarray) -> np.ndarray:
        """The texts that hold the bytes ``at``."""
        return np.searchsorted(self.begin, at, side="right") - 1

    def samples(self) -> np.ndarray:
        """Where the bytes that make a sample begin, in order."""
        if len(self.data) < CONTEXT:
            return np.empty(0, int)
        at = np.arange(len(self.data) - GRAM + 1)
        gram = self.hashes(at, at + GRAM)
        least, width = gram, 1
        while width * 2 <= NEAR:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if width < NEAR:
            least = np.minimum(least[: len(least) - NEAR + width], least[NEAR - width :])
        middle = gram[NEAR : len(gram) - NEAR]
        start = np.flatnonzero((middle < least[: len(middle)]) & (middle < least[NEAR + 1 :][: len(middle)]))
        return start[start + CONTEXT <= self.end[self.text_of(start)]]


def blocks(held: Bytes, length: int = LENGTH) -> dict[str, np.ndarray]:
    """All stretches of ``length`` bytes of the texts, in blocks of neighbours that hold the same samples.

    ``text`` numbers the text; the block's stretches start from ``first`` to ``last``
    (inclusive, in the text).  Stretches can only be equal if what lies between their first and
    last sample (``inner``) is; if the bytes of the whole block (``outer``) are equal too, all its stretches are.
    Where a block has no sample, ``inner`` is 0 and stretches within the block may be equal.
    """
    start, reach, stop = held.samples(), length - CONTEXT, held.end - length
    first = np.unique(np.concatenate([held.begin, start + 1, start - reach]))
    first = first[(first >= 0) & (first < len(held.data))]
    text = held.text_of(first)
    fits = first <= stop[text]
    first, text = first[fits], text[fits]
    last = stop[text]
    same = text[1:] == text[:-1]
    last[:-1][same] = first[1:][same] - 1
    low, high = np.searchsorted(start, first), np.searchsorted(start, first + reach, side="right") - 1
    inner = np.zeros(len(first), np.uint64)
    outer = held.hashes(first, last + length)
    seen = low <= high
    begin = start[low[seen]]
    inner[seen] = held.hashes(begin, start[high[seen]] + CONTEXT) | np.uint64(1)
    outer[seen] = mixed(outer[seen] ^ (begin - first[seen]).astype(np.uint64))
    first, last = first - held.begin[text], last - held.begin[text]
    return {"text": text, "first": first, "last": last, "inner": inner.view(np.int64), "outer": outer.view(np.int64)}
