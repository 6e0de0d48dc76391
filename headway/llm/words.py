"""Words and runs of words as 64-bit hashes, whole batches of texts at a time.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  A word's hash is a polynomial in its bytes, read off running sums over a
block of texts, so the cost is a few array operations per block instead of a
Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
WORDS = np.ones(256, bool)
WORDS[[9, 10, 11, 12, 13, 32]] = False
# Letters and what lies outside ASCII: for features that marks and digits stuck to a word must not change.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_CODE[65:91] = _CODE[97:123]
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, BLOCK_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES + 1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the information of every bit over the whole hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def unmixed(h: np.ndarray) -> np.ndarray:
    """What ``mixed`` made ``h`` from."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    h = (h ^ (h >> np.uint64(29)) ^ (h >> np.uint64(58))) * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return h ^ (h >> np.uint64(32))


def _block(raw: np.ndarray, begins: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in a block; ``begins``: where its texts begin."""
    word = kind[raw]
    first = word.copy()
    first[1:] &= ~word[:-1]
    last = word.copy()
    last[:-1] &= ~word[1:]
    inner = begins[(begins > 0) & (begins < len(raw))]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODE[raw] * _UP[: len(raw)], out=sums[1:])
    return start, mixed((sums[end] - sums[start]) * _DOWN[start])


def _long(raw: bytes, kind: np.ndarray) -> np.ndarray:
    """Word hashes of one text of any length, in pieces cut between words."""
    data, found, at = np.frombuffer(raw, np.uint8), [], 0
    while at < len(data):
        piece = data[at : at + BLOCK_BYTES]
        if at + len(piece) < len(data):
            gaps = np.flatnonzero(~kind[piece])
            if not len(gaps):  # one word longer than a block: hashed by its pieces
                later = ((i, np.flatnonzero(~kind[data[i : i + BLOCK_BYTES]])) for i in range(at, len(data), BLOCK_BYTES))
                end = next((i + int(g[0]) for i, g in later if len(g)), len(data))
                parts = [_block(data[i : min(end, i + BLOCK_BYTES)], np.zeros(1, int), kind)[1] for i in range(at, end, BLOCK_BYTES)]
                found.append(runs(np.concatenate(parts), len(parts)))
                at = end
                continue
            piece = piece[: gaps[-1] + 1]
        found.append(_block(piece, np.zeros(1, int), kind)[1])
        at += len(piece)
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def word_hashes(texts: Iterable[str | None], kind: np.ndarray = WORDS) -> Iterator[np.ndarray]:
    """The hashes of each text's words, in order; none for null and empty texts.

    ``kind`` says which bytes words consist of: ``WORDS`` or ``LETTERS``.
    """

    def flush():
        begins = np.cumsum([0, *map(len, held)])
        start, h = _block(np.frombuffer(b"".join(held), np.uint8), begins[:-1], kind)
        cuts = np.searchsorted(start, begins)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield h[a:b]

    held: list[bytes] = []
    size = 0
    for text in texts:
        raw = text.encode() if isinstance(text, str) else b""
        if held and size + len(raw) > BLOCK_BYTES:
            yield from flush()
            held, size = [], 0
        if len(raw) > BLOCK_BYTES:
            yield _long(raw, kind)
        else:
            held.append(raw)
            size += len(raw)
    if held:
        yield from flush()


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words; of the whole sequence if it is shorter; none without words."""
    n = min(n, len(words))
    if n == 0:
        return np.empty(0, np.uint64)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = total * _STEP + words[i : i + len(total)]
    return mixed(total)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if len(hashes) else hashes
