"""A unigram model over subword pieces that weighs all ways to cut a word.

A text is a sequence of pieces and then an end mark; pieces are drawn one by one
with fixed probabilities, so a text's probability is the sum over all cuts.  As
the mark of a word's begin only stands first in a piece, that sum is a product
over words, and each word's factor follows from a forward recursion over its
characters.  Words are handled in arrays, all of one length at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import sentencepiece

BEGIN = "▁"
# Characters without a piece are spelt in bytes; this much probability is kept for them.
BYTES_SHARE = 1e-4
# Characters of a word that are handled at once.
STRETCH = 4096
_BASE = 0x9E3779B97F4A7C15


def load_pieces(path: str) -> tuple[list[str], np.ndarray]:
    """The usable pieces of a vocabulary file and a first probability for each, from the order of their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    kept = [(model.get_score(i), p) for i in ids if (p := model.id_to_piece(i)).encode() == p.encode().lower() and BEGIN not in p[1:]]
    kept.sort(key=lambda x: (-x[0], x[1]))
    weight = 1 / np.arange(50, 50 + len(kept))
    return [p for _, p in kept], weight / weight.sum()


class Lattice:
    """Scores words under piece probabilities (which add up to less than 1)."""

    def __init__(self, pieces: list[str], probability: np.ndarray, stretch: int = STRETCH) -> None:
        self.longest = max(map(len, pieces))
        # A stretch reaches back by one piece at most.
        self.stretch = max(stretch, self.longest)
        self.powers = np.array([pow(_BASE, k, 1 << 64) for k in range(self.longest + 1)], np.uint64)
        keys = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            for c in piece:
                keys[i] = (int(keys[i]) * _BASE + ord(c) + 1) % (1 << 64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.log_p = np.log(probability)

    def _arcs(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word, end and length of a stretch: the piece it is (-1: none), and its log probability."""
        n, length = codes.shape
        longest = min(self.longest, length)
        prefix = np.zeros((n, length + 1), np.uint64)
        for j in range(length):
            prefix[:, j + 1] = prefix[:, j] * np.uint64(_BASE) + codes[:, j] + np.uint64(1)
        piece = np.full((n, length + 1, longest), -1, np.int32)
        for k in range(1, longest + 1):
            key = prefix[:, k:] - prefix[:, :-k] * self.powers[k]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            piece[:, k:, k - 1] = np.where(self.keys[at] == key, self.order[at], -1)
        log_p = np.where(piece >= 0, self.log_p[piece], -np.inf)
        size = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
        spelt = size * np.log(BYTES_SHARE / 256)
        log_p[:, 1:, 0] = np.where(piece[:, 1:, 0] >= 0, log_p[:, 1:, 0], spelt)
        return piece, log_p

    @staticmethod
    def _forward(log_p: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all cuts up to each position; ``known`` holds it for the first ones."""
        n, ends, longest = log_p.shape
        alpha = np.full((n, ends), -np.inf)
        alpha[:, : known.shape[1]] = known
        for j in range(known.shape[1], ends):
            k = min(j, longest)
            terms = alpha[:, j - k : j][:, ::-1] + log_p[:, j, :k]
            most = terms.max(axis=1)
            alpha[:, j] = most + np.log(np.exp(terms - most[:, None]).sum(axis=1))
        return alpha

    def _stretches(self, codes: np.ndarray) -> Iterator[tuple]:
        """Codes, known first sums, arcs and all sums of one stretch of the words after the other, as long words would take much memory.

        A stretch begins one longest piece before the end of the last one, so that no cut is lost between them.
        """
        known = np.zeros((len(codes), 1))
        for at in range(0, codes.shape[1], self.stretch):
            part = codes[:, max(0, at - self.longest) : at + self.stretch]
            arcs = self._arcs(part)
            alpha = self._forward(arcs[1], known)
            yield part, known, arcs, alpha
            known = alpha[:, -self.longest - 1 :]

    @staticmethod
    def _by_length(words: list[str]):
        groups: dict[int, list[int]] = defaultdict(list)
        for i, word in enumerate(words):
            groups[len(word) + 1].append(i)
        for length, rows in groups.items():
            step = max(1, 200_000 // length)
            for at in range(0, len(rows), step):
                part = rows[at : at + step]
                text = np.array([BEGIN + words[i] for i in part], dtype=f"U{length}")
                yield np.array(part), text.view(np.uint32).reshape(len(part), length)

    def scores(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's probability, summed over all cuts."""
        out = np.zeros(len(words))
        for rows, codes in self._by_length(words):
            for *_, alpha in self._stretches(codes):
                out[rows] = alpha[:, -1]
        return out

    def expected(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected to be used in ``words`` that occur ``counts`` times."""
        used = np.zeros(len(self.log_p))
        for rows, codes in self._by_length(words):
            parts = []
            for part, known, arcs, alpha in self._stretches(codes):
                parts.append((part, known))
            weight, after = np.log(counts[rows]) - alpha[:, -1], np.zeros((len(rows), 1))
            for part, known in reversed(parts):
                if not arcs:
                    arcs = self._arcs(part)
                    alpha = self._forward(arcs[1], known)
                piece, log_p = arcs
                n, ends, longest = log_p.shape
                beta = np.full((n, ends), -np.inf)
                beta[:, ends - after.shape[1] :] = after
                # Position by position from the end: shares of the arcs that end there, then what lies before them.
                for j in range(ends - 1, known.shape[1] - 1, -1):
                    k = min(j, longest)
                    through = beta[:, j, None] + log_p[:, j, :k]
                    before = alpha[:, j - k : j][:, ::-1]
                    share = np.exp(before + through + weight[:, None])
                    hit = piece[:, j, :k]
                    found = hit >= 0
                    used += np.bincount(hit[found], share[found], len(used))
                    beta[:, j - k : j] = np.logaddexp(beta[:, j - k : j], through[:, ::-1])
                after, arcs = beta[:, : known.shape[1]], None
        return used
