"""A small bidirectional gated recurrent network over bytes, in numpy.

Every byte gets class probabilities from a state that has read what comes before
it and one that has read what comes after it.  The unit has one gate, which says
both how much of the old state the new content sees and how much it replaces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HIDDEN = 8
CLIP = 1.0


class Reader:
    """One direction: gate f, content c = tanh(byte + state (f * h)), and h = (1 - f) * h + f * c."""

    def __init__(self, rng: np.random.Generator, hidden: int = HIDDEN) -> None:
        self.hidden = hidden
        self.weights = {
            "byte": rng.normal(0, 0.3, (2 * hidden, 256)).astype(np.float32),
            "state": rng.normal(0, hidden**-0.5, (2 * hidden, hidden)).astype(np.float32),
        }

    def step(self, byte: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, gate and content; arrays are (hidden, sequences)."""
        n, state = self.hidden, self.weights["state"]
        seen = self.weights["byte"].take(byte, axis=1)
        f = 0.5 + 0.5 * np.tanh(0.5 * (seen[:n] + state[:n] @ h))
        c = np.tanh(seen[n:] + state[n:] @ (f * h))
        return h + f * (c - h), f, c

    def read(self, text: np.ndarray) -> np.ndarray:
        """States after each byte; ``text`` is (positions, sequences)."""
        h = np.zeros((self.hidden, text.shape[1]), np.float32)
        out = np.empty((len(text), *h.shape), np.float32)
        for t, byte in enumerate(text):
            h = out[t] = self.step(byte, h)[0]
        return out

    def states(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """What ``read`` returns, step by step as (sequences, hidden) in one reused array: for reading much text."""
        n, size = self.hidden, text.shape[1]
        byte_f, byte_c = (np.ascontiguousarray(w.T) for w in np.split(self.weights["byte"], 2))
        state_f, state_c = (np.ascontiguousarray(w.T) for w in np.split(self.weights["state"], 2))
        # With g = tanh(x / 2) the gate is (g + 1) / 2; the halves go into the weights.
        byte_f, state_f, state_c = byte_f / 2, state_f / 2, state_c / 2
        h, g, c, more = (np.zeros((size, n), np.float32) for _ in range(4))
        for at in text:
            np.take(byte_f, at, axis=0, mode="clip", out=g)
            g += np.matmul(h, state_f, out=more)
            np.tanh(g, out=g)
            g += 1
            np.take(byte_c, at, axis=0, mode="clip", out=c)
            c += np.matmul(np.multiply(g, h, out=more), state_c)
            np.tanh(c, out=c)
            c -= h
            c *= g
            c *= 0.5
            h += c
            yield h

    def learn(self, text: np.ndarray, states: np.ndarray, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights by going back through all steps; ``slope`` is the loss's for each state."""
        n, state = self.hidden, self.weights["state"]
        grad = {k: np.zeros_like(w) for k, w in self.weights.items()}
        later = np.zeros_like(states[0])
        for t in range(len(text) - 1, -1, -1):
            before = states[t - 1] if t else np.zeros_like(states[0])
            _, f, c = self.step(text[t], before)
            d = later + slope[t]
            d_c = d * f * (1 - c * c)
            d_read = state[n:].T @ d_c
            d_f = (d * (c - before) + d_read * before) * f * (1 - f)
            later = d * (1 - f) + d_read * f + state[:n].T @ d_f
            grad["state"][:n] += d_f @ before.T
            grad["state"][n:] += d_c @ (f * before).T
            order = np.argsort(text[t], kind="stable")
            kinds, first = np.unique(text[t][order], return_index=True)
            grad["byte"][:, kinds] += np.add.reduceat(np.concatenate([d_f, d_c])[:, order], first, axis=1)
        return grad


class ByteTagger:
    """Class probabilities for every byte of fixed-length stretches; byte 0 is padding."""

    def __init__(self, classes: int, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Reader(rng), Reader(rng)
        self.out = rng.normal(0, 0.2, (classes, 2 * HIDDEN)).astype(np.float32)
        self.bias = np.zeros((classes, 1), np.float32)

    def tag(self, text: np.ndarray) -> np.ndarray:
        """Sum of the positions' probabilities for each stretch, padding left out: (classes, sequences)."""
        text = text.astype(np.intp)
        scores = np.empty((len(text), len(self.out), text.shape[1]), np.float32)
        out_ahead, out_back = np.split(self.out, 2, axis=1)
        for t, h in enumerate(self.ahead.states(text)):
            np.matmul(out_ahead, h.T, out=scores[t])
        total = np.zeros(scores.shape[1:], np.float32)
        for t, h in zip(range(len(text) - 1, -1, -1), self.back.states(text[::-1]), strict=True):
            # States lie between -1 and 1, so the scores are too small to overflow.
            odds = np.exp(scores[t] + out_back @ h.T + self.bias)
            odds *= (text[t] > 0) / odds.sum(axis=0)
            total += odds
        return total

    def train(self, text: np.ndarray, label: np.ndarray, steps: int, batch: int = 256, rate: float = 0.02, seed: int = 3) -> None:
        """Fits all positions to their stretch's class, by Adam on random batches; ``text`` is (positions, sequences)."""
        rng = np.random.default_rng(seed)
        weights = {("out", ""): self.out, ("bias", ""): self.bias}
        weights |= {(name, k): w for name in ("ahead", "back") for k, w in getattr(self, name).weights.items()}
        mean = {k: np.zeros_like(w) for k, w in weights.items()}
        square = {k: np.zeros_like(w) for k, w in weights.items()}
        for i in range(1, steps + 1):
            pick = rng.integers(0, text.shape[1], batch)
            part = text[:, pick]
            ahead, back = self.ahead.read(part), self.back.read(part[::-1])
            flat = np.concatenate([ahead, back[::-1]], axis=1).transpose(1, 0, 2).reshape(2 * HIDDEN, -1)
            error = np.exp(self.out @ flat + self.bias)
            error /= error.sum(axis=0)
            error[np.tile(label[pick], len(part)), np.arange(flat.shape[1])] -= 1
            error *= (part > 0).ravel() / np.float32(max(1, (part > 0).sum()))
            slope = (self.out.T @ error).reshape(2 * HIDDEN, len(part), batch).transpose(1, 0, 2)
            grad = {("out", ""): error @ flat.T, ("bias", ""): error.sum(axis=1, keepdims=True)}
            grad |= {("ahead", k): g for k, g in self.ahead.learn(part, ahead, slope[:, :HIDDEN]).items()}
            grad |= {("back", k): g for k, g in self.back.learn(part[::-1], back, slope[::-1, HIDDEN:]).items()}
            norm = float(np.sqrt(sum((g * g).sum() for g in grad.values())))
            speed = rate * min(1.0, 3 * (1 - i / (steps + 1)))
            for k, g in grad.items():
                g = g * min(1.0, CLIP / (norm + 1e-9))
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                weights[k] -= speed * (mean[k] / (1 - 0.9**i)) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-8)
