"""The array code that runs inside tasks, against plain Python."""

from __future__ import annotations

import math

import numpy as np

from headway.llm import recurrent, signatures, tiling, toxicity, vectors, words
from headway.llm.lattice import BEGIN, Lattice


def test_word_hashes_agree_with_splitting(monkeypatch):
    texts = [None, "", " ", "Ab ab\tAB\nx", "é É", "a" * 300 + " b", "one two  three "] * 3
    for block in (words.BLOCK_BYTES, 64):
        monkeypatch.setattr(words, "BLOCK_BYTES", block)
        seen = {}
        for text, found in zip(texts, words.word_hashes(texts), strict=True):
            expected = (text or "").encode().lower().split()
            assert len(found) == len(expected)
            for word, h in zip(expected, found, strict=True):
                assert seen.setdefault(word, h) == h
        assert len(set(seen.values())) == len(seen)


def test_letters_of_long_texts_without_spaces_keep_their_hashes(monkeypatch):
    names = ["ab", "cde", "f", "abcdefgh"] * 9
    expected = [int(next(words.word_hashes([n], words.LETTERS))[0]) for n in names]
    monkeypatch.setattr(words, "BLOCK_BYTES", 16)
    assert next(words.word_hashes([",".join(names)], words.LETTERS)).tolist() == expected


def test_runs_of_short_texts_are_the_whole_sequence():
    (two,) = words.word_hashes(["a b"])
    assert len(words.runs(two, 5)) == 1
    assert len(words.runs(two[:0], 5)) == 0


def test_lattice_sums_over_all_cuts():
    chance = {BEGIN: 0.2, BEGIN + "a": 0.1, "a": 0.2, "ab": 0.1, "b": 0.2, "ba": 0.1}

    def total(text):
        return 1.0 if not text else sum(chance[text[:k]] * total(text[k:]) for k in range(1, len(text) + 1) if text[:k] in chance)

    lattice = Lattice(list(chance), np.array(list(chance.values())))
    cases = ["a", "ab", "abba", "babab"]
    assert np.allclose(lattice.scores(cases), [math.log(total(BEGIN + w)) for w in cases])
    used = lattice.expected(["abba"], np.array([2.0]))
    assert math.isclose(sum(used[i] * len(p) for i, p in enumerate(chance)), 2 * len(BEGIN + "abba"))


def test_long_words_lose_no_cut_between_stretches():
    chance = {BEGIN: 0.2, BEGIN + "a": 0.1, "a": 0.2, "ab": 0.1, "abba": 0.1, "b": 0.2, "ba": 0.1}
    pieces, values = list(chance), np.array(list(chance.values()))
    word = "".join(np.random.default_rng(1).choice(["a", "b"], 10_000))
    sums = [1.0]
    # Scaled at every step, as the sum itself is too small for a float.
    scale = 0.0
    for end in range(1, len(word) + 2):
        total = sum(p * sums[-len(k)] for k, p in chance.items() if len(k) <= len(sums) and (BEGIN + word)[:end].endswith(k))
        scale += math.log(total)
        sums = [s / total for s in sums[-4:]] + [1.0]
    assert math.isclose(Lattice(pieces, values).scores([word])[0], scale, rel_tol=1e-12)
    short, long = (Lattice(pieces, values, n) for n in (5, 100_000))
    words = [word[:n] for n in (1, 4, 5, 9, 10, 11, 200)] + ["é" + word[:20]]
    counts = np.arange(1.0, len(words) + 1)
    assert np.allclose(short.scores(words), long.scores(words), rtol=1e-12)
    assert np.allclose(short.expected(words, counts), long.expected(words, counts))


def test_tiles_cover_reordered_passages():
    item, text = words.word_hashes(["a b c d e f g h i j k l", "x f g h i j k l q a b c d e f z"])
    assert tiling.tiles(item, text) == [(5, 1, 7), (0, 9, 5)]
    assert tiling.tiles(item, text[:4]) == []
    assert tiling.tiles(item[:0], text) == []


def test_signature_tree_connects_what_all_pairs_connect():
    rng = np.random.default_rng(0)
    bases = [np.unique(rng.integers(0, 1 << 62, rng.integers(2, 80)).astype(np.uint64)) for _ in range(6)]
    sets = [b[rng.random(len(b)) > rng.choice([0, 0.05, 0.12, 0.3])] for b in bases for _ in range(25)]
    sets = [s for s in sets if len(s)]

    def parts(links):
        root = list(range(len(sets)))
        for _ in sets:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    def similar(a, b):
        shared = len(np.intersect1d(a, b))
        return 100 * shared >= 80 * (len(a) + len(b) - shared)

    links = [(i, j) for i in range(len(sets)) for j in range(i) if similar(sets[i], sets[j])]
    assert parts(signatures.SignatureTree(sets, np.arange(len(sets))).find()) == parts(links)


def test_network_gradient_matches_differences():
    rng = np.random.default_rng(1)
    reader = recurrent.Reader(rng)
    reader.weights = {k: w.astype(float) for k, w in reader.weights.items()}
    text, slope = rng.integers(1, 5, (6, 3)), rng.normal(size=(6, 8, 3))

    def states():
        h, out = np.zeros((8, 3)), []
        for byte in text:
            h = reader.step(byte, h)[0]
            out.append(h)
        return np.array(out)

    grad = reader.learn(text, states(), slope)
    for name, at in (("state", (2, 3)), ("state", (11, 4)), ("byte", (3, 2)), ("byte", (12, 4))):
        weights, loss = reader.weights[name], []
        for move in (1e-5, -2e-5):
            weights[at] += move
            loss.append((states() * slope).sum())
        weights[at] += 1e-5
        assert math.isclose((loss[0] - loss[1]) / 2e-5, grad[name][at], rel_tol=1e-4, abs_tol=1e-6)


def test_cells_are_visited_from_the_nearest_on():
    a, b = np.array([3.0, 1.0, 2.0]), np.array([0.5, 0.1])
    order = sorted(range(6), key=lambda c: a[c // 2] + b[c % 2])
    assert vectors.nearest_cells(a, b, 6) == order
    assert vectors.nearest_cells(a, b, 2) == order[:2]


def test_grades_follow_telling_words():
    # Words 1 and 2 are invented signs of grade 1 and grade 2.
    rng = np.random.default_rng(0)
    grades = np.arange(600) % 3
    texts = [np.unique(np.append(rng.integers(100, 4000, 20), [g] if g else [])).astype(np.uint64) for g in grades]
    model = toxicity.fit(texts, grades)
    above = model.above(np.array([model.weights[model.known(np.array([w], np.uint64))].sum() for w in (50, 1, 2)]))
    assert above[0, 0] < 0.2 < 0.5 < above[1, 0]
    assert above[1].sum() < above[2].sum()
    assert toxicity.fit(texts[:1], grades[:1]).above(np.zeros(2)).shape == (2, 0)
