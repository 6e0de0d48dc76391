"""Toxicity grades by ordinal regression on the words of a text.

Grades are ordered (0 is harmless).  One set of word weights gives a text its
score, and ordered thresholds on that score separate each grade from the next
(a cumulative-link model), so every grade's examples help to weigh the words.
The result is the expected grade, with the probability of any harm.

The model is fitted to a bounded sample of labelled documents; its words are
those whose share differs between harmless and harmful documents of the sample
by more than chance.  Then every whole text is scored.  Words are runs of
letters, so marks stuck to a word do not hide it, and a word counts once per
text, so length does not water it down.

Null and empty texts score as texts without a known word.  Labels that are null
are skipped.  Without labels of two grades every text gets the only grade, or 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.words import LETTERS, distinct, word_hashes

SAMPLE = 20_000
LEAST_DOCS = 5
LEAST_Z = 4.0
STEPS = 400
RIDGE = 1e-5


@dataclass
class Grader:
    """Word hashes (sorted), their weights and the thresholds between the grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    lowest: int = 0

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the model's words among ``hashes``, each once."""
        if not len(self.words) or not len(hashes):
            return np.empty(0, int)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.unique(at[self.words[at] == hashes])

    def above(self, score: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold: (texts, thresholds)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -500, 500)))


def telling_words(texts: list[np.ndarray], harmful: np.ndarray) -> np.ndarray:
    """Hashes (sorted) of the words whose document share differs between harmful and other texts by more than chance."""
    words, at = np.unique(np.concatenate(texts), return_inverse=True)
    owner = np.repeat(harmful, [len(t) for t in texts])
    bad, good = np.bincount(at, owner, len(words)), np.bincount(at, ~owner, len(words))
    n_bad, n_good = max(1, harmful.sum()), max(1, (~harmful).sum())
    share = (bad + good) / (n_bad + n_good)
    z = np.abs(bad / n_bad - good / n_good) / np.sqrt(share * (1 - share) * (1 / n_bad + 1 / n_good) + 1e-12)
    kept = np.flatnonzero((bad + good >= LEAST_DOCS) & (z >= LEAST_Z))
    return words[kept]


def fit(texts: list[np.ndarray], grades: np.ndarray) -> Grader:
    """A grader for texts given as arrays of distinct word hashes."""
    levels = np.unique(grades)
    if len(levels) < 2:
        return Grader(np.empty(0, np.uint64), np.empty(0), np.empty(0), int(levels[0]) if len(levels) else 0)
    lowest, n_cuts = int(levels[0]), int(levels[-1] - levels[0])
    model = Grader(telling_words(texts, grades > lowest), np.empty(0), np.empty(0), lowest)
    found = [model.known(t) for t in texts]
    row, col = np.repeat(np.arange(len(texts)), [len(f) for f in found]), np.concatenate(found)
    over = (grades[:, None] - lowest) > np.arange(n_cuts)[None, :]
    share = np.clip(over.mean(axis=0), 1e-4, 1 - 1e-4)
    first = np.log((1 - share) / share)
    # Thresholds stay in order: the first one is free, the steps to the next are exponentials.
    params = np.concatenate([np.zeros(len(model.words)), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    mean, square, n = np.zeros_like(params), np.zeros_like(params), len(model.words)
    grade = grades - lowest
    rows = np.arange(len(texts))
    for i in range(1, STEPS + 1):
        steps = np.exp(params[n + 1 :])
        model.weights, model.thresholds = params[:n], params[n] + np.concatenate([[0], np.cumsum(steps)])
        above = np.column_stack([np.ones(len(texts)), model.above(np.bincount(row, params[col], len(texts))), np.zeros(len(texts))])
        slope = above * (1 - above)
        chance = np.maximum(above[rows, grade] - above[rows, grade + 1], 1e-12)
        # Loss is -log(chance); it falls with the lower cut's probability and rises with the upper one's.
        d_cut = np.zeros_like(above)
        d_cut[rows, grade] += slope[rows, grade] / chance
        d_cut[rows, grade + 1] -= slope[rows, grade + 1] / chance
        d_cut = d_cut[:, 1:-1] / len(texts)
        by_cut = d_cut.sum(axis=0)
        later = np.cumsum(by_cut[::-1])[::-1]
        grad = np.concatenate([RIDGE * params[:n] - np.bincount(col, d_cut.sum(axis=1)[row], n), later[:1], later[1:] * steps])
        mean += 0.1 * (grad - mean)
        square += 0.01 * (grad * grad - square)
        params = params - 0.05 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return model


def learn_grades(docs: DataFrame, grades: DataFrame, sample: int = SAMPLE) -> Grader:
    """A grader fitted to at most ``sample`` of the documents in ``grades`` (``doc_id, grade``), picked by a hash of their ids."""
    picked = grades.where("doc_id IS NOT NULL AND grade IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample)
    wanted = dict(picked.select("doc_id", "grade").collect())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(wanted[i.as_py()], t.as_py()) for i, t in zip(*batch.columns, strict=True) if i.as_py() in wanted]
            words = [distinct(h).tobytes() for h in word_hashes((t for _, t in rows), LETTERS)]
            yield pa.RecordBatch.from_arrays([pa.array([g for g, _ in rows], pa.int32()), pa.array(words, pa.binary())], ["grade", "words"])

    rows = sorted((g, bytes(w)) for g, w in docs.select("doc_id", "text").mapInArrow(read, "grade int, words binary").collect())
    return fit([np.frombuffer(w, np.uint64) for _, w in rows], np.array([g for g, _ in rows], int))


def grade_texts(docs: DataFrame, model: Grader) -> DataFrame:
    """``doc_id, severity`` (expected grade), ``harm`` (probability of a grade above the lowest) and ``toxic`` (harm of a half or more)."""

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch.column(1))
            score = np.array([model.weights[model.known(h)].sum() for h in word_hashes(texts, LETTERS)])
            above = model.above(score.reshape(-1))
            harm = above[:, 0] if above.shape[1] else np.zeros(len(score))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.lowest + above.sum(axis=1)), pa.array(harm), pa.array(harm >= 0.5)],
                ["doc_id", "severity", "harm", "toxic"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(grade, f"doc_id {kind}, severity double, harm double, toxic boolean")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Severity of every document: 0 harmless, 1 toxic, 2 toxic in a text that is of low quality as well."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1))
    return grade_texts(docs, learn_grades(docs, labels.select("doc_id", grade.alias("grade"))))
