"""Language-model scores of documents from a subword lattice and word counts.

Learning gathers the counts of all words of the training documents.  The pieces
come from an existing vocabulary file whose scores are the first guess; a few
rounds of expectation maximisation over the counted words fit their
probabilities to the corpus.  A document's score is the log10 probability of its
words and end mark, summed over all cuts into pieces.

Beside it stands a plain baseline, add-one word probabilities.  It needs each
word's count: those of the most frequent words (a fixed number) are sent to all
tasks, the others are looked up by a join, which no word can dominate because
the dominant ones have been dealt with.

Null and empty texts hold just the end mark.  Rows with equal ids are scored each.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.lattice import BYTES_SHARE, Lattice, load_pieces
from headway.llm.scratch import written

SENT_WORDS = 200_000
ROUNDS = 3
DOCS_AT_ONCE = 1000


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, A-Z in lower case."""
    return text.encode().lower().split() if text else []


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all rows of ``texts`` (column ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.column(0):
                found.update(words_of(text.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.decode() for w in found], pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"]
            )

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_pieces(words: DataFrame, n_docs: int, pieces: list[str], probability: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, float]:
    """Piece probabilities and the end mark's, fitted to all counted words.

    What comes back from the tasks is one number per piece of the vocabulary.
    """
    end = 0.0
    for _ in range(rounds):
        lattice = Lattice(pieces, probability * (1 - BYTES_SHARE))

        def expect(batches: Iterator[pa.RecordBatch], lattice: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            used = np.zeros(len(lattice.log_p))
            for batch in batches:
                used += lattice.expected(batch.column(0).to_pylist(), batch.column(1).to_numpy())
            some = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(used[some])], ["piece", "used"])

        found = words.mapInArrow(expect, "piece int, used double").groupBy("piece").agg(F.sum("used").alias("used"))
        used = np.full(len(pieces), 0.01)
        for piece, n in found.collect():
            used[piece] += n
        end = (n_docs + 1) / (used.sum() + n_docs + 1)
        probability = used / used.sum()
    return probability * (1 - end) * (1 - BYTES_SHARE), end


def score_documents(docs: DataFrame, held_out: Column, vocabulary_file: str, sent_words: int = SENT_WORDS) -> DataFrame:
    """Scores every row of ``docs`` (``doc_id, text``), learning from those where ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    """
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    words = written(count_words(docs.where(~F.col("held_out"))), "words")
    n_docs = docs.where(~F.col("held_out")).count()
    distinct, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    train_tokens, end_seen = total + n_docs, int(n_docs > 0)
    unit = train_tokens + distinct + end_seen + 1

    pieces, probability = load_pieces(vocabulary_file)
    probability, end = fit_pieces(words, n_docs, pieces, probability)
    end = end or 1 / (len(pieces) + 1)
    lattice = Lattice(pieces, probability)

    top = words.orderBy(F.desc("n"), "word").limit(sent_words).toPandas()
    known = {w.encode(): i for i, w in enumerate(top["word"])}
    log_counts = np.log10(top["n"].to_numpy(float) + 1)
    log_words = lattice.scores(top["word"].tolist()) / np.log(10)
    sent = docs.sparkSession.sparkContext.broadcast((known, log_counts, log_words, lattice))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, log_counts, log_words, lattice = sent.value
        row = TaskContext.get().partitionId() << 40
        for whole in batches:
            for at in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(at, DOCS_AT_ONCE)
                n = batch.num_rows
                size, frequent, base, model = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n), np.zeros(n)
                rare: list[Counter[bytes]] = []
                for i, text in enumerate(batch.column(1)):
                    words = words_of(text.as_py())
                    ids = np.fromiter((known.get(w, -1) for w in words), np.int64, len(words))
                    rare.append(Counter(w for w, k in zip(words, ids.tolist(), strict=True) if k < 0))
                    ids = ids[ids >= 0]
                    size[i], frequent[i] = len(words), len(ids)
                    base[i], model[i] = log_counts[ids].sum(), log_words[ids].sum()
                others = list(set().union(*rare))
                log_p = dict(zip(others, (lattice.scores([w.decode() for w in others]) / np.log(10)).tolist(), strict=True))
                for i, found in enumerate(rare):
                    model[i] += sum(log_p[w] * k for w, k in found.items())
                flat = [(w.decode(), k) for found in rare for w, k in found.items()]
                pairs = pa.StructArray.from_arrays(
                    [pa.array([w for w, _ in flat], pa.string()), pa.array([k for _, k in flat], pa.int64())], ["word", "times"]
                )
                ends = pa.array(np.cumsum([0, *map(len, rare)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + n)),
                        batch.column(0),
                        batch.column(2),
                        *map(pa.array, (size, frequent, base, model)),
                        pa.ListArray.from_arrays(ends, pairs),
                    ],
                    ["row", "doc_id", "held_out", "size", "frequent", "base", "model", "rare"],
                )
                row += n

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, held_out boolean, size long, frequent long, base double, model double, rare array<struct<word:string,times:long>>"
    scored = written(docs.select("doc_id", "text", "held_out").mapInArrow(score, schema), "scored")
    looked_up = (
        scored.select("row", F.inline("rare"))
        .join(words, "word")
        .groupBy("row")
        .agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_base"))
    )
    n_tokens = F.col("size") + 1
    return scored.drop("rare").join(looked_up, "row", "left").select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("frequent") + F.coalesce("rare_known", F.lit(0)) + end_seen).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + float(np.log10(n_docs + 1)) - n_tokens * float(np.log10(unit))).alias("base_score"),
        (F.col("model") + float(np.log10(end))).alias("score"),
    )


def language_model_scores(spark: SparkSession, root: str, vocabulary_file: str | None = None) -> DataFrame:
    """Scores all documents, learning from six sevenths of them; the others are held out.

    The vocabulary is the 32,000-piece file of the folder in TOKENIZER_DIR unless another is given.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"), F.coalesce(held_out, F.lit(False)), path)
