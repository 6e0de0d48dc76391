"""Language identification by a recurrent network that labels every byte.

The network learns from a bounded sample: about ``DOCS_PER_LANGUAGE`` labelled documents of
each language, picked by a hash of their ids.  It learns in ``STEPS`` steps of ``BATCH`` stretches;
each document gives an equal share of these, drawn from anywhere in its text.  It then
reads every byte of every text, in stretches of fixed length, and a document's
language is the one with the highest mean probability over its bytes.

Null texts and texts without a letter are ``und`` with score 0, as is everything
when no document has a label.  Rows with equal ids are judged each.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.recurrent import ByteTagger

DOCS_PER_LANGUAGE = 400
LEARNED_LENGTH = 64
STEPS = 300
BATCH = 256
LENGTH = 128
SEQUENCES = 1024
DOCS_AT_ONCE = 1000
UNKNOWN = "und"


def stretches(text: str, length: int) -> np.ndarray:
    """The text's bytes in rows of ``length``, the last one padded with zeros."""
    raw = text.encode()
    n = -(-len(raw) // length)
    return np.frombuffer(raw.ljust(n * length, b"\0"), np.uint8).reshape(n, length)


def learn_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> tuple[list[str], ByteTagger | None]:
    """The languages and a network fitted to a sample of ``labelled`` (``doc_id, text, lang``)."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return [], None
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, docs_per_language / n))])
    draws = -(-STEPS * BATCH // (docs_per_language * len(languages)))
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / (1 << 30)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[str, bytes]] = []
            for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = stretches(text, LEARNED_LENGTH)
                # The same text gives the same draws in every run.
                picked = np.random.default_rng(crc32(text.encode())).integers(0, len(rows), draws) if len(rows) else []
                found += [(lang, rows[i].tobytes()) for i in picked]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang for lang, _ in found], pa.string()), pa.array([raw for _, raw in found], pa.binary())], ["lang", "raw"]
            )

    sample = labelled.where(place < share[F.col("lang")]).select("text", "lang").mapInArrow(cut, "lang string, raw binary")
    # Sorted, so that the network does not depend on the order in which tasks end.
    rows = sorted((lang, bytes(raw)) for lang, raw in sample.collect())
    if not rows:
        return [], None
    text = np.frombuffer(b"".join(raw for _, raw in rows), np.uint8).reshape(-1, LEARNED_LENGTH).T
    label = np.array([languages.index(lang) for lang, _ in rows])
    # Each language weighs the same.
    each = max(np.bincount(label))
    pick = np.concatenate([np.resize(np.flatnonzero(label == k), each) for k in np.unique(label)])
    network = ByteTagger(len(languages))
    network.train(np.ascontiguousarray(text[:, pick]), label[pick], STEPS, BATCH)
    return languages, network


def identify(docs: DataFrame, languages: list[str], network: ByteTagger | None) -> DataFrame:
    """``docs`` (which has a column ``text``) with ``lang_pred`` and ``score`` in front."""
    names = np.array([*languages, UNKNOWN])

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(at, DOCS_AT_ONCE)
                texts = batch.column(batch.schema.names.index("text")).to_pylist()
                total = np.zeros((max(1, len(languages)), len(texts)))
                if network:
                    readable = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
                    rows = [stretches(texts[i], LENGTH) for i in readable]
                    owner = np.repeat(readable, [len(r) for r in rows]).astype(int)
                    joined = np.concatenate(rows) if rows else np.empty((0, LENGTH), np.uint8)
                    for a in range(0, len(joined), SEQUENCES):
                        found = network.tag(np.ascontiguousarray(joined[a : a + SEQUENCES].T))
                        for k, values in enumerate(found):
                            total[k] += np.bincount(owner[a : a + SEQUENCES], values, len(texts))
                size = total.sum(axis=0)
                best = np.where(size > 0, total.argmax(axis=0), len(languages))
                score = np.clip(total.max(axis=0) / np.maximum(size, 1e-9), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[best], pa.string()), pa.array(score), *batch.columns], ["lang_pred", "score", *batch.schema.names]
                )

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select(*kept)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(tag, f"lang_pred string, score double, {schema}")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the others are held out."""
    held_out: Column = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang", held_out.alias("held_out"))
    languages, network = learn_languages(docs.where("NOT held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), languages, network).select("doc_id", "held_out", "lang_pred", "score")
