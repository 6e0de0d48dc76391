"""Benchmark decontamination by greedy string tiling.

A document that shares a run of ``SEED`` words with a benchmark item is compared
with it: again and again the longest run of words that both have and that no
tile covers yet becomes a tile, found by comparing Karp-Rabin hashes of runs, down
to runs of ``SEED`` words.  The item's coverage is the share of its words under
tiles, so a passage counts even if its parts were moved around.

The benchmark is the stated query set.  It is sent to the tasks in slices of a
fixed number of words, and every slice meets all documents.

Null and empty texts cover nothing and are never covered.  Items shorter than a
seed match as a whole.  Rows with equal ids are compared each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.words import distinct, runs, word_hashes

SEED = 5
COVERAGE = 0.5
SLICE_CHARS = 8_000_000


def _free_runs(words: np.ndarray, taken: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of ``n`` words that no tile touches."""
    if n > len(words):
        return np.empty(0, int), np.empty(0, np.uint64)
    marks = np.concatenate([[0], np.cumsum(taken)])
    start = np.flatnonzero(marks[n:] == marks[:-n])
    return start, runs(words, n)[start]


def tiles(item: np.ndarray, text: np.ndarray, least: int = SEED) -> list[tuple[int, int, int]]:
    """Tiles as (start in item, start in text, words), longest first; both are arrays of word hashes."""
    least = min(least, len(item))
    in_item, in_text = np.zeros(len(item), bool), np.zeros(len(text), bool)
    found: list[tuple[int, int, int]] = []

    def shared(n: int) -> bool:
        return bool(np.isin(_free_runs(item, in_item, n)[1], _free_runs(text, in_text, n)[1]).any())

    most = min(len(item), len(text))
    while 0 < least <= most and shared(least):
        # The longest shared run: if one of n words is shared, so are shorter ones.
        low = least
        while low < most:
            middle = (low + most + 1) // 2
            low, most = (middle, most) if shared(middle) else (low, middle - 1)
        starts, hashes = _free_runs(item, in_item, low)
        at, there = _free_runs(text, in_text, low)
        order = np.argsort(there, kind="stable")
        at, there = at[order], there[order]
        for i, h in zip(starts, hashes, strict=True):
            if in_item[i : i + low].any():
                continue
            for j in at[np.searchsorted(there, h) : np.searchsorted(there, h, "right")]:
                if not in_text[j] and not in_text[j + low - 1]:
                    in_item[i : i + low] = in_text[j : j + low] = True
                    found.append((int(i), int(j), low))
                    break
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, seed: int = SEED) -> DataFrame:
    """``doc_id, item_id, coverage, tiles`` for documents that hold at least ``coverage`` of an item's words."""
    chars = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    slices = max(1, math.ceil(chars / SLICE_CHARS))
    place = F.pmod(F.xxhash64("item_id", "text"), F.lit(slices))
    kinds = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]

    def compare(rows: DataFrame) -> DataFrame:
        held = rows.select("item_id", "text").distinct().collect()
        items = [(r["item_id"], h) for r, h in zip(held, word_hashes(r["text"] for r in held), strict=True) if len(h)]
        # The items' seeds by length: all have ``seed`` words but those of shorter items.
        seeds = {}
        for n in sorted({min(seed, len(h)) for _, h in items}):
            group = [(k, distinct(runs(h, n))) for k, (_, h) in enumerate(items) if min(seed, len(h)) == n]
            joined, owner = np.concatenate([s for _, s in group]), np.repeat([k for k, _ in group], [len(s) for _, s in group])
            order = np.argsort(joined, kind="stable")
            seeds[n] = joined[order], owner[order]
        sent = docs.sparkSession.sparkContext.broadcast((items, seeds))

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items, seeds = sent.value
            for batch in batches:
                found: list[tuple] = []
                for row, words in enumerate(word_hashes(t.as_py() for t in batch.column(1))):
                    for n, (hashes, owner) in seeds.items():
                        own = runs(words, n) if len(words) >= n else np.empty(0, np.uint64)
                        own = distinct(own[hashes[np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)] == own])
                        if not len(own):
                            continue
                        for k in np.unique(owner[np.isin(hashes, own)]):
                            cut = tiles(items[k][1], words, seed)
                            share = sum(t[2] for t in cut) / len(items[k][1])
                            if share >= coverage:
                                found.append((row, items[k][0], share, [dict(zip(("item", "text", "words"), t, strict=True)) for t in cut]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([f[0] for f in found], pa.int64())),
                        pa.array([f[1] for f in found], item_type),
                        pa.array([f[2] for f in found], pa.float64()),
                        pa.array([f[3] for f in found], pa.list_(pa.struct([(c, pa.int32()) for c in ("item", "text", "words")]))),
                    ],
                    ["doc_id", "item_id", "coverage", "tiles"],
                )

        schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, coverage double, tiles array<struct<item:int,text:int,words:int>>"
        return docs.select("doc_id", "text").mapInArrow(match, schema)

    item_type = pa.string() if kinds[1] == "string" else pa.int32() if kinds[1] == "int" else pa.int64()
    return reduce(DataFrame.unionByName, (compare(benchmark.where(F.coalesce(place, F.lit(0)) == i)) for i in range(slices)))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The pairs of a document and a benchmark item of which it holds at least half."""
    return contaminated(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
