"""Removes long passages that occur more than once, in any document, to the byte.

A byte goes if a string of 400 bytes that covers it also starts anywhere else.  Suffixes
are sorted out by a difference cover, in steps that each leave less to the next:

1. Suffixes are sampled by content (:mod:`headway.llm.samples`).  What lies between the first and
   the last sample of a string gets a name; strings under a name that occurs once are unique.
2. Neighbouring strings with the same samples form a block.  Blocks that are equal as a
   whole are repeated.
3. The remaining suffixes, at the edges of repeated passages, are merged with those of one block of
   each kind under the same name, and compared by their first 400 bytes.

Names are 64-bit hashes, so equal ones are found by counting instead of sorting: counts are added up in the tasks
first, and a passage in a third of all documents is no burden for any one task.

Texts are UTF-8 bytes; null texts are empty.  Texts shorter than 400 bytes keep all.  Rows that repeat a document
count as other places, so that all of them lose what they share.  Cuts can split a character: what is kept is binary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import samples
from headway.llm.samples import ranges
from headway.llm.scratch import written
from headway.llm.shingles import filter_place, id_filter
from headway.llm.words import BLOCK_BYTES

# Names that occur more than once are marked in so many bits; should these fill up, more blocks are sorted out by the join.
MARKS = 1 << 27
SPANS = "array<struct<start:bigint,end:bigint>>"


def _slices(batch: pa.RecordBatch, text: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batch in pieces of about ``BLOCK_BYTES`` of text."""
    at, size, held = 0, 0, []
    for value in batch.column(text):
        raw = (value.as_py() or "").encode()
        if held and size + len(raw) > BLOCK_BYTES:
            yield batch[at : at + len(held)], held
            at, size, held = at + len(held), 0, []
        held.append(raw)
        size += len(raw)
    if held:
        yield batch[at:], held


def row_id() -> Column:
    """A name for a document that every scan finds again; equal rows share it."""
    return F.xxhash64("doc_id", "text")


def _names(docs: DataFrame, length: int) -> DataFrame:
    """``id``: the names that occur more than once, and 0 for strings without a sample."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _slices(batch, 0):
                inner = samples.blocks(samples.Bytes(texts), length)["inner"]
                found, n = np.unique(inner, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["id", "n"])

    counted = docs.select("text").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return counted.where("n > 1 OR id = 0").select("id")


def _marks(names: DataFrame) -> np.ndarray:
    """The last bits of all names (column ``id``) as places in a bitmap of ``MARKS`` bits."""
    place = F.col("id").bitwiseAND(MARKS - 1) + 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    out = np.zeros(MARKS // 8, np.uint8)
    for bucket, found in names.groupBy(F.bitmap_bucket_number(place)).agg(bits).toLocalIterator():
        out[(bucket - 1) * len(found) : bucket * len(found)] = np.frombuffer(found, np.uint8)
    return out


def repeated_blocks(docs: DataFrame, length: int) -> DataFrame:
    """``id, blocks``: the blocks of each document that hold repeated strings, or may do so.

    ``whole`` says that all strings of a block are repeated, ``apart`` that they are to be compared one by one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(_marks(_names(docs, length)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in _slices(batch, 1):
                found = samples.blocks(samples.Bytes(texts), length)
                place = found["inner"] & (MARKS - 1)
                keep = sent.value[place >> 3] >> (place & 7) & 1 == 1
                ids = rows.column(0).to_numpy()[found["text"][keep]]
                places = [found[c][keep].astype(np.int32) for c in ("first", "last")]
                columns = [ids, *places, found["inner"][keep], found["outer"][keep]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "first", "last", "inner", "outer"])

    schema = "id long, first int, last int, inner long, outer long"
    blocks = written(docs.select(row_id().alias("id"), "text").mapInArrow(read, schema), "blocks")
    one = F.min(F.struct("id", "first"))
    kinds = written(blocks.groupBy("inner", "outer").agg(F.count("*").alias("n"), one.alias("one")), "kinds")
    names = kinds.groupBy("inner").agg((F.min("outer") < F.max("outer")).alias("several")).where("several OR inner = 0")
    kinds = kinds.join(names, "inner", "left").where("n > 1 OR several IS NOT NULL")
    whole = F.col("n") > 1
    apart = F.col("several").isNotNull() & (F.struct("id", "first") == F.col("one"))
    found = blocks.join(kinds, ["inner", "outer"]).select("id", F.struct("first", "last", whole.alias("whole"), apart.alias("apart")).alias("block"))
    return found.groupBy("id").agg(F.collect_list("block").alias("blocks"))


def _strings(rows: pa.RecordBatch, held: samples.Bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the strings of the blocks start among all bytes held: of repeated blocks, and of those to be compared."""
    blocks = rows.column("blocks")
    text = np.repeat(np.arange(len(rows)), blocks.value_lengths().to_numpy())
    first, last, whole, apart = (c.to_numpy(zero_copy_only=False) for c in blocks.flatten().flatten())
    first, size = held.begin[text] + first, last - first + 1
    return ranges(first[whole], size[whole]), ranges(first[apart], size[apart])


def _repeated_strings(texts: DataFrame, length: int) -> DataFrame:
    """``id, strings``: hashes of the repeated strings among those to be compared one by one."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw in _slices(batch, 1):
                held = samples.Bytes(raw)
                _, start = _strings(rows, held)
                string, text = held.hashes(start, start + length), held.text_of(start)
                order = np.lexsort((text, string))
                string, text = string[order], text[order]
                new = np.flatnonzero(np.concatenate([[True], (string[1:] != string[:-1]) | (text[1:] != text[:-1])])[: len(string)])
                columns = string[new].view(np.int64), rows.column(0).to_numpy()[text[new]], np.diff(np.append(new, len(string)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["string", "id", "n"])

    found = written(texts.select("id", "text", "blocks").mapInArrow(read, "string long, id long, n long"), "strings")
    several = found.groupBy("string").agg(F.sum("n").alias("n")).where("n > 1").select("string")
    return found.join(several, "string").groupBy("id").agg(F.collect_list("string").alias("strings"))


def cut_repeats(docs: DataFrame, length: int = samples.LENGTH) -> DataFrame:
    """``id, spans, kept`` for every document of ``docs`` (``doc_id, text``) that loses bytes.

    ``id`` is its :func:`row_id`, ``spans`` the stretches of bytes removed (end exclusive), ``kept`` the bytes left.
    """
    blocks = written(repeated_blocks(docs, length), "found")
    maybe = docs.sparkSession.sparkContext.broadcast(id_filter(blocks))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(maybe.value[batch.column(2).to_numpy()])).select([0, 1])

    rows = docs.select(row_id().alias("id"), "text").withColumn("place", filter_place("id"))
    texts = written(rows.mapInArrow(likely, "id long, text string").join(blocks, "id"), "texts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw in _slices(batch, 1):
                held = samples.Bytes(raw)
                start, apart = _strings(part, held)
                found = part.column("strings").flatten().to_numpy()
                same = np.isin(held.hashes(apart, apart + length).view(np.int64), found)
                start = np.unique(np.concatenate([start, apart[same]]))
                # Strings of a text that overlap or touch make one span.
                text = held.text_of(start)
                new = np.concatenate([[True], (start[1:] > start[:-1] + length) | (text[1:] != text[:-1])])[: len(start)]
                last = np.append(new[1:], True)[: len(start)]
                text, begin, end = text[new], start[new], start[last] + length
                begin, end = begin - held.begin[text], end - held.begin[text]
                edges = np.searchsorted(text, np.arange(len(raw) + 1))
                spans = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays([pa.array(begin), pa.array(end)], ["start", "end"]))
                kept = []
                for whole, i, j in zip(raw, edges[:-1], edges[1:], strict=True):
                    kept.append(b"".join(whole[a:b] for a, b in zip([0, *end[i:j]], [*begin[i:j], len(whole)], strict=True)))
                yield pa.RecordBatch.from_arrays([part.column(0), spans, pa.array(kept, pa.binary())], ["id", "spans", "kept"])

    marked = texts.join(_repeated_strings(texts, length), "id", "left").select("id", "text", "blocks", "strings")
    return marked.mapInArrow(cut, f"id long, spans {SPANS}, kept binary").where("size(spans) > 0")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """For every document what it loses to repeated passages, and a digest of the bytes it keeps."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    # Equal rows share an id; one result serves them all.
    cut = cut_repeats(docs).select("id", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("sha"))
    text = F.coalesce("text", F.lit(""))
    every = docs.select("doc_id", row_id().alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    return every.join(written(cut, "cut").dropDuplicates(["id"]), "id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("sha", "whole").alias("kept_sha256"),
    )
