"""Aligns the tokens of two tokenizers over the same texts, and counts which tokens meet.

A is a byte-level BPE vocabulary, B a sentencepiece model.  Both read a text with a space before it, so their
tokens cover the same bytes.  Two tokens are linked if their bytes overlap; where a token of each side ends at the
same byte, a group ends, and groups are the smallest stretches that both sides cut alike.

The start of every token finds the token of the other side that covers it, by ``merge_asof`` in both directions; the union is
all overlaps.  Neither side joins bytes across a single space between two words, so texts are cut there and each different
piece of a batch is aligned once.

The pairs of ids found in most documents (a fixed number) are sent to all tasks with their counts; the others,
rare by then, are looked up by a join.

Null and empty texts, and those that a side can't give back byte by byte (line ends that it changes, say), have no
tokens.  Special tokens are never recognised in a text.  Rows that repeat an id count as documents of their own.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.samples import ranges
from headway.llm.scratch import written

SENT_PAIRS = 1 << 20
BATCH_CHARS = 1 << 21
# So many pieces are encoded in one call.
TOGETHER = 256
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# How the byte-level vocabulary splits a text before it joins bytes.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _written_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it can be seen, else one from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """Both tokenizers, made from the contents of their files."""

    def __init__(self, a_file: bytes, b_file: bytes) -> None:
        import sentencepiece
        import tiktoken

        as_byte = _written_bytes()
        vocabulary = json.loads(a_file)
        special = {t["content"] for t in vocabulary["added_tokens"]}
        ranks = {bytes(map(as_byte.__getitem__, t)): i for t, i in vocabulary["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("a", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_file)
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        # Ids as text, followed by what can come after them.
        self.names = [f"{i}{end}" for ids, ends in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for end in ends for i in range(len(ids))]

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()


@dataclass
class Side:
    """The tokens of one side: their ids, the pieces they are in, and where they start and end among all bytes."""

    ids: np.ndarray
    piece: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _encode(pieces: list[str], tokenizers: Tokenizers) -> tuple[np.ndarray, list[int], list[int]]:
    """Which pieces both sides give back byte by byte, and the ids of those on each side.

    Pieces are encoded many at a time, as the sides cut between them anyhow; where one can't be given back, each by itself.
    """
    good, a, b = np.zeros(len(pieces), bool), [], []
    # White space at an end would run into the space between two pieces.
    odd = [i for i, p in enumerate(pieces) if p[0].isspace() or p[-1].isspace()]
    edges = sorted({*range(0, len(pieces), TOGETHER), *odd, *(i + 1 for i in odd), len(pieces)})
    spans = list(zip(edges[:-1], edges[1:], strict=True))[::-1]
    while spans:
        i, j = spans.pop()
        text = " ".join(pieces[i:j])
        raw = f" {text}".encode()
        found = tokenizers.a.encode_ordinary(f" {text}"), tokenizers.b.encode(text, num_threads=1)
        tables = tokenizers.a_bytes, tokenizers.b_bytes
        if all(b"".join(map(t.__getitem__, ids)) == raw for ids, t in zip(found, tables, strict=True)):
            good[i:j] = True
            a += found[0]
            b += found[1]
        elif j - i > 1:
            spans += [(k, k + 1) for k in reversed(range(i, j))]
    return good, a, b


def _side(ids: list[int], table: list[bytes], piece_ends: np.ndarray) -> Side:
    flat = np.array(ids, np.int64)
    end = np.cumsum(np.fromiter(map(len, table), np.int64, len(table))[flat])
    start = np.concatenate([[0], end[:-1]]) if len(end) else end
    return Side(flat, np.searchsorted(piece_ends, start, side="right"), start, end)


@dataclass
class Pieces:
    """Aligned pieces of texts.  ``links`` are sorted by piece; those of piece i begin at ``first[i]``."""

    good: np.ndarray
    counts: dict[str, np.ndarray]
    links: np.ndarray
    first: np.ndarray
    groups: list[str]


def align(pieces: list[str], tokenizers: Tokenizers, name_groups: bool = True) -> Pieces:
    """Aligns the tokens of each piece, with a space before it."""
    good, a_ids, b_ids = _encode(pieces, tokenizers)
    size = 1 + np.fromiter(map(len, map(str.encode, pieces)), int, len(pieces))
    ends = np.cumsum(np.where(good, size, 0))
    a, b = _side(a_ids, tokenizers.a_bytes, ends), _side(b_ids, tokenizers.b_bytes, ends)
    left, right = (pd.DataFrame({"piece": s.piece, "at": s.start, name: np.arange(len(s.ids))}) for s, name in ((a, "a"), (b, "b")))
    over = pd.merge_asof(left, right, on="at", by="piece")
    under = pd.merge_asof(right, left, on="at", by="piece")
    # Tokens that start together find each other both ways.
    under = under[a.start[under["a"].to_numpy()] < under["at"].to_numpy()]
    x, y = (np.concatenate([over[c].to_numpy(), under[c].to_numpy()]) for c in ("a", "b"))
    piece = a.piece[x]
    order = np.argsort(piece, kind="stable")
    links = (a.ids[x] << 32 | b.ids[y])[order]
    n = len(pieces)
    counts = {name: np.bincount(p, minlength=n) for name, p in (("n_a", a.piece), ("n_b", b.piece), ("n_links", piece))}
    cuts = np.intersect1d(a.end, b.end, assume_unique=True)
    counts["n_groups"] = np.bincount(a.piece[np.searchsorted(a.end, cuts)], minlength=n)
    groups = _group_names(a, b, cuts, n, tokenizers) if name_groups else []
    return Pieces(good, counts, links, np.cumsum(counts["n_links"]) - counts["n_links"], groups)


def _group_names(a: Side, b: Side, cuts: np.ndarray, n: int, tokenizers: Tokenizers) -> list[str]:
    """The groups of each piece as text: ids of A, a bar, ids of B; groups are set apart by semicolons."""
    group = np.concatenate([np.searchsorted(cuts, s.end) for s in (a, b)])
    side = np.repeat([0, 1], [len(a.ids), len(b.ids)])
    order = np.argsort(group * 2 + side, kind="stable")
    key = (group * 2 + side)[order]
    closes = np.concatenate([key[1:] != key[:-1], [True]]) if len(key) else np.empty(0, bool)
    sizes = np.array([len(tokenizers.a_bytes), len(tokenizers.b_bytes)])
    side = side[order]
    name = np.concatenate([a.ids, b.ids])[order] + side * 2 * sizes[0] + closes * sizes[side]
    texts = list(map(tokenizers.names.__getitem__, name.tolist()))
    ends = np.cumsum(np.bincount(np.concatenate([a.piece, b.piece]), minlength=n)).tolist()
    return ["".join(texts[i:j])[:-1] for i, j in zip([0, *ends], ends, strict=False)]


@dataclass
class Aligned:
    """A batch of texts: the different pieces, and for each piece of each text its text and number."""

    rows: pa.RecordBatch
    pieces: Pieces
    text: np.ndarray
    piece: np.ndarray


def _aligned(batches: Iterator[pa.RecordBatch], files: tuple[bytes, bytes], name_groups: bool = True) -> Iterator[Aligned]:
    """Aligns all texts (the last column), so many at a time that memory stays bounded."""
    tokenizers = Tokenizers(*files)
    for batch in batches:
        texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
        part = np.cumsum([len(t) for t in texts]) // BATCH_CHARS
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
        for i, j in zip(edges[:-1], edges[1:], strict=True):
            found = [BETWEEN_WORDS.split(t) if t else [] for t in texts[i:j]]
            size = np.fromiter(map(len, found), int, j - i)
            piece, different = pd.factorize(np.array([p for row in found for p in row], object))
            pieces = align(different.tolist(), tokenizers, name_groups)
            text = np.repeat(np.arange(j - i), size)
            whole = np.bincount(text[~pieces.good[piece]], minlength=j - i) == 0
            keep = whole[text]
            yield Aligned(batch[i:j], pieces, text[keep], piece[keep])


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def linked_pairs(docs: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """``pair, n``: in how many rows of ``docs`` (column ``text``) tokens of both ids are linked; a pair is A's id times 2 ** 32 plus B's."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _aligned(batches, files, name_groups=False):
            pairs, number = np.unique(found.pieces.links, return_inverse=True)
            held = np.unique(found.text * len(found.pieces.good) + found.piece)
            text, piece = np.divmod(held, max(len(found.pieces.good), 1))
            size = found.pieces.counts["n_links"][piece]
            links = number[ranges(found.pieces.first[piece], size)]
            once = np.unique(np.repeat(text, size) * len(pairs) + links)
            n = np.bincount(once % max(len(pairs), 1), minlength=len(pairs))
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where("n > 0")


def align_documents(docs: DataFrame, pairs: DataFrame, files: tuple[bytes, bytes], sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """``docs`` (``doc_id, text``) with counts of tokens, groups and links, and the ``groups`` as text.

    ``count_sum`` adds up, over a document's links, the number of documents that hold the same pair; ``n_best`` counts
    the links whose number is the highest for their token of A.  Both lack the pairs in ``rest``, which :func:`with_rest` adds.
    """
    # One row for each id of A's vocabulary at most.
    highest = _highest(pairs).toPandas()
    often = pairs.orderBy(F.desc("n"), "pair").limit(sent_pairs).toPandas().sort_values("pair")
    top = np.zeros(int(highest["a"].max()) + 1 if len(highest) else 1, np.int64)
    top[highest["a"]] = highest["best"]
    # The last entry is there so that no search goes past the end.
    known = np.append(often["pair"].to_numpy(np.int64), np.iinfo(np.int64).max)
    sent = docs.sparkSession.sparkContext.broadcast((known, np.append(often["n"].to_numpy(np.int64), 0), top))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n_known, top = sent.value
        for found in _aligned(batches, files):
            pieces, n_texts = found.pieces, len(found.rows)
            at = np.searchsorted(known, pieces.links)
            is_known = known[at] == pieces.links
            n = np.where(is_known, n_known[at], 0)
            is_best = is_known & (n == top[pieces.links >> 32])
            sums = [np.concatenate([[0], np.cumsum(v)]) for v in (is_best, n)]
            first, size = pieces.first, pieces.counts["n_links"]
            of_piece = pieces.counts | {name: s[first + size] - s[first] for name, s in zip(("n_best", "count_sum"), sums, strict=True)}
            edge = np.searchsorted(found.text, np.arange(n_texts + 1))
            totals = []
            for name in COUNTS:
                upto = np.concatenate([[0], np.cumsum(of_piece[name][found.piece])])
                totals.append(pa.array(upto[edge[1:]] - upto[edge[:-1]]))
            groups = [";".join(map(pieces.groups.__getitem__, found.piece[i:j].tolist())) for i, j in zip(edge[:-1], edge[1:], strict=True)]
            links = ranges(first[found.piece], size[found.piece])
            rare = ~is_known[links]
            text = np.repeat(found.text, size[found.piece])[rare]
            rest = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n_texts + 1)), pa.int32()), pa.array(pieces.links[links[rare]]))
            yield pa.RecordBatch.from_arrays([found.rows.column(0), *totals, pa.array(groups, pa.string()), rest], ["doc_id", *COUNTS, "groups", "rest"])

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id long, {counts}, groups string, rest array<long>")


def _highest(pairs: DataFrame) -> DataFrame:
    """``a, best``: the most documents that hold any pair of each id of A."""
    return pairs.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("best"))


def with_rest(found: DataFrame, pairs: DataFrame) -> DataFrame:
    """``found`` with the pairs in ``rest`` added to its sums."""
    found = written(found.withColumn("row", F.monotonically_increasing_id()), "aligned")
    rest = found.select("row", F.explode("rest").alias("pair")).join(pairs, "pair").withColumn("a", F.shiftright("pair", 32))
    more = rest.join(_highest(pairs), "a").groupBy("row").agg(F.sum("n").alias("more"), F.count_if(F.col("n") == F.col("best")).alias("more_best"))
    total = F.col("count_sum") + F.coalesce("more", F.lit(0))
    best = F.col("n_best") + F.coalesce("more_best", F.lit(0))
    return found.join(more, "row", "left").withColumns({"count_sum": total, "n_best": best}).drop("row", "rest", "more", "more_best")


def document_alignments(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """For every document the counts of its aligned tokens, and a digest of its groups; ``folder`` (else TOKENIZER_DIR) holds the vocabularies."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = _read(f"{folder}/byte_bpe_50k.json"), _read(f"{folder}/piece_bpe_32k.model")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pairs = written(linked_pairs(docs, files), "pairs")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = align_documents(docs, pairs, files).withColumn("groups_sha256", digest).drop("groups")
    return with_rest(found, pairs).select("doc_id", *COUNTS, "groups_sha256")
