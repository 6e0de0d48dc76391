"""Documents whose sets of word runs have a Jaccard similarity of 0.8 or more, by signature trees.

1. Every text becomes the set of its distinct runs of five words.  Equal sets form one class.
2. Of its n runs a class can miss at most the share of 20% in a similar one.  Each class shows its rarest
   runs, half as many again as it may miss.  If more of them than that occur in no other class, it has no
   partner.  The others fall into groups that no link leaves: two similar classes have at least the additional
   runs in common, half of them either in runs that few classes show, where common ones are counted for each
   pair, or in runs that many show, which join all classes that show enough of these.  A phrase that two texts
   share by chance joins nothing, however many texts there are.
3. Each group's sets go through a signature tree.  Groups larger than a leaf are dealt out over
   leaves; then one set of each component and leaf is compared.  Of what is left, only classes that
   share enough of their rarest runs with other components go on, in new and smaller groups, whose
   leaves are compared pairwise.  These leaves are few and large, as each set is sent to all of them.

Nothing is capped: the order of runs changes the work, not the result.  Sets are compared by 64-bit
hashes of their runs.  Texts with fewer than five words are one run; null texts and texts without
words have no run and link with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.components import components
from headway.llm.scratch import written
from headway.llm.signatures import SignatureTree
from headway.llm.words import distinct, mixed, runs, word_hashes

WORDS = 5
PERCENT = 80
# A leaf holds at most about so many sets, and so many bytes of them.
LEAF = 512
LEAF_BYTES = 1 << 24
# Where every leaf meets every other, leaves may be so many times larger once a group has so many of them.
ACROSS = 8
# Runs in so many of this many texts are candidates for the list of frequent runs, which is FREQUENT long.
OFTEN = 8
COUNTED = 10_000
FREQUENT = 200_000
FILTER_BITS = 1 << 23
# Runs that at most so many classes show are counted for each pair of them.
FEW = 5
# So many texts have their runs in memory at a time.
SLICE = 512


def shingle_sets(texts) -> Iterator[np.ndarray]:
    """The distinct runs of ``WORDS`` words of each text, as sorted hashes."""
    for words in word_hashes(texts):
        yield distinct(runs(words, WORDS))


def needed(n):
    """Of ``n`` runs in a fixed order, so many first ones include one that a similar set has: 1 more than it can miss."""
    return n - (PERCENT * n + 99) // 100 + 1


def frequent_runs(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (sorted) of the most frequent runs, and the power of two of their counts."""

    def often(held: list[np.ndarray]) -> pa.RecordBatch:
        # Sorted in place: so many texts have millions of runs.
        every = np.concatenate([np.empty(0, np.uint64), *held])
        every.sort()
        # A run that is there often equals the one so many places further on.
        run = np.unique(every[OFTEN - 1 :][every[OFTEN - 1 :] == every[: 1 - OFTEN]])
        n = np.searchsorted(every, run, "right") - np.searchsorted(every, run)
        return pa.RecordBatch.from_arrays([pa.array(run.view(np.int64)), pa.array(n)], ["run", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for s in shingle_sets(t.as_py() for batch in batches for t in batch.column(0)):
            held.append(s)
            if len(held) == COUNTED:
                yield often(held)
                held = []
        yield often(held)

    counted = docs.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    top = written(counted.orderBy(F.desc("n"), "run").limit(FREQUENT), "frequent").toPandas()
    run = top["run"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(run)
    return run[order], np.log2(np.maximum(top["n"].to_numpy(float), 1)).astype(np.int64)[order]


def _same(s: np.ndarray) -> np.int64:
    """A hash of the whole set ``s``."""
    return mixed(np.array([mixed(s ^ np.uint64(len(s))).sum(dtype=np.uint64)])).view(np.int64)[0]


def document_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, same`` (equal for equal sets)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _same(s)) for s in shingle_sets(t.as_py() for t in batch.column(1))]
            size, same = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), pa.array(same)], ["doc_id", "n_shingles", "same"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, n_shingles long, same long")


def shown_runs(docs: DataFrame, maybe: np.ndarray) -> DataFrame:
    """``run, same`` for the rarest runs of the documents that the filter ``maybe`` lets through."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent_runs(docs))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, power = sent.value
        for batch in batches:
            batch = batch.filter(pa.array(maybe[batch.column(1).to_numpy()]))
            for at in range(0, len(batch), SLICE):
                run, same = [], []
                for s in shingle_sets(t.as_py() for t in batch.column(0)[at : at + SLICE]):
                    same_set, n = _same(s), len(s)
                    if len(frequent) and n:
                        near = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                        s = s[np.argsort(np.where(frequent[near] == s, power[near], 0), kind="stable")]
                    run.append(s[: (needed(n) * 3 + 1) // 2].copy())
                    same.append(np.full(len(run[-1]), same_set))
                columns = [np.concatenate(run).view(np.int64), np.concatenate(same)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["run", "same"])

    return docs.select("text", filter_place("doc_id").alias("place")).mapInArrow(read, "run long, same long")


def _link(rows: pd.DataFrame) -> pd.DataFrame:
    """Links among the sets of one leaf or pair of leaves (``id, part, runs``)."""
    if len(rows) < 2:
        return pd.DataFrame({"a": [], "b": []}).astype("int64")
    found = SignatureTree([np.frombuffer(r, np.uint64) for r in rows["runs"]], rows["part"].to_numpy(), PERCENT).find()
    ids = rows["id"].to_numpy()
    return pd.DataFrame({"a": ids[[a for a, _ in found]], "b": ids[[b for _, b in found]]}).astype("int64")


def _leaves() -> Column:
    """How many leaves a group needs."""
    return F.ceil(F.greatest(F.count("*") / LEAF, F.sum(F.octet_length("runs")) / LEAF_BYTES)).alias("leaves")


def _leaves_across() -> Column:
    """How many leaves a group needs if all pairs of them are compared: each set is sent once for every leaf."""
    small = F.count("*") / LEAF
    return F.ceil(F.greatest(F.least(small, F.lit(ACROSS)), small / ACROSS, F.sum(F.octet_length("runs")) / LEAF_BYTES)).alias("leaves")


def _linked(sets: DataFrame, *by: str) -> DataFrame:
    # A given number of partitions, or adaptive execution would put leaves that are small but slow to compare in one task.
    partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sets.repartition(partitions, *by).groupBy(*by).applyInPandas(_link, "a long, b long")


def link_groups(sets: DataFrame, regroup: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (``a, b``) that connect all similar sets of each group; ``sets`` is a stored table (``group, id, runs``).

    ``regroup`` takes the components found so far (``id, part``) and groups anew what can still be linked across them.
    """
    sizes = sets.groupBy("group").agg(_leaves())
    sizes = written(sizes, "groups")
    leaf = F.pmod(F.xxhash64("id"), F.col("leaves")).alias("leaf")
    dealt = sets.join(sizes, "group").select("group", "id", "runs", "leaves", leaf, F.col("id").alias("part"))
    links = written(_linked(dealt, "group", "leaf"), "leaf-links")
    large = sizes.where("leaves > 1")
    if large.isEmpty():
        return links

    def with_parts(links: DataFrame) -> DataFrame:
        """The sets of large groups, with their components so far."""
        parts = written(components(links), "parts")
        rows = dealt.where("leaves > 1").drop("part").join(parts, "id", "left")
        return rows.withColumn("part", F.coalesce("component", "id")).drop("component")

    # One set for each component of a leaf: enough to connect the leaves of a group of near copies.
    rows = with_parts(links)
    few = rows.groupBy("group", "leaf", "part").agg(F.min("id").alias("id")).select("id")
    few = written(rows.join(few, "id"), "representatives")
    few = few.drop("leaves", "leaf").join(few.groupBy("group").agg(_leaves()), "group")
    links = written(links.unionByName(_linked(few.select("*", leaf), "group", "leaf")), "links")
    # What may still have a partner in another component, in new groups: every leaf against every other and itself.
    rows = with_parts(links)
    left = written(rows.select("id", "part", "runs").join(regroup(rows.select("id", "part")), "id"), "left")
    left = left.join(left.groupBy("group").agg(_leaves_across()), "group")
    pairs = F.explode(F.sequence(F.lit(0).cast("long"), F.col("leaves") - 1))
    across = left.select("group", "id", "part", "runs", leaf, pairs.alias("other"))
    across = across.select("group", "id", "part", "runs", F.least("leaf", "other").alias("low"), F.greatest("leaf", "other").alias("high"))
    return written(links.unionByName(_linked(across, "group", "low", "high")), "links")


def _can_miss(n: Column) -> Column:
    return F.floor(n * (100 - PERCENT) / 100)


def _in_common(n: Column) -> Column:
    """At least so many of its shown runs a class of ``n`` runs has in common with those of a similar one that is no smaller."""
    return F.least(F.ceil((_can_miss(n) + 1) * 3 / 2), n) - _can_miss(n)


def _with_partners(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Those ``classes`` (``same, id, n``) with enough of their shown runs in ``shared`` to have a similar one."""
    counted = shared.groupBy("same").count().join(classes, "same")
    return counted.where(F.col("count") >= _in_common(F.col("n"))).select("same", "id", "n")


def _groups(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """``id, group`` of the ``classes`` that can be similar to another one, directly or through others."""
    next_to = Window.partitionBy("run").orderBy("same")
    whole = next_to.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    held = shared.join(classes.select("same", "n"), "same").select("run", F.struct("same", "n").alias("own"), "same")
    before = F.array_compact(F.array(*[F.lag("own", i).over(next_to) for i in range(1, FEW)]))
    held = held.select("run", "own", F.count("*").over(whole).alias("holders"), before.alias("before"))
    rare = F.col("holders") <= FEW
    held = written(held.select("own", F.when(~rare, F.col("run")).alias("run"), F.when(rare, F.col("before")).alias("before")), "held")
    pairs = held.select("own", F.explode("before").alias("other")).groupBy("own", "other").count()
    pairs = pairs.where(2 * F.col("count") >= _in_common(F.least("own.n", "other.n"))).select(F.col("own.same").alias("a"), F.col("other.same").alias("b"))
    # The other half may lie in frequent runs, and the similar class may be smaller.
    often = held.where("run IS NOT NULL").select("run", "own.*")
    smaller = F.floor(F.col("n") * PERCENT / 100)
    many = often.groupBy("same", "n").count().where(2 * F.col("count") >= _in_common(smaller)).select("same")
    chained = often.join(many, "same").select(F.lag("same").over(next_to).alias("a"), F.col("same").alias("b")).where("a IS NOT NULL")
    groups = components(pairs.unionByName(chained))
    return classes.select("same", F.col("id").alias("doc")).join(groups, F.col("same") == groups["id"]).select(F.col("doc").alias("id"), F.col("component").alias("group"))


def _regrouped(shared: DataFrame, classes: DataFrame, parts: DataFrame) -> DataFrame:
    """New groups (``id, group``) of the classes that can be similar to one of another component (``parts``: ``id, part``).

    Only runs that several components show count now, so quoted passages no longer hold a group together.
    """
    shown = written(shared.join(classes.join(parts, "id"), "same").select("run", "same", "part"), "shown")
    between = shown.groupBy("run").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most")
    shown = written(shown.join(between.select("run"), "run"), "between")
    return _groups(shown, written(_with_partners(shown, classes), "candidates"))


def filter_place(column: str) -> Column:
    """Where an id stands in the filter."""
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def id_filter(ids: DataFrame) -> np.ndarray:
    """A filter of fixed size that is true at the places of all ``ids`` (column ``id``), and seldom elsewhere.

    It spares a join most of the texts that have no match; should it fill up, the join still sorts them out.
    """
    place = filter_place("id")
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    out = np.zeros(FILTER_BITS + (1 << 15), bool)
    for bucket, found in ids.groupBy(F.bitmap_bucket_number(place)).agg(bits).collect():
        # Buckets hold 2**15 places; the first one starts at place 1.
        at = (bucket - 1 << 15) + 1 if bucket else 0
        flags = np.unpackbits(np.frombuffer(bytes(found), np.uint8), bitorder="little").astype(bool)
        out[at : at + len(flags)] |= flags[: len(out) - at]
    return out


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``)."""
    sets = written(document_sets(docs), "sets")
    classes = sets.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"))
    classes = written(classes, "classes")
    # The shown runs that other classes have too; the filter lets few copies through.
    shown = shown_runs(docs, id_filter(classes)).repartition("run").distinct()
    next_to = Window.partitionBy("run").orderBy("same")
    others = F.lag("same").over(next_to).isNotNull() | F.lead("same").over(next_to).isNotNull()
    shared = written(shown.withColumn("others", others).where("others").drop("others"), "shared")
    alive = written(_with_partners(shared, classes), "candidates")
    wanted = written(_groups(shared, alive), "wanted")

    maybe = id_filter(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(maybe[batch.column(2).to_numpy()]))
            for at in range(0, len(batch), SLICE):
                part = batch[at : at + SLICE]
                found = [s.tobytes() for s in shingle_sets(t.as_py() for t in part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.binary())], ["doc_id", "runs"])

    read_sets = docs.select("doc_id", "text", filter_place("doc_id").alias("place")).mapInArrow(read, "doc_id long, runs binary")
    members = read_sets.join(wanted, F.col("doc_id") == F.col("id")).select("group", "id", "runs").dropDuplicates(["id"])
    members = written(members, "members")
    parts = components(link_groups(members, lambda found: _regrouped(shared, alive, found)))
    found = written(classes.drop("n").join(parts, "id", "left").select("same", F.coalesce("component", "id").alias("component_id")), "classes")
    # Without runs there is no class.
    return (
        sets.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("same")).alias("same"))
        .join(found, "same", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document the size of its set and the smallest id that links lead to."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
