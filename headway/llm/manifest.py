"""A manifest of a dataset: a hash tree over its rows, with a proof for each.

Every row is a leaf.  Within a partition column, leaves in order of their id are hashed in runs
of eight, those hashes again, and so on up to one; the same is then done with the
partitions' hashes.  A row's proof is the hashes next to its own on the way up: whoever holds the row and
the root can fold them and see whether the row is the one that was entered.

A node's rank in its partition, written in base eight, says where it stands on each level.  Blocks of
8 ** 4 nodes are built at once: the digits are grouped away one after the other, each time nesting the nodes below
as structs, so a block is one row of bounded size and its proofs come out of it by exploding it.  The blocks' own
hashes are the nodes of the next, far smaller round, whose proofs are added to those below.

A null is hashed as ``-`` and other values with their length, so no two rows are alike unless all columns
are.  Rows that repeat an id are ordered by their hash; null ids and null partitions come first.
An empty table gives no rows.  Extra columns play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.scratch import written

WIDTH = 8
LEVELS = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_hash(*columns: Column) -> Column:
    """The hash of a row's values: each ``-`` if null, else its length in bytes, a colon and itself."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def ranked(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``part, key, hash``, ...) with ``rank`` in their part by key, from 0, and the part's ``size``.

    Sorted tasks number their own rows; a table with one row for each task and part says how many come before.
    """
    order = [F.col(c).asc_nulls_first() for c in ("part", "key", "hash")]
    at = F.monotonically_increasing_id()
    rows = written(nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", at), "sorted")
    task = F.shiftright("at", 33).alias("task")
    counts = rows.groupBy("part", task).agg(F.count("*").alias("n"), F.min("at").alias("from"))
    in_part = Window.partitionBy("part")
    before = F.sum("n").over(in_part.orderBy("task")) - F.col("n")
    shifts = counts.select(F.col("part").alias("p"), F.col("task").alias("t"), (before - F.col("from")).alias("shift"), F.sum("n").over(in_part).alias("size"))
    same = rows["part"].eqNullSafe(shifts["p"]) & (F.shiftright("at", 33) == shifts["t"])
    return rows.join(shifts, same).withColumn("rank", F.col("at") + F.col("shift")).drop("p", "t", "shift", "at")


def _parent(nodes: Column, level: int) -> Column:
    """The hash of up to eight nodes; where the part has one node left, that node itself."""
    joined = F.sha2(F.array_join(F.transform(nodes, lambda n: n["hash"]), ""), 256)
    return F.when(F.col("size") > WIDTH**level, joined).otherwise(nodes[0]["hash"])


def _blocks(nodes: DataFrame) -> DataFrame:
    """``part, size, rank, hash, nodes``: every block of ``WIDTH ** LEVELS`` nodes (``part, size, rank, hash, own``) as one row."""
    digits = [F.expr(f"rank div {WIDTH**i} % {WIDTH}") for i in range(LEVELS)]
    block = F.expr(f"rank div {WIDTH**LEVELS}")
    keys = [f"digit{i}" for i in range(1, LEVELS)]
    node = F.struct(digits[0].alias("digit"), "hash", "own").alias("node")
    rows = nodes.select("part", "size", block.alias("rank"), *[d.alias(k) for d, k in zip(digits[1:], keys, strict=True)], node)
    # One shuffle by block serves all levels.
    rows = rows.repartition("part", "rank")
    for level in range(LEVELS):
        rows = rows.groupBy("part", "size", "rank", *keys[level:]).agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        rows = rows.withColumn("hash", _parent(F.col("nodes"), level))
        if level + 1 < LEVELS:
            rows = rows.select("part", "size", "rank", *keys[level + 1 :], F.struct(F.col(keys[level]).alias("digit"), "hash", "nodes").alias("node"))
    return rows


def _proofs(blocks: DataFrame) -> DataFrame:
    """``part, block, own, path`` for every node: its neighbours ``left`` and ``right`` on each level of its block, from below."""
    rows = blocks.select("part", "size", F.col("rank").alias("block"), "nodes", F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    for level in reversed(range(LEVELS)):
        hashes = F.transform("nodes", lambda n: n["hash"])
        rows = rows.select("part", "size", "block", "path", hashes.alias("hashes"), F.posexplode("nodes").alias("at", "node"))
        left = F.array_join(F.slice("hashes", F.lit(1), F.col("at")), "")
        right = F.array_join(F.slice("hashes", F.col("at") + 2, F.lit(WIDTH)), "")
        step = F.array(F.struct(left.alias("left"), right.alias("right")))
        path = F.when(F.col("size") > WIDTH**level, F.concat(step, "path")).otherwise(F.col("path"))
        inner = F.col("node.nodes").alias("nodes") if level else F.col("node.own").alias("own")
        rows = rows.select("part", "size", "block", path.alias("path"), inner)
    return rows.select("part", "block", "own", "path")


def tree(nodes: DataFrame) -> DataFrame:
    """``part, own, path, top`` for every node (``part, size, rank, hash, own``): its way up to ``top``, the part's hash."""
    blocks = written(_blocks(nodes), "blocks")
    below = _proofs(blocks)
    tops = blocks.select("part", F.col("rank").alias("block"), "hash")
    if blocks.where("rank > 0").isEmpty():
        above = tops.select(F.col("part").alias("p"), F.col("block").alias("b"), F.array().cast("array<struct<left:string,right:string>>").alias("further"), F.col("hash").alias("top"))
    else:
        size = F.ceil(F.col("size") / WIDTH**LEVELS)
        further = tree(blocks.select("part", size.alias("size"), "rank", "hash", F.col("rank").alias("own")))
        above = further.select(F.col("part").alias("p"), F.col("own").alias("b"), F.col("path").alias("further"), "top")
    found = below.join(above, below["part"].eqNullSafe(above["p"]) & (below["block"] == above["b"]))
    return found.select("part", "own", F.concat("path", "further").alias("path"), "top")


def manifest(leaves: DataFrame) -> DataFrame:
    """``part, own, hash, path, subroot, root`` for every leaf (``part, key, hash, own``); ``path`` leads from it to the root."""
    # A leaf's hash travels with what is its own.
    carried = F.struct("own", "hash").alias("own")
    found = tree(ranked(leaves.select("part", "key", "hash", carried)))
    parts = written(found.select("part", "top").distinct(), "parts")
    tops = tree(ranked(parts.select(F.lit(0).alias("part"), F.col("part").alias("key"), F.col("top").alias("hash"), F.col("part").alias("own"))))
    tops = tops.select(F.col("own").alias("p"), F.col("path").alias("further"), F.col("top").alias("root"))
    joined = found.join(tops, found["part"].eqNullSafe(tops["p"]))
    return joined.select("part", "own.own", "own.hash", F.concat("path", "further").alias("path"), F.col("top").alias("subroot"), "root")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """A proof for every document, tried on a copy in which a third of the texts had their capital letters changed."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, row_hash(*rest, F.translate("text", UPPER, LOWER)))
    leaf = row_hash(*rest, F.col("text"))
    leaves = docs.select(F.col("lang").alias("part"), F.col("doc_id").alias("key"), leaf.alias("hash"), F.struct("doc_id", changed.alias("changed")).alias("own"))
    proofs = manifest(leaves)
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    again = folded(F.coalesce("own.changed", "hash"), F.col("path"))
    return proofs.select(
        "own.doc_id", F.col("hash").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), again.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
