"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut in half and each half gets a codebook of its own; the pairs of
codewords form a grid of cells, much finer than the codebooks are large.  A
vector is stored in the cell of its two nearest codewords.  As a query it visits
cells from the nearest on, in the order that a walk over the two sorted distance
lists gives, and is compared exactly with what they hold.  How many cells it
takes to reach the target recall is measured on vectors moved by as much as a
link allows.

* The codebooks are fitted to a bounded sample (``SAMPLE`` vectors); every vector is indexed and every one is a query.
* Exact copies are compared once, for all of them, and counted with their number.
* A cell's members and visitors are dealt out in blocks of bounded size, and a task returns counts and a spanning
  forest of its links, not the links, so crowded cells cost no more memory than others.
* Vectors link only within equal labels and lengths; each length has an index of its own.  Null labels, and vectors that
  are null, empty, zero, or hold null or non-finite numbers, link with nothing.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.components import components
from headway.llm.scratch import written

SAMPLE = 20_000
PER_CELL = 256
MOST_CODES = 2_000
RECALL = 0.95
BLOCK = 2_048
AT_ONCE = 256


def _squares(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distances from every row to every codeword, up to a term that a row's codewords share."""
    return (codes * codes).sum(axis=1)[None, :] - 2 * x @ codes.T


def codebook(x: np.ndarray, size: int, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """``size`` codewords for the rows of ``x``, by k-means."""
    codes = x[np.random.default_rng(seed).permutation(len(x))[:size]].copy()
    for _ in range(rounds):
        nearest = _squares(x, codes).argmin(axis=1)
        count = np.bincount(nearest, minlength=len(codes))
        total = np.zeros_like(codes)
        np.add.at(total, nearest, x)
        codes[count > 0] = total[count > 0] / count[count > 0, None]
    return codes


def nearest_cells(first: np.ndarray, second: np.ndarray, most: int) -> list[int]:
    """Numbers of the ``most`` cells nearest to a vector, given its distances to both codebooks (multi-sequence walk)."""
    order_a, order_b = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    a, b = np.sort(first).tolist(), np.sort(second).tolist()
    heap, seen, out = [(a[0] + b[0], 0, 0)], {(0, 0)}, []
    while heap and len(out) < most:
        _, i, j = heapq.heappop(heap)
        out.append(order_a[i] * len(b) + order_b[j])
        for n in ((i + 1, j), (i, j + 1)):
            if n[0] < len(a) and n[1] < len(b) and n not in seen:
                seen.add(n)
                heapq.heappush(heap, (a[n[0]] + b[n[1]], *n))
    return out


class MultiIndex:
    """Two codebooks, and how many cells a query visits."""

    def __init__(self, sample: np.ndarray, codes: int, least: float, recall: float = RECALL) -> None:
        self.half = sample.shape[1] // 2
        codes = max(1, min(codes, MOST_CODES, len(sample)))
        self.books = codebook(sample[:, : self.half], codes, seed=1), codebook(sample[:, self.half :], codes, seed=2)
        # Move some vectors to where the farthest link may lie, and see how late their new cell comes in the old one's walk.
        rng = np.random.default_rng(3)
        start = sample[rng.integers(0, len(sample), 1000)]
        away = rng.normal(size=start.shape)
        away -= (away * start).sum(axis=1, keepdims=True) * start
        away /= np.linalg.norm(away, axis=1, keepdims=True)
        moved = least * start + math.sqrt(1 - least * least) * away
        a, b = self.distances(start)
        cell = self.cells(moved)
        i, j = np.divmod(cell, len(self.books[1]))
        rows = np.arange(len(start))
        # Its place in the walk: the number of cells that are nearer.
        reach = a[rows, i] + b[rows, j]
        b_sorted = np.sort(b, axis=1)
        place = np.array([np.searchsorted(b_sorted[r], reach[r] - a[r]).sum() for r in rows])
        self.visits = int(np.quantile(place, recall)) + 1

    def distances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _squares(x[:, : self.half], self.books[0]), _squares(x[:, self.half :], self.books[1])

    def cells(self, x: np.ndarray) -> np.ndarray:
        a, b = self.distances(x)
        return a.argmin(axis=1) * len(self.books[1]) + b.argmin(axis=1)


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``a, b`` connect it with."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def compare(least: float):
    """Function for a block of a cell: members and visitors give each node's count of links and a neighbour in its tree."""

    def run(members: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        if not len(members) or not len(visitors):
            return pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
        ids, inverse = np.unique(np.concatenate([members["id"], visitors["id"]]), return_inverse=True)
        m, v = inverse[: len(members)], inverse[len(members) :]
        x = np.frombuffer(b"".join(members["unit"])).reshape(len(members), -1)
        visited = np.stack(members["visits"].to_numpy())
        copies_m, copies_v = members["copies"].to_numpy(), visitors["copies"].to_numpy()
        home = visitors["home"].to_numpy()
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for at in range(0, len(visitors), AT_ONCE):
            y = np.frombuffer(b"".join(visitors["unit"].iloc[at : at + AT_ONCE])).reshape(-1, x.shape[1])
            i, j = np.nonzero(y @ x.T >= least)
            i += at
            other = v[i] != m[j]
            i, j = i[other], j[other]
            np.add.at(links, v[i], copies_m[j])
            # If the member visits the visitor's cell too, it counts this link there.
            alone = ~(visited[j] == home[i, None]).any(axis=1)
            np.add.at(links, m[j][alone], copies_v[i][alone])
            # The trees so far stand for all earlier links.
            root = _forest(np.concatenate([v[i], np.arange(len(ids))]), np.concatenate([m[j], root]), len(ids))
        some = links > 0
        return pd.DataFrame({"id": ids[some], "links": links[some], "root": ids[root[some]]})

    return run


def _links(classes: DataFrame, size: int, n: int, least: float, per_cell: int, recall: float) -> DataFrame:
    """``id, links, root`` for the ``n`` different vectors of length ``size``: counts of links, and neighbours in a spanning forest."""

    def unit(column: pa.Array) -> np.ndarray:
        x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
        # Divided by the largest number first, so that the squares neither overflow nor vanish.
        x = x / np.abs(x).max(axis=1, keepdims=True)
        # The index needs two halves.
        x = np.pad(x, ((0, 0), (0, 1))) if size == 1 else x
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    sample = classes.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("embedding").toArrow()
    index = MultiIndex(unit(sample.column(0).combine_chunks()), math.ceil(math.sqrt(n / per_cell)), least, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = unit(batch.column(3))
            visits = [nearest_cells(a, b, index.visits) for a, b in zip(*index.distances(x), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([r.tobytes() for r in x], pa.binary()), pa.array(index.cells(x)), pa.array(visits, pa.list_(pa.int64()))],
                ["id", "copies", "label", "unit", "home", "visits"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in classes.schema}
    placed = written(
        classes.select("id", "copies", "label", "embedding").mapInArrow(
            place, f"id long, copies long, label {kinds['label']}, unit binary, home long, visits array<long>"
        ),
        "placed",
    )
    walks = placed.select("id", "label", F.explode("visits").alias("cell"))
    cells = (
        placed.groupBy("label", F.col("home").alias("cell"))
        .agg(F.ceil(F.count("*") / BLOCK).alias("member_blocks"))
        .join(walks.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("visitor_blocks")), ["label", "cell"])
    )
    cells = written(cells, "cells")

    def dealt(side: DataFrame, own: str, others: str) -> DataFrame:
        """A row for each block of the other side that it meets."""
        block = F.pmod(F.xxhash64("id"), F.col(own)).alias(own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1)).alias(others)
        return side.join(cells, ["label", "cell"]).select(*side.columns, block, every)

    members = dealt(placed.select("id", "copies", "label", "unit", "visits", F.col("home").alias("cell")), "member_blocks", "visitor_blocks")
    visitors = dealt(
        placed.select("id", "copies", "label", "unit", "home", F.explode("visits").alias("cell")), "visitor_blocks", "member_blocks"
    )
    visitors = visitors.toDF(*visitors.columns)  # columns of its own, as both sides come from one table
    by = ["label", "cell", "member_blocks", "visitor_blocks"]
    return written(
        members.groupBy(*by).cogroup(visitors.groupBy(*by)).applyInPandas(compare(least), "id long, links long, root long"), "found"
    )


def link_vectors(rows: DataFrame, least: float = 0.93, per_cell: int = PER_CELL, recall: float = RECALL) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``rows`` (``vec_id, embedding, label``)."""
    keys = [F.xxhash64(F.lit(i), "embedding").alias(f"key{i}") for i in (1, 2)]
    same = ["label", "key1", "key2"]
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & fit).select("vec_id", "label", *keys, "embedding")
    classes = written(
        usable.groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "vectors"
    )
    nothing = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sizes = classes.groupBy(F.size("embedding").alias("size")).count().collect()
    if not sizes:
        return nothing
    found = reduce(
        DataFrame.unionByName,
        [_links(classes.where(F.size("embedding") == size), size, n, least, per_cell, recall) for size, n in sizes],
    )
    parts = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    per_class = (
        classes.select(*same, "id", "copies")
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(parts, "id", "left")
    )
    per_class = written(per_class, "classes")
    linked = usable.select("vec_id", *same).join(per_class, same).select(
        "vec_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    # Each row is in one of the two parts, so repeated ids are not multiplied.
    alone = rows.where(~F.coalesce(F.col("label").isNotNull() & fit, F.lit(False)))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id")).unionByName(
        alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    )


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every embedding the number of near-duplicates with its label, and the smallest id it is linked with."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
