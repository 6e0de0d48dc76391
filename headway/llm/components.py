"""Connected components of a table of links, by contraction.

Every round starts within the tasks: each replaces blocks of its links by stars
around the first node of what they connect.  Then each node points to the first of
its neighbours (or itself), links are redrawn between the nodes pointed to, and
links within a node vanish.  Nodes are renamed so that their order is random; a
fixed share of them then goes in every round, also from long chains.  No task
sees all links of a node: minima are taken before the shuffle, and what is left shrinks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.scratch import written
from headway.llm.words import mixed, unmixed

BLOCK = 1 << 20


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links but the first of its component, and that first one."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = np.arange(len(nodes))
    x, y = at[: len(a)], at[len(a) :]
    while len(x):
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (further := root[root]).tobytes() != root.tobytes():
            root = further
        x, y = root[x], root[y]
        x, y = x[x != y], y[x != y]
    rest = root != np.arange(len(nodes))
    return nodes[rest], nodes[root[rest]]


def _in_blocks(links: DataFrame, rename: bool = False) -> DataFrame:
    """The links as stars, block by block; ``rename`` gives the nodes their names in random order."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                ends = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                held.append(mixed(ends.view(np.uint64)).view(np.int64) if rename else ends)
            if held and (batch is None or sum(h.shape[1] for h in held) >= BLOCK):
                a, b = stars(*np.concatenate(held, axis=1))
                held = []
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return links.select("a", "b").mapInArrow(reduce, "a long, b long")


def _real_names(pairs: DataFrame) -> DataFrame:
    """``id, root`` with the node's own name instead of the random one."""

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = unmixed(batch.column(0).to_numpy().view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids), batch.column(1)], ["id", "root"])

    return pairs.mapInArrow(rename, "id long, root long")


def components(links: DataFrame) -> DataFrame:
    """``id, component`` (the smallest id that can be reached) for every node of ``links`` (``a, b``: long) with a link to another."""
    links = written(_in_blocks(links.where("a <> b"), rename=True), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")), "pointers")
        steps.append(step)
        ends = {c: step.select(F.col("a").alias(c), F.col("to").alias(f"{c}_to")) for c in ("a", "b")}
        moved = links.join(ends["a"], "a").join(ends["b"], "b").where("a_to <> b_to")
        links = written(_in_blocks(moved.select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))), "links")
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("a").alias("component"))
    # Follow the pointers from the last round back to the first; nodes that a round did not see stay.
    found = steps[-1].select("a", "to")
    for step in reversed(steps[:-1]):
        further = found.select(F.col("a").alias("to"), F.col("to").alias("end"))
        found = step.join(further, "to", "left").select("a", F.coalesce("end", "to").alias("to"))
    found = written(_real_names(found), "components")
    return found.join(found.groupBy("root").agg(F.min("id").alias("component")), "root").select("id", "component")
