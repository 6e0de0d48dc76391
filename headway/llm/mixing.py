"""Mixing sources to target weights with hash-threshold histograms.

Every source gets a share of the corpus by weight, at most ``max_epochs`` times
its own size; what a source cannot take is shared out again by weight.  A
source's target is met by whole epochs over its documents plus one more copy of
those documents whose hash lies under a threshold.  The threshold comes from
histograms: sizes are summed by source and hash bucket, the bucket in which the
budget runs out is found, and only that bucket is split further.  Nothing is
sorted by document and no task sees all documents of a source.

Null sources form one source of their own, the last.  Null and empty texts have
size 0 and are never taken.  Rows with equal ids are taken or left together.
An empty table gives an empty result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from headway.llm.scratch import written

LEVEL_BITS = 12
LEVELS = 4
BITS = LEVEL_BITS * LEVELS


@F.pandas_udf(LongType())
def count_words(texts: pd.Series) -> pd.Series:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return pd.Series([len(t.encode().split()) if isinstance(t, str) else 0 for t in texts], dtype="int64")


def position(id_col: str):
    """A document's fixed place among 2**48 hash positions."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col)), 64 - BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """One row per source (``source``, ``source_size``) with its ``target`` in words.

    The level L at which the targets ``min(max_epochs * size, weight * L)`` add up
    to the corpus size is the largest of the levels found when the sources that
    fill up first are taken as full one after another.  The windows see one row
    per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    fills_first = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = fills_first.rowsBetween(Window.unboundedPreceding, -1)
    after = fills_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("most", F.col("source_size").cast("double") * max_epochs)
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("level", F.max("level").over(Window.partitionBy()))
        .select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))
    )


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``epochs`` (whole passes) and ``below``: documents at a lower position are taken once more."""
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    found = targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "left", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    found = found.withColumn("below", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        rest = BITS - level * LEVEL_BITS
        edge = found.select(F.col("source").alias("of"), "below", "left")
        inside = sized.join(
            edge,
            sized["source"].eqNullSafe(edge["of"]) & (F.shiftright("position", rest + LEVEL_BITS) == F.col("below")),
        )
        histogram = inside.groupBy("of", F.shiftright("position", rest).alias("bucket")).agg(
            F.sum("size").alias("words"), F.first("left").alias("budget")
        )
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        boundary = (
            histogram.withColumn("upto", upto)
            .where("upto > budget AND upto - words <= budget")
            .select("of", "bucket", F.col("words").alias("inside"), (F.col("budget") - F.col("upto") + F.col("words")).alias("spare"))
        )
        found = found.join(boundary, found["source"].eqNullSafe(boundary["of"]), "left").select(
            "source",
            "source_size",
            "target",
            "epochs",
            F.coalesce("bucket", F.shiftleft("below", LEVEL_BITS)).alias("below"),
            F.coalesce("spare", F.lit(0.0)).alias("left"),
            F.coalesce("inside", F.lit(0)).alias("words"),
        )
    # The last bucket holds one document (or equal ids): it goes in if that comes nearer to the target.
    nearer = (F.col("words") > 0) & (2 * F.col("left") >= F.col("words"))
    return found.select("source", "source_size", "target", "epochs", (F.col("below") + nearer.cast("long")).alias("below"))


def plan_mixture(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> tuple[DataFrame, DataFrame]:
    """The sized documents (``doc_id, source, size, position``) and the plan, one row per source.

    Weights go to the sources in the order of their names, repeating.
    """
    sized = written(
        docs.select("doc_id", "source", count_words("text").alias("size"), position("doc_id").alias("position")), "sized"
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, written(thresholds(sized, source_targets(sizes, weights, max_epochs)), "mixture")


def copies() -> F.Column:
    """How often the mix takes a document that was joined with its source's plan."""
    return F.col("epochs") + (F.col("position") < F.col("below")).cast("long")


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source's plan.

    The plan is a stored table, so Spark broadcasts it only if its files are small.
    """
    plan = plan.withColumnRenamed("source", "_planned")
    return rows.join(plan, rows["source"].eqNullSafe(plan["_planned"])).drop("_planned")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document its source's size and target, and the words that the mix takes from it."""
    sized, plan = plan_mixture(spark.read.parquet(f"{root}/documents.parquet"))
    return with_plan(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"), "source", copies().alias("copies")
    )
