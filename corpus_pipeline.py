"""From raw documents to a training mix, in stages that are each stored as Parquet.

1. ``languages``: documents whose text no learned language fits are dropped.
2. ``near_duplicates``: of each group of near copies the document with the smallest id stays.
3. ``benchmarks``: documents that hold a benchmark passage are dropped.
4. ``secrets``: documents that hold a password, key or token are dropped.
5. ``mixture``: sources are brought to their target weights; ``copies`` says how often a document is used.

Every stage takes ``(spark, docs, root)`` and works on all that the stage before
kept.  All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import language_id, mixing, scratch, secret_scan, shingles, tiling

# A text with less than this mean probability for its best language is in none.
LEAST_SCORE = 0.3


def _set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with the columns that a stage doesn't use under names it can't clash with, and the columns to get back."""
    names = {c: c if c in used else f"_kept{i}" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(names[c]).alias(c) for c in docs.columns]


def languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops texts without a letter and those that fit no language."""
    docs, columns = _set_aside(docs, "doc_id", "text", "lang")
    judged = language_id.identify(docs, *language_id.learn_languages(docs))
    return judged.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(*columns)


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` but for those whose id is in ``found``, which is stored first so that Spark knows its size."""
    ids = scratch.written(found.select(F.col("doc_id").alias("_found")).distinct(), "dropped")
    return docs.join(ids, docs["doc_id"] == ids["_found"], "left_anti")


def _one_row_each(docs: DataFrame) -> DataFrame:
    """The row with the smallest id of each group of near copies, told apart by row numbers as ids repeat."""
    rows = scratch.written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = shingles.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    found = found.select(F.col("doc_id").alias("_row"), (F.col("n_shingles") > 0).alias("words"), "component_id")
    # Texts without words are copies only under the same id.
    group = F.when(F.col("words"), F.col("component_id")).otherwise(F.col("doc_id"))
    first = rows.select("_row", "doc_id").join(found, "_row").groupBy("words", group).agg(F.min(F.struct("doc_id", "_row")).alias("first"))
    kept = scratch.written(first.select(F.col("first._row").alias("_kept")), "kept")
    return rows.join(kept, rows["_row"] == kept["_kept"], "left_semi").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one row of each group that near copies connect, also where rows repeat an id."""
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return _one_row_each(docs)
    return _without(docs, shingles.similar_documents(docs).where("component_id <> doc_id"))


def benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold at least half of a benchmark item."""
    return _without(docs, tiling.contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet")))


def secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents in which a secret is found."""
    return _without(docs, secret_scan.scan_documents(docs).where("found IS NOT NULL"))


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, with the number of copies."""
    docs, columns = _set_aside(docs, "doc_id", "text", "source")
    _, plan = mixing.plan_mixture(docs)
    placed = mixing.with_plan(docs.withColumn("position", mixing.position("doc_id")), plan)
    return placed.withColumn("copies", mixing.copies()).where("copies > 0").select(*columns, "copies")


STAGES = [
    ("languages", languages),
    ("near_duplicates", near_duplicates),
    ("benchmarks", benchmarks),
    ("secrets", secrets),
    ("mixture", mixture),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.written(stage(spark, docs, root), name)
    return docs
