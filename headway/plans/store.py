"""A store of arrivals that keeps its hourly rollups in step and never shows half a change.

Arrivals and the three rollups lie in folders by day.  Files are never changed: a job writes new ones beside the
old and then stores a new *version*, a small table of which folders make up each day.  Readers take the last
version that was written to its end, so a run that dies midway leaves everything as it was, and
days that a job does not touch keep their files.

Every change carries the name of its batch; a batch that was stored already changes nothing, so jobs can be rerun.
Folders that no version needs any more stay where they are, for whoever runs the store to remove
(:func:`unused_folders` names them).  One writer at a time; a second one fails when it stores its version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.measures import MEASURES, combine_columns
from headway.operators import rollups as ops
from headway.plans.rollups import BUCKET_DATE, MEASURE_TYPES, write_by_day
from headway.plans.storage import PARTITION_COLUMN, write_clustered, write_partitioned
from headway.sources.feed import ARRIVAL_COLUMNS, ARRIVALS_SCHEMA
from headway.sources.records import path_exists

ARRIVALS = "arrivals"
VERSION = "kind string, day date, folder string, row_count bigint, compacted boolean, batch string"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Part:
    """A folder that holds rows of one day of a table."""

    kind: str
    day: dt.date | None
    folder: str
    row_count: int
    compacted: bool
    batch: str


@dataclass(frozen=True)
class Store:
    """One version of a store: what :func:`open_store` found, or what a job made of it."""

    path: str
    number: int
    parts: tuple[Part, ...]
    batches: frozenset[str]

    def days(self, kind: str = ARRIVALS) -> set[dt.date | None]:
        return {p.day for p in self.parts if p.kind == kind}


def open_store(spark: SparkSession, path: str) -> Store:
    """The last complete version of the store at ``path``; an empty one if there is none yet."""
    path = path.rstrip("/")
    if not path_exists(spark, f"{path}/versions"):
        return Store(path, 0, (), frozenset())
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/versions")
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    # Spark writes the mark of success last.
    numbers = [int(f.getPath().getName()) for f in found if path_exists(spark, f"{f.getPath()}/_SUCCESS")]
    if not numbers:
        return Store(path, 0, (), frozenset())
    rows = spark.read.schema(VERSION).parquet(f"{path}/versions/{max(numbers):08d}").collect()
    parts = tuple(Part(**r.asDict()) for r in rows if r["kind"])
    return Store(path, max(numbers), parts, frozenset(r["batch"] for r in rows))


def _save(spark: SparkSession, store: Store, parts: Iterable[Part], batch: str) -> Store:
    """Makes ``parts`` the store's next version."""
    after = replace(store, number=store.number + 1, parts=tuple(parts), batches=store.batches | {batch})
    # A batch whose folders have all been replaced is still remembered.
    marks = [(None, None, None, None, None, b) for b in after.batches - {p.batch for p in after.parts}]
    rows = [(p.kind, p.day, p.folder, p.row_count, p.compacted, p.batch) for p in after.parts] + marks
    spark.createDataFrame(rows, VERSION).coalesce(1).write.parquet(f"{store.path}/versions/{after.number:08d}")
    return after


def _rollup_schema(name: str) -> str:
    key = ops.ROLLUPS[name][1]
    return f"hour_bucket TIMESTAMP, {f'{key} STRING, ' if key else ''}{MEASURE_TYPES}"


def read_stored(spark: SparkSession, store: Store, kind: str = ARRIVALS, days: set | None = None) -> DataFrame:
    """A table of the store, or only some of its ``days``; no other folder is opened."""
    schema = ARRIVALS_SCHEMA if kind == ARRIVALS else _rollup_schema(kind)
    folders = [p.folder for p in store.parts if p.kind == kind and (days is None or p.day in days)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _new_parts(spark: SparkSession, folder: str, kind: str, column: str, batch: str, compacted: bool = False) -> list[Part]:
    """What a job has just written under ``folder``, one part for each day."""
    counts = spark.read.schema(f"{column} DATE").parquet(folder).groupBy(column).count().collect()
    return [Part(kind, r[0], f"{folder}/{column}={r[0] or NO_DAY}", r[1], compacted, batch) for r in counts]


def _write_arrivals(spark: SparkSession, store: Store, rows: DataFrame, batch: str) -> list[Part]:
    folder = f"{store.path}/data/{uuid.uuid4().hex}"
    write_partitioned(rows, folder)
    return _new_parts(spark, folder, ARRIVALS, PARTITION_COLUMN, batch)


def _write_rollups(spark: SparkSession, store: Store, added: DataFrame, merge_days: set, batch: str) -> list[Part]:
    """The hourly rollups of ``added``; hours of ``merge_days`` are merged with those stored."""
    parts = []
    for name, (_, key) in ops.ROLLUPS.items():
        keys = ["hour_bucket", *([key] if key else [])]
        stored = read_stored(spark, store, name, merge_days)
        both = stored.unionByName(ops.hourly_rollup(added, key))
        merged = both.groupBy(*keys).agg(*combine_columns(wide_squares=False)).select(*keys, *MEASURES)
        folder = f"{store.path}/data/{uuid.uuid4().hex}"
        write_by_day(merged.withColumn(BUCKET_DATE, F.to_date("hour_bucket")), folder)
        parts += _new_parts(spark, folder, name, BUCKET_DATE, batch)
    return parts


def append_arrivals(spark: SparkSession, store: Store, rows: DataFrame, batch: str) -> Store:
    """Adds ``rows``, however late, and their measures to the stored hours; earlier arrivals are not read again."""
    if batch in store.batches:
        return store
    new = _write_arrivals(spark, store, rows, batch)
    if not new:
        return _save(spark, store, store.parts, batch)
    days = {p.day for p in new}
    added = spark.read.schema(ARRIVALS_SCHEMA).parquet(*[p.folder for p in new])
    rollups = _write_rollups(spark, store, added, days, batch)
    kept = [p for p in store.parts if p.kind == ARRIVALS or p.day not in days]
    return _save(spark, store, [*kept, *new, *rollups], batch)


def compact_due(spark: SparkSession, store: Store, now: dt.datetime, batch: str, older_than: dt.timedelta = dt.timedelta(days=7)) -> Store:
    """Rewrites, by route and newest first, the cold days that never were or that got rows since; no others."""
    if batch in store.batches:
        return store
    last = (now - older_than - dt.timedelta(days=1)).date()
    due = {p.day for p in store.parts if p.kind == ARRIVALS and not p.compacted and p.day is not None and p.day <= last}
    if not due:
        return store
    folder = f"{store.path}/data/{uuid.uuid4().hex}"
    write_clustered(read_stored(spark, store, days=due), folder)
    kept = [p for p in store.parts if p.kind != ARRIVALS or p.day not in due]
    return _save(spark, store, kept + _new_parts(spark, folder, ARRIVALS, PARTITION_COLUMN, batch, compacted=True), batch)


def day_counts(spark: SparkSession, store: Store) -> DataFrame:
    """``scheduled_date, row_count, rollup_arrivals``: rows stored for each day, and how many its hourly rollup counts."""
    rows = read_stored(spark, store).groupBy(F.to_date("scheduled_time").alias(PARTITION_COLUMN)).agg(F.count("*").alias("row_count"))
    rollup = read_stored(spark, store, ops.SYSTEM_ROLLUP).groupBy(F.to_date("hour_bucket").alias("day")).agg(F.sum("arrivals").alias("rollup_arrivals"))
    return rows.join(rollup, F.col(PARTITION_COLUMN).eqNullSafe(F.col("day")), "left").drop("day")


def nightly_upkeep(spark: SparkSession, path: str, rows: DataFrame, now: dt.datetime, batch: str) -> DataFrame:
    """One night: appends ``rows``, updates the rollups and compacts what is due.

    Returns a row for each stored day: ``scheduled_date, new_rows, row_count, rollup_arrivals, compacted``.
    """
    before = open_store(spark, path)
    appended = append_arrivals(spark, before, rows, f"{batch}/append")
    after = compact_due(spark, appended, now, f"{batch}/compact")
    new = [p for p in appended.parts if p.kind == ARRIVALS and p.batch == f"{batch}/append"]
    compacted = {p.day for p in after.parts if p.kind == ARRIVALS and p.batch == f"{batch}/compact"}
    days = [(d, sum(p.row_count for p in new if p.day == d), d in compacted) for d in after.days()]
    report = spark.createDataFrame(days, "day date, new_rows bigint, compacted boolean")
    counts = day_counts(spark, after)
    joined = counts.join(report, F.col(PARTITION_COLUMN).eqNullSafe(F.col("day")))
    return joined.select(PARTITION_COLUMN, "new_rows", "row_count", "rollup_arrivals", "compacted")


def replace_days(spark: SparkSession, path: str, delivery: DataFrame, dates: Iterable[dt.date], batch: str) -> DataFrame:
    """Replaces whole stored days by a corrected ``delivery`` for ``dates``; a day whose delivery lacks a stored call is refused.

    Returns a row for each stored day: ``scheduled_date, outcome`` ('replaced', 'refused' or 'none'), ``rows_before,
    rows_after, rollup_arrivals``.
    """
    store = open_store(spark, path)
    call = ["trip_id", "stop_id", "stop_sequence"]
    day = F.to_date("scheduled_time").alias("day")
    delivered = set(dates) & store.days()
    before = {d: sum(p.row_count for p in store.parts if p.kind == ARRIVALS and p.day == d) for d in store.days()}
    wanted, got = read_stored(spark, store, days=delivered).select(day, *call).distinct(), delivery.select(day, *call).distinct()
    # Set operations treat NULLs as equal.
    refused = {r[0] for r in wanted.exceptAll(got).select("day").distinct().collect()}
    accepted = delivered - refused
    if accepted and batch not in store.batches:
        rows = delivery.select(*ARRIVAL_COLUMNS).where(F.to_date("scheduled_time").isin(sorted(accepted)))
        new = _write_arrivals(spark, store, rows, batch)
        added = spark.read.schema(ARRIVALS_SCHEMA).parquet(*[p.folder for p in new])
        rollups = _write_rollups(spark, store, added, set(), batch)
        store = _save(spark, store, [*[p for p in store.parts if p.day not in accepted], *new, *rollups], batch)
    outcomes = [(d, "replaced" if d in accepted else "refused" if d in refused else "none", n) for d, n in before.items()]
    report = spark.createDataFrame(outcomes, "day date, outcome string, rows_before bigint")
    counts = day_counts(spark, store).withColumnRenamed("row_count", "rows_after")
    joined = counts.join(report, F.col(PARTITION_COLUMN).eqNullSafe(F.col("day")))
    return joined.select(PARTITION_COLUMN, "outcome", "rows_before", "rows_after", "rollup_arrivals")


def unused_folders(spark: SparkSession, store: Store) -> list[str]:
    """Folders of files that this version does not need: left by replaced days, compaction or a run that died."""
    if not path_exists(spark, f"{store.path}/data"):
        return []
    needed = {p.folder.rsplit("/", 2)[1] for p in store.parts}
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store.path}/data")
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted(str(f.getPath()) for f in found if f.getPath().getName() not in needed)
