"""Storing the arrivals fact table and keeping it in shape.

The table is stored as Parquet partitioned by ``scheduled_date``, the UTC date
of ``scheduled_time``, so a time-range read opens only the days it overlaps
(Catalyst does not derive a partition filter from a timestamp predicate, so
:func:`read_time_range` adds one).

Rows are range-partitioned on (day, time) before the write: a busy day is split
over as many tasks as its size needs instead of landing in one task, and each
file covers a contiguous stretch of time, which Parquet min/max statistics then
skip.  Compaction rewrites cold days clustered by route, newest first, in zstd,
so reads of one route skip the files of other routes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.plans.workspace import run_folder
from headway.sources.feed import ARRIVAL_COLUMNS, read_arrivals

PARTITION_COLUMN = "scheduled_date"


def with_partition_column(arrivals: DataFrame, *more: str) -> DataFrame:
    """The ten arrival columns, those named in ``more``, and ``scheduled_date`` (UTC date of scheduled_time)."""
    return arrivals.select(*ARRIVAL_COLUMNS, *more, F.to_date("scheduled_time").alias(PARTITION_COLUMN))


def write_partitioned(arrivals: DataFrame, path: str, mode: str = "overwrite", compression: str = "zstd", more: tuple[str, ...] = ()) -> None:
    """Store arrivals (with the columns in ``more``) under ``path`` partitioned by day; ``mode`` is overwrite or append."""
    rows = with_partition_column(arrivals, *more).repartitionByRange(F.col(PARTITION_COLUMN), F.col("scheduled_time"))
    rows.write.mode(mode).option("compression", compression).partitionBy(PARTITION_COLUMN).parquet(path)


def partition_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows stored under each day of a day-partitioned arrivals table."""
    stored = spark.read.parquet(path)
    return stored.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("row_count")).orderBy(PARTITION_COLUMN)


def read_time_range(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Rows with ``start <= scheduled_time < end`` from a day-partitioned table,
    opening only the day partitions that overlap the range."""
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    stored = spark.read.parquet(path)
    days = (F.col(PARTITION_COLUMN) >= F.to_date(lo)) & (
        F.col(PARTITION_COLUMN) <= F.to_date(hi - F.expr("INTERVAL 1 MICROSECOND"))
    )
    rows = stored.where(days).where((F.col("scheduled_time") >= lo) & (F.col("scheduled_time") < hi))
    return rows.select(*ARRIVAL_COLUMNS)


def cold_dates(spark: SparkSession, path: str, now: str, older_than: str = "7 days") -> list[dt.date]:
    """Days whose end is at or before ``now - older_than``."""
    cutoff = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {older_than}")
    stored = spark.read.parquet(path)
    days = stored.select(PARTITION_COLUMN).distinct()
    cold = days.where(F.date_add(F.col(PARTITION_COLUMN), 1).cast("timestamp") <= cutoff)
    return sorted(r[PARTITION_COLUMN] for r in cold.collect())


def write_clustered(arrivals: DataFrame, path: str, replace_days: bool = False) -> None:
    """Store arrivals by day, within a day by route and newest first; ``replace_days`` leaves other stored days alone."""
    order = [F.col(PARTITION_COLUMN), F.col("route_id").asc_nulls_first(), F.col("scheduled_time").desc()]
    ordered = with_partition_column(arrivals).repartitionByRange(*order).sortWithinPartitions(*order)
    mode = "dynamic" if replace_days else "static"
    writer = ordered.write.mode("overwrite").option("partitionOverwriteMode", mode).option("compression", "zstd")
    writer.partitionBy(PARTITION_COLUMN).parquet(path)


def compact_cold_partitions(spark: SparkSession, path: str, now: str, older_than: str = "7 days") -> DataFrame:
    """Rewrite the cold days of a day-partitioned arrivals table clustered by
    route and, within a route, newest first, compressed with zstd.  Recent days
    are not touched.  Returns, per stored day, whether it was rewritten and its
    row count afterwards.

    The cold rows are first copied to a checkpoint (the table cannot be
    overwritten while it is being read), then written back with dynamic
    partition overwrite, which replaces exactly the days present in the data.
    Range partitioning on (day, route, time) splits a busy day over several
    tasks while keeping each file's routes contiguous.
    """
    days = cold_dates(spark, path, now, older_than)
    if days:
        stored = spark.read.parquet(path)
        staged = stored.where(F.col(PARTITION_COLUMN).isin(days)).checkpoint(eager=True)
        write_clustered(staged, path, replace_days=True)
    counts = partition_counts(spark, path)
    return counts.select(
        PARTITION_COLUMN,
        F.col(PARTITION_COLUMN).isin(days).alias("rewritten") if days else F.lit(False).alias("rewritten"),
        "row_count",
    )


def file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Bytes and file count per day partition of a stored table.  Only file
    metadata is read (the binary-file source does not load file contents when
    the content column is not selected)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return files.groupBy(PARTITION_COLUMN).agg(
        F.sum("length").alias("bytes"), F.count(F.lit(1)).alias("files")
    )


def storage_savings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Bytes before and after, and percent saved, per day and overall."""
    joined = before.withColumnRenamed("bytes", "bytes_before").withColumnRenamed("files", "files_before").join(
        after.withColumnRenamed("bytes", "bytes_after").withColumnRenamed("files", "files_after"),
        PARTITION_COLUMN,
        "full_outer",
    )
    per_day = joined.select(
        F.lit("day").alias("scope"),
        PARTITION_COLUMN,
        F.coalesce("bytes_before", F.lit(0)).alias("bytes_before"),
        F.coalesce("bytes_after", F.lit(0)).alias("bytes_after"),
        F.coalesce("files_before", F.lit(0)).alias("files_before"),
        F.coalesce("files_after", F.lit(0)).alias("files_after"),
    )
    overall = per_day.agg(
        F.sum("bytes_before").alias("bytes_before"),
        F.sum("bytes_after").alias("bytes_after"),
        F.sum("files_before").alias("files_before"),
        F.sum("files_after").alias("files_after"),
    ).select(F.lit("overall").alias("scope"), F.lit(None).cast("date").alias(PARTITION_COLUMN), "*")
    both = per_day.unionByName(overall)
    saved = F.round((F.lit(1.0) - F.col("bytes_after") / F.col("bytes_before")) * 100, 1)
    return both.withColumn("saved_pct", F.when(F.col("bytes_before") > 0, saved)).orderBy(
        F.col("scope").desc(), PARTITION_COLUMN
    )


# ---------------------------------------------------------------- jobs over a data root

RANGE_START = "2024-04-15 06:00:00"
RANGE_END = "2024-04-15 10:00:00"
COMPACT_NOW = "2024-05-20 00:00:00"


def write_arrivals_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Store the arrivals of ``root`` day-partitioned in a fresh folder; rows per day."""
    path = f"{run_folder(spark, 'arrivals')}/bus_arrivals"
    write_partitioned(read_arrivals(spark, root), path)
    return partition_counts(spark, path)


def arrivals_in_time_range(spark: SparkSession, root: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Arrivals of a scheduled-time range, read from a day-partitioned copy of the table."""
    path = f"{run_folder(spark, 'arrivals')}/bus_arrivals"
    write_partitioned(read_arrivals(spark, root), path)
    return read_time_range(spark, path, start, end)


def compact_cold_partitions_job(spark: SparkSession, root: str, now: str = COMPACT_NOW) -> DataFrame:
    """Store the arrivals of ``root`` day-partitioned, then compact the days older than a week."""
    path = f"{run_folder(spark, 'arrivals')}/bus_arrivals"
    write_partitioned(read_arrivals(spark, root), path)
    return compact_cold_partitions(spark, path, now)


def storage_savings_job(spark: SparkSession, root: str, now: str = COMPACT_NOW) -> DataFrame:
    """Bytes per day of the day-partitioned arrivals before and after compaction."""
    path = f"{run_folder(spark, 'arrivals')}/bus_arrivals"
    write_partitioned(read_arrivals(spark, root), path)
    before = file_sizes(spark, path).checkpoint(eager=True)
    compact_cold_partitions(spark, path, now)
    after = file_sizes(spark, path)
    return storage_savings(before, after)
