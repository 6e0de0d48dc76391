"""Keeping an hourly rollup current from a stream of arrival rows.

The stream is grouped by a one-hour event-time window on ``scheduled_time``
(aligned to UTC hours) with a 3-day watermark: Spark keeps each open bucket's
measures in its checkpointed state store, drops rows whose bucket closed more
than three days before the newest event of an earlier batch, and evicts closed
buckets, so state stays bounded by about 72 hours of keys.

Output mode ``update`` hands each micro-batch the *complete* current measures of
every bucket that changed.  The sink replaces those buckets in a Parquet table
partitioned by bucket day: stored rows of the touched days minus the changed
keys, plus the changed rows, written back with dynamic partition overwrite.
Replacing (not adding) makes the sink idempotent, so a batch that Spark re-runs
after a failure or restart writes the same rows and nothing is double counted;
the state store and the offset log, both under the checkpoint folder, make a
restart resume exactly where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.functions.measures import MEASURES, measure_columns
from headway.sources.records import path_exists

BUCKET_DATE = "bucket_date"
LATENESS = "3 days"


def hourly_stream_rollup(events: DataFrame, key: str | None, lateness: str = LATENESS) -> DataFrame:
    """The streaming aggregate: measures per (hour_bucket[, key]) with a watermark."""
    keys = [F.window("scheduled_time", "1 hour")] + ([F.col(key)] if key else [])
    agg = events.withWatermark("scheduled_time", lateness).groupBy(*keys).agg(*measure_columns())
    return agg.select(F.col("window.start").alias("hour_bucket"), *([key] if key else []), *MEASURES)


def upsert_buckets(spark: SparkSession, sink: str, key: str | None):
    """A ``foreachBatch`` function replacing the changed buckets in ``sink``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn(BUCKET_DATE, F.to_date("hour_bucket")).checkpoint(eager=True)
        days = [r[0] for r in changed.select(BUCKET_DATE).distinct().collect()]
        if not days:
            return
        if not path_exists(spark, sink):
            merged = changed
        else:
            stored = spark.read.parquet(sink).where(F.col(BUCKET_DATE).isin(days))
            cond = stored["hour_bucket"] == changed["hour_bucket"]
            if key:
                cond = cond & stored[key].eqNullSafe(changed[key])
            kept = stored.join(changed.select("hour_bucket", *([key] if key else [])), cond, "left_anti")
            merged = kept.select(*changed.columns).unionByName(changed).checkpoint(eager=True)
        # Range-partitioned by hour so each day is written by one task (or a
        # few for a large day), not by every task that holds some of its rows.
        (
            merged.repartitionByRange(F.col(BUCKET_DATE), F.col("hour_bucket"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(BUCKET_DATE)
            .parquet(sink)
        )

    return write_batch


def start_hourly_stream(
    spark: SparkSession,
    events: DataFrame,
    key: str | None,
    sink: str,
    checkpoint: str,
    lateness: str = LATENESS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the rollup stream; ``available_now`` processes what is there and stops."""
    writer = (
        hourly_stream_rollup(events, key, lateness)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_buckets(spark, sink, key))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_stream_sink(spark: SparkSession, sink: str, key: str | None) -> DataFrame:
    """The rollup rows the stream has stored."""
    cols = ["hour_bucket", *([key] if key else []), *MEASURES]
    return spark.read.parquet(sink).select(*cols)
