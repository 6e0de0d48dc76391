"""When the buses under way should reach the stops ahead of them, renewed as they report.

The reports are a stream.  For every trip Spark keeps the reports of its calls, and the first one of each counts, so neither
late nor repeated reports, nor how they are split into batches, change the outcome.  When a trip reports,
its last reached call gives the delay for all calls after it, and these are written anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.sources.observed import CALL
from headway.sources.records import path_exists

# What is kept of a trip's calls: the timetable's line, the report's line, the call's time and position, and the report's time.
KEPT = ("line_no", "report", "scheduled", "stop_sequence", "came")
COLUMNS = ("line_no", "trip_id", "route_id", "stop_id", "stop_sequence", "scheduled_time")
BOARD = "line_no bigint, trip_id string, route_id string, stop_id string, stop_sequence int, scheduled_time timestamp, expected_time timestamp, batch bigint"


def last_reached(reports: DataFrame, calls: DataFrame, now: dt.datetime) -> DataFrame:
    """``trip_id, reached, delay`` of each trip that reports: the time of its last call reached by ``now`` (NULL: none) and the delay there."""
    moment = int(now.replace(tzinfo=now.tzinfo or dt.timezone.utc).timestamp())
    usable = reports.where("reason IS NULL").select(*CALL, F.col("line_no").alias("report"), F.expr("unix_seconds(reported_time) AS came"))
    timetable = calls.select("line_no", *CALL, F.expr("unix_seconds(scheduled_time) AS scheduled"))
    matched = usable.join(timetable, list(CALL)).select("trip_id", *[F.col(c).cast("bigint").alias(c) for c in KEPT])

    # By call, first reports first: the fold looks at the first report of each call and keeps the last call reached.
    last = "struct<scheduled: bigint, stop_sequence: bigint, line_no: bigint, came: bigint>"
    reached = f"""aggregate(sort_array(kept), named_struct('line_no', -1L, 'last', CAST(NULL AS {last})), (found, call) -> named_struct(
        'line_no', call.line_no,
        'last', IF(call.line_no <> found.line_no AND call.came <= {moment},
                   greatest(found.last, named_struct('scheduled', call.scheduled, 'stop_sequence', call.stop_sequence, 'line_no', call.line_no, 'came', call.came)),
                   found.last)), found -> found.last) AS last"""
    trips = matched.groupBy("trip_id").agg(F.collect_list(F.struct(*KEPT)).alias("kept")).selectExpr("trip_id", reached)
    return trips.selectExpr("trip_id", "last.scheduled AS reached", "last.came - last.scheduled AS delay")


def start_expected_arrivals(reports: DataFrame, calls: DataFrame, now: dt.datetime, board: str, checkpoint: str) -> StreamingQuery:
    """Start keeping the ``board`` folder; reads the reports that are there and stops."""

    def write(batch: DataFrame, batch_id: int) -> None:
        ahead = (F.col("trip") == F.col("trip_id")) & (F.unix_seconds("scheduled_time") > F.col("reached"))
        # A trip with no call ahead leaves one row without a line number, which voids what was expected before.
        renewed = batch.withColumnRenamed("trip_id", "trip").join(calls.select(*COLUMNS), ahead, "left")
        expected = F.timestamp_seconds(F.unix_seconds("scheduled_time") + F.col("delay")).alias("expected_time")
        rows = renewed.withColumn("trip_id", F.col("trip")).select(*COLUMNS, expected)
        rows.write.mode("overwrite").parquet(f"{board}/batch={batch_id}")

    writer = last_reached(reports, calls, now).writeStream.outputMode("update").foreachBatch(write)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_board(spark: SparkSession, board: str, now: dt.datetime) -> DataFrame:
    """The calls that buses under way are still expected at, by each trip's newest report."""
    rows = spark.read.schema(BOARD).parquet(board) if path_exists(spark, board) else spark.createDataFrame([], BOARD)
    newest = rows.groupBy("trip_id").agg(F.max("batch").alias("batch"))
    moment = F.lit(now.replace(tzinfo=now.tzinfo or dt.timezone.utc))
    return rows.join(newest, ["trip_id", "batch"]).where(F.col("line_no").isNotNull() & (F.col("expected_time") >= moment)).select(*COLUMNS, "expected_time")
